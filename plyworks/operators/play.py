"""Gameplay statistics: opening moves, game length and clock usage.

These operators read the moves table, which is the largest table and can be heavily skewed on
game_id. None of them shuffles all the moves of a game into a single partition.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plyworks.functions.clocks import clock_seconds
from plyworks.functions.outcomes import is_finished, result_counts
from plyworks.operators.lookup import LookupTable
from plyworks.operators.ordering import with_lookback
from plyworks.operators.star import build_game_features, with_pregame_columns
from plyworks.sources.scratch import materialize

# A think time below this threshold indicates a clock increase rather than a rounding error.
_NEGATIVE_SECONDS = -1e-6


def _first_plies(moves: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """Return each game's first `count` moves by ply, and each game's `total_plies`.

    Plies are unique and start at 1 or later, so a pushed-down filter is enough for games with no
    missing early plies. Later moves are ranked only for games that have such a gap.
    """
    is_early = F.col("ply") <= count
    missing_count = F.least(F.count("*"), F.lit(count)) - F.count_if(is_early)
    lengths = materialize(
        moves.groupBy("game_id").agg(
            F.count("*").alias("total_plies"), missing_count.alias("lacking")
        ),
        most_lacking=F.max("lacking"),
    )
    first_moves = moves.filter(is_early)
    if lengths.measures["most_lacking"]:
        games_with_gaps = LookupTable(
            lengths.rows.filter(F.col("lacking") > 0), ["game_id"]
        )
        later_moves = games_with_gaps.attach(moves.filter(~is_early), how="inner")
        # Take the top N per ply range first, so few rows of a long game reach the per-game window.
        for partition_keys in (["game_id", F.shiftright("ply", 20)], ["game_id"]):
            row_number = F.row_number().over(
                Window.partitionBy(*partition_keys).orderBy("ply")
            )
            later_moves = later_moves.withColumn("place", row_number).filter(
                F.col("place") <= count
            )
        first_moves = first_moves.union(
            later_moves.filter(F.col("place") <= F.col("lacking")).select(moves.columns)
        )
    return first_moves, lengths.rows.drop("lacking")


def games_with_first_plies(
    games: DataFrame, moves: DataFrame, count: int = 10
) -> DataFrame:
    """Return each game's players, length and first plies. A game with no moves yields one row."""
    first_moves, lengths = _first_plies(moves, count)
    return (
        games.join(lengths, "game_id", "left")
        .join(first_moves, "game_id", "left")
        .select(
            "game_id",
            "ply",
            "white",
            "black",
            "total_plies",
            "move_number",
            "color",
            "san",
        )
        .fillna(0, ["total_plies"])
    )


def game_detail(
    games: DataFrame, moves: DataFrame, game_id: int, count: int = 10
) -> DataFrame:
    """Return `games_with_first_plies` for one game, pushing the ID filter down to both scans."""
    game_filter = F.col("game_id") == game_id
    return games_with_first_plies(
        games.filter(game_filter), moves.filter(game_filter), count
    ).orderBy("ply")


def opening_lines(games: DataFrame, moves: DataFrame, max_depth: int = 10) -> DataFrame:
    """Count the results of finished games for each opening line of up to `max_depth` plies."""
    first_moves, _ = _first_plies(moves, max_depth)
    ordered_sans = F.sort_array(F.collect_list(F.struct("ply", "san")))["san"]
    return (
        first_moves.groupBy("game_id")
        .agg(ordered_sans.alias("sans"))
        .join(games.filter(is_finished()), "game_id")
        .withColumn("depth", F.explode(F.sequence(F.lit(1), F.size("sans"))))
        .groupBy(
            "depth", F.array_join(F.slice("sans", 1, F.col("depth")), " ").alias("line")
        )
        .agg(*result_counts())
    )


def length_statistics(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Compute mean, exact median, exact p90 and maximum plies by game category and result.

    Percentiles come from a histogram of game lengths, which stays small for any number of games.
    """
    length = F.col("total_moves")
    game_count = F.col("count")
    count_with_moves = F.when(length.isNotNull(), game_count).otherwise(0)
    group_window = Window.partitionBy("game_category", "result")

    def length_percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("reached") >= percent * F.col("with_moves"), length)
        )

    return (
        build_game_features(games, moves)
        .groupBy("game_category", "result", "total_moves")
        .count()
        .withColumn("with_moves", F.sum(count_with_moves).over(group_window))
        .withColumn(
            "reached", F.sum(count_with_moves).over(group_window.orderBy(length))
        )
        .groupBy("game_category", "result")
        .agg(
            F.sum(game_count).alias("games"),
            F.sum(count_with_moves).alias("with_moves"),
            F.try_divide(F.sum(length * game_count), F.sum(count_with_moves)).alias(
                "mean_plies"
            ),
            length_percentile(50).alias("median_plies"),
            length_percentile(90).alias("p90_plies"),
            F.max(length).alias("max_plies"),
        )
    )


def _moves_with_clocks(moves: DataFrame) -> DataFrame:
    """Return moves with a non-null clock, parsed into `seconds` (null if parsing fails)."""
    seconds = clock_seconds(F.col("clock")).alias("seconds")
    return moves.filter(F.col("clock").isNotNull()).select(
        "game_id", "ply", "move_number", seconds
    )


def _own_previous_clock(in_game: WindowSpec) -> Column:
    """Return `seconds` from two plies earlier: lag 2, or 1 if the opponent's move has no clock."""
    target_ply = F.col("ply") - 2
    candidates = [
        F.when(
            F.lag("ply", offset).over(in_game) == target_ply,
            F.lag("seconds", offset).over(in_game),
        )
        for offset in (2, 1)
    ]
    return F.coalesce(*candidates)


def think_times(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Aggregate think time, derived from each player's clock, by game category and move number."""
    time_controls = with_pregame_columns(games).select(
        "game_id", "game_category", "increment"
    )
    timed_moves = LookupTable(time_controls, ["game_id"]).attach(
        _moves_with_clocks(moves), how="inner"
    )
    think_time = F.col("before") - F.col("seconds") + F.coalesce("increment", F.lit(0))
    valid_think_time = F.when(think_time >= _NEGATIVE_SECONDS, think_time)
    return (
        with_lookback(timed_moves, "game_id", "ply", 2, "before", _own_previous_clock)
        .filter(think_time.isNotNull())
        .groupBy("game_category", "move_number")
        .agg(
            F.count("*").alias("timed_moves"),
            F.count_if(valid_think_time.isNull()).alias("negative_moves"),
            F.avg(valid_think_time).alias("mean_seconds"),
            F.max(valid_think_time).alias("max_seconds"),
        )
    )


def time_trouble(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Count results by game category and by which sides fell below 10% of their base time."""
    seconds = F.col("seconds")
    is_white_move = F.col("ply") % 2 == 1
    base_time = F.col("base_time")
    min_clocks = (
        _moves_with_clocks(moves)
        .groupBy("game_id")
        .agg(
            F.min(F.when(is_white_move, seconds)).alias("white_lowest"),
            F.min(F.when(~is_white_move, seconds)).alias("black_lowest"),
        )
        .dropna()
    )
    return (
        with_pregame_columns(games)
        .filter(is_finished() & (base_time > 0))
        .join(min_clocks, "game_id")
        .groupBy(
            "game_category",
            (10 * F.col("white_lowest") < base_time).alias("white_in_trouble"),
            (10 * F.col("black_lowest") < base_time).alias("black_in_trouble"),
        )
        .agg(*result_counts())
    )


def move_sequences(moves: DataFrame, length: int = 3) -> DataFrame:
    """Return one `move_sequence` per n-gram of `length` consecutive plies in a game."""
    lookback = length - 1

    def build_ngram(in_game: WindowSpec) -> Column:
        is_consecutive = F.lag("ply", lookback).over(in_game) == F.col("ply") - lookback
        previous_sans = [
            F.lag("san", offset).over(in_game) for offset in range(lookback, 0, -1)
        ]
        return F.when(is_consecutive, F.concat_ws(" ", *previous_sans, "san"))

    ngrams = with_lookback(
        moves, "game_id", "ply", lookback, "move_sequence", build_ngram
    )
    return ngrams.select("move_sequence").dropna()
