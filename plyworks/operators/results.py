"""Game results aggregated by opening, player, player pair and rating gap.

Facts are aggregated by key before any dimension join, so a hot key contributes only one row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyworks.functions.features import expected_score
from plyworks.functions.outcomes import (
    BLACK_WIN,
    DRAW,
    WHITE_WIN,
    is_finished,
    result_counts,
    white_score,
)
from plyworks.operators.dataset import is_clean, labelled_games

_RESULT_COUNT_COLUMNS = ("games", "white_wins", "black_wins", "draws")


def _round_down(value: Column, step: int) -> Column:
    return value - F.pmod(value, F.lit(step))


def results_by_opening(facts: DataFrame, openings: DataFrame) -> DataFrame:
    """Compute result counts, White's score and mean game length per opening name."""
    opening_stats = (
        facts.distinct()
        .groupBy("opening_id")
        .agg(
            *result_counts(),
            F.sum(F.col("total_moves").cast("double")).alias("plies"),
            F.count("total_moves").alias("with_moves"),
        )
    )
    opening_names = openings.groupBy("opening_id").agg(
        F.min("opening").alias("opening")
    )
    mean_plies = F.try_divide(F.sum("plies"), F.sum("with_moves"))
    return (
        opening_stats.join(opening_names, "opening_id", "left")
        .groupBy("opening")
        .agg(
            *[F.sum(name).alias(name) for name in _RESULT_COUNT_COLUMNS],
            mean_plies.alias("mean_plies"),
        )
        .select(
            "opening",
            *_RESULT_COUNT_COLUMNS,
            white_score().alias("white_score"),
            "mean_plies",
        )
    )


def results_by_player(facts: DataFrame, players: DataFrame) -> DataFrame:
    """Compute each player's results across both colours, with their peak and latest rating."""
    result, rating = F.col("result"), F.col("rating")

    def player_struct(side: str, win: str, loss: str) -> Column:
        return F.struct(
            F.col(f"{side}_player_id").alias("player_id"),
            F.col(f"{side}_elo").alias("rating"),
            F.lit(side == "white").alias("is_white"),
            (result == win).alias("won"),
            (result == loss).alias("lost"),
        )

    both_players = F.array(
        player_struct("white", WHITE_WIN, BLACK_WIN),
        player_struct("black", BLACK_WIN, WHITE_WIN),
    )
    latest_rated_game = F.max(F.when(rating.isNotNull(), F.struct("game_id", "rating")))
    player_stats = (
        facts.distinct()
        .select("game_id", "result", F.inline(both_players))
        .dropna(subset="player_id")
        .groupBy("player_id")
        .agg(
            F.count_if("is_white").alias("as_white"),
            F.count_if(~F.col("is_white")).alias("as_black"),
            F.count_if("won").alias("wins"),
            F.count_if(result == DRAW).alias("draws"),
            F.count_if("lost").alias("losses"),
            F.max(rating).alias("peak_elo"),
            latest_rated_game["rating"].alias("latest_elo"),
        )
    )
    usernames = players.groupBy("player_id").agg(F.min("username").alias("username"))
    joined = player_stats.join(usernames, "player_id", "left")
    return joined.select("player_id", "username", *player_stats.columns[1:])


def results_by_pair(games: DataFrame) -> DataFrame:
    """Compute head-to-head results of finished games per player pair, regardless of colour."""
    white = F.col("white")
    black = F.col("black")
    result = F.col("result")
    player_a = F.least(white, black)
    player_b = F.greatest(white, black)
    winner = F.when(result == WHITE_WIN, white).when(result == BLACK_WIN, black)
    return (
        games.filter(is_finished() & (white != black))
        .groupBy(player_a.alias("player_a"), player_b.alias("player_b"))
        .agg(
            F.count("*").alias("games"),
            F.count_if(white < black).alias("a_as_white"),
            F.count_if(winner == player_a).alias("a_wins"),
            F.count_if(winner == player_b).alias("b_wins"),
            F.count_if(result == DRAW).alias("draws"),
            F.min("game_id").alias("first_game_id"),
            F.max("game_id").alias("last_game_id"),
        )
    )


def results_by_rating_gap(games: DataFrame, band_width: int = 50) -> DataFrame:
    """Compare White's actual and Elo-expected scores by game category and rating gap band."""
    elo_diff = F.col("elo_diff")
    return (
        labelled_games(games)
        .groupBy("game_category", _round_down(elo_diff, band_width).alias("gap_from"))
        .agg(*result_counts(), F.avg(expected_score(elo_diff)).alias("expected_score"))
        .select(
            "game_category",
            "gap_from",
            *_RESULT_COUNT_COLUMNS,
            white_score().alias("actual_score"),
            "expected_score",
        )
    )


def top_openings(games: DataFrame, top_n: int = 5, band_width: int = 200) -> DataFrame:
    """Return the `top_n` most played openings in each band of the two players' mean rating.

    Games are aggregated before ranking, so each window partition holds one row per opening.
    """
    rating_sum = F.col("white_elo").cast("decimal(20,0)") + F.col("black_elo")
    band = (_round_down(rating_sum, 2 * band_width) / 2).cast("long")
    band_window = Window.partitionBy("rating_band")
    rank_window = band_window.orderBy(F.desc("games"), "eco", "opening")
    return (
        games.filter(is_clean())
        .groupBy(band.alias("rating_band"), "eco", "opening")
        .agg(*result_counts())
        .select(
            "rating_band",
            F.row_number().over(rank_window).alias("place"),
            "eco",
            "opening",
            "games",
            (F.col("games") / F.sum("games").over(band_window)).alias("share"),
            white_score().alias("white_score"),
        )
        .filter(F.col("place") <= top_n)
    )
