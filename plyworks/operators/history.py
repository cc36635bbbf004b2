"""Point-in-time player history features: games played, smoothed win rate and recent form.

History is tracked per colour, ordered by game_id, and excludes the current game's result. To
handle skew, very active players are split into blocks, and only aggregates pass between blocks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyworks import schemas
from plyworks.functions.outcomes import COLORS, points
from plyworks.operators.ordering import (
    BLOCK_COLUMN,
    Blocks,
    preceding_rows_window,
    with_running,
)

PLAYER_COLOR_KEYS = ["username", "color"]

_CARRYOVER_COLUMNS = ("_far_games", "_far_points", "_far_faded")

# Form is rounded to multiples of this so that it does not depend on block boundaries.
_FORM_RESOLUTION = 2.0**-44


@dataclass(frozen=True)
class HistoryConfig:
    """Smoothing and exponential decay settings for win rate and recent form."""

    smoothing_games: int = 20
    neutral: float = 0.5
    form_span: int = 10

    def __post_init__(self):
        if self.form_span < 2 or self.smoothing_games < 1:
            raise ValueError(
                "form_span must be at least 2 and smoothing_games at least 1"
            )

    @property
    def decay(self) -> float:
        """The decay factor: a game's weight relative to the next game."""
        return (self.form_span - 1) / (self.form_span + 1)

    @property
    def horizon(self) -> int:
        """The age, in games, beyond which a weight is negligible at double precision."""
        return math.ceil(math.log(1e-18, self.decay))

    def fade(self, age: Column) -> Column:
        """Return the decayed weight of a game followed by `age` later games."""
        return F.pow(F.lit(self.decay), age)

    def winrate(self, game_count: Column, total_points: Column) -> Column:
        """Return the mean points, smoothed with `smoothing_games` neutral pseudo-games."""
        return (total_points + self.smoothing_games * self.neutral) / (
            game_count + self.smoothing_games
        )

    def form(self, game_count: Column, decayed_sum: Column) -> Column:
        """Return the exponentially weighted mean of points, given their decayed sum."""
        mean = F.try_divide(decayed_sum * (1 - self.decay), 1 - self.fade(game_count))
        return F.coalesce(
            F.rint(mean / _FORM_RESOLUTION) * _FORM_RESOLUTION, F.lit(self.neutral)
        )

    def chain(self, blocks: Column) -> Column:
        """Combine an array of consecutive (`games`, `faded`) block totals into one decayed sum."""
        return F.aggregate(
            blocks,
            F.lit(0.0),
            lambda acc, block: acc * self.fade(block["games"]) + block["faded"],
        )


DEFAULT_HISTORY_CONFIG = HistoryConfig()


def _or_zero(column: str) -> Column:
    return F.coalesce(column, F.lit(0))


def _block_totals(
    blocked: DataFrame, keys: Sequence[str], rules: HistoryConfig
) -> DataFrame:
    recency_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(F.desc("game_id"))
    weight = rules.fade(F.row_number().over(recency_window) - 1)
    return (
        blocked.withColumn("faded", F.col("points") * weight)
        .groupBy(*keys, BLOCK_COLUMN)
        .agg(
            F.count("*").alias("games"),
            F.sum("points").alias("points"),
            F.sum("faded").alias("faded"),
            F.max("game_id").alias("last_game_id"),
        )
    )


def _compute_carryover(
    blocked: DataFrame, side: str, rules: HistoryConfig
) -> DataFrame:
    """Compute the totals carried into each block of a very active player from earlier blocks."""
    scored_games = blocked.withColumn("points", points(side))
    preceding_window = preceding_rows_window([side], BLOCK_COLUMN)
    horizon_window = preceding_window.rowsBetween(-rules.horizon, -1)
    recent_blocks = F.collect_list(F.struct("games", "faded")).over(horizon_window)
    return _block_totals(scored_games, [side], rules).select(
        side,
        BLOCK_COLUMN,
        F.sum("games").over(preceding_window).alias("_far_games"),
        F.sum("points").over(preceding_window).alias("_far_points"),
        rules.chain(recent_blocks).alias("_far_faded"),
    )


def _add_past_to_carryover(
    blocked: DataFrame, past_games: DataFrame, side: str, rules: HistoryConfig
) -> DataFrame:
    """Add the `past_games` that fall in each block to that block's carryover totals.

    They are pre-aggregated to one row per player and block, then joined on the partition keys of
    the downstream windows, so the join has no hot keys and needs no extra shuffle.
    """
    block_id = F.coalesce(BLOCK_COLUMN, F.lit(-1))
    past_points = past_games.select(
        side, block_id.alias(BLOCK_COLUMN), "game_id", points(side).alias("points")
    )
    past_totals = _block_totals(past_points, [side], rules).select(
        side, BLOCK_COLUMN, F.struct("games", "points", "faded").alias("_past")
    )
    past_count = _or_zero("_past.games")
    carryover = (
        _or_zero("_far_games") + past_count,
        _or_zero("_far_points") + _or_zero("_past.points"),
        _or_zero("_far_faded") * rules.fade(past_count) + _or_zero("_past.faded"),
    )
    joined = blocked.withColumn(BLOCK_COLUMN, block_id).join(
        past_totals.hint("merge"), [side, BLOCK_COLUMN], "left"
    )
    return joined.withColumns(dict(zip(_CARRYOVER_COLUMNS, carryover)))


def _with_side_history(
    blocked: DataFrame,
    passthrough_columns: Sequence[str],
    side: str,
    rules: HistoryConfig,
) -> DataFrame:
    """Add one side's history features with a single shuffle and constant work per game.

    The decayed sum for recent form is a running sum of points scaled up by position. To avoid
    overflow, the scale resets in segments of `horizon` games (`_lap`); only the current and
    previous segments have non-negligible weight.
    """
    partition_keys = [side, BLOCK_COLUMN]
    preceding_window = preceding_rows_window(partition_keys, "game_id")
    position = F.col("_place")
    offset = F.col("_place") % rules.horizon
    scaled_points = points(side) / rules.fade(offset + 1)
    segment_total = F.when(
        offset == rules.horizon - 1, F.col("_this_lap") + scaled_points
    )

    games_prior = position + _or_zero("_far_games")
    points_prior = _or_zero("_points") + _or_zero("_far_points")
    scaled_sum = (
        _or_zero("_this_lap") + _or_zero("_last_lap") * rules.decay**rules.horizon
    )
    decayed_sum = scaled_sum * rules.fade(offset) + _or_zero("_far_faded") * rules.fade(
        position
    )
    return (
        blocked.withColumns(
            {
                "_place": F.count("*").over(preceding_window),
                "_points": F.sum(points(side)).over(preceding_window),
            }
        )
        .withColumn("_lap", position - offset)
        .withColumn(
            "_this_lap",
            F.sum(scaled_points).over(
                preceding_rows_window([*partition_keys, "_lap"], "game_id")
            ),
        )
        .withColumn(
            "_last_lap",
            F.last(segment_total, ignorenulls=True).over(
                preceding_rows_window(partition_keys, "_lap", "game_id")
            ),
        )
        .select(
            *passthrough_columns,
            games_prior.alias(f"{side}_games_prior"),
            points_prior.alias(f"{side}_points_prior"),
            rules.winrate(games_prior, points_prior).alias(f"{side}_smoothed_winrate"),
            rules.form(games_prior, decayed_sum).alias(f"{side}_recent_form"),
            (games_prior == 0).cast("int").alias(f"{side}_is_first_game"),
        )
    )


def with_history(
    games: DataFrame,
    rules: HistoryConfig = DEFAULT_HISTORY_CONFIG,
    row_count: int | None = None,
    latest: Column | None = None,
) -> DataFrame:
    """Enrich each labelled game with both players' prior history in the colour they are playing.

    Adds games_prior, points_prior, smoothed_winrate, recent_form and is_first_game, each prefixed
    with `white_` and `black_`. If given, `latest` is a predicate that is true from some game_id
    onwards: only matching games are returned, and earlier games are pre-aggregated.
    """
    row_count = games.count() if row_count is None else row_count
    player_color_blocks = Blocks(
        unpivot_sides(games), PLAYER_COLOR_KEYS, "game_id", len(COLORS) * row_count
    )
    enriched = games if latest is None else games.filter(latest)
    for side, color in COLORS.items():
        blocks = player_color_blocks.narrowed(
            F.col("color") == color, {"username": side}
        )
        carryover_fn = partial(_compute_carryover, side=side, rules=rules)
        blocked = blocks.carry(enriched, games, carryover_fn, _CARRYOVER_COLUMNS)
        if latest is not None:
            blocked = _add_past_to_carryover(
                blocked, blocks.assign(games.filter(~latest)), side, rules
            )
        enriched = _with_side_history(blocked, enriched.columns, side, rules)
    return enriched


def with_previous_points(games: DataFrame) -> DataFrame:
    """Add each side's `points`, `previous_points` (initially null) and running `points_prior`."""
    row_count = games.count()
    enriched = games
    for side in COLORS:
        side_points = points(side).alias(f"{side}_points")
        running_totals = with_running(
            enriched,
            keys=[side],
            order="game_id",
            sums={f"{side}_points_prior": side_points},
            maxima={"previous": F.struct("game_id", side_points)},
            row_count=row_count,
        )
        previous_points = F.col(f"previous.{side}_points").alias(
            f"{side}_previous_points"
        )
        enriched = running_totals.select(
            *enriched.columns, side_points, previous_points, f"{side}_points_prior"
        )
    return enriched


def unpivot_sides(games: DataFrame) -> DataFrame:
    """Unpivot each labelled game into one row per side: (game_id, username, color, points)."""
    side_structs = [
        F.struct(
            F.col(side).alias("username"),
            F.lit(color).alias("color"),
            points(side).alias("points"),
        )
        for side, color in COLORS.items()
    ]
    return games.select("game_id", F.inline(F.array(*side_structs)))


def as_form_table(
    totals: DataFrame, rules: HistoryConfig = DEFAULT_HISTORY_CONFIG
) -> DataFrame:
    """Build the form table from (games, points, faded, last_game_id) per player and colour."""
    game_count = F.col("games")
    rates = {
        "smoothed_winrate": rules.winrate(game_count, F.col("points")),
        "recent_form": rules.form(game_count, F.col("faded")),
    }
    return totals.withColumns(rates).select(schemas.PLAYER_FORM.names)


def current_form(
    games: DataFrame, rules: HistoryConfig = DEFAULT_HISTORY_CONFIG
) -> DataFrame:
    """Compute, per player and colour, the values `with_history` would give their next game."""
    player_games = unpivot_sides(games)
    blocked = Blocks(player_games, PLAYER_COLOR_KEYS, "game_id").assign(player_games)
    sorted_blocks = F.sort_array(
        F.collect_list(F.struct("last_game_id", "games", "faded"))
    )
    totals = (
        _block_totals(blocked, PLAYER_COLOR_KEYS, rules)
        .groupBy(PLAYER_COLOR_KEYS)
        .agg(
            F.sum("games").alias("games"),
            F.sum("points").alias("points"),
            F.max("last_game_id").alias("last_game_id"),
            rules.chain(sorted_blocks).alias("faded"),
        )
    )
    return as_form_table(totals, rules)
