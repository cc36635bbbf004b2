"""Incrementally update each player's win rate and form from games that may arrive out of order.

Game counts and points are additive. Form is order-dependent, but only a player's most recent games
carry significant weight, so those are stored in the player's state. A late-arriving game is either
merged into them in order or is too old to affect form.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructField, StructType

from plyworks import schemas
from plyworks.operators.dataset import labelled_games
from plyworks.operators.history import (
    DEFAULT_HISTORY_CONFIG,
    PLAYER_COLOR_KEYS,
    as_form_table,
    unpivot_sides,
)
from plyworks.operators.ordering import BLOCK_COLUMN, Blocks
from plyworks.streaming.runner import Pace
from plyworks.streaming.sinks import KeyedTable, UpsertLog

_RECENT_GAME_SCHEMA = StructType(
    [schemas.GAMES["game_id"], schemas.PLAYER_FORM["points"]]
)
_STATE_SCHEMA = StructType(
    [
        *(
            schemas.PLAYER_FORM[name]
            for name in (*PLAYER_COLOR_KEYS, "games", "points")
        ),
        StructField("recent", ArrayType(_RECENT_GAME_SCHEMA)),
    ]
)
_TABLES = {"player_form": KeyedTable(_STATE_SCHEMA, PLAYER_COLOR_KEYS)}


def _most_recent_games(games: Column) -> Column:
    return F.slice(
        F.sort_array(games, asc=False), 1, DEFAULT_HISTORY_CONFIG.horizon
    ).alias("recent")


def start_form_stream(
    spark: SparkSession, games_dir: str, out_dir: str, options: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that upserts state for only the players who appear in each micro-batch."""
    upsert_log = UpsertLog(spark, out_dir, _TABLES)

    def build_upserts(batch_df: DataFrame) -> dict[str, DataFrame]:
        batch_state = (
            Blocks(batch_df, PLAYER_COLOR_KEYS, "game_id")
            .assign(batch_df)
            .groupBy(*PLAYER_COLOR_KEYS, BLOCK_COLUMN)
            .agg(
                F.count("*").alias("games"),
                F.sum("points").alias("points"),
                _most_recent_games(F.collect_list(F.struct(_RECENT_GAME_SCHEMA.names))),
            )
            .drop(BLOCK_COLUMN)
        )
        existing_state = upsert_log.read("player_form", matching=batch_df)
        merged_state = (
            batch_state.unionByName(existing_state)
            .groupBy(PLAYER_COLOR_KEYS)
            .agg(
                F.sum("games").alias("games"),
                F.sum("points").alias("points"),
                _most_recent_games(F.flatten(F.collect_list("recent"))),
            )
        )
        return {"player_form": merged_state}

    player_games = unpivot_sides(
        labelled_games(options.watch(spark, games_dir, "games"))
    )
    return options.start(
        spark,
        player_games.writeStream.foreachBatch(upsert_log.sink(build_upserts)),
        out_dir,
    )


def read_current_form(spark: SparkSession, out_dir: str) -> DataFrame:
    """Build the current player form table from the state written by `start_form_stream`."""
    decayed_points = F.aggregate(
        F.reverse("recent.points"),
        F.lit(0.0),
        lambda acc, points: acc * DEFAULT_HISTORY_CONFIG.decay + points,
    )
    state = UpsertLog(spark, out_dir, _TABLES).read("player_form")
    last_game_id = F.get("recent.game_id", 0)
    return as_form_table(
        state.withColumns({"faded": decayed_points, "last_game_id": last_game_id})
    )
