"""Incrementally update the star schema as games and moves arrive separately and in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plyworks import schemas
from plyworks.operators.star import StarSchema, build_star_schema, with_pregame_columns
from plyworks.streaming.runner import Pace
from plyworks.streaming.sinks import KeyedTable, UpsertLog

_DIMENSIONS = {
    "dim_player": KeyedTable(schemas.DIM_PLAYER, ["username"]),
    "dim_opening": KeyedTable(schemas.DIM_OPENING, ["eco", "opening"]),
}
_TABLES = _DIMENSIONS | {
    "fact_game": KeyedTable(schemas.FACT_GAME, ["game_id"], 1 << 20)
}


def start_star_stream(
    spark: SparkSession,
    games_dir: str,
    moves_dir: str,
    out_dir: str,
    options: Pace = Pace(),
) -> StreamingQuery:
    """Start a stream that upserts a game's fact row whenever the game or more of its moves arrive.

    Both inputs feed one aggregation by game_id, whose state holds the game record, once received,
    and its move count. Moves are pre-aggregated before the shuffle and are never stored.
    """
    upsert_log = UpsertLog(spark, out_dir, _TABLES)

    def compute_changes(batch_df: DataFrame) -> dict[str, DataFrame]:
        games_df = batch_df.select("game.*", F.nullifzero("plies").alias("total_moves"))
        changes = build_star_schema(games_df, with_pregame_columns(games_df)).tables()
        for table, spec in _DIMENSIONS.items():
            existing_df = upsert_log.read(table, matching=changes[table])
            changes[table] = changes[table].join(existing_df, spec.keys, "anti")
        return changes

    games_df = options.watch(spark, games_dir, "games").select(
        "game_id", F.struct("*").alias("game")
    )
    moves_df = options.watch(spark, moves_dir, "moves").select("game_id")
    updated_games_df = (
        games_df.unionByName(moves_df, allowMissingColumns=True)
        .groupBy("game_id")
        .agg(
            F.first("game", ignorenulls=True).alias("game"),
            F.count_if(F.isnull("game")).alias("plies"),
        )
        .filter(F.isnotnull("game"))
    )
    writer = updated_games_df.writeStream.outputMode("update").foreachBatch(
        upsert_log.sink(compute_changes)
    )
    return options.start(spark, writer, out_dir)


def read_current_star(spark: SparkSession, out_dir: str) -> StarSchema:
    """Read the latest star schema snapshot published by `start_star_stream`."""
    return StarSchema(*map(UpsertLog(spark, out_dir, _TABLES).read, _TABLES))
