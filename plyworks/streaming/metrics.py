"""Incrementally update each model run's accuracy and log loss as labelled forecasts arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plyworks import schemas
from plyworks.operators.metrics import (
    accuracy,
    forecasts_from_stored,
    log_loss,
    row_counts,
)
from plyworks.streaming.repeats import deduplicate_stream
from plyworks.streaming.runner import Pace
from plyworks.streaming.sinks import KeyedTable, UpsertLog

_TABLES = {"run_metrics": KeyedTable(schemas.RUN_METRICS, ["run_name"])}


def start_metrics_stream(
    spark: SparkSession, forecasts_dir: str, out_dir: str, options: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that deduplicates forecasts and upserts metrics for the affected runs."""
    forecasts = options.watch(spark, forecasts_dir, "scored_games")
    deduplicated = deduplicate_stream(forecasts, ["run_name", "row_no"])
    run_metrics = (
        forecasts_from_stored(deduplicated)
        .groupBy("run_name")
        .agg(*row_counts(), accuracy(), log_loss())
    )
    sink = UpsertLog(spark, out_dir, _TABLES).sink(
        lambda batch_df: {"run_metrics": batch_df}
    )
    return options.start(
        spark, run_metrics.writeStream.outputMode("update").foreachBatch(sink), out_dir
    )


def read_current_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the current per-run metrics written by `start_metrics_stream`."""
    return UpsertLog(spark, out_dir, _TABLES).read("run_metrics")
