"""Streaming scoring and data quality monitoring of pairing requests, deduplicated across retries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plyworks import schemas
from plyworks.operators.requests import hourly_quality
from plyworks.plans.scoring import score_requests
from plyworks.sources import files
from plyworks.sources.tables import read_parquet
from plyworks.streaming.repeats import deduplicate_stream
from plyworks.streaming.runner import Pace
from plyworks.streaming.sinks import KeyedTable, UpsertLog

_QUALITY_TABLES = {
    "hourly_quality": KeyedTable(schemas.HOURLY_QUALITY, ["hour_start"]),
    "untimed_requests": KeyedTable(schemas.PAIRINGS, ["request_id"]),
}


def _read_deduplicated_requests(
    spark: SparkSession, requests_dir: str, options: Pace
) -> DataFrame:
    return deduplicate_stream(
        options.watch(spark, requests_dir, "pairings"), ["request_id"]
    )


def start_scoring_stream(
    spark: SparkSession,
    model_path: str,
    requests_dir: str,
    out_dir: str,
    options: Pace = Pace(),
) -> StreamingQuery:
    """Append one forecast per request to the `answers` table using Spark's exactly-once file sink."""
    scored = score_requests(
        model_path, _read_deduplicated_requests(spark, requests_dir, options)
    )
    writer = scored.select(schemas.ANSWERS.names).writeStream.format("parquet")
    return options.start(
        spark, writer.option("path", files.join(out_dir, "answers")), out_dir
    )


def answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the forecasts written so far by `start_scoring_stream`."""
    return read_parquet(spark, [files.join(out_dir, "answers")], schemas.ANSWERS)


def start_quality_stream(
    spark: SparkSession, requests_dir: str, out_dir: str, options: Pace = Pace()
) -> StreamingQuery:
    """Count requests with defaulted or clipped values per hour; quarantine any without a timestamp."""
    upsert_log = UpsertLog(spark, out_dir, _QUALITY_TABLES)

    def build_upserts(batch_df: DataFrame) -> dict[str, DataFrame]:
        batch_counts = hourly_quality(batch_df.dropna(subset="requested_at"))
        existing_counts = upsert_log.read("hourly_quality", matching=batch_counts)
        sum_exprs = [F.sum(name).alias(name) for name in batch_counts.columns[1:]]
        return {
            "hourly_quality": batch_counts.union(existing_counts)
            .groupBy("hour_start")
            .agg(*sum_exprs),
            "untimed_requests": batch_df.filter(F.isnull("requested_at")),
        }

    writer = _read_deduplicated_requests(spark, requests_dir, options).writeStream
    return options.start(
        spark, writer.foreachBatch(upsert_log.sink(build_upserts)), out_dir
    )


def read_current_quality(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the current hourly data quality counts written by `start_quality_stream`."""
    return UpsertLog(spark, out_dir, _QUALITY_TABLES).read("hourly_quality")


def untimed_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the requests that `start_quality_stream` quarantined for having no timestamp."""
    return UpsertLog(spark, out_dir, _QUALITY_TABLES).read("untimed_requests")
