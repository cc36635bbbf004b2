"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names.

A written table cuts lineage, survives the loss of any executor and gives the optimiser a true
size. Nothing is ever removed but the folders and checkpoints that this module itself has made.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plyworks.session import is_local
from plyworks.sources import files

# Small row groups allow parallel reads of a file that had to be written by a single task.
_ROW_GROUP_BYTES = 8 << 20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plyworks-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    scratch_dir = files.join(get_checkpoint_dir(spark), f"plyworks-{uuid.uuid4().hex}")
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Yield a new shared scratch directory and delete it when the `with` block exits."""
    scratch_dir = create_scratch_dir(spark)
    try:
        yield scratch_dir
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@dataclass(frozen=True)
class Materialized:
    """An intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    row_count: int
    measures: dict
    path: str


def materialize(
    rows: DataFrame, scratch_dir: str | None = None, **measures: Column
) -> Materialized:
    """Write rows to Parquet and read them back, computing the `measures` aggregates during the write."""
    spark = rows.sparkSession
    path = files.join(scratch_dir or create_scratch_dir(spark), uuid.uuid4().hex)
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    observed_df = rows.observe(
        observation, F.count("*").alias("row_count"), *metric_exprs
    )
    observed_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    metrics = dict(observation.get)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    return Materialized(materialized_df, metrics.pop("row_count"), metrics, path)


class RollingCache:
    """Caches the latest state RDDs of an iterative job, where each is derived from the previous one.

    Every `interval`-th state is checkpointed to the shared directory, which bounds both lineage and
    recomputation after executor loss. An action must run on each state before the next is cached.
    """

    def __init__(self, spark: SparkSession, interval: int = 12):
        checkpoint_dir = get_checkpoint_dir(spark)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(checkpoint_dir)
        self._spark, self._interval = spark, interval
        self._states_kept = 0
        self._cached: list[RDD] = []
        self._checkpointed: list[RDD] = []

    def __enter__(self) -> "RollingCache":
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)

    def keep(self, state: RDD) -> RDD:
        """Cache the next state and release the earlier states it no longer depends on."""
        self._release(keep=1)
        self._cached.append(state.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self._states_kept += 1
        if self._states_kept % self._interval == 0:
            state.checkpoint()
            self._checkpointed.append(state)
        return state

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            if checkpoint_path := self._checkpointed.pop(0).getCheckpointFile():
                fs, hadoop_path = files.resolve_hadoop_path(
                    self._spark, checkpoint_path
                )
                fs.delete(hadoop_path, True)
