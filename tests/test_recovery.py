"""Tests for fault tolerance: task retries and the shared checkpoint directory required on a cluster."""

import numpy as np
import pytest
from plyworks.operators.dataset import GameSplit
from plyworks.queries import dumps
from plyworks.queries.datasets import DESIGN_MATRIX_SQL
from plyworks.sources import scratch
from plyworks.sources.staged import read_games
from plyworks.sources.tables import read_table
from tests.compare import assert_matches_sql
from tests.faults import fail_each_task_once


def test_row_count_does_not_double_count_retried_tasks(spark):
    assert (
        scratch.materialize(fail_each_task_once(spark.range(0, 100, 1, 3))).row_count
        == 100
    )


def test_design_matrix_is_correct_after_task_retries(spark, odd_tables):
    split = GameSplit(fail_each_task_once(read_games(spark, odd_tables)))
    assert_matches_sql(split.matrix(), DESIGN_MATRIX_SQL, odd_tables)


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(spark)
