"""Tests for versioned table directories, snapshots and scratch storage."""

from pathlib import Path

import pandas as pd
import pytest

from plyworks.operators.star import build_game_features
from plyworks.sources import files, scratch
from plyworks.sources.plain import ADD, PlainTables
from plyworks.sources.tables import TableFolder
from tests import samples
from tests.compare import collect_sorted_rows
from tests.faults import stopped_before_publishing


def features(spark, *game_ids):
    games_df = samples.make_dataframe(
        spark, "games", [samples.game(game_id) for game_id in game_ids]
    )
    return build_game_features(games_df, samples.make_dataframe(spark, "moves", []))


def test_readers_see_latest_published_version(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path / "star [1]"))
    old_df, unpublished_df, new_df = (
        samples.make_dataframe(spark, "dim_player", [(1, name)]) for name in "abc"
    )
    with pytest.raises(FileNotFoundError):
        folder.current().read("dim_player")

    first_snapshot = folder.publish(dim_player=old_df)
    with stopped_before_publishing("star [1]"):
        folder.publish(dim_player=unpublished_df)
    assert collect_sorted_rows(folder.current().read("dim_player")) == [(1, "a")]

    folder.publish(dim_player=new_df)
    assert collect_sorted_rows(folder.current().read("dim_player")) == [(1, "c")]
    assert collect_sorted_rows(first_snapshot.read("dim_player")) == [(1, "a")]


@pytest.mark.parametrize("moves_done", [0, 2, 5, 7])
def test_commit_interrupted_during_file_moves_is_rolled_forward(
    spark, tmp_path, monkeypatch, moves_done
):
    def make_players(*ids: int):
        return spark.range(min(ids), max(ids) + 1, 1, len(ids)).selectExpr(
            "id AS player_id"
        )

    store = PlainTables(spark, str(tmp_path / "star [1]")).replace(
        dim_player=make_players(1, 2)
    )
    with store.change(ADD) as change:
        change.write(dim_player=make_players(3))
    assert collect_sorted_rows(store.brought_by(change, "dim_player")) == [(3, None)]
    allowed_moves = iter(range(moves_done))
    original_move_into = files.move_into

    def failing_move_into(spark, paths, *args):
        for path in paths:
            if next(allowed_moves, None) is None:
                raise InterruptedError("stopped by the test")
            original_move_into(spark, [path], *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move_into", failing_move_into)
        store.replace(dim_player=make_players(7, 8, 9))
    table_dir = Path(PlainTables(spark, store.path).table_path("dim_player"))
    assert sorted(pd.read_parquet(table_dir)["player_id"]) == [7, 8, 9]
    assert (table_dir / "_SUCCESS").exists()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_with_workspace(spark):
    with scratch.workspace(spark) as workspace_dir:
        table = scratch.materialize(spark.range(5), workspace_dir)
        assert table.path.startswith(scratch.get_checkpoint_dir(spark))
        assert table.row_count == table.rows.count() == 5
    assert not files.exists(spark, workspace_dir)
    assert files.exists(spark, scratch.get_checkpoint_dir(spark))


def test_iterative_state_recovers_from_checkpoint_after_cache_loss(spark):
    with scratch.RollingCache(spark, interval=3) as cache:
        state_rdd = spark.sparkContext.parallelize([0, 100], 2)
        for _ in range(8):
            state_rdd = cache.keep(state_rdd.map(lambda value: value + 1))
            state_rdd.count()
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        assert state_rdd.collect() == [8, 108]
        assert b"ReliableCheckpointRDD" in state_rdd.toDebugString()
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    assert not list(checkpoint_dir.glob("rdd-*"))
