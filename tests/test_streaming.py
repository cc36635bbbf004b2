"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
import time
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plyworks import schemas
from plyworks.operators.metrics import forecast_metrics, forecasts_from_stored
from plyworks.operators.star import build_star_schema, build_game_features
from plyworks.queries.datasets import PLAYER_FORM_SQL
from plyworks.queries.pairings import HOURLY_QUALITY_SQL, score_pairings
from plyworks.sources.staged import StagedStore
from plyworks.sources.tables import read_table
from plyworks.streaming import dumps, form, metrics, requests, star
from plyworks.streaming.runner import Pace
from plyworks.streaming.sinks import KeyedTable, UpsertLog
from tests import samples
from tests.compare import (
    assert_matches_sql,
    assert_dataframes_equal,
    collect_sorted_rows,
)
from tests.faults import stopped_after_publishing, stopped_before_publishing
from tests.samples import pgn, write_dump


def backdate(path: str | Path, years: int = 1) -> None:
    """Backdate a file's access and modification times to simulate a file moved from an archive."""
    mtime = time.time() - years * 365 * 24 * 3600
    os.utime(path, (mtime, mtime))


def write_input_batch(
    root: Path, tables: dict[str, list[tuple]], batch_index: int
) -> None:
    """Write half of each table's rows to its input directory, backdating the second batch by a year."""
    for table, rows in tables.items():
        (root / table).mkdir(exist_ok=True)
        pq.write_table(
            samples.make_arrow_table(table, rows[batch_index::2]),
            root / table / f"{batch_index}.parquet",
        )
        backdate(root / table / f"{batch_index}.parquet", years=batch_index)


def run_with_restarts(
    start_stream: Callable, root: Path, tables: dict[str, list[tuple]]
) -> None:
    """Stream two input batches, interrupting the first once before and once just after it is published."""
    write_input_batch(root, tables, 0)
    for inject_failure in (stopped_before_publishing, stopped_after_publishing):
        with inject_failure("out"):
            start_stream().awaitTermination()
    write_input_batch(root, tables, 1)
    start_stream().awaitTermination()


def odd(*tables: str) -> dict[str, list[tuple]]:
    return {table: samples.odd_rows()[table] for table in tables}


def test_dumps_are_staged_exactly_once_regardless_of_arrival_order(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    write_dump(
        landing_dir / "b.pgn.zst", pgn("b1") + pgn("cut", "1. e4") + pgn("b2", "*")
    )
    with stopped_after_publishing("out"):
        dumps.start_dump_ingestion(
            spark, str(landing_dir), output_dir
        ).awaitTermination()
    backdate(write_dump(landing_dir / "a.pgn", pgn("a1") * 2))
    dumps.start_dump_ingestion(
        spark, str(landing_dir), output_dir, Pace(files_per_batch=1)
    ).awaitTermination()

    store = StagedStore(spark, output_dir)
    assert collect_sorted_rows(
        dumps.games_by_dump(store), "dump_name", "game_no", "white", "total_moves"
    ) == [
        ("a.pgn", 1, "a1", 2),
        ("a.pgn", 2, "a1", 2),
        ("b.pgn.zst", 1, "b1", 2),
        ("b.pgn.zst", 2, "b2", None),
    ]
    assert collect_sorted_rows(store.games(), "game_id") == [(1,), (2,), (3,), (4,)]
    assert store.read("rejects").count() == 1


def test_star_schema_handles_late_arriving_games_and_moves(spark, odd_tables, tmp_path):
    dirs = [str(tmp_path / name) for name in ("games", "moves", "out")]
    run_with_restarts(
        lambda: star.start_star_stream(spark, *dirs), tmp_path, odd("games", "moves")
    )

    games_df, moves_df = (
        read_table(spark, odd_tables, table) for table in ("games", "moves")
    )
    expected = build_star_schema(
        games_df, build_game_features(games_df, moves_df)
    ).tables()
    for table, actual_df in star.read_current_star(spark, dirs[-1]).tables().items():
        assert_dataframes_equal(actual_df, expected[table])


def test_form_follows_game_order_not_arrival_order(spark, tmp_path):
    results = [samples.RESULTS[n * n % 7 % 3] for n in range(900)]
    long_history = [
        samples.game(n, "hub", result=r) for n, r in enumerate(results, start=100)
    ]
    tables = {"games": samples.odd_rows()["games"] + long_history}
    dirs = [str(tmp_path / name) for name in ("games", "out")]
    run_with_restarts(lambda: form.start_form_stream(spark, *dirs), tmp_path, tables)
    full_input_dir = samples.write_tables(tmp_path / "whole", **tables)
    assert_matches_sql(
        form.read_current_form(spark, dirs[-1]), PLAYER_FORM_SQL, full_input_dir
    )


def test_each_request_is_scored_exactly_once(spark, odd_tables, tmp_path):
    dirs = [str(tmp_path / name) for name in ("pairings", "out")]
    for batch_index in (0, 1):
        write_input_batch(tmp_path, odd("pairings"), batch_index)
        requests.start_scoring_stream(spark, odd_tables, *dirs).awaitTermination()
    expected_df = (
        score_pairings(spark, odd_tables).select(schemas.ANSWERS.names).distinct()
    )
    assert_dataframes_equal(requests.answers(spark, dirs[-1]), expected_df)


def test_request_quality_is_aggregated_by_utc_hour(
    spark, configure, odd_tables, tmp_path
):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    dirs = [str(tmp_path / name) for name in ("pairings", "out")]
    run_with_restarts(
        lambda: requests.start_quality_stream(spark, *dirs), tmp_path, odd("pairings")
    )

    assert_matches_sql(
        requests.read_current_quality(spark, dirs[-1]), HOURLY_QUALITY_SQL, odd_tables
    )
    null_timestamp_df = (
        read_table(spark, odd_tables, "pairings")
        .filter(F.isnull("requested_at"))
        .distinct()
    )
    assert_dataframes_equal(
        requests.untimed_requests(spark, dirs[-1]), null_timestamp_df
    )


def test_metrics_stream_deduplicates_forecasts(spark, odd_tables, tmp_path):
    dirs = [str(tmp_path / name) for name in ("scored_games", "out")]
    run_with_restarts(
        lambda: metrics.start_metrics_stream(spark, *dirs),
        tmp_path,
        odd("scored_games"),
    )
    deduplicated_df = forecasts_from_stored(
        read_table(spark, odd_tables, "scored_games").distinct()
    )
    expected_df = forecast_metrics(deduplicated_df, ["run_name"]).select(
        schemas.RUN_METRICS.names
    )
    assert_dataframes_equal(metrics.read_current_metrics(spark, dirs[-1]), expected_df)


def test_upsert_log_compaction_preserves_rows_and_bounds_layer_count(spark, tmp_path):
    tables = {"names": KeyedTable(schemas.DIM_PLAYER, ["player_id"], id_range=100)}
    log = UpsertLog(spark, str(tmp_path), tables)
    upsert_batch = log.sink(lambda df: {"names": df})
    expected = {}
    for batch_id in range(7):
        changes = {batch_id % 4: f"batch {batch_id}", 10 + batch_id: None}
        upsert_batch(
            samples.make_dataframe(spark, "dim_player", list(changes.items())), batch_id
        )
        expected |= changes
        assert collect_sorted_rows(log.read("names")) == sorted(expected.items())
        assert len({Path(path).parent for path in log.read("names").inputFiles()}) <= 3
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        upsert_batch(samples.make_dataframe(spark, "dim_player", []), 0)


def test_single_game_batch_reads_and_writes_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    dirs = [str(tmp_path / name) for name in ("games", "out")]
    initial_games = [samples.game(n, f"white{n}", f"black{n}") for n in range(400)]
    write_input_batch(tmp_path, {"games": initial_games}, 0)
    form.start_form_stream(spark, *dirs).awaitTermination()

    original_scan = UpsertLog._scan
    scanned_partitions = []

    def recording_scan(log, table, layers):
        scanned_partitions.extend(Path(path).name for path, _ in layers)
        return original_scan(log, table, layers)

    monkeypatch.setattr(UpsertLog, "_scan", recording_scan)
    write_input_batch(
        tmp_path, {"games": [None, samples.game(999, "white0", "black2")]}, 1
    )
    form.start_form_stream(spark, *dirs).awaitTermination()

    initial_files, update_files = (
        list(v.glob("*/*/*.parquet")) for v in sorted(tmp_path.glob("out/v*"))
    )
    assert (
        len(initial_files) == 8
        and sum(pq.read_metadata(path).num_rows for path in update_files) == 2
    )
    assert set(scanned_partitions) == {path.parent.name for path in update_files}
