"""Test schema validation, previews, profiles and histograms."""

import pytest

from plyworks.operators import audit
from plyworks.operators.play import game_detail
from plyworks.plans.audits import audit_export, audit_staged
from plyworks.queries.audits import profile_tables
from tests import samples
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize("job", [audit_staged, audit_export])
def test_audit_raises_on_missing_data_files(spark, tmp_path, job):
    for table_name in ("games", "moves", "fact_game"):
        (tmp_path / table_name).mkdir()
        (tmp_path / table_name / "_SUCCESS").touch()
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path))


def test_audit_reports_schema_mismatches(spark, tmp_path):
    data_dir = samples.write_tables(tmp_path, games=[], dim_opening=[], fact_game=[])
    spark.sql("SELECT 1 AS game_id, 0.5D AS clock").write.parquet(f"{data_dir}/moves")
    spark.sql("SELECT 1 AS player_id, 'ann' AS username").write.parquet(
        f"{data_dir}/dim_player"
    )
    with pytest.raises(
        ValueError, match="san: expected string, found none; clock: .* double"
    ):
        audit_staged(spark, data_dir)
    with pytest.raises(ValueError, match="player_id: expected bigint, found int"):
        audit_export(spark, data_dir)


def test_preview_returns_first_rows_with_optional_transpose(spark):
    df = samples.columns(spark, id=[10, 9, 30, 9], name=["c", "b", "d", None])
    assert [tuple(row) for row in audit.preview(df, 3, ["id"]).collect()] == [
        (9, None),
        (9, "b"),
        (10, "c"),
    ]
    assert collect_sorted_rows(audit.preview(df, 3, ["id"], transpose=True)) == [
        ("id", "9", "9", "10"),
        ("name", None, "b", "c"),
    ]


def test_profiles_count_rows_nulls_and_files(spark, odd_tables):
    profiles = profile_tables(spark, odd_tables).collect()
    assert len(profiles) == 26
    for profile in profiles:
        values = [
            row[profile.ordinal - 1] for row in samples.odd_rows()[profile.table_name]
        ]
        is_string = any(isinstance(value, str) for value in values)
        assert profile[3:] == (
            "string" if is_string else "bigint",
            len(values),
            values.count(None),
            1,
        )


def test_histogram_pads_constant_range_and_is_exact_at_int64_bounds(spark):
    constant_df = audit.histogram(samples.columns(spark, x=[7, 7, None]), "x", bins=2)
    assert collect_sorted_rows(constant_df) == [(0, 6.5, 7.0, 0), (1, 7.0, 7.5, 2)]
    extremes_df = audit.histogram(
        samples.columns(spark, x=[-(2**63), -1, 0, 2**63 - 1]), "x"
    )
    assert collect_sorted_rows(extremes_df.filter("n > 0"), "bin") == [
        (0,),
        (24,),
        (25,),
        (49,),
    ]


def test_game_detail_looks_up_game_by_id(spark):
    games_df = samples.make_dataframe(
        spark, "games", [samples.game(1), samples.game(2, "cy")]
    )
    moves = [
        (game_id, 1, "White", "e4", None, 3**n) for game_id in (1, 2) for n in range(30)
    ]
    detail_df = game_detail(
        games_df, samples.make_dataframe(spark, "moves", moves), 2, count=15
    )
    assert collect_sorted_rows(detail_df, "white", "total_plies", "ply") == [
        ("cy", 30, 3**n) for n in range(15)
    ]
