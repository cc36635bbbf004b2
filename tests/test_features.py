"""Test row-level features, history features, the time-based split and sampling."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from plyworks.functions.features import ALL_FEATURES, DERIVED_FEATURES, HISTORY_FEATURES
from plyworks.operators.dataset import (
    GameSplit,
    align_columns,
    fit_levels,
    labelled_games,
    with_features,
)
from plyworks.operators.history import HistoryConfig, current_form, with_history
from plyworks.operators.ordering import MIN_BLOCK_ROWS_SETTING
from plyworks.operators.sampling import sample_rows
from plyworks.queries.datasets import baseline_report, sample_games
from plyworks.sources.staged import read_games
from tests import samples
from tests.compare import assert_dataframes_equal, collect_sorted_rows
from tests.samples import RESULTS, game


def labelled(spark, games):
    return labelled_games(samples.make_dataframe(spark, "games", games))


def test_derived_features_match_known_values(spark):
    (row,) = with_features(
        labelled(spark, [game(1, elos=(1700, 1500))]), DERIVED_FEATURES, []
    ).collect()
    assert tuple(row) == pytest.approx(
        (200, 1600, 1, 0.759747, 1, 420, 0.398671), abs=1e-6
    )


def test_history_matches_known_values_and_ignores_other_color(spark):
    results = ["1-0", "0-1", "1/2-1/2", "1-0", "0-1"]
    games = [game(10 * n, result=r) for n, r in enumerate(results)] + [
        game(15, "bob", "ann")
    ]
    history_df = with_history(labelled(spark, games)).where("white = 'ann'")
    actual = collect_sorted_rows(
        history_df, "white_games_prior", "white_smoothed_winrate", "white_recent_form"
    )
    games_prior, winrate, recent_form = zip(*actual)
    assert games_prior == (0, 1, 2, 3, 4)
    assert winrate == pytest.approx((0.5, 0.52381, 0.5, 0.5, 0.520833), abs=1e-6)
    assert recent_form == pytest.approx((0.5, 1, 0.45, 0.4701, 0.644678), abs=1e-6)


@pytest.mark.parametrize(
    ("span", "least_block"), [(10, 8), (10, 10**9), (2, 8), (100, 8)]
)
def test_recent_form_matches_pandas_ewm_over_long_history(
    spark, configure, span, least_block
):
    configure(MIN_BLOCK_ROWS_SETTING, least_block)
    points = pd.Series(random.Random(1).choices([1, 0, 0.5], k=9000))
    games_df = labelled(
        spark,
        [game(n, result=RESULTS[[1, 0, 0.5].index(x)]) for n, x in points.items()],
    )
    config = HistoryConfig(form_span=span)
    ewma = points.ewm(span=span).mean()

    history = with_history(games_df, config).orderBy("game_id").toArrow()
    np.testing.assert_allclose(
        history["white_recent_form"], [0.5, *ewma[:-1]], rtol=0, atol=1e-12
    )
    np.testing.assert_array_equal(
        history["white_points_prior"], points.cumsum() - points
    )
    latest_form = current_form(games_df, config).where("color = 'White'").first()
    assert latest_form.recent_form == pytest.approx(ewma.iloc[-1], abs=1e-12)


@pytest.mark.parametrize(
    ("first", "least_block"), [(0, 8), (333, 8), (333, 10**9), (599, 8)]
)
def test_history_for_latest_games_matches_full_computation(
    spark, configure, first, least_block
):
    configure(MIN_BLOCK_ROWS_SETTING, least_block)
    rows = samples.random_games(random.Random(3), 600)
    games_df = labelled(spark, rows)
    is_latest = F.col("game_id") >= rows[first][0]
    assert_dataframes_equal(
        with_history(games_df, latest=is_latest),
        with_history(games_df).where(is_latest),
    )


def test_training_and_holdout_games_are_each_shuffled_once_per_side(
    spark, configure, small_tables
):
    configure(MIN_BLOCK_ROWS_SETTING, 10**9)
    holdout_df = GameSplit(read_games(spark, small_tables)).holdout_matrix()
    plan = holdout_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 4


def test_result_does_not_leak_into_own_or_earlier_features(spark):
    games = samples.random_games(random.Random(2), 200)

    def collect_features(result: str) -> list[tuple]:
        modified_games = [
            *games[:100],
            game(games[100][0], "hub", "hub", result),
            *games[101:],
        ]
        return collect_sorted_rows(
            with_features(
                labelled(spark, modified_games), HISTORY_FEATURES, ["game_id"]
            )
        )

    win_features = collect_features("1-0")
    loss_features = collect_features("0-1")
    assert win_features[:101] == loss_features[:101]
    assert win_features[101:] != loss_features[101:]


@pytest.mark.parametrize("column", ["total_moves", "opening", "eco"])
def test_rejects_post_game_columns_as_features(spark, column):
    with pytest.raises(ValueError, match=column):
        with_features(labelled(spark, [game(1)]), [*ALL_FEATURES, column], [])


def test_one_hot_levels_are_fitted_on_training_games_only(spark):
    time_controls = ["60+0", "600+0", "-"] * 3 + ["300+0"]
    games = [
        game(game_id, control=control) for game_id, control in enumerate(time_controls)
    ]
    split = GameSplit(samples.make_dataframe(spark, "games", games))
    assert fit_levels(split.train, "game_category") == ["Rapid", "Untimed"]


def test_aligns_columns_to_training_order(spark):
    aligned_df = align_columns(
        samples.columns(spark, b=[2], extra=[9], a=[1]), ["a", "absent", "b"]
    )
    assert (aligned_df.columns, collect_sorted_rows(aligned_df)) == (
        ["a", "absent", "b"],
        [(1, 0, 2)],
    )


def test_time_split_uses_predicate_pushdown(spark, small_tables):
    holdout_df = GameSplit(read_games(spark, small_tables)).holdout.select("game_id")
    plan = holdout_df._jdf.queryExecution().executedPlan()
    assert "Exchange" not in plan.toString()
    scan = plan.collectLeaves().head()
    assert "GreaterThanOrEqual(game_id" in scan.metadata().apply("PushedFilters")


def test_single_game_yields_empty_training_set(spark, tmp_path):
    report_df = baseline_report(spark, samples.write_tables(tmp_path, games=[game(1)]))
    assert collect_sorted_rows(report_df) == [
        (1, 1, 0, 0.0, 1.0, 0.0, 0.0, 0, 1, None, None, None)
    ]


def test_sample_is_exact_uniform_and_independent_of_partitioning(spark, large_tables):
    games_df = read_games(spark, large_tables)
    sampled_rows = collect_sorted_rows(sample_games(spark, large_tables))
    assert len(set(sampled_rows)) == 10_000
    assert sampled_rows == collect_sorted_rows(
        sample_rows(games_df.repartition(7).orderBy(F.rand(1)), "game_id")
    )

    all_ids = [game_id for (game_id,) in collect_sorted_rows(games_df, "game_id")]
    deciles = (
        10 * np.searchsorted(all_ids, [row[0] for row in sampled_rows]) // len(all_ids)
    )
    np.testing.assert_allclose(np.bincount(deciles) / 10_000, 0.1, atol=0.01)


def test_sample_depends_on_seed_and_is_capped_at_row_count(spark):
    df = spark.range(100)
    first_sample, second_sample = (
        collect_sorted_rows(sample_rows(df, "id", 10, seed)) for seed in (1, 2)
    )
    assert first_sample != second_sample
    assert [sample_rows(df, "id", size).count() for size in (1, 99, 500)] == [
        1,
        99,
        100,
    ]
