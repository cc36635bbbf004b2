"""Test tree ensemble scoring, persistence and feature attribution."""

import math
from collections import defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from plyworks.functions.features import ALL_FEATURES
from plyworks.modeling.model import ATTRIBUTION_COLUMNS, MARGIN_COLUMNS, OutcomeModel
from plyworks.operators import metrics
from plyworks.operators.dataset import GameSplit
from plyworks.plans.evaluation import explain_model
from plyworks.queries.models import (
    explain_saved_model,
    feature_impact_by_class,
    holdout_attributions,
)
from plyworks.sources.staged import read_games
from tests import samples
from tests.compare import assert_dataframes_equal, collect_sorted_rows


def brute_force_shapley(
    nodes: list[tuple], class_no: int, row: dict
) -> dict[str, float]:
    trees = defaultdict(dict)
    for round_no, tree_class, node_no, *node in nodes:
        if tree_class == class_no:
            trees[round_no][node_no] = node
    used_features = {node[0] for tree in trees.values() for node in tree.values()} - {
        "Leaf"
    }

    def compute_expectation(tree: dict, node_no: int, coalition: frozenset) -> float:
        feature, threshold, left, right, missing_left, leaf_value, cover = tree[node_no]
        if feature == "Leaf":
            return leaf_value
        if feature in coalition:
            goes_left = (
                missing_left if row[feature] is None else row[feature] < threshold
            )
            return compute_expectation(tree, left if goes_left else right, coalition)
        return sum(
            tree[n][-1] / cover * compute_expectation(tree, n, coalition)
            for n in (left, right)
        )

    @cache
    def evaluate_coalition(coalition: frozenset) -> float:
        return sum(compute_expectation(tree, 0, coalition) for tree in trees.values())

    shapley_values = dict.fromkeys(ALL_FEATURES, 0.0) | {
        "bias": evaluate_coalition(frozenset())
    }
    for feature in used_features:
        for size in range(len(used_features)):
            for subset in map(frozenset, combinations(used_features - {feature}, size)):
                contribution = evaluate_coalition(
                    subset | {feature}
                ) - evaluate_coalition(subset)
                shapley_values[feature] += contribution / (
                    len(used_features) * math.comb(len(used_features) - 1, size)
                )
    return shapley_values


def test_attributions_match_brute_force_shapley_values(spark, odd_tables):
    rows = GameSplit(read_games(spark, odd_tables)).holdout_matrix().collect()
    attributions = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(holdout_attributions(spark, odd_tables))
    }
    assert len(attributions) == 23 * len(rows)
    assert any(row.base_time is None for row in rows)
    for row in rows:
        for class_no in range(3):
            expected = brute_force_shapley(
                samples.random_model(), class_no, row.asDict()
            )
            actual = {
                feature: attributions[row.game_id, feature][class_no]
                for feature in expected
            }
            assert actual == pytest.approx(expected, abs=1e-12)


def test_attributions_sum_to_margins_and_rank_features(spark, small_tables):
    attributions = holdout_attributions(spark, small_tables).toArrow().to_pandas()
    holdout_df = GameSplit(read_games(spark, small_tables)).holdout_matrix()
    model = OutcomeModel.load(spark, small_tables)
    margins = collect_sorted_rows(
        model.with_margins(holdout_df), "game_id", *MARGIN_COLUMNS
    )
    attribution_sums = attributions.groupby("game_id")[list(ATTRIBUTION_COLUMNS)].sum()
    np.testing.assert_allclose(
        attribution_sums, [row[1:] for row in margins], atol=1e-12
    )

    impacts = (
        attributions[list(ATTRIBUTION_COLUMNS)]
        .abs()
        .sum(axis=1)
        .groupby(attributions.feature)
        .mean()
    )
    ranked_features = sorted(
        impacts.drop("bias").items(), key=lambda item: (-item[1], item[0])
    )
    report = explain_saved_model(spark, small_tables).orderBy("impact_rank").collect()
    assert [tuple(row) for row in report] == [
        (feature, len(margins), pytest.approx(impact), rank, rank <= 16)
        for rank, (feature, impact) in enumerate(ranked_features, start=1)
    ]


def test_sampled_explanation_ranks_unused_features_last_by_name(
    spark, odd_tables, capsys
):
    model = OutcomeModel.load(spark, odd_tables)
    games_df = read_games(spark, odd_tables)
    report = (
        explain_model(model, games_df, sample_size=20).orderBy("impact_rank").collect()
    )
    unused_features = sorted(
        set(ALL_FEATURES) - {node[3] for node in samples.random_model()}
    )
    assert [row[:3] for row in report[-len(unused_features) :]] == [
        (name, 20, 0.0) for name in unused_features
    ]
    assert "brier_white" in capsys.readouterr().err


def test_save_load_round_trip_preserves_features_and_parameters(spark, tmp_path):
    features = ALL_FEATURES[::-1]
    nodes_df = samples.make_dataframe(spark, "model_trees", samples.random_model())
    model = OutcomeModel.from_nodes(nodes_df, features, {"max_depth": 4})
    model.save(spark, str(tmp_path))
    loaded_model = OutcomeModel.load(spark, str(tmp_path))
    assert (loaded_model.features, loaded_model.parameters) == (
        features,
        {"max_depth": 4},
    )

    rng = np.random.default_rng(0)
    feature_values = {
        name: rng.choice([np.nan, -200, 0, 0.4, 700], 300) for name in features
    }
    df = samples.columns(spark, **feature_values)
    assert_dataframes_equal(
        loaded_model.transform(df).drop(*features), model.transform(df).drop(*features)
    )


def test_impact_by_class_equals_mean_absolute_attribution(
    spark, odd_tables, empty_tables
):
    attributions = (
        holdout_attributions(spark, odd_tables).toPandas().set_index("feature")
    )
    impacts = (
        attributions[list(ATTRIBUTION_COLUMNS)]
        .abs()
        .groupby("feature")
        .mean()
        .drop("bias")
    )
    expected = [
        (
            feature,
            class_no,
            len(attributions) / 23,
            -neg_impact,
            impacts.loc[feature].sum(),
            rank,
        )
        for class_no, name in enumerate(ATTRIBUTION_COLUMNS)
        for rank, (neg_impact, feature) in enumerate(
            sorted(zip(-impacts[name], impacts.index)), start=1
        )
    ]
    actual = collect_sorted_rows(feature_impact_by_class(spark, odd_tables))
    assert len(actual) == 66 and actual == list(map(pytest.approx, sorted(expected)))
    assert feature_impact_by_class(spark, empty_tables).collect() == []


def test_load_raises_on_missing_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        OutcomeModel.load(spark, str(tmp_path / "nowhere"))


@pytest.mark.parametrize(
    ("root", "complaint"),
    [
        (("total_moves", 1.0, 1, 1), "unknown features"),
        (("elo_diff", 1.0, 1, 2), "child is missing"),
        (("elo_diff", 1.0, 0, 1), "splits deep"),
    ],
)
def test_rejects_malformed_model(spark, root, complaint):
    leaves = [
        (1, c, n, "Leaf", 0.0, -1, -1, False, 0.0, 1.0)
        for c, n in [(0, 1), (1, 0), (2, 0)]
    ]
    nodes_df = samples.make_dataframe(
        spark, "model_trees", [(1, 0, 0, *root, False, 0.0, 2.0), *leaves]
    )
    with pytest.raises(ValueError, match=complaint):
        OutcomeModel.from_nodes(nodes_df)


def test_forecast_metrics_match_known_values(spark):
    probabilities = [[0.6, 0.3, 0.1], [0.3, 0.6, 0.1], [0.2, 0.7, 0.1], [0.5, 0.3, 0.2]]
    forecasts = zip([0, 0, 1, 2], probabilities)
    scored_df = samples.make_dataframe(
        spark, "scored_games", [(1, "run", 1, *row) for row in forecasts]
    )
    (actual,) = collect_sorted_rows(
        metrics.forecast_metrics(metrics.forecasts_from_stored(scored_df))
    )
    assert actual == pytest.approx(
        (4, 0, 0.5, 0.388889, 0.920228, 0, 0, 0.235, 0.1575), abs=1e-6
    )
