"""End-to-end tests for the training jobs, from input games to evaluation reports."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import Row
from plyworks.operators import metrics
from plyworks.operators.dataset import GameSplit
from plyworks.plans.release import release_model
from plyworks.plans.scoring import score_requests
from plyworks.queries import models
from plyworks.queries.datasets import baseline_report
from plyworks.sources.staged import read_games
from tests import samples

GAMES = samples.random_games(random.Random(5), 2000)


@pytest.fixture
def games(spark):
    return samples.make_dataframe(spark, "games", GAMES)


@pytest.fixture(scope="module")
def yardsticks(spark, large_tables) -> tuple[Row, float]:
    """Return the large tables' baseline report and the holdout log loss of the training class priors."""
    split = GameSplit(read_games(spark, large_tables))
    targets = split.holdout.select("target").collect()
    priors = [split.class_counts[target] / split.train_rows for (target,) in targets]
    assert split.train_rows >= 20_000
    return baseline_report(spark, large_tables).first(), -np.log(priors).mean()


@pytest.mark.parametrize(
    "query", [models.train_minimal_model, models.train_final_model]
)
def test_model_beats_class_priors_and_matches_elo_baseline(
    spark, large_tables, yardsticks, query
):
    (baselines, prior_loss), forecasts_df = yardsticks, query(spark, large_tables)
    holdout_metrics = metrics.forecast_metrics(forecasts_df).first()
    assert holdout_metrics.usable_rows == baselines.holdout_rows
    assert holdout_metrics.log_loss < prior_loss
    assert holdout_metrics.accuracy > baselines.higher_elo_accuracy - 0.01
    assert forecasts_df.filter("abs(p_white + p_black + p_draw - 1) > 1e-12").isEmpty()


def test_every_feature_set_beats_class_priors_and_matches_elo_baseline(
    spark, large_tables, yardsticks
):
    baselines, prior_loss = yardsticks
    results = models.compare_feature_sets(spark, large_tables).collect()
    assert sorted(row.n_features for row in results) == [9, 16, 22]
    assert max(row.log_loss for row in results) < prior_loss
    assert min(row.accuracy for row in results) >= baselines.higher_elo_accuracy - 0.03


def test_balanced_class_weights_trade_accuracy_for_draw_recall(spark, large_tables):
    balanced, unweighted = sorted(
        models.compare_class_weighting(spark, large_tables).collect()
    )
    assert balanced.draws_predicted > unweighted.draws_predicted
    assert balanced.draw_recall > unweighted.draw_recall
    assert balanced.accuracy < unweighted.accuracy


def test_best_tuning_trial_beats_class_priors(spark, large_tables, yardsticks):
    trials = sorted(models.tune_outcome_model(spark, large_tables).collect())
    (best,) = [trial for trial in trials if trial.is_best]
    assert [trial.trial for trial in trials] == list(range(1, 41))
    assert best == min(trials, key=lambda trial: trial.validation_log_loss)
    assert best.holdout_log_loss < yardsticks[1]


def test_linear_baseline_reproduces_training_class_distribution(spark, small_tables):
    forecasts_df = models.train_linear_baseline(spark, small_tables)
    split = GameSplit(read_games(spark, small_tables))
    probability_sums = (
        forecasts_df.filter("split = 'train'")
        .groupBy()
        .sum("p_white", "p_black", "p_draw")
        .first()
    )
    assert forecasts_df.count() == split.clean_rows
    assert dict(enumerate(probability_sums)) == pytest.approx(
        split.class_counts, abs=0.01
    )
