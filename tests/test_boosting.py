"""Test the distributed learners against single-machine reference implementations."""

from dataclasses import replace

import numpy as np
import pytest

from plyworks.functions.forecasts import PROBABILITY_COLUMNS
from plyworks.modeling import trees
from plyworks.modeling.linear import MultinomialLogit
from plyworks.operators.metrics import log_loss
from tests import samples

FEATURES = ("a", "b", "c", "twice_a", "constant")


def example(num_rows: int = 900) -> tuple[np.ndarray, np.ndarray]:
    """Generate synthetic features and targets.

    Features have low cardinality, so binning is lossless, and include some missing values.
    """
    rng = np.random.default_rng(1)
    a, b, c = rng.integers(-6, 7, (3, num_rows)).astype(float)
    c[rng.random(num_rows) < 0.2] = np.nan
    logits = np.stack([a / 3, a * b / 10, np.where(np.isnan(c), 1.5, c / 5 - 1)])
    targets = (logits + rng.gumbel(size=logits.shape)).argmax(axis=0)
    return np.stack([a, b, c, 2 * a, np.ones(num_rows)]), targets


def make_training_df(spark, features, targets):
    feature_columns = dict(zip(FEATURES, features))
    return samples.columns(
        spark, id=range(len(targets)), target=np.int32(targets), **feature_columns
    )


def predict_margins(model, features) -> np.ndarray:
    return trees.margins(model.trees, features)


def gradients(margins, targets, params):
    probs = trees.softmax(margins)
    weights = np.take(params.class_weights, targets)
    return weights * (probs - np.eye(3)[targets].T), weights * 2 * probs * (1 - probs)


def newton_step(grad, hess, params) -> float:
    thresholded_grad = np.sign(grad.sum()) * max(abs(grad.sum()) - params.reg_alpha, 0)
    return -thresholded_grad / (hess.sum() + params.reg_lambda)


def greedy_tree(features, grad, hess, node_mask, max_depth, params) -> np.ndarray:
    """Fit one exact greedy tree and return its contribution to each row's margin."""

    def score(mask):
        return newton_step(grad[mask], hess[mask], params) ** 2 * (
            hess[mask].sum() + params.reg_lambda
        )

    best_gain, best_split = params.gamma, None
    for values in features if max_depth else []:
        for threshold in np.unique(values[~np.isnan(values)]):
            for left in (
                node_mask & (values < threshold),
                node_mask & ~(values >= threshold),
            ):
                right = node_mask & ~left
                gain = score(left) + score(right) - score(node_mask)
                meets_min_weight = (
                    min(hess[left].sum(), hess[right].sum()) >= params.min_child_weight
                )
                if meets_min_weight and gain > best_gain + 1e-9:
                    best_gain, best_split = gain, (left, right)
    if best_split is None:
        return (
            node_mask
            * params.learning_rate
            * newton_step(grad[node_mask], hess[node_mask], params)
        )
    return sum(
        greedy_tree(features, grad, hess, mask, max_depth - 1, params)
        for mask in best_split
    )


def test_linear_fit_reaches_optimum_with_outliers_and_collinear_features(spark):
    features, targets = example()
    design_matrix = np.vstack([np.ones(len(targets)), np.nan_to_num(features[:3]) / 4])
    coefficients = np.zeros((3, 4))
    for _ in range(3000):
        coefficients -= (
            (trees.softmax(coefficients @ design_matrix) - np.eye(3)[targets].T)
            @ design_matrix.T
            / 900
        )

    # The optimal model classifies this outlier correctly, so adding it does not shift the optimum.
    features_with_outlier = np.column_stack([features, [1e8, 0, 0, 2e8, 1]])
    train_df = (
        make_training_df(spark, features_with_outlier, np.append(targets, 0))
        .replace(np.nan, None)
        .repartition(3)
    )
    forecasts = (
        MultinomialLogit(FEATURES)
        .fit(train_df)
        .transform(train_df)
        .orderBy("id")
        .toArrow()
    )
    actual = np.stack([forecasts[name] for name in PROBABILITY_COLUMNS])
    np.testing.assert_allclose(
        actual[:, :-1], trees.softmax(coefficients @ design_matrix), atol=1e-4
    )


def test_linear_fit_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not settle"):
        MultinomialLogit(FEATURES, max_steps=1).fit(make_training_df(spark, *example()))
