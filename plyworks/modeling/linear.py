"""Unregularised multinomial logistic regression, used as a baseline for the tree models.

A corrupt rating can be millions of times larger than the rest, and several features are exact sums
of others. After standardisation the valid ratings are then nearly constant, and a first-order
solver such as MLlib's stops before reaching the optimum. Newton's method is scale-invariant.
Each task reduces its rows to a small triangular factor of the Hessian (tall-skinny QR), which
preserves twice as many significant digits as summing the Hessian directly.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.features import check_no_leakage
from plyworks.functions.forecasts import forecast_columns
from plyworks.modeling.model import MARGIN_COLUMNS
from plyworks.modeling.trees import as_matrix, softmax

# Multiples of the Newton step that the line search evaluates in a single pass.
_STEP_SIZES = np.concatenate([[0.0], 2.0 ** np.arange(5, -36, -1)])
_FAN_IN = 64


def _inputs(features: Sequence[str]) -> list[str]:
    """Return SQL expressions for the intercept and each feature, replacing null and NaN with 0."""
    return ["1D", *(f"ifnull(nanvl(double(`{name}`), 0D), 0D)" for name in features)]


class LinearModel(Model):
    """A model with class margins linear in the features; `transform` adds the forecast columns."""

    def __init__(self, features: Sequence[str], coefficients: np.ndarray):
        super().__init__()
        self.features = tuple(features)
        self.coefficients = coefficients

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = _inputs(self.features)
        margins = {
            name: F.expr(" + ".join(f"{c:.17e} * {x}" for c, x in zip(row, inputs)))
            for name, row in zip(MARGIN_COLUMNS, self.coefficients)
        }
        forecast = forecast_columns([F.col(name) for name in MARGIN_COLUMNS])
        return dataset.withColumns(margins).withColumns(forecast).drop(*MARGIN_COLUMNS)


def _as_batches(df: DataFrame, features: Sequence[str]) -> RDD:
    """Convert a DataFrame to (targets, inputs) batches, with inputs of shape (n_inputs, n_rows)."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets, *columns = batch.columns
            pair = targets.to_numpy(), as_matrix(columns)
            yield pa.record_batch({"packed": [pickle.dumps(pair)]})

    inputs = [f"{sql} AS input_{i}" for i, sql in enumerate(_inputs(features))]
    serialized = df.selectExpr("target", *inputs).mapInArrow(
        serialize_batches, "packed binary"
    )
    return serialized.rdd.map(lambda row: pickle.loads(row.packed))


def _tree_reduce(rdd: RDD, combine: Callable):
    depth = math.ceil(math.log(max(rdd.getNumPartitions(), 2), _FAN_IN))
    return rdd.treeReduce(combine, depth)


def _newton_step(batches: RDD, coefficients: np.ndarray) -> np.ndarray:
    """Compute the Newton step for the first two classes in one pass. The third is fixed at zero."""

    def compute_gradient_and_factor(batch: tuple) -> tuple:
        targets, inputs = batch
        p_white, p_black, p_draw = softmax(coefficients @ inputs)
        errors = np.stack([p_white - (targets == 0), p_black - (targets == 1)])
        gradient = (errors @ inputs.T).ravel()
        # Cholesky factor of each game's 2x2 outcome covariance matrix.
        p_not_white = np.maximum(p_black + p_draw, np.finfo(float).tiny)
        first = np.vstack(
            [
                inputs * np.sqrt(p_white * p_not_white),
                inputs * -p_black * np.sqrt(p_white / p_not_white),
            ]
        )
        second = np.vstack(
            [np.zeros_like(inputs), inputs * np.sqrt(p_black * p_draw / p_not_white)]
        )
        return gradient, np.linalg.qr(np.hstack([first, second]).T, mode="r")

    def combine(left: tuple, right: tuple) -> tuple:
        return left[0] + right[0], np.linalg.qr(
            np.vstack([left[1], right[1]]), mode="r"
        )

    gradient, factor = _tree_reduce(batches.map(compute_gradient_and_factor), combine)
    scale = np.linalg.norm(factor, axis=0) + 1e-8
    inverse = np.linalg.pinv(factor / scale, rcond=1e-11) / scale[:, None]
    step = -(inverse @ (inverse.T @ gradient)).reshape(2, -1)
    return np.vstack([step, np.zeros(step.shape[1])])


def _line_search_losses(
    batches: RDD, coefficients: np.ndarray, step: np.ndarray
) -> np.ndarray:
    """Compute the total log loss at each of the `_STEP_SIZES` along `step` in one pass."""

    def sum_losses(batch: tuple) -> np.ndarray:
        targets, inputs = batch
        base_margins, slope = (c @ inputs for c in (coefficients, step))
        base_margins, slope = (
            m - m[targets, np.arange(len(targets))] for m in (base_margins, slope)
        )
        losses = []
        for step_size in _STEP_SIZES:
            relative_margins = base_margins + step_size * slope
            max_margin = relative_margins.max(axis=0)
            losses.append(
                (
                    max_margin
                    + np.log(np.exp(relative_margins - max_margin).sum(axis=0))
                ).sum()
            )
        return np.array(losses)

    return _tree_reduce(batches.map(sum_losses), np.add)


class MultinomialLogit(Estimator):
    """Fits a `LinearModel` to `target`, until mean log loss improves by less than `tolerance`."""

    def __init__(
        self, features: Sequence[str], tolerance: float = 1e-11, max_steps: int = 100
    ):
        super().__init__()
        check_no_leakage(features)
        self.features = tuple(features)
        self.tolerance = tolerance
        self.max_steps = max_steps

    def _fit(self, dataset: DataFrame) -> LinearModel:
        batches = _as_batches(dataset, self.features).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            n_games = batches.map(lambda batch: len(batch[0])).sum()
            if not n_games:
                raise ValueError("there are no games to fit a model on")
            coefficients = np.zeros((len(MARGIN_COLUMNS), len(self.features) + 1))
            for _ in range(self.max_steps):
                step = _newton_step(batches, coefficients)
                losses = _line_search_losses(batches, coefficients, step) / n_games
                best_index = np.nanargmin(losses)
                if losses[0] - losses[best_index] < self.tolerance:
                    return LinearModel(self.features, coefficients)
                coefficients = coefficients + _STEP_SIZES[best_index] * step
            raise RuntimeError(
                f"the linear fit did not settle within {self.max_steps} steps"
            )
        finally:
            batches.unpersist()
