"""Persistence, scoring and feature attribution for a fitted three-class tree ensemble.

The trees are broadcast after a size check, and each Arrow batch is evaluated within its
partition. None of these operations shuffles its input rows.
"""

import json
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from plyworks import schemas
from plyworks.functions.features import ALL_FEATURES, CATEGORY_LEVELS
from plyworks.functions.forecasts import MIN_PROBABILITY, forecast_columns
from plyworks.modeling import trees as tree_math
from plyworks.modeling.trees import (
    CLASS_COUNT,
    LEAF,
    Trees,
    as_matrix,
    margins,
    margins_by_round,
    shapley_values,
    softmax,
)
from plyworks.sources.tables import TableFolder

# Pickle the tree module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(tree_math)

MAX_NODES = 2_000_000
MAX_DEPTH = 12
MARGIN_COLUMNS = ("margin_white", "margin_black", "margin_draw")
ATTRIBUTION_COLUMNS = ("phi_white", "phi_black", "phi_draw")
BIAS = "bias"
_LEAF_NAME = "Leaf"


def _trees_from_nodes(nodes: pa.Table, features: Sequence[str]) -> Trees:
    """Convert a `model_trees` table to `Trees` arrays, validating the tree structure."""
    sort_keys = [(name, "ascending") for name in ("round_no", "class_no", "node_no")]
    sorted_nodes = nodes.sort_by(sort_keys)
    table = {name: sorted_nodes[name].to_numpy() for name in sorted_nodes.column_names}
    feature_to_index = {
        _LEAF_NAME: LEAF,
        **{name: i for i, name in enumerate(features)},
    }
    unknown = set(table["feature"]) - set(feature_to_index)
    if unknown:
        raise ValueError(f"the model splits on unknown features: {sorted(unknown)}")
    feature = np.array([feature_to_index[name] for name in table["feature"]])

    is_root = table["node_no"] == 0
    roots = np.flatnonzero(is_root)
    expected_classes = np.tile(np.arange(CLASS_COUNT), len(set(table["round_no"])))
    if len(roots) == 0 or not np.array_equal(
        table["class_no"][roots], expected_classes
    ):
        raise ValueError(
            "a model needs at least one round, and one tree per class in each"
        )

    tree_offsets = np.cumsum(is_root) << 32
    node_ids = tree_offsets + table["node_no"]
    child_ids = np.stack(
        [tree_offsets + table["left_no"], tree_offsets + table["right_no"]]
    )
    if not np.isin(child_ids[:, feature != LEAF], node_ids).all():
        raise ValueError("the model has a split whose child is missing")
    left, right = np.searchsorted(node_ids, child_ids)

    split_nodes = roots[feature[roots] != LEAF]
    for _ in range(MAX_DEPTH):
        level = np.concatenate([left[split_nodes], right[split_nodes]])
        split_nodes = level[feature[level] != LEAF]
    if len(split_nodes):
        raise ValueError(
            f"the model has a tree that is more than {MAX_DEPTH} splits deep"
        )

    tree_arrays = {
        **table,
        "roots": roots,
        "feature": feature,
        "left": left,
        "right": right,
    }
    return Trees(*(tree_arrays[name] for name in Trees._fields))


class OutcomeModel(Model):
    """Boosted trees that forecast a White win, a Black win or a draw from named features.

    `transform` adds p_white, p_black, p_draw and prediction.
    """

    def __init__(
        self, trees: Trees, features: Sequence[str], parameters: Mapping | None = None
    ):
        super().__init__()
        self.trees = trees
        self.features = tuple(features)
        self.parameters = dict(parameters or {})

    @classmethod
    def from_nodes(
        cls,
        nodes: DataFrame,
        features: Sequence[str] = ALL_FEATURES,
        parameters: Mapping | None = None,
    ) -> "OutcomeModel":
        """Build a model from a DataFrame with one row per node, matching `schemas.MODEL_TREES`."""
        table = nodes.limit(MAX_NODES + 1).toArrow()
        if table.num_rows > MAX_NODES:
            raise ValueError(
                f"a model of more than {MAX_NODES} nodes is too large to broadcast"
            )
        return cls(_trees_from_nodes(table, features), features, parameters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OutcomeModel":
        """Load a model from a directory. Without a `model_card`, assume it uses all features."""
        folder = TableFolder(spark, path).current()
        nodes = folder.read("model_trees")
        if folder.find("model_card") is None:
            return cls.from_nodes(nodes)
        card = folder.read("model_card").first()
        if tuple(card.category_levels) != CATEGORY_LEVELS:
            raise ValueError(
                f"the model was fitted with other categories: {card.category_levels}"
            )
        return cls.from_nodes(nodes, card.features, json.loads(card.parameters))

    def nodes(self) -> pa.Table:
        """Return the model as an Arrow table with one row per node."""
        trees = self.trees
        is_leaf = trees.feature == LEAF
        node_indices = np.arange(len(is_leaf))
        root = trees.roots[np.searchsorted(trees.roots, node_indices, side="right") - 1]
        columns = trees._asdict() | {
            "node_no": node_indices - root,
            "feature": np.array([*self.features, _LEAF_NAME], dtype=object)[
                trees.feature
            ],
            "left_no": np.where(is_leaf, -1, trees.left - root),
            "right_no": np.where(is_leaf, -1, trees.right - root),
        }
        return pa.table(columns, to_arrow_schema(schemas.MODEL_TREES))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the trees with their feature order, category levels and parameters."""
        card = spark.range(0, 1, 1, 1).select(
            F.lit(list(self.features)).alias("features"),
            F.lit(list(CATEGORY_LEVELS)).alias("category_levels"),
            F.lit(json.dumps(self.parameters)).alias("parameters"),
        )
        nodes = spark.createDataFrame(self.nodes())
        TableFolder(spark, path).publish(model_trees=nodes, model_card=card)

    def _broadcast(self, spark: SparkSession) -> Broadcast:
        return spark.sparkContext.broadcast(tuple(self.trees))

    def _inputs(self) -> list[str]:
        return [f"double(`{name}`)" for name in self.features]

    def with_margins(self, df: DataFrame) -> DataFrame:
        """Add `MARGIN_COLUMNS`, the per-class sums of each row's leaf values."""
        broadcast_trees = self._broadcast(df.sparkSession)

        @F.arrow_udf(", ".join(f"{name} double" for name in MARGIN_COLUMNS))
        def compute_margins(*columns: pa.Array) -> pa.Array:
            class_margins = margins(Trees(*broadcast_trees.value), as_matrix(columns))
            return pa.StructArray.from_arrays(list(class_margins), MARGIN_COLUMNS)

        scored = df.withColumn(
            "_margins", compute_margins(*map(F.expr, self._inputs()))
        )
        return scored.select("*", "_margins.*").drop("_margins")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        forecast = forecast_columns([F.col(name) for name in MARGIN_COLUMNS])
        return self.with_margins(dataset).withColumns(forecast).drop(*MARGIN_COLUMNS)

    def attributions(self, df: DataFrame, key: str = "game_id") -> DataFrame:
        """Return Shapley values per row and feature in `ATTRIBUTION_COLUMNS`.

        Together with the `BIAS` term, they sum to the row's margins.
        """
        broadcast_trees = self._broadcast(df.sparkSession)
        feature_names = [*self.features, BIAS]

        def compute_attributions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, *columns = batch.columns
                values = shapley_values(
                    Trees(*broadcast_trees.value), as_matrix(columns)
                )
                for i, name in enumerate(feature_names):
                    arrays = [keys, pa.repeat(name, len(keys)), *values[:, i]]
                    yield pa.record_batch(
                        arrays, [key, "feature", *ATTRIBUTION_COLUMNS]
                    )

        schema = df.select(key).schema.add("feature", "string")
        for name in ATTRIBUTION_COLUMNS:
            schema.add(name, "double")
        return df.selectExpr(key, *self._inputs()).mapInArrow(
            compute_attributions, schema
        )

    def loss_curve(self, df: DataFrame, by: str) -> DataFrame:
        """Return (round_no, by, games, log_loss) for the ensemble after each boosting round.

        All rounds are evaluated in a single pass, and each batch emits only partial sums.
        """
        broadcast_trees = self._broadcast(df.sparkSession)

        def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                group_keys, targets, *columns = batch.columns
                groups = group_keys.dictionary_encode(null_encoding="encode")
                group_indices = groups.indices.to_numpy()
                target_indices = (targets.to_numpy(), np.arange(len(targets)))
                for round_no, running_margins in margins_by_round(
                    Trees(*broadcast_trees.value), as_matrix(columns)
                ):
                    losses = -np.log(
                        np.maximum(
                            softmax(running_margins)[target_indices], MIN_PROBABILITY
                        )
                    )
                    partial_sums = {
                        "round_no": np.full(len(groups.dictionary), round_no, np.int32),
                        by: groups.dictionary,
                        "games": np.bincount(group_indices),
                        "loss": np.bincount(group_indices, losses),
                    }
                    yield pa.record_batch(partial_sums)

        return (
            df.selectExpr(f"string({by})", "target", *self._inputs())
            .mapInArrow(
                sum_losses, f"round_no int, {by} string, games long, loss double"
            )
            .groupBy("round_no", by)
            .agg(
                F.sum("games").alias("games"),
                (F.sum("loss") / F.sum("games")).alias("log_loss"),
            )
        )
