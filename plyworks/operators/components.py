"""Connected components of a graph given as an edge list.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration replaces every node
with the lowest-hash node among itself and its neighbours. This never splits or merges components,
never adds an edge and removes a constant fraction of the non-isolated nodes, so even a long chain
takes O(log n) iterations over a shrinking table. Once few edges remain, overhead would dominate
further iterations, so a single task finishes with union-find.
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.operators.lookup import LookupTable
from plyworks.sources.scratch import materialize

UNION_FIND_MAX_EDGES = 50_000


def _distinct_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges, returning them as (a, b)."""
    without_loops = edges.filter(F.col(src) != F.col(dst))
    canonical = without_loops.select(
        F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")
    )
    return canonical.distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node (`stand_in`) among itself and its neighbours."""
    hashed_endpoints = [
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*hashed_endpoints).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("stand_in"))
    )


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    """Return (node, label) for a small edge list, using union-find in a single task."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node], node = parents[parent], parent
            return node

        for batch in batches:
            for src, dst in zip(*batch.to_pydict().values()):
                parents[find_root(src)] = find_root(dst)
        if parents:
            yield pa.record_batch(
                {"node": list(parents), "label": list(map(find_root, parents))}
            )

    return edges.coalesce(1).mapInArrow(
        label_partition, edges.toDF("node", "label").schema
    )


def component_labels(
    edges: DataFrame, scratch_dir: str, union_find_max_edges: int = UNION_FIND_MAX_EDGES
) -> DataFrame:
    """Assign each non-isolated `node` a `label` that uniquely identifies its component.

    `edges` has two columns, both strings or both longs. The result reads tables in `scratch_dir`.
    """
    remaining = materialize(_distinct_edges(edges, *edges.columns), scratch_dir)
    contractions = []
    for seed in count():
        if remaining.row_count <= union_find_max_edges:
            break
        contractions.append(
            materialize(_choose_representatives(remaining.rows, seed), scratch_dir)
        )
        representatives = LookupTable(contractions[-1], ["node"])
        contracted = remaining.rows
        for endpoint in "ab":
            column_mapping = {"node": endpoint, "stand_in": f"new_{endpoint}"}
            contracted = representatives.attach(
                contracted, column_mapping, keys_from=remaining.rows
            )
        remaining = materialize(
            _distinct_edges(contracted, "new_a", "new_b"), scratch_dir
        )

    labels = _label_with_union_find(remaining.rows)
    for contraction in reversed(contractions):
        label_lookup = LookupTable(labels, ["node"], scratch_dir)
        joined = label_lookup.attach(
            contraction.rows, {"node": "stand_in", "label": "label"}
        )
        labels = joined.select("node", F.coalesce("label", "stand_in").alias("label"))
    return labels
