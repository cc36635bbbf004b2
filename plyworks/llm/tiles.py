"""Pairwise comparison of candidate groups in bounded tiles, and clustering of the linked items.

A group that is too large for one task is split into blocks, and each pair of blocks is a tile that
is processed independently. A tile emits one row per linked item, with its link count and one item
it is connected to. This accounts for every link without materializing a group's pairs as rows.
"""

from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions.arrays import indices
from plyworks.operators.components import component_labels
from plyworks.operators.lookup import LookupTable
from plyworks.session import shuffle_partitions
from plyworks.sources.scratch import materialize

# Takes a tile's rows and its left and right slices, and returns a boolean matrix of linked pairs.
Comparison = Callable[[list[dict], slice, slice], np.ndarray]

_TILE_KEYS = ("group", "low_block", "high_block")
_REPORT_COLUMNS = ("item", "n_links", "root")
_ROWS_PER_BATCH = 10_000
_MIN_BLOCK_FRACTION = 1 / 16


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric matrix."""
    roots = np.full(len(adjacency), -1)
    for start in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _summarize_tile_links(
    rows: list[dict], compare: Comparison
) -> Iterator[tuple[int, int, int]]:
    """Yield the `_REPORT_COLUMNS` values for one tile. `rows` must be sorted by block."""
    left = right = slice(0, len(rows))
    if rows[0]["low_block"] != rows[0]["high_block"]:
        n_low = sum(row["block"] == row["low_block"] for row in rows)
        if n_low in (0, len(rows)):
            return
        left = slice(0, n_low)
        right = slice(n_low, len(rows))
    adjacency = np.zeros((len(rows), len(rows)), bool)
    adjacency[left, right] = compare(rows, left, right)
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    copies = np.array([row["copies"] for row in rows])
    for row, neighbor_mask, root in zip(
        rows, adjacency, _find_component_roots(adjacency)
    ):
        if root >= 0:
            yield row["item"], int(copies[neighbor_mask].sum()), rows[root]["item"]


def _block_counts(
    loads: DataFrame, block_load: int, settled: Column, folder: str
) -> DataFrame:
    """Return block counts `n_open` and `n_settled`, omitting groups that are a single open block.

    Blocks are made smaller than `block_load` if a tile would otherwise exceed one task's share of
    all pairs. Open items are replicated to every settled block, so settled blocks are kept small
    when there are few open items.
    """
    open_load = F.col("load") - F.col("settled_load")
    settled_load = F.col("settled_load")
    group_loads = loads.groupBy("group").agg(
        F.sum("load").alias("load"),
        F.sum(F.when(settled, F.col("load")).otherwise(0)).alias("settled_load"),
    )
    min_block_load = F.lit(block_load * _MIN_BLOCK_FRACTION)
    splittable = group_loads.filter((open_load > min_block_load) | (settled_load > 0))
    materialized = materialize(
        splittable, folder, pairs=F.sum(open_load.cast("double") * F.col("load"))
    )
    pairs_per_task = (materialized.measures["pairs"] or 0) / shuffle_partitions(
        loads.sparkSession
    )

    def count_blocks(load: Column, target_load: Column) -> Column:
        return F.ceil(
            load / F.greatest(F.least(target_load, F.lit(block_load)), min_block_load)
        )

    counts = materialized.rows.select(
        "group",
        count_blocks(open_load, F.lit(pairs_per_task**0.5)).alias("n_open"),
        count_blocks(settled_load, open_load).alias("n_settled"),
    )
    return counts.filter("n_open > 1 OR n_settled > 0")


def _in_tiles(
    members: DataFrame, loads: DataFrame, block_load: int, settled: Column, folder: str
) -> DataFrame:
    """Replicate each member to every tile of its `block`. Open blocks precede settled ones."""
    block_counts = LookupTable(
        _block_counts(loads, block_load, settled, folder), ["group"], folder
    )
    n_open = F.coalesce("n_open", F.lit(1))
    n_settled = F.coalesce("n_settled", F.lit(0))
    item_hash = F.xxhash64("item")
    block = F.when(settled, n_open + F.pmod(item_hash, n_settled)).otherwise(
        F.pmod(item_hash, n_open)
    )
    other_blocks = indices(
        F.lit(0), F.when(settled, n_open).otherwise(n_open + n_settled)
    )
    replicated = block_counts.attach(members, keys_from=loads).select(
        *members.columns,
        block.alias("block"),
        F.explode(other_blocks).alias("other_block"),
    )
    block_cols = ("block", "other_block")
    return replicated.withColumns(
        {"low_block": F.least(*block_cols), "high_block": F.greatest(*block_cols)}
    )


def compare_in_tiles(
    members: DataFrame,
    loads: DataFrame,
    block_load: int,
    compare: Comparison,
    folder: str,
    settled: Column | bool = False,
) -> DataFrame:
    """Run `compare` on every tile of every group and return the per-tile link reports.

    `members` has one row per `group` and `item`, with the item's number of `copies` and any columns
    `compare` needs. `loads` has the same rows with a `load` column; the total load of a block is
    about `block_load`. If two items share several groups, `compare` must link them in only one.
    `settled` is evaluated on both tables and marks the members of a group whose links to each other
    are already known to the caller. They are compared only with its other (open) members.
    """
    tiles = _in_tiles(members, loads, block_load, F.lit(settled), folder)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        by_tile = groupby(rows, itemgetter(*_TILE_KEYS))
        reports = (
            report
            for _, tile in by_tile
            for report in _summarize_tile_links(list(tile), compare)
        )
        for chunk in batched(reports, _ROWS_PER_BATCH):
            yield pa.record_batch(dict(zip(_REPORT_COLUMNS, zip(*chunk))))

    # A tile's cost is not proportional to its byte size, so small partitions must not be coalesced.
    # Assign a group's tiles round-robin, since hashing would put several in the same partition.
    n_partitions = shuffle_partitions(members.sparkSession)
    tile_index = F.expr("high_block * (high_block + 1) div 2 + low_block")
    partition_id = F.pmod(F.hash("group") + tile_index, F.lit(n_partitions)).cast("int")
    sorted_tiles = tiles.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions(*_TILE_KEYS, "block")
    return sorted_tiles.mapInArrow(
        compare_partition, ", ".join(f"{name} long" for name in _REPORT_COLUMNS)
    )


def cluster_linked_items(
    items: DataFrame, reports: DataFrame, folder: str
) -> DataFrame:
    """Return items that have duplicates or links, with `n_links` and their cluster's minimum `first`.

    `items` has one row per `item`, with its number of `copies` and the `first` copy under any
    ordering. A cluster is a connected component. Each copy of an item is linked to the item's other
    copies and to all copies of the items it is linked to in the tile `reports`.
    """
    reports = materialize(reports, folder).rows
    labels = component_labels(reports.select("item", "root"), folder).toDF(
        "item", "label"
    )
    link_counts = reports.groupBy("item").agg(F.sum("n_links").alias("n_links"))
    labelled_items = items.join(
        link_counts.join(labels, "item"), "item", "left"
    ).withColumns(
        {
            "label": F.coalesce("label", "item"),
            "n_links": F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1,
        }
    )
    linked = materialize(labelled_items.filter(F.col("n_links") > 0), folder).rows
    clusters = LookupTable(
        linked.groupBy("label").agg(F.min("first").alias("first")), ["label"], folder
    )
    return clusters.attach(linked.drop("first")).drop("label")
