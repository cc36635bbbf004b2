"""Exact, skew-resistant window operations and order statistics.

A standard window processes each group in a single task, which fails when one player, dump or game
accounts for a large share of the table. These operators split large groups into consecutive
blocks, process the blocks in parallel, and propagate only block-level aggregates between them.
"""

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plyworks.session import shuffle_partitions

BLOCK_COLUMN = "_block"

# Upper limit on block boundaries, which bounds the size of every table with one row per block.
MAX_BOUNDARIES = 50_000
MIN_BLOCK_ROWS_SETTING = "spark.plyworks.leastBlockRows"
MIN_BLOCK_ROWS = 2048
_MAX_BLOCK_ROWS = 1_000_000
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BOUNDARY = 8
_SELECTION_BINS = 1 << 16
_LOOKBACK_BITS = 12


def preceding_rows_window(keys: Sequence[str], *order: str) -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _bisect_right(boundaries: Column, value: Column, max_boundaries: int) -> Column:
    """Count the sorted boundaries less than or equal to `value` using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(max_boundaries.bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        candidate = index + step
        return F.when(
            F.try_element_at(boundaries, candidate) <= value, candidate
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


class Blocks:
    """Range boundaries on an order column that split each large group into similar-sized blocks.

    As in `repartitionByRange`, the boundaries come from a bounded sample. They affect only
    partitioning, never results. A group is split if it would roughly fill a task on its own;
    `MIN_BLOCK_ROWS_SETTING` prevents small tables from being split unnecessarily.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: str,
        row_count: int | None = None,
    ):
        spark = rows.sparkSession
        self._keys, self._order = list(keys), order
        self._most_cuts = 0
        row_count = rows.count() if row_count is None else row_count
        rows_per_block = max(
            min(
                row_count / (_BLOCKS_PER_TASK * shuffle_partitions(spark)),
                _MAX_BLOCK_ROWS,
            ),
            2 * row_count / MAX_BOUNDARIES,
            int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS))),
        )
        if row_count <= rows_per_block:
            return

        fraction = min(1.0, _SAMPLES_PER_BOUNDARY / rows_per_block)
        sample = (
            rows.select(*keys, order)
            .sample(fraction, seed=0)
            .limit(_SAMPLES_PER_BOUNDARY * MAX_BOUNDARIES)
        )
        evenly_spaced = F.filter(
            F.sort_array(F.collect_set(order)),
            lambda _, index: (index + 1) % _SAMPLES_PER_BOUNDARY == 0,
        )
        boundaries = sample.groupBy(*keys).agg(evenly_spaced.alias("_cuts"))
        if keys:
            arrow_table = boundaries.filter(
                F.size("_cuts") + 1 >= _BLOCKS_PER_TASK
            ).toArrow()
            self._most_cuts = max(map(len, arrow_table["_cuts"]), default=0)
            self._by_group = spark.createDataFrame(arrow_table)
        else:
            as_json, self._most_cuts = boundaries.select(
                F.to_json("_cuts"), F.size("_cuts")
            ).first()
            self._overall = F.from_json(
                F.lit(as_json), boundaries.schema["_cuts"].dataType
            )

    def narrowed(self, group_filter: Column, keys: Mapping[str, str]) -> "Blocks":
        """Return a copy limited to matching groups, with key columns selected and renamed by `keys`."""
        subset = copy(self)
        subset._keys = list(keys.values())
        if self._most_cuts:
            boundaries = self._by_group.filter(group_filter).select(*keys, "_cuts")
            subset._by_group = boundaries.withColumnsRenamed(dict(keys))
        return subset

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add `BLOCK_COLUMN`, the zero-based block index within a group (null if not split)."""
        order_col = F.col(self._order)
        if not self._most_cuts:
            return rows.withColumn(BLOCK_COLUMN, F.lit(None).cast("int"))
        if not self._keys:
            return rows.withColumn(
                BLOCK_COLUMN, _bisect_right(self._overall, order_col, self._most_cuts)
            )
        boundaries = F.col("_cuts")
        block = F.when(
            boundaries.isNotNull(),
            _bisect_right(boundaries, order_col, self._most_cuts),
        )
        joined = rows.join(F.broadcast(self._by_group), self._keys, "left")
        return joined.select(*rows.columns, block.alias(BLOCK_COLUMN))

    def carry(
        self,
        rows: DataFrame,
        source: DataFrame,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        columns: Sequence[str],
    ) -> DataFrame:
        """Assign rows to blocks and join the per-block `columns` computed by `aggregate_fn`.

        `aggregate_fn` receives the `source` rows of split groups, with `BLOCK_COLUMN` added, and
        returns one row per group and block. The columns are null for groups that are not split.
        """
        if not self._most_cuts:
            return self.assign(rows).withColumns(dict.fromkeys(columns, F.lit(None)))
        join_keys = [*self._keys, BLOCK_COLUMN]
        block_aggregates = aggregate_fn(
            self.assign(source).filter(F.col(BLOCK_COLUMN).isNotNull())
        )
        return self.assign(rows).join(F.broadcast(block_aggregates), join_keys, "left")


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add running sums (initially 0) and maxima (initially null) over each group's preceding rows.

    Keys must not be null and `order` must be unique within a group. With no keys, the whole table
    is treated as one group.
    """
    sums, maxima = sums or {}, maxima or {}
    exprs = {**sums, **maxima}
    agg_fns = {name: F.sum if name in sums else F.max for name in exprs}

    def aggregate_prior_blocks(df: DataFrame) -> DataFrame:
        totals = [agg_fns[name](value).alias(name) for name, value in exprs.items()]
        window = preceding_rows_window(keys, BLOCK_COLUMN)
        cumulative = [
            agg_fns[name](name).over(window).alias(f"_far_{name}") for name in exprs
        ]
        return (
            df.groupBy(*keys, BLOCK_COLUMN)
            .agg(*totals)
            .select(*keys, BLOCK_COLUMN, *cumulative)
        )

    block_window = preceding_rows_window([*keys, BLOCK_COLUMN], order)
    running_cols = []
    for name, value in exprs.items():
        local_agg = agg_fns[name](value).over(block_window)
        prior_agg = F.col(f"_far_{name}")
        if name in sums:
            running_cols.append(
                (
                    F.coalesce(local_agg, F.lit(0)) + F.coalesce(prior_agg, F.lit(0))
                ).alias(name)
            )
        else:
            running_cols.append(F.greatest(local_agg, prior_agg).alias(name))
    blocks = Blocks(rows, keys, order, row_count)
    joined = blocks.carry(
        rows, rows, aggregate_prior_blocks, [f"_far_{name}" for name in exprs]
    )
    return joined.select(*rows.columns, *running_cols)


def with_position(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    name: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add a consecutive, zero-based row number within each group."""
    return with_running(rows, keys, order, sums={name: F.lit(1)}, row_count=row_count)


def with_lookback(
    rows: DataFrame,
    key: str,
    position: str,
    max_lookback: int,
    name: str,
    window_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Add a window expression that looks back at most `max_lookback` on a unique integer position.

    Groups are split into fixed-width position ranges. The last few rows of each range are
    replicated to the next, so one shuffle is enough and the range width bounds the window size.
    """
    position_col = F.col(position)
    width = 1 << _LOOKBACK_BITS
    primary_block = F.shiftright(position_col, _LOOKBACK_BITS)
    in_overlap = F.pmod(position_col, F.lit(width)) >= width - max_lookback
    blocks = F.when(in_overlap, F.array(primary_block, primary_block + 1)).otherwise(
        F.array(primary_block)
    )
    return (
        rows.withColumn(BLOCK_COLUMN, F.explode(blocks))
        .withColumn(
            name, window_fn(Window.partitionBy(key, BLOCK_COLUMN).orderBy(position))
        )
        .filter(F.col(BLOCK_COLUMN) == primary_block)
        .drop(BLOCK_COLUMN)
    )


@dataclass(frozen=True)
class OrderStatistics:
    """Finds the value at an exact rank of a non-null integer column without sorting it.

    Each pass builds a fixed-size histogram of the remaining range and keeps the bin containing
    the rank, so even the full 64-bit range takes four passes. Later passes skip most files.
    """

    values: DataFrame
    count: int
    least: int | None
    greatest: int | None

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "OrderStatistics":
        values = rows.select(F.col(column).alias("value"))
        return cls(
            values, *values.agg(F.count("*"), F.min("value"), F.max("value")).first()
        )

    def at(self, rank: int) -> int:
        """Return the value at the zero-based `rank` in ascending order."""
        if not 0 <= rank < self.count:
            raise IndexError(f"rank {rank} is outside {self.count} values")
        low = self.least
        high = self.greatest
        remaining = self.count
        while low < high:
            fits_in_bins = remaining <= _SELECTION_BINS
            shift = (
                0 if fits_in_bins else ((high - low) // _SELECTION_BINS).bit_length()
            )
            in_range = self.values.filter(F.col("value").between(low, high))
            histogram = (
                in_range.groupBy(F.shiftright("value", shift).alias("bin"))
                .count()
                .toArrow()
            )
            bins, counts = map(np.array, histogram.sort_by("bin").columns)
            if counts.sum() != remaining:
                raise RuntimeError("the table changed while it was being read")
            index = counts.cumsum().searchsorted(rank, side="right")
            rank = rank - counts[:index].sum()
            remaining = counts[index]
            bin_id = int(bins[index])
            low = max(low, bin_id << shift)
            high = min(high, ((bin_id + 1) << shift) - 1)
        return low
