"""Skew-resistant joins against lookup tables with few rows per key."""

import json
import math
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from plyworks.session import shuffle_partitions
from plyworks.sources import files
from plyworks.sources.scratch import Materialized, materialize

BROADCAST_ROWS_SETTING = "spark.plyworks.broadcastRows"
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 10 << 20

# Keys are counted in this many hash buckets, which bounds the number of rows shuffled.
_SLOTS = 1 << 16
# Salted keys are assigned to tasks at random, so each must be well under a task's load to balance.
_SALTS_PER_TASK = 16


def _size_in_bytes(table: Materialized) -> int:
    """Return a table's size on disk, or a lower estimate if only a few numeric columns are read."""
    disk_bytes = files.size_in_bytes(table.rows.sparkSession, table.path)
    data_types = [field.dataType for field in table.rows.schema]
    if all(isinstance(data_type, LongType | DoubleType) for data_type in data_types):
        return min(disk_bytes, 8 * len(data_types) * table.row_count)
    return disk_bytes


def fits_broadcast(table: Materialized) -> bool:
    """Return whether a materialized table is within the broadcast row and byte limits."""
    spark = table.rows.sparkSession
    row_limit = int(spark.conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS)))
    return table.row_count <= row_limit and _size_in_bytes(table) <= BROADCAST_BYTES


def _slot(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_SLOTS))


class HotKeys:
    """Detects a table's hot keys. Counts are computed once, and only if a join needs a shuffle."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows, self._keys = rows, keys

    @cached_property
    def salts_by_slot(self) -> dict[int, int]:
        """The salt count for each hash bucket with more rows than an average shuffle partition.

        There are always fewer such buckets than partitions.
        """
        bucket_counts = dict(self._rows.groupBy(_slot(self._keys)).count().collect())
        num_partitions = min(shuffle_partitions(self._rows.sparkSession), _SLOTS // 4)
        rows_per_partition = sum(bucket_counts.values()) / num_partitions
        return {
            bucket: math.ceil(_SALTS_PER_TASK * row_count / rows_per_partition)
            for bucket, row_count in bucket_counts.items()
            if row_count > rows_per_partition
        }


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    salt_counts: dict[int, int],
) -> DataFrame:
    """Shuffle-join `rows` to `lookup`, salting keys whose hash bucket is in `salt_counts`.

    `lookup` rows are replicated once per salt. Each input row is salted by its hash, so task
    retries are deterministic. Exact duplicates therefore share a salt; if there are very many,
    the adaptive skew join splits their partition.
    """
    if not salt_counts:
        return rows.join(lookup.hint("merge"), keys, how)
    salts_json = json.dumps(
        [{"_slot": bucket, "_salts": count} for bucket, count in salt_counts.items()]
    )
    entries = F.inline(
        F.from_json(F.lit(salts_json), "array<struct<_slot: long, _salts: long>>")
    )
    hot_buckets = F.broadcast(rows.sparkSession.range(0, 1, 1, 1).select(entries))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_slot", _slot(keys)).join(hot_buckets, "_slot", "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = with_salt(rows, F.pmod(F.xxhash64(*rows.columns), num_salts))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


class LookupTable:
    """A table with few rows per key, materialized and sized once for joins to larger tables.

    It is broadcast if small enough. Otherwise a shuffle join is used, with hot keys salted.
    """

    def __init__(
        self,
        table: DataFrame | Materialized,
        keys: Sequence[str],
        scratch_dir: str | None = None,
    ):
        materialized = (
            table
            if isinstance(table, Materialized)
            else materialize(table, scratch_dir)
        )
        self._table = materialized.rows
        self._keys = list(keys)
        self._is_small = fits_broadcast(materialized)

    def attach(
        self,
        rows: DataFrame,
        column_mapping: Mapping[str, str] | None = None,
        how: str = "left",
        keys_from: DataFrame | HotKeys | None = None,
    ) -> DataFrame:
        """Join the lookup table to `rows` with a left, inner, semi or anti join.

        `column_mapping` selects lookup columns, including the join keys, and renames them to match
        `rows`. If `rows` is expensive to compute, set `keys_from` to an upstream DataFrame to
        detect hot keys in, or to the `HotKeys` from an earlier join to the same rows.
        """
        lookup, keys = self._table, self._keys
        if column_mapping:
            lookup = lookup.select(*column_mapping).toDF(*column_mapping.values())
            keys = [column_mapping[key] for key in keys]
        if self._is_small:
            return rows.join(F.broadcast(lookup), keys, how)
        if not isinstance(keys_from, HotKeys):
            keys_from = HotKeys(rows if keys_from is None else keys_from, keys)
        return _salted_join(rows, lookup, keys, how, keys_from.salts_by_slot)
