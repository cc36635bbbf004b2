"""Keyed tables with exactly-once micro-batch upserts whose cost scales with the changed data.

Each table is partitioned by key. A partition is a short list of layers, each written by one batch,
where later layers take precedence. A batch reads and writes only the affected partitions, and
compacts a partition's newest layers into its own unless they are much larger. This keeps both the
number of layers per partition and the write amplification logarithmic.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from plyworks.session import run_concurrently, shuffle_partitions
from plyworks.sources import files
from plyworks.sources.scratch import materialize, workspace
from plyworks.sources.tables import TableFolder, Version, read_parquet

_MANIFEST = "_manifest.json"

# A layer's path relative to the log directory, and an upper bound on its row count.
_Layer = tuple[str, int]


@dataclass(frozen=True)
class KeyedTable:
    """A table's schema and keys. If set, `id_range` consecutive ids share a partition."""

    schema: StructType
    keys: Sequence[str]
    id_range: int | None = None

    def partition(self, num_partitions: int) -> Column:
        partition_key = F.xxhash64(*self.keys)
        if self.id_range:
            partition_key = F.expr(f"{self.keys[0]} div {self.id_range:d}")
        return F.pmod(partition_key, F.lit(num_partitions)).cast("string").alias("part")


@dataclass
class _Manifest:
    """The full state of a log: its last committed batch and its layers by table and partition."""

    version: int = 0
    batch_id: int = -1
    partitions: int | None = None
    layers: dict[str, dict[str, list[_Layer]]] = field(default_factory=dict)


def _latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct("*"), "_batch").alias("row"))
        .select("row.*")
    )


class UpsertLog:
    """A set of tables to which each micro-batch publishes only its changed rows.

    Each version's manifest records the batch id, so a batch replayed after a restart is not applied
    twice. The partition count is fixed by the shuffle partitions of the first batch's session.
    """

    def __init__(
        self, spark: SparkSession, path: str, tables: Mapping[str, KeyedTable]
    ):
        self._folder = TableFolder(spark, path)
        self._tables = tables
        self._manifest = _Manifest()
        if latest := self._folder.latest():
            manifest_json = files.read_text(spark, files.join(latest.path, _MANIFEST))
            self._manifest = _Manifest(**json.loads(manifest_json))

    def _scan(self, table: str, layers: Sequence[_Layer]) -> DataFrame:
        schema = StructType(
            [*self._tables[table].schema, StructField("_batch", LongType())]
        )
        paths = [files.join(self._folder.path, path) for path, _ in layers]
        return read_parquet(self._folder.spark, paths, schema)

    def read(self, table: str, matching: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows, optionally filtered to the keys in `matching`."""
        spec, layers_by_part = self._tables[table], self._manifest.layers.get(table, {})
        if matching is not None and layers_by_part:
            parts_df = matching.select(
                spec.partition(self._manifest.partitions)
            ).distinct()
            layers_by_part = {
                part: layers_by_part[part]
                for (part,) in parts_df.collect()
                if part in layers_by_part
            }

        def scan_partitions(partitions: list[list[_Layer]]) -> DataFrame:
            df = self._scan(table, [layer for layers in partitions for layer in layers])
            if matching is None or not partitions:
                return df
            return df.join(
                matching.select(*spec.keys).distinct(), list(spec.keys), "semi"
            )

        single_layer_df = scan_partitions(
            [layers for layers in layers_by_part.values() if len(layers) == 1]
        )
        multi_layer_df = scan_partitions(
            [layers for layers in layers_by_part.values() if len(layers) > 1]
        )
        return single_layer_df.unionByName(
            _latest_per_key(multi_layer_df, spec.keys)
        ).select(spec.schema.names)

    def _write_layers(
        self,
        version: Version,
        table: str,
        changes_df: DataFrame,
        num_partitions: int,
        scratch_dir: str,
    ) -> dict[str, list[_Layer]]:
        """Write a new layer for each affected partition and return all layers by partition."""
        spec = self._tables[table]
        layers_by_part = dict(self._manifest.layers.get(table, {}))
        part_col = spec.partition(num_partitions)
        layer_df = materialize(changes_df, scratch_dir).rows
        layers_to_compact = []
        part_counts = layer_df.groupBy(part_col).count().collect()
        for part, row_count in part_counts:
            retained_layers = list(layers_by_part.get(part, []))
            while retained_layers and retained_layers[-1][1] < 2 * row_count:
                layers_to_compact.append(retained_layers.pop())
                row_count += layers_to_compact[-1][1]
            path = files.join(
                files.basename(version.path), f"{table}_changes", f"part={part}"
            )
            layers_by_part[part] = [*retained_layers, (path, row_count)]
        if layers_to_compact:
            layer_df = _latest_per_key(
                layer_df.union(self._scan(table, layers_to_compact)), spec.keys
            )
        if part_counts:
            partitioned_df = layer_df.select("*", part_col).hint("rebalance", "part")
            partitioned_df.write.partitionBy("part").parquet(
                version.table_path(f"{table}_changes")
            )
        return layers_by_part

    def _publish(
        self, batch_id: int, changes: Mapping[str, DataFrame], scratch_dir: str
    ) -> None:
        spark = next(iter(changes.values())).sparkSession
        num_partitions = self._manifest.partitions or shuffle_partitions(spark)
        with self._folder.new_version(after=self._manifest.version) as version:

            def write_table(table: str) -> dict[str, list[_Layer]]:
                df = changes[table].to(self._tables[table].schema)
                with_batch_df = df.withColumn("_batch", F.lit(batch_id).cast("long"))
                return self._write_layers(
                    version, table, with_batch_df, num_partitions, scratch_dir
                )

            results = run_concurrently(
                spark, *[partial(write_table, table) for table in self._tables]
            )
            layers = dict(zip(self._tables, results))
            manifest = _Manifest(version.number, batch_id, num_partitions, layers)
            files.write_text(
                spark, files.join(version.path, _MANIFEST), json.dumps(vars(manifest))
            )
        self._manifest = manifest

    def sink(
        self, compute_changes: Callable[[DataFrame], Mapping[str, DataFrame]]
    ) -> Callable[[DataFrame, int], None]:
        """Return a `foreachBatch` function that upserts `compute_changes` output (one row per key)."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < self._manifest.batch_id:
                raise RuntimeError(
                    f"{self._folder.path} is ahead of the stream's checkpoint"
                )
            with workspace(batch_df.sparkSession) as scratch_dir:
                # Fully consume even a replayed batch, otherwise Spark would not commit its state.
                materialized = materialize(batch_df, scratch_dir)
                if batch_id > self._manifest.batch_id and materialized.row_count:
                    self._publish(
                        batch_id, compute_changes(materialized.rows), scratch_dir
                    )

        return upsert_batch
