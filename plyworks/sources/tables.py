"""Versioned Parquet tables and the commit protocol that jobs use to publish them.

A job never modifies the output of an earlier run. It writes its tables to the next numbered version
and adds a commit marker once all of them are complete::

    model/v000001/model_trees/...    model/v000002/model_trees/...
    model/v000001/model_card/...     (no marker: an interrupted run, which readers ignore)
    model/v000001/_PUBLISHED

Readers load each table from the latest published version that contains it, so a run's tables become
visible atomically. Concurrent writers are not supported. Unversioned tables in the root directory,
such as `games/` or `games.parquet`, are treated as older than every version.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import count, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plyworks import schemas
from plyworks.session import run_concurrently
from plyworks.sources import files

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{6,})(?:-(.+))?")


def read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    """Read Parquet paths with an explicit schema, returning an empty DataFrame if there are none."""
    if not paths:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(0).select(null_columns)
    return spark.read.schema(schema).parquet(*map(files.literal, paths))


@dataclass(frozen=True)
class Version:
    """The tables written by one run. The label lets a restarted job identify its own output."""

    spark: SparkSession
    path: str
    number: int
    label: str

    @property
    def marker(self) -> str:
        return files.join(self.path, _PUBLISHED_MARKER)

    def table_path(self, table: str) -> str:
        return files.join(self.path, table)

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        return read_parquet(
            self.spark,
            [self.table_path(table)],
            schema or schemas.SCHEMAS_BY_TABLE[table],
        )

    def write(self, **tables: DataFrame) -> None:
        """Write tables concurrently, failing if any of them already exists."""
        writes = [
            partial(df.write.parquet, self.table_path(name))
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, *writes)


@dataclass(frozen=True)
class TableReader:
    """Reads each table from the first directory in `folders` that has data for it."""

    spark: SparkSession
    folders: list[str]

    def find(self, *names: str) -> str | None:
        """Return the path of the first table matching any of `names`, or None."""
        for folder, name, suffix in product(self.folders, names, ("", ".parquet")):
            path = files.join(folder, name + suffix)
            if files.has_data(self.spark, path):
                return path
        return None

    def require(self, *names: str) -> str:
        """Like `find`, but raise FileNotFoundError if the table has no files."""
        if path := self.find(*names):
            return path
        raise FileNotFoundError(
            f"no files for table {names[0]!r} in {self.folders[-1]}"
        )

    def read(self, table: str, *aliases: str) -> DataFrame:
        """Read a table registered in `schemas.SCHEMAS_BY_TABLE`."""
        path = self.require(table, *aliases)
        return read_parquet(self.spark, [path], schemas.SCHEMAS_BY_TABLE[table])


@dataclass(frozen=True)
class TableFolder:
    """A directory of versioned or unversioned tables."""

    spark: SparkSession
    path: str

    def _as_versions(self, paths: list[str]) -> list[Version]:
        versions = [
            Version(self.spark, path, int(match[1]), match[2] or "")
            for path in paths
            if (match := _VERSION_NAME_PATTERN.fullmatch(files.basename(path)))
        ]
        return sorted(versions, key=lambda version: version.number)

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        markers = files.glob(
            self.spark, files.join(files.literal(self.path), "v*", _PUBLISHED_MARKER)
        )
        return self._as_versions(
            [marker.removesuffix(f"/{_PUBLISHED_MARKER}") for marker in markers]
        )

    def latest(self) -> Version | None:
        """Return the latest published version, or None."""
        return next(reversed(self.versions()), None)

    def _free_number(self, after: int | None) -> int:
        escaped_path = files.literal(self.path)
        if after is None:
            all_versions = self._as_versions(
                files.glob(self.spark, files.join(escaped_path, "v*"))
            )
            return 1 + max((version.number for version in all_versions), default=0)
        candidates = count(after + 1)
        return next(
            n
            for n in candidates
            if not files.exists(self.spark, f"{escaped_path}/v{n:06d}")
        )

    @contextmanager
    def new_version(
        self, label: str = "", after: int | None = None
    ) -> Iterator[Version]:
        """Yield the next version and publish it if the `with` block exits without an error.

        Writers that use no labels can pass the previous version number as `after` to avoid listing
        all versions.
        """
        number = self._free_number(after)
        name = f"v{number:06d}-{label}" if label else f"v{number:06d}"
        version = Version(self.spark, files.join(self.path, name), number, label)
        yield version
        files.create_marker(self.spark, version.marker)

    def publish(self, label: str = "", /, **tables: DataFrame) -> Version:
        """Publish tables atomically as the next version."""
        with self.new_version(label) as version:
            version.write(**tables)
        return version

    def plain(self) -> TableReader:
        """Return a reader for the unversioned tables in the root directory."""
        return TableReader(self.spark, [self.path])

    def current(self) -> TableReader:
        """Return a reader for the current snapshot, unaffected by versions published later."""
        newest_first = [version.path for version in reversed(self.versions())]
        return TableReader(self.spark, [*newest_first, self.path])


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the current snapshot of a table registered in `schemas.SCHEMAS_BY_TABLE`."""
    return TableFolder(spark, folder).current().read(table)
