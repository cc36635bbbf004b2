"""Plain Parquet tables with exactly-once appends and overwrites.

Any Parquet reader can open `star/fact_game/` and see each row once. A job first stages its change
as a version under `_changes/`, and moves the files into the tables only after committing it::

    star/fact_game/v000001-part-...parquet
    star/fact_game/v000002-part-...parquet
    star/_changes/v000002-add/_PUBLISHED

A run interrupted before writing the commit marker leaves the tables unchanged. One interrupted
while moving files is rolled forward the next time `PlainTables` opens the directory. Overwritten
files are retained in the change's `_replaced/` directory.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plyworks import schemas
from plyworks.sources import files
from plyworks.sources.tables import TableFolder, Version, read_parquet

ADD, REPLACE = "add", "replace"
SUCCESS_MARKER = "_SUCCESS"


def _version_prefix(change: Version) -> str:
    return f"v{change.number:06d}-"


class PlainTables:
    """A directory of plain Parquet tables. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._log = TableFolder(spark, files.join(path, "_changes"))
        if latest := self._log.latest():
            self._apply(latest)

    def _inside(self, folder: str, pattern: str = "*") -> list[str]:
        return files.glob(self.spark, files.join(files.literal(folder), pattern))

    def _apply(self, change: Version) -> None:
        """Move a change's pending files into place. `_SUCCESS` is removed first and added last."""
        for staged_dir in self._inside(change.path, "[^_]*"):
            if not (pending := self._inside(staged_dir)):
                continue
            table = files.basename(staged_dir)
            table_dir = self.table_path(table)
            if change.label.startswith(REPLACE):
                old_files = [
                    p
                    for p in self._inside(table_dir)
                    if _version_prefix(change) not in files.basename(p)
                ]
                files.move_into(
                    self.spark, old_files, files.join(change.path, "_replaced", table)
                )
            markers = [
                path for path in pending if files.basename(path) == SUCCESS_MARKER
            ]
            data_files = [
                path
                for path in pending
                if not files.basename(path).startswith(("_", "."))
            ]
            files.move_into(self.spark, data_files, table_dir, _version_prefix(change))
            if not self._inside(table_dir, SUCCESS_MARKER):
                files.move_into(self.spark, markers, table_dir)

    def table_path(self, table: str) -> str:
        return files.join(self.path, table)

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read the current contents of a table."""
        return read_parquet(
            self.spark,
            [self.table_path(table)],
            schema or schemas.SCHEMAS_BY_TABLE[table],
        )

    def changes(self) -> list[Version]:
        """Return the changes, oldest first, starting from the latest `REPLACE` if there is one."""
        changes = self._log.versions()
        replace_indices = [
            i for i, change in enumerate(changes) if change.label.startswith(REPLACE)
        ]
        return changes[max(replace_indices, default=0) :]

    def brought_by(self, change: Version, table: str) -> DataFrame:
        """Read the rows written to a table by one of the versions in `changes()`."""
        paths = self._inside(self.table_path(table), f"{_version_prefix(change)}*")
        return read_parquet(self.spark, paths, schemas.SCHEMAS_BY_TABLE[table])

    @contextmanager
    def change(self, mode: str, label_suffix: str = "") -> Iterator[Version]:
        """Yield a version to write to, then apply it as an append (`ADD`) or overwrite (`REPLACE`)."""
        with self._log.new_version(
            f"{mode}-{label_suffix}" if label_suffix else mode
        ) as version:
            yield version
        self._apply(version)

    def replace(self, **tables: DataFrame) -> "PlainTables":
        """Overwrite the given tables in a single commit, leaving the others unchanged."""
        with self.change(REPLACE) as version:
            version.write(**tables)
        return self
