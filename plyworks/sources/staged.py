"""Append-only store of staged games and moves, with one version per batch of dumps."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plyworks import schemas
from plyworks.sources import files
from plyworks.sources.tables import TableFolder, read_parquet


class StagedStore:
    """Staged games and moves, along with rejected records and a ledger of ingested dumps.

    Each version appends to all of these tables atomically, so a dump is never partially ingested.
    Unversioned `games` and `moves` tables that predate the first version are included read-only.
    They are loaded from `archive` if given, otherwise from the store's directory.
    """

    def __init__(self, spark: SparkSession, path: str, archive: str | None = None):
        self.spark = spark
        self.folder = TableFolder(spark, path)
        self._archive = TableFolder(spark, archive or path).plain()

    def paths(self, table: str) -> list[str]:
        """Return a table's data paths across the archive and all published versions."""
        published_paths = {
            version.table_path(table) for version in self.folder.versions()
        }
        written_paths = files.glob(
            self.spark, files.join(files.literal(self.folder.path), "v*", table)
        )
        archive_path = self._archive.find(table)
        return ([archive_path] if archive_path else []) + [
            path for path in written_paths if path in published_paths
        ]

    def require(self, table: str) -> list[str]:
        """Return a table's `paths`, raising FileNotFoundError if there are none."""
        if paths := self.paths(table):
            return paths
        raise FileNotFoundError(f"no files for table {table!r} in {self.folder.path}")

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read all rows of a table, returning an empty DataFrame if it has no files."""
        return read_parquet(
            self.spark, self.paths(table), schema or schemas.SCHEMAS_BY_TABLE[table]
        )

    def read_after(self, num_versions: int, table: str) -> DataFrame:
        """Read the rows appended to a table after the first `num_versions` versions."""
        paths = [
            version.table_path(table)
            for version in self.folder.versions()[num_versions:]
        ]
        return read_parquet(self.spark, paths, schemas.SCHEMAS_BY_TABLE[table])

    def states(self) -> list[str]:
        """Return fingerprints of the store after 0, 1, 2, ... versions, each unique to this store."""
        archive_paths = list(filter(None, map(self._archive.find, ("games", "moves"))))
        hasher, fingerprints = hashlib.sha256(), []
        for paths in (
            archive_paths,
            *([version.marker] for version in self.folder.versions()),
        ):
            for path in paths:
                hasher.update(files.get_path_fingerprint(self.spark, path).encode())
            fingerprints.append(hasher.hexdigest()[:16])
        return fingerprints

    def games(self) -> DataFrame:
        return read_parquet(self.spark, self.require("games"), schemas.GAMES)

    def moves(self) -> DataFrame:
        return read_parquet(self.spark, self.require("moves"), schemas.MOVES)

    def last_used_id(self) -> int:
        """Return the highest game_id in use, or 0. If the ledger has one, only the ledger is read."""
        if self.paths("dump_ledger"):
            (max_ledger_id,) = (
                self.read("dump_ledger").agg(F.max("last_game_id")).first()
            )
            if max_ledger_id is not None:
                return max_ledger_id
        table_paths = self.paths("games") + self.paths("moves")
        if not table_paths:
            return 0
        game_ids = read_parquet(
            self.spark, table_paths, StructType([schemas.GAMES["game_id"]])
        )
        return game_ids.agg(F.max("game_id")).first()[0] or 0


def read_games(spark: SparkSession, staged_dir: str) -> DataFrame:
    """Read all staged games from a directory."""
    return StagedStore(spark, staged_dir).games()


def read_moves(spark: SparkSession, staged_dir: str) -> DataFrame:
    """Read all staged moves from a directory."""
    return StagedStore(spark, staged_dir).moves()
