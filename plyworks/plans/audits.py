"""Data quality audits to run between stages, before bad output propagates downstream."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plyworks import schemas
from plyworks.operators import audit
from plyworks.operators.constraints import repeated_key_rows
from plyworks.operators.lookup import LookupTable
from plyworks.plans.reports import show
from plyworks.sources import files
from plyworks.sources.exports import read_export, require_export, stored_name
from plyworks.sources.staged import StagedStore


def _read_stored_schema(spark: SparkSession, paths: list[str]) -> StructType:
    """Read the merged schema of the Parquet files. Conflicting column types raise an error."""
    return spark.read.parquet(*map(files.literal, paths), mergeSchema=True).schema


def _validate_schema(table: str, actual: StructType, expected: StructType) -> None:
    if mismatches := audit.find_schema_mismatches(actual, expected):
        raise ValueError(
            f"{table} does not have its declared schema: {'; '.join(mismatches)}"
        )


def audit_staged(spark: SparkSession, staged_dir: str) -> DataFrame:
    """Validate staged schemas, preview rows, and report consistency between games and moves."""
    store = StagedStore(spark, staged_dir)
    for table, sort_columns in (("games", ["game_id"]), ("moves", ["game_id", "ply"])):
        stored_schema = _read_stored_schema(spark, store.require(table))
        without_origin = StructType(
            [field for field in stored_schema if field.name != "dump_name"]
        )
        _validate_schema(table, without_origin, schemas.SCHEMAS_BY_TABLE[table])
        show(
            f"First rows of {table}", audit.preview(store.read(table), 5, sort_columns)
        )
    return audit.staged_summary(store.games(), store.moves())


def audit_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Validate an export's key types, preview rows, and return counts as (section, item, n)."""

    def select_key_fields(schema: StructType) -> StructType:
        return StructType([field for field in schema if field.name.endswith("_id")])

    paths = require_export(spark, export_dir)
    for table, path in paths.items():
        stored_schema = _read_stored_schema(spark, [path])
        _validate_schema(
            table,
            select_key_fields(stored_schema),
            select_key_fields(schemas.SCHEMAS_BY_TABLE[table]),
        )

    star = read_export(spark, export_dir)
    show("First facts", audit.preview(star.fact_game, 4, ["game_id"], transpose=True))
    duplicate_keys = LookupTable(
        audit.duplicate_keys(star.dim_opening, "opening_id"), ["opening_id"]
    )
    duplicates = duplicate_keys.attach(star.dim_opening, how="semi")
    show(
        "First openings that share a key", audit.preview(duplicates, 10, ["opening_id"])
    )

    category_counts = audit.value_counts(star.fact_game, "game_category")
    sections = [
        category_counts.select(F.lit("game_category").alias("section"), "item", "n")
    ]
    for table, df in star.tables().items():
        item_column = F.lit(stored_name(paths[table])).alias("item")
        counts = repeated_key_rows(df).toDF("rows", "duplicate_keys")
        sections.append(counts.unpivot(item_column, counts.columns, "section", "n"))
    return reduce(DataFrame.unionByName, sections)
