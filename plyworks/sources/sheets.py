"""Read and write tournament sheets: CSV files that each have their own header.

Spark's CSV reader applies one column order to all files, so sheets are read as text and each line is
parsed against its own file's header. A single scan handles any number of sheets and layouts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plyworks import schemas
from plyworks.functions.text import decode_utf8, is_full_match
from plyworks.operators.lookup import LookupTable
from plyworks.sources import files
from plyworks.sources.lines import list_by_name, read_lines
from plyworks.sources.scratch import materialize
from plyworks.sources.tables import read_parquet

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
MAX_EXTRA_COLUMNS = 1000
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_sheet_lines(
    spark: SparkSession, paths: Sequence[str], scratch_dir: str | None = None
) -> DataFrame:
    """Read CSV files from paths, directories or glob patterns as (sheet_name, line_no, line)."""
    sheet_paths = list(list_by_name(spark, paths).values())
    if not sheet_paths:
        return read_parquet(spark, [], schemas.SHEET_LINES)
    decoded_line = F.rtrim(decode_utf8(F.col("line")), F.lit("\r"))
    lines = read_lines(spark, sheet_paths, scratch_dir).withColumn("line", decoded_line)
    return lines.toDF(*schemas.SHEET_LINES.names)


def _fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        is_empty = field.isin("", '""')
        return (
            F.when(is_empty, None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    terminated = F.concat(line, F.lit(","))
    return F.transform(
        F.regexp_extract_all(terminated, F.lit(rf"\G({_FIELD_PATTERN}),"), 1), unquote
    )


def _has_valid_quoting(line: Column) -> Column:
    return is_full_match(line, f"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+")


def parse_sheets(
    lines: DataFrame,
    columns: Sequence[str],
    renames: Mapping[str, str],
    scratch_dir: str | None = None,
) -> tuple[DataFrame, list[str]]:
    """Parse non-empty data lines into `columns`, returning the rows and the extra column names.

    Fields are resolved against their own sheet's header. If a name is duplicated after renaming,
    the first occurrence is used. The `own_fields` array has one entry per extra column. `problem`
    holds the reason a line is malformed, or null if it is valid.
    """
    line = F.col("line")
    header = F.col("header")
    fields = F.col("fields")

    def apply_renames(name: Column) -> Column:
        matches = [F.when(name == old, new) for old, new in renames.items()]
        return F.coalesce(*matches, name, F.lit(""))

    headers = (
        lines.groupBy("sheet_name")
        .agg(
            F.min("line_no").alias("header_no"), F.min_by(line, "line_no").alias("line")
        )
        .select(
            "sheet_name",
            "header_no",
            F.when(
                _has_valid_quoting(line), F.transform(_fields(line), apply_renames)
            ).alias("header"),
        )
    )
    parse_error = (
        F.when(header.isNull(), "broken_header")
        .when(~_has_valid_quoting(line), "broken_quoting")
        .when(F.size(fields) > F.size(header), "too_many_fields")
    )
    header_table = materialize(headers, scratch_dir)
    names_df = header_table.rows.select(F.explode(header).alias("name")).filter(
        ~F.col("name").isin(*columns)
    )
    extra_names = [
        name
        for (name,) in names_df.distinct().orderBy("name").head(MAX_EXTRA_COLUMNS + 1)
    ]
    if len(extra_names) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"the sheets have more than {MAX_EXTRA_COLUMNS} different column names"
        )

    def get_field(name: str | Column) -> Column:
        return F.get(fields, F.array_position(header, name).cast("int") - 1)

    extra_fields = F.transform(F.lit(extra_names).cast("array<string>"), get_field)
    parsed = (
        LookupTable(header_table, ["sheet_name"])
        .attach(lines.filter(line != ""))
        .filter(F.col("line_no") > F.col("header_no"))
        .withColumn("fields", _fields(line))
        .withColumns({"own_fields": extra_fields, "problem": parse_error})
        .select(
            *lines.columns,
            *[get_field(n).alias(n) for n in columns],
            "own_fields",
            "problem",
        )
    )
    return parsed, extra_names


def expand_extra_columns(names: Sequence[str], taken: Sequence[str]) -> list[Column]:
    """Expand `own_fields` into columns, appending underscores to empty or taken names (ignoring case)."""
    used_names = {"", *map(str.lower, taken)}
    columns = []
    for index, name in enumerate(names):
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(F.get("own_fields", index).alias(name))
    return columns


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV with a header, using the sheets' quoting and preserving whitespace."""
    df.write.csv(path, **_CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by `write_csv`."""
    return spark.read.csv(files.literal(path), schema, **_CSV_OPTIONS)
