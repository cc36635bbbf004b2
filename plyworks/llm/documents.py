"""Document keys and helpers for joining per-document results back to the input rows.

Operators work on narrow tables of hashes and join their results to the text in a final step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.operators.lookup import fits_broadcast
from plyworks.sources.scratch import materialize

_MAX_DOC_ID = 2**63 - 1


def document_key() -> Column:
    """Build a non-null `document` key that sorts by id and distinguishes texts sharing an id."""
    position = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    content_hash = F.xxhash64("doc_id", "text")
    return F.struct(position.alias("position"), content_hash.alias("content")).alias(
        "document"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def attach(
    df: DataFrame,
    join_key: Column,
    results_df: DataFrame,
    how: str = "left",
    scratch_dir: str | None = None,
) -> tuple[DataFrame, str]:
    """Join results as a single struct column; return the joined DataFrame and that column's name.

    The first column of `results_df` must be unique and match `join_key`. The results are
    materialized to measure their size and broadcast only if small. Otherwise the join shuffles. A
    hot key then occurs only if a row is heavily duplicated, and the AQE skew join splits it.
    """
    key_col = unique_column_name(df, "key")
    struct_col = unique_column_name(df, "found")
    result_key, *value_cols = results_df.columns
    packed_df = results_df.select(
        F.col(result_key).alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    materialized = materialize(packed_df, scratch_dir)
    lookup_df = (
        F.broadcast(materialized.rows)
        if fits_broadcast(materialized)
        else materialized.rows.hint("merge")
    )
    keyed_df = df.withColumn(key_col, join_key)
    return keyed_df.join(lookup_df, key_col, how).drop(key_col), struct_col
