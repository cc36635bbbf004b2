"""Data quality checks and profiling to validate tables for downstream jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plyworks.functions.movetext import ply_color
from plyworks.functions.tags import start_second, tag_value
from plyworks.operators.lookup import LookupTable
from plyworks.operators.ordering import with_running
from plyworks.sources.scratch import materialize


def find_schema_mismatches(
    actual_schema: StructType, expected_schema: StructType
) -> list[str]:
    """Return a message for each column that is missing, unexpected or of the wrong type."""
    actual = {field.name: field.dataType.simpleString() for field in actual_schema}
    expected = {field.name: field.dataType.simpleString() for field in expected_schema}
    return [
        f"{name}: expected {expected.get(name, 'no such column')}, found {actual.get(name, 'none')}"
        for name in expected | actual
        if expected.get(name) != actual.get(name)
    ]


def preview(
    df: DataFrame, num_rows: int, order_by: Sequence[str], transpose: bool = False
) -> DataFrame:
    """Return the first `num_rows` rows sorted by `order_by`, optionally transposed."""
    sort_columns = [*order_by, *(name for name in df.columns if name not in order_by)]
    # The first sort key alone bounds the candidate rows, so the scan can skip the rest.
    first_key = F.col(order_by[0])
    if smallest_keys := df.select(first_key).orderBy(first_key).head(num_rows):
        df = df.filter(first_key.isNull() | (first_key <= smallest_keys[-1][0]))
    top_rows = df.orderBy(sort_columns).limit(num_rows)
    if not transpose:
        return top_rows
    strings = F.array(*(F.col(name).cast("string") for name in df.columns)).alias(
        "texts"
    )
    collected = top_rows.agg(
        F.sort_array(F.collect_list(F.struct(*sort_columns, strings))).alias("rows")
    )
    exploded = collected.select(
        "rows", F.posexplode(F.lit(df.columns)).alias("place", "column")
    )
    column_index = F.col("place")
    cells = [
        F.get("rows", i)["texts"][column_index].alias(f"row_{i + 1}")
        for i in range(num_rows)
    ]
    return exploded.select("column", *cells)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each value, including null, as (item, n)."""
    return df.groupBy(F.col(column).alias("item")).agg(F.count("*").alias("n"))


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's ordinal, type and null count, with the table's row and file counts."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(
        F.lit(table_name).alias("table_name"),
        F.inline("columns"),
        F.lit(len(df.inputFiles())).cast("long").alias("file_count"),
    )


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Count integer values in equal-width bins from min to max: (bin, bin_start, bin_end, n).

    The last bin includes its upper edge. Bin assignment uses exact arithmetic at any magnitude.
    """
    values = df.select(F.col(column).cast("decimal(20,0)").alias("value")).dropna()
    min_value, max_value = values.agg(F.min("value"), F.max("value")).first()
    all_bins = df.sparkSession.range(0, 0 if min_value is None else bins, 1, 1)

    # Bounds are doubled so that a single-value range can be padded by 0.5 on each side.
    padding = int(min_value == max_value)
    low = 2 * int(min_value or 0) - padding
    high = 2 * int(max_value or 0) + padding
    bin_index = F.expr(
        f"int(least((2 * value - ({low})) * {bins} div {high - low}, {bins - 1}))"
    )
    counts = values.groupBy(bin_index.alias("bin")).agg(F.count("*").alias("n"))

    def bin_edge(index_expr: str) -> Column:
        return F.expr(
            f"double({bins * low}BD + ({index_expr}) * {high - low}BD) / {2 * bins}"
        )

    return (
        all_bins.select(F.col("id").cast("int").alias("bin"))
        .join(counts, "bin", "left")
        .select(
            "bin",
            bin_edge("bin").alias("bin_start"),
            bin_edge("bin + 1").alias("bin_end"),
            "n",
        )
        .fillna(0, ["n"])
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with total (`key_rows`) and distinct (`key_variants`) row counts."""
    return (
        df.groupBy(df.columns)
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("key_rows"), F.count("*").alias("key_variants"))
        .filter(F.col("key_rows") > 1)
    )


def find_duplicate_dimension_rows(
    dimension: DataFrame, facts: DataFrame, key: str
) -> DataFrame:
    """Return dimension rows with a duplicate key, and the number of `fact_rows` referencing it."""
    fact_counts = facts.groupBy(key).agg(F.count("*").alias("fact_rows"))
    duplicates = (
        duplicate_keys(dimension, key)
        .join(fact_counts, key, "left")
        .fillna(0, ["fact_rows"])
    )
    return LookupTable(duplicates, [key]).attach(dimension, how="inner")


def staged_summary(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Reconcile staged games and moves in a one-row summary, scanning each table once."""
    color = F.col("color")
    plies = F.col("plies")
    has_game = F.col("unrated").isNotNull()
    move_counts = moves.groupBy("game_id").agg(
        F.count("*").alias("plies"),
        F.count_if(color == "White").alias("white"),
        F.count_if(color == "Black").alias("black"),
        F.count("clock").alias("clock"),
    )
    is_unrated = F.col("white_elo").isNull() | F.col("black_elo").isNull()
    shares = [
        F.try_divide(F.sum(name), F.sum(plies)).alias(f"{name}_share")
        for name in ("white", "black", "clock")
    ]
    return (
        games.select("game_id", is_unrated.alias("unrated"))
        .join(move_counts, "game_id", "full")
        .agg(
            F.count_if(has_game).alias("game_rows"),
            F.sum(plies).alias("move_rows"),
            F.count_if("unrated").alias("unrated_games"),
            F.count_if(plies.isNull()).alias("games_without_moves"),
            F.count_if(~has_game).alias("orphan_game_ids"),
            F.sum(F.when(~has_game, plies)).alias("orphan_moves"),
            F.max(plies).alias("longest_game_plies"),
            *shares,
        )
        .fillna(0, ["move_rows", "orphan_moves"])
    )


def color_shares(moves: DataFrame) -> DataFrame:
    """Return each colour's share of plies, for games with and without clock comments."""
    move_counts = moves.groupBy("game_id", "color").agg(
        F.count("*").alias("plies"),
        F.count("clock").alias("clocks"),
        F.count_if(F.col("color") != ply_color(F.col("ply"))).alias("off_parity"),
    )
    has_clocks = F.max("clocks").over(Window.partitionBy("game_id")) > 0
    share = F.col("plies") / F.sum("plies").over(Window.partitionBy("has_clocks"))
    return (
        move_counts.withColumn("has_clocks", has_clocks)
        .groupBy("has_clocks", "color")
        .agg(F.sum("plies").alias("plies"), F.sum("off_parity").alias("off_parity"))
        .select("has_clocks", "color", "plies", share.alias("share"), "off_parity")
    )


def check_monotonic(
    df: DataFrame, group_by: str, order_by: str, column: str
) -> DataFrame:
    """Check per group that `column` never decreases along `order_by`; report the first decrease."""
    deduplicated = materialize(df.select(group_by, order_by, column).distinct())
    maxima = {"previous": F.struct(order_by, column)}
    is_decrease = F.col(column) < F.col("previous")[column]
    return (
        with_running(
            deduplicated.rows,
            [group_by],
            order_by,
            None,
            maxima,
            deduplicated.row_count,
        )
        .groupBy(group_by)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_decrease).alias("descents"),
            F.min(F.when(is_decrease, F.col(order_by))).alias(
                f"first_descent_{order_by}"
            ),
        )
        .withColumn("is_chronological", F.col("descents") == 0)
    )


def late_games(game_records: DataFrame) -> DataFrame:
    """Count games per dump that started before a preceding game, and report the maximum delay."""
    header, start = F.col("header"), F.col("start")
    dated_records = game_records.withColumns(
        {"date": tag_value(header, "UTCDate"), "time": tag_value(header, "UTCTime")}
    )
    start_expr = start_second(F.col("date"), F.col("time")).alias("start")
    start_times = materialize(dated_records.select("dump_name", "game_id", start_expr))
    delay = F.col("latest_start") - start
    return (
        with_running(
            start_times.rows,
            ["dump_name"],
            "game_id",
            None,
            {"latest_start": start},
            start_times.row_count,
        )
        .groupBy("dump_name")
        .agg(
            F.count("*").alias("game_count"),
            F.count(start).alias("dated_games"),
            F.count_if(delay > 0).alias("late_games"),
            F.greatest(F.max(delay), F.lit(0)).alias("max_late_seconds"),
        )
    )
