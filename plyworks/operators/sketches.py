"""Single-pass approximate aggregations using mergeable sketches. Only sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The percentile rank error is at most the number of values divided by this.
_PERCENTILE_ACCURACY = 4000
# Per-task frequency sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def estimate_distinct_players(games: DataFrame, by: str) -> DataFrame:
    """Count games and estimate distinct players per value of `by` and overall (`scope` 'all')."""
    # Hash usernames first because the sketch ignores empty strings.
    username_hashes = F.explode(F.array(F.xxhash64("white"), F.xxhash64("black")))
    sketches = (
        games.select(by, username_hashes.alias("name"))
        .groupBy(by)
        .agg(
            F.shiftright(F.count("*"), 1).alias("games"),
            F.hll_sketch_agg("name", _REGISTER_BITS).alias("names"),
        )
    )
    overall = sketches.agg(
        F.sum("games").alias("games"), F.hll_union_agg("names").alias("names")
    )
    return (
        sketches.withColumn("scope", F.lit(by))
        .unionByName(
            overall.withColumn("scope", F.lit("all")), allowMissingColumns=True
        )
        .select("scope", by, "games", F.hll_sketch_estimate("names").alias("players"))
        .fillna(0, ["games", "players"])
    )


def approx_percentiles(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Estimate percentiles 1 to 99 of each column per group, as (by, feature, pct, n, cut)."""
    percentages = F.expr(
        "array({})".format(", ".join(f"{pct / 100}D" for pct in range(1, 100)))
    )
    return (
        df.unpivot(by, list(columns), "feature", "value")
        .groupBy(by, "feature")
        .agg(
            F.count("value").alias("n"),
            F.percentile_approx("value", percentages, _PERCENTILE_ACCURACY).alias(
                "cuts"
            ),
        )
        .select(by, "feature", "n", F.posexplode("cuts").alias("place", "cut"))
        .select(by, "feature", (F.col("place") + 1).alias("pct"), "n", "cut")
    )


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find values with a relative frequency of at least `min_support`: (column, occurrences, total).

    All such values are returned, and none with less than half that frequency. The error in each
    count is at most `min_support * total / 4`.
    """
    # A frequent-items sketch that tracks k values has an error below 3.5 / k of the total.
    max_items_tracked = math.ceil(3.5 / (min_support / 4))
    top_k = math.ceil(2 / min_support)
    return (
        df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(`{column}`, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count(column).alias("total"),
        )
        # Without a grouping key, a task with no sketches would still try to combine them and fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("total").alias("total"),
        )
        .select("total", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(
            F.isnotnull("item")
            & (F.col("count") >= 0.75 * min_support * F.col("total"))
        )
        .select(
            F.col("item").alias(column), F.col("count").alias("occurrences"), "total"
        )
    )
