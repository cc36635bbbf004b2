"""Tests that skew-handling operators return exact results and split hot keys to avoid oversized groups."""

import random
from dataclasses import replace
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plyworks.operators import ordering
from plyworks.operators.lookup import (
    BROADCAST_ROWS_SETTING,
    LookupTable,
    fits_broadcast,
)
from plyworks.operators.ordering import (
    BLOCK_COLUMN,
    Blocks,
    OrderStatistics,
    with_lookback,
    with_running,
)
from plyworks.sources.scratch import materialize
from tests import samples
from tests.compare import assert_dataframes_equal, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, half with key 0, with an unevenly distributed ordering column."""
    ids_df = spark.range(30_000)
    return ids_df.selectExpr(
        "if(id % 2 = 0, 0, id % 1001) AS key", "id * id * id AS at"
    )


def test_hot_key_is_split_into_balanced_contiguous_blocks(skewed):
    blocked_df = Blocks(skewed, ["key"], "at").assign(skewed)
    agg_exprs = F.min("at"), F.max("at"), F.count("*")
    hot_blocks = collect_sorted_rows(
        blocked_df.filter("key = 0").groupBy(BLOCK_COLUMN).agg(*agg_exprs)
    )
    assert max(size for *_, size in hot_blocks) < 30_000 / 8
    assert all(
        previous[2] < current[1]
        for previous, current in zip(hot_blocks, hot_blocks[1:])
    )
    assert blocked_df.filter(f"key <> 0 AND {BLOCK_COLUMN} IS NOT NULL").isEmpty()


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_sequential_reference(spark, keys):
    values = random.Random(2).choices(range(-50, 50), k=700)
    df = samples.columns(
        spark, key=["k"] * 700, at=[n**5 - 10**9 for n in range(700)], x=values
    )
    x = F.col("x")
    running_df = with_running(
        df.repartition(5), keys, "at", sums={"total": x}, maxima={"most": x}
    )
    _, totals, maxima = zip(*collect_sorted_rows(running_df, "at", "total", "most"))
    assert totals == (0, *accumulate(values[:-1]))
    assert maxima == (None, *accumulate(values[:-1], max))


def test_lookback_crosses_range_boundaries(spark):
    df = spark.range(-5000, 9000).selectExpr("'k' AS key", "id AS at")
    lagged_df = with_lookback(
        df, "key", "at", 3, "back", lambda window: F.lag("at", 3).over(window)
    )
    expected = [(n, n - 3 if n > -4998 else None) for n in range(-5000, 9000)]
    assert collect_sorted_rows(lagged_df, "at", "back") == expected


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=30),
    data=st.data(),
)
def test_order_statistic_is_exact_for_any_rank(spark, values, data):
    rank = data.draw(st.integers(0, len(values) - 1))
    statistics = OrderStatistics.of(samples.columns(spark, x=values), "x")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ordering, "_SELECTION_BINS", data.draw(st.sampled_from([4, 1 << 16]))
        )
        assert statistics.at(rank) == sorted(values)[rank]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_lookup_matches_standard_join(spark, configure, skewed, how, broadcast_rows):
    configure(BROADCAST_ROWS_SETTING, broadcast_rows)
    df = skewed.withColumn("key", F.nullif("key", F.lit(7)))
    lookup_df = spark.range(600).selectExpr("id AS key", "string(id) AS name")
    assert_dataframes_equal(
        LookupTable(lookup_df, ["key"]).attach(df, how=how),
        df.join(lookup_df, "key", how),
    )


def test_broadcast_size_estimate_uses_projection_only_when_numeric(spark, tmp_path):
    random_columns = [F.rand(seed).alias(f"x{seed}") for seed in range(20)]
    wide_table = materialize(
        spark.range(100_000).select("id", *random_columns), str(tmp_path)
    )
    assert not fits_broadcast(wide_table)
    assert fits_broadcast(replace(wide_table, rows=wide_table.rows.select("id", "x0")))
    assert not fits_broadcast(
        replace(wide_table, rows=wide_table.rows.selectExpr("id", "string(x0)"))
    )


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, configure, skewed
):
    configure(BROADCAST_ROWS_SETTING, 100)
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = LookupTable(
        spark.range(1001).selectExpr("id AS key", "id AS x"), ["key"]
    ).attach(skewed)
    assert "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    assert max(
        collect_sorted_rows(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    ) < (30_000 / 4,)
