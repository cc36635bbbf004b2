"""Test Pfair mixing: each source deviates from its target share by less than one block."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plyworks.llm.mixing import (
    earliest_deadline_first,
    mix_sources,
    tempered_weights,
    to_integer_weights,
)
from tests.compare import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents


def brute_force_schedule(weights: dict, n_slots: int) -> list[tuple]:
    """Return (source, block, release, deadline) per slot by checking every source in every slot."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    block_counts, schedule = Counter(), []
    for slot in range(n_slots):
        jobs = [
            (math.ceil((block_counts[s] + 1) / w), s, block_counts[s] // w)
            for s, w in shares.items()
        ]
        deadline, source, release = min(job for job in jobs if job[2] <= slot)
        schedule.append((source, block_counts[source], release, deadline))
        block_counts[source] += 1
        assert all(abs(block_counts[s] - w * (slot + 1)) < 1 for s, w in shares.items())
    return schedule


@given(st.lists(st.integers(1, 25), min_size=1, max_size=6))
def test_earliest_deadline_first_matches_brute_force_over_one_period(weights):
    assert earliest_deadline_first(weights) == brute_force_schedule(
        dict(enumerate(weights)), sum(weights)
    )


def test_converts_weights_to_integers():
    assert to_integer_weights({"b": 40, None: 20, "a": 0}) == {"b": 2, None: 1}
    assert to_integer_weights({"a": 0.7, "b": 0.2, "c": 0.1}) == {
        "a": 7,
        "b": 2,
        "c": 1,
    }
    assert to_integer_weights({"a": 1e12, "b": 1}) == {"a": 100_000, "b": 1}
    for invalid_weight in (-1, math.nan, math.inf):
        with pytest.raises(ValueError, match="finite"):
            to_integer_weights({"a": invalid_weight})


def test_mix_follows_schedule_until_a_source_is_exhausted(spark, nothing_broadcast):
    weights = {"books": 1, "code": 1, "news": 2, "web": 7}
    sources = ["web"] * 400 + ["news"] * 50 + ["books"] * 60 + ["code"] * 90
    mixed_df = mix_sources(
        documents(spark, [""] * 600, sources=sources), weights, block_size=4
    )
    rows_per_block = Counter(
        collect_sorted_rows(
            mixed_df, "slot", "source", "block", "release", "deadline", "in_mix"
        )
    )

    schedule = brute_force_schedule(weights, 300)
    cutoff_slot = [job[:2] for job in schedule].index(("news", 13))
    sizes = [
        min(4, sources.count(source) - 4 * block) for source, block, *_ in schedule
    ]
    expected = {
        (slot, *job, slot < cutoff_slot): sizes[slot]
        for slot, job in enumerate(schedule)
    }
    assert rows_per_block == +Counter(expected)


def test_supports_token_sized_blocks_and_seeded_order(spark):
    docs_df = documents(
        spark, ["x" * 10] * 40 + ["x" * 50] * 8, sources=["a"] * 40 + ["b"] * 8
    )

    def collect_slots(df, seed: int) -> list[tuple]:
        mixed_df = mix_sources(df, {"a": 1, "b": 1}, 100, F.col("n_chars"), seed)
        return collect_sorted_rows(mixed_df.filter("in_mix"), "doc_id", "slot")

    baseline = collect_slots(docs_df, 1)
    assert Counter(slot for _, slot in baseline) == dict(enumerate([10, 2] * 4))
    assert (
        baseline
        == collect_slots(docs_df.repartition(5), 1)
        != collect_slots(docs_df, 2)
    )


def test_rare_source_truncates_mix_only_when_no_shortfall_is_allowed(spark):
    docs_df = documents(spark, [""] * 1001, sources=["web"] * 1000 + ["stray"])
    tolerant_count, strict_count = (
        mix_sources(docs_df, {"web": 199, "stray": 1}, 1, shortfall=shortfall)
        .filter("in_mix")
        .count()
        for shortfall in (0.01, 0)
    )
    assert tolerant_count == 1001 and 200 <= strict_count < 400


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "", "a"),
        (2, "x" * 10**6, "b"),
        (3, "", "c"),
    ]
    ids, texts, sources = zip(*rows)
    docs_df = corpora.with_clashing_columns(documents(spark, texts, ids, sources))
    assert tempered_weights(docs_df, 2) == {None: 4, "a": 1, "b": 1, "c": 1}
    weights = {None: 1, "a": 1, "b": 0, "absent": 5}
    mixed_df = mix_sources(docs_df.withColumn("slot", F.lit("old")), weights)
    assert collect_sorted_rows(
        mixed_df, "doc_id", "target_share", "slot", "in_mix"
    ) == [
        (None, 0.5, 0, True),
        *[(1, 0.5, 1, True)] * 2,
        (2, None, None, False),
        (3, None, None, False),
    ]
    corpora.assert_clashing_columns_intact(mixed_df.collect())
    assert mix_sources(docs_df, {}).filter("in_mix").collect() == []
    assert mix_sources(docs_df.limit(0), {"a": 1}).collect() == []
