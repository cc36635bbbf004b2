"""Test the LSH forest join against a brute-force comparison of all pairs of shingle sets."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plyworks.llm import tiles
from plyworks.llm.cores import assured_similarity
from plyworks.llm.forest import LSHForest, overlaps, shingle_hashes
from plyworks.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from plyworks.llm.queries import near_copy_classes, read_corpus_table
from tests.compare import collect_sorted_rows
from tests.faults import fail_each_task_once
from tests.llm import corpora
from tests.llm.corpora import (
    brute_force_clusters,
    documents,
    apply_random_edits,
    random_text,
)


def brute_force_jaccard_clusters(
    texts: list[str | None], threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple]:
    def build_shingles(words: list[str]) -> set[tuple]:
        starts = range(max(len(words) - shingle_size + 1, 1))
        return {tuple(words[i : i + shingle_size]) for i in starts} - {()}

    shingle_sets = [build_shingles((text or "").split()) for text in texts]
    return brute_force_clusters(
        shingle_sets, lambda a, b: a and len(a & b) / len(a | b) >= threshold
    )


def texts_near_threshold() -> list[str]:
    """Generate one large near-duplicate group (a third), small groups, a chain and a shared passage."""
    rng = random.Random(3)
    chain_words = random_text("chain", 400).split()
    texts = [
        apply_random_edits(random_text("hot", 150), rng, rng.randrange(4))
        for _ in range(90)
    ]
    texts += [
        apply_random_edits(random_text(n % 25, 90), rng, rng.randrange(3))
        for n in range(100)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 8)]
    texts += [
        f"{random_text('passage', 60)} {random_text(-n, n)}" for n in range(1, 40)
    ]
    return rng.sample(texts, len(texts))


def test_clusters_and_link_counts_match_brute_force(spark, small_tables):
    ids, texts = zip(
        *collect_sorted_rows(read_corpus_table(spark, small_tables), "doc_id", "text")
    )
    expected = [
        (ids[i], ids[label], degree)
        for i, label, degree in brute_force_jaccard_clusters(texts)
    ]
    assert collect_sorted_rows(near_copy_classes(spark, small_tables)) == expected


@pytest.mark.parametrize("crowd", [2, 1000])
def test_counts_each_link_once_across_tiles(spark, nothing_broadcast, crowd):
    texts = texts_near_threshold()
    result_df = jaccard_join(
        documents(spark, texts), SimilarityConfig(block_shingles=8000, crowd=crowd)
    )
    assert collect_sorted_rows(result_df) == brute_force_jaccard_clusters(texts)


def test_splits_skewed_group_even_if_it_fits_one_block(spark, tmp_path):
    members_df = spark.range(1200).selectExpr(
        "id AS item", "if(id < 400, 0, id div 2) AS group"
    )
    loads_df = members_df.withColumn("load", F.lit(1))
    tiled_df = tiles._in_tiles(members_df, loads_df, 500, F.lit(False), str(tmp_path))
    tile_items_df = tiled_df.groupBy("group", "low_block", "high_block").agg(
        F.collect_set("item")
    )
    hot_tiles = [items for group, *_, items in tile_items_df.collect() if group == 0]
    assert max(map(len, hot_tiles)) < 320
    assert (
        len({(a, b) for items in hot_tiles for a in items for b in items}) == 400 * 400
    )


def test_large_near_duplicate_group_scales_linearly(spark, monkeypatch):
    base_text = random_text("hot", 150)
    rng = random.Random(5)
    texts = [f"{base_text} {n % 700}" for n in range(800)] + [
        apply_random_edits(base_text, rng, 3) for _ in range(5)
    ]
    original_in_tiles = tiles._in_tiles
    tiled_row_counts = []

    def tile_and_count(*args):
        tiled_df = original_in_tiles(*args)
        tiled_row_counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(tiles, "_in_tiles", tile_and_count)
    result_df = jaccard_join(
        documents(spark, texts), SimilarityConfig(block_shingles=8000)
    )
    assert collect_sorted_rows(result_df) == brute_force_jaccard_clusters(texts)
    assert 0 < sum(tiled_row_counts) < 2 * len(texts)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 40), st.tuples(*[st.sets(st.integers(0, 60), max_size=6)] * 2))
def test_similarity_lower_bound_holds_for_any_centre(size, changes):
    centre = np.arange(size)
    left, right = ((set(range(size)) ^ change) or {0} for change in changes)
    lower_bound = min(
        assured_similarity(np.array(list(shingles)), centre)
        for shingles in (left, right)
    )
    assert len(left & right) / len(left | right) >= lower_bound


def test_custom_config_with_task_retries(spark):
    texts = texts_near_threshold()
    docs_df = fail_each_task_once(documents(spark, texts))
    result_df = jaccard_join(docs_df, SimilarityConfig(threshold=0.55, shingle_words=3))
    assert collect_sorted_rows(result_df) == brute_force_jaccard_clusters(
        texts, 0.55, 3
    )


def test_shortens_prefixes_until_target_recall_is_reached():
    forest = LSHForest()
    shingle_sets = [shingle_hashes(random_text(n, 104), 5) for n in range(2000)]
    probes = Counter(forest.sign(shingles, 0.8)[1] for shingles in shingle_sets)
    steps = [forest.steps_for(recall, 0.8, probes) for recall in (0.9, 0.999, 0.999999)]
    assert (
        forest.trees
        == steps[0]
        < steps[1]
        < steps[2]
        < forest.steps_for(0.999, 0.5, {})
    )
    assert (
        sum(n for required_steps, n in probes.items() if required_steps > steps[1]) <= 2
    )
    assert forest.steps_for(0.999, 0.8, {1: 90, 150: 10}) == 150
    with pytest.raises(ValueError, match="cannot reach"):
        forest.steps_for(0.9999, 0.1, {})


def test_overlaps_are_exact_across_column_chunks():
    rng = np.random.default_rng(4)
    sizes = (1, 50, 7000, 9000, 8000)
    sets = [np.unique(rng.integers(9000, size=n).astype(np.uint64)) for n in sizes]
    expected = [
        [len(np.intersect1d(left, right)) for right in sets[2:]] for left in sets[:4]
    ]
    assert overlaps(sets[:4], sets[2:]).tolist() == expected


def test_handles_edge_case_rows(spark):
    long_text = random_text("long", 200_000)
    nine_words = random_text("tie", 9)
    rows = [
        (None, "too  short"),
        (1, None),
        (2, ""),
        (3, ""),
        (4, "too short"),
        (4, "too short"),
        (4, "another text"),
        (5, long_text),
        (6, f"{long_text} more"),
        (7, nine_words),
        (8, nine_words.rsplit(" ", 1)[0]),
    ]
    ids, texts = zip(*rows)
    docs_df = corpora.with_clashing_columns(documents(spark, texts, ids))
    singletons = [(n, n, 0) for n in (1, 2, 3, 4)]
    clustered = [(4, 4, 2), (4, 4, 2), (5, 5, 1), (6, 5, 1), (7, 7, 1), (8, 7, 1)]
    assert collect_sorted_rows(jaccard_join(docs_df)) == [
        (None, 4, 2),
        *singletons,
        *clustered,
    ]

    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert Counter(row[:2] for row in deduplicated_rows) == Counter(
        rows[i] for i in (1, 2, 3, 4, 6, 7, 9)
    )
    corpora.assert_clashing_columns_intact(deduplicated_rows)
    assert jaccard_join(docs_df.limit(0)).collect() == []
