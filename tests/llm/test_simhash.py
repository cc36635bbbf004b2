"""Test SimHash against a bitwise reference and the Hamming join against brute-force search."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from plyworks.llm.simhash import as_hex, hamming_join, hamming_similarity, simhash
from tests import samples
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    brute_force_clusters,
    documents,
    apply_random_edits,
    random_text,
)


def by_voting(text: str | None) -> str:
    votes = [0] * 64
    for term, count in Counter((text or "").lower().encode().split()).items():
        weight, term_hash = count.bit_length() * min(len(term), 12), xxh3_64_intdigest(
            term
        )
        votes = [
            vote + (weight if term_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return f"{sum(1 << bit for bit, vote in enumerate(votes) if vote > 0):016x}"


def test_simhash_matches_weighted_vote_reference(spark):
    long_text = random_text(1, 100_000, vocabulary=9000)
    texts = [
        None,
        "",
        " \n",
        "tie two",
        "Ünï ünï\tx" + " extraordinarily" * 5,
        long_text,
    ]
    actual_df = documents(spark, texts).select("doc_id", as_hex(simhash(F.col("text"))))
    assert collect_sorted_rows(actual_df) == list(enumerate(map(by_voting, texts)))


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(1)
    texts = [random_text(n, 300) for n in range(40)]
    edited_texts = {
        f"after_{n}": [apply_random_edits(text, rng, n) for text in texts]
        for n in (0, 3, 100)
    }
    df = samples.columns(spark, **edited_texts, unrelated=texts[::-1])
    mean_similarities = [
        F.avg(hamming_similarity(simhash(df[0]), simhash(df[name])))
        for name in df.columns
    ]
    identical, few_edits, many_edits, unrelated = df.agg(*mean_similarities).first()
    assert 1 == identical > few_edits > 0.94 > many_edits > 0.7 > 0.56 > unrelated


def clustered_fingerprints() -> list[int]:
    """Return random fingerprints plus clusters around three centres that exercise the sign bit."""
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    for centre in rng.choices([0, 2**64 - 1, fingerprints[0]], k=200):
        fingerprints.append(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        )
    return fingerprints


@pytest.mark.parametrize(
    ("radius", "blocks", "tile_rows"), [(3, 6, 9), (5, 7, 2048), (0, 1, 2048)]
)
def test_hamming_join_links_all_pairs_within_radius(
    spark, request, radius, blocks, tile_rows
):
    if tile_rows < 100:
        request.getfixturevalue("nothing_broadcast")
    fingerprints = clustered_fingerprints()
    signed_fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    df = samples.columns(
        spark, doc_id=range(len(fingerprints)), fingerprint=signed_fingerprints
    )
    actual = collect_sorted_rows(
        hamming_join(df, radius, blocks, tile_rows), "doc_id", "class_id", "n_links"
    )
    assert actual == brute_force_clusters(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= radius
    )


def test_hamming_join_handles_edge_case_rows(spark):
    doc_ids = [None, 1, 2, 3, 3, 4]
    fingerprints = [7, None, None, 0, 0, -1]
    df = samples.columns(
        spark, doc_id=doc_ids, fingerprint=fingerprints, item=doc_ids, n_links=doc_ids
    )
    assert collect_sorted_rows(hamming_join(df)) == [
        (None, 7, 3, 2),
        (1, None, 1, 0),
        (2, None, 2, 0),
        *[(3, 0, 3, 2)] * 2,
        (4, -1, 4, 0),
    ]
    assert hamming_join(df.limit(0)).collect() == []
