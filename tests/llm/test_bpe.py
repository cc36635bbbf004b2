"""Test BPE encoding and decoding against the tokenizers library and naive pair-by-pair merging."""

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plyworks.llm import bpe
from plyworks.llm.pair_index import MergeRules, PairIndex
from plyworks.llm.queries import (
    WORD_TOKENIZER,
    read_corpus_table,
    token_digests,
    word_vocabulary,
)
from tests import samples
from tests.compare import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents, random_text, sha256

MERGE_RULES = [
    (0, 0, 2),
    (0, 1, 3),
    (2, 2, 4),
    (1, 1, 5),
    (3, 3, 6),
    (2, 0, 7),
    (1, 2, 8),
]
GAP = 9


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def edge_case_texts() -> list[str]:
    """Generate texts mixing whitespace, contractions, special tokens and random code points."""
    rng = random.Random(1)
    fragments = [*"  \n\t\r\0\1\x1c\x85\xa0\u2028\u0301'sİΣß9٣é😀中!"]
    fragments += ["'LL", "<|endoftext|>", "<|", "aaa"]
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(600)]
    code_points = [cp for cp in range(0, 0x20000, 7) if not 0xD800 <= cp < 0xE000]
    return texts + ["".join(map(chr, rng.sample(code_points, 200))) for _ in range(100)]


@given(st.lists(st.sampled_from([0, 0, 1, GAP]), max_size=40))
def test_pair_index_matches_lowest_rank_leftmost_merging(inner_symbols):
    symbols = [GAP, *inner_symbols, GAP]
    actual = (
        PairIndex(np.array(symbols, np.int32), MergeRules(MERGE_RULES))
        .merge_all()
        .tolist()
    )
    while candidates := [
        (rank, pos)
        for rank, rule in enumerate(MERGE_RULES)
        for pos in range(len(symbols))
        if tuple(symbols[pos : pos + 2]) == rule[:2]
    ]:
        rank, pos = min(candidates)
        symbols[pos : pos + 2] = [MERGE_RULES[rank][2]]
    assert actual == symbols


def test_rejects_out_of_order_merge_rules():
    with pytest.raises(ValueError, match="later merge"):
        MergeRules(MERGE_RULES[::-1])


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(bpe, "_SLICE_BYTES", 3000)
    monkeypatch.setattr(bpe, "_SLICE_TOKENS", 3000)
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 500)
    texts = edge_case_texts()
    tokenizer = load_reference_tokenizer(name)
    vocabulary = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))
    result_df = bpe.decode(bpe.encode(documents(spark, texts), vocabulary), vocabulary)
    rows = collect_sorted_rows(result_df, "doc_id", "ids", "decoded")
    for text, (_, ids, decoded) in zip(texts, rows, strict=True):
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert decoded == text or name == WORD_TOKENIZER


def test_token_digests_match_reference_tokenizer(spark, small_tables):
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_corpus_table(spark, small_tables), "doc_id", "text"
    ):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert collect_sorted_rows(token_digests(spark, small_tables)) == expected


def test_handles_edge_case_rows(spark):
    vocabulary = word_vocabulary()
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    texts = [
        None,
        "",
        " \n",
        "twice",
        "twice",
        "ab" * 100_000 + "a" * 99_999,
        random_text(1, 100_000),
    ]
    docs_df = corpora.with_clashing_columns(
        documents(spark, texts, [None, 1, 2, 3, 3, 4, 5])
    )
    rows = bpe.round_trip(docs_df.withColumn("ids", F.lit("old")), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == tokenizer.decode(row.ids)
    corpora.assert_clashing_columns_intact(rows)
    assert bpe.round_trip(docs_df.limit(0), vocabulary).collect() == []

    encoded_df = samples.columns(spark, ids=[None, [], [320]])
    assert collect_sorted_rows(bpe.decode(encoded_df, vocabulary), "decoded") == [
        ("",),
        ("",),
        ("a</w>",),
    ]
    with pytest.raises(PythonException):
        bpe.decode(
            samples.columns(spark, ids=[[vocabulary.size]]), vocabulary
        ).collect()
