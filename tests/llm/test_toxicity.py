"""Test lexicon matching and learning. The insults and their obfuscations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from plyworks.llm.lexicon import ENGLISH_LEXICON, Lexicon
from plyworks.llm.queries import read_corpus_table, toxicity_scores
from plyworks.llm.toxicity import learn_lexicon, score_toxicity
from tests import samples
from tests.compare import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents, random_text


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        (
            "You IDIOT!! trash### $tupid$$$ @moron",
            {"idiot", "trash", "stupid", "moron"},
        ),
        (
            "1d10t 1oser p4th3t1c tr@sh stup!d",
            {"idiot", "loser", "pathetic", "trash", "stupid"},
        ),
        (
            "\u0456d\u0456\u043et ｓｃｕｍ mo\u200bron clówn",
            {"idiot", "scum", "moron", "clown"},
        ),
        ("shut,\n up", {"shut up"}),
        ("closer idiotic oxymoron 10537", set()),
        ("the trash can, a knee-jerk reply and pond scum", set()),
        ("trash in a trash can", {"trash"}),
    ],
)
def test_matches_obfuscated_terms_and_skips_allowlisted_phrases(text, terms):
    assert set(ENGLISH_LEXICON.matcher().densities(text)) == terms


def test_matches_accented_terms_and_unsegmented_scripts():
    matcher = Lexicon({"ré": 1, "rè": 1, "笨蛋": 1, "дурак": 1}).matcher()
    assert set(matcher.densities("re rè 你是笨蛋吗 ДУРАК")) == {"rè", "笨蛋", "дурак"}
    assert Lexicon({}).matcher().densities("anything") == {}


def test_densities_equal_length_normalized_term_counts():
    words = random_text(1, 700, vocabulary=30).split()
    terms = {*words[:5], f"{words[8]} {words[9]}"}
    ngrams = words + [f"{first} {second}" for first, second in zip(words, words[1:])]
    normalized_ngrams = [ngram.replace("l", "i") for ngram in ngrams]
    expected = {
        term: normalized_ngrams.count(term.replace("l", "i")) / 8 for term in terms
    }
    assert (
        Lexicon(dict.fromkeys(terms, 1)).matcher().densities(" ".join(words))
        == expected
    )


def test_learns_new_toxic_terms_and_ignores_incidental_cooccurrences(spark):
    rng = random.Random(1)
    insults = ["grob", "snarf", "wuzz"]
    texts = [random_text(n, 80) for n in range(300)]
    for n in range(0, 300, 5):
        texts[n] += " " + " ".join(rng.choices(insults, k=3)) + " bystander" * (n < 15)
    doc_ids = [*range(300), 0, 1, None, 999]
    labels = [n % 5 == 0 for n in range(300)] + [0, None, 1, 1]
    labels_df = samples.columns(
        spark, doc_id=doc_ids, toxic=[x if x is None else int(x) for x in labels]
    )
    lexicon = learn_lexicon(documents(spark, texts), labels_df, max_examples=200)

    unseen_texts = [
        f"{random_text(-1, 80)} {suffix}"
        for suffix in ("gr0b snarf", "idiot scum", "bystander " * 2)
    ]
    scored_df = score_toxicity(documents(spark, unseen_texts), lexicon)
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (0, 1),
        (1, 1),
        (2, 0),
    ]


def test_holdout_recall_and_precision_meet_thresholds(spark, large_tables):
    labels_df = read_corpus_table(spark, large_tables, "labels")
    holdout_df = (
        toxicity_scores(spark, large_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion = {
        row[:2]: row[2]
        for row in holdout_df.groupBy("toxic", "predicted").count().collect()
    }
    # About 5% of the texts labelled toxic are junk with no insult left, which limits recall.
    assert confusion[1, 1] / (confusion[1, 1] + confusion.get((1, 0), 0)) >= 0.9
    assert confusion.get((0, 1), 0) <= 0.02 * confusion[1, 1]


def test_scoring_and_learning_handle_edge_case_rows(spark):
    filler = random_text(1, 200_000)
    texts = [None, "", "idiot", "idiot", f"{filler} idiot", filler + " idiot" * 4000]
    docs_df = corpora.with_clashing_columns(
        documents(spark, texts, [None, 1, 2, 2, 3, 4])
    )
    scored_df = score_toxicity(docs_df.withColumn("score", F.lit("old")))
    assert [
        row[1] for row in collect_sorted_rows(scored_df, "doc_id", "predicted")
    ] == [0, 0, 1, 1, 0, 1]
    assert all(0 < row.score < 1 for row in scored_df.collect())
    corpora.assert_clashing_columns_intact(scored_df.collect())

    assert score_toxicity(docs_df.limit(0)).collect() == []
    assert (
        learn_lexicon(docs_df.limit(0), samples.columns(spark, doc_id=[1], toxic=[1]))
        == ENGLISH_LEXICON
    )
