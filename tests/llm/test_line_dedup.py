"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest
from pyspark.sql import functions as F

from plyworks.llm.line_dedup import dedup_lines, within_edit_distance
from tests import samples
from tests.compare import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents, apply_random_edits, random_text

RESULT_COLUMNS = ("doc_id", "text", "n_exact_lines", "n_near_lines")


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_line_dedup(
    texts: list[str], max_edits: int, min_words: int
) -> list[tuple]:
    seen, results = [], []
    for doc_id, text in enumerate(texts):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            words = line.split()
            candidates = (
                prev for prev in seen if min(len(prev), len(words)) >= min_words
            )
            if words and words in seen:
                n_exact += 1
            elif any(edit_distance(words, prev) <= max_edits for prev in candidates):
                n_near += 1
            else:
                retained_lines.append(line)
            seen.append(words)
        results.append((doc_id, "\n".join(retained_lines), n_exact, n_near))
    return results


def near_duplicate_texts() -> list[str]:
    """Generate texts from a small vocabulary, so that many lines are one to three edits apart."""
    rng = random.Random(1)
    base_lines = [random_text(n, 4 + n % 9, vocabulary=4) for n in range(14)] + [
        "",
        " \t",
    ]
    lines = [
        apply_random_edits(rng.choice(base_lines), rng, rng.randrange(4), vocabulary=4)
        for _ in range(240)
    ]
    return ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_removes_only_lines_within_max_edits_of_an_earlier_line(spark, max_edits):
    texts = near_duplicate_texts()
    result_df = dedup_lines(documents(spark, texts), max_edits, min_words=5)
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_line_dedup(
        texts, max_edits, 5
    )


def test_near_duplicate_removal_requires_five_words_by_default(spark):
    original_lines = [random_text(f"line {size}", size) for size in range(3, 9)]
    edited_lines = [f"other {line.split(maxsplit=1)[1]}" for line in original_lines]
    texts = ["\n".join(original_lines), "\n".join(edited_lines)]
    expected = [(0, texts[0], 0, 0), (1, "\n".join(edited_lines[:2]), 0, 4)]
    assert (
        collect_sorted_rows(dedup_lines(documents(spark, texts)), *RESULT_COLUMNS)
        == expected
    )


def test_deduplicates_skewed_template_lines_without_broadcast(spark, nothing_broadcast):
    texts = [
        f"{text}\nposted by user{n} in Help"
        for n, text in enumerate(near_duplicate_texts())
    ]
    result_df = dedup_lines(documents(spark, texts), min_words=5)
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_line_dedup(
        texts, 1, 5
    )


def test_within_edit_distance_matches_reference(spark):
    left_lines = [random_text(n, n % 6, vocabulary=2).split() for n in range(400)]
    right_lines = [
        random_text(-n, n // 6 % 6, vocabulary=2).split() for n in range(400)
    ]
    pairs_df = samples.columns(spark, one=left_lines, other=right_lines)
    predicates = [
        within_edit_distance(F.col("one"), F.col("other"), max_edits)
        for max_edits in range(3)
    ]
    for left, right, *actual in pairs_df.select("*", *predicates).collect():
        assert actual == [
            edit_distance(left, right) <= max_edits for max_edits in range(3)
        ]


def test_handles_edge_case_rows(spark):
    long_line = random_text("long", 60_000)
    repetitive_line = "la " * 20_000
    rows = [
        (None, "shared\nlast"),
        (1, None),
        (2, ""),
        (3, "shared\n\n\n  shared\r"),
        (3, "shared\n\n\n  shared\r"),
        (4, f"{long_line}\n{repetitive_line}"),
        (5, f"{long_line} more\nown\n{repetitive_line} la"),
    ]
    ids, texts = zip(*rows)
    docs_df = corpora.with_clashing_columns(documents(spark, texts, ids))
    result_df = dedup_lines(docs_df.withColumn("n_near_lines", F.lit("old")))
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        (None, "last", 1, 0),
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, "shared\n\n", 1, 0),
        (3, "shared\n\n", 1, 0),
        (4, texts[5], 0, 0),
        (5, "own", 0, 2),
    ]
    corpora.assert_clashing_columns_intact(result_df.collect())
    assert dedup_lines(docs_df.limit(0)).collect() == []
