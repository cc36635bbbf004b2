"""Test quality signals, boilerplate removal and the resulting filter decisions."""

from pyspark.sql import functions as F

from plyworks.llm.quality import SIGNALS, BoilerplateThresholds, apply_quality_rules
from plyworks.llm.queries import QUALITY_VERDICTS_SQL, quality_verdicts
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents, random_text


def test_quality_verdicts_match_reference_sql(spark, small_tables):
    assert_matches_sql(
        quality_verdicts(spark, small_tables), QUALITY_VERDICTS_SQL, small_tables
    )


def test_overlapping_repeats_and_unusual_whitespace_match_reference_sql(
    spark, nothing_broadcast, tmp_path
):
    texts = [f"{random_text(n, n, vocabulary=2)}\nHome | Page {n}" for n in range(60)]
    texts += [
        None,
        "",
        " \n\x0b\n",
        "a\u00a0b \U0001f600\tc\r\nx\nx\n x\n\n\n<#*$%&|>",
        "la " * 9,
    ]
    sources = [None, "hot", "hot"] * 22
    documents(spark, texts, sources=sources[:65]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_matches_sql(
        quality_verdicts(spark, str(tmp_path)), QUALITY_VERDICTS_SQL, str(tmp_path)
    )


def test_counts_repeats_of_at_least_eight_words_at_any_offset(spark):
    cases = [(length, gap) for length in range(1, 12) for gap in range(1, 9)]
    passages = {length: " ".join(f"w{n}" for n in range(length)) for length, _ in cases}
    texts = [
        f"{passages[length]} {random_text(gap, gap)} {passages[length]}"
        for length, gap in cases
    ]
    docs_df = documents(spark, texts).withColumns(
        {"windows": F.lit(1), "Lines": F.lit(2)}
    )
    actual = collect_sorted_rows(
        apply_quality_rules(docs_df), "doc_id", "n_repeat_words", "windows", "Lines"
    )
    assert actual == [
        (n, 2 * length if length >= 8 else 0, 1, 2)
        for n, (length, _) in enumerate(cases)
    ]


def test_removes_boilerplate_only_above_both_per_host_thresholds(spark):
    bodies = [random_text(n, 30) for n in range(12)]
    footers = ["Page 1 of 9.", "page 22 of 9", "PAGE 3  of 10!"]
    texts_by_host = {
        "over": [f"{body}\n\n{footer}" for body, footer in zip(bodies, footers)],
        "at_count": [f"{body}\n{footers[0]}" for body in bodies[:2]],
        "at_share": [f"{body}\n{footers[0]}" for body in bodies[:3]] + bodies[3:6],
        "copies": [f"{bodies[0]}\n{footers[0]}"] * 9,
    }
    sources, texts = zip(
        *[(host, text) for host in texts_by_host for text in texts_by_host[host]]
    )
    thresholds = BoilerplateThresholds(max_documents=2, max_share=0.5)
    result_df = apply_quality_rules(
        documents(spark, texts, sources=sources), limits=thresholds
    )
    expected = [f"{body}\n" for body in bodies[:3]] + list(texts[3:])
    assert collect_sorted_rows(result_df.filter("kept"), "doc_id", "text") == list(
        enumerate(expected)
    )


def test_flags_mostly_boilerplate_documents_as_depleted(spark):
    texts = [
        f"{random_text('menu', 25)}\n{random_text(n, n)}" for n in (0, 19, 24, 25, 26)
    ]
    result_df = apply_quality_rules(documents(spark, texts))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "doc_id", "base_failed", "depleted", "kept"
        )
    ] == [
        *[(False, True, False)] * 3,
        *[(False, False, True)] * 2,
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(random_text(n, 10) for n in range(20_000))
    texts = [None, "", long_text, long_text, "la " * 100_000]
    ids = [1, None, 2, 2, 2]
    docs_df = corpora.with_clashing_columns(documents(spark, texts, ids, [None] * 5))
    result_df = apply_quality_rules(docs_df.withColumn("kept", F.lit("old")))
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_repeat_words", "kept", "text"
    ) == [
        (None, 0, 0, False, ""),
        (1, 0, 0, False, None),
        (2, 100_000, 100_000, False, texts[4]),
        *[(2, 200_000, 0, True, long_text)] * 2,
    ]
    corpora.assert_clashing_columns_intact(result_df.collect())
    assert apply_quality_rules(docs_df.limit(0)).select(*SIGNALS).collect() == []
