"""Test the corpus pipeline stage by stage and end to end."""

import random
from collections import Counter

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES
from plyworks.sources.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import documents, apply_random_edits, random_text


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = [
        f"{random_text(n, 200)}\n{random_text(-n - 1, 30)}" for n in range(160)
    ]
    edge_case_rows = [
        (200, None),
        (201, "too short"),
        (202, "again and " * 50),
        (203, clean_texts[0]),
        (204, f"{clean_texts[1].splitlines()[1]} too\n{random_text('own', 40)}"),
        (205, apply_random_edits(clean_texts[2], random.Random(1), 3)),
        (None, random_text("no id", 40)),
        *[(206, random_text("repeated row", 50_000))] * 2,
    ]
    ids, texts = zip(
        *enumerate(f"{text}\nAll rights reserved" for text in clean_texts),
        *edge_case_rows,
    )
    sources = [None] * 32 + ["large"] * (len(ids) - 32)
    docs_df = corpora.with_clashing_columns(documents(spark, texts, ids, sources))
    outputs = {}
    for name, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, "")).rows
        outputs[name] = docs_df.collect()
        if stage is not STAGES[-1][1]:
            assert tuple(docs_df.columns) == COLUMNS
            assert all(row.n_chars == len(row.text) for row in outputs[name])

    def count_edge_case_ids(stage_name: str) -> Counter:
        assert set(enumerate(clean_texts)) <= {row[:2] for row in outputs[stage_name]}
        return Counter(row.doc_id for row in outputs[stage_name]) - Counter(
            range(len(clean_texts))
        )

    assert count_edge_case_ids("quality_rules") == Counter(
        [203, 204, 205, None, 206, 206]
    )
    assert count_edge_case_ids("line_dedup") == Counter([204, 205, None, 206, 206])
    assert count_edge_case_ids("jaccard_join") == Counter([204, None, 206])
    assert (204, random_text("own", 40)) in {row[:2] for row in outputs["jaccard_join"]}

    assert Counter(outputs["source_mixing"]) == Counter(outputs["jaccard_join"])
    # With a third of the total weight, the small source's four blocks fall in the first 13 slots.
    source_counts = Counter(row.source for row in outputs["source_mixing"][: 13 * 8])
    assert source_counts[None] == 32 and 64 <= source_counts["large"] <= 80
    assert {row.doc_id for row in outputs["bpe_encoding"]} == {
        r.doc_id for r in outputs["source_mixing"]
    }
    assert all(
        row.n_tokens == len(row.ids) > 0 and row.decoded
        for row in outputs["bpe_encoding"]
    )


def test_mix_is_truncated_by_budget_but_not_by_small_source(spark, configure):
    source_sizes = Counter(small=16, middle=400, large=1600)
    docs_df = documents(
        spark, [""] * source_sizes.total(), sources=list(source_sizes.elements())
    )
    all_rows = corpus_pipeline.mix_to_target_weights(spark, docs_df, "").collect()
    assert sorted(row.doc_id for row in all_rows) == list(range(source_sizes.total()))

    configure(corpus_pipeline.MIX_BUDGET_SETTING, 975)
    budgeted_rows = corpus_pipeline.mix_to_target_weights(spark, docs_df, "").collect()
    assert budgeted_rows == all_rows[:976]
    assert Counter(row.source for row in budgeted_rows) == Counter(
        small=16, middle=320, large=640
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
