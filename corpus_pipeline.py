"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage consumes the output of the previous one. All but the last return the columns of the
`documents` table, with `n_chars` recomputed where text was removed. Nulls, duplicate rows and
empty tables are handled as documented by each operator. Any other columns are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.llm import bpe
from plyworks.llm.jaccard_join import drop_near_duplicates
from plyworks.llm.line_dedup import dedup_lines
from plyworks.llm.mixing import mix_sources, tempered_weights
from plyworks.llm.quality import apply_quality_rules
from plyworks.llm.queries import read_corpus_table, word_vocabulary
from plyworks.llm.text import WORD
from plyworks.operators.ordering import with_running
from plyworks.sources.scratch import materialize, workspace

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIX_BUDGET_SETTING = "spark.plyworks.mixDocuments"


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def _last_slot_within_budget(mixed_df: DataFrame, budget: int) -> int | None:
    """Return the slot of the last block that starts within the first `budget` mixed documents."""
    if budget < 1:
        raise ValueError(f"{MIX_BUDGET_SETTING} must be at least 1")
    with workspace(mixed_df.sparkSession) as scratch_dir:
        slot_counts = materialize(mixed_df.groupBy("slot").count(), scratch_dir)
        offsets_df = with_running(
            slot_counts.rows,
            [],
            "slot",
            {"before": F.col("count")},
            row_count=slot_counts.row_count,
        )
        return offsets_df.filter(F.col("before") < budget).agg(F.max("slot")).first()[0]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate and drop documents that are null, short, repetitive or heavily stripped."""
    return _recompute_n_chars(apply_quality_rules(docs).filter("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the earliest, and drop documents with no words left."""
    return _recompute_n_chars(dedup_lines(docs).filter(F.col("text").rlike(WORD)))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave sources, weighting each by the square root of its size.

    When a source is exhausted, the others continue at their relative weights. All documents are
    included unless `MIX_BUDGET_SETTING` is set, in which case the output ends with the block that
    reaches that document count.
    """
    mixed_df = mix_sources(docs, tempered_weights(docs))
    if budget := spark.conf.get(MIX_BUDGET_SETTING, None):
        mixed_df = mixed_df.filter(
            F.col("slot") <= _last_slot_within_budget(mixed_df, int(budget))
        )
    return mixed_df.orderBy("slot", "doc_id").select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its token ids and decoded text."""
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    encoded_df = bpe.round_trip(docs, word_vocabulary())
    return encoded_df.select("doc_id", "lang", "source", n_tokens, "ids", "decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing to Parquet after each stage."""
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch_dir:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir).rows
        return materialize(final_stage(spark, docs, sf_dir)).rows
