"""Queries that run the corpus operators with production settings on a directory of tables.

Each `*_SQL` constant is an independent DuckDB reference implementation of the adjacent query,
which the tests use to verify its result.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.llm import bpe
from plyworks.llm.jaccard_join import jaccard_join
from plyworks.llm.line_dedup import dedup_lines
from plyworks.llm.mixing import mix_sources, tempered_weights
from plyworks.llm.pii import replace_pii
from plyworks.llm.quality import SIGNALS, apply_quality_rules
from plyworks.llm.toxicity import learn_lexicon, score_toxicity
from plyworks.llm.url_filter import (
    apply_url_list,
    apply_url_rules,
    mine_url_rules,
    url_list,
    weak_labels,
)
from plyworks.sources import files

WORD_TOKENIZER = "word_bpe_49k.json"

SURROGATE_KEY_SETTING = "spark.plyworks.surrogateSecret"
# For demos only: this key is public, so anyone can reproduce its surrogates.
DEMO_SURROGATE_KEY = "plyworks trial key"

URL_LIST = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# URL keywords that indicate adult, gambling, pill, piracy and spam sites.
UNWANTED_URL_WORDS = (
    "betting",
    "casino",
    "escort",
    "gambling",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `pages` Parquet table."""
    return spark.read.parquet(files.literal(files.join(data_dir, f"{table}.parquet")))


def word_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the production tokenizer from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return bpe.Vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line exactly or differ from it by one word."""
    deduplicated = dedup_lines(read_corpus_table(spark, data_dir))
    return deduplicated.select("doc_id", "text", "n_exact_lines", "n_near_lines")


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each document's PII with surrogates, using the key in `SURROGATE_KEY_SETTING`."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY).encode()
    pseudonymised = replace_pii(read_corpus_table(spark, data_dir), key)
    return pseudonymised.select("doc_id", "text", "n_entities")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it is kept after boilerplate removal."""
    evaluated = apply_quality_rules(read_corpus_table(spark, data_dir))
    result_cols = ("base_failed", "kept", "n_removed_lines", "n_removed_words")
    return evaluated.select("doc_id", *SIGNALS, *result_cols)


QUALITY_VERDICTS_SQL = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
pieces AS (
    SELECT doc_id, source, md5(body) AS version, unnest(string_split(body, chr(10))) AS line
    FROM docs),
lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS size,
           regexp_replace(regexp_replace(lower(line), '[\p{P}\p{Z}\x09-\x0D]+', '', 'g'),
                          '\p{Nd}+', '0', 'g') AS normal
    FROM pieces WHERE regexp_matches(line, '[^\x20\x09-\x0D]')),
counted AS (
    SELECT *, count(DISTINCT version) OVER (PARTITION BY source, normal)
              > greatest(4, 0.01 * count(DISTINCT version) OVER (PARTITION BY source)) AS goes
    FROM lines),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS dup_lines, count(*) FILTER (goes) AS gone,
           sum(size) FILTER (goes) AS gone_words
    FROM counted GROUP BY doc_id),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed),
twice AS (
    SELECT doc_id, place FROM windows WHERE len(eight) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1),
by_window AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated FROM twice, range(8) AS steps(step)
    GROUP BY doc_id),
signals AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(dup_lines, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           coalesce(gone, 0) AS n_removed_lines, coalesce(gone_words, 0)::BIGINT AS n_removed_words
    FROM docs LEFT JOIN by_line USING (doc_id) LEFT JOIN by_window USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND n_words - n_removed_words >= greatest(20, n_words / 2) AS kept,
       n_removed_lines, n_removed_words
FROM signals
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by `URL_LIST`, falling back to rules mined from weakly labelled pages."""
    pages = apply_url_list(
        read_corpus_table(spark, data_dir, "pages"), url_list(spark, URL_LIST)
    )
    rules = mine_url_rules(weak_labels(pages, UNWANTED_URL_WORDS))
    return apply_url_rules(pages, rules).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from lexicon training."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    scored = score_toxicity(docs, learn_lexicon(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def mixture_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture weighted by the square root of source size."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "source")
    return mix_sources(docs, tempered_weights(docs))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(read_corpus_table(spark, data_dir), word_vocabulary()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return jaccard_join(read_corpus_table(spark, data_dir))
