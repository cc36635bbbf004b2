"""Quality filtering based on per-document signals and per-host boilerplate detection.

Menus, footers and notices appear as lines shared by many documents from the same host. These lines
are removed, and documents with too little remaining content are rejected.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions.arrays import let, evaluate_once
from plyworks.llm.documents import attach, document_key, unique_column_name
from plyworks.llm.text import WORD, lines, remove_lines, words
from plyworks.operators.lookup import LookupTable
from plyworks.sources.scratch import materialize, workspace

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL = "[#*$%&|<>]"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents that lose too much text.

    A line is removed if it occurs in more than `max_documents` of its host's documents and in more
    than `max_share` of them. The first threshold protects small hosts, the second large ones.
    """

    max_documents: int = 4
    max_share: float = 0.01
    min_share_left: float = 0.5


def _window_hashes(tokens: Column) -> Column:
    """Hash each sliding window of `REPEAT_WINDOW` words by repeatedly doubling shorter windows."""

    def extend_windows(hashes: Column, offset: int) -> Column:
        shifted = F.slice(hashes, offset + 1, F.size(hashes))
        return F.transform(shifted, lambda h, i: F.xxhash64(hashes[i], h))

    hashes, length = tokens, 1
    while length < REPEAT_WINDOW:
        step = min(length, REPEAT_WINDOW - length)
        hashes, length = (
            let(hashes, partial(extend_windows, offset=step)),
            length + step,
        )
    return hashes


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by a window whose hash occurs more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            before = F.get(sorted_windows, i - 1)
            after = F.get(sorted_windows, i + 1)
            return (window["hash"] == before["hash"]) | (
                window["hash"] == after["hash"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda a, b: a + b
        )

    indexed = F.transform(
        windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
    )
    count = let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        count
    )


def _with_signals(docs: DataFrame, output_col: str) -> DataFrame:
    """Add a struct column with the `SIGNALS` of each `text`, all 0 for null or empty text.

    The signals count words, code points in words, symbols, non-blank lines that duplicate an
    earlier line, and words in any eight-word window that occurs more than once in the text.
    """
    # Compute the arrays as separate columns, since expressions inside a lambda get no codegen.
    temp_cols = [
        unique_column_name(docs, name) for name in ("words", "windows", "lines")
    ]
    text, tokens, windows, non_blank_lines = map(F.col, ("text", *temp_cols))
    arrays = (
        words(text),
        _window_hashes(tokens),
        F.filter(lines(text), lambda x: x.rlike(WORD)),
    )
    for name, array in zip(temp_cols, arrays):
        docs = docs.withColumn(name, evaluate_once(array))
    counts = (
        F.size(tokens),
        F.length(F.concat_ws("", tokens)),
        F.regexp_count(text, F.lit(SYMBOL)),
        F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines)),
        _count_repeated_words(windows),
    )
    values = [F.coalesce(count, F.lit(0)).cast("long") for count in counts]
    signals = F.struct(*[value.alias(signal) for signal, value in zip(SIGNALS, values)])
    return docs.withColumn(output_col, evaluate_once(signals)).drop(*temp_cols)


def normalised_line(line: Column) -> Column:
    """Lowercase a line, strip punctuation and whitespace, and replace every number with 0."""
    stripped = F.regexp_replace(F.lower(line), r"[\p{P}\p{Z}\s]+", "")
    return F.regexp_replace(stripped, r"\p{Nd}+", "0")


def _find_boilerplate(
    docs: DataFrame, key: Column, limits: BoilerplateThresholds, folder: str
) -> DataFrame:
    """Return the `line_numbers` and `n_words` of the boilerplate in each document that has any."""
    # Count identical texts once: duplicates should be left for deduplication, not rejected here.
    texts = docs.select(key.alias("key"), F.xxhash64("text").alias("copy"), "text")
    split = texts.select(
        "key", "copy", F.posexplode(lines(F.col("text"))).alias("line_no", "raw")
    )
    hashed = split.filter(F.col("raw").rlike(WORD)).select(
        "key",
        "key.host",
        "copy",
        "line_no",
        F.xxhash64("key.host", normalised_line(F.col("raw"))).alias("line"),
        F.size(words(F.col("raw"))).alias("n_words"),
    )
    occurrences = materialize(hashed, folder).rows

    def count_docs(*keys: str, name: str) -> DataFrame:
        doc_counts = occurrences.groupBy(*keys).agg(
            F.count_distinct("copy").alias(name)
        )
        return doc_counts.filter(F.col(name) > limits.max_documents)

    host_counts = LookupTable(count_docs("host", name="on_host"), ["host"], folder)
    line_counts = materialize(count_docs("host", "line", name="with_line"), folder).rows
    frequent = host_counts.attach(line_counts).filter(
        F.col("with_line") > limits.max_share * F.col("on_host")
    )
    removed = LookupTable(frequent.select("line"), ["line"], folder).attach(
        occurrences, how="semi"
    )
    by_key = removed.groupBy("key").agg(
        F.collect_set(F.struct("line_no", "n_words")).alias("all")
    )
    return by_key.select(
        "key",
        F.col("all.line_no").alias("line_numbers"),
        F.aggregate("all.n_words", F.lit(0), lambda a, b: a + b).alias("n_words"),
    )


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Strip boilerplate lines from `text` and flag documents that fail the quality rules.

    Adds the `SIGNALS` of the full original text, `n_removed_lines`, `n_removed_words` and:

    - `base_failed`: the text has under 20 words, or over 30% of its words are in repeated windows;
    - `depleted`: lines were removed, leaving under 20 words or under `min_share_left` of the words;
    - `kept`: neither flag is set.

    Null and empty texts fail the base rules. Documents with a null `host_col` count as one host.
    Blank lines and lines exactly at a threshold are never removed.
    """
    key = F.struct(F.xxhash64(host_col).alias("host"), document_key())
    signals_col = unique_column_name(docs, "signals")
    with_signals = _with_signals(docs, signals_col)
    with workspace(docs.sparkSession) as folder:
        joined, removed = attach(
            with_signals, key, _find_boilerplate(docs, key, limits, folder)
        )

    signals = F.col(signals_col)
    line_numbers = F.col(removed)["line_numbers"]
    n_words = signals["n_words"]
    n_removed_words = F.coalesce(F.col(removed)["n_words"], F.lit(0)).cast("long")
    too_repetitive = 100 * signals["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | too_repetitive
    min_remaining = F.greatest(limits.min_share_left * n_words, F.lit(MIN_WORDS))
    depleted = (n_removed_words > 0) & (n_words - n_removed_words < min_remaining)
    return joined.withColumns(
        {
            "text": remove_lines(F.col("text"), line_numbers),
            **{name: signals[name] for name in SIGNALS},
            "n_removed_lines": F.coalesce(F.array_size(line_numbers), F.lit(0)).cast(
                "long"
            ),
            "n_removed_words": n_removed_words,
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }
    ).drop(signals_col, removed)
