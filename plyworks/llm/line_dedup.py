"""Deduplicate lines across a corpus, by exact match or within a small word edit distance.

Uses a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007): two lines within k edits become
equal after deleting at most k words from each. Every line emits its deletion variants as hashed
join keys, and each candidate match is verified against the actual words.

Two optimizations keep the join linear without losing matches. A line is paired only with the
earliest eligible line for each variant. Lines that share none of their k + 1 segments with another
line provably have no neighbour, so they skip the join.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions.arrays import indices, let, evaluate_once, prefix_scan
from plyworks.llm.documents import attach, document_key
from plyworks.llm.text import lines, remove_lines, words
from plyworks.operators.lookup import LookupTable
from plyworks.sources.scratch import materialize, workspace


def _xor(one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other)


def _line_fingerprint(line: Column) -> Column:
    """Return a 128-bit hash of a line's words; 64 bits would collide at a trillion lines."""
    return F.unhex(F.md5(F.concat_ws(" ", line))).alias("line")


def _segment_hashes(line: Column, max_edits: int) -> Column:
    """Hash a line's segments so that any line within `max_edits` shares at least one hash.

    The edits cannot affect all `max_edits` + 1 segments. Either the last is intact, or some segment
    j is intact and shifted by at most j words. The shorter of two lines sets the segment width.
    """
    size, n_segments = F.size(line), max_edits + 1
    widths = F.array(
        *[
            F.floor((size - n_deleted) / n_segments).cast("int")
            for n_deleted in (0, max_edits)
        ]
    )

    def hash_segments(width: Column) -> Column:
        starts = [
            (j, j * width + shift)
            for j in range(max_edits)
            for shift in range(-j, j + 1)
        ]
        starts.append((max_edits, size - width))
        return F.array(
            *[F.xxhash64(F.lit(j), F.slice(line, pos + 1, width)) for j, pos in starts]
        )

    return F.flatten(F.transform(F.array_distinct(widths), hash_segments))


def _deletion_hash_deltas(line: Column, n_deleted: int) -> Column:
    """Return the key's XOR delta for deleting each word, given `n_deleted` deletions before it.

    A line's key is the XOR of its (word, position) hashes. Deleting a word removes its hash and
    shifts all later words left, so a single prefix scan gives the delta for every word.
    """

    def hash_word(word: Column, pos: Column, shift: int) -> Column:
        return F.xxhash64(word, pos - (n_deleted + shift))

    def compute_deltas(prefix_xors: Column) -> Column:
        def compute_delta(word: Column, pos: Column) -> Column:
            return _xor(
                hash_word(word, pos, 0),
                _xor(F.element_at(prefix_xors, -1), prefix_xors[pos]),
            )

        return F.transform(line, compute_delta)

    shift_deltas = F.transform(
        line, lambda word, pos: _xor(hash_word(word, pos, 0), hash_word(word, pos, 1))
    )
    return let(prefix_scan(shift_deltas, _xor), compute_deltas)


def deletion_variants(line: Column, max_edits: int) -> Column:
    """Return the key (`variant`) and positions (`gaps`) per deletion of up to `max_edits` words."""

    def make_variant(key: Column, gaps: Column) -> Column:
        return F.struct(key.alias("variant"), gaps.alias("gaps"))

    def expand_variants(variants: Column, n_deleted: int) -> Column:
        def delete_after_last_gap(parent: Column, deltas: Column) -> Column:
            start = parent["gaps"][n_deleted - 1] + n_deleted if n_deleted else F.lit(0)
            return F.transform(
                indices(start, F.size(line)),
                lambda pos: make_variant(
                    _xor(parent["variant"], deltas[pos]),
                    F.array_append(parent["gaps"], pos - n_deleted),
                ),
            )

        return let(
            _deletion_hash_deltas(line, n_deleted),
            lambda deltas: F.flatten(
                F.transform(variants, lambda v: delete_after_last_gap(v, deltas))
            ),
        )

    word_hashes = F.transform(line, lambda word, pos: F.xxhash64(word, pos))
    line_key = F.aggregate(word_hashes, F.lit(0).cast("long"), _xor)
    levels = [F.array(make_variant(line_key, F.array().cast("array<int>")))]
    for n_deleted in range(max_edits):
        levels.append(expand_variants(levels[-1], n_deleted))
    return F.concat(*levels)


def within_edit_distance(one: Column, other: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two arrays is at most `max_edits`."""
    if max_edits == 0:
        return one == other

    def try_edits_at(mismatch_pos: Column) -> Column:
        def suffixes_match(skip_one: int, skip_other: int) -> Column:
            suffixes = F.array(
                F.slice(one, mismatch_pos + skip_one, F.size(one)),
                F.slice(other, mismatch_pos + skip_other, F.size(other)),
            )
            return let(
                suffixes,
                lambda pair: within_edit_distance(pair[0], pair[1], max_edits - 1),
            )

        edits = [suffixes_match(1, 1), suffixes_match(1, 0), suffixes_match(0, 1)]
        return F.when(mismatch_pos == 0, True).otherwise(reduce(or_, edits))

    is_equal = F.zip_with(one, other, lambda a, b: a.eqNullSafe(b))
    return let(F.array_position(is_equal, False).cast("int"), try_edits_at)


def _filter_shared_keys(df: DataFrame, key: str, scratch_dir: str) -> DataFrame:
    """Keep rows whose key is shared by at least two distinct lines."""
    line_hash = F.xxhash64("line")
    keys = df.groupBy(key).agg((F.min(line_hash) != F.max(line_hash)).alias("shared"))
    return LookupTable(keys.filter("shared").select(key), [key], scratch_dir).attach(
        df, how="semi"
    )


def _find_candidate_lines(
    docs: DataFrame, occurrences: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return the first `place` and the `words` of each line that shares a segment with another."""
    segments = occurrences.select(
        "line", "place", F.explode("segments").alias("segment")
    )
    first_occurrences = (
        _filter_shared_keys(segments, "segment", scratch_dir)
        .groupBy("line")
        .agg(F.min("place").alias("place"))
    )
    line_numbers = first_occurrences.groupBy("place.document").agg(
        F.collect_list("place.line_no").alias("numbers")
    )
    texts, match_col = attach(
        docs.select("doc_id", "text"),
        document_key(),
        line_numbers,
        "inner",
        scratch_dir,
    )

    def select_lines(all_lines: Column) -> Column:
        return F.transform(
            F.col(match_col)["numbers"],
            lambda line_no: F.struct(
                line_no.alias("line_no"), all_lines[line_no].alias("raw")
            ),
        )

    candidates = texts.select(document_key(), match_col, "text").select(
        "document", F.inline(let(lines(F.col("text")), select_lines))
    )
    return candidates.distinct().select(
        F.struct("document", "line_no").alias("place"),
        words(F.col("raw")).alias("words"),
    )


def _find_earliest_matches(
    variants: DataFrame, max_edits: int, scratch_dir: str
) -> DataFrame:
    """Pair each line's `place` with the `earlier` places of lines that share a deletion variant.

    A gap common to both lines is one substitution; any other gap is one insertion or deletion. The
    join key is therefore the variant plus the common gaps. For each key, it is enough to track the
    earliest line with at most 0, 1, ... gaps: if any line matches, that one does.
    """
    n_gaps = F.size("gaps")
    gap_subsets = F.transform(
        indices(F.lit(0), F.pow(F.lit(2), n_gaps).cast("int")),
        lambda mask: F.filter("gaps", lambda _, i: F.getbit(mask, i) == 1),
    )
    keyed_variants = variants.withColumn("common", F.explode(gap_subsets)).select(
        "place",
        F.xxhash64("variant", "common").alias("meeting"),
        n_gaps.alias("n_gaps"),
        (max_edits - n_gaps + F.size("common")).alias("gaps_allowed"),
    )
    materialized = materialize(keyed_variants, scratch_dir).rows
    earliest_exprs = [
        F.min(F.when(F.col("n_gaps") <= n, F.col("place")))
        for n in range(max_edits + 1)
    ]
    earliest_by_key = materialized.groupBy("meeting").agg(
        F.array(*earliest_exprs).alias("firsts")
    )
    joined = LookupTable(earliest_by_key, ["meeting"], scratch_dir).attach(materialized)
    pairs = joined.select(
        "place", F.col("firsts")[F.col("gaps_allowed")].alias("earlier")
    )
    return pairs.filter(F.col("earlier") < F.col("place")).distinct()


def _find_near_duplicate_lines(
    docs: DataFrame, occurrences: DataFrame, max_edits: int, scratch_dir: str
) -> DataFrame:
    """Return fingerprints of lines that first occur after a different line within `max_edits`."""
    candidates = materialize(
        _find_candidate_lines(docs, occurrences, scratch_dir), scratch_dir
    )
    line = F.col("words")
    variants = candidates.rows.select("place", _line_fingerprint(line), "words").select(
        "place", "line", F.inline(deletion_variants(line, max_edits))
    )
    pairs = _find_earliest_matches(
        _filter_shared_keys(variants, "variant", scratch_dir), max_edits, scratch_dir
    )
    with_words = candidates.rows.join(pairs, "place")
    with_earlier_words = LookupTable(candidates, ["place"]).attach(
        with_words, {"place": "earlier", "words": "earlier_words"}, keys_from=pairs
    )
    verified = with_earlier_words.filter(
        within_edit_distance(line, F.col("earlier_words"), max_edits)
    )
    return verified.select(_line_fingerprint(line))


def _find_duplicate_lines(
    docs: DataFrame, max_edits: int, min_words: int, scratch_dir: str
) -> DataFrame:
    """Return the line numbers of `exact` and `near` duplicates for each document that has any."""
    line = F.col("words")
    raw_lines = docs.select(document_key(), "text").select(
        "document", F.posexplode(lines(F.col("text"))).alias("line_no", "raw")
    )
    tokenized = raw_lines.withColumn(
        "words", evaluate_once(words(F.col("raw")))
    ).filter(F.size(line) > 0)
    hashed = tokenized.select(
        F.struct("document", "line_no").alias("place"),
        _line_fingerprint(line),
        F.when(F.size(line) >= min_words, _segment_hashes(line, max_edits)).alias(
            "segments"
        ),
    )
    occurrences = materialize(hashed, scratch_dir).rows

    line_records = occurrences.select("line", "place")
    if max_edits:
        near_duplicates = _find_near_duplicate_lines(
            docs, occurrences, max_edits, scratch_dir
        )
        line_records = line_records.unionByName(
            near_duplicates, allowMissingColumns=True
        )
    # A line that occurs once and is not a near duplicate has a single row and is never removed.
    line_stats = line_records.groupBy("line").agg(
        F.count("*").alias("rows"),
        F.min("place").alias("first"),
        F.bool_or(F.col("place").isNull()).alias("is_near"),
    )
    duplicate_lookup = LookupTable(
        line_stats.filter(F.col("rows") > 1), ["line"], scratch_dir
    )
    is_exact_duplicate = F.col("place") != F.col("first")
    line_no = F.col("place.line_no")
    return (
        duplicate_lookup.attach(occurrences.select("line", "place"), how="inner")
        .filter(is_exact_duplicate | F.col("is_near"))
        .groupBy("place.document")
        .agg(
            F.collect_set(F.when(is_exact_duplicate, line_no)).alias("exact"),
            F.collect_set(F.when(~is_exact_duplicate, line_no)).alias("near"),
        )
    )


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_words: int = 5) -> DataFrame:
    """Remove lines from `text` that duplicate an earlier line, ordered by `doc_id` and line number.

    Two lines are exact duplicates if they have the same words. They are near duplicates if both
    have at least `min_words` words and differ by at most `max_edits` word insertions, deletions or
    substitutions. The earlier line may be in the same document, and may itself be removed. Lines
    with no words are always kept, so null and empty texts are unchanged. Adds the counts
    `n_exact_lines` and `n_near_lines`; if every line is removed, the text becomes empty.

    Below five words, unrelated lines are often one word apart by chance.
    A line of n words has about n ** max_edits variants, so `max_edits` > 1 suits short lines only.
    """
    if not 0 <= 2 * max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than half of min_words")
    with workspace(docs.sparkSession) as scratch_dir:
        joined, match_col = attach(
            docs,
            document_key(),
            _find_duplicate_lines(docs, max_edits, min_words, scratch_dir),
        )
    exact = F.col(match_col)["exact"]
    near = F.col(match_col)["near"]
    return joined.withColumns(
        {
            "text": remove_lines(F.col("text"), F.concat(exact, near)),
            "n_exact_lines": F.coalesce(F.array_size(exact), F.lit(0)).cast("long"),
            "n_near_lines": F.coalesce(F.array_size(near), F.lit(0)).cast("long"),
        }
    ).drop(match_col)
