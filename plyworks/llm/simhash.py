"""SimHash fingerprints (Charikar, 2002) and near-duplicate search by Hamming distance.

The search uses permuted block tables (Manku, Jain and Das Sarma, 2007). The 64 bits are split into
blocks. Fingerprints within a radius r differ in at most r blocks, so there is one table for each
combination of matching blocks, keyed on their bits. Only entries with equal keys are compared.
"""

from collections import Counter
from functools import partial
from itertools import batched, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from plyworks.llm.tiles import compare_in_tiles, cluster_linked_items
from plyworks.operators.lookup import LookupTable
from plyworks.sources.scratch import materialize, workspace

BITS = 64

_FULL_WEIGHT_BYTES = 12
_TERM_BATCH_SIZE = 4096


def _fingerprint(text: str | None) -> int:
    frequencies = Counter((text or "").lower().encode().split())
    bit_scores = np.zeros(BITS)
    for terms in batched(frequencies, _TERM_BATCH_SIZE):
        counts = np.fromiter(map(frequencies.get, terms), float, len(terms))
        lengths = np.fromiter(map(len, terms), float, len(terms))
        weights = np.frexp(counts)[1] * np.minimum(lengths, _FULL_WEIGHT_BYTES)
        hashes = np.frombuffer(b"".join(map(xxh3_64_digest, terms)), np.uint8)
        bit_scores += (
            2 * (weights @ np.unpackbits(hashes).reshape(-1, BITS)) - weights.sum()
        )
    return int.from_bytes(np.packbits(bit_scores > 0).tobytes(), signed=True)


def simhash(text: Column) -> Column:
    """Return the 64-bit SimHash of the full text as a long, or 0 if the text is null or blank.

    Each lowercased word adds its weight to the bits set in its hash and subtracts it from the rest;
    a tie leaves the bit clear. The weight is (1 + floor(log2(count))) * min(byte length, 12). Short
    words tend to be common, so this downweights them without relying on corpus statistics.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(value.as_py()) for value in texts], pa.int64())

    return fingerprints(F.make_valid_utf8(text))


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 if identical, about 0.5 for unrelated texts."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def table_masks(radius: int, n_blocks: int) -> np.ndarray:
    """Return one bitmask per table, selecting the blocks that form its permuted prefix."""
    if not 0 <= radius < n_blocks <= BITS:
        raise ValueError(f"need 0 <= radius < blocks <= {BITS}")
    boundaries = [1 << (BITS * block // n_blocks) for block in range(n_blocks + 1)]
    block_masks = [high - low for low, high in pairwise(boundaries)]
    masks = [sum(prefix) for prefix in combinations(block_masks, n_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64)


def _verify_tile_pairs(
    masks: np.ndarray, radius: int, rows: list[dict], left: slice, right: slice
) -> np.ndarray:
    """Flag the pairs within `radius`, excluding those that share a key in an earlier table."""
    fingerprints = np.array([row["item"] for row in rows], np.int64)
    diff_bits = fingerprints[left, None] ^ fingerprints[None, right]
    is_match = np.bitwise_count(diff_bits.view(np.uint64)) <= radius
    for mask in masks[: rows[0]["group"]["table"]]:
        is_match &= (diff_bits & mask) != 0
    return is_match


def hamming_join(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6, tile_rows: int = 2048
) -> DataFrame:
    """Link all rows whose long `fingerprint` differs in at most `radius` bits, with full recall.

    Returns each row's `doc_id`, `fingerprint`, `n_links` (the number of other rows within the
    radius) and `class_id` (the minimum `doc_id` in its connected component). Duplicate rows link to
    each other; null fingerprints never match. A higher `n_blocks` gives more tables with fewer
    chance collisions in each. Neither `n_blocks` nor `tile_rows` affects the result.
    """
    masks = table_masks(radius, n_blocks)
    with workspace(fingerprints.sparkSession) as folder:
        projected = fingerprints.select("doc_id", F.col("fingerprint").alias("item"))
        rows = materialize(projected, folder).rows
        distinct = rows.groupBy("item").agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("first")
        )
        items = materialize(distinct.filter(F.col("item").isNotNull()), folder).rows

        prefixes = F.array(*[F.col("item").bitwiseAND(mask) for mask in masks.tolist()])
        entries = items.select(
            "item", "copies", F.posexplode(prefixes).alias("table", "front")
        )
        keys = (
            entries.groupBy("table", "front")
            .count()
            .filter(F.col("count") > 1)
            .drop("count")
        )
        candidates = LookupTable(keys, ["table", "front"], folder).attach(
            entries, how="semi"
        )
        members = candidates.select(
            F.struct("table", "front").alias("group"), "item", "copies"
        )
        loads = members.select("group", F.lit(1).alias("load"))
        compare = partial(_verify_tile_pairs, masks, radius)
        tile_results = compare_in_tiles(members, loads, tile_rows, compare, folder)

        clusters = LookupTable(
            cluster_linked_items(items, tile_results, folder), ["item"], folder
        )
        result = clusters.attach(rows).select(
            "doc_id",
            F.col("item").alias("fingerprint"),
            F.coalesce("first", "doc_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        return materialize(result).rows
