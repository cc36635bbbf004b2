"""Self-join a corpus on the Jaccard similarity of word shingles, using an LSH forest.

1. Compute MinHash signatures, and collapse texts with identical shingles into one counted item.
2. Shorten prefixes until the target recall is reached on this corpus (`LSHForest.steps_for`).
3. Merge the subtrees under those prefixes into candidate groups. Near duplicates share a subtree in
   many trees, and these land in one group, so a text is shuffled about once, not once per tree.
4. In a large group, verify each text close to the centre once. These texts form a core in which
   all pairs are provably linked, so a huge group of near duplicates takes linear work.
5. Sort each group's labels into tries, ascend them from the longest prefix, and verify the
   remaining candidate pairs on their full shingle sets. Large groups are split into tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from plyworks.llm.cores import summarize_core_links, find_cores
from plyworks.llm.documents import attach, document_key, unique_column_name
from plyworks.llm.forest import DIGIT_DTYPE, LSHForest, overlaps, shingle_hashes
from plyworks.llm.tiles import compare_in_tiles, cluster_linked_items
from plyworks.operators.lookup import LookupTable
from plyworks.sources.scratch import materialize, workspace

_SIGNATURE_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "size": pa.int32(),
        "labels": pa.binary(),
        "probe_steps": pa.int32(),
    }
)
_DOC_SIGNATURE_SCHEMA = (
    "doc_id long, document struct<position: long, content: long>, "
    "digest binary, size int, labels binary, probe_steps int"
)
# Per-item overhead added to the shingle count, which caps the number of items in a block.
_ITEM_LOAD = 512
_NO_CORE = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and search settings for near-duplicate detection.

    A pair exactly at `threshold` is found with probability at least `recall`, and more similar
    pairs are far less likely to be missed. Pairs below the threshold are never linked.
    `block_shingles` bounds per-task memory and does not affect the result. Candidate groups with
    more than `crowd` texts are searched for a core, within which no link is missed.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    forest: LSHForest = LSHForest()
    block_shingles: int = 1 << 20
    crowd: int = 100

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < recall < 1 and shingle_words > 0"
            )


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with the `_SIGNATURE_SCHEMA` columns, all null if the text has no words."""

    def compute_signature(text: str | None) -> tuple:
        shingles = shingle_hashes(text, similarity.shingle_words)
        if not len(shingles):
            return None, None, None, None
        signature = similarity.forest.sign(shingles, similarity.threshold)
        return xxh3_128_digest(shingles.tobytes()), len(shingles), *signature

    for batch in batches:
        rows = [compute_signature(text.as_py()) for text in batch["text"]]
        columns = pa.array(rows, pa.struct(_SIGNATURE_SCHEMA)).flatten()
        names = ["doc_id", "document", *_SIGNATURE_SCHEMA.names]
        yield pa.record_batch([batch["doc_id"], batch["document"], *columns], names)


def _build_candidate_groups(
    items: DataFrame, forest: LSHForest, steps: int, scratch_dir: str
) -> DataFrame:
    """Return one row per `group` and item, with a `trees` bitmask of its subtrees in that group.

    A subtree's leader is its minimum item, and its group is that item's minimum leader across all
    trees. Stopping at two hops keeps a chain of slightly similar texts from forming one huge group.
    """
    label_bytes = forest.depth * DIGIT_DTYPE.itemsize
    prefixes = [
        F.xxhash64(
            F.lit(tree),
            F.substring("labels", 1 + tree * label_bytes, n * DIGIT_DTYPE.itemsize),
        )
        for tree, n in enumerate(forest.prefix_lengths(steps))
    ]
    leaves = items.select(
        "item", "size", F.posexplode(F.array(*prefixes)).alias("tree", "subtree")
    )
    subtrees = leaves.groupBy("subtree").agg(
        F.min("item").alias("leader"), F.count("*").alias("n")
    )
    leader_lookup = LookupTable(
        subtrees.filter(F.col("n") > 1).drop("n"), ["subtree"], scratch_dir
    )
    item_leaders = materialize(
        leader_lookup.attach(leaves, how="inner").drop("subtree"), scratch_dir
    ).rows
    group_lookup = LookupTable(
        item_leaders.groupBy("item").agg(F.min("leader").alias("group")),
        ["item"],
        scratch_dir,
    )
    tree_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("tree"))
    return (
        group_lookup.attach(item_leaders, {"item": "leader", "group": "group"})
        .groupBy("group", "item", "size")
        .agg(F.bit_or(tree_bit).alias("trees"))
    )


def _get_large_group_members(
    groups: DataFrame, size_threshold: int, scratch_dir: str
) -> DataFrame:
    """Return each `item` in a large group once, with the `group` holding most of its subtrees."""
    large_groups = (
        groups.groupBy("group")
        .count()
        .filter(F.col("count") > size_threshold)
        .select("group")
    )
    members = LookupTable(large_groups, ["group"], scratch_dir).attach(
        groups, how="semi"
    )
    best = F.max(F.struct(F.bit_count("trees"), "group"))
    return members.groupBy("item").agg(best["group"].alias("group"))


def _verify_tile_pairs(
    similarity: SimilarityConfig,
    steps: int,
    rows: list[dict],
    left: slice,
    right: slice,
) -> np.ndarray:
    """Return a boolean matrix of one tile's verified links, excluding pairs in the same core.

    A pair belongs to the subtree where it first collides, and therefore to exactly one group. The
    search stops early once every pair that passes the size filter has collided.
    """
    sizes, tree_masks = (
        np.array([row[name] for row in rows]) for name in ("size", "trees")
    )
    left_sizes = sizes[left, None]
    right_sizes = sizes[None, right]
    pending = (
        np.minimum(left_sizes, right_sizes) / np.maximum(left_sizes, right_sizes)
        >= similarity.threshold
    )
    cores = np.array([_NO_CORE if row["core"] is None else row["core"] for row in rows])
    pending &= (cores[left, None] != cores[None, right]) | (
        cores[left, None] == _NO_CORE
    )
    if left == right:
        pending = np.triu(pending, 1)
    candidates = np.zeros_like(pending)
    for tree, node_ids in similarity.forest.ascend(
        [row["labels"] for row in rows], steps
    ):
        collisions = pending & (node_ids[left, None] == node_ids[None, right])
        candidates |= collisions & (tree_masks[left, None] >> tree & 1).astype(bool)
        pending ^= collisions
        if not pending.any():
            break
    if not candidates.any():
        return candidates

    def get_shingles(block_rows: list[dict], indices: np.ndarray) -> list[np.ndarray]:
        return [
            shingle_hashes(block_rows[i]["text"], similarity.shingle_words)
            for i in indices
        ]

    left_idx = np.flatnonzero(candidates.any(axis=1))
    right_idx = np.flatnonzero(candidates.any(axis=0))
    intersection = overlaps(
        get_shingles(rows[left], left_idx), get_shingles(rows[right], right_idx)
    )
    jaccard = intersection / (
        left_sizes[left_idx] + right_sizes[:, right_idx] - intersection
    )
    candidates[np.ix_(left_idx, right_idx)] &= jaccard >= similarity.threshold
    return candidates


def _with_texts(items: DataFrame, texts: DataFrame, scratch_dir: str) -> DataFrame:
    """Return each item's `copies` and `labels`, joined with the `text` of its first document."""
    first_docs = items.select("first.document", "item")
    joined, match_col = attach(texts, document_key(), first_docs, "inner", scratch_dir)
    item_texts = joined.select(
        f"{match_col}.item", F.make_valid_utf8("text").alias("text")
    ).distinct()
    return items.select("item", "copies", "labels").join(item_texts, "item")


def _find_links(
    items: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    steps: int,
    scratch_dir: str,
) -> DataFrame:
    """Return link summaries for all cores and tiles, counting each link between two items once."""
    groups = materialize(
        _build_candidate_groups(items, similarity.forest, steps, scratch_dir),
        scratch_dir,
    ).rows

    def with_texts(members: DataFrame) -> DataFrame:
        return members.join(
            _with_texts(items.join(members, "item", "semi"), texts, scratch_dir), "item"
        )

    large_group_members = materialize(
        _get_large_group_members(groups, similarity.crowd, scratch_dir), scratch_dir
    ).rows
    cores = find_cores(
        with_texts(large_group_members),
        similarity.threshold,
        similarity.shingle_words,
        scratch_dir,
    )
    groups = groups.join(cores.select("item", "core"), "item", "left")
    tile_summaries = compare_in_tiles(
        with_texts(groups),
        groups.select("group", "core", (F.col("size") + _ITEM_LOAD).alias("load")),
        similarity.block_shingles,
        partial(_verify_tile_pairs, similarity, steps),
        scratch_dir,
        settled=F.col("core").eqNullSafe(F.col("group")),
    )
    return tile_summaries.unionByName(summarize_core_links(cores, scratch_dir))


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Return `doc_id` and `document` per row, with `n_links` and the cluster `first` if linked."""
    texts = docs.select("doc_id", "text")
    sanitized = texts.select(
        F.col("doc_id").cast("long"),
        document_key(),
        F.make_valid_utf8("text").alias("text"),
    )
    signatures = materialize(
        sanitized.mapInArrow(
            partial(_compute_signatures, similarity), _DOC_SIGNATURE_SCHEMA
        ),
        scratch_dir,
    ).rows
    distinct_signatures = (
        signatures.filter(F.col("digest").isNotNull())
        .groupBy(*_SIGNATURE_SCHEMA.names)
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("document", "doc_id")).alias("first"),
        )
    )
    items = materialize(
        distinct_signatures.withColumn("item", F.monotonically_increasing_id()),
        scratch_dir,
    ).rows

    probes_by_steps = dict(items.groupBy("probe_steps").count().collect())
    steps = similarity.forest.steps_for(
        similarity.recall, similarity.threshold, probes_by_steps
    )
    link_summaries = _find_links(items, texts, similarity, steps, scratch_dir)
    clusters = cluster_linked_items(
        items.select("item", "digest", "copies", "first"), link_summaries, scratch_dir
    )
    cluster_lookup = LookupTable(
        clusters.select("digest", "n_links", "first"), ["digest"], scratch_dir
    )
    return cluster_lookup.attach(signatures.select("doc_id", "document", "digest"))


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` and `n_links` (the number of other similar rows).

    A cluster is a connected component of the similarity graph, and `class_id` is its minimum
    `doc_id`. Exact duplicates, including repeated rows, are linked to each other. A text shorter
    than one shingle links only to texts with the same words, and a text with no words has no links.
    """
    with workspace(docs.sparkSession) as scratch_dir:
        clusters = _cluster_documents(docs, similarity, scratch_dir).select(
            "doc_id",
            F.coalesce("first.doc_id", "doc_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        return materialize(clusters).rows


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep a single row with the minimum `doc_id` from each `jaccard_join` cluster."""
    with workspace(docs.sparkSession) as scratch_dir:
        linked = _cluster_documents(docs, similarity, scratch_dir).filter(
            F.col("n_links") > 0
        )
        is_representative = (F.col("document") == F.col("first.document")).alias(
            "leads"
        )
        joined, match_col = attach(
            docs,
            document_key(),
            linked.select("document", is_representative).distinct(),
        )
    key_col = unique_column_name(joined, "key")
    representatives = joined.filter(F.col(match_col)["leads"]).withColumn(
        key_col, document_key()
    )
    unlinked = joined.filter(F.col(match_col).isNull())
    return unlinked.union(representatives.dropDuplicates([key_col]).drop(key_col)).drop(
        match_col
    )
