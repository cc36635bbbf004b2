"""Resolve similarity links in a large near-duplicate group without pairwise comparisons.

The group's centre is the set of c shingles found in a majority of a small sample of members. A
member that is missing d of these and has i extra shingles belongs to the group's core if
(c - 2d) / (c + 2i) meets the threshold. For two such members, the intersection has at least
c - d - d' shingles and the union at most c + i + i'. That ratio lies between their individual
bounds, so the core is a clique and its link counts follow from its member count.

This holds for any centre. A poor centre only leaves more members for tiled pairwise comparison.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.llm.forest import shingle_hashes
from plyworks.operators.lookup import LookupTable
from plyworks.sources.scratch import materialize

_CONSENSUS_SAMPLE_SIZE = 15


def consensus_set(sets: list[np.ndarray]) -> np.ndarray:
    """Return the values that occur in more than half of the sets."""
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    return values[2 * counts > len(sets)]


def assured_similarity(shingles: np.ndarray, centre: np.ndarray) -> float:
    """Return a lower bound on Jaccard similarity to any set whose own bound is at least as high."""
    n_common = len(np.intersect1d(shingles, centre, assume_unique=True))
    n_missing = len(centre) - n_common
    n_extra = len(shingles) - n_common
    return (len(centre) - 2 * n_missing) / (len(centre) + 2 * n_extra)


def find_cores(
    members_df: DataFrame, threshold: float, shingle_size: int, scratch_dir: str
) -> DataFrame:
    """Return `item`, `copies` and `core` for each core member, where `core` is the group id.

    `members_df` must have one row per `item`, with `group`, `copies` and a `text` that contains at
    least one word.
    """

    @F.arrow_udf("binary")
    def centre_udf(samples: pa.Array) -> pa.Array:
        sets_by_group = (
            [shingle_hashes(text, shingle_size) for text in sample.as_py()]
            for sample in samples
        )
        return pa.array(
            [consensus_set(sets).tobytes() for sets in sets_by_group], pa.binary()
        )

    @F.arrow_udf("double")
    def similarity_bound_udf(texts: pa.Array, centres: pa.Array) -> pa.Array:
        shingle_sets = (shingle_hashes(text.as_py(), shingle_size) for text in texts)
        centre_sets = (np.frombuffer(centre.as_py(), np.uint64) for centre in centres)
        return pa.array(
            map(assured_similarity, shingle_sets, centre_sets), pa.float64()
        )

    members_df = materialize(
        members_df.select("item", "group", "copies", "text"), scratch_dir
    ).rows
    buckets = members_df.groupBy(
        "group", F.pmod(F.xxhash64("item"), F.lit(_CONSENSUS_SAMPLE_SIZE))
    )
    sampled_df = buckets.agg(F.min_by("text", "item").alias("text"))
    group_samples_df = sampled_df.groupBy("group").agg(
        F.collect_list("text").alias("texts")
    )
    centres_df = group_samples_df.select("group", centre_udf("texts").alias("centre"))
    joined_df = LookupTable(centres_df, ["group"], scratch_dir).attach(members_df)
    cores_df = joined_df.filter(similarity_bound_udf("text", "centre") >= threshold)
    return materialize(
        cores_df.select("item", "copies", F.col("group").alias("core")), scratch_dir
    ).rows


def summarize_core_links(cores_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Return `item`, `n_links` and `root` for links within cores, as tiled comparison would."""
    totals_df = cores_df.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("item").alias("root")
    )
    n_links = (F.col("total") - F.col("copies")).alias("n_links")
    return (
        LookupTable(totals_df, ["core"], scratch_dir)
        .attach(cores_df)
        .select("item", n_links, "root")
    )
