"""Interleave sources at target weights using Pfair scheduling (Baruah et al., 1996).

Each source is shuffled and split into equal-sized blocks, and the mix takes one block per slot.
Block j (zero-based) of a source with share w is released at slot floor(j / w) and is due before
slot ceil((j + 1) / w). Always scheduling the released block with the earliest deadline keeps every
source less than one block from its target share after any number of slots.

The schedule repeats with a period equal to the sum of the integer weights. One period is therefore
computed from the weights alone, and a join assigns blocks to slots in parallel.
"""

import heapq
import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.llm.documents import attach
from plyworks.operators.ordering import with_running
from plyworks.sources.scratch import materialize, workspace

# Together these cap the period, and therefore the broadcast schedule, at 200,000 slots.
WEIGHT_RESOLUTION = 100_000
MAX_SOURCES = 100_000

Weights = Mapping[str | None, float]

_SCHEDULE_COLUMNS = ("target_share", "block", "release", "deadline", "slot")


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> Weights:
    """Weight each source by row count ** `exponent`; exponents below 1 downweight large sources."""
    source_counts = docs.groupBy("source").count().limit(MAX_SOURCES + 1).collect()
    if len(source_counts) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources to mix")
    return {source: count**exponent for source, count in source_counts}


def to_integer_weights(weights: Weights) -> dict[str | None, int]:
    """Reduce the positive weights to the smallest integers, sorted by source name with null last.

    Integer weights that sum to at most `WEIGHT_RESOLUTION` keep their exact ratios. Otherwise the
    weights are scaled to that total and rounded, with a minimum of 1.
    """
    if len(weights) > MAX_SOURCES or not all(
        0 <= w < math.inf for w in weights.values()
    ):
        raise ValueError(
            f"need at most {MAX_SOURCES} weights, all finite and not negative"
        )
    names = sorted(
        (name for name in weights if weights[name]), key=lambda n: (n is None, n)
    )
    total = math.fsum(weights.values())
    is_exact = total <= WEIGHT_RESOLUTION and all(
        weights[name] % 1 == 0 for name in names
    )
    scale = 1 if is_exact else WEIGHT_RESOLUTION / total
    int_weights = [max(1, round(weights[name] * scale)) for name in names]
    divisor = math.gcd(*int_weights)
    return {name: weight // divisor for name, weight in zip(names, int_weights)}


def earliest_deadline_first(int_weights: list[int]) -> list[tuple[int, int, int, int]]:
    """Return (source, block, release, deadline) per slot of one period, breaking ties by source."""
    period = sum(int_weights)
    waiting = [(0, source, 0) for source in range(len(int_weights))]
    released, slots = [], []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            release, source, block = heapq.heappop(waiting)
            deadline = -(-(block + 1) * period // int_weights[source])
            heapq.heappush(released, (deadline, source, block, release))
        deadline, source, block, release = heapq.heappop(released)
        slots.append((source, block, release, deadline))
        heapq.heappush(
            waiting, ((block + 1) * period // int_weights[source], source, block + 1)
        )
    return slots


def _to_int64_arrays(rows: list[tuple], *names: str) -> dict[str, pa.Array]:
    return {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(names)
    }


def _find_cutoff_slot(
    exhaustion_slots: list[tuple[int, int]], shortfall_budget: float
) -> int | None:
    """Return the slot where exhausted sources exceed the budget, given (slot, weight) pairs."""
    for slot, weight in sorted(exhaustion_slots):
        shortfall_budget -= weight
        if shortfall_budget < 0:
            return slot
    return None


def _build_schedule(
    doc_sizes: DataFrame,
    int_weights: dict[str | None, int],
    block_size: int,
    shortfall: float,
    scratch_dir: str,
) -> DataFrame:
    """Compute `_SCHEDULE_COLUMNS` and `in_mix` for each `key` of a weighted source."""
    spark = doc_sizes.sparkSession
    period = sum(int_weights.values())
    slots = [
        (slot, *job)
        for slot, job in enumerate(earliest_deadline_first(list(int_weights.values())))
    ]
    schedule = pa.table(
        _to_int64_arrays(slots, "slot", "source_no", "turn", "release", "deadline")
    )
    weight_columns = _to_int64_arrays(
        list(enumerate(int_weights.values())), "source_no", "parts"
    )
    sources = pa.table(
        {"name": pa.array(list(int_weights), pa.string()), **weight_columns}
    )

    def assign_slots(blocks: DataFrame) -> DataFrame:
        keyed_blocks = blocks.withColumn("turn", F.col("block") % F.col("parts"))
        scheduled = keyed_blocks.join(
            F.broadcast(spark.createDataFrame(schedule)), ["source_no", "turn"]
        )
        offset = F.expr("block div parts") * period
        return scheduled.withColumns(
            {n: F.col(n) + offset for n in ("release", "deadline", "slot")}
        )

    join_condition = F.col("key.source").eqNullSafe(F.col("name"))
    weighted = doc_sizes.join(
        F.broadcast(spark.createDataFrame(sources)), join_condition
    )
    key_sizes = weighted.groupBy("key", "source_no", "parts").agg(
        F.sum("size").alias("size")
    )
    materialized = materialize(
        key_sizes.withColumn("draw", F.col("key.draw")), scratch_dir
    )

    # A source is exhausted at the slot of its first empty block.
    block_counts = materialized.rows.groupBy("source_no", "parts").agg(
        F.expr(f"(sum(size) + {block_size - 1}) div {block_size}").alias("block")
    )
    cutoff_slot = _find_cutoff_slot(
        assign_slots(block_counts).select("slot", "parts").collect(), shortfall * period
    )
    with_offsets = with_running(
        materialized.rows,
        ["source_no"],
        "draw",
        {"before": F.col("size")},
        row_count=materialized.row_count,
    )
    blocks = with_offsets.withColumns(
        {
            "block": F.expr(f"before div {block_size}"),
            "target_share": F.col("parts") / period,
        }
    )
    return assign_slots(blocks).select(
        "key", *_SCHEDULE_COLUMNS, (F.col("slot") < cutoff_slot).alias("in_mix")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 8,
    size: Column | None = None,
    seed: int = 0,
    shortfall: float = 0.01,
) -> DataFrame:
    """Assign each document a `slot` in a stream that mixes each `source` at its target weight.

    A block holds `block_size` documents. If `size` is given (e.g. a token count), it holds that
    many units instead, and a document belongs to the block in which it starts; sizes that are null
    or below 1 count as 1. Also adds the source's `target_share`, the document's `block`, that
    block's `release` and `deadline`, and `in_mix`. The mix ends once the combined share of
    exhausted sources exceeds `shortfall`, so a tiny low-weight source cannot end it early. Later
    slots preserve the ratios among the remaining sources.

    A null source uses the weight keyed by None. Sources without a positive weight get nulls and are
    excluded from the mix, and weights of sources with no documents are ignored. Rows with the same
    source and ID are scheduled together using their combined size. Document text is not used.
    """
    if block_size < 1 or not 0 <= shortfall < 1:
        raise ValueError("need block_size >= 1 and 0 <= shortfall < 1")
    spark = docs.sparkSession
    source = F.col("source").cast("string").alias("source")
    key = F.struct(source, F.xxhash64(F.lit(seed), "doc_id").alias("draw"))
    doc_size = F.lit(1) if size is None else F.greatest(size.cast("long"), F.lit(1))
    doc_sizes = docs.select(key.alias("key"), doc_size.alias("size"))

    weighted_sources = pa.table(
        {"source": pa.array(list(to_integer_weights(weights)), pa.string())}
    )
    present_sources = (
        docs.select(source)
        .distinct()
        .intersect(spark.createDataFrame(weighted_sources))
        .collect()
    )
    int_weights = to_integer_weights(
        {name: weights[name] for (name,) in present_sources}
    )
    with workspace(spark) as scratch_dir:
        joined, match_col = attach(
            docs,
            key,
            _build_schedule(doc_sizes, int_weights, block_size, shortfall, scratch_dir),
        )
    schedule_columns = {name: F.col(match_col)[name] for name in _SCHEDULE_COLUMNS}
    in_mix = F.coalesce(F.col(match_col)["in_mix"], F.lit(False))
    return joined.withColumns({**schedule_columns, "in_mix": in_mix}).drop(match_col)
