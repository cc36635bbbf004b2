"""Seeded samples of an exact size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.sources.scratch import materialize

SAMPLE_SIZE, SEED = 10_000, 42


def sample_rows(
    rows: DataFrame,
    key: str,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
    row_count: int | None = None,
) -> DataFrame:
    """Sample `size` rows uniformly without replacement, or return all rows if there are fewer.

    Selects the rows with the smallest hashes of the unique key, so the result does not depend on
    row order or file layout. Pre-filtering on a hash threshold keeps the final top-k input near
    `size` rows regardless of the number of tasks. The threshold is raised if too few rows pass.
    """
    row_count = rows.count() if row_count is None else row_count
    if row_count <= size:
        return rows
    key_hash = F.xxhash64(F.lit(seed), key)
    fraction = (size + 6 * math.sqrt(size) + 6) / row_count
    while True:
        threshold = min(int(fraction * 2**64), 2**64 - 1) - 2**63
        candidates = materialize(rows.filter(key_hash <= threshold))
        if candidates.row_count >= size or fraction >= 1:
            return candidates.rows.orderBy(key_hash, key).limit(size)
        fraction *= 2
