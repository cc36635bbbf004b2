"""Small test corpora. All text is synthetic."""

import hashlib
import random
from collections.abc import Callable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key",
    "FOUND",
    "document",
    "line",
    "words",
    "signals",
    "item",
    "size",
    "_salt",
    "a.b",
)


def random_text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random words from a fixed vocabulary, without digits or punctuation."""
    rng = random.Random(str(seed))
    digits_to_letters = str.maketrans("0123456789", "badekilmou")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(n_words)
    )


def apply_random_edits(
    text: str, rng: random.Random, n_edits: int, vocabulary: int = 5000
) -> str:
    """Return the text with random word insertions, deletions or substitutions."""
    words = text.split()
    for _ in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(words) + 1), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + n_removed] = random_text(
            rng.random(), n_added, vocabulary
        ).split()
    return " ".join(words)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def documents(
    spark,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    sources: Sequence[str | None] | None = None,
) -> DataFrame:
    """Build a `documents` DataFrame coalesced to three partitions. Ids count from 0 by default."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(texts), pa.string()),
        "source": pa.array(sources or ["web"] * len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CLASHING_COLUMNS}
    )


def assert_clashing_columns_intact(rows: list) -> None:
    assert all(row[name] == {name: 1} for row in rows for name in CLASHING_COLUMNS)


def brute_force_clusters(
    items: Sequence, is_linked: Callable
) -> list[tuple[int, int, int]]:
    """Compare all pairs and return (index, lowest index in its cluster, degree) for each item."""
    labels, degrees = list(range(len(items))), [0] * len(items)
    for i, j in combinations(range(len(items)), 2):
        if is_linked(items[i], items[j]):
            degrees[i] += 1
            degrees[j] += 1
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return list(zip(range(len(items)), labels, degrees))
