"""Executor-side NumPy routines for a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree assigns a set a label of `depth` MinHash digits. The sorted labels form a prefix trie, in
which a node is a range of labels with a common prefix. The search proceeds in steps: every tree
first matches full labels, then the trees take turns shortening the required prefix by one digit.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

DIGIT_DTYPE = np.dtype(">u2")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 2048


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Return sorted, distinct hashes of all `width`-word shingles. Shorter texts yield one."""
    words = (text or "").encode().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(width, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        shingles = (shingles ^ (shingles >> 32)) * _HASH_MULTIPLIER + hashes[
            offset : offset + len(shingles)
        ]
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the exact intersection size for every pair of left and right sets."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))

    def iter_indicator_matrices(sets: list[np.ndarray]) -> Iterator[np.ndarray]:
        values = np.concatenate(sets)
        order = np.argsort(values)
        values = values[order]
        set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
        for start in range(0, len(common), _COLUMN_BATCH_SIZE):
            columns = common[start : start + _COLUMN_BATCH_SIZE]
            span = slice(
                values.searchsorted(columns[0]),
                values.searchsorted(columns[-1], "right"),
            )
            column_indices = columns.searchsorted(values[span])
            is_common = columns[column_indices] == values[span]
            matrix = np.zeros((len(sets), len(columns)), np.float32)
            matrix[set_ids[span][is_common], column_indices[is_common]] = 1
            yield matrix

    sizes = np.zeros((len(left), len(right)), np.int32)
    for left_matrix, right_matrix in zip(
        iter_indicator_matrices(left), iter_indicator_matrices(right)
    ):
        sizes += (left_matrix @ right_matrix.T).astype(np.int32)
    return sizes


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters. More trees allow longer prefixes, which yield fewer candidates."""

    trees: int = 32
    depth: int = 8
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.trees < 64 and self.depth > 0):
            raise ValueError("a forest has 1 to 63 trees and a positive depth")

    @cached_property
    def _permutations(self) -> np.ndarray:
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=self.trees * self.depth
        )
        return (multipliers | 1).astype(np.uint32)

    def _minima(self, shingles: np.ndarray) -> np.ndarray:
        minhash = np.full(self.trees * self.depth, 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
            np.minimum(
                minhash, (batch[:, None] * self._permutations).min(axis=0), out=minhash
            )
        return minhash

    def sign(self, shingles: np.ndarray, threshold: float) -> tuple[bytes, int]:
        """Return a set's labels for all trees and the search steps needed to find its probe.

        The probe is a random subset that just meets the similarity threshold, i.e. the set's
        worst-case neighbour. The fraction of probes found measures recall on the actual corpus.
        """
        probe_size = math.ceil(threshold * len(shingles))
        probe_minhash = self._minima(shingles[:probe_size])
        minhash = np.minimum(probe_minhash, self._minima(shingles[probe_size:]))
        match_lengths = (
            (probe_minhash == minhash)
            .reshape(self.trees, self.depth)
            .cumprod(axis=1)
            .sum(axis=1)
        )
        tree = int(match_lengths.argmax())
        steps = (self.depth - int(match_lengths[tree])) * self.trees + tree + 1
        return minhash.astype(DIGIT_DTYPE).tobytes(), steps

    def prefix_lengths(self, steps: int) -> list[int]:
        """Return each tree's required prefix length after `steps` steps (at least `trees`)."""
        return [
            self.depth - (steps - 1 - tree) // self.trees for tree in range(self.trees)
        ]

    def steps_for(
        self, recall: float, threshold: float, probes_by_steps: dict[int, int]
    ) -> int:
        """Return the fewest steps at which both expected and measured recall reach the target."""
        for steps in range(self.trees, self.trees * self.depth + 1):
            miss_prob = math.prod(
                1 - threshold**length for length in self.prefix_lengths(steps)
            )
            missed = sum(
                n for steps_needed, n in probes_by_steps.items() if steps_needed > steps
            )
            if miss_prob <= 1 - recall and missed <= (1 - recall) * sum(
                probes_by_steps.values()
            ):
                return steps
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {recall} at {threshold}"
        )

    def ascend(
        self, signatures: list[bytes], steps: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the tree index and every signature's trie node ID for each search step."""
        buffer = b"".join(signatures)
        trees = np.arange(self.trees)
        labels = np.frombuffer(buffer, f"S{self.depth * DIGIT_DTYPE.itemsize}").reshape(
            -1, self.trees
        )
        order = labels.argsort(axis=0)
        tries = np.frombuffer(buffer, DIGIT_DTYPE).reshape(-1, self.trees, self.depth)[
            order, trees
        ]
        common_prefix_lengths = (tries[1:] == tries[:-1]).cumprod(axis=2).sum(axis=2)
        for step in range(steps):
            dropped_digits, tree = divmod(step, self.trees)
            node_ids = np.zeros(len(signatures), np.int32)
            is_node_start = common_prefix_lengths[:, tree] < self.depth - dropped_digits
            node_ids[order[1:, tree]] = is_node_start.cumsum()
            yield tree, node_ids
