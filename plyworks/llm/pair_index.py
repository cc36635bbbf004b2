"""Vectorised byte-pair merging across many words, using an inverted index of pair positions.

The index maps the rank of every mergeable pair to its positions. Ranks are applied in ascending
order, each to all of its positions in one vectorised operation, and only the pairs adjacent to a
merged position are reindexed. Stale entries are dropped lazily, when their rank is processed.
"""

import heapq

import numpy as np

_TOMBSTONE = -1


class MergeRules:
    """Merge rules as (left, right, merged) ids in rank order. No rule may depend on a later one."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        token_ranks = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        for rank, (left, right, _) in enumerate(rules):
            if max(token_ranks.get(left, -1), token_ranks.get(right, -1)) >= rank:
                raise ValueError(f"merge {rank} uses a token that a later merge makes")
        self.by_rank = np.array(rules, np.int32).reshape(-1, 3)
        pairs = self._pairs(self.by_rank[:, 0], self.by_rank[:, 1])
        order = np.argsort(pairs)
        # Append a sentinel larger than any pair, so searchsorted always returns a valid index.
        self._sorted_pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, -1).astype(np.int32)

    @staticmethod
    def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if no rule matches it."""
        pairs = self._pairs(left, right)
        idx = self._sorted_pairs.searchsorted(pairs)
        return np.where(self._sorted_pairs[idx] == pairs, self._ranks[idx], -1)


class PairIndex:
    """A doubly linked list of symbols, with an index of the positions of each mergeable pair.

    Words are delimited by separator symbols that no rule uses. Both ends must also be separators.
    """

    def __init__(self, symbols: np.ndarray, rules: MergeRules):
        self._symbols, self._rules = symbols.copy(), rules
        positions = np.arange(len(symbols), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._enter(positions[:-1])

    def _enter(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs starting at `positions` by rank."""
        ranks = self._rules.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        order = np.flatnonzero(ranks >= 0)
        if not len(order):
            return
        order = order[ranks[order].argsort()]
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of equal symbols, keeping alternate ones from the left."""
        positions = np.unique(positions)
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        idx = np.arange(len(positions))
        offset_in_run = idx - np.maximum.accumulate(idx * is_run_start)
        return positions[offset_in_run % 2 == 0]

    def _apply(self, rank: int) -> None:
        left, right, merged = self._rules.by_rank[rank].tolist()
        pos = np.concatenate(self._positions.pop(rank))
        pos = pos[
            (self._symbols[pos] == left) & (self._symbols[self._next[pos]] == right)
        ]
        if not len(pos):
            return
        if left == right:
            pos = self._without_overlaps(pos)
        right_pos = self._next[pos]
        next_pos = self._next[right_pos]
        self._symbols[pos], self._symbols[right_pos] = merged, _TOMBSTONE
        self._next[pos], self._previous[next_pos] = next_pos, pos
        self._enter(np.concatenate([self._previous[pos], pos]))

    def merge_all(self) -> np.ndarray:
        """Apply merges in rank order until none remain, and return the resulting symbols."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        return self._symbols[self._symbols != _TOMBSTONE]
