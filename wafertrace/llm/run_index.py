"""Run-length index of repetitive texts: a run-compressed Burrows-Wheeler transform.

Copies sort next to each other, so the transform of repetitive text has few runs of equal
letters.  Only the text places at the ends of its runs are kept as samples.  That is
enough for matching statistics: where a run starts, the suffixes on both sides are
compared directly, and inside a run the longest match of the next place in text order is
one shorter than that of the place before it.
"""

from __future__ import annotations

import numpy as np

#: Symbols packed into one sort key; a text's end is symbol 0 and byte b is symbol b + 1.
PACKED = 7


class RunIndex:
    """Index over several texts; matches never run past the end of a text."""

    def __init__(self, texts: list[bytes]) -> None:
        lengths = np.array([len(t) for t in texts], np.int64)
        raw = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self.symbols = raw.astype(np.int16) + 1
        self.symbols[self.ends] = 0
        self.ranks: list[tuple[int, np.ndarray]] = []
        order = self.suffix_order()
        before = self.symbols[order - 1]
        # A run starts where the letter before the suffix changes; text starts never join a run.
        head = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1
        self.run_starts, self.run_ends = order[head], order[head - 1]

    def suffix_order(self) -> np.ndarray:
        """Suffix array by prefix doubling; each step sorts only the suffixes that still have equals."""
        n = len(self.symbols)
        padded = np.concatenate([self.symbols, np.zeros(PACKED, np.int16)]).astype(np.uint64)
        keys, open_ = np.zeros(n, np.uint64), np.ones(n, bool)
        for i in range(PACKED):
            now = padded[i : i + n]
            keys = (keys << np.uint64(9)) | np.where(open_, now, 0)
            open_ &= now != 0
        order = np.argsort(keys)
        # Suffixes that end within the key differ by their texts' ends, which sort by place.
        short = np.flatnonzero(~open_[order])
        order[short] = order[short][np.lexsort((order[short], keys[order[short]]))]
        new = np.ones(n, bool)
        new[1:] = (keys[order[1:]] != keys[order[:-1]]) | ~open_[order[1:]]
        rank = np.empty(n, np.int32)
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        width = PACKED
        while True:
            self.ranks.append((width, rank))
            single = new & np.append(new[1:], True)
            slots = np.flatnonzero(~single)
            if not len(slots):
                return order
            rank = rank.copy()
            rows = order[slots]
            pair = (rank[rows].astype(np.int64) << 32) | rank[np.minimum(rows + width, n - 1)]
            by = np.argsort(pair)
            rows, pair = rows[by], pair[by]
            order[slots] = rows
            new[slots[1:]] |= pair[1:] != pair[:-1]
            rank[rows] = np.maximum.accumulate(np.where(new[slots], slots, 0))
            width *= 2

    def common_length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at a and at b."""
        total, last = np.zeros(len(a), np.int64), len(self.symbols) - 1
        for width, rank in reversed(self.ranks):
            equal = rank[np.minimum(a + total, last)] == rank[np.minimum(b + total, last)]
            total += np.where(equal, width, 0)
        equal = np.ones(len(a), bool)
        for _ in range(PACKED):
            left, right = self.symbols[np.minimum(a + total, last)], self.symbols[np.minimum(b + total, last)]
            equal &= (left == right) & (left != 0)
            total += equal
        return total

    def matching_statistics(self) -> np.ndarray:
        """For each place of the joined texts, the length of its longest match at any other place."""
        length = self.common_length(self.run_starts, self.run_ends)
        reach = np.arange(len(self.symbols))
        np.maximum.at(reach, self.run_starts, self.run_starts + length)
        np.maximum.at(reach, self.run_ends, self.run_ends + length)
        return np.maximum.accumulate(reach) - np.arange(len(self.symbols))

    def long_matches(self, least: int) -> list[np.ndarray]:
        """For each text, which of its bytes lie in a match of at least ``least`` bytes."""
        statistics = self.matching_statistics()
        steps = np.zeros(len(statistics) + 1, np.int64)
        found = np.flatnonzero(statistics >= least)
        np.add.at(steps, found, 1)
        np.add.at(steps, found + statistics[found], -1)
        covered = np.cumsum(steps)[:-1] > 0
        return [covered[s:e] for s, e in zip(self.starts.tolist(), self.ends.tolist(), strict=True)]
