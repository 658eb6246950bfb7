"""Content-defined segments: where equal windows of different documents can be compared.

Every window of fixed length is assigned to its anchor, the place inside the window with
the least hash of a short run (the first such place if there are several).  Equal windows
have equal anchors, wherever they are.  Consecutive windows with one anchor form a
segment, so a table keyed by the anchors' hashes brings equal windows together although
it has far fewer rows than there are windows.
"""

from __future__ import annotations

import numpy as np

from wafertrace.llm.shared import STEP, mix

ANCHOR_BYTES = 32


def byte_gram_hashes(text: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ANCHOR_BYTES bytes, built by doubling."""
    total, width, factor = text.astype(np.uint64) + np.uint64(1), 1, STEP
    while width < ANCHOR_BYTES:
        total = total[:-width] * np.uint64(factor) + total[width:]
        factor = factor * factor % 2**64
        width *= 2
    return mix(total)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each run of ``width`` values: running minima from both ends of blocks of that width."""
    count = len(values) - width + 1
    blocks = -(-len(values) // width)
    table = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    table[: len(values)] = values
    table = table.reshape(blocks, width)
    after = np.minimum.accumulate(table, axis=1).ravel()
    before = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(before[:count], after[width - 1 : width - 1 + count])


def segments(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, anchor place) of each segment.

    ``hashes`` are those of the short runs; ``window`` is how many of them a window holds.
    """
    if len(hashes) < window:
        return (np.empty(0, np.int64),) * 3
    low = np.uint64(0xFFFFFFFF)
    placed = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (sliding_least(placed, window) & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    return first, np.diff(np.append(first, len(anchors))), anchors[first]
