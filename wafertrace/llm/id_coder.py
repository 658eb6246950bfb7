"""Adaptive range coder for blocks of token ids.

A block is cut into up to LANES runs that are coded side by side, one id of each
run in a numpy step, while all of them share and teach one model:

* order 2 and order 1 remember which id last followed the previous two ids and the
  previous id, with a confidence each;
* the two confidences together select a frequency of being right, so the mix of
  both predictions adapts to how well they did before;
* an id that neither predicted is coded by order 0, the block's id frequencies so far.

The decoder repeats the same steps.  Every block starts from an empty model and
carries a checksum, so any block can be read without the others.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
CONTEXT_BITS = 16
#: Frequencies of ids and of outcomes (order 2 right, order 1 right, neither) sum to these powers of two.
ID_BITS = 18
OUTCOME_BITS = 12
#: Order 0 takes in what was coded after 1, 2, 4, ... steps, then every so many steps.
REFRESH = 16
#: The confidence after a wrong prediction (first 8) and after a right one, by the confidence before.
NEXT_SURE = np.array([max(sure - 2, 0) for sure in range(8)] + [min(sure + 1, 7) for sure in range(8)])
HEADER = struct.Struct("<4sIIIII")
MAGIC = b"IDRC"
WORD = np.uint64(32)
LOW_WORD = np.uint64(0xFFFFFFFF)


class Model:
    """The predictions that encoder and decoder share."""

    def __init__(self, size: int, lanes: int) -> None:
        self.size = size
        self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.predicted = np.zeros(size, np.int64), np.zeros(1 << CONTEXT_BITS, np.int64)
        self.confidence = np.zeros(size, np.int64), np.zeros(1 << CONTEXT_BITS, np.int64)
        self.outcomes = np.tile(np.array([1.0, 1.0, 2.0]), (64, 1))
        self.counts = np.zeros(size, np.int64)
        self.refresh(np.empty(0, np.int64))

    def refresh(self, ids: np.ndarray) -> None:
        """Set the order-0 frequencies from all ids so far."""
        self.counts += np.bincount(ids, minlength=self.size)
        spare = (1 << ID_BITS) - self.size
        frequency = 1 + self.counts * spare // max(int(self.counts.sum()), 1)
        frequency[0] += (1 << ID_BITS) - int(frequency.sum())
        self.frequency = frequency
        self.start = np.cumsum(frequency) - frequency
        self.slots = np.repeat(np.arange(self.size), frequency)

    def look(self) -> tuple[np.ndarray, np.ndarray]:
        """Predictions of order 2 and order 1.

        Sets ``ranges``, where the outcomes' ranges start and end, with four places for
        each context, and ``context``, each lane's first place there.
        """
        last, earlier = self.before
        self.at = last, ((last * 0x9E3779B1 + earlier * 0x85EBCA77) >> 7) & ((1 << CONTEXT_BITS) - 1)
        self.guess = self.predicted[0].take(self.at[0]), self.predicted[1].take(self.at[1])
        self.sure = self.confidence[0].take(self.at[0]), self.confidence[1].take(self.at[1])
        self.context = (self.sure[1] * 8 + self.sure[0]) * 4
        share = self.outcomes / self.outcomes.sum(axis=1, keepdims=True)
        ranges = np.zeros((64, 4), np.int64)
        ranges[:, 1:3] = np.cumsum(1 + (share[:, :2] * ((1 << OUTCOME_BITS) - 3)).astype(np.int64), axis=1)
        ranges[:, 3] = 1 << OUTCOME_BITS
        self.ranges = ranges.ravel()
        return self.guess[1], self.guess[0]

    def learn(self, ids: np.ndarray, place: np.ndarray) -> None:
        """Take in the next id of each lane and the place of its outcome in ``ranges``."""
        self.outcomes += np.bincount(place, minlength=256).reshape(64, 4)[:, :3]
        for at, sure, guess, predicted, confidence in zip(
            self.at, self.sure, self.guess, self.predicted, self.confidence, strict=True
        ):
            right = guess == ids
            replaced = np.flatnonzero((sure == 0) > right)
            predicted[at.take(replaced)] = ids.take(replaced)
            confidence[at] = NEXT_SURE.take(sure + 8 * right)
        self.before = ids, self.before[0]


def due(step: int) -> bool:
    """Whether order 0 is refreshed after this many steps."""
    return step % REFRESH == 0 or step < REFRESH and step & (step - 1) == 0


def narrow(low: np.ndarray, width: np.ndarray, start: np.ndarray, frequency: np.ndarray, bits: int) -> tuple[np.ndarray, ...]:
    """The part of each interval that stands for a choice; then the lanes whose first word is settled.

    An interval under 2**32 wide that still crosses a word boundary is cut there, so
    nothing ever carries into words already written.
    """
    unit = width >> np.uint64(bits)
    low = low + unit * start.astype(np.uint64)
    width = unit * frequency.astype(np.uint64)
    full = np.flatnonzero(width <= LOW_WORD)
    edge, wide = low.take(full), width.take(full)
    crosses = (edge ^ (edge + wide - np.uint64(1))) > LOW_WORD
    wide = np.where(crosses, (~edge + np.uint64(1)) & LOW_WORD, wide)
    low[full], width[full] = edge << WORD, wide << WORD
    return low, width, full, edge >> WORD


def encode_block(ids: np.ndarray) -> bytes:
    """Bytes of a block of ids (non-negative, under 2**17)."""
    size = int(ids.max(initial=0)) + 1
    lanes = int(np.clip(len(ids) // 64, 1, LANES))
    steps = -(-len(ids) // lanes)
    table = np.zeros(lanes * steps, np.uint32)
    table[: len(ids)] = ids
    table = table.reshape(lanes, steps).T.astype(np.int64, order="C")
    model, low, width = Model(size, lanes), np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    written: list[tuple[np.ndarray, np.ndarray]] = []
    known = 0
    for step in range(steps):
        now = table[step]
        second, first = model.look()
        missed = now != second
        outcome = missed + (missed & (now != first)).astype(np.int64)
        place = model.context + outcome
        start = model.ranges.take(place)
        low, width, full, words = narrow(low, width, start, model.ranges.take(place + 1) - start, OUTCOME_BITS)
        written.append((full, words))
        rest = np.flatnonzero(outcome == 2)
        new = now.take(rest)
        low[rest], width[rest], full, words = narrow(
            low.take(rest), width.take(rest), model.start.take(new), model.frequency.take(new), ID_BITS
        )
        written.append((rest[full], words))
        model.learn(now, place)
        if due(step + 1):
            model.refresh(table[known : step + 1].ravel())
            known = step + 1
    every = np.arange(lanes)
    written += [(every, low >> WORD), (every, low & LOW_WORD)]
    owner = np.concatenate([lane for lane, _ in written]).astype(np.uint16)
    words = np.concatenate([w for _, w in written]).astype("<u4")[np.argsort(owner, kind="stable")]
    lengths = np.bincount(owner, minlength=lanes).astype("<u4")
    check = zlib.crc32(ids.astype("<u4", copy=False).tobytes())
    return HEADER.pack(MAGIC, len(ids), size, lanes, check, len(words)) + lengths.tobytes() + words.tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block as unsigned 32-bit integers; ValueError if the block is damaged."""
    if len(block) < HEADER.size:
        raise ValueError("a block of ids is too short")
    magic, count, size, lanes, check, n_words = HEADER.unpack_from(block)
    if magic != MAGIC or len(block) != HEADER.size + 4 * (lanes + n_words):
        raise ValueError("not a whole block of ids")
    lengths = np.frombuffer(block, "<u4", lanes, HEADER.size).astype(np.int64)
    words = np.concatenate([np.frombuffer(block, "<u4", n_words, HEADER.size + 4 * lanes), [0]]).astype(np.uint64)
    at = np.cumsum(lengths) - lengths
    code = (words[at] << WORD) | words[at + 1]
    at += 2
    steps = -(-count // lanes)
    table = np.zeros((steps, lanes), np.int64)
    model, low, width = Model(size, lanes), np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    known = 0
    for step in range(steps):
        second, first = model.look()
        value = ((code - low) // (width >> np.uint64(OUTCOME_BITS))).astype(np.int64)
        outcome = (value >= model.ranges.take(model.context + 1)).astype(np.int64)
        outcome += value >= model.ranges.take(model.context + 2)
        place = model.context + outcome
        start = model.ranges.take(place)
        low, width, full, _ = narrow(low, width, start, model.ranges.take(place + 1) - start, OUTCOME_BITS)
        code[full] = (code.take(full) << WORD) | words.take(at.take(full))
        at[full] += 1
        now = np.where(outcome == 0, second, first)
        rest = np.flatnonzero(outcome == 2)
        below, wide = low.take(rest), width.take(rest)
        value = ((code.take(rest) - below) // (wide >> np.uint64(ID_BITS))).astype(np.int64)
        new = model.slots.take(np.minimum(value, (1 << ID_BITS) - 1))
        now[rest] = new
        low[rest], width[rest], full, _ = narrow(below, wide, model.start.take(new), model.frequency.take(new), ID_BITS)
        full = rest.take(full)
        code[full] = (code.take(full) << WORD) | words.take(np.minimum(at.take(full), n_words))
        at[full] += 1
        model.learn(now, place)
        table[step] = now
        if due(step + 1):
            model.refresh(table[known : step + 1].ravel())
            known = step + 1
    ids = table.T.ravel()[:count].astype("<u4")
    if zlib.crc32(ids.tobytes()) != check:
        raise ValueError("the ids of a block do not match its checksum")
    return ids
