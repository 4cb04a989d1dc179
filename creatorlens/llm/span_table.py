"""A hash table of byte strings that is filled and searched by whole arrays.

Spans of a batch's bytes are read eight bytes at a time. A span finds its entry
by a hash and is then compared with it in full, so two different spans never
share an entry, whatever their hashes. The table serves inside Spark tasks, to
tell the distinct words of a batch and to remember what was worked out for
them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from creatorlens.llm.arrays import mixed, seeds

LANE_MASKS = np.array([0] + [(1 << 8 * n) - 1 for n in range(1, 9)], dtype=np.uint64)
LANE_VALUES = seeds(1024, 5000)


class Growing:
    """An array that grows at its end, without a copy of the whole each time."""

    def __init__(self, dtype: type) -> None:
        self.room, self.size = np.zeros(1024, dtype), 0

    def add(self, values: np.ndarray) -> None:
        if self.size + len(values) > len(self.room):
            room = np.zeros(max(2 * len(self.room), self.size + len(values)), self.room.dtype)
            room[: self.size] = self.values
            self.room = room
        self.room[self.size : self.size + len(values)] = values
        self.size += len(values)

    @property
    def values(self) -> np.ndarray:
        return self.room[: self.size]


def run_positions(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions `first`, `first + 1`, ... of all runs, one run after the other."""
    ends = np.cumsum(counts)
    return np.repeat(firsts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class Spans(NamedTuple):
    """Spans as 64-bit lanes: one with the span's owner and length, then its bytes, padded with zeros."""

    lanes: np.ndarray
    first: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owners: np.ndarray | int = 0) -> Spans:
    """The bytes from each start up to its end. Spans of different owners (below 2^32) count as different."""
    lengths = ends - starts
    counts = (lengths + 7) // 8 + 1
    lasts = np.cumsum(counts)
    first = lasts - counts
    padded = np.append(data, np.zeros(16, np.uint8))
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    place = np.arange(lasts[-1] if len(lasts) else 0) - np.repeat(first, counts)
    used = np.clip(np.repeat(lengths, counts) - 8 * (place - 1), 0, 8)
    lanes = eight[np.repeat(starts, counts) + 8 * np.maximum(place - 1, 0)] & LANE_MASKS[used]
    lanes[first] = (np.zeros(len(starts), np.uint64) + np.asarray(owners).astype(np.uint64) << np.uint64(32)) | lengths.astype(np.uint64)
    hashes = np.add.reduceat(mixed(lanes * LANE_VALUES[place & 1023]), first) if len(first) else np.zeros(0, np.uint64)
    return Spans(lanes, first, counts, mixed(hashes))


class SpanTable:
    """Distinct spans, numbered from 0 in the order of their arrival."""

    def __init__(self) -> None:
        self.slots = np.full(1 << 12, -1, np.int32)
        self.lanes, self.first, self.hashes = Growing(np.uint64), Growing(np.int64), Growing(np.uint64)

    def __len__(self) -> int:
        return self.hashes.size

    @property
    def n_bytes(self) -> int:
        return self.slots.nbytes + sum(a.room.nbytes for a in (self.lanes, self.first, self.hashes))

    def insert(self, new: Spans) -> tuple[np.ndarray, np.ndarray]:
        """The entry of each span, and for each entry that is new the place in `new` of the span that made it."""
        self._make_room(len(new.hashes))
        out, makers = np.zeros(len(new.hashes), np.int64), [np.zeros(0, np.int64)]
        left, slot = np.arange(len(new.hashes)), self._slot(new.hashes)
        while len(left):
            at = slot[left]
            free = np.flatnonzero(self.slots[at] < 0)
            if len(free):
                self.slots[at[free]] = free  # of several spans that want a slot, one gets it
                takes = free[self.slots[at[free]] == free]
                self.slots[at[takes]] = len(self) + np.arange(len(takes))
                makers.append(left[takes])
                self._add(new, left[takes])
            entry = self.slots[at]
            same = self._equal(new, left, entry)
            out[left[same]] = entry[same]
            left = left[~same]
            slot[left] = (slot[left] + 1) & (len(self.slots) - 1)
        return out, np.concatenate(makers)

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _add(self, new: Spans, which: np.ndarray) -> None:
        counts = new.counts[which]
        self.first.add(self.lanes.size + np.cumsum(counts) - counts)
        self.lanes.add(new.lanes[run_positions(new.first[which], counts)])
        self.hashes.add(new.hashes[which])

    def _equal(self, new: Spans, which: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """Whether spans equal entries. The first lane holds the length, so lanes of equal spans are equally many."""
        same = (self.hashes.values[entry] == new.hashes[which]) & (self.lanes.values[self.first.values[entry]] == new.lanes[new.first[which]])
        close = np.flatnonzero(same)
        counts = new.counts[which[close]]
        unlike = new.lanes[run_positions(new.first[which[close]], counts)] != self.lanes.values[run_positions(self.first.values[entry[close]], counts)]
        if unlike.any():
            same[np.repeat(close, counts)[unlike]] = False
        return same

    def _make_room(self, more: int) -> None:
        """Keep half of the slots free."""
        if 2 * (len(self) + more) <= len(self.slots):
            return
        self.slots = np.full(1 << int(2 * (len(self) + more)).bit_length(), -1, np.int32)
        left, slot = np.arange(len(self)), self._slot(self.hashes.values)
        while len(left):
            free = left[self.slots[slot[left]] < 0]
            self.slots[slot[free]] = free
            left = left[self.slots[slot[left]] != left]
            slot[left] = (slot[left] + 1) & (len(self.slots) - 1)
