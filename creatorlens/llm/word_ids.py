"""Token ids of distinct words, remembered from batch to batch inside a Python process."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from creatorlens.llm.span_table import Growing, SpanTable, run_positions, spans

TABLE_BYTES = 96 << 20


def flat_ids(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after the other, and where each list's begin (one more at the end)."""
    begins = np.append(0, np.cumsum([len(x) for x in lists], dtype=np.int64))
    return np.fromiter((i for x in lists for i in x), np.uint32, int(begins[-1])), begins


class WordIds:
    """The words met so far and their ids. A table that outgrows `max_bytes` begins anew."""

    def __init__(self, max_bytes: int = TABLE_BYTES) -> None:
        self.max_bytes = max_bytes
        self.clear()

    def clear(self) -> None:
        self.words, self.ids, self.begins, self.counts = SpanTable(), Growing(np.uint32), Growing(np.int32), Growing(np.int32)

    def lookup(self, data: np.ndarray, bounds: np.ndarray, encode: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words between neighbouring bounds of UTF-8 bytes one after the other, and where each word's begin.

        `encode` takes a list of words that are new and gives the same for them.
        """
        if self.words.n_bytes + sum(a.room.nbytes for a in (self.ids, self.begins, self.counts)) > self.max_bytes:
            self.clear()
        entry, makers = self.words.insert(spans(data, bounds[:-1], bounds[1:]))
        every = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
        ids, begins = encode(every.take(pa.array(makers)).to_pylist())
        self.begins.add(self.ids.size + begins[:-1])
        self.counts.add(np.diff(begins))
        self.ids.add(ids)
        counts = self.counts.values[entry]
        return self.ids.values[run_positions(self.begins.values[entry], counts)], np.append(0, np.cumsum(counts))
