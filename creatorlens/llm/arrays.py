"""Words of many texts at once, as flat NumPy arrays inside Spark tasks.

An Arrow batch holds its texts as one run of UTF-8 bytes plus offsets. The
functions here find words, hash them and hash runs of words over that whole
run, so that no Python code runs per text or per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20
LIBC = ctypes.CDLL(None)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, start: int) -> np.ndarray:
    """`n` fixed odd 64-bit multipliers, the same in every process."""
    return mixed(np.arange(start, start + n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


BYTE_VALUES, PLACE_VALUES = seeds(256, 1), seeds(1024, 1000)
ASCII_ALNUM = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


class Words(NamedTuple):
    """Words of a batch: the bytes they lie in, their ends there, and the first word of each text (one more at the end)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about `max_bytes`; a longer text stays whole."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()
    if hasattr(LIBC, "malloc_trim"):  # Spark uses its Python processes again; what they hold would add up over stages
        LIBC.malloc_trim(0)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and where each text begins (one more offset at the end)."""
    a = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(a.buffers()[1], dtype=np.int64)[a.offset : a.offset + len(a) + 1]
    data = a.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = ASCII_ALNUM) -> Words:
    """Maximal runs of word bytes; a word never reaches from one text into the next."""
    data, offsets = flat_bytes(texts)
    inside = word_bytes[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    begins[offsets[:-1][full]] = inside[offsets[:-1][full]]
    stops[offsets[1:][full] - 1] = inside[offsets[1:][full] - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    lengths = words.ends - words.starts
    if not len(lengths):
        return np.zeros(0, np.uint64)
    firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    byte = words.data[place + np.repeat(words.starts, lengths)]
    return mixed(np.add.reduceat(BYTE_VALUES[byte] * PLACE_VALUES[place & 1023], firsts))


def hash_runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of `k` consecutive words, by its first word; runs across texts must be left out by the caller."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[j : j + n]
    return mixed(out)


def text_of(words: Words, a: int, b: int) -> list[str]:
    """The words from number `a` up to `b` as strings."""
    return [words.data[s:e].tobytes().decode("utf-8", "replace") for s, e in zip(words.starts[a:b], words.ends[a:b])]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Cut sorted batches between values of the integer column `key`: batches of whole groups, and where each group begins and ends."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if rest and rest[0].column(key)[0] == batch.column(key)[batch.num_rows - 1]:
            rest.append(batch)
            continue
        whole = pa.Table.from_batches([*rest, batch]).combine_chunks().to_batches()[0]
        cuts = (np.flatnonzero(np.diff(whole.column(key).to_numpy())) + 1).tolist()
        if cuts:
            yield whole.slice(0, cuts[-1]), [0, *cuts]
        rest = [whole.slice(cuts[-1] if cuts else 0)]
    if rest:
        whole = pa.Table.from_batches(rest).combine_chunks().to_batches()[0]
        yield whole, [0, whole.num_rows]
