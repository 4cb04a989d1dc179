"""Find passages that stand, nearly alike, in several places of a corpus, by compact windows.

Only runs of 5 words that stand in the corpus more than once can be shared. A
passage's signature is the least hash of such runs in it. All passages of a
text that have the same run as their least form one compact window: the run's
place and how far a passage may reach on either side. These are the nodes of
the Cartesian tree over the hashes, and a text has only about two for each
shortest passage length. Passages that are alike share signatures, so windows
are joined on them. Every place is then joined with the first one of its
signature, and what lies within both windows is compared run by run.

A frequent line gives its signature to many places whose surroundings differ.
Passages that are unlike those around the first place are therefore grouped
again, by their signature and the least hash of their runs that the first place
lacks, and compared with the first of their new group, until no group has two.
Passages that are the same word for word are found apart from this, by a hash
of every passage whose runs all stand in the corpus more than once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creatorlens.llm.arrays import hash_runs, hash_words, mixed, pieces, seeds, split_words
from creatorlens.llm.frames import bit_filter
from creatorlens.plans.lineage import stored
from creatorlens.operators.joins import lookup_join

RUN_WORDS = 5
PASSAGE_WORDS = 50
HASHES = 4
ROWS_AT_ONCE = 20_000
BLOCK_BITS = 15
RANGE_BITS = 12
FAR = 65_535
SLOTS_AT_ONCE = 4_000_000
BLOCK_PLACES = 256  # a power of 2
SHARED = np.uint32(2)  # the bit of a run's 32-bit hash that says whether the run stands in the corpus more than once


def least_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """Places that hold the least value of some window of `size` consecutive values."""
    if len(values) < size:
        return np.zeros(0, np.int64)
    least, width = values, 1
    while width < size:  # minima of windows that double in width
        step = min(width, size - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    hold = np.concatenate((np.full(size - 1, least[0]), least, np.full(size - 1, least[-1])))
    best, width = hold, 1
    while width < size:  # the highest of these minima over all windows with a place
        step = min(width, size - width)
        best = np.maximum(best[: len(best) - step], best[step:])
        width += step
    return np.flatnonzero(best == values)


def compact_windows(values: np.ndarray, size: int, reach: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, first and last value of every compact window that holds `size` values or more; ends are sought up to about `reach` values away.

    Of equal values close together in one window, as where a word is said over and over, only the outer ones are kept: a range of `size` values
    that holds one of them holds an outer one too.
    """
    places = least_in_windows(values, size)
    first, last = places.copy(), places.copy()
    tables, width = [values], 1
    while 2 * width <= min(len(values), reach or len(values)):
        tables.append(np.minimum(tables[-1][: len(tables[-1]) - width], tables[-1][width:]))
        width *= 2
    for table in tables[::-1]:  # stretch both ends while nothing smaller comes in
        before = first - width
        ok = before >= 0
        ok[ok] = table[before[ok]] >= values[places[ok]]
        first = np.where(ok, before, first)
        ok = last + width < len(values)
        ok[ok] = table[last[ok] + 1] >= values[places[ok]]
        last = np.where(ok, last + width, last)
        width //= 2
    order = np.argsort(values[places], kind="stable")
    at, value = places[order], values[places[order]]
    joined = (value[1:] == value[:-1]) & (last[order[:-1]] >= at[1:]) & (at[1:] // size == at[:-1] // size)
    outer = np.sort(order[~(np.append(False, joined) & np.append(joined, False))]) if len(order) else order
    return places[outer], first[outer], last[outer]


def runs_of(texts: pa.Array, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `run` words, one text after the other, and where each text's begin. Runs across the end of a text are 0."""
    words = split_words(pc.utf8_lower(texts))
    hashes = np.append(hash_runs(hash_words(words), run) | np.uint64(1), np.zeros(run - 1, np.uint64))[: words.first[-1]]
    for j in range(1, run):
        ends = words.first[1:] - j
        hashes[ends[ends >= 0]] = 0
    return hashes, words.first


def hashed(runs: np.ndarray, factor: np.uint64) -> np.ndarray:
    """Values of runs under one hash function. The zeros between texts stay the least of all, so that no window reaches over them."""
    return np.where(runs > 0, mixed(runs * factor) | np.uint64(1), np.uint64(0))


def stretch_sums(x: np.ndarray, size: int) -> np.ndarray:
    """Sums of all stretches of `size` values along the last axis."""
    sums = np.cumsum(x, axis=-1, dtype=np.int32)
    out = sums[..., size - 1 :].copy()
    out[..., 1:] -= sums[..., :-size]
    return out


def common_needed(size: int, threshold: float) -> int:
    """How many runs two passages of `size` runs have in common if their Jaccard index is `threshold`."""
    return int(np.ceil(2 * size * threshold / (1 + threshold) - 1e-9))


def around(held: pa.Array, begins: np.ndarray, which: np.ndarray, places: np.ndarray, low: np.ndarray, high: np.ndarray, reach: int) -> np.ndarray:
    """For each place, the runs up to `reach` before and after it; zeros before `low` and after `high`, both counted from the place.

    The runs are those of `held[which]`, which begin at `begins[which]` in their text.
    """
    sizes = pc.binary_length(held).to_numpy(zero_copy_only=False).astype(np.int64) // 4
    runs = np.frombuffer(b"".join(held.to_pylist()), np.uint32)
    offsets = np.arange(-reach, reach + 1)
    at = (np.cumsum(sizes) - sizes - begins)[which] + places
    near = runs[np.clip(at[:, None] + offsets, 0, len(runs) - 1)]
    near *= (offsets >= low[:, None]) & (offsets <= high[:, None])
    return near


def binaries(rows: np.ndarray) -> pa.Array:
    """Each row of 32-bit values as one binary value."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(4 * rows.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _run_slots(run: int, slot_bits: int, range_bits: int):
    """Where all runs fall among 2^`slot_bits` slots: the slots in each of 2^`range_bits` ranges, those of more than two runs twice.

    Slots are given by their distance from the one before, two bytes each. `FAR` stands for a step of that many slots to no run.
    """
    def packed(slots: np.ndarray) -> pa.RecordBatch:
        slots = np.sort(slots)
        slots = slots[np.append([True, True], slots[2:] != slots[:-2])[: len(slots)]].astype(np.int64)
        part = slots >> (slot_bits - range_bits)
        begins = np.flatnonzero(np.diff(part, prepend=-1))
        steps = np.diff(slots, prepend=0)
        steps[begins] = slots[begins] & ((1 << slot_bits - range_bits) - 1)
        at = np.cumsum(steps // FAR + 1)  # one more than where each slot's own step stands
        values = np.full(at[-1], FAR, "<u2")
        values[at - 1] = steps % FAR
        ends = np.append(np.append(0, at)[begins], at[-1]).astype(np.int32) * np.int32(2)
        steps = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(ends), pa.py_buffer(values)])
        return pa.RecordBatch.from_arrays([pa.array(part[begins]), steps], names=["part", "steps"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in pieces(batches, "text"):
            runs, _ = runs_of(batch.column("text"), run)
            waiting.append(runs[runs > 0] >> np.uint64(1) & np.uint64((1 << slot_bits) - 1))
            if sum(map(len, waiting)) > SLOTS_AT_ONCE:
                yield packed(np.concatenate(waiting))
                waiting = []
        if sum(map(len, waiting)):
            yield packed(np.concatenate(waiting))
    return scan


def _met_twice(width_bits: int):
    """For each block of slots, a bit for every slot that more than one run fell in. Ranges have 2^`width_bits` slots."""
    blocks = 1 << width_bits - BLOCK_BITS

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lists = batch.column("steps")[i].as_py()
                steps = np.frombuffer(b"".join(lists), "<u2")
                slots = np.append(0, np.cumsum(steps, dtype=np.int64))
                sizes = np.array([len(p) // 2 for p in lists])
                slots = np.sort((slots[1:] - np.repeat(slots[np.cumsum(sizes) - sizes], sizes))[steps != FAR])
                again = np.unique(slots[1:][slots[1:] == slots[:-1]])
                bits = np.bincount(again >> 3, 1 << (again & 7), blocks << BLOCK_BITS - 3).astype(np.uint8).reshape(blocks, -1)
                some = np.flatnonzero(bits.any(axis=1))
                held = pa.array([bits[j].tobytes() for j in some], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(batch.column("part")[i].as_py() * blocks + some), held], names=["block", "bits"])
    return scan


def repeated_runs(texts: DataFrame, run: int) -> bytes:
    """A filter that all runs of `run` words pass which stand in `texts` more than once, and few others.

    It has about a bit for each word, and 64 MB at most. Runs are counted by
    slots, two bytes each; there are many more slots than runs, so few runs share one by chance.
    """
    n_bytes = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    filter_bits = min(max((n_bytes // 6).bit_length(), 20), 29)
    slot_bits = min(max((n_bytes // 6).bit_length() + 3, filter_bits), 60)
    range_bits = min(RANGE_BITS, slot_bits - BLOCK_BITS)  # as many ranges for any number of texts, so that rows grow as the texts do
    ranges = texts.select("text").mapInArrow(_run_slots(run, slot_bits, range_bits), "part long, steps binary").groupBy("part").agg(F.collect_list("steps").alias("steps"))
    twice = ranges.mapInArrow(_met_twice(slot_bits - range_bits), "block long, bits binary")
    rows = twice.groupBy(F.col("block").bitwiseAND((1 << filter_bits - BLOCK_BITS) - 1).alias("block")).agg(F.bitmap_or_agg("bits").alias("bits")).collect()
    out, size = bytearray(1 << filter_bits - 3), 1 << BLOCK_BITS - 3
    for row in rows:
        out[row.block * size : (row.block + 1) * size] = row.bits
    return bytes(out)


def passes(runs: np.ndarray, known: bytes) -> np.ndarray:
    """Which runs pass the filter of those that stand in the corpus more than once."""
    bits = np.frombuffer(known, np.uint8)
    slot = (runs >> np.uint64(1)) & np.uint64(8 * len(bits) - 1)
    return (runs > 0) & ((bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def hash_stretches(runs: np.ndarray, size: int) -> np.ndarray:
    """A hash of every stretch of `size` runs, from hashes of stretches that double in width."""
    hashes, width = runs, 1
    while width < size:
        step = min(width, size - width)
        hashes = mixed(hashes[: len(hashes) - step] * np.uint64(0xD6E8FEB86659FD93) + hashes[step:])
        width += step
    return hashes


def _stretches(size: int, run: int, known):
    """A hash of every stretch of `size` runs that all pass the filter `known`.

    Neighbouring stretches stay together in one row as long as the least hash of
    the shorter stretches in them, their anchor, is at the same place. Equal stretches have equal anchors.
    """
    part = max(size // 3, 1)
    low = np.uint64(0xFFFFFFFF)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            runs, begins = runs_of(batch.column("text"), run)
            if len(runs) < size:
                continue
            at = np.flatnonzero(stretch_sums(passes(runs, known.value), size) == size)
            anchors = hash_stretches(runs, part)
            least, width = anchors & ~low | np.arange(len(anchors), dtype=np.uint64), 1
            while width < size - part + 1:
                step = min(width, size - part + 1 - width)
                least = np.minimum(least[: len(least) - step], least[step:])
                width += step
            place = (least[at] & low).astype(np.int64)
            new = np.flatnonzero(np.diff(place, prepend=-1))
            text = np.searchsorted(begins, at[new], "right") - 1
            hashes = pa.array(hash_stretches(runs, size)[at].view(np.int64))
            yield pa.RecordBatch.from_arrays([
                pa.array(anchors[place[new]].view(np.int64)), pa.array(batch.column("row").to_numpy()[text]), pa.array(place[new] - begins[text]),
                pa.array(at[new] - begins[text]), pa.ListArray.from_arrays(pa.array(np.append(new, len(at)).astype(np.int32)), hashes),
            ], names=["anchor", "row", "place", "start", "stretches"])
    return scan


def repeated_stretches(stretches: DataFrame, size: int, passage: int) -> DataFrame:
    """Where stretches stand that occur more than once, and which places are the first of their stretch.

    Each row has the stretches around one anchor (`start` to `end`) that stand
    first in the text `of`, NULL if they stand nowhere else. All of them hold the anchor, so together they leave no gap.
    `firsts` has a bit for each of 64 starts from 64 * `block` on: whether the stretch there is the first of its kind.
    """
    # Stretches travel once, many in a row. Equal ones have the same anchor and so meet in one partition.
    each = stretches.repartition("anchor").select("anchor", "row", "place", F.posexplode("stretches").alias("i", "stretch"), "start")
    each = each.select("anchor", "stretch", "row", "place", (F.col("start") + F.col("i")).alias("start"))
    equal = Window.partitionBy("stretch", "anchor")
    each = each.select(
        "row", "place", "start", F.min(F.struct("row", "start")).over(equal).alias("one"), F.max("row").over(equal).alias("last"),
        (F.max("start").over(equal) - F.min("start").over(equal)).alias("width"),
    )
    bit = F.expr("shiftleft(1L, cast(start & 63 as int))")
    return each.select(
        "row", "place", "start", F.shiftright("start", 6).alias("block"), F.when((F.col("one.row") < F.col("last")) | (F.col("width") >= passage), F.col("one.row")).alias("of"),
        F.when((F.col("row") == F.col("one.row")) & (F.col("start") == F.col("one.start")), bit).otherwise(F.lit(0).cast("long")).alias("first"),
    ).groupBy("row", "place", "block", "of").agg(F.min("start").alias("start"), (F.max("start") + size).alias("end"), F.bit_or("first").alias("firsts"))


def place_slots(rows: np.ndarray, starts: np.ndarray, bits: int) -> np.ndarray:
    """Slots of places in a filter of 2^`bits` bits."""
    return (mixed(mixed(rows.astype(np.uint64)) + starts.astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype(np.int64)


def first_places(repeated: DataFrame) -> bytes:
    """A filter that the first place of every stretch passes, and few others: about 16 bits for each, and 64 MB at most."""
    n = repeated.agg(F.coalesce(F.sum(F.bit_count("firsts")), F.lit(0))).first()[0]
    bits = min(max(n.bit_length() + 4, 20), 29)

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, block, firsts = (batch.column(c).to_numpy() for c in ("row", "block", "firsts"))
            which, bit = np.nonzero(np.unpackbits(firsts.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield pa.RecordBatch.from_arrays([pa.array(place_slots(row[which], block[which] * 64 + bit, bits))], names=["slot"])
    return bit_filter(repeated.where("firsts != 0").select("row", "block", "firsts").mapInArrow(slots, "slot long"), bits)


def may_be_first(rows: np.ndarray, starts: np.ndarray, firsts: bytes) -> np.ndarray:
    """Which places pass the filter made by `first_places`."""
    bits = np.frombuffer(firsts, np.uint8)
    slot = place_slots(rows, starts, (8 * len(bits)).bit_length() - 1)
    return ((bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1).astype(bool)


WINDOW = "signature long, row long, place int, low int, high int, runs binary"


def _windows(passage: int, run: int, threshold: float, known, firsts):
    """The compact windows in which a passage can be repeated, as enough of its runs pass the filter `known`.

    A window reaches from `low` to `high`, counted from its place. The runs of all windows with places in one block of a text follow once,
    in a row without a signature: `place` is the block's number and `low` where the runs begin.

    Passages that stand in an earlier place word for word are left out, by the filter `firsts`: whatever is like them is like the first one.
    So are those that differ from such a one only by runs at one end that stand nowhere else.
    """
    size = passage - run + 1
    need = common_needed(size, threshold)
    names = ["signature", "row", "place", "low", "high", "runs"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            runs, begins = runs_of(batch.column("text"), run)
            if len(runs) < size:
                continue
            ids = batch.column("row").to_numpy()
            shared = passes(runs, known.value)
            n_shared = stretch_sums(shared, size)
            earlier = n_shared == size
            at = np.flatnonzero(earlier)
            text = np.searchsorted(begins, at, "right") - 1
            earlier[at] = ~may_be_first(ids[text], at - begins[text], firsts.value)
            starts = np.flatnonzero((n_shared >= need) & (stretch_sums(runs > 0, size) == size))
            order = np.arange(len(runs))
            onward = np.minimum.accumulate(np.where(shared, order, len(runs))[::-1])[::-1][starts]  # where the first run in it stands that is shared
            back = np.maximum.accumulate(np.where(shared, order, -1))[starts + size - 1] - size + 1
            starts = starts[~earlier[np.minimum(onward, len(earlier) - 1)] & ~earlier[np.maximum(back, 0)]]
            if not len(starts):
                continue
            marks = ((runs >> np.uint64(32)).astype(np.uint32) & ~np.uint32(3)) | (runs > 0) | (shared * SHARED)
            windows = []
            for factor in seeds(HASHES, 11_000):
                values = hashed(runs, factor)  # runs that stand nowhere else come after all others
                values = np.where(shared, values >> np.uint64(1) | np.uint64(1), np.where(runs > 0, values | np.uint64(1 << 63), values))
                places, first, last = compact_windows(values, size, size)
                a = np.searchsorted(starts, np.maximum(first, places - size + 1))
                b = np.searchsorted(starts, np.minimum(last - size + 1, places), "right") - 1
                keep = np.flatnonzero(a <= b)
                at, low, high = places[keep], starts[a[keep]], starts[b[keep]] + size - 1
                text = np.searchsorted(begins, at, "right") - 1
                windows.append((text, at - begins[text], low, high))
                yield pa.RecordBatch.from_arrays([
                    pa.array(values[at].view(np.int64)), pa.array(ids[text]), pa.array((at - begins[text]).astype(np.int32)),
                    pa.array((low - at).astype(np.int32)), pa.array((high - at).astype(np.int32)), pa.nulls(len(at), pa.binary()),
                ], names=names)
            text, place, low, high = map(np.concatenate, zip(*windows))
            if not len(text):
                continue
            order = np.lexsort((place, text))
            text, block = text[order], place[order] // BLOCK_PLACES
            new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
            low, high = np.minimum.reduceat(low[order], new), np.maximum.reduceat(high[order], new) + 1
            held = pa.array([marks[x:y].tobytes() for x, y in zip(low, high)], pa.binary())
            yield pa.RecordBatch.from_arrays([
                pa.nulls(len(new), pa.int64()), pa.array(ids[text[new]]), pa.array(block[new].astype(np.int32)),
                pa.array((low - begins[text[new]]).astype(np.int32)), pa.nulls(len(new), pa.int32()), held,
            ], names=names)
    return scan


def in_same_row(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each 32-bit value of `x`, whether the same row of `y` has it too."""
    row = np.arange(len(x), dtype=np.uint64)[:, None] << np.uint64(32)
    known, wanted = (np.sort(y, axis=1) | row).ravel(), (x | row).ravel()
    return (known[np.minimum(np.searchsorted(known, wanted), len(known) - 1)] == wanted).reshape(x.shape)


def regrouped(own: np.ndarray, common: np.ndarray, size: int, need: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """New groups for the stretches of `size` runs of which fewer than `need` are `common` with the place compared.

    A stretch's key is the least hash of those of its runs that stand elsewhere
    in the corpus but are not common. Returns rows of `own`, keys, and the runs
    of the stretches that have the key.
    """
    still = (stretch_sums(own > 0, size) == size) & (stretch_sums(common, size) < need)
    still &= stretch_sums((own & SHARED) > 0, size) >= need
    none = np.uint32(0xFFFFFFFF)
    keys, width = np.where(((own & SHARED) > 0) & ~common, own * np.uint32(0x9E3779B1), none), 1
    while width < size:
        step = min(width, size - width)
        keys = np.minimum(keys[:, : keys.shape[1] - step], keys[:, step:])
        width += step
    at = np.flatnonzero(still)
    if not len(at):
        return at, np.zeros(0, np.uint64), own[:0]
    code = (at // keys.shape[1]).astype(np.uint64) << np.uint64(32) | keys.ravel()[at]
    order = np.argsort(code, kind="stable")
    code, start = code[order], (at % keys.shape[1])[order]
    begins = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
    low, high = start[begins], start[np.append(begins[1:], len(code)) - 1]
    rows = (code[begins] >> np.uint64(32)).astype(np.int64)
    offsets = np.arange(own.shape[1])
    return rows, code[begins] & np.uint64(none), own[rows] * ((offsets >= low[:, None]) & (offsets < high[:, None] + size))


COMPARED = "row long, start long, end long, of long, signature long, place int, runs binary"


def _compare(passage: int, run: int, threshold: float):
    """Compare places with the first of their group.

    Gives where two passages around a shared run are alike (of the runs of
    each, enough are common), and the windows to compare in other groups.
    """
    size = passage - run + 1
    need = common_needed(size, threshold)

    def reaches(runs: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether any stretch of `size` runs within the text has enough common ones, the first that has and the last."""
        good = (stretch_sums(common, size) >= need) & (stretch_sums(runs > 0, size) == size)
        return good.any(axis=1), good.argmax(axis=1), good.shape[1] - 1 - good[:, ::-1].argmax(axis=1)

    def compared(signature, row, place, of, at, own, other) -> Iterator[pa.RecordBatch]:
        common, common_other = own > 0, other > 0
        differ = np.flatnonzero((own != other).any(axis=1))  # of equal surroundings all is common
        common[differ] &= in_same_row(own[differ], other[differ]) if len(differ) else False
        common_other[differ] &= in_same_row(other[differ], own[differ]) if len(differ) else False
        ok, first, last = reaches(own, common)
        ok_other, first_other, last_other = reaches(other, common_other)
        ok &= (row != of) | (np.abs(place - at) >= passage)  # a passage does not repeat itself
        ok_other &= ok
        sides = ((row, place, ok, first, last), (of, at, ok_other, first_other, last_other))
        columns = [
            np.concatenate([who[y] for who, _, y, _, _ in sides]),
            np.concatenate([(where - size + 1 + a)[y] for _, where, y, a, _ in sides]),
            np.concatenate([(where + 1 + b)[y] for _, where, y, _, b in sides]),
            np.concatenate([of[y] for _, _, y, _, _ in sides]),
        ]
        n, names = len(columns[0]), ["row", "start", "end", "of", "signature", "place", "runs"]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names=names)
        for i in range(0, len(differ), ROWS_AT_ONCE // 4):
            one = differ[i : i + ROWS_AT_ONCE // 4]
            who, keys, runs = regrouped(own[one], common[one], size, need)
            groups = mixed(signature[one][who].view(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + keys).view(np.int64)
            none = pa.nulls(len(who), pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.array(row[one][who]), none, none, none, pa.array(groups), pa.array(place[one][who].astype(np.int32)), binaries(runs),
            ], names=names)
    return compared


def _compare_places(passage: int, run: int, threshold: float):
    """Compare places that come with the runs around them."""
    compared = _compare(passage, run, threshold)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            links = (batch.column(c).to_numpy().astype(np.int64) for c in ("signature", "row", "place", "of", "at"))
            yield from compared(*links, *(np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(batch.num_rows, -1) for c in ("runs", "others")))
    return scan


def _compare_blocks(passage: int, run: int, threshold: float):
    """Compare the places of pairs of blocks that come with the runs of each block once."""
    compared = _compare(passage, run, threshold)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            sizes = pc.list_value_length(batch.column("links")).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes) // (ROWS_AT_ONCE // 4)
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for x, y in zip(cuts, cuts[1:]):
                one, which = batch.slice(x, y - x), np.repeat(np.arange(y - x), sizes[x:y])
                links = one.column("links").flatten()
                signature, place, low, high, at, at_low, at_high = (links.field(i).to_numpy().astype(np.int64) for i in range(7))
                row, of, begin, of_begin = (one.column(c).to_numpy().astype(np.int64) for c in ("row", "of", "begin", "of_begin"))
                own = around(one.column("runs"), begin, which, place, low, high, passage - run)
                other = around(one.column("others"), of_begin, which, at, at_low, at_high, passage - run)
                yield from compared(signature, row[which], place, of[which], at, own, other)
            pa.default_memory_pool().release_unused()
    return scan


def linked_blocks(windows: DataFrame) -> DataFrame:
    """Every window with the first one of its signature, put together by the blocks in which the two stand, with the runs of both blocks.

    A text has many windows for each partner, whose runs overlap; so they travel once for each pair of blocks.
    """
    held = windows.where("signature is null").select("row", F.col("place").alias("block"), F.col("low").alias("held"), "runs")
    places = windows.where("signature is not null").drop("runs")
    least = places.groupBy("signature").agg(F.min(F.struct("row", "place", "low", "high")).alias("one"), F.count("*").alias("n")).where("n > 1")
    links = places.join(least.drop("n"), "signature").where("row != one.row or place != one.place")
    links = links.withColumn("block", F.shiftright("place", BLOCK_PLACES.bit_length() - 1)).repartition("row", "block")
    links = links.select(
        "row", "block", "signature", "place", "low", "high", F.col("one.row").alias("of"), F.shiftright("one.place", BLOCK_PLACES.bit_length() - 1).alias("of_block"),
        F.col("one.place").alias("at"), F.col("one.low").alias("at_low"), F.col("one.high").alias("at_high"),
    )
    pairs = links.groupBy("row", "block", "of", "of_block").agg(
        F.collect_list(F.struct("signature", "place", "low", "high", "at", "at_low", "at_high")).alias("links"),
        F.min(F.expr("place + low")).alias("begin"), F.max(F.expr("place + high + 1")).alias("end"),
        F.min(F.expr("at + at_low")).alias("of_begin"), F.max(F.expr("at + at_high + 1")).alias("of_end"),
    )
    cut = "substring(runs, 4 * ({0}begin - held) + 1, 4 * ({0}end - {0}begin))"
    own = pairs.join(held, ["row", "block"]).select("row", "of", "of_block", "links", "begin", "of_begin", "of_end", F.expr(cut.format("")).alias("own"))
    both = own.join(held.select(F.col("row").alias("of"), F.col("block").alias("of_block"), "held", "runs"), ["of", "of_block"])
    return both.select("row", "of", "links", "begin", "of_begin", F.col("own").alias("runs"), F.expr(cut.format("of_")).alias("others"))


def may_have_copies(keyed: DataFrame):
    """A function of a text's hexadecimal `key` that is true for all keys that `keyed` has more than once, and for few others.

    It looks up a filter of 32 MB at most.
    """
    bits = min(max(keyed.count().bit_length() + 5, 20), 28)
    digits = F.conv(F.substring("key", 1, 7), 16, 10).cast("long").bitwiseAND((1 << bits) - 1)
    again = keyed.groupBy(digits.alias("slot")).agg(F.count("*").alias("n")).where("n > 1").select("slot")
    known = keyed.sparkSession.sparkContext.broadcast(bit_filter(again, bits))

    @F.pandas_udf("boolean")
    def copied(key: pd.Series) -> pd.Series:
        slot = np.array([int(k[:7], 16) for k in key], np.int64) & ((1 << bits) - 1)
        return pd.Series((np.frombuffer(known.value, np.uint8)[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool))
    return copied


def _n_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.diff(split_words(pc.utf8_lower(batch.column("text"))).first), pa.int64())], names=["row", "n"])


def repeated_passages(
    docs: DataFrame, passage: int = PASSAGE_WORDS, threshold: float = 0.8, run: int = RUN_WORDS, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Passages of `passage` words or more that stand in the corpus more than once, exactly or nearly.

    Two passages are alike if the Jaccard index of their `run`-word runs is
    `threshold` or more. Words are lower-cased runs of ASCII letters and digits
    and of all non-ASCII characters.

    Texts that occur several times are searched once; all of such a text is
    repeated. A passage ends where the next words would no longer leave it
    alike, which may be a few words beyond an exact repetition.

    Returns one row per row of `docs`: `doc_id`, `n_words_repeated`, `passages`
    (merged ranges of words, start and end) and `first_in` (sorted ids of the
    documents in which they were met first). Shorter, empty and NULL texts have
    no passages. Other columns are left out. Every exact repetition is found. A
    near one can be missed if the least hashes of the two passages differ, as
    where a word of one was changed so that other texts have its new runs.
    """
    size = passage - run + 1
    keyed = docs.select(F.col(id_col).alias("id"), F.md5(F.col(text_col).cast("binary")).alias("key"), F.col(text_col).alias("text"))
    # Each text is stored once, with the least id of its documents; all scans read that copy. Only texts that may have copies travel for it.
    present = keyed.where("text is not null").withColumn("copied", may_have_copies(keyed.where("text is not null"))("key"))
    alone = present.where("not copied").select("key", "text", "id", F.lit(1).cast("long").alias("copies"))
    grouped = present.where("copied").groupBy("key").agg(F.first("text").alias("text"), F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = alone.union(grouped)
    texts = stored(distinct.withColumn("row", F.monotonically_increasing_id()))
    members = stored(lookup_join(stored(keyed.drop("text")), texts.select("key", F.col("row").alias("node")), "key").select("id", "node"))
    known = docs.sparkSession.sparkContext.broadcast(repeated_runs(texts, run))
    stretches = texts.select("row", "text").mapInArrow(_stretches(size, run, known), "anchor long, row long, place long, start long, stretches array<long>")
    exact = stored(repeated_stretches(stretches, size, passage))
    firsts = docs.sparkSession.sparkContext.broadcast(first_places(exact))
    windows = stored(texts.select("row", "text").mapInArrow(_windows(passage, run, threshold, known, firsts), WINDOW))
    compared = stored(linked_blocks(windows).mapInArrow(_compare_blocks(passage, run, threshold), COMPARED))
    near = [exact.where("of is not null").select("row", "start", "end", "of"), compared.where("of is not null").select("row", "start", "end", "of")]
    places = compared.where("of is null").select("signature", "row", "place", "runs")
    while not places.isEmpty():  # each time every group loses its first place, until none is left
        least = places.groupBy("signature").agg(F.min(F.struct("row", "place")).alias("one"), F.count("*").alias("n")).where("n > 1")
        # Both joins read one shuffle of the places, so that the runs travel once.
        first = places.join(least, "signature").where("row = one.row and place = one.place").select("signature", F.col("row").alias("of"), F.col("place").alias("at"), F.col("runs").alias("others"))
        links = places.join(first, "signature").where("row != of or place != at")
        compared = stored(
            links.select("signature", "row", "place", "runs", "of", "at", "others")
            .mapInArrow(_compare_places(passage, run, threshold), COMPARED)
        )
        near.append(compared.where("of is not null").select("row", "start", "end", "of"))
        places = compared.where("of is null").select("signature", "row", "place", "runs")
    copied = (
        texts.where("copies > 1").select("row", "text").mapInArrow(_n_words, "row long, n long").where(F.col("n") >= passage)
        .select("row", F.lit(0).cast("long").alias("start"), (F.col("n") - run + 1).alias("end"), F.col("row").alias("of"))
    )
    found = stored(reduce(DataFrame.union, near, copied).distinct())
    in_order = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        found.select("row", "start", (F.col("end") + run - 1).alias("end")).distinct()
        .withColumn("apart", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1))).withColumn("range", F.sum("apart").over(in_order))
        .groupBy("row", "range").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row").agg(F.sum(F.col("end") - F.col("start")).alias("n"), F.sort_array(F.collect_list(F.struct("start", "end"))).alias("passages"))
    )
    origins = found.select("row", "of").distinct().join(texts.select(F.col("row").alias("of"), F.col("id").alias("of_id")), "of")
    origins = origins.groupBy("row").agg(F.sort_array(F.collect_set("of_id")).alias("first_in"))
    of_texts = merged.join(origins, "row").withColumnRenamed("row", "node")
    return lookup_join(members, of_texts, "node").select(
        F.col("id").alias("doc_id"), F.coalesce("n", F.lit(0)).alias("n_words_repeated"),
        F.coalesce("passages", F.array().cast(merged.schema["passages"].dataType)).alias("passages"),
        F.coalesce("first_in", F.array().cast(origins.schema["first_in"].dataType)).alias("first_in"),
    )
