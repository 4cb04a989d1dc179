"""Encode texts with a sentencepiece file and decode the ids again, each distinct word once.

The library turns spaces into markers and puts one before every text. In files
whose pieces hold markers at their beginning only, no piece reaches over the
beginning of a marked word, and a text's ids are those of its marked words, one
after the other. A table remembers the ids of the distinct marked words that a
Python process has met. New words are segmented once, and the ids of whole
texts are put together from the table by position.

Decoding is a lookup as well, of the bytes that each id stands for.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creatorlens.llm.arrays import flat_bytes, pieces
from creatorlens.llm.frames import unused
from creatorlens.llm.span_table import run_positions
from creatorlens.llm.word_ids import WordIds, flat_ids

MARKER = "▁"
BPE, NORMAL, UNKNOWN, CONTROL, BYTE = 2, 1, 2, 3, 6


class PieceCodec:
    """One sentencepiece file."""

    def __init__(self, path: str) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as model

        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        spec = model.ModelProto()
        spec.ParseFromString(self.processor.serialized_model_proto())
        rules, kinds = spec.normalizer_spec, np.array([p.type for p in spec.pieces])
        names = [p.piece for p in spec.pieces]
        plain = (
            rules.name == "identity" and rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
            and not spec.trainer_spec.treat_whitespace_as_suffix and set(kinds.tolist()) <= {NORMAL, UNKNOWN, CONTROL, BYTE}
        )
        #: Whether texts are the sum of their marked words; else they are encoded and decoded whole.
        self.by_word = plain and spec.trainer_spec.model_type == BPE and not any(MARKER in n.lstrip(MARKER) for n in names)
        self.begin, self.end, self.blank = self.processor.bos_id(), self.processor.eos_id(), self.processor.piece_to_id(MARKER)
        shown = [
            b"" if kind == CONTROL else bytes([int(name[3:-1], 16)]) if kind == BYTE else name.replace(MARKER, " ").encode()
            for kind, name in zip(kinds.tolist(), names)
        ]
        self.sizes = np.array([len(b) for b in shown])
        self.bytes, self.places = np.frombuffer(b"".join(shown), np.uint8), np.cumsum(self.sizes) - self.sizes
        #: Ids that the library decodes by other rules.
        self.special = (kinds == UNKNOWN) | np.array([b == b" " for b in shown]) & (kinds == BYTE) if plain else np.ones(len(names), bool)
        self.control = kinds == CONTROL
        self.table = WordIds()

    def _segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that begin with a space; the library puts it there itself."""
        found = self.processor.encode([w[1:] for w in words], num_threads=1)
        return flat_ids([ids if w != " " else [self.blank] for w, ids in zip(words, found)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each between the begin and the end id, and where each text's begin (one more at the end). NULL counts as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if self.by_word:
            some = pc.greater(pc.binary_length(texts), 0)
            blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
            data, offsets = flat_bytes(pc.if_else(some, pc.binary_join_element_wise(blank, texts, nothing), texts))
            data = np.ascontiguousarray(data)
            cut = data == 32
            cut[1:] &= data[:-1] != 32
            a, b, c = MARKER.encode()  # a text may hold the marker itself, after which a space begins no word
            cut[3:] &= (data[:-3] != a) | (data[1:-2] != b) | (data[2:-1] != c)
            cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
            bounds = np.append(np.flatnonzero(cut), len(data))
            ids, begins = self.table.lookup(data, bounds, self._segment)
            begins = begins[np.searchsorted(bounds, offsets)]
        else:
            ids, begins = flat_ids(self.processor.encode(texts.to_pylist(), num_threads=1))
        at = np.stack((begins[:-1], begins[1:]), axis=1).ravel()
        return np.insert(ids, at, np.tile([self.begin, self.end], len(texts)).astype(np.uint32)), begins + 2 * np.arange(len(begins))

    def decode(self, ids: np.ndarray, begins: np.ndarray) -> pa.Array:
        """The texts that runs of ids stand for, as the library decodes them."""
        sizes = self.sizes[ids]
        data = self.bytes[run_positions(self.places[ids], sizes)]
        offsets = np.append(0, np.cumsum(sizes))[begins]
        lead = np.zeros(len(data) + 1, bool)  # the space that stands for the marker before a text
        lead[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        lead = lead[:-1] & (data == 32)
        data, offsets = data[~lead], offsets - np.append(0, np.cumsum(lead))[offsets]
        texts = pa.LargeStringArray.from_buffers(len(begins) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
        special, full = self.special[ids], begins[:-1] < begins[1:]
        inner = self.control[ids]  # the library ends a character there, even if only some of its bytes have come
        inner[begins[:-1][full]] = inner[begins[1:][full] - 1] = False
        other = np.diff(np.searchsorted(np.flatnonzero(special | inner), begins)) > 0
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            other |= np.array([not _is_utf8(data[a:b]) for a, b in zip(offsets, offsets[1:])])
        if not other.any():
            return texts
        whole = [self.processor.decode(ids[a:b].tolist()) for a, b in zip(begins[:-1][other], begins[1:][other])]
        parts = [data[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
        for i, text in zip(np.flatnonzero(other).tolist(), whole):
            parts[i] = text.encode()
        return pa.array(parts, pa.large_binary()).cast(pa.large_string())


def _is_utf8(data: np.ndarray) -> bool:
    try:
        return data.tobytes().decode() is not None
    except UnicodeDecodeError:
        return False


@lru_cache(maxsize=4)
def codec(path: str) -> PieceCodec:
    """The codec of a file, one for each Python process."""
    return PieceCodec(path)


def _replaced(rows: DataFrame, column: str, kind: T.DataType, convert) -> DataFrame:
    """`rows` with the last column turned into one of another type by `convert`, which takes and gives an Arrow array."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, batch_column):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], convert(batch.columns[-1])], names=[*batch.schema.names[:-1], column])

    batch_column = rows.columns[-1]
    return rows.mapInArrow(scan, T.StructType([*rows.schema.fields[:-1], T.StructField(column, kind)]))


def encode_pieces(docs: DataFrame, path: str, keep: Sequence[str], text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """The columns `keep` of each row, and its text's ids between the begin and the end id.

    `path` is a sentencepiece file that every executor has. `ids_col` holds
    unsigned 32-bit integers, little-endian, as binary. NULL counts as empty and has
    the two added ids alone. Strings of special pieces in a text are plain text.
    """
    def convert(texts: pa.Array) -> pa.Array:
        ids, begins = codec(path).encode(texts)
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(4 * begins), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())

    return _replaced(docs.select(*keep, F.col(text_col).alias(unused("text", docs.select(*keep)))), ids_col, T.BinaryType(), convert)


def decode_pieces(rows: DataFrame, path: str, keep: Sequence[str], ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """The columns `keep` of each row, and the text that its ids stand for. NULL counts as no ids, and gives an empty text."""
    def convert(values: pa.Array) -> pa.Array:
        values = pc.fill_null(values, b"").cast(pa.large_binary())
        offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
        data = values.buffers()[2]
        ids = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view("<u4") if data is not None else np.zeros(0, np.uint32)
        return codec(path).decode(ids, (offsets - offsets[0]) // 4).cast(pa.string())

    return _replaced(rows.select(*keep, F.col(ids_col).alias(unused("ids", rows.select(*keep)))), text_col, T.StringType(), convert)
