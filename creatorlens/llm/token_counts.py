"""Count the tokens of whole texts, however long.

A long text is encoded in overlapping chunks with the place of every token.
Two neighbouring chunks are spliced at a boundary that both have in their
overlap and that no token of the vocabulary can reach across, so the result is
that of the whole text. An overlap without such a boundary is widened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creatorlens.llm.arrays import pieces
from creatorlens.llm.tokenizing import Encoder, encoder

LONG_BYTES = 1 << 16
CHUNK_BYTES = 1 << 15
OVERLAP_BYTES = 256


def encode_long(tokens: Encoder, text: str, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> np.ndarray:
    """Ids of `text`, equal to those of encoding it at once."""
    raw = text.encode()
    data = np.frombuffer(raw, np.uint8)
    letter = np.flatnonzero(data & 0xC0 != 0x80)
    seams = tokens.seams(data)

    def place(at: int) -> int:
        """The last character that begins at or before `at`."""
        return len(raw) if at >= len(raw) else int(letter[np.searchsorted(letter, at, side="right") - 1])

    def encoded(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(tokens.encode([raw[a:b].decode()])[0], np.uint32)
        return ids, a - tokens.lead + np.cumsum(tokens.token_bytes[ids])

    out, done, a, b = [], -1, 0, place(chunk)
    ids, ends = encoded(a, b)
    while b < len(raw):
        start = place(b - overlap)
        stop = place(start + chunk)
        next_ids, next_ends = encoded(start, stop)
        common = np.intersect1d(ends, next_ends, assume_unique=False)
        common = common[(common > max(start, done)) & (common < b)]
        common = common[seams[common]]
        if len(common):
            cut = int(common[len(common) // 2])
            out.append(ids[(ends > done) & (ends <= cut)])
            ids, ends, done, a, b = next_ids, next_ends, cut, start, stop
        else:
            overlap, chunk = 2 * overlap, max(chunk, 8 * overlap)
            b = place(b + chunk)
            ids, ends = encoded(a, b)
    return np.concatenate([*out, ids[ends > done]]) if out else ids


def _count(path: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(path)
        for batch in pieces(batches, "text", 8 << 20):
            texts = pc.fill_null(batch.column("text"), "")
            sizes = pc.binary_length(texts)
            long = pc.greater(sizes, LONG_BYTES) if tokens.by_word else pa.array([False] * len(texts))
            _, begins = tokens.encode_array(pc.if_else(long, pa.scalar("", texts.type), texts))
            counts = np.diff(begins)
            for i in np.flatnonzero(long.to_numpy(zero_copy_only=False)).tolist():
                counts[i] = len(encode_long(tokens, texts[i].as_py()))
            columns = [*batch.columns[:-1], sizes.cast(pa.int64()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])
    return scan


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The bytes and tokens of every text, without begin, end or other added tokens.

    `tokenizer_path` names a .model file of sentencepiece or a .json file of
    the tokenizers library that every executor can read. Returns one row per
    row of `docs`: `id_col`, `n_bytes` (UTF-8) and `n_tokens`. NULL counts as
    an empty text, which has no tokens. Other columns are left out. Texts stay
    in the tasks that read them; nothing is shuffled.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_count(tokenizer_path), schema)
        .select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
    )
