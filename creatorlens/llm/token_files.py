"""Write token ids of a corpus as compact files, and read them back.

Documents are tokenized in ascending order of their id and stored in blocks of
about four million ids. A block ranks its ids by frequency and stores each rank
in the fewest whole bytes, one to four. The lengths stand apart from the data
in control bytes, four two-bit codes in each, so that a table lookup with NumPy
finds where every id lies. Blocks are rows of Parquet files: Spark writes and
reads them on any store, and a task that is lost and run again leaves no
partial file.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from creatorlens.llm.arrays import pieces
from creatorlens.llm.tokenizing import encoder

BLOCK_IDS = 4_000_000
#: For each control byte, the four lengths that it holds.
CODE_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(np.uint8) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = np.ascontiguousarray(values, dtype="<u4")
    lengths = 1 + (values >= 1 << 8) + (values >= 1 << 16) + (values >= 1 << 24)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = lengths - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    used = np.arange(4) < lengths[:, None]
    return control.astype(np.uint8).tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The `n` values that `pack` stored."""
    lengths = CODE_LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.reshape(-1).view("<u4")


def _block(ids: np.ndarray, lengths: np.ndarray, doc_ids: pa.Array, part: int, start: int) -> pa.RecordBatch:
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), np.uint32)
    rank[ranked] = np.arange(len(ranked))
    control, data = pack(rank[ids])
    one = [0, len(lengths)]
    columns = {
        "part": pa.array([part], pa.int32()), "start": pa.array([start], pa.int64()),
        "doc_ids": pa.ListArray.from_arrays(pa.array(one, pa.int32()), doc_ids),
        "lengths": pa.ListArray.from_arrays(pa.array(one, pa.int32()), pa.array(lengths, pa.int64())),
        "ranked": pa.array([ranked.tobytes()]), "control": pa.array([control]), "data": pa.array([data]),
    }
    return pa.RecordBatch.from_pydict(columns)


def _encode(tokenizer_path: str, end_id: int, block_ids: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, start = encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        waiting: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []
        size = 0

        def block() -> pa.RecordBatch:
            ids, lengths, doc_ids = zip(*waiting)
            return _block(np.concatenate(ids), np.concatenate(lengths), pa.concat_arrays(doc_ids), part, start)

        for batch in pieces(batches, "text"):
            ids, begins = tokens.encode_array(batch.column("text"))
            waiting.append((np.insert(ids, begins[1:], end_id), np.diff(begins) + 1, batch.column("id")))
            size += len(waiting[-1][0])
            if size >= block_ids:
                yield block()
                start, size, waiting = start + size, 0, []
        if waiting:
            yield block()
    return scan


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", order_by: Sequence[str] = (), block_ids: int = BLOCK_IDS) -> None:
    """Write the token ids of all texts, each followed by `end_id`, as files in a new folder `path`.

    Documents lie in ascending order of the columns `order_by`, if any are
    given, and of `id_col`, NULL first; rows with the same id are ordered by a
    hash of their text. NULL texts count as empty and
    have the end id alone. Other columns are left out. `path` must not exist.
    """
    kind = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(kind)), T.StructField("lengths", T.ArrayType(T.LongType())),
        *[T.StructField(c, T.BinaryType()) for c in ("ranked", "control", "data")],
    ])
    first = [f"order{i}" for i in range(len(order_by))]
    order = [*[F.col(c).asc_nulls_first() for c in [*first, "id"]], F.xxhash64("text")]
    (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *[F.col(c).alias(o) for c, o in zip(order_by, first)])
        .repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text")
        .mapInArrow(_encode(tokenizer_path, end_id, block_ids), schema)
        .write.parquet(path)
    )


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            lengths = row["lengths"].values.to_numpy()
            ends = np.cumsum(lengths)
            ids = np.frombuffer(row["ranked"].as_py(), "<u4")[unpack(row["control"].as_py(), row["data"].as_py(), int(ends[-1]))]
            offsets = pa.py_buffer(np.append(0, 4 * ends).astype(np.int32 if 4 * ends[-1] < 1 << 31 else np.int64))
            kind = pa.BinaryArray if 4 * ends[-1] < 1 << 31 else pa.LargeBinaryArray
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(ends), row["part"].as_py(), np.int32)), row["doc_ids"].values,
                pa.array(row["start"].as_py() + ends - lengths),
                kind.from_buffers(pa.binary() if kind is pa.BinaryArray else pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(np.ascontiguousarray(ids))]),
            ], names=["part", "doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder that `write_token_files` made.

    One row per document: `doc_id`, `start` (number of ids of all documents
    before it) and `ids` (unsigned 32-bit integers, little-endian, as binary).
    """
    blocks = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
        .select(F.col("part").alias("of"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("doc_id", blocks.schema["doc_ids"].dataType.elementType),
        T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])
    # One row per written file, so this side is small for any corpus.
    return (
        blocks.mapInArrow(_decode, schema).join(F.broadcast(parts), F.col("part") == F.col("of"))
        .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "ids")
    )
