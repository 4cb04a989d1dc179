"""Encoding and decoding by tables against the library on whole texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from creatorlens.llm.piece_codec import PieceCodec, codec, decode_pieces, encode_pieces
from creatorlens.llm.queries import tokenizer_file

ODD = ["", None, " ", "  ", "a", "▁", "▁ a", "a▁ b", " ▁", "x▁▁ y", "<s> </s>", "<0x20>", "\0 \0", "x" * 50_000, "日本語" * 9_000, "a b " * 9_000]
PARTS = ["a", "b", "the", "  ", " ", " ", "▁", "\t", "\n", "é", "日本", "🎉", "<s>", "q"]


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file("piece_bpe_32k.model")


@pytest.mark.parametrize("table_bytes", [1, 1 << 26])
def test_texts_encode_and_decode_as_the_library_does(path, table_bytes):
    rng, tokens = random.Random(7), PieceCodec(path)
    tokens.table.max_bytes = table_bytes
    texts = ODD + ["".join(rng.choice(PARTS) for _ in range(rng.randrange(60))) for _ in range(500)]
    expected = tokens.processor.encode([t or "" for t in texts], add_bos=True, add_eos=True)
    for part in (slice(0, 5), slice(0, None)):
        ids, begins = tokens.encode(pa.array(texts[part]))
        assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == expected[part]
        assert tokens.decode(ids, begins).to_pylist() == [tokens.processor.decode(e) for e in expected[part]]


def test_any_ids_decode_as_the_library_does(path):
    rng, tokens = random.Random(8), codec(path)
    rows = [[rng.choice([rng.randrange(32_000), 0, 1, 2, 35, 135, 203, 259]) for _ in range(rng.randrange(12))] for _ in range(2_000)]
    begins = np.cumsum([0, *map(len, rows)])
    assert tokens.decode(np.array([i for r in rows for i in r], np.uint32), begins).to_pylist() == [tokens.processor.decode(r) for r in rows]


def test_frames_keep_rows_and_columns(spark, path):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(0, "twice", None), (0, "twice", None), (None, "no id", "y")], "id long, text string, ids string")
    back = decode_pieces(encode_pieces(docs, path, keep=["id"]), path, keep=["id"])
    order = lambda rows: sorted(rows, key=str)
    assert order((r.id, r.text) for r in back.collect()) == order((r.id, (r.text or "").replace("▁", " ")) for r in docs.collect())
    assert encode_pieces(docs.limit(0), path, keep=["id"]).collect() == []
    none = spark.createDataFrame([(1, None)], "id long, ids binary")
    assert [tuple(r) for r in decode_pieces(none, path, keep=["id"]).collect()] == [(1, "")]
