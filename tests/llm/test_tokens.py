"""Encoding in parts against the libraries on whole texts, and round trips of token files."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from creatorlens.llm.queries import tokenizer_file
from creatorlens.llm.token_counts import encode_long, token_counts
from creatorlens.llm.token_files import pack, read_token_files, unpack, write_token_files
from creatorlens.llm.tokenizing import encoder

FILES = ["byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"]
ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b\n", "é è  x", "  x", "x▁ y", "▁▁", "<|endoftext|> a <|endoftext|>", "<s> a </s>",
    "日本 語", "a\tb\t \tc", "don't 's", "\x1c x", "a\x85 b", "🎉 🎉", "x" * 300 + " " * 50 + "y", "ö ß", "　 x", "a  b",
]


def random_text(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(["the ", "tion", " ", "\n", "é", "日", "🎉", "x", "123", "▁", "  ", "ing, "]) for _ in range(n))


@pytest.mark.parametrize("name", FILES)
def test_parts_equal_whole_texts(name):
    rng = random.Random(3)
    tokens = encoder(tokenizer_file(name))
    texts = ODD + [random_text(rng, n) for n in (3, 30, 300) for _ in range(30)]
    expected = tokens.encode([t or "" for t in texts])
    for part in (texts, texts[:5], texts[::-1]):
        ids, begins = tokens.encode_array(pa.array(part, pa.string()))
        found = [ids[a:b].tolist() for a, b in zip(begins, begins[1:])]
        assert found == (expected[::-1] if part == texts[::-1] else expected[: len(part)])


@pytest.mark.parametrize("name", FILES[:2])
def test_spliced_chunks_equal_whole_texts(name):
    rng = random.Random(4)
    tokens = encoder(tokenizer_file(name))
    for text in [random_text(rng, 2000), "ab" * 3000, "a b " * 900, "x" * 5000, random_text(rng, 400) + "q" * 3000 + " end", "日本語" * 500]:
        for chunk, overlap in ((64, 4), (500, 20), (10_000, 256)):
            assert encode_long(tokens, text, chunk, overlap).tolist() == tokens.encode([text])[0]


def test_counts(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    texts = [*ODD, "long text " * 9000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    rows = {r.doc_id: r for r in token_counts(docs, path).collect()}
    for i, ids in enumerate(encoder(path).encode([t or "" for t in texts])):
        assert (rows[i].n_bytes, rows[i].n_tokens) == (len((texts[i] or "").encode()), len(ids))
    assert token_counts(docs.limit(0), path).collect() == []


def test_packed_values_return():
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1] * 3, np.uint32)
    for n in range(len(values)):
        assert (unpack(*pack(values[:n]), n) == values[:n]).all()


def test_files_hold_every_id_in_order(spark, scratch_dir):
    path, rng = tokenizer_file("byte_bpe_50k.json"), random.Random(6)
    rows = [(i * 7 % 101, t) for i, t in enumerate(ODD + [random_text(rng, 200) for _ in range(60)])] + [(None, "no id"), (500, "twice"), (500, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    write_token_files(docs, os.path.join(scratch_dir, "ids"), path, block_ids=500)
    found = sorted(read_token_files(spark, os.path.join(scratch_dir, "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    texts, start = dict(rows), 0
    for r in found:
        ids = np.array([*encoder(path).encode([texts[r.doc_id] or ""])[0], 0], "<u4")
        assert r.start == start and zlib.crc32(r.ids) == zlib.crc32(ids.tobytes())
        start += len(ids)
    write_token_files(docs.limit(0), os.path.join(scratch_dir, "none"), path)
    assert read_token_files(spark, os.path.join(scratch_dir, "none")).collect() == []
