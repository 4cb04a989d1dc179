"""Encode whole texts with public tokenizers, each distinct word once.

No token of the supported tokenizers reaches from a visible character into the
white space after it. Texts can therefore be cut before white space and the
parts encoded on their own with the same result as the whole. Corpora repeat
their words, so this saves most of the work.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creatorlens.llm.arrays import flat_bytes
from creatorlens.llm.word_ids import WordIds, flat_ids

JOINED_WORDS = 2_000


class Encoder:
    """One tokenizer file. Subclasses say how to encode strings and where a text may be cut."""

    #: Bytes before which a text may be cut.
    spaces: np.ndarray
    #: Whether cutting is safe with this file; else whole texts are encoded.
    by_word: bool
    #: Bytes of text that each token id stands for.
    token_bytes: np.ndarray
    #: Bytes that the library puts before each text.
    lead = 0

    def __init__(self) -> None:
        self.table = WordIds()

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts, as the library gives them."""
        raise NotImplementedError

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts of texts one after the other, and where each part's begin (one more at the end)."""
        raise NotImplementedError

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """For each byte, whether a text may be cut before it: white space after a printable ASCII character or an accented Latin letter."""
        cut = np.zeros(len(data), bool)
        visible = (data > 32) & (data < 127)
        visible[1:] |= (data[1:] > 127) & (data[:-1] == 0xC3)
        cut[1:] = self.spaces[data[1:]] & visible[:-1]
        return cut

    def seams(self, data: np.ndarray) -> np.ndarray:
        """For each byte, whether every encoding of a longer text surely begins a token there."""
        return self.cuts(data) if self.by_word else np.zeros(len(data), bool)

    def encode_array(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's begin (one more at the end). NULL counts as empty."""
        data, offsets = flat_bytes(texts)
        cut = np.append(self.cuts(data), True) if self.by_word else np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        if len(bounds) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ids, begins = self.table.lookup(data, bounds, self.encode_parts)
        return ids, begins[np.searchsorted(bounds, offsets)]


class ByteLevelEncoder(Encoder):
    """A byte-level BPE file of the tokenizers library (.json)."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        spec = json.loads(self.tokenizer.to_str())
        before, added = spec["pre_tokenizer"] or {}, spec["added_tokens"]
        self.by_word = (
            before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"]
            and spec["normalizer"] is None and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in added)
        )
        self.spaces = np.isin(np.arange(256), [*range(9, 14), 32])
        special = {t["id"]: t["content"] for t in added}
        size = self.tokenizer.get_vocab_size()
        self.token_bytes = np.array([len(special[i].encode()) if i in special else len(self.tokenizer.id_to_token(i) or "") for i in range(size)])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Parts that begin with white space and end with a visible ASCII character are joined, encoded and divided by their bytes."""
        joined = np.array([p[:1] in " \n\t\r\v\f" and "!" <= p[-1:] <= "~" for p in parts], bool) & self.by_word
        alone, together = np.flatnonzero(~joined), np.flatnonzero(joined)
        groups = [together[i : i + JOINED_WORDS].tolist() for i in range(0, len(together), JOINED_WORDS)]
        ids, begins = flat_ids(self.encode([parts[i] for i in alone.tolist()]))
        ids2, _ = flat_ids(self.encode(["".join([parts[i] for i in g]) for g in groups]))
        sizes = np.array([len(parts[i].encode()) for i in together.tolist()], np.int64)
        counts = np.zeros(len(parts), np.int64)
        counts[alone] = np.diff(begins)
        ends2 = np.searchsorted(np.cumsum(self.token_bytes[ids2]), np.cumsum(sizes)) + 1 if len(together) else np.zeros(0, np.int64)
        counts[together] = np.diff(np.append(0, ends2))
        ends = np.cumsum(counts)
        sources = np.zeros(len(parts), np.int64)
        sources[alone], sources[together] = begins[:-1], np.append(0, ends2)[:-1] + len(ids)
        total = int(ends[-1]) if len(ends) else 0
        return np.concatenate((ids, ids2))[np.repeat(sources - ends + counts, counts) + np.arange(total)], np.append(0, ends)


class PieceEncoder(Encoder):
    """A sentencepiece BPE file (.model)."""

    lead = 1

    def __init__(self, path: str) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as model

        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        spec = model.ModelProto()
        spec.ParseFromString(self.processor.serialized_model_proto())
        rules, pieces = spec.normalizer_spec, [p.piece for p in spec.pieces]
        self.by_word = (
            spec.trainer_spec.model_type == 2 and rules.name == "identity" and rules.add_dummy_prefix
            and not rules.remove_extra_whitespaces and not any("▁" in p.lstrip("▁") for p in pieces)
        )
        self.spaces = np.arange(256) == 32
        self.blank = self.processor.piece_to_id("▁")
        self.pairs = np.zeros((256, 256), bool)
        for p in pieces:
            for a, b in zip(p, p[1:]):  # a space in a text and the sign for it are the same to the library
                for x in (a, " ") if a == "▁" else (a,):
                    for y in (b, " ") if b == "▁" else (b,):
                        self.pairs[x.encode()[-1], y.encode()[0]] = True
        self.token_bytes = np.array([1 if p.type == 6 else len(p.piece.replace("▁", " ").encode()) for p in spec.pieces])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The library puts a space before every text, which stands for the one that a part begins with."""
        found = self.encode([p[1:] if self.by_word and p[:1] == " " else p for p in parts])
        return flat_ids([ids if p != " " or not self.by_word else [self.blank] for ids, p in zip(found, parts)])

    def encode_array(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.by_word:  # put the library's space there, so that first words are like all others
            texts = pc.fill_null(texts, "")
            texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type)))
        return super().encode_array(texts)

    def seams(self, data: np.ndarray) -> np.ndarray:
        """Positions whose two neighbouring bytes stand next to each other in no piece: no merge can join them.

        None in a text with the library's own sign for a space, which is longer than a space.
        """
        out = np.zeros(len(data), bool)
        if not self.by_word or "▁".encode() in data.tobytes():
            return out
        out[1:] = ~self.pairs[data[:-1], data[1:]] & (data[1:] & 0xC0 != 0x80)
        return out


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, one for each Python process."""
    return PieceEncoder(path) if path.endswith(".model") else ByteLevelEncoder(path)
