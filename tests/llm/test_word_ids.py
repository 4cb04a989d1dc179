"""The table of words that are encoded once."""

import numpy as np

from creatorlens.llm.word_ids import WordIds


def test_a_large_vocabulary_is_encoded_once():
    words = [f"{i:030d}" for i in range(650_000)]  # made-up words of thirty digits
    table, encoded = WordIds(), []

    def encode(new):
        encoded.extend(new)
        return np.array([int(w) for w in new], np.uint32), np.arange(len(new) + 1)

    for part in (words[:325_000], words[325_000:], words[:325_000]):
        data = np.frombuffer("".join(part).encode(), np.uint8)
        ids, begins = table.lookup(data, np.arange(len(part) + 1) * 30, encode)
        assert ids.tolist() == [int(w) for w in part] and begins.tolist() == list(range(len(part) + 1))
    assert len(encoded) == len(words)
