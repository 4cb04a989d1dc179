"""Score texts for toxicity with a small recurrent network.

A word enters the network as evidence from two tables: how much oftener the
word stands in toxic than in other documents, and the same for its character
4-grams, which also covers spellings never seen. A bidirectional gated
recurrent network reads overlapping windows of words; attention pools its
states into one score per window. A document's score comes from its highest
window, so a short insult counts in a text of any length.

Everything is trained with NumPy on a bounded sample of labelled documents:
the tables on one half, the network and the final scale on the other, so that
the network does not trust what the tables know by heart.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creatorlens.llm.arrays import hash_words, pieces, split_words

WINDOW, STEP = 32, 24
STATES = 8
TABLE_BITS = 17
SAMPLE_PER_LABEL = 2_000
SAMPLE_CHARS = 20_000
CHUNK_TEXTS = 200
ROUNDS, STEPS, BATCH = 2, 250, 256
INPUTS = 5


class Model(NamedTuple):
    words: np.ndarray
    grams: np.ndarray
    weights: dict[str, np.ndarray]
    scale: np.ndarray


class Distinct(NamedTuple):
    """The distinct words of some texts: word slots, 4-gram slots and where each word's begin; the number of each word of the texts; first words."""

    slots: np.ndarray
    grams: np.ndarray
    begins: np.ndarray
    which: np.ndarray
    first: np.ndarray


def distinct_words(texts: pa.Array) -> Distinct:
    words = split_words(pc.utf8_lower(texts))
    hashes, where, which = np.unique(hash_words(words), return_index=True, return_inverse=True)
    starts, sizes = words.starts[where], words.ends[where] - words.starts[where]
    ends = np.cumsum(sizes + 3)
    total = int(ends[-1]) if len(ends) else 0
    place = np.arange(total) - np.repeat(ends - sizes - 3, sizes + 3)  # two marks before each word, one after
    inside = (place >= 2) & (place < np.repeat(sizes + 2, sizes + 3))
    letters = np.where(inside, words.data[np.minimum(np.repeat(starts - 2, sizes + 3) + place, len(words.data) - 1)] if total else 0, 1).astype(np.uint64)
    mixed = letters.copy()
    for j in range(1, 4):
        mixed[: total - j] = mixed[: total - j] * np.uint64(0x9E3779B97F4A7C15) + letters[j:] if total else mixed
    grams = (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)[place < np.repeat(sizes, sizes + 3)]
    return Distinct((hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64), grams, np.append(0, np.cumsum(sizes)), which, words.first)


def evidence(d: Distinct, words: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The network's inputs for each distinct word; the last row stands for the end of a text."""
    out = np.zeros((len(d.slots) + 1, INPUTS), np.float32)
    out[-1, 4] = 1
    if len(d.slots):
        each = grams[d.grams]
        out[:-1, 0] = words[d.slots]
        out[:-1, 1] = np.maximum.reduceat(each, d.begins[:-1])
        out[:-1, 2] = np.add.reduceat(each, d.begins[:-1]) / np.diff(d.begins)
        out[:-1, 3] = np.minimum.reduceat(each, d.begins[:-1])
    return out


def windows(d: Distinct) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all overlapping windows of each text, and where each text's windows begin. An empty text has one empty window."""
    sizes = np.diff(d.first)
    counts = 1 + np.maximum(0, -(-(sizes - WINDOW) // STEP))
    ends = np.cumsum(counts)
    start = STEP * (np.arange(ends[-1]) - np.repeat(ends - counts, counts))
    place = start[:, None] + np.arange(WINDOW)
    known = np.append(d.which, len(d.slots))
    at = np.minimum(place + np.repeat(d.first[:-1], counts)[:, None], len(d.which))
    return np.where(place < np.repeat(sizes, counts)[:, None], known[at], len(d.slots)), np.append(0, ends)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def recur(x: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States of a gated recurrent layer for inputs (time, window, gates), and what its gradient needs."""
    state, states, steps = np.zeros((x.shape[1], STATES), np.float32), [], []
    for now in x:
        past = state @ u
        gates = sigmoid(now[:, : 2 * STATES] + past[:, : 2 * STATES])
        reset, keep = gates[:, :STATES], gates[:, STATES:]
        new = np.tanh(now[:, 2 * STATES :] + reset * past[:, 2 * STATES :])
        steps.append((state, past[:, 2 * STATES :], reset, keep, new))
        state = new + keep * (state - new)
        states.append(state)
    return np.stack(states), steps


def recur_back(d_states: np.ndarray, steps: list[tuple], u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of `u`."""
    d_x, d_u, carried = [], np.zeros_like(u), 0
    for d_state, (before, past, reset, keep, new) in zip(d_states[::-1], steps[::-1]):
        d_state = d_state + carried
        d_new = d_state * (1 - keep) * (1 - new * new)
        d_keep = d_state * (before - new) * keep * (1 - keep)
        d_reset = d_new * past * reset * (1 - reset)
        d_past = np.concatenate((d_reset, d_keep, d_new * reset), axis=1)
        d_u += before.T @ d_past
        carried = d_state * keep + d_past @ u.T
        d_x.append(np.concatenate((d_reset, d_keep, d_new), axis=1))
    return np.stack(d_x[::-1]), d_u


def forward(inputs: np.ndarray, at: np.ndarray, w: dict[str, np.ndarray]) -> tuple[np.ndarray, tuple]:
    """A score for each window, and what the gradient needs."""
    gates = (inputs @ w["in"] + w["bias"])[at.T]
    ahead, steps = recur(gates[:, :, : 3 * STATES], w["ahead"])
    back, back_steps = recur(gates[::-1, :, 3 * STATES :], w["back"])
    states = np.concatenate((ahead, back[::-1]), axis=2)
    attention = np.exp(np.clip(states @ w["attend"], -30, 30))
    attention /= attention.sum(axis=0)
    pooled = (attention[:, :, None] * states).sum(axis=0)
    return pooled @ w["out"] + w["base"], (states, attention, pooled, steps, back_steps)


def gradients(inputs: np.ndarray, at: np.ndarray, target: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy."""
    score, (states, attention, pooled, steps, back_steps) = forward(inputs, at, w)
    d_score = (sigmoid(score) - target) / len(target)
    d_pooled = d_score[:, None] * w["out"]
    d_attention = (states * d_pooled).sum(axis=2)
    d_logit = attention * (d_attention - (attention * d_attention).sum(axis=0))
    d_states = attention[:, :, None] * d_pooled + d_logit[:, :, None] * w["attend"]
    d_ahead, d_u = recur_back(d_states[:, :, :STATES], steps, w["ahead"])
    d_back, d_v = recur_back(d_states[::-1, :, STATES:], back_steps, w["back"])
    d_gates = np.concatenate((d_ahead, d_back[::-1]), axis=2)
    return {
        "in": np.tensordot(inputs[at.T], d_gates, axes=((0, 1), (0, 1))), "bias": d_gates.sum(axis=(0, 1)), "ahead": d_u, "back": d_v,
        "attend": np.tensordot(d_logit, states, axes=((0, 1), (0, 1))), "out": pooled.T @ d_score, "base": d_score.sum(keepdims=True),
    }


def _log_odds(texts: Sequence[str], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each slot of the word and 4-gram tables: log odds of standing in a toxic document, drawn towards 0 where documents are few."""
    counts = np.zeros((2, 2, 1 << TABLE_BITS))
    for i in range(0, len(texts), CHUNK_TEXTS):
        d, label = distinct_words(pa.array(texts[i : i + CHUNK_TEXTS], pa.string())), toxic[i : i + CHUNK_TEXTS]
        text = np.repeat(np.arange(len(label)), np.diff(d.first))
        pairs = np.unique(text * len(d.slots) + d.which)  # each word once in a text
        text, word = pairs // max(1, len(d.slots)), pairs % max(1, len(d.slots))
        sizes = np.diff(d.begins)[word]
        ends = np.cumsum(sizes)
        grams = d.grams[np.repeat(d.begins[word] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        for table, slot, of in ((0, d.slots[word], text), (1, grams, np.repeat(text, sizes))):
            seen = np.unique(of << TABLE_BITS | slot)
            for y in (0, 1):
                counts[table, y] += np.bincount(seen[label[seen >> TABLE_BITS] == y] & ((1 << TABLE_BITS) - 1), minlength=1 << TABLE_BITS)
    n = [np.sum(toxic == y) + 1 for y in (0, 1)]
    zero, one = counts[:, 0], counts[:, 1]
    odds = np.log((one + 0.5) / n[1]) - np.log((zero + 0.5) / n[0])
    words, grams = (odds * (one + zero) / (one + zero + 3) / 2).astype(np.float32)
    return words, grams


def _examples(texts: Sequence[str], tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs for the words of all texts, the windows that refer to them, and the number of windows of each text."""
    inputs, at, counts, n = [], [], [], 0
    for i in range(0, len(texts), CHUNK_TEXTS):
        d = distinct_words(pa.array(texts[i : i + CHUNK_TEXTS], pa.string()))
        places, begins = windows(d)
        inputs.append(evidence(d, *tables))
        at.append((places + n).astype(np.int32))
        counts.append(np.diff(begins))
        n += len(inputs[-1])
    return np.concatenate(inputs), np.concatenate(at), np.concatenate(counts)


def _window_scores(inputs: np.ndarray, at: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([forward(inputs, at[i : i + 512], w)[0] for i in range(0, len(at), 512)])


def train(texts: Sequence[str], toxic: Sequence[int], toxic_share: float, seed: int = 1) -> Model:
    """Fit a model to labelled texts. `toxic_share` is the share of toxic documents where it will be used."""
    rng, label = np.random.default_rng(seed), np.asarray(toxic)
    half = np.zeros(len(label), bool)
    for y in (0, 1):
        half[np.flatnonzero(label == y)[::2]] = True
    tables = _log_odds([t for t, h in zip(texts, half) if h], label[half])
    label = label[~half]
    shape = {"in": (INPUTS, 6 * STATES), "ahead": (STATES, 3 * STATES), "back": (STATES, 3 * STATES), "attend": (2 * STATES,), "out": (2 * STATES,)}
    w = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shape.items()} | {"bias": np.zeros(6 * STATES, np.float32), "base": np.zeros(1, np.float32)}
    if not len(label) or label.min() == label.max():
        return Model(*tables, w, np.array([0.0, 0.0, np.log((toxic_share + 1e-3) / (1 - toxic_share + 1e-3))]))
    inputs, at, counts = _examples([t for t, h in zip(texts, half) if not h], tables)
    begins = np.append(0, np.cumsum(counts))
    text = np.repeat(np.arange(len(label)), counts)
    score = (inputs[:, 0] + inputs[:, 1])[at].max(axis=1)
    mean, square, step = {k: 0 * v for k, v in w.items()}, {k: 0 * v for k, v in w.items()}, 0
    for _ in range(ROUNDS):  # in each text, the window that looks most toxic so far stands for its label
        order = np.lexsort((-score, text))
        top = order[begins[:-1]]
        ones, zeros = top[label == 1], np.concatenate((top[label == 0], rng.permutation(np.flatnonzero(label[text] == 0))[: len(top)]))
        for _ in range(STEPS):
            step += 1
            chosen = np.concatenate((rng.choice(ones, BATCH // 2), rng.choice(zeros, BATCH // 2)))
            for k, g in gradients(inputs, at[chosen], label[text[chosen]], w).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                w[k] = (w[k] - 0.01 * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        score = _window_scores(inputs, at, w)
    known = _features(np.maximum.reduceat(score, begins[:-1]), counts)
    weight = np.where(label == 1, toxic_share / label.mean(), (1 - toxic_share) / (1 - label.mean()))
    scale = np.array([1.0, 0.0, 0.0])
    for _ in range(50):  # Newton steps of a logistic regression that keeps weights small
        p = sigmoid(known @ scale)
        slope = known.T @ (weight * (p - label)) + 0.1 * (scale - [1, 0, 0])
        curve = (known * (weight * p * (1 - p))[:, None]).T @ known + 0.1 * np.eye(3)
        scale = scale - np.clip(np.linalg.solve(curve, slope), -0.5, 0.5)
    return Model(*tables, w, scale)


def _features(highest: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    return np.stack((highest, np.log(n_windows), np.ones(len(highest))), axis=1).astype(np.float64)


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """A score from 0 to 1 for each text; NULL counts as empty."""
    d = distinct_words(texts)
    at, begins = windows(d)
    highest = np.maximum.reduceat(_window_scores(evidence(d, model.words, model.grams), at, model.weights), begins[:-1])
    return sigmoid(np.clip(_features(highest, np.diff(begins)) @ model.scale, -60, 60))


def train_on(labelled: DataFrame, id_col: str, text_col: str, label_col: str, per_label: int = SAMPLE_PER_LABEL, max_chars: int = SAMPLE_CHARS) -> Model:
    """Fit a model to at most `per_label` documents of each label (0 and 1), none longer than `max_chars`.

    The sample is chosen by a hash of the id. Rows with a NULL id, text or label
    are left out. Only the sample, at most 2 x `per_label` x `max_chars`
    characters, comes to the driver.
    """
    usable = labelled.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1) & (F.length(text_col) <= max_chars))
    counts = {r.y: r.n for r in usable.groupBy(F.col(label_col).alias("y")).agg(F.count("*").alias("n")).collect()}
    order = F.xxhash64(F.col(id_col).cast("string"))
    limits = [usable.where(F.col(label_col) == y).select(order.alias("h")).orderBy("h").limit(per_label).agg(F.max("h")).first()[0] for y in (0, 1)]
    rows = [
        r for y, most in enumerate(limits) if most is not None
        for r in usable.where((F.col(label_col) == y) & (order <= most)).select(order.alias("h"), F.col(text_col).alias("text"), F.lit(y).alias("y")).collect()
    ]
    rows.sort(key=lambda r: (r.h, r.text))
    return train([r.text for r in rows], [r.y for r in rows], counts.get(1, 0) / max(1, sum(counts.values())))


def with_toxicity(docs: DataFrame, model: Model, keep: Sequence[str], text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """The columns `keep` of each row of `docs` and the score of its whole text, from 0 to 1.

    NULL and empty texts get the score of a text without words. Equal texts
    have equal scores, wherever they stand. `score_col` replaces a kept column
    of that name.
    """
    keep = [c for c in keep if c.lower() != score_col.lower()]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "c0", 1 << 20):
            scores = pa.array(score_texts(batch.column("c0"), shared.value))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], scores], names=[str(i) for i in range(len(keep) + 1)])

    schema = T.StructType([T.StructField(f"c{i + 1}", docs.schema[c].dataType) for i, c in enumerate(keep)] + [T.StructField("score", T.DoubleType())])
    columns = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate([text_col, *keep])]
    return docs.select(*columns).mapInArrow(scan, schema).toDF(*keep, score_col)
