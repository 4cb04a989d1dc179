"""How the filters of a corpus interact: what each removes before, after and without the others.

`text_profile` reads every text once. A table of 256 entries takes each byte to
what it means: part of a word, capital, symbol, first byte of a character. The
words are put into a verified hash table, which tells how many are distinct.

`interactions` then needs no texts. What a filter removes depends only on which
filters ran before it, so documents are summed up by the set of filters that
they fail, and all orders of the filters are read from those sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, combinations, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creatorlens.llm.arrays import flat_bytes, pieces
from creatorlens.llm.frames import unused
from creatorlens.llm.span_table import SpanTable, spans

WHITE_SPACE = b" \t\n\v\f\r"
WORD, CAPITAL, SYMBOL, CHARACTER = 1, 2, 4, 8
COUNTS = ("n_words", "n_distinct", "n_capitals", "n_symbols", "n_characters")


def byte_actions(symbols: str) -> np.ndarray:
    """For each byte, what it adds to: a word, the capitals, the ASCII characters in `symbols`, the characters."""
    table = np.full(256, WORD | CHARACTER, np.uint8)
    table[128:192] = WORD  # further bytes of a character
    table[list(WHITE_SPACE)] = CHARACTER
    table[ord("A") : ord("Z") + 1] |= CAPITAL
    table[list(symbols.encode("ascii"))] |= SYMBOL
    return table


def profile(texts: pa.Array, actions: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of each text."""
    # A space after each text ends its last word, so that the pass needs to know nothing of where texts end.
    data, offsets = flat_bytes(pc.binary_join_element_wise(pc.fill_null(texts, ""), pa.scalar("", texts.type), pa.scalar(" ", texts.type)))
    seen = actions[data]
    edges = np.flatnonzero(np.diff(seen & WORD, prepend=np.uint8(0)))
    starts, ends = edges[::2], edges[1::2]
    first = np.searchsorted(starts, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    _, makers = SpanTable().insert(spans(data, starts, ends, owner))
    number = lambda flag: np.diff(np.searchsorted(np.flatnonzero(seen & flag), offsets))
    return dict(zip(COUNTS, (
        np.diff(first), np.bincount(owner[makers], minlength=len(texts)), number(CAPITAL), number(SYMBOL), number(CHARACTER) - 1,
    )))


def text_profile(docs: DataFrame, symbols: str, keep: Sequence[str], text_col: str = "text") -> DataFrame:
    """Per row of `docs`: the columns `keep`, and how many words, distinct words, capitals, symbols and characters its text has.

    Words are what stands between ASCII white space, with their letter case.
    Capitals are A to Z, characters are code points. NULL counts as empty. A
    kept column may not have the name of a count.
    """
    if clash := {c.lower() for c in keep} & set(COUNTS):
        raise ValueError(f"kept columns have the names of counts: {sorted(clash)}")
    actions, text = byte_actions(symbols), unused("text", docs.select(*keep))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            found = profile(batch.column(text), actions)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in keep], *[pa.array(found[c].astype(np.int64)) for c in COUNTS]], names=[*keep, *COUNTS]
            )

    rows = docs.select(*keep, F.col(text_col).alias(text))
    return rows.mapInArrow(scan, T.StructType([*rows.schema.fields[:-1], *[T.StructField(c, T.LongType()) for c in COUNTS]]))


def repeats_earlier(docs: DataFrame, id_col: str, digest_col: str, flag_col: str) -> DataFrame:
    """`docs` with a flag for rows whose digest another row with a smaller id has.

    Rows with a NULL id are neither repeats nor originals. The join's key holds
    the id, so a group of many equal texts is spread over all tasks.
    """
    number, of = unused("first_id", docs), unused("first_digest", docs)
    firsts = docs.where(F.col(id_col).isNotNull()).groupBy(F.col(digest_col).alias(of)).agg(F.min(id_col).alias(number))
    found = docs.join(firsts, (F.col(digest_col) == F.col(of)) & (F.col(id_col) == F.col(number)), "left")
    return found.withColumn(flag_col, F.col(id_col).isNotNull() & F.col(number).isNull()).drop(number, of)


def interactions(docs: DataFrame, fails: Mapping[str, Column], part: Column, watched: Mapping[str, Column]) -> DataFrame:
    """What each filter removes in every order of the filters.

    `fails` says for each filter, named by one letter, whether a row of `docs`
    fails it (NULL: it doesn't); 7 filters at most, since all orders are listed.
    `watched` names kinds of rows whose loss is counted.

    One row per value of `part`, order (`filter_order`, the letters from first
    to last) and `step` in it, with numbers of rows of that part: `kept` after
    the step, `removed` by it, `redundant` (it fails the filter, but an earlier
    one removed it), `unique_fails` (it fails this filter alone), one column per
    watched kind with those removed here, and `shapley` (`removed`, summed over
    all orders for the same filter). An empty table gives no rows.
    """
    names = list(fails)
    if not 1 <= len(names) <= 7 or any(len(n) != 1 for n in names):
        raise ValueError("between 1 and 7 filters with names of one letter are needed")
    bit = {name: 1 << i for i, name in enumerate(names)}
    failed = sum((F.when(c, bit[n]).otherwise(0) for n, c in fails.items()), F.lit(0))
    sums = ["n", *watched]
    by_set = docs.groupBy(part.alias("part"), failed.alias("failed")).agg(
        F.count("*").alias("n"), *[F.sum(F.when(c, 1).otherwise(0)).alias(w) for w, c in watched.items()]
    )
    spark = docs.sparkSession
    others = lambda n: chain.from_iterable(combinations([m for m in names if m != n], k) for k in range(len(names)))
    steps = [(sum(bit[m] for m in earlier), bit[n]) for n in names for earlier in others(n)]
    effects = [
        (failed, earlier, own, not failed & (earlier | own), bool(failed & own and not failed & earlier), bool(failed & own and failed & earlier), failed == own)
        for failed in range(1 << len(names)) for earlier, own in steps
    ]
    effects = spark.createDataFrame(effects, "failed int, earlier int, own int, keeps boolean, removes boolean, late boolean, alone boolean")
    counted = lambda flag, c="n": F.sum(F.when(F.col(flag), F.col(c)).otherwise(0))
    after = by_set.join(F.broadcast(effects), "failed").groupBy("part", "earlier", "own").agg(
        counted("keeps").alias("kept"), counted("removes").alias("removed"), counted("late").alias("redundant"),
        counted("alone").alias("unique_fails"), *[counted("removes", w).alias(w) for w in sums[1:]],
    )
    orders = [("".join(o), i + 1, sum(bit[m] for m in o[:i]), bit[o[i]]) for o in permutations(names) for i in range(len(o))]
    orders = spark.createDataFrame(orders, "filter_order string, step int, earlier int, own int")
    return after.join(F.broadcast(orders), ["earlier", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *watched,
        F.sum("removed").over(Window.partitionBy("part", "own")).alias("shapley"),
    )
