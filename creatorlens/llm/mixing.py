"""Mix document sources to target weights along a time-varying curriculum.

Every source has a target number of words and a schedule that says how its
demand changes while training runs from 0 to 1. The schedule's integral is the
source's cumulative demand. Each source's documents form one stream in a fixed
random order, read again from the start when it ends; inverting the cumulative
demand at a document's place in the stream gives its training position. The
mix is the documents of all sources sorted by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creatorlens.llm.frames import unused
from creatorlens.plans.lineage import reusable

GROUP_ROWS = 5_000


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, key: list[str], total_share: float, most: float) -> DataFrame:
    """Add `target`, the words to take from each source.

    `sources` has one row per source: the columns of `key`, `source_size` and a
    `weight` above 0. The sources share `total_share` times all words by weight.
    None gets more than `most` times its size; what is over is shared by weight
    among the others, until no source is above. Sources reach their limits in
    the order of limit per weight. In that order, what a unit of weight gets if
    all earlier sources are at their limits rises up to the first source that
    stays below its own and falls after it, so its maximum is the last round's.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_order = Window.orderBy(F.col("limit") / F.col("weight"), *key)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sources.withColumn("limit", most * F.col("source_size"))
        .withColumn("to_share", total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(in_order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("per_weight", F.max(F.col("to_share") / F.col("open")).over(everything))
        .withColumn("target", F.least("limit", F.col("per_weight") * F.col("weight")))
        .drop("limit", "to_share", "open", "per_weight")
    )


def position(share: Column, slope: Column) -> Column:
    """When a source has met `share` of its demand, if its rate changes linearly from 1 - slope to 1 + slope.

    The cumulative demand is (1 - slope) t + slope t^2; this is its inverse.
    """
    level = 1 - slope
    root = F.sqrt(F.greatest(F.lit(0.0), level * level + 4 * slope * share))
    return F.when(share <= 0, 0.0).otherwise(F.least(F.lit(1.0), 2 * share / (level + root)))


def merged(taken: DataFrame) -> DataFrame:
    """Merge the sources' streams by position: for each `row` that is read, `places`, its places in the order of training.

    Positions fill the span from 0 to 1 with at most twice the mean density, so
    equal slices of it are ranked one by one, each after all earlier ones.
    """
    slices = max(1, taken.count() // GROUP_ROWS)
    reads = taken.select("row", "begins", "doc_id", "source", F.posexplode("positions").alias("pass", "position"))
    reads = reads.withColumn("slice", F.least(F.floor(F.col("position") * slices), F.lit(slices - 1)))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = reads.groupBy("slice").agg(F.count("*").alias("n")).select("slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("slice").orderBy("position", "doc_id", "source", "begins", "pass"))
    return (
        reads.withColumn("rank", rank).join(before, "slice")
        .groupBy("row").agg(F.sort_array(F.collect_list(F.col("before") + F.col("rank") - 1)).alias("places"))
    )


def mix(
    docs: DataFrame, weights: DataFrame, total_share: float = 1.5, most: float = 2.0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", keep: tuple[str, ...] = (),
) -> DataFrame:
    """What the mix takes from each document, and when and in which place.

    `weights` has one row per source: `source` (NULL for documents without
    one), `weight` above 0, and `slope` from -1 to 1: the source's rate starts at
    1 - slope times its mean and ends at 1 + slope times it.

    Returns one row per row of `docs`: `id_col` as `doc_id`, `source`, `size`,
    `source_size`, `target`, `taken`, `positions` and `places`. `taken` is the number of
    words the mix takes, repeats counted: each source's stream stops at the word
    at which its target is met, so its taken words add up to the target, rounded.
    `positions` has one training position for each pass in which the document
    is read, and `places` its place at each of them among all documents read,
    counted from 0: the streams of all sources merged by position. NULL and empty texts have size 0 and are never taken, as are
    documents of a source without a weight, whose target is NULL. Repeated
    rows count as documents of their own. Other columns are left out, but for
    those in `keep`.

    A source's order comes from a hash of id and text, so reruns agree. Running
    sums are taken within groups of about 5,000 documents and then over the
    groups' totals: no source has to fit one task.
    """
    sized = reusable(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size"),
        F.xxhash64(F.col(id_col).cast("string"), F.col(text_col)).alias("order"), F.monotonically_increasing_id().alias("row"), *keep,
    ))
    key = [F.col("source").isNull().alias("unnamed"), F.coalesce(F.col("source"), F.lit("")).alias("name")]
    by_source = ["unnamed", "name"]
    sources = sized.groupBy(*key).agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    wanted = weights.select(*key, F.col("weight").cast("double").alias("weight"), F.col("slope").cast("double").alias("slope"))
    plan = targets(sources.drop("n_docs").join(wanted, by_source), by_source, total_share, most)
    sources = sources.join(plan.drop("source_size", "weight"), by_source, "left")
    groups = F.ceil(F.col("n_docs") / GROUP_ROWS)
    placed = (
        sized.select("*", *key).join(sources, by_source)
        .withColumn("group", F.struct(*by_source, F.pmod(F.col("order"), groups).alias("number")))
    )
    earlier = Window.partitionBy("group.unnamed", "group.name").orderBy("group.number").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        placed.groupBy("group").agg(F.sum("size").alias("words"))
        .select("group", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words_before"))
    )
    within = Window.partitionBy("group").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    begins = F.col("words_before") + F.sum("size").over(within) - F.col("size")
    goal = F.round("target").cast("long")
    read = lambda n: F.greatest(F.lit(0), F.least(F.col("size"), goal - n * F.col("source_size") - F.col("begins")))
    passes = F.expr(f"sequence(0, {max(1, int(-(-most // 1))) - 1})")
    taken = reusable(
        placed.join(totals, "group").withColumn("begins", begins)
        .withColumn("passes", F.filter(passes, lambda n: read(n) > 0))
        .select(
            "row", "begins", "doc_id", "source", "size", "source_size", "target",
            F.coalesce(F.aggregate("passes", F.lit(0).cast("long"), lambda total, n: total + read(n)), F.lit(0)).alias("taken"),
            F.transform("passes", lambda n: position((n * F.col("source_size") + F.col("begins")) / F.col("target"), F.col("slope"))).alias("positions"), *keep,
        )
    )
    return (
        taken.join(merged(taken), "row", "left").withColumn("places", F.coalesce("places", F.array().cast("array<long>")))
        .select("doc_id", "source", "size", "source_size", "target", "taken", "positions", "places", *keep)
    )


def mixed_documents(docs: DataFrame, weights: DataFrame, total_share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed corpus: whole documents in training order, with the columns of `docs`.

    A document stands once for each pass that takes it; the last document of a
    source's stream counts if at least half of it is taken. Rows equal in
    `doc_id`, `source` and text are taken alike.
    """
    text_hash, places = unused("text_hash", docs), unused("places", docs)
    place = unused("place", docs)
    taken = mix(docs.withColumn(text_hash, F.xxhash64("text")), weights, total_share, most, keep=(text_hash,))
    taken = (
        taken.where("taken > 0").groupBy(F.col("doc_id").alias("id"), F.col("source").alias("of"), F.col(text_hash).alias("hash"))
        .agg(F.max("places").alias("all"), F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies"))
        .select("id", "of", "hash", F.slice("all", 1, F.least("copies", F.size("all"))).alias(places))
    )
    same = F.col("doc_id").eqNullSafe(taken.id) & F.col("source").eqNullSafe(taken.of) & (F.xxhash64("text") == taken.hash)
    return (
        docs.join(taken, same).select(*[docs[c] for c in docs.columns], F.explode(places).alias(place))
        .orderBy(place, "doc_id").drop(place)
    )


def cycled_weights(docs: DataFrame, cycle: list[tuple[float, float]]) -> DataFrame:
    """Weights for `mix`: the sources of `docs` by code point, NULL last, get the (weight, slope) pairs of `cycle` in turn."""
    pairs = F.array(*[F.struct(F.lit(float(w)).alias("weight"), F.lit(float(s)).alias("slope")) for w, s in cycle])
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select("source", F.get(pairs, turn % len(cycle)).alias("pair")).select("source", "pair.*")
