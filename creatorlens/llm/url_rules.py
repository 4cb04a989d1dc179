"""Judge urls by host and path rules, as a range join along sorted keys.

A key is a host with its labels reversed, followed by a path, so that a rule
covers all keys that begin with its own: an interval of the sorted order. A
rule also fits subdomains, whose own labels come between its host and its path.
A url therefore has a key for each level of its host on which there are rules.
Rules and keys are sorted together. The intervals of rules nest, so the last
rule before a key and the rules around that one are the only ones that can
cover it.

Everything is done with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creatorlens.llm.frames import unused

GROUP_KEYS = 50_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to each row of `urls`.

    `rules` has columns `host`, `path` and `verdict`. A rule fits its host and
    all subdomains of it if the url's path starts with the rule's; of several,
    the longest (host and path together) wins, then the longer host. `rule` is
    the rule's host and path, NULL if none fits, when the verdict is `default`.
    NULL urls and urls without `://` have an empty host and path. Rules with a
    NULL host or path fit nothing; of repeated rules one counts, a blocking
    one first. Columns of `urls` with one of the four new names are replaced.

    Only the part of a path that rules can tell apart is compared, so urls
    shrink to few distinct keys before they are shuffled, and each key is
    judged once. Keys under one host level are dealt into groups of about
    50,000, each of which meets that level's rules: no level has to fit one
    task.
    """
    kept = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    cut = unused("compared_path", urls)
    rules = (
        rules.where("host is not null and path is not null").groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict")).withColumn("level", reversed_host(F.col("host")))
    )
    longest = rules.agg(F.coalesce(F.max(F.length("path")), F.lit(0)).alias("n")).first().n
    parts = urls.select(*kept, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    parts = parts.withColumn(cut, F.substring("path", 1, longest))

    # Around each rule lie those of its level whose path begins its own.
    lengths = F.explode(F.sequence(F.lit(0), F.length("path")))
    around = (
        rules.select("level", "path", lengths.alias("n")).withColumn("outer", F.expr("left(path, n)"))
        .join(rules.select("level", F.col("path").alias("outer"), "host", "verdict"), ["level", "outer"])
        .groupBy("level", "path").agg(F.sort_array(F.collect_list(F.struct(F.length("outer").alias("n"), "outer", "host", "verdict")), asc=False).alias("open"))
    )

    labels = F.size(F.split("host", r"\."))
    keys = (
        parts.select("host", cut).distinct()
        .withColumn("labels", F.explode(F.sequence(F.lit(1), labels)))
        .withColumn("level", reversed_host(F.expr("substring_index(host, '.', -labels)")))
    )
    groups = keys.join(rules.select("level").distinct(), "level").groupBy("level").agg(F.ceil(F.count("*") / GROUP_KEYS).cast("int").alias("groups"))
    dealt = keys.join(groups, "level").withColumn("group", F.pmod(F.xxhash64("host", cut), F.col("groups")).cast("int"))
    starts = around.join(groups, "level").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    line = dealt.select("level", "group", F.col(cut).alias("at"), F.lit(1).alias("kind"), "host", F.lit(None).cast(around.schema["open"].dataType).alias("open"))
    line = line.unionByName(starts.select("level", "group", F.col("path").alias("at"), F.lit(0).alias("kind"), F.lit(None).cast("string").alias("host"), "open"))
    along = Window.partitionBy("level", "group").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    covering = F.get(F.filter("stack", lambda rule: F.startswith(F.col("at"), rule["outer"])), F.lit(0))
    found = (
        line.withColumn("stack", F.last("open", ignorenulls=True).over(along)).where("kind = 1")
        .withColumn("best", covering).where("best is not null")
        .groupBy(F.col("host").alias("of_host"), F.col("at").alias("of_path"))
        .agg(F.max(F.struct((F.length("best.host") + F.col("best.n")).alias("length"), F.length("best.host").alias("host_length"), "best")).alias("top"))
        .select("of_host", "of_path", F.concat("top.best.host", "top.best.outer").alias("rule"), F.col("top.best.verdict").alias("verdict"))
    )
    return (
        parts.join(found, (parts.host == found.of_host) & (parts[cut] == found.of_path), "left")
        .select(*[parts[c] for c in kept], parts.host, parts.path, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
    )
