"""Column helpers: rounding, money sums, ratios and seeded draws."""

from __future__ import annotations

from pyspark.sql import functions as F

from creatorlens.functions.columns import money_sum, ratio, round_half_away, seeded_unit


def test_round_half_away_rounds_exact_decimal_halves_up(spark):
    df = spark.createDataFrame([(1238.79, 40.0), (1.0, 8.0), (-1.0, 8.0), (2.0, 3.0)], "a double, b double")
    got = [r[0] for r in df.select(round_half_away(F.col("a") / F.col("b"), 4)).collect()]
    assert got == [30.9698, 0.125, -0.125, 0.6667]
    got2 = [r[0] for r in df.select(round_half_away(F.col("a") / F.col("b"), 2)).collect()]
    assert got2 == [30.97, 0.13, -0.13, 0.67]


def test_money_sum_is_exact_and_order_independent(spark):
    # Made-up cent amounts whose double sum drifts.
    amounts = [0.1] * 10 + [1303.19, -0.3, None]
    df = spark.createDataFrame([(a,) for a in amounts], "v double")
    (a,) = df.agg(money_sum("v")).first()
    (b,) = df.repartition(5).agg(money_sum("v")).first()
    assert a == b == 1303.89
    (c,) = spark.createDataFrame([(None,)], "v double").agg(money_sum("v")).first()
    assert c is None


def test_ratio_is_null_on_zero_divisor(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (3, 4)], "n long, d long")
    assert [r[0] for r in df.select(ratio("n", "d")).collect()] == [None, None, 0.75]


def test_seeded_unit_is_repeatable_and_in_range(spark):
    ids = spark.range(0, 5000)
    a = ids.select("id", seeded_unit(7, "id").alias("u"))
    b = ids.repartition(3).select("id", seeded_unit(7, "id").alias("u"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    stats = a.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0.0 <= stats[0] and stats[1] < 1.0 and abs(stats[2] - 0.5) < 0.02
    other = ids.select(seeded_unit(8, "id").alias("u")).agg(F.avg("u")).first()[0]
    assert other != stats[2]
