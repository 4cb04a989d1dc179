"""Cascading quarantine on a small platform with one fault per row, made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creatorlens.plans.cleaning import TableRules, clean_warehouse, judge, repeated
from creatorlens.plans.warehouse import build_warehouse, quality_report, staged
from creatorlens.sources.schemas import RAW_SCHEMAS
from tests.fixture_tables import T0

DAY = dt.date(2024, 1, 2)
ROWS = {
    "creators": [
        (1, T0, "Small", "US", "control", 1, 1, 0), (1, T0, "Small", "US", "control", 1, 1, 0), (2, T0, None, None, None, 0, 0, 0),
        (3, T0, "small", "US", "control", 1, 1, 0), (None, T0, "small", "US", "control", 1, 1, 0),
    ],
    "podcasts": [(10, 1, "News", T0), (11, 3, "News", T0), (12, 3, "Nws", T0), (13, None, None, T0)],
    "episodes": [(100, 10, 1, T0, 5), (100, 10, 1, T0, 6), (101, 11, 1, T0, 5), (None, 11, 3, T0, 5), (102, 13, None, T0, 5)],
    "creator_events": [(T0, 1, "signup"), (T0, 1, "signup"), (T0, None, "signup"), (T0, None, "signup"), (T0, 1, "Signup"), (T0, 3, "enroll"), (T0, 2, "signup")],
    "listening_events": [(DAY, 100, 10, 1, 5), (DAY, 101, 11, 1, 5), (DAY, None, 10, 2, 5), (DAY, 102, 13, 3, 5)],
    "revenue_events": [(DAY, 1, 10, 100, None), (DAY, 1, 10, 100, None), (DAY, 1, 10, 100, 0.5), (DAY, 9, 10, 100, 0.5)],
}


@pytest.fixture(scope="module")
def raw(spark):
    return {name: spark.createDataFrame(rows, RAW_SCHEMAS[name]) for name, rows in ROWS.items()}


def test_rows_go_where_their_first_fault_sends_them(spark, raw, scratch_dir):
    categories = spark.createDataFrame([("News",)], "category string")
    for _ in range(2):  # a second run replaces the first
        report = clean_warehouse(spark, raw, categories, scratch_dir)
        assert [tuple(r) for r in report.collect()] == [
            ("creators", 5, 2, 1, 1, 0, 1), ("podcasts", 4, 2, 0, 1, 1, 0), ("episodes", 5, 2, 1, 0, 1, 1),
            ("creator_events", 7, 3, 0, 1, 1, 2), ("listening_events", 4, 2, 0, 0, 2, 0), ("revenue_events", 4, 2, 0, 0, 1, 1),
        ]
    for name, df in raw.items():
        kept, out = spark.read.parquet(f"{scratch_dir}/{name}.parquet"), spark.read.parquet(f"{scratch_dir}/quarantine/{name}")
        assert kept.columns == df.columns
        assert kept.unionAll(out.drop("rule")).exceptAll(df).count() == 0 and kept.count() + out.count() == df.count()
    assert quality_report(staged(spark, scratch_dir)).where("not passed").collect() == []
    build_warehouse(spark, scratch_dir, f"{scratch_dir}/warehouse")
    assert spark.read.parquet(f"{scratch_dir}/warehouse/build_status").where("not published").collect() == []


def test_many_copies_take_one_stored_row(spark):
    rows = spark.range(25_000).select(F.lit(1).alias("n"), F.lit(None).cast("string").alias("note"))
    judged = judge(rows, TableRules(), {})
    assert sorted((r.rule or "", r["_copies"]) for r in judged.collect()) == [("", 1), ("repeated", 24_999)]
    assert repeated(judged).groupBy("n", "note", "rule").count().orderBy("count").collect() == [(1, None, None, 1), (1, None, "repeated", 24_999)]


def test_empty_tables(spark, raw, scratch_dir):
    report = clean_warehouse(spark, {n: df.limit(0) for n, df in raw.items()}, spark.createDataFrame([], "category string"), scratch_dir)
    assert [tuple(r)[1:] for r in report.collect()] == [(0,) * 6] * 6
