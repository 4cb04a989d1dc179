"""Loading raw tables and building the checked warehouse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creatorlens.plans import warehouse as W
from creatorlens.sources.tables import read_raw
from tests import fixture_tables


def test_ingest_refuses_missing_inputs_before_writing(spark, scratch_dir):
    src = fixture_tables.write(spark, f"{scratch_dir}/raw")
    counts = {r["table_name"]: r["n_rows"] for r in W.ingest_raw_tables(spark, src, f"{scratch_dir}/wh").collect()}
    assert counts == {"creators": 6, "podcasts": 3, "episodes": 3, "creator_events": 17,
                      "listening_events": 3, "revenue_events": 2}
    with pytest.raises(FileNotFoundError):
        W.ingest_raw_tables(spark, f"{scratch_dir}/nowhere", f"{scratch_dir}/wh2")


def test_header_only_csv_loads_empty_with_declared_schema(spark, scratch_dir):
    path = f"{scratch_dir}/revenue_events.csv"
    with open(path, "w") as fh:
        fh.write("event_date,creator_id,podcast_id,episode_id,revenue_usd\n")
    df = read_raw(spark, path, "revenue_events", "csv")
    assert df.count() == 0
    assert df.dtypes == [("event_date", "date"), ("creator_id", "bigint"), ("podcast_id", "bigint"),
                         ("episode_id", "bigint"), ("revenue_usd", "double")]


def test_csv_columns_are_matched_by_name(spark, scratch_dir):
    path = f"{scratch_dir}/listening_events.csv"
    with open(path, "w") as fh:
        fh.write("creator_id,listens,event_date,podcast_id,episode_id\n7,12,2024-01-02,3,9\n")
    (row,) = read_raw(spark, path, "listening_events", "csv").collect()
    assert (row["creator_id"], row["episode_id"], row["listens"]) == (7, 9, 12)


def test_build_publishes_only_models_whose_upstream_checks_pass(spark, scratch_dir):
    # Clean fixture except one podcast owned by an unknown creator.
    bad_podcasts = [*fixture_tables.PODCASTS, (40, 99, "News", fixture_tables.T0)]
    src = fixture_tables.write(spark, f"{scratch_dir}/raw", {"podcasts": bad_podcasts})
    wh = f"{scratch_dir}/wh"
    report = {(r["model"], r["column_name"], r["check_name"]): r for r in W.build_warehouse(spark, src, wh).collect()}
    assert len(report) == 25
    assert report[("stg_podcasts", "creator_id", "relationships")]["failures"] == 1
    assert report[("dim_podcast", "creator_id", "relationships")]["failures"] == 1
    status = {r["model"]: r["published"] for r in spark.read.parquet(f"{wh}/build_status").collect()}
    assert status == {"dim_creator": True, "dim_podcast": False, "fct_creator_daily": True,
                      "fct_creator_funnel": True, "metric_daily_kpis": True}
    assert spark.read.parquet(f"{wh}/metric_daily_kpis").count() == 5
    assert sum(1 for r in report.values() if not r["passed"]) == 2
    funnel = spark.read.parquet(f"{wh}/fct_creator_funnel")
    assert funnel.agg(F.sum("did_enroll")).collect()[0][0] == 4


def test_csv_report_keeps_order_and_spaces(spark, scratch_dir):
    from creatorlens.sources.sinks import export_csv
    # Made-up segment rows with padded and NULL values.
    df = spark.createDataFrame([("Small", 2.0), (" Mid", 1.5), (None, 3.0), ("Large", 12345678.25)],
                               "tier string, rate double").repartition(3)
    export_csv(df, f"{scratch_dir}/r.csv", order_by=("tier",))
    import glob
    (part,) = glob.glob(f"{scratch_dir}/r.csv/part-*.csv")
    lines = open(part).read().splitlines()
    assert lines == ["tier,rate", " Mid,1.5", "Large,12345678.25", "Small,2", ",3"]


def test_ingest_from_csv_files_with_headers(spark, scratch_dir):
    src = f"{scratch_dir}/csv"
    for name, df in fixture_tables.tables(spark).items():
        # Revenue columns are written in another order; loading matches them by name.
        if name == "revenue_events":
            df = df.select("revenue_usd", "episode_id", "event_date", "podcast_id", "creator_id")
        df.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{src}/{name}.csv")
    counts = {r["table_name"]: r["n_rows"] for r in W.ingest_raw_tables(spark, src, f"{scratch_dir}/wh", "csv").collect()}
    assert counts["creator_events"] == 17 and counts["revenue_events"] == 2
    revenue = spark.read.parquet(f"{scratch_dir}/wh/raw_revenue_events")
    assert revenue.columns == ["event_date", "creator_id", "podcast_id", "episode_id", "revenue_usd"]
    assert sorted((r["creator_id"], r["episode_id"], r["revenue_usd"]) for r in revenue.collect()) == [(1, 100, 9.0), (1, 100, 18.0)]
    creators = spark.table("v_raw_creators")
    assert dict(creators.dtypes)["created_at"] == "timestamp_ntz" and creators.count() == 6


def test_materialize_publishes_views_and_tables(spark, scratch_dir):
    from creatorlens.sources.sinks import materialize
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    materialize(df, "mat_view_check", kind="view")
    assert spark.table("mat_view_check").count() == 1
    stored = materialize(df, "mat_table_check", kind="table", warehouse_dir=scratch_dir)
    assert stored.collect()[0]["v"] == "a"
    assert spark.read.parquet(f"{scratch_dir}/mat_table_check").count() == 1
    with pytest.raises(ValueError):
        materialize(df, "x", kind="table")


def test_read_csv_infers_types_without_a_table_name(spark, scratch_dir):
    from creatorlens.sources.tables import read_csv
    path = f"{scratch_dir}/anything.csv"
    with open(path, "w") as fh:
        fh.write("id,amount,label\n1,2.5,x\n2,3.0,y\n")
    assert read_csv(spark, path).dtypes == [("id", "int"), ("amount", "double"), ("label", "string")]
