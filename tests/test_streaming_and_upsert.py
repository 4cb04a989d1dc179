"""Merge-on-arrival jobs: batches in file order, late rows, replays and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from creatorlens import jobs
from creatorlens.operators import daily as K
from creatorlens.operators import funnel as FN
from creatorlens.plans.warehouse import STAGING
from creatorlens.sources.keyed_table import merge_batch, merged_batches, read_current
from creatorlens.sources.schemas import RAW_SCHEMAS
from creatorlens.streaming import maintained as ST

D = dt.date
# Made-up listening, revenue and episode batches; batch 2 carries late rows for 2024-01-01.
LISTEN = [
    [(D(2024, 1, 1), 1, 10, 1, 100), (D(2024, 1, 2), 2, 20, 2, 50), (D(2024, 1, 2), None, 20, 2, 5)],
    [(D(2024, 3, 1), 1, 10, 1, 10), (D(2024, 1, 1), 1, 10, 1, 7), (D(2024, 1, 1), 1, 10, 1, 7)],
]
REVENUE = [
    [(D(2024, 1, 1), 1, 10, 1, 1.10), (D(2024, 1, 2), 2, 20, 2, None)],
    [(D(2024, 1, 1), 1, 10, 1, 2.20), (D(2024, 1, 5), 3, 30, 3, -0.30)],
]
EPISODES = [
    [(1, 10, 1, dt.datetime(2024, 1, 1, 9), 30), (None, 20, 2, dt.datetime(2024, 1, 2, 9), 30)],
    [(3, 30, 3, dt.datetime(2024, 1, 5, 9), 30)],
]
EVENTS = [
    [(dt.datetime(2024, 1, 1), 1, "signup"), (dt.datetime(2024, 1, 2), None, "enroll")],
    [(dt.datetime(2024, 1, 3), 1, "eligible"), (dt.datetime(2024, 1, 3), 2, "Enroll "), (dt.datetime(2024, 1, 1), 1, "signup")],
]


def _land(spark, folder, name, batches):
    """Append each batch as new files in one landing folder, in order."""
    for rows in batches:
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
    return f"{folder}/{name}"


def _flatten(spark, folder, name):
    return STAGING[name](spark.read.parquet(f"{folder}/{name}"))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _landing(spark, folder, batches, count):
    """Land the first `count` batches of each source as files under `folder`, one folder per file."""
    for name, data in batches.items():
        for i, rows in enumerate(data[:count]):
            spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
                f"{folder}/landing-{name}-{i}")
            spark.read.parquet(f"{folder}/landing-{name}-{i}").coalesce(1).write.mode("append").parquet(
                f"{folder}/{name}")


def test_upsert_equals_full_rebuild_and_survives_restart(spark, scratch_dir):
    batches = {"listening_events": LISTEN, "revenue_events": REVENUE, "episodes": EPISODES}
    sources = {n: f"{scratch_dir}/{n}" for n in batches}
    table, ckpt = f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    _landing(spark, scratch_dir, batches, 1)
    first = jobs.upsert_creator_daily(spark, sources, table, ckpt)
    assert first.count() == 2
    _landing(spark, scratch_dir, {n: [b[1]] for n, b in batches.items()}, 1)
    merged = jobs.upsert_creator_daily(spark, sources, table, ckpt)
    # A rerun with nothing new changes nothing.
    again = jobs.upsert_creator_daily(spark, sources, table, ckpt)
    full = K.fct_creator_daily(
        *[STAGING[n](spark.createDataFrame([r for b in batches[n] for r in b], RAW_SCHEMAS[n]))
          for n in ("listening_events", "revenue_events", "episodes")]
    )
    assert _sorted(merged) == _sorted(full) == _sorted(again)
    row = {(r["ds"], r["creator_id"]): r for r in merged.collect()}[(D(2024, 1, 1), 1)]
    assert row["listens"] == 114 and abs(row["revenue_usd"] - 3.30) < 1e-12 and row["episodes_published"] == 1


def test_replaying_a_merged_batch_is_harmless(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    keys, measures = ("k",), {"v": "sum"}
    b0 = spark.createDataFrame([(1, 5), (2, 1), (None, 3)], "k long, v long")
    b1 = spark.createDataFrame([(1, 1), (None, 1)], "k long, v long")
    merge_batch(spark, table, 0, b0, keys, measures)
    merge_batch(spark, table, 1, b1, keys, measures)
    merge_batch(spark, table, 1, b1, keys, measures)
    assert merged_batches(spark, table) == [0, 1]
    got = _sorted(read_current(spark, table, keys, ["v"]))
    assert got == [(1, 6), (2, 1), (None, 4)]


def test_streaming_flags_equal_batch_flags(spark, scratch_dir):
    path = _land(spark, scratch_dir, "creator_events", EVENTS)
    q = ST.start_funnel_flags(spark, path, f"{scratch_dir}/flags", f"{scratch_dir}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    got = ST.read_funnel_flags(spark, f"{scratch_dir}/flags")
    want = FN.funnel_stage_flags(_flatten(spark, scratch_dir, "creator_events"))
    assert _sorted(got) == _sorted(want)
    assert merged_batches(spark, f"{scratch_dir}/flags") == [0, 1]


def test_streaming_creator_daily_on_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = jobs.streaming_creator_daily(spark, folder)
    daily = jobs.fct_creator_daily(spark, folder)
    keys = (jobs.stg_listening_events(spark, folder).select(F.col("event_date").alias("ds"), "creator_id")
            .unionByName(jobs.stg_revenue_events(spark, folder).select(F.col("event_date").alias("ds"), "creator_id"))
            .distinct())
    want = daily.join(keys, ["ds", "creator_id"], "left_semi").select("ds", "creator_id", "listens", "revenue_usd")
    assert _sorted(got) == _sorted(want)


def test_compacted_table_reads_the_same_and_keeps_merging(spark, scratch_dir):
    from creatorlens.sources.keyed_table import compact

    table, small = f"{scratch_dir}/t", f"{scratch_dir}/t2"
    keys, measures = ("k",), {"v": "sum"}
    for i in range(4):
        merge_batch(spark, table, i, spark.createDataFrame([(i % 2, 1), (7, i)], "k long, v long"), keys, measures)
    assert compact(spark, table, small, keys, ["v"]) == 3
    assert merged_batches(spark, small) == [3]
    assert _sorted(read_current(spark, small, keys, ["v"])) == _sorted(read_current(spark, table, keys, ["v"]))
    merge_batch(spark, small, 4, spark.createDataFrame([(7, 10)], "k long, v long"), keys, measures)
    assert _sorted(read_current(spark, small, keys, ["v"])) == [(0, 2), (1, 2), (7, 16)]


def test_stream_restart_after_stop_and_partial_write(spark, scratch_dir):
    import time

    from creatorlens.sources.keyed_table import merged_batches as batches_of

    path = _land(spark, scratch_dir, "creator_events", EVENTS + [[(dt.datetime(2024, 2, 1), 3, "first_payout")]])
    table, ckpt = f"{scratch_dir}/flags", f"{scratch_dir}/ckpt"
    q = ST.start_funnel_flags(spark, path, table, ckpt, max_files_per_trigger=1, available_now=False)
    deadline = time.time() + 120
    while not batches_of(spark, table) and time.time() < deadline:
        time.sleep(0.5)
    q.stop()
    done = batches_of(spark, table)
    assert done, "the first micro-batch was not merged"
    # Leave a half-written folder for the next batch, as a crash during its write would.
    spark.createDataFrame([(999, 1, 1, 1, 1)], "creator_id long, did_signup int, did_eligible int, "
                          "did_enroll int, did_first_payout int").write.mode("overwrite").parquet(
        f"{table}/batch={done[-1] + 1}/_temporary_part")
    q = ST.start_funnel_flags(spark, path, table, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    got = ST.read_funnel_flags(spark, table)
    want = FN.funnel_stage_flags(_flatten(spark, scratch_dir, "creator_events"))
    assert _sorted(got) == _sorted(want)


def test_snapshots_bound_the_folders_read(spark, scratch_dir):
    from creatorlens.sources.keyed_table import live_batches

    table = f"{scratch_dir}/snap"
    keys, measures = ("k",), {"v": "sum"}
    expected: dict = {}
    for i in range(8):
        rows = [(i % 3, 1), (10 + i, i), (None, 2)]
        for k, v in rows:
            expected[k] = expected.get(k, 0) + v
        merge_batch(spark, table, i, spark.createDataFrame(rows, "k long, v long"), keys, measures, snapshot_every=3)
    assert live_batches(spark, table) == [6, 7]
    got = dict(map(tuple, read_current(spark, table, keys, ["v"]).collect()))
    assert got == expected
    # Replaying the snapshot batch leaves the table unchanged.
    merge_batch(spark, table, 6, spark.createDataFrame([(0, 1), (16, 6), (None, 2)], "k long, v long"), keys, measures,
                snapshot_every=3)
    assert dict(map(tuple, read_current(spark, table, keys, ["v"]).collect())) == expected


def test_untouched_parts_are_never_rewritten(spark, scratch_dir):
    from creatorlens.sources.keyed_table import live_parts

    table, keys, measures = f"{scratch_dir}/parts", ("k",), {"v": "sum"}
    part = lambda: F.when(F.col("k") >= 10, "high").when(F.col("k") >= 0, "low")
    rows = [[(1, 1), (11, 1), (None, 1)]] + [[(1, 1), (i % 3, 1)] for i in range(1, 7)] + [[], [(None, 5), (12, 1)]]
    expected: dict = {}
    for i, changes in enumerate(rows):
        for k, v in changes:
            expected[k] = expected.get(k, 0) + v
        merge_batch(spark, table, i, spark.createDataFrame(changes, "k long, v long"), keys, measures, partition=part, snapshot_every=2)
        assert dict(map(tuple, read_current(spark, table, keys, ["v"]).collect())) == expected
    assert live_parts(spark, table) == {"high": [0, 8], "low": [6], None: [0, 8]}


def test_upkeep_goes_on_in_the_same_table_and_needs_its_checkpoint(spark, scratch_dir):
    import pytest

    rows = {"listening_events": LISTEN, "revenue_events": REVENUE}
    for name, batches in rows.items():
        _land(spark, scratch_dir, f"{name}", batches[:1])
    for name in rows:  # jobs read `<name>.parquet`
        spark.read.parquet(f"{scratch_dir}/{name}").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{name}.parquet")
    first = jobs.streaming_creator_daily(spark, scratch_dir)
    assert {(r.ds, r.creator_id): r.listens for r in first.collect()}[(D(2024, 1, 1), 1)] == 100
    late = spark.createDataFrame(LISTEN[1], RAW_SCHEMAS["listening_events"]).coalesce(1)
    late.write.mode("append").parquet(f"{scratch_dir}/listening_events.parquet")
    again = jobs.streaming_creator_daily(spark, scratch_dir)
    assert {(r.ds, r.creator_id): r.listens for r in again.collect()}[(D(2024, 1, 1), 1)] == 114
    table = jobs.job_folder(spark, "streaming_creator_daily", scratch_dir) + "/table"
    assert merged_batches(spark, table) == [0, 1]
    with pytest.raises(ValueError, match="no record"):
        ST.start_creator_daily(spark, {"listening_events": f"{scratch_dir}/listening_events.parquet"}, table, f"{scratch_dir}/other")


def test_a_second_run_takes_the_place_of_the_first(spark, data_root):
    from creatorlens.sources.sinks import latest_output

    folder = f"{data_root}/sf0.001"
    first = jobs.dim_podcast(spark, folder)
    one = latest_output(spark, "dim_podcast", folder, "dim_podcast")
    jobs.dim_podcast(spark, folder)
    two = latest_output(spark, "dim_podcast", folder + "/", "dim_podcast")
    assert one < two and spark.read.parquet(two).count() == first.count()
    assert latest_output(spark, "dim_podcast", folder, "other") is None
