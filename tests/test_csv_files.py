"""Malformed CSV records are listed with a reason and never loaded. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from creatorlens.sources.csv_files import ingest_csv_files, read_records

GOOD = [
    '1,5,"News, ""daily""\nand more",2026-01-02 03:04:05.123456',
    '2,5,"",2026-01-02T03:04:05',
    '3,,,2026-01-02 00:00:00',
    '4,5,  padded é ,',
]
BAD = {"5,5,News": "too_short", '6,5,"a,b",2026-01-01 00:00:00,x': "too_long", "7,5,News,soon": "uncastable", "8.5,5,News,": "uncastable", '9,5,"a\n,b",,,': "too_long"}
HEADER = "podcast_id,creator_id,category,created_at"


def write(folder: str, *files: str) -> None:
    os.makedirs(f"{folder}/podcasts.csv")
    for i, text in enumerate(files):
        with open(f"{folder}/podcasts.csv/{i}.csv", "w", encoding="utf-8", newline="") as out:
            out.write(text)


def test_records_and_reasons(spark, scratch_dir):
    write(scratch_dir, "\n".join([HEADER, *GOOD[:2], *BAD]) + "\n", "\n".join([HEADER, *GOOD[2:]]))
    rows = read_records(spark, f"{scratch_dir}/podcasts.csv", "podcasts").collect()
    assert {r.record: r.reason for r in rows if r.reason} == BAD
    assert sorted(tuple(r)[:4] for r in rows if not r.reason) == [
        (1, 5, 'News, "daily"\nand more', dt.datetime(2026, 1, 2, 3, 4, 5, 123456)), (2, 5, "", dt.datetime(2026, 1, 2, 3, 4, 5)),
        (3, None, None, dt.datetime(2026, 1, 2)), (4, 5, "  padded é ", None),
    ]


def test_strict_mode_leaves_earlier_tables(spark, scratch_dir):
    for name, records in (("first", GOOD), ("second", [*GOOD[:1], *BAD])):
        write(f"{scratch_dir}/{name}", "\n".join([HEADER, *records]))
    load = lambda name, strict: ingest_csv_files(spark, f"{scratch_dir}/{name}", f"{scratch_dir}/out", strict, ["podcasts"]).collect()
    stored = lambda kind: spark.read.parquet(f"{scratch_dir}/out/{kind}_podcasts").count()
    assert [tuple(r) for r in load("first", True)] == [("podcasts", 4, 4, 0, 0, 0)]
    with pytest.raises(ValueError, match="podcasts 5"):
        load("second", True)
    assert (stored("raw"), stored("rejected")) == (4, 0)
    assert [tuple(r) for r in load("second", False)] == [("podcasts", 6, 1, 1, 2, 2)]
    assert (stored("raw"), stored("rejected")) == (1, 5)


def test_columns_are_matched_by_name(spark, scratch_dir):
    write(scratch_dir, "category,podcast_id,created_at,creator_id\nNews,1,,5\n")
    assert [tuple(r) for r in read_records(spark, f"{scratch_dir}/podcasts.csv", "podcasts").collect()] == [(1, 5, "News", None, None, None)]
    write(f"{scratch_dir}/other", "podcast_id,creator_id,category\n1,5,News\n")
    with pytest.raises(ValueError, match="header"):
        read_records(spark, f"{scratch_dir}/other/podcasts.csv", "podcasts")
    write(f"{scratch_dir}/none", HEADER + "\n")
    assert read_records(spark, f"{scratch_dir}/none/podcasts.csv", "podcasts").collect() == []
