"""Reports keep their names and places from run to run."""

from __future__ import annotations

import os

import pytest

from creatorlens import jobs
from creatorlens.sources.sinks import Report, job_folder, publish_csv
from tests import fixture_tables


def test_later_files_replace_earlier_ones_in_full(spark, scratch_dir):
    folder = f"{scratch_dir}/reports"
    names = spark.createDataFrame([("b", 2.5), ("a,\n", 1.0)], "name string, n double")
    for rows, text in ((names, 'name,n\n"a,\n",1\nb,2.5\n'), (names.limit(0), "name,n\n")):
        assert publish_csv({"x": Report(rows, ("n",)), "y": Report(names)}, folder) == {"x": f"{folder}/x.csv", "y": f"{folder}/y.csv"}
        with open(f"{folder}/x.csv", encoding="utf-8") as file:
            assert file.read() == text
    assert sorted(f for f in os.listdir(folder) if f[0] != ".") == ["x.csv", "y.csv"]
    broken = names.selectExpr("raise_error(name) as name")
    with pytest.raises(Exception):
        publish_csv({"x": Report(names), "y": Report(broken)}, folder)
    with open(f"{folder}/x.csv", encoding="utf-8") as file:
        assert file.read() == "name,n\n"


def test_two_runs_leave_the_same_twelve_reports(spark, scratch_dir):
    source = fixture_tables.write(spark, f"{scratch_dir}/raw")
    folder = job_folder(spark, "dashboards", source).removeprefix("file:")
    runs = []
    for _ in range(2):
        counts = {r.report: r.n_rows for r in jobs.dashboard_extracts(spark, source).collect()}
        runs.append((counts, sorted(f for f in os.listdir(folder) if f.endswith(".csv") and f[0] != ".")))
    assert runs[0] == runs[1] and runs[0][1] == sorted(f"{name}.csv" for name in counts) and len(counts) == 12
    assert counts["metric_daily_kpis"] == 5 and counts["funnel_by_tier_experiment_country"] == 4 and counts["guardrail_trend_by_arm"] == 10
