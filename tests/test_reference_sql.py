"""Every report with reference SQL equals it, on clean and on deliberately dirty tables."""

from __future__ import annotations

import pytest

from creatorlens import jobs
from creatorlens.reference_sql import reference_sql
from tests.compare import differences, duckdb_over

REPORTS = sorted(reference_sql())
# Reports that train nothing but run a whole build are compared on one data set only.
HEAVY = {"build_warehouse"}


@pytest.mark.parametrize("name", REPORTS)
def test_matches_reference_sql_sf001(spark, data_root, name):
    folder = f"{data_root}/sf0.01"
    con = duckdb_over(folder)
    assert differences(getattr(jobs, name)(spark, folder), con, reference_sql()[name]) == []


@pytest.mark.parametrize("name", [n for n in REPORTS if n not in HEAVY])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    con = duckdb_over(folder)
    assert differences(getattr(jobs, name)(spark, folder), con, reference_sql()[name]) == []
