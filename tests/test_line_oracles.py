"""Line jobs (validation, range scan, sort, sample, backfill, daily and range
report jobs) against independent DuckDB statements of their results."""

from __future__ import annotations

import os

from pathlib import Path

import pytest

from sessionlytics.plans import exports as jobs
from tests.conftest import data_root
from tests.compare import diff, duckdb_rows, spark_rows

SQL_DIR = Path(jobs.__file__).resolve().parents[1] / "operators" / "sql"
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(jobs, p.stem))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_duckdb(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    got = spark_rows(getattr(jobs, name)(spark, tables_dir))
    want = duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), tables_dir, ["session_lines"])
    assert got == want, diff(got, want)
