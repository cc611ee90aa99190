"""Corrected reports and erased visitors. All lines, ids and visits are made up."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sessionlytics.operators.lines import lines_of_visitors
from sessionlytics.plans import upkeep
from sessionlytics.sources.erasure import erase
from sessionlytics.sources.reports import read_report_csv
from tests.compare import diff, duckdb_rows, spark_rows
from tests.conftest import data_root

SQL_DIR = Path(upkeep.__file__).resolve().parents[1] / "operators" / "sql"
NOON = 1730487600  # 2024-11-01 12:00 Pacific
DAY = 86400
LINES = "path string, line_no long, line string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["revise_daily_reports", "erase_visitors"])
def test_matches_duckdb(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    got = spark_rows(getattr(upkeep, name)(spark, tables_dir))
    want = duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), tables_dir, ["web_sessions", "session_lines"])
    assert got == want, diff(got, want)


def _files(spark, date, *starts):
    rows = [(f"/exports/ga_sessions_{date}.json", n, f'{{"visitStartTime": {t}, "fullVisitorId": "{v}"}}') for n, (t, v) in enumerate(starts, 1)]
    return spark.createDataFrame(rows, LINES)


def _visits(spark, root, day):
    return [tuple(r) for r in read_report_csv(spark, root, "visit_per_hour", day).collect()]


def test_only_days_with_new_sessions_are_rewritten(spark, out_dir):
    reports = upkeep.HourlyReports(spark, out_dir)
    # The last visit lies two days after its file's date; no files are dated 20241102.
    first = _files(spark, "20241101", (NOON, "a"), (NOON + 1, "a"), (NOON - DAY, "a"), (NOON + DAY, "a"), (NOON + 3 * DAY, "a"))
    assert reports.add(first, "20241101", "20241103") == ["20241031", "20241101", "20241102"]
    assert _visits(spark, out_dir, "20241101") == [("2024110112", 2)]
    second = _files(spark, "20241103", (NOON + DAY, "b"), (NOON + 2 * DAY, "b"))
    assert reports.add(second, "20241103", "20241104") == ["20241102", "20241103"]
    assert reports.add(second, "20241103", "20241104") == []
    assert reports.add(_files(spark, "20241104", (NOON + DAY + 3600, "c")), "20241104") == ["20241102", "20241104"]
    assert sorted(_visits(spark, out_dir, "20241102")) == [("2024110212", 2), ("2024110213", 1)]
    found = sorted(tuple(r) for r in reports.changes().collect())
    assert found == [
        ("2024103112", 0, 1, 0, 1), ("2024110112", 2, 2, 1, 1), ("2024110212", 1, 2, 1, 2), ("2024110213", 0, 1, 0, 1),
        ("2024110311", 1, 1, 1, 1), ("2024110411", 1, 1, 1, 1),
    ]


def test_a_stopped_correction_is_made_up_for(spark, out_dir, monkeypatch):
    reports = upkeep.HourlyReports(spark, out_dir)
    files = _files(spark, "20241101", (NOON, "a"))

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(upkeep, "write_report_csv", stop)
        with pytest.raises(RuntimeError):
            reports.add(files, "20241101")
    assert reports.changes().count() == 0
    assert reports.add(files, "20241101") == ["20241101"]
    assert _visits(spark, out_dir, "20241101") == [("2024110112", 1)]


@pytest.mark.parametrize(
    ("line", "theirs"),
    [
        ('{"fullVisitorId": "70"}', True), (' {"fullVisitorId": 70}\r', True), ('{"fullVisitorId": "070"}', False), ('{"fullVisitorId": "\\u00370"}', True),
        ('{"other": "70", "fullVisitorId": "7"}', False), ('{"fullVisitorId": "70", "hits": [', True), ('{"fullVisitorId": "170', False),
        ('{"a": {"fullVisitorId": "70"}}', False), ('[{"fullVisitorId": "70"}]', True), ("x70y", True), ("700 070 1705", False), ("70", True), ("", False),
        ('{"fullVisitorId": "1"} {"fullVisitorId": "70"}', True), ('{"fullVisitorId": null}', False), (None, False), ('{"fullVisitorId": "a.c"}', True), ("abc", False),
    ],
)
def test_lines_belong_to_a_visitor(spark, line, theirs):
    found = lines_of_visitors(spark.createDataFrame([("p", 1, line)], LINES), ["70", "a.c"]).first()
    assert (found["line"], found["theirs"]) == (line, theirs)


def test_erasure_rewrites_only_changed_parts(spark, out_dir):
    rows = [("007", 1, "x"), ("007", 2, "gone"), ("007", 3, ""), ("007", 4, "x"), ("b/c=d", 1, "gone"), ("untouched", 1, "x"), ("untouched", 2, None)]
    store = spark.createDataFrame(rows, LINES)
    theirs = F.coalesce(F.col("line") == "gone", F.lit(False))
    done = erase(store.withColumn("theirs", theirs), "path", f"{out_dir}/first", ["line_no"])
    assert sorted(map(tuple, done.parts().collect())) == [("007", 1, 3), ("b/c=d", 1, 0), ("untouched", 0, 2)]
    assert sorted(r[0] for r in done.replaced().collect()) == ["007", "b/c=d"]
    assert [p for p in os.listdir(f"{out_dir}/first/kept") if p.startswith("path=")] == ["path=007"]
    left = done.apply_to(store)
    assert left.columns == store.columns
    assert sorted(map(repr, map(tuple, left.collect()))) == sorted(repr(r) for r in rows if r[2] != "gone")
    again = erase(left.withColumn("theirs", theirs), "path", f"{out_dir}/second", ["line_no"])
    assert again.replaced().isEmpty() and again.apply_to(left).count() == 5
