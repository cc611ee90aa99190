"""The incremental session table. All lines are made up."""

from __future__ import annotations

import pytest

from sessionlytics.sources.session_table import LoadSummary, SessionTable


def _lines(spark, *files):
    """Lines of daily files given as (day, start times); a text is a line as it is."""
    rows = []
    for day, starts in files:
        for n, start in enumerate(starts):
            line = start if isinstance(start, str) else f'{{"visitStartTime": {start}, "fullVisitorId": "007"}}'
            rows.append((f"/exports/ga_sessions_{day}.json", n + 1, line))
    return spark.createDataFrame(rows, "path string, line_no long, line string")


NOON = 1730487600  # 2024-11-01 12:00 Pacific
FIRST = ("20241101", [NOON, NOON, "", '{"visitStartTime": 99999999999999}'])
SECOND = ("20241102", [NOON + 86400, NOON, "{"])


def _days(table):
    return sorted((r["day"], r["line_no"], r["path"][-13:-5]) for r in table.read().collect())


def test_only_new_files_are_loaded(spark, out_dir):
    table = SessionTable(spark, out_dir)
    assert table.read().count() == 0
    assert table.load(_lines(spark, FIRST)) == LoadSummary(2, 2)
    assert table.load(_lines(spark, FIRST, SECOND)) == LoadSummary(2, 1)
    both = _days(table)
    assert both == [("20241101", 1, "20241101"), ("20241101", 2, "20241101"), ("20241101", 2, "20241102"), ("20241102", 1, "20241102")]
    assert table.load(_lines(spark, FIRST, SECOND)) == LoadSummary(0, 0)
    assert _days(SessionTable(spark, out_dir)) == both
    rejected = {(r["path"][-13:-5], r["line_no"], r["reason"]) for r in table.rejected().collect()}
    assert rejected == {("20241101", 3, "empty"), ("20241101", 4, "start_time_out_of_range"), ("20241102", 3, "malformed")}


def test_a_load_that_stops_before_its_record_counts_for_nothing(spark, out_dir, monkeypatch):
    table = SessionTable(spark, out_dir)
    table.load(_lines(spark, FIRST))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(SessionTable, "_record", stop)
        with pytest.raises(RuntimeError):
            table.load(_lines(spark, FIRST, SECOND))
    assert len(_days(table)) == 2
    open(f"{out_dir}/records/00000002", "w").close()  # a record cut short names no load
    assert table.load(_lines(spark, FIRST, SECOND)).sessions == 2
    assert len(_days(table)) == 4


def test_of_two_loads_at_once_one_fails(spark, out_dir, monkeypatch):
    table, other = SessionTable(spark, out_dir), SessionTable(spark, out_dir)
    record = SessionTable._record

    def late(self, number, load):
        monkeypatch.setattr(SessionTable, "_record", record)
        other.load(_lines(spark, FIRST))
        record(self, number, load)

    monkeypatch.setattr(SessionTable, "_record", late)
    with pytest.raises(RuntimeError):
        table.load(_lines(spark, FIRST))
    assert len(_days(table)) == 2


def test_reports_read_only_the_folders_of_their_days(spark, out_dir):
    table = SessionTable(spark, out_dir)
    table.load(_lines(spark, FIRST, SECOND))
    one = table.read(["20241102"])
    assert one.count() == 1
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "20241102" in plan.split("PartitionFilters")[1].split("]")[0]
