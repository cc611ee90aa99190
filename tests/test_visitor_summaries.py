"""Stored visitor summaries against exact counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionlytics.functions.timekeys import time_key
from sessionlytics.sources.visitor_summaries import VisitorSummaries


@pytest.fixture
def sessions(spark, sf_mid):
    return spark.read.parquet(f"{sf_mid}/web_sessions.parquet")


def _within(estimate, exact):
    return estimate >= 1 and abs(estimate - exact) <= 0.05 * exact


def test_estimates_of_every_span_are_close(spark, sessions, out_dir):
    summaries = VisitorSummaries(spark, f"{out_dir}/summaries")
    assert summaries.active_visitors().count() == 0
    half = F.col("visitId") % 2 == 0
    for part in (sessions.where(half), sessions.where(~half), sessions.where(half).limit(100)):
        summaries.add(part)
    seen = {}
    for r in sessions.select(time_key("visitStartTime", "day").alias("day"), "fullVisitorId").distinct().collect():
        seen.setdefault(r["day"], set()).add(r["fullVisitorId"])
    found = summaries.active_visitors().collect()
    assert {(r["date"], r["days"]) for r in found} == {(day, n) for day in seen for n in (1, 7, 28)}
    for r in found:
        last = dt.datetime.strptime(r["date"], "%Y%m%d")
        days = [(last - dt.timedelta(days=k)).strftime("%Y%m%d") for k in range(r["days"])]
        assert _within(r["visitors"], len(set().union(*[seen.get(d, set()) for d in days])))


def test_any_range_of_hours(spark, sessions, out_dir):
    summaries = VisitorSummaries(spark, f"{out_dir}/summaries")
    summaries.add(sessions)
    hour = time_key("visitStartTime", "hour")
    for first, last in [("2024103010", "2024110203"), ("2024110301", "2024110301")]:
        exact = sessions.where(hour.between(first, last)).select("fullVisitorId").distinct().count()
        assert _within(summaries.visitors(first, last), exact)
    assert summaries.visitors("2020010100", "2020010100") == 0


def test_many_visitors_and_missing_ids(spark, out_dir):
    ids = spark.range(60_000).select(F.col("id").cast("string").alias("fullVisitorId"), F.lit(1730487600).cast("long").alias("visitStartTime"))
    odd = spark.createDataFrame([(None, 1730400000), (None, 1730400000), ("", 1730400000), ("1", None)], "fullVisitorId string, visitStartTime long")
    summaries = VisitorSummaries(spark, f"{out_dir}/summaries")
    summaries.add(ids.unionByName(odd))
    one_day = {r["date"]: r["visitors"] for r in summaries.active_visitors([1]).collect()}
    assert one_day["20241031"] == 2 and _within(one_day["20241101"], 60_000)
