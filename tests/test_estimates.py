"""Approximate distinct visitors against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from sessionlytics.plans import live
from sessionlytics.plans import reports as jobs


def test_hourly_estimates_within_five_percent(spark, sf_mid):
    exact = jobs.visitors_per_hour_range(spark, sf_mid).withColumnRenamed("visitors", "exact")
    approx = jobs.approx_visitors_per_hour(spark, sf_mid)
    both = exact.join(approx, "time", "full_outer")
    bad = both.where(
        F.col("exact").isNull()
        | F.col("visitors").isNull()
        | (F.abs(F.col("visitors") - F.col("exact")) > 0.05 * F.col("exact"))
        | (F.col("visitors") < 1)
    )
    assert bad.count() == 0, bad.limit(5).collect()


def test_stream_estimates_within_bounds(spark, sf_mid):
    messages = live.read_topic_table(spark, sf_mid, "session_messages")
    parsed = live.live.parse_session_messages(messages)
    exact = parsed.groupBy(live.live.minute_start(F.col("ts")).alias("begin")).agg(
        (F.count_distinct("visitorId") + F.max(F.col("visitorId").isNull()).cast("long")).alias("exact")
    )
    approx = live.stream_visitors_per_minute_approx(spark, sf_mid)
    both = exact.join(approx, "begin", "full_outer")
    bad = both.where(
        F.col("visitors").isNull()
        | F.col("exact").isNull()
        | (F.col("visitors") < 0.95 * F.col("exact"))
        | (F.col("visitors") > 1.05 * F.col("exact"))
    )
    assert bad.count() == 0, bad.limit(5).collect()
