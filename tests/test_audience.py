"""Live audience counts over several micro-batches and restarts. All messages are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sessionlytics.plans import live as jobs
from sessionlytics.streaming import audience
from sessionlytics.streaming import sessions as live

MINUTE = 1730487600
SCHEMA = "partition int, offset long, timestamp timestamp, value binary"


def _send(spark, folder, batch, *messages):
    """Add one file of (seconds after MINUTE, visitor) messages to the topic folder."""
    rows = [
        (0, 100 * batch + i, dt.datetime(2024, 11, 1, 19, batch), f'{{"visitStartTime": {MINUTE + s}, "fullVisitorId": "{v}"}}'.encode())
        for i, (s, v) in enumerate(messages)
    ]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic")


def _stream(spark, folder):
    return live.topic_stream(spark, "topic", "parquet", {"path": f"{folder}/topic", "maxFilesPerTrigger": "1"}, SCHEMA)


def _unique(spark, folder):
    jobs.unique_visits_stream(_stream(spark, folder), f"{folder}/checkpoint", f"{folder}/changes")
    counts = jobs.latest_in_changelog(spark, f"{folder}/changes", "begin", "num")
    return {r["m"]: r["num"] for r in counts.select(((F.unix_seconds("begin") - MINUTE) / 60).cast("int").alias("m"), "num").collect()}


def test_resent_messages_count_once_over_batches_and_restarts(spark, out_dir):
    _send(spark, out_dir, 1, (5, "a"), (5, "a"), (5, "b"))
    assert _unique(spark, out_dir) == {0: 2}
    _send(spark, out_dir, 2, (5, "a"), (65, "a"), (59, "c"))
    assert _unique(spark, out_dir) == {0: 3, 1: 1}  # after a restart
    # 10 minutes after the first minute's end, but for a second: nothing may be dropped yet.
    _send(spark, out_dir, 3, (659, "d"))
    _unique(spark, out_dir)
    _send(spark, out_dir, 4, (30, "e"))
    assert _unique(spark, out_dir)[0] == 4
    # Now the minute has left the state, and copies of its messages are dropped, not counted anew.
    _send(spark, out_dir, 5, (720, "f"))
    _unique(spark, out_dir)
    _send(spark, out_dir, 6, (5, "a"), (5, "b"))
    assert _unique(spark, out_dir) == {0: 4, 1: 1, 10: 1, 12: 1}


def test_returning_visitors_have_an_earlier_stored_visit(spark, monkeypatch):
    sessions = spark.createDataFrame(
        [("a", MINUTE - 9), ("a", MINUTE + 9), ("b", MINUTE + 10), (None, 1), ("", 1), *[("busy", MINUTE - 5)] * 50],
        "fullVisitorId string, visitStartTime long",
    )
    messages = [("a", 0), ("a", -9), ("b", 10), ("b", 11), (None, 5), ("", 5), ("busy", 0), ("busy", -5), ("new", 1)]
    parsed = spark.createDataFrame([(0, i, MINUTE + s, v) for i, (v, s) in enumerate(messages)], "partition int, offset long, s long, visitorId string")
    parsed = parsed.select("partition", "offset", F.timestamp_seconds("s").alias("ts"), "visitorId")
    for share in (1, 4, 1000):  # none, the busy one, or all visitors are looked up in the broadcast table
        monkeypatch.setattr(audience, "FREQUENT_SHARE", share)
        marked = audience.mark_returning(parsed, audience.first_visits(sessions), 55)
        found = [r["returning"] for r in marked.orderBy("offset").collect()]
        assert found == [True, False, False, True, False, True, True, False, False]


def test_late_messages_stay_within_the_bounds(spark, sf_small, out_dir):
    """Whatever the micro-batches, a window's count lies between its messages that cannot be
    dropped and all its valid ones.
    """
    messages = jobs.read_topic_table(spark, sf_small, "session_messages").select("partition", "offset", "timestamp", "value")
    ordered = messages.orderBy("timestamp", "partition", "offset").collect()
    for i in range(0, len(ordered), 1 + len(ordered) // 5):
        part = spark.createDataFrame(ordered[i : i + 1 + len(ordered) // 5], messages.schema)
        part.coalesce(1).write.mode("append").parquet(f"{out_dir}/topic")
        history = audience.first_visits(spark.read.parquet(f"{sf_small}/web_sessions.parquet"))
        marked = audience.mark_returning(live.parse_session_messages(_stream(spark, out_dir)), history, 1000)
        writer = audience.new_and_returning_visits(marked).writeStream.outputMode("update")
        jobs.run_until_caught_up(writer.foreachBatch(jobs.count_changelog_writer(f"{out_dir}/changes")), f"{out_dir}/checkpoint")
    total = F.max_by(F.col("new_visits") + F.col("returning_visits"), "batch").alias("num")
    counted = spark.read.parquet(f"{out_dir}/changes").groupBy("begin").agg(total)
    late = jobs.stream_late_data(spark, sf_small)
    bounds = late.groupBy(live.minute_start(F.col("ts")).alias("begin")).agg(F.count("*").alias("most"), F.count_if(~F.col("late")).alias("least"))
    joined = bounds.join(counted, "begin", "left").withColumn("num", F.coalesce("num", F.lit(0)))
    assert joined.where("num NOT BETWEEN least AND most").count() == 0
