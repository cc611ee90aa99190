"""Odd inputs that must neither stop a job nor lose rows. All rows are made up."""

from __future__ import annotations

import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from sessionlytics.functions import fields, timekeys
from sessionlytics.operators import lines
from sessionlytics.plans import live as live_jobs
from sessionlytics.sources.exports import read_export_files
from sessionlytics.streaming import serving, sessions

ONE = '{"visitStartTime": 1730000000, "fullVisitorId": "1"}'


def _messages(spark, texts):
    rows = [(0, i, t.encode()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_two_objects_in_one_record_are_rejected(spark):
    texts = [ONE, ONE + ONE, f"{ONE},{ONE}", ONE + " {}"]
    parsed = lines.parse_lines(spark.createDataFrame([(t,) for t in texts], "line string"))
    assert [r["reason"] for r in parsed.select("reason").collect()] == [None, "malformed", "malformed", "malformed"]
    assert sessions.parse_session_messages(_messages(spark, texts)).count() == 1


def test_start_time_out_of_range_is_skipped(spark):
    far = '{"visitStartTime": 99999999999999}'
    messages = _messages(spark, [ONE, far])
    skipped = Observation("out_of_range")
    assert sessions.parse_session_messages(messages, skipped=skipped).count() == 1
    assert skipped.get["n"] == 1
    parsed = lines.parse_lines(spark.createDataFrame([("f", 1, far)], "path string, line_no long, line string"))
    assert lines.session_messages(parsed).first()["timestamp"] is None
    keys = spark.createDataFrame([(99999999999999,), (1730000000000,)], "s long").select(timekeys.local_seconds("s").alias("k"))
    assert [r["k"] for r in keys.collect()] == [None, None]


def test_counts_must_be_json_integers(spark):
    begin = '"begin": "2024-11-01T00:00:00.000-07:00"'
    texts = [f'{{{begin}, "num": {n}}}' for n in ("5", '"5"', "5.5")]
    assert [r["num"] for r in serving.decode_counts(_messages(spark, texts)).collect()] == [5]


def test_empty_visitor_id_counts_and_null_hits_have_no_size(spark):
    ids = spark.createDataFrame([("",), ("",)], "visitorId string")
    assert ids.agg(fields.approx_distinct_visitors()).first()[0] == 1
    hits = spark.createDataFrame([(None,), ([],)], "hits array<struct<page:struct<pagePath:string>>>")
    assert [r[0] for r in hits.select(fields.hit_count()).collect()] == [0, 0]


def test_replayed_compaction_keeps_all_minutes(spark, out_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for _ in range(2):  # the second table is a restarted job that replays batch 2
            table = serving.ServingTable(spark, out_dir, compact_every=2)
            for batch in (1, 2):
                table.write_batch(spark.createDataFrame([(f"2024-11-01 00:0{batch}:00", batch)], "begin string, num long"), batch)
        assert table.read().count() == 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_numbered_lines_survive_other_splits(spark, out_dir):
    with open(os.path.join(out_dir, "ga_sessions_20241101.json"), "w") as f:
        f.writelines(f"line {i}\n" for i in range(20_000))
    rows = read_export_files(spark, out_dir)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert rows.agg(F.count_distinct("line_no")).first()[0] == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_topic_stored_as_a_folder_streams_whole(spark, sf_small, out_dir):
    table = spark.read.parquet(f"{sf_small}/session_messages.parquet")
    table.repartition(16).write.parquet(f"{out_dir}/session_messages.parquet")
    assert live_jobs.topic_source(spark, out_dir).count() == table.count()
