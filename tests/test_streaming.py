"""Live counts: micro-batch behaviour, late data, changelog decoding, the
serving table and the distributed ordering helpers."""

from __future__ import annotations

import json
import os
import random
import sqlite3
import time

from pyspark.sql import Observation
from pyspark.sql import functions as F

from sessionlytics.operators.ordering import with_position
from sessionlytics.plans.live import latest_in_changelog, visits_per_minute_stream
from sessionlytics.schema import TOPIC_MESSAGES
from sessionlytics.streaming import serving
from sessionlytics.streaming import sessions as live

T0 = 1470294000  # 07:00 UTC


def message(t, visitor="v", offset=0, ingest=None):
    """A made-up session message with event time T0 + t."""
    body = json.dumps({"visitStartTime": T0 + t, "fullVisitorId": visitor}).encode()
    return (None, body, "topic1", 0, offset, ingest, 0)


def write_batch(spark, folder, idx, rows):
    path = os.path.join(folder, f"batch-{idx:03d}.parquet")
    spark.createDataFrame(rows, TOPIC_MESSAGES).coalesce(1).write.parquet(path)
    # File streams pick files up in modification order.
    for root, _, files in os.walk(path):
        for f in files:
            os.utime(os.path.join(root, f), (time.time() + idx, time.time() + idx))
    return path


def test_late_rows_after_watermark_moves(spark, out_dir):
    """Batches 0..3 with a filler batch: the row at +30 s arrives after the
    watermark passed 07:20 and is dropped; everything else is counted."""
    src = os.path.join(out_dir, "in")
    os.makedirs(src)
    script = [[0, 10, 70], [20, 1800], [1810], [30, 1300]]
    stream_dirs = []
    offset = 0
    for i, times in enumerate(script):
        rows = []
        for t in times:
            rows.append(message(t, offset=offset))
            offset += 1
        stream_dirs.append(write_batch(spark, src, i, rows))
    stream = live.topic_stream(
        spark,
        "topic1",
        "parquet",
        {"path": f"{src}/*", "maxFilesPerTrigger": "1"},
        TOPIC_MESSAGES,
    )
    visits_per_minute_stream(stream, f"{out_dir}/ck", f"{out_dir}/changes")
    got = {
        r.m: r.num
        for r in latest_in_changelog(spark, f"{out_dir}/changes", "begin", "num")
        .select(((F.unix_seconds("begin") - T0) / 60).cast("int").alias("m"), "num")
        .collect()
    }
    assert got == {0: 3, 1: 1, 21: 1, 30: 2}


def test_bad_messages_are_skipped(spark):
    rows = [
        message(0),
        (None, b'{"visitStartTime": 14702', "topic1", 0, 1, None, 0),
        (None, b'{"fullVisitorId": "x"}', "topic1", 0, 2, None, 0),
        (None, json.dumps({"visitStartTime": str(T0 + 5)}).encode(), "topic1", 0, 3, None, 0),
        (None, json.dumps({"visitStartTime": T0 + 6, "fullVisitorId": None}).encode(), "topic1", 0, 4, None, 0),
        (None, b'{"visitStartTime": 1470294007} trailing', "topic1", 0, 5, None, 0),
        (None, b'{"visitStartTime": 1470294008, "fullVisitorId": "\xff\xfe"}', "topic1", 0, 6, None, 0),
        (None, b"{'visitStartTime': 1470294009}", "topic1", 0, 7, None, 0),
    ]
    df = spark.createDataFrame(rows, TOPIC_MESSAGES)
    parsed = live.parse_session_messages(df).orderBy("offset").collect()
    assert [r.offset for r in parsed] == [0, 3, 4]
    assert parsed[2].visitorId is None
    skipped = Observation("bad_messages")
    assert live.parse_session_messages(df, skipped=skipped).count() == 3
    assert skipped.get["n"] == 5


def test_encode_counts(spark):
    df = spark.createDataFrame([(T0, 3)], "t long, num long").select(
        F.timestamp_seconds("t").alias("begin"), "num"
    )
    utc = live.encode_counts(df).first().value
    assert json.loads(utc) == {"begin": "2016-08-04T07:00:00.000Z", "num": 3}
    pacific = live.encode_counts(df, "America/Los_Angeles").first().value
    assert json.loads(pacific)["begin"] == "2016-08-04T00:00:00.000-07:00"


def test_decode_counts_drops_offset(spark):
    rows = [
        (b'{"begin": "2016-08-04T00:00:00.000-07:00", "num": 4}', 0, 0),
        (b'{"begin": "2016-08-04T07:00:00Z", "num": 5}', 0, 1),
        (b'{"begin": null, "num": 5}', 0, 2),
        (b'{"begin": "2016-08-04T07:00', 0, 3),
    ]
    df = spark.createDataFrame(rows, "value binary, partition int, offset long")
    out = [(r.begin, r.num) for r in serving.decode_counts(df).orderBy("offset").collect()]
    assert out == [("2016-08-04 00:00:00", 4), ("2016-08-04 07:00:00", 5)]


def test_upsert_replaces_and_is_idempotent(spark):
    table = spark.createDataFrame([("a", 1), ("b", 1)], "begin string, num long")
    updates = spark.createDataFrame([("a", 3, 1), ("a", 3, 2)], "begin string, num long, seq long")
    once = serving.apply_updates(table, serving.latest_per_key(updates, ["seq"]))
    twice = serving.apply_updates(once, serving.latest_per_key(updates, ["seq"]))
    assert sorted(once.collect()) == sorted(twice.collect()) == [("a", 3), ("b", 1)]


def test_last_write_wins_by_ingest_order(spark):
    updates = spark.createDataFrame([("a", 9, 1), ("a", 4, 2)], "begin string, num long, seq long")
    assert serving.latest_per_key(updates, ["seq"]).first().num == 4
    assert serving.latest_per_key(updates).first().num == 9


def test_serving_table_replay(spark, out_dir):
    table = serving.ServingTable(spark, os.path.join(out_dir, "serving"))
    table.initialise(spark.createDataFrame([("a", 100), ("c", 7)], "begin string, num long"))
    batch = spark.createDataFrame([("a", 2), ("b", 1)], "begin string, num long")
    table.write_batch(batch, 0)
    table.write_batch(batch, 0)
    table.write_batch(spark.createDataFrame([("a", 5)], "begin string, num long"), 1)
    assert sorted(table.read().collect()) == [("a", 5), ("b", 1), ("c", 7)]


def test_dbapi_upsert_with_sqlite(spark, out_dir):
    db = os.path.join(out_dir, "serving.db")
    with sqlite3.connect(db) as conn:
        conn.execute('CREATE TABLE visitpermin ("begin" TEXT PRIMARY KEY, num INTEGER)')
        conn.execute("INSERT INTO visitpermin VALUES ('a', 1), ('b', 1)")
    statement = (
        'INSERT INTO visitpermin ("begin", num) VALUES (?, ?) '
        'ON CONFLICT ("begin") DO UPDATE SET num = excluded.num'
    )
    rows = spark.createDataFrame([("a", 3), ("a", 2)], "begin string, num long")
    serving.upsert_dbapi(rows, lambda: sqlite3.connect(db), statement)
    serving.upsert_dbapi(rows, lambda: sqlite3.connect(db), statement)
    with sqlite3.connect(db) as conn:
        assert sorted(conn.execute("SELECT * FROM visitpermin").fetchall()) == [("a", 3), ("b", 1)]


def test_late_marking_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        rows.append((i % 3, i, i * 10, T0 + rng.randint(-2000, 4000)))
    df = spark.createDataFrame(rows, "partition int, offset long, ingest long, t long").select(
        "partition", "offset", F.timestamp_seconds("ingest").alias("timestamp"),
        F.timestamp_seconds("t").alias("ts"),
    )
    got = {r.offset: r.late for r in live.late_messages(df.repartition(5)).collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    running, want = None, {}
    for p, o, _, t in ordered:
        end = (t // 60 + 1) * 60
        want[o] = running is not None and running >= end + 600
        running = t if running is None else max(running, t)
    assert got == want


def test_positions_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), rng.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, k long, id long").repartition(7)
    got = {
        r.id: r.position
        for r in with_position(df, [F.col("g"), F.col("k"), F.col("id")], group=["g"]).collect()
    }
    want = {}
    for g in "abc":
        for pos, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])), 1):
            want[r[2]] = pos
    assert got == want
    overall = {r.id: r.position for r in with_position(df, [F.col("k"), F.col("id")]).collect()}
    assert overall == {r[2]: i for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[2])), 1)}


def test_serving_table_compaction_keeps_results(spark, out_dir):
    rng = random.Random(5)
    plain = serving.ServingTable(spark, os.path.join(out_dir, "plain"), compact_every=None)
    compacting = serving.ServingTable(spark, os.path.join(out_dir, "compacting"), compact_every=3)
    prior = spark.createDataFrame([("a", 100), ("z", 9)], "begin string, num long")
    plain.initialise(prior)
    compacting.initialise(prior)
    for batch_id in range(8):
        rows = [(rng.choice("abcd"), rng.randint(1, 50)) for _ in range(5)]
        df = spark.createDataFrame(rows, "begin string, num long")
        plain.write_batch(df, batch_id)
        compacting.write_batch(df, batch_id)
    compacting.write_batch(df, 7)
    assert compacting._snapshot() == 6
    assert sorted(compacting.read().collect()) == sorted(plain.read().collect())


def test_live_job_restarts_from_its_checkpoint(spark, sf_small, out_dir):
    from sessionlytics.plans import live as live_jobs

    first = live_jobs.live_visit_counts(spark, sf_small, out_root=out_dir)
    before = sorted(first.collect())
    again = live_jobs.live_visit_counts(spark, sf_small, out_root=out_dir)
    assert sorted(again.collect()) == before


def test_skipped_messages_are_counted(spark, out_dir):
    from sessionlytics.plans import live as live_jobs
    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    stream = live_jobs.stored_topic_stream(spark, odd, "session_messages")
    metrics = visits_per_minute_stream(stream, f"{out_dir}/ck", f"{out_dir}/changes")
    messages = live_jobs.read_topic_table(spark, odd, "session_messages")
    invalid = messages.count() - live.parse_session_messages(messages).count()
    assert invalid > 0
    assert live_jobs.observed_total(metrics, "skipped") == invalid


def test_skipped_total_covers_all_micro_batches(spark, out_dir):
    from sessionlytics.plans.live import observed_total, run_until_caught_up

    src = os.path.join(out_dir, "in")
    # Made-up messages, one file and so one micro-batch for each; all are bad.
    rows = [(None, b"{broken", "topic1", 0, i, None, 0) for i in range(104)]
    spark.createDataFrame(rows, TOPIC_MESSAGES).repartition(104, "offset").write.option("maxRecordsPerFile", 1).parquet(src)
    stream = live.topic_stream(spark, "topic1", "parquet", {"path": src, "maxFilesPerTrigger": "1"}, TOPIC_MESSAGES)
    writer = live.parse_session_messages(stream, skipped="skipped").writeStream.format("noop")
    assert observed_total(run_until_caught_up(writer, f"{out_dir}/ck"), "skipped") == 104


def test_compaction_removes_only_its_own_folders(spark, out_dir):
    path = os.path.join(out_dir, "serving")
    earlier = serving.ServingTable(spark, path, compact_every=None)
    earlier.initialise(spark.createDataFrame([("a", 1)], "begin string, num long"))
    earlier.write_batch(spark.createDataFrame([("b", 2)], "begin string, num long"), 0)
    table = serving.ServingTable(spark, path, compact_every=2)
    for batch_id in range(1, 6):
        table.write_batch(spark.createDataFrame([("c", batch_id)], "begin string, num long"), batch_id)
    changes = sorted(os.listdir(os.path.join(path, "changes")))
    # Batch 0 came from another run and stays; 1-4 are folded into upto=4.
    assert [c for c in changes if c.startswith("batch=")] == ["batch=0", "batch=5"]
    assert [c for c in os.listdir(os.path.join(path, "compacted")) if c.startswith("upto=")] == ["upto=4"]
    assert sorted(table.read().collect()) == [("a", 1), ("b", 2), ("c", 5)]


def test_topic_source_rerun_delivers_nothing_twice(spark, sf_small, out_dir):
    from sessionlytics.plans import live as live_jobs

    first = live_jobs.topic_source(spark, sf_small, out_root=out_dir).count()
    again = live_jobs.topic_source(spark, sf_small, out_root=out_dir)
    total = live_jobs.read_topic_table(spark, sf_small, "session_messages").count()
    assert first == again.count() == total
    assert again.select("partition", "offset").distinct().count() == total
