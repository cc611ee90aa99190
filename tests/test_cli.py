"""The command line's report job over export files."""

from __future__ import annotations

import json
import os
import sqlite3

from sessionlytics import cli
from sessionlytics.sources import reports as report_files
from sessionlytics.sources.exports import read_export_files
from sessionlytics.sources.session_table import SessionTable
from tests.test_files import MIDNIGHT, export_line, write_file


def test_reports_from_config(spark, out_dir):
    src = os.path.join(out_dir, "exports")
    os.makedirs(src)
    write_file(src, "ga_sessions_20160803.json", [export_line(i, MIDNIGHT - 3600 + i) for i in range(3)])
    write_file(src, "ga_sessions_20160804.json", [export_line(i, MIDNIGHT + 60 * i) for i in range(4)])
    config = os.path.join(out_dir, "config.json")
    with open(config, "w", encoding="utf-8") as f:
        json.dump({"start_date": "20160801", "stop_date": "20160804", "daily": True, "monthly": True, "folder": src}, f)
    out = os.path.join(out_dir, "reports")
    cli.main(["reports", "--config", config, "--out", out], spark=spark)
    visits = report_files.read_report_csv(spark, out, "visit_per_hour", "20160804").collect()
    assert [(r.time, r.visits) for r in visits] == [("2016080400", 4)]
    pattern = report_files.read_report_csv(spark, out, "hourly_visit_pattern", "20160804").collect()
    assert sorted((r.time, r.visits) for r in pattern) == [("00", 4), ("23", 3)]
    assert os.path.isfile(report_files.flow_path(out, "20160804"))


def test_live_then_serve_from_stored_topics(spark, sf_small, out_dir):
    from pyspark.sql import functions as F

    from sessionlytics.streaming import serving

    topic = os.path.join(out_dir, "topic1")
    spark.read.parquet(os.path.join(sf_small, "session_messages.parquet")).write.parquet(topic)
    live_state = os.path.join(out_dir, "live")
    cli.main(
        ["live", "--source-format", "parquet", "--source-path", topic, "--state", live_state, "--once"],
        spark=spark,
    )
    served = serving.ServingTable(spark, f"{live_state}/serving").read()
    assert served.count() > 0
    # The published count topic feeds the serving command.
    counts = spark.read.parquet(f"{live_state}/transformed2").select(
        F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.col("value").cast("binary").alias("value"),
    )
    count_topic = os.path.join(out_dir, "transformed2")
    counts.write.parquet(count_topic)
    serve_state = os.path.join(out_dir, "serve")
    db, target = os.path.join(out_dir, "serving.db"), os.path.join(out_dir, "database.json")
    with sqlite3.connect(db) as conn:
        conn.execute('CREATE TABLE visitpermin ("begin" TEXT PRIMARY KEY, num INTEGER)')
    statement = (
        'INSERT INTO visitpermin ("begin", num) VALUES (?, ?) '
        'ON CONFLICT ("begin") DO UPDATE SET num = max(num, excluded.num)'
    )
    with open(target, "w", encoding="utf-8") as f:
        json.dump({"module": "sqlite3", "settings": {"database": db, "timeout": 60}, "statement": statement}, f)
    cli.main(
        ["serve", "--source-format", "parquet", "--source-path", count_topic, "--state", serve_state, "--database", target, "--once"],
        spark=spark,
    )
    from_changelog = serving.ServingTable(spark, f"{serve_state}/serving").read()
    expected = serving.latest_per_key(serving.decode_counts(counts, keep=()))
    assert sorted(from_changelog.collect()) == sorted(expected.collect())
    with sqlite3.connect(db) as conn:
        assert sorted(conn.execute("SELECT * FROM visitpermin").fetchall()) == sorted(map(tuple, expected.collect()))
    assert from_changelog.agg(F.sum("num")).first()[0] == served.agg(F.sum("num")).first()[0]


def test_publish_to_a_stored_topic(spark, out_dir):
    src = os.path.join(out_dir, "exports")
    os.makedirs(src)
    write_file(src, "ga_sessions_20160804.json", [export_line(i, MIDNIGHT + i) for i in range(3)] + ["{broken"])
    write_file(src, "ga_sessions_20160901.json", [export_line(9, MIDNIGHT)])
    topic = os.path.join(out_dir, "topic1")
    cli.main(
        ["publish", "--folder", src, "--start-date", "20160801", "--stop-date", "20160831", "--sink-path", topic],
        spark=spark,
    )
    rows = spark.read.parquet(topic).collect()
    assert len(rows) == 3
    assert {bytes(r.value).decode("utf-8") for r in rows} == {export_line(i, MIDNIGHT + i) for i in range(3)}


def test_load_takes_new_files_only(spark, out_dir, monkeypatch):
    src, table = os.path.join(out_dir, "exports"), os.path.join(out_dir, "sessions")
    os.makedirs(src)
    opened = []
    monkeypatch.setattr(cli, "read_export_files", lambda s, paths: (opened.append(len(paths)), read_export_files(s, paths))[1])
    for day in ("20160803", "20160804"):
        write_file(src, f"ga_sessions_{day}.json", [export_line(i, MIDNIGHT + i) for i in range(3)])
        cli.main(["load", "--folder", src, "--table", table], spark=spark)
    cli.main(["load", "--folder", src, "--table", table], spark=spark)
    assert SessionTable(spark, table).read().count() == 6
    assert opened == [1, 1, 0]
