"""Command line: run the jobs under ``spark-submit`` (ship the package with
``--py-files sessionlytics.zip``) or ``python -m sessionlytics.cli``.

    spark-submit --py-files sessionlytics.zip sessionlytics/cli.py \
        reports --config etl_config.json --out /data/reports
    ... sessionlytics/cli.py load --folder /data/exports --table /data/sessions
    ... sessionlytics/cli.py live --brokers host:9092 --state /shared/live
    ... sessionlytics/cli.py publish --folder /data/exports \
        --start-date 20241027 --stop-date 20241109 --brokers host:9092
    ... sessionlytics/cli.py serve --brokers host:9092 --state /shared/serving

``reports`` reads the daily export files of a folder. Its JSON config holds
``start_date`` and ``stop_date`` (``yyyyMMdd``), ``daily`` and ``monthly``
(whether to run the daily job for ``stop_date`` and the range job), and
``folder`` (the export folder); command-line flags override the file. ``load`` adds the
files of the folder that are new to a session table.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from sessionlytics.functions.timekeys import PACIFIC
from sessionlytics.operators import lines as line_ops
from sessionlytics.plans import exports, live
from sessionlytics.sources.exports import export_files_in_range, read_export_files
from sessionlytics.sources.session_table import SessionTable
from sessionlytics.streaming import serving
from sessionlytics.streaming import sessions as stream_ops

log = logging.getLogger(__name__)


def _settings(args) -> dict:
    settings = {"daily": True, "monthly": True}
    if args.config:
        with open(args.config, encoding="utf-8") as f:
            settings.update(json.load(f))
    for key in ("start_date", "stop_date", "folder"):
        if getattr(args, key, None):
            settings[key] = getattr(args, key)
    if args.no_daily:
        settings["daily"] = False
    if args.no_monthly:
        settings["monthly"] = False
    missing = [k for k in ("start_date", "stop_date", "folder") if not settings.get(k)]
    if missing:
        raise SystemExit(f"missing settings: {', '.join(missing)}")
    return settings


def run_reports(spark: SparkSession, args) -> None:
    s = _settings(args)
    paths = export_files_in_range(spark, s["folder"], s["start_date"], s["stop_date"])
    lines = read_export_files(spark, paths)
    if s["daily"]:
        exports.daily_reports(
            spark, None, s["start_date"], s["stop_date"], args.out, args.overwrite, args.tz, lines
        ).show(truncate=False)
    if s["monthly"]:
        exports.monthly_reports(
            spark, None, s["start_date"], s["stop_date"], args.out, args.overwrite, args.tz, lines
        ).show(truncate=False)


def run_load(spark: SparkSession, args) -> None:
    """Add the export files that are not loaded yet to the session table."""
    table = SessionTable(spark, args.table, args.tz)
    paths = export_files_in_range(spark, args.folder, args.start_date, args.stop_date)
    table.load(read_export_files(spark, table.new_files(paths)))


def _source(spark: SparkSession, args, topic: str):
    """The topic as a stream: Kafka, or a folder of stored messages with
    Kafka's columns (``--source-format parquet --source-path ...``).
    """
    if args.source_format == "kafka":
        if not args.brokers:
            raise SystemExit("--brokers is required for a Kafka source")
        options = {"kafka.bootstrap.servers": args.brokers, "subscribe": topic}
        return stream_ops.topic_stream(spark, topic, "kafka", options)
    schema = spark.read.format(args.source_format).load(args.source_path).schema
    stream = stream_ops.topic_stream(
        spark,
        topic,
        args.source_format,
        {"path": args.source_path} | ({"maxFilesPerTrigger": str(args.files_per_batch)} if args.files_per_batch else {}),
        schema,
    )
    return stream_ops.with_instant_timestamp(stream)


def _run(writer, args):
    writer = writer.option("checkpointLocation", f"{args.state}/checkpoint")
    if args.once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    reported, running = -1, True
    while running:
        running = not query.awaitTermination(5)
        for batch in query.recentProgress:
            if batch["batchId"] > reported and "skipped" in batch["observedMetrics"]:
                reported = batch["batchId"]
                log.info("batch %d: skipped %d bad messages", reported, batch["observedMetrics"]["skipped"]["n"])
    return query


def run_live(spark: SparkSession, args) -> None:
    """Session topic → per-minute counts → count topic and serving table."""
    messages = _source(spark, args, args.topic)
    counts = stream_ops.visits_per_minute(stream_ops.parse_session_messages(messages, skipped="skipped"))
    table = serving.ServingTable(spark, f"{args.state}/serving")
    database = serving.Database.from_file(args.database) if args.database else None

    def publish(batch, batch_id):
        batch.persist()
        rows = batch.select(stream_ops.wallclock_minute(F.col("begin"), args.tz).alias("begin"), "num")
        table.write_batch(rows, batch_id)
        if database:
            database.upsert(rows)
        encoded = stream_ops.encode_counts(batch)
        if args.brokers:
            (
                encoded.write.format("kafka")
                .option("kafka.bootstrap.servers", args.brokers)
                .option("topic", args.count_topic)
                .save()
            )
        else:
            # Without brokers the count topic is a folder, one part per batch.
            encoded.write.mode("overwrite").parquet(f"{args.state}/{args.count_topic}/batch={batch_id}")
        batch.unpersist()

    _run(counts.writeStream.outputMode("update").foreachBatch(publish), args)


def run_publish(spark: SparkSession, args) -> None:
    """Backfill the session topic from the export files of a date range."""
    paths = export_files_in_range(spark, args.folder, args.start_date, args.stop_date)
    lines = read_export_files(spark, paths)
    skipped = Observation("skipped_lines")
    messages = line_ops.session_messages(exports.counting_rejected(line_ops.parse_lines(lines), skipped))
    if args.sink_path:
        # A stored topic folder: the messages with their visit-time stamps.
        messages.withColumn("topic", F.lit(args.topic)).write.mode("errorifexists").parquet(args.sink_path)
        log.info("skipped %d lines", int(skipped.get["n"]))
        return
    if not args.brokers:
        raise SystemExit("--brokers or --sink-path is required")
    (
        messages.select(F.col("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", args.brokers)
        .option("topic", args.topic)
        .save()
    )
    log.info("skipped %d lines", int(skipped.get["n"]))


def run_serve(spark: SparkSession, args) -> None:
    """Count topic → serving table, keeping the largest count per minute."""
    messages = _source(spark, args, args.count_topic)
    table = serving.ServingTable(spark, f"{args.state}/serving")
    database = serving.Database.from_file(args.database) if args.database else None

    def upsert(batch, batch_id):
        skipped = Observation(f"skipped_{batch_id}")
        rows = serving.decode_counts(batch, skipped=skipped)
        table.write_batch(rows, batch_id)
        log.info("batch %d: skipped %d bad messages", batch_id, int(skipped.get["n"]))
        if database:
            database.upsert(rows)

    _run(messages.writeStream.foreachBatch(upsert), args)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sessionlytics")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("reports", help="daily and range reports from export files")
    r.add_argument("--config")
    r.add_argument("--start-date", dest="start_date")
    r.add_argument("--stop-date", dest="stop_date")
    r.add_argument("--folder")
    r.add_argument("--out", required=True)
    r.add_argument("--no-daily", action="store_true")
    r.add_argument("--no-monthly", action="store_true")
    r.add_argument("--overwrite", action="store_true")
    r.add_argument("--tz", default=PACIFIC)
    r.set_defaults(run=run_reports)

    ld = sub.add_parser("load", help="add new export files to the session table")
    ld.add_argument("--folder", required=True)
    ld.add_argument("--table", required=True, help="shared folder of the session table")
    ld.add_argument("--start-date", dest="start_date", default="00000000")
    ld.add_argument("--stop-date", dest="stop_date", default="99999999")
    ld.add_argument("--tz", default=PACIFIC)
    ld.set_defaults(run=run_load)

    def stream_options(sp):
        sp.add_argument("--brokers", help="Kafka bootstrap servers")
        sp.add_argument("--source-format", dest="source_format", default="kafka")
        sp.add_argument("--source-path", dest="source_path", help="folder of stored messages")
        sp.add_argument("--files-per-batch", dest="files_per_batch", type=int, default=0)
        sp.add_argument("--database", help="JSON file (module, settings, statement) of an SQL table to upsert too")
        sp.add_argument("--once", action="store_true", help="process what is available, then stop")

    lv = sub.add_parser("live", help="live per-minute visit counts")
    stream_options(lv)
    lv.add_argument("--topic", default=live.SESSION_TOPIC)
    lv.add_argument("--count-topic", dest="count_topic", default=live.COUNT_TOPIC)
    lv.add_argument("--state", required=True, help="shared folder for checkpoint and serving table")
    lv.add_argument("--tz", default=PACIFIC)
    lv.set_defaults(run=run_live)

    pb = sub.add_parser("publish", help="backfill the session topic from export files")
    pb.add_argument("--folder", required=True)
    pb.add_argument("--start-date", dest="start_date", required=True)
    pb.add_argument("--stop-date", dest="stop_date", required=True)
    pb.add_argument("--brokers")
    pb.add_argument("--sink-path", dest="sink_path", help="write a stored topic folder instead")
    pb.add_argument("--topic", default=live.SESSION_TOPIC)
    pb.set_defaults(run=run_publish)

    sv = sub.add_parser("serve", help="apply the count topic to the serving table")
    stream_options(sv)
    sv.add_argument("--count-topic", dest="count_topic", default=live.COUNT_TOPIC)
    sv.add_argument("--state", required=True)
    sv.set_defaults(run=run_serve)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    session = spark or SparkSession.builder.appName(f"sessionlytics-{args.command}").getOrCreate()
    args.run(session, args)


if __name__ == "__main__":
    main(sys.argv[1:])
