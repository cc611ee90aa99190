"""Live jobs: the session topic to per-minute counts, the count changelog to
the serving table, and the checks that compare them with batch counts.

Streaming jobs read a topic with :func:`sessionlytics.streaming.sessions.topic_stream`
(Kafka in production; a folder of stored messages with Kafka's columns
otherwise), keep offsets and window state in a checkpoint, and write through
``foreachBatch`` into changelog folders named by batch id, so a batch that is
replayed after a failure overwrites its own output.

The functions taking ``(spark, tables_dir)`` run over stored topic tables
(``session_messages.parquet``, ``count_messages.parquet``) and the serving
table's prior contents (``minute_counts.parquet``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sessionlytics.functions.timekeys import PACIFIC, bucket, local_seconds
from sessionlytics.plans.reports import read_table
from sessionlytics.sources.workdir import is_folder, new_run_dir, stored
from sessionlytics.streaming import audience, serving
from sessionlytics.streaming import sessions as live

log = logging.getLogger(__name__)

SESSION_TOPIC = "topic1"
COUNT_TOPIC = "transformed2"
INGEST_ORDER = ["timestamp", "partition", "offset"]


def stored_topic_stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A stored topic table, one file or a folder of part files, read as a file
    stream. What is there forms one micro-batch: part files need not be in ingest
    order, so reading them in turn could drop messages as late.
    """
    schema = read_table(spark, tables_dir, table).schema
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    stream = live.topic_stream(
        spark,
        table,
        source_format="parquet",
        options={"path": path} if is_folder(spark, path) else {"path": tables_dir, "pathGlobFilter": f"{table}.parquet"},
        schema=schema,
    )
    return live.with_instant_timestamp(stream)


def read_topic_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A stored topic table with ``timestamp`` as an instant."""
    return live.with_instant_timestamp(read_table(spark, tables_dir, table))


def run_until_caught_up(writer, checkpoint: str) -> dict[int, dict]:
    """Start a stream with ``writer`` (a ``DataStreamWriter``), process what
    is available and stop. A later call with the same checkpoint resumes
    from the stored offsets and state. Returns the observed metrics of each
    micro-batch by its id.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    metrics, running = {}, True
    while running:
        # A query keeps the progress of its latest micro-batches only, so it is read as they run.
        running = not query.awaitTermination(1)
        metrics |= {p["batchId"]: p["observedMetrics"] for p in query.recentProgress if p["observedMetrics"]}
    return metrics


def observed_total(metrics: dict[int, dict], name: str, field: str = "n") -> int:
    """Sum of an observed metric over the micro-batches of a finished run."""
    return sum(int(batch[name][field]) for batch in metrics.values() if name in batch)


def count_changelog_writer(path: str):
    """``foreachBatch`` function writing each batch's changed rows to
    ``<path>/batch=<id>`` (a replayed batch overwrites itself).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def latest_in_changelog(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Final value per key: the one written by the latest batch."""
    log_df = spark.read.parquet(path)
    return log_df.groupBy(key).agg(F.max_by(F.col(value), F.col("batch")).alias(value))


def visits_per_minute_stream(
    messages: DataFrame, checkpoint: str, changelog: str, watermark: str = live.WATERMARK
):
    """Run the watermarked per-minute count over a message stream until it
    has caught up, writing changed windows (update mode) to ``changelog``.
    Returns its observed metrics; ``skipped`` counts bad messages.
    """
    counts = live.visits_per_minute(live.parse_session_messages(messages, skipped="skipped"), watermark)
    writer = counts.writeStream.outputMode("update").foreachBatch(count_changelog_writer(changelog))
    return run_until_caught_up(writer, checkpoint)


# ---- streams over the stored session topic ---------------------------------


def topic_source(spark, tables_dir, out_root=None):
    """Every message of the session topic, delivered once: ``partition,
    offset, timestamp, value``. The exactly-once file sink and the checkpoint
    make a rerun deliver nothing twice.
    """
    root = out_root or new_run_dir(spark, "topic-source")
    stream = stored_topic_stream(spark, tables_dir, "session_messages")
    writer = (
        stream.select("partition", "offset", "timestamp", "value")
        .writeStream.format("parquet")
        .option("path", f"{root}/messages")
    )
    run_until_caught_up(writer, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/messages")


def stream_parse_sessions(spark, tables_dir, out_root=None):
    """Valid session messages as ``partition, offset, ts, visitorId``; bad
    payloads are skipped (their number is logged) and the stream goes on.
    """
    root = out_root or new_run_dir(spark, "parsed-sessions")
    stream = stored_topic_stream(spark, tables_dir, "session_messages")
    parsed = live.parse_session_messages(stream, skipped="skipped")
    writer = parsed.writeStream.format("parquet").option("path", f"{root}/sessions")
    metrics = run_until_caught_up(writer, f"{root}/checkpoint")
    log.info("skipped %d bad session messages", observed_total(metrics, "skipped"))
    return spark.read.parquet(f"{root}/sessions")


def stream_visits_per_minute(spark, tables_dir, out_root=None):
    """Final per-window counts of the live job: ``begin`` (instant), ``num``."""
    root = out_root or new_run_dir(spark, "visits-per-minute")
    stream = stored_topic_stream(spark, tables_dir, "session_messages")
    metrics = visits_per_minute_stream(stream, f"{root}/checkpoint", f"{root}/changes")
    log.info("skipped %d bad session messages", observed_total(metrics, "skipped"))
    return latest_in_changelog(spark, f"{root}/changes", "begin", "num")


def stream_visitors_per_minute_approx(spark, tables_dir, out_root=None):
    """Final per-window visitor estimates: ``begin``, ``visitors``."""
    root = out_root or new_run_dir(spark, "visitors-per-minute")
    stream = stored_topic_stream(spark, tables_dir, "session_messages")
    estimates = live.approx_visitors_per_minute(live.parse_session_messages(stream))
    writer = estimates.writeStream.outputMode("update").foreachBatch(
        count_changelog_writer(f"{root}/changes")
    )
    run_until_caught_up(writer, f"{root}/checkpoint")
    return latest_in_changelog(spark, f"{root}/changes", "begin", "visitors")


def live_new_and_returning_visits(spark, tables_dir, out_root=None):
    """The live audience job: per window, visits of visitors whom the stored sessions know
    from an earlier visit, and visits of others: ``begin, new_visits, returning_visits``.

    The sessions are reduced to each visitor's first visit once, when the job starts.
    """
    root = out_root or new_run_dir(spark, "audience")
    history = stored(audience.first_visits(read_table(spark, tables_dir, "web_sessions")), "first-visits")
    total = history.agg(F.sum("visits")).first()[0] or 0
    parsed = live.parse_session_messages(stored_topic_stream(spark, tables_dir, "session_messages"), skipped="skipped")
    counts = audience.new_and_returning_visits(audience.mark_returning(parsed, history, total))
    writer = counts.writeStream.outputMode("update").foreachBatch(count_changelog_writer(f"{root}/changes"))
    metrics = run_until_caught_up(writer, f"{root}/checkpoint")
    log.info("skipped %d bad session messages", observed_total(metrics, "skipped"))
    last = F.max_by(F.struct("new_visits", "returning_visits"), "batch").alias("last")
    return spark.read.parquet(f"{root}/changes").groupBy("begin").agg(last).select("begin", "last.*")


def unique_visits_stream(messages: DataFrame, checkpoint: str, changelog: str):
    """Run the count of unique visits over a message stream until it has caught up, writing
    changed windows to ``changelog``. Returns its observed metrics; ``skipped`` counts bad
    messages.
    """
    parsed = live.parse_session_messages(messages, keep=("value",), skipped="skipped")
    writer = audience.unique_visits(parsed).writeStream.outputMode("update").foreachBatch(count_changelog_writer(changelog))
    return run_until_caught_up(writer, checkpoint)


def live_unique_visits(spark, tables_dir, out_root=None):
    """Visits per minute of a topic with resent messages, each counted once: ``begin, num``."""
    root = out_root or new_run_dir(spark, "unique-visits")
    stream = stored_topic_stream(spark, tables_dir, "session_messages")
    metrics = unique_visits_stream(stream, f"{root}/checkpoint", f"{root}/changes")
    log.info("skipped %d bad session messages", observed_total(metrics, "skipped"))
    return latest_in_changelog(spark, f"{root}/changes", "begin", "num")


def topic_sink(spark, tables_dir, out_root=None, sink_format="parquet", sink_options=None):
    """Publish changed per-minute counts as ``{"begin", "num"}`` messages
    keyed by begin to the count topic, with a checkpoint. Returns the last
    published message per window, decoded: ``begin`` (instant), ``num``.

    ``sink_format="kafka"`` (with broker options) publishes to a broker;
    otherwise each batch's messages land in ``<topic folder>/batch=<id>``.
    """
    root = out_root or new_run_dir(spark, "count-topic")
    stream = stored_topic_stream(spark, tables_dir, "session_messages")
    counts = live.visits_per_minute(live.parse_session_messages(stream))
    encoded = live.encode_counts(counts).withColumn("topic", F.lit(COUNT_TOPIC))
    topic_dir = f"{root}/{COUNT_TOPIC}"
    if sink_format == "kafka":
        options = dict(sink_options or {})
        writer = encoded.writeStream.outputMode("update").format("kafka").options(**options)
        run_until_caught_up(writer, f"{root}/checkpoint")
        published = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", options["kafka.bootstrap.servers"])
            .option("subscribe", COUNT_TOPIC)
            .option("startingOffsets", "earliest")
            .load()
            .select(F.struct("timestamp", "partition", "offset").alias("batch"), F.col("value").cast("string").alias("value"))
        )
    else:
        writer = encoded.writeStream.outputMode("update").foreachBatch(count_changelog_writer(topic_dir))
        run_until_caught_up(writer, f"{root}/checkpoint")
        published = spark.read.parquet(topic_dir)
    decoded = published.select(
        "batch",
        F.from_json(
            "value",
            "begin timestamp, num bigint",
            {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"},
        ).alias("m"),
    )
    # Each window's last published message: the latest batch (or offset).
    return decoded.groupBy(F.col("m.begin").alias("begin")).agg(
        F.max_by(F.col("m.num"), F.col("batch")).alias("num")
    )


def live_visit_counts(spark, tables_dir, out_root=None, tz=PACIFIC):
    """The live job: session messages to per-minute counts under a ten-minute
    watermark, upserted into the serving table keyed by the Pacific
    wall-clock minute text. Returns the serving table after the run.
    """
    root = out_root or new_run_dir(spark, "live")
    table = serving.ServingTable(spark, f"{root}/serving")
    table.initialise(read_table(spark, tables_dir, "minute_counts"))
    stream = stored_topic_stream(spark, tables_dir, "session_messages")
    counts = live.visits_per_minute(live.parse_session_messages(stream, skipped="skipped"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(live.wallclock_minute(F.col("begin"), tz).alias("begin"), "num")
        table.write_batch(rows, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert)
    metrics = run_until_caught_up(writer, f"{root}/checkpoint")
    log.info("skipped %d bad session messages", observed_total(metrics, "skipped"))
    return table.read()


# ---- batch forms over the stored topics --------------------------------------


def stream_late_data(spark, tables_dir):
    """Valid session messages with ``late``: whether a ten-minute watermark
    over one-minute windows allows dropping them, given ingest order.
    """
    messages = read_topic_table(spark, tables_dir, "session_messages")
    parsed = live.parse_session_messages(messages, keep=("partition", "offset", "timestamp"))
    return live.late_messages(parsed, INGEST_ORDER).select("partition", "offset", "ts", "late")


def stream_encode_counts(spark, tables_dir, tz="UTC"):
    """Changelog messages for the per-minute counts of all valid messages."""
    messages = read_topic_table(spark, tables_dir, "session_messages")
    counts = live.visits_per_minute(live.parse_session_messages(messages), watermark=None)
    return live.encode_counts(counts, tz).select("value")


def stream_decode_counts(spark, tables_dir):
    """Valid count messages as ``partition, offset, begin, num`` (the number
    skipped is logged).
    """
    messages = read_topic_table(spark, tables_dir, "count_messages")
    skipped = Observation("skipped_counts")
    decoded = stored(serving.decode_counts(messages, skipped=skipped), "decoded-counts")
    log.info("skipped %d bad count messages", int(skipped.get["n"]))
    return decoded


def upsert_sink(spark, tables_dir, out_root=None):
    """Decoded counts applied in ingest order to the serving table (last
    write wins), written keyed by begin and returned as read back.
    """
    root = out_root or new_run_dir(spark, "serving")
    messages = read_topic_table(spark, tables_dir, "count_messages")
    decoded = serving.decode_counts(messages, keep=INGEST_ORDER)
    updates = serving.latest_per_key(decoded, order=INGEST_ORDER)
    table = serving.apply_updates(read_table(spark, tables_dir, "minute_counts"), updates)
    table.write.mode("errorifexists").parquet(root)
    return spark.read.parquet(root)


def serve_minute_counts(spark, tables_dir, out_root=None):
    """The consumer job: every valid count message upserted into the serving
    table by its wall-clock key, keeping the largest ``num`` per key, so
    replays and repeats change nothing. Returns the table after the run.
    """
    root = out_root or new_run_dir(spark, "serving")
    messages = read_topic_table(spark, tables_dir, "count_messages")
    seen = Observation("skipped_counts")
    updates = serving.latest_per_key(serving.decode_counts(messages, skipped=seen))
    table = serving.apply_updates(read_table(spark, tables_dir, "minute_counts"), updates)
    table.write.mode("errorifexists").parquet(root)
    log.info("skipped %d bad count messages", int(seen.get["n"]))
    return spark.read.parquet(root)


def reconcile_live_counts(spark, tables_dir, out_root=None, tz=PACIFIC):
    """Minutes where the served count differs from a batch count of the
    session messages (keyed by Pacific wall-clock text; both real windows of
    the repeated autumn hour add up under one key).
    """
    served = serve_minute_counts(spark, tables_dir, out_root)
    messages = read_topic_table(spark, tables_dir, "session_messages")
    # Counting on the local minute number merges both real windows of the
    # repeated autumn hour; the text is made for the counted rows only.
    local_minute = bucket(local_seconds(F.unix_seconds("ts"), tz), "minute")
    batch = (
        live.parse_session_messages(messages)
        .groupBy(local_minute.alias("_m"))
        .agg(F.count(F.lit(1)).alias("num"))
        .select(live.wallclock_text(F.col("_m") * 60).alias("begin"), "num")
    )
    return serving.reconcile(served, batch)
