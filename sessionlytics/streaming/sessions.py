"""Live session counts with Structured Streaming.

Session messages arrive on a topic as UTF-8 JSON. Their event time is the
``visitStartTime`` inside the payload. The live job counts messages per
one-minute event-time window under a ten-minute watermark, emits only the
windows that changed in each micro-batch (update mode), and keeps offsets
and window state in a checkpoint so that a restart neither loses nor double
counts messages.

Every function here works on streaming and static DataFrames alike; the
static form is how the same results are checked or backfilled in batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlytics.functions import fields
from sessionlytics.functions.columns import (
    evaluate_once,
    is_json_object_text,
    strict_json_options,
    trim_outer,
)
from sessionlytics.functions.timekeys import PACIFIC, instant, local_digits, local_seconds
from sessionlytics.operators.ordering import IDX, PID, tag_sorted

WATERMARK = "10 minutes"
WINDOW = "1 minute"

_CORRUPT = "_corrupt_record"
_PAYLOAD = f"visitStartTime string, fullVisitorId string, {_CORRUPT} string"


def topic_stream(
    spark: SparkSession,
    topic: str,
    source_format: str = "kafka",
    options: dict | None = None,
    schema=None,
) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset.

    With ``source_format="kafka"`` the options must name the brokers
    (``kafka.bootstrap.servers``). Any other format reads a folder of stored
    messages with Kafka's columns as a file stream; ``schema`` is then
    required, and ``maxFilesPerTrigger`` paces the replay.
    """
    opts = dict(options or {})
    if source_format == "kafka":
        opts.setdefault("subscribe", topic)
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("failOnDataLoss", "true")
        return spark.readStream.format("kafka").options(**opts).load()
    path = opts.pop("path")
    return spark.readStream.format(source_format).schema(schema).options(**opts).load(path)


def utc_instant(col: Column) -> Column:
    """An instant from a column that is either already a timestamp or a
    zone-less ``TIMESTAMP_NTZ`` holding UTC wall-clock time (as topic dumps
    written by other engines often are); never shifted by the session zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, col))


def with_instant_timestamp(messages: DataFrame) -> DataFrame:
    """Messages whose ``timestamp`` is a true instant (see :func:`utc_instant`)."""
    kind = dict(messages.dtypes).get("timestamp")
    if kind == "timestamp_ntz":
        return messages.withColumn("timestamp", utc_instant(F.col("timestamp")))
    return messages


def _payload() -> Column:
    """The parsed payload, or null unless the bytes are UTF-8 text delimited
    like one JSON object.
    """
    text = F.col("value").cast("string")
    framed = F.is_valid_utf8(text) & is_json_object_text(trim_outer(text))
    return F.when(framed, F.from_json(text, _PAYLOAD, strict_json_options(_CORRUPT)))


def event_time(payload: Column) -> Column:
    """Event time from a parsed payload; null unless ``visitStartTime`` is an
    integer (a JSON number or a numeric string) of a valid time in valid JSON.
    """
    start = payload.getField("visitStartTime")
    ok = payload.isNotNull() & payload.getField(_CORRUPT).isNull() & start.rlike(r"^-?[0-9]+$")
    return F.when(ok, instant(start.try_cast("bigint")))


def parse_session_messages(messages: DataFrame, keep=("partition", "offset"), skipped=None) -> DataFrame:
    """Valid session messages as ``partition, offset, ts, visitorId``.

    Truncated JSON, a missing or non-integer start time and undecodable
    bytes give no row; the stream goes on. Resent copies each give a row.
    ``skipped`` names an observed metric (or is an ``Observation``) whose field
    ``n`` counts the messages without a row in the same pass.
    """
    staged = evaluate_once(messages.select(*keep, "value"), _p=_payload())
    ts = event_time(F.col("_p"))
    parsed = staged.select(*keep, ts.alias("ts"), F.col("_p.fullVisitorId").alias("visitorId"))
    if skipped is not None:
        parsed = parsed.observe(skipped, F.count_if(F.col("ts").isNull()).alias("n"))
    return parsed.where(F.col("ts").isNotNull())


def visits_per_minute(
    parsed: DataFrame, watermark: str | None = WATERMARK, window: str = WINDOW
) -> DataFrame:
    """Messages per event-time window: ``begin`` (window start), ``num``.

    With a watermark, window state is dropped once the watermark passes the
    window's end, and messages for such windows are dropped as late.
    """
    src = parsed.withWatermark("ts", watermark) if watermark else parsed
    return (
        src.groupBy(F.window("ts", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("num"))
        .select(F.col("w.start").alias("begin"), "num")
    )


def approx_visitors_per_minute(
    parsed: DataFrame,
    watermark: str | None = WATERMARK,
    window: str = WINDOW,
    lg_k: int = 14,
) -> DataFrame:
    """Estimated distinct visitors per window: ``begin``, ``visitors``.

    Exact distinct counts are not allowed on streams; an HLL sketch keeps
    each window's state at a bounded size instead.
    """
    src = parsed.withWatermark("ts", watermark) if watermark else parsed
    return (
        src.groupBy(F.window("ts", window).alias("w"))
        .agg(fields.approx_distinct_visitors("visitorId", lg_k).alias("visitors"))
        .select(F.col("w.start").alias("begin"), "visitors")
    )


def iso_instant(instant: Column, tz: str = "UTC") -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS`` in ``tz`` followed by ``Z`` (UTC) or the
    zone's offset (``-07:00``), built without the session time zone.
    """
    secs = F.unix_seconds(instant)
    local = secs if tz == "UTC" else local_seconds(secs, tz)
    millis = F.lpad(F.pmod(F.unix_millis(instant), F.lit(1000)).cast("string"), 3, "0")
    text = F.concat(F.translate(wallclock_text(local), " ", "T"), F.lit("."), millis)
    if tz == "UTC":
        return F.concat(text, F.lit("Z"))
    minutes = ((local - secs) / 60).cast("long")
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(minutes)
    offset = F.concat(
        sign,
        F.lpad((mag / 60).cast("long").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.pmod(mag, F.lit(60)).cast("string"), 2, "0"),
    )
    return F.concat(text, offset)


def encode_counts(counts: DataFrame, tz: str = "UTC") -> DataFrame:
    """Changelog messages: ``key`` (the begin text) and ``value`` =
    ``{"begin": <ISO-8601>, "num": <count>}``. Keying by begin keeps every
    update of one window in one topic partition, so its order is kept.
    """
    begin = iso_instant(F.col("begin"), tz)
    return counts.select(
        begin.alias("key"),
        F.to_json(F.struct(begin.alias("begin"), F.col("num").alias("num"))).alias("value"),
    )


def minute_start(instant: Column) -> Column:
    """Start of the aligned one-minute window holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 60) * 60)


def wallclock_text(local_secs: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of local wall-clock seconds."""
    d = local_digits(local_secs)
    return F.concat(
        F.substring(d, 1, 4), F.lit("-"), F.substring(d, 5, 2), F.lit("-"), F.substring(d, 7, 2),
        F.lit(" "), F.substring(d, 9, 2), F.lit(":"), F.substring(d, 11, 2), F.lit(":"),
        F.substring(d, 13, 2),
    )


def wallclock_minute(instant: Column, tz: str = PACIFIC) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall-clock text of an instant in ``tz``."""
    return wallclock_text(local_seconds(F.unix_seconds(instant), tz))


def late_messages(
    parsed: DataFrame,
    order: list[str] | None = None,
    watermark_seconds: int = 600,
    window_seconds: int = 60,
) -> DataFrame:
    """Mark messages a watermarked window count may drop: ``late`` is true
    when a message earlier in ingest order has an event time at least
    ``watermark_seconds`` after the end of this message's window.

    The running maximum over ingest order is computed as a distributed scan
    (see :mod:`sessionlytics.operators.ordering`): rows are range-partitioned
    by ingest order, each partition's maximum is folded into a prefix over
    the (few) partitions, and each row adds the maximum of the rows before it
    in its own partition.
    """
    order = order or ["timestamp", "partition", "offset"]
    t = parsed.select("*", F.unix_seconds("ts").alias("_t"))
    tagged = tag_sorted(t, [F.col(c) for c in order])
    part_max = tagged.groupBy(PID).agg(F.max("_t").alias("_pmax"))
    before_parts = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    prefix = part_max.select(
        F.col(PID).alias("_ppid"), F.max("_pmax").over(before_parts).alias("_prefix")
    )
    within = Window.partitionBy(PID).orderBy(IDX).rowsBetween(Window.unboundedPreceding, -1)
    running = tagged.select("*", F.max("_t").over(within).alias("_inpart"))
    # One row per range partition: a proven bound, so it is broadcast.
    joined = running.join(F.broadcast(prefix), running[PID] == prefix["_ppid"])
    earlier_max = F.greatest(F.col("_prefix"), F.col("_inpart"))
    window_end = (F.floor(F.col("_t") / window_seconds) + 1) * window_seconds
    late = F.coalesce(earlier_max >= window_end + watermark_seconds, F.lit(False))
    return joined.select(*[F.col(f"`{c}`") for c in parsed.columns], late.alias("late"))
