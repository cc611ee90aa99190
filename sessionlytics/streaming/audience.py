"""Live audience counts: visits by new and returning visitors, and visits of a topic that
carries messages more than once.

Both count per one-minute event-time window, under a watermark that bounds all state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlytics.streaming.sessions import WATERMARK, WINDOW

# Visitors with more than one in so many of the stored visits are frequent; there are fewer
# of them than this number.
FREQUENT_SHARE = 1000


def first_visits(sessions: DataFrame) -> DataFrame:
    """``visitorId``, ``first_visit`` (epoch seconds) and ``visits`` of each visitor in the
    stored sessions. One visitor's many visits are combined in each task first.
    """
    known = sessions.where(F.col("fullVisitorId").isNotNull() & F.col("visitStartTime").isNotNull())
    return known.groupBy(F.col("fullVisitorId").alias("visitorId")).agg(
        F.min("visitStartTime").alias("first_visit"), F.count(F.lit(1)).alias("visits")
    )


def mark_returning(parsed: DataFrame, history: DataFrame, total_visits: int) -> DataFrame:
    """Parsed messages with ``returning``: whether the visitor has a visit in ``history``
    (see ``first_visits``) before this one.

    Visitors with a large share of all ``total_visits`` are looked up in a broadcast table
    of fewer than FREQUENT_SHARE rows. Their messages, and those without a visitor id, then
    get keys of their own in the other join, which spread them over its tasks.
    """
    frequent = F.col("visits") > total_visits / FREQUENT_SHARE
    often = history.where(frequent).select(F.col("visitorId").alias("_often"), F.col("first_visit").alias("_often_first"))
    rare = history.where(~frequent).select(F.struct("visitorId", F.lit(None).cast("string").alias("own")).alias("_key"), "first_visit")
    looked_up = parsed.join(F.broadcast(often), F.col("visitorId") == F.col("_often"), "left")
    single = F.col("visitorId").isNull() | F.col("_often").isNotNull()
    own = F.concat_ws(":", "partition", "offset")
    key = F.struct(F.when(~single, F.col("visitorId")).alias("visitorId"), F.when(single, own).alias("own"))
    joined = looked_up.withColumn("_of", key).join(rare, F.col("_of").eqNullSafe(F.col("_key")), "left")
    first = F.coalesce("_often_first", "first_visit")
    return joined.select(*parsed.columns, F.coalesce(first < F.unix_micros("ts") / 1_000_000, F.lit(False)).alias("returning"))


def new_and_returning_visits(marked: DataFrame, watermark: str | None = WATERMARK, window: str = WINDOW) -> DataFrame:
    """``begin, new_visits, returning_visits`` per window of messages from ``mark_returning``."""
    src = marked.withWatermark("ts", watermark) if watermark else marked
    counted = src.groupBy(F.window("ts", window).alias("w")).agg(
        F.count_if(~F.col("returning")).alias("new_visits"), F.count_if("returning").alias("returning_visits")
    )
    return counted.select(F.col("w.start").alias("begin"), "new_visits", "returning_visits")


def unique_visits(parsed: DataFrame, delay_minutes: int = 10) -> DataFrame:
    """``begin, num`` per minute of parsed messages with their ``value``, where messages of
    equal bytes count once.

    Copies have the same event time, so what is remembered of a message can go when the
    watermark passes its minute: later copies are then dropped as late. Remembered is a
    digest. Event time is the end of the minute here, and the delay a minute longer, so
    that a message is late only once its whole minute is.
    """
    end = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 60) * 60 + 60)
    keyed = parsed.select(end.alias("until"), F.sha2("value", 256).alias("digest")).withWatermark("until", f"{delay_minutes + 1} minutes")
    counted = keyed.dropDuplicates(["until", "digest"]).groupBy("until").agg(F.count(F.lit(1)).alias("num"))
    return counted.select(F.timestamp_seconds(F.unix_seconds("until") - 60).alias("begin"), "num")
