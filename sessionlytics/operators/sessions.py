"""Row-level views of the session table: one row per session or per hit.

These are projections only (no shuffle). Catalyst prunes the nested Parquet
columns they do not use, so a report that needs the start time alone reads
only ``visitStartTime``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlytics.functions import fields
from sessionlytics.functions.timekeys import PACIFIC, key_of, local_digits, local_seconds, second_key


def session_facts(sessions: DataFrame, tz: str = PACIFIC, with_pages: bool = False) -> DataFrame:
    """Every key and dimension the reports use, one row per session.

    Columns: visitId, visitorId, visitStartTime, local_s (local wall-clock
    seconds, which reports bucket on), minute, hour, day, hour_of_day,
    browser, os, country, target, source, source_label (the label of every
    session, hits or not), hit_count, last_hit_ms, and with
    ``with_pages`` the page path of every hit (``pages``). ``target`` and
    ``source`` are null for sessions without hits. Unused columns are pruned
    by Catalyst, so the text keys cost nothing in reports that group on
    ``local_s``.
    """
    pages = [F.col("hits.page.pagePath").alias("pages")] if with_pages else []
    local_s = local_seconds("visitStartTime", tz)
    sec = local_digits(local_s)
    has_hits = fields.hit_count() > 0
    visit_id = F.col("visitId") if "visitId" in sessions.columns else F.lit(None).cast("long")
    return sessions.select(
        visit_id.alias("visitId"),
        F.col("fullVisitorId").alias("visitorId"),
        F.col("visitStartTime"),
        local_s.alias("local_s"),
        key_of(sec, "minute").alias("minute"),
        key_of(sec, "hour").alias("hour"),
        key_of(sec, "day").alias("day"),
        key_of(sec, "hour_of_day").alias("hour_of_day"),
        F.col("device.browser").alias("browser"),
        F.col("device.operatingSystem").alias("os"),
        F.col("geoNetwork.country").alias("country"),
        F.when(has_hits, fields.landing_page()).alias("target"),
        F.when(has_hits, fields.source_label()).alias("source"),
        fields.source_label().alias("source_label"),
        fields.hit_count().alias("hit_count"),
        fields.last_hit_ms().alias("last_hit_ms"),
        *pages,
    )


def flatten_sessions(sessions: DataFrame, tz: str = PACIFIC) -> DataFrame:
    """One flat, typed row per session with the report keys and dimensions.

    Repeated rows stay; text is unchanged. Jobs that produce several reports
    persist this narrow frame once instead of re-reading the nested input.
    """
    return session_facts(sessions, tz).select(
        "visitId",
        "visitorId",
        "hour",
        "browser",
        "os",
        "country",
        "target",
        "source",
        "hit_count",
        F.col("last_hit_ms").cast("long").alias("last_hit_ms"),
    )


def session_duration(sessions: DataFrame, tz: str = PACIFIC) -> DataFrame:
    """visitId, local start day and the recorded time of the last hit (ms)."""
    return sessions.select(
        "visitId",
        key_of(second_key("visitStartTime", tz), "day").alias("day"),
        fields.last_hit_ms().cast("long").alias("last_hit_ms"),
    )


def session_hits(sessions: DataFrame, tz: str = PACIFIC) -> DataFrame:
    """One row per hit: visitId, 1-based position, the session's local start
    hour and the hit's page path. Sessions with null or empty hits give none.
    """
    return sessions.select(
        "visitId",
        key_of(second_key("visitStartTime", tz), "hour").alias("hour"),
        F.posexplode(F.col("hits.page.pagePath")).alias("pos", "pagePath"),
    ).select(
        "visitId",
        (F.col("pos") + 1).cast("int").alias("position"),
        "hour",
        "pagePath",
    )


def session_referral(sessions: DataFrame, tz: str = PACIFIC) -> DataFrame:
    """visitId, local day, landing page and source label of each session with
    at least one hit.
    """
    return sessions.where(fields.hit_count() > 0).select(
        "visitId",
        key_of(second_key("visitStartTime", tz), "day").alias("date"),
        fields.landing_page().alias("target"),
        fields.source_label().alias("source"),
    )


def preview_sessions(sessions: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest visitId (repeated rows each take a place).

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own
    ``n`` best rows, so only ``n`` rows per task reach the final merge.
    """
    return (
        sessions.select("visitId", "fullVisitorId", "visitStartTime", "date")
        .orderBy(F.col("visitId").asc_nulls_last(), "visitStartTime", "fullVisitorId")
        .limit(n)
    )


def session_count(sessions: DataFrame) -> DataFrame:
    """One row: the number of sessions, repeats and sessions without hits included."""
    return sessions.agg(F.count(F.lit(1)).alias("sessions"))
