"""Session reports: counts, distinct visitors, durations and page hits by
local time grain and dimension, and the reshapings built on them.

Every report is a hash aggregate with map-side partial aggregation, so a
hot key (one monitoring visitor, one busy page) is combined inside each task
before the shuffle and never lands whole in one task. Empty buckets are
absent; null is its own group in every dimension.

Functions accept either the nested session table or the flat frame of
:func:`sessionlytics.operators.sessions.session_facts`.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlytics.functions import fields
from sessionlytics.functions.timekeys import (
    PACIFIC,
    bucket,
    bucket_key,
    day_number,
    local_seconds,
    on_local_days,
)
from sessionlytics.operators.ordering import IDX, PID, tag_sorted
from sessionlytics.operators.sessions import session_facts
from sessionlytics.sources.workdir import join_small

FACT_COLUMNS = ("visitorId", "visitStartTime", "local_s")

# Output column name of each dimension (by its column in the session facts).
DIMENSIONS = {"os": "os", "browser": "browser", "country": "country", "source_label": "source"}

# Sort orders of the audience cube: each subset of its dimensions begins one of them.
CUBE_ORDERS = (
    ("date", "country", "browser", "os"), ("country", "browser", "os"), ("browser", "os", "date"),
    ("os", "date", "country"), ("country", "os"), ("browser", "date"),
)


def as_facts(sessions: DataFrame, tz: str = PACIFIC) -> DataFrame:
    """The flat per-session frame, built from nested sessions if needed."""
    if set(FACT_COLUMNS) <= set(sessions.columns):
        return sessions
    return session_facts(sessions, tz)


def _on_day(facts: DataFrame, day: str | None, tz: str) -> DataFrame:
    return facts if day is None else facts.where(on_local_days("visitStartTime", [day], tz))


def devices_per_day(sessions: DataFrame, tz: str = PACIFIC) -> DataFrame:
    """Sessions per local day, device category and whether the device is mobile,
    both as recorded: ``time, category, is_mobile, count``. Null is a group.
    """
    counted = sessions.groupBy(
        bucket(local_seconds("visitStartTime", tz), "day").alias("_b"),
        F.col("device.deviceCategory").alias("category"),
        F.col("device.isMobile").alias("is_mobile"),
    ).agg(F.count(F.lit(1)).alias("count"))
    return counted.select(bucket_key(F.col("_b"), "day").alias("time"), "category", "is_mobile", "count")


def visitor_return_intervals(sessions: DataFrame, tz: str = PACIFIC) -> DataFrame:
    """How long visitors stay away: per local day of the later visit and whole hours
    since the start of the visitor's visit before it, the number of such visits
    (``date, hours, intervals``). Copies of a visit count once; visits without a
    visitor id are left out.

    Visits are sorted over all partitions, so one visitor's many visits are spread
    over tasks. The first visit of a partition follows the last one of the
    partition before it.
    """
    visits = (
        sessions.where(F.col("fullVisitorId").isNotNull())
        .groupBy("visitId").agg(F.min(F.struct("fullVisitorId", "visitStartTime")).alias("v")).select("v.*")
    )
    tagged = tag_sorted(visits, [F.col("fullVisitorId"), F.col("visitStartTime")])
    visit = F.struct("fullVisitorId", "visitStartTime")
    last = tagged.groupBy(F.col(PID).alias("_p")).agg(F.max_by(visit, IDX).alias("_last"))
    carried = last.select("_p", F.lag("_last").over(Window.orderBy("_p")).alias("_carried"))  # a row per partition
    before = F.lag(visit).over(Window.partitionBy(PID).orderBy(IDX))
    pairs = join_small(tagged.withColumn("_before", before), carried, F.col(PID) == F.col("_p"))
    pairs = pairs.withColumn("_before", F.coalesce("_before", "_carried")).where("_before.fullVisitorId = fullVisitorId")
    away = F.floor((F.col("visitStartTime") - F.col("_before.visitStartTime")) / 3600).cast("long")
    counted = pairs.groupBy(bucket(local_seconds("visitStartTime", tz), "day").alias("_b"), away.alias("hours")).agg(F.count(F.lit(1)).alias("intervals"))
    return counted.select(bucket_key(F.col("_b"), "day").alias("date"), "hours", "intervals")


def count_sessions(
    sessions: DataFrame,
    grain: str,
    dimension: str | None = None,
    day: str | None = None,
    tz: str = PACIFIC,
    count_name: str | None = None,
) -> DataFrame:
    """Sessions per local ``grain`` key (``minute``, ``hour``, ``day`` or
    ``hour_of_day``), optionally split by a dimension and limited to one day.

    Columns: ``time``, the dimension if given, then ``visits`` (no dimension)
    or ``count``.
    """
    facts = _on_day(as_facts(sessions, tz), day, tz)
    keys = [bucket(F.col("local_s"), grain).alias("_b")]
    dims = []
    if dimension is not None:
        keys.append(F.col(dimension).alias(DIMENSIONS[dimension]))
        dims.append(DIMENSIONS[dimension])
    name = count_name or ("visits" if dimension is None else "count")
    counted = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return counted.select(bucket_key(F.col("_b"), grain).alias("time"), *dims, name)


def count_visitors(
    sessions: DataFrame, grain: str, day: str | None = None, tz: str = PACIFIC
) -> DataFrame:
    """Exact distinct visitors per local ``grain`` key: ``time, visitors``.

    Ids compare exactly (case, space, leading zeros); all null ids together
    count as one visitor.
    """
    facts = _on_day(as_facts(sessions, tz), day, tz)
    counted = facts.groupBy(bucket(F.col("local_s"), grain).alias("_b")).agg(
        fields.distinct_visitors("visitorId").alias("visitors")
    )
    return counted.select(bucket_key(F.col("_b"), grain).alias("time"), "visitors")


def approx_visitors(
    sessions: DataFrame, grain: str = "hour", lg_k: int = 14, tz: str = PACIFIC
) -> DataFrame:
    """Estimated distinct visitors per local ``grain`` key: ``time, visitors``.

    For ranges where exact distinct counts are too costly: each group keeps a
    sketch of bounded size instead of every id it has seen.
    """
    facts = as_facts(sessions, tz)
    counted = facts.groupBy(bucket(F.col("local_s"), grain).alias("_b")).agg(
        fields.approx_distinct_visitors("visitorId", lg_k).alias("visitors")
    )
    return counted.select(bucket_key(F.col("_b"), grain).alias("time"), "visitors")


def visits_per_hour(sessions: DataFrame, day: str, tz: str = PACIFIC) -> DataFrame:
    """Sessions started in each local hour of report day ``day``."""
    return count_sessions(sessions, "hour", day=day, tz=tz)


def visitors_per_hour(sessions: DataFrame, day: str, tz: str = PACIFIC) -> DataFrame:
    """Distinct visitors in each local hour of report day ``day``."""
    return count_visitors(sessions, "hour", day=day, tz=tz)


def hourly_visit_pattern(sessions: DataFrame, tz: str = PACIFIC) -> DataFrame:
    """Total (not mean) sessions per local hour of day, ``00`` to ``23``."""
    return count_sessions(sessions, "hour_of_day", tz=tz)


def average_duration(sessions: DataFrame, grain: str = "day", tz: str = PACIFIC) -> DataFrame:
    """Mean session length in seconds per local ``grain``: ``time, duration``.

    The length of a session is the recorded time of its last hit. Sessions
    with null or empty hits, a null last time or a zero last time are left
    out. The mean is ``sum(ms) / 1000 / count`` in that order, as a double.
    """
    facts = as_facts(sessions, tz)
    kept = facts.where(F.col("last_hit_ms").isNotNull() & (F.col("last_hit_ms") != 0))
    means = kept.groupBy(bucket(F.col("local_s"), grain).alias("_b")).agg(
        (F.sum("last_hit_ms").cast("double") / F.lit(1000.0) / F.count(F.lit(1))).alias(
            "duration"
        )
    )
    return means.select(bucket_key(F.col("_b"), grain).alias("time"), "duration")


def _page_paths(sessions: DataFrame, tz: str) -> DataFrame:
    """(day number, pages) per session, from nested sessions or a frame with
    ``pages`` and ``local_s``.
    """
    if "pages" in sessions.columns and "local_s" in sessions.columns:
        return sessions.select(bucket(F.col("local_s"), "day").alias("_d"), "pages")
    return sessions.select(
        bucket(local_seconds("visitStartTime", tz), "day").alias("_d"),
        F.col("hits.page.pagePath").alias("pages"),
    )


def page_hits_per_day(sessions: DataFrame, tz: str = PACIFIC) -> DataFrame:
    """Hits per local start day and page path: ``date, pagePath, count``.

    Every hit counts, of any type and repeats included, on the day its
    session started. Paths are kept exactly, query strings included.
    """
    counted = (
        _page_paths(sessions, tz)
        .select("_d", F.explode("pages").alias("pagePath"))
        .groupBy("_d", "pagePath")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counted.select(bucket_key(F.col("_d"), "day").alias("date"), "pagePath", "count")


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence,
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, with a 1-based rank.

    ``row_number() <= n`` is planned as a ``WindowGroupLimit``: each task keeps
    at most ``n`` rows per group before the shuffle, so a group's full row
    set is never gathered in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn(rank_name, F.row_number().over(w).cast("long"))
        .where(F.col(rank_name) <= n)
    )


def top_pages_per_day(sessions: DataFrame, n: int = 10, tz: str = PACIFIC) -> DataFrame:
    """The ``n`` most-hit pages of each local day: ``date (date), pagePath,
    count, rank``. Ties go by path ascending in binary order, null first, and
    ranks are distinct.
    """
    hits = page_hits_per_day(sessions, tz)
    ranked = top_per_group(
        hits, ["date"], [F.col("count").desc(), F.col("pagePath").asc_nulls_first()], n
    )
    return ranked.select(
        F.to_date(F.col("date"), "yyyyMMdd").alias("date"), "pagePath", "count", "rank"
    )


def country_day_pivot(sessions: DataFrame, days: Sequence[str], tz: str = PACIFIC) -> DataFrame:
    """Country x local day matrix of session counts, one column per day of
    ``days`` in that order; empty cells are null.

    The day list is given, so the pivot needs no pass to find its columns,
    and the epoch range of the list is pushed to the scan.
    """
    facts = as_facts(sessions, tz).where(on_local_days("visitStartTime", days, tz))
    numbers = [day_number(d) for d in days]
    pivoted = (
        facts.select("country", bucket(F.col("local_s"), "day").alias("_d"))
        .groupBy("country")
        .pivot("_d", numbers)
        .agg(F.count(F.lit(1)))
    )
    return pivoted.select(
        "country", *[F.col(f"`{n}`").cast("long").alias(d) for n, d in zip(numbers, days)]
    )


def dimension_series(report: DataFrame, dimension: str, value: str = "count") -> DataFrame:
    """One row per dimension value: its ``(time, value)`` points in time order.

    The input is already aggregated, so each series holds at most one point
    per time key.
    """
    points = F.sort_array(F.collect_list(F.struct(F.col("time"), F.col(value))))
    return report.groupBy(dimension).agg(points.alias("points"))


def exit_pages_per_day(sessions: DataFrame, tz: str = PACIFIC) -> DataFrame:
    """Sessions per local start day by the page of their last hit (as
    recorded): ``date, pagePath, sessions``. Sessions without hits are left
    out; a null path is its own group.
    """
    exits = sessions.where(fields.hit_count() > 0).select(
        bucket(local_seconds("visitStartTime", tz), "day").alias("_d"),
        F.try_element_at(F.col("hits"), F.lit(-1)).getField("page").getField("pagePath").alias("pagePath"),
    )
    counted = exits.groupBy("_d", "pagePath").agg(F.count(F.lit(1)).alias("sessions"))
    return counted.select(bucket_key(F.col("_d"), "day").alias("date"), "pagePath", "sessions")


def bounce_rate_per_day(sessions: DataFrame, tz: str = PACIFIC) -> DataFrame:
    """Per local day and landing page: sessions with hits, bounces (sessions
    with exactly one hit) and their share: ``date, target, sessions, bounces,
    bounce_rate``.
    """
    facts = as_facts(sessions, tz).where(F.col("hit_count") > 0)
    counted = facts.groupBy(bucket(F.col("local_s"), "day").alias("_d"), "target").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("hit_count") == 1, 1)).alias("bounces"),
    )
    return counted.select(
        bucket_key(F.col("_d"), "day").alias("date"),
        "target",
        "sessions",
        "bounces",
        (F.col("bounces").cast("double") / F.col("sessions")).alias("bounce_rate"),
    )


def audience_cube(sessions: DataFrame, tz: str = PACIFIC) -> DataFrame:
    """Visits and distinct visitors for every combination of local day, country, browser and
    operating system, with all subtotals: ``grouped`` (the dimensions that a row is for,
    joined by commas), ``date, country, browser, os, visits, visitors``. Dimensions that a
    row isn't for are null; a null value of one it is for is a group of its own.

    Visits are first combined per visitor and full combination and dealt by visitor. A
    visitor's rows are then sorted in six orders, which show for every subset where its
    values are new for the visitor, so visitors are told apart without a copy of each row
    per subtotal. Subtotals are taken from the counts of the full combinations.
    """
    dims = ["date", "country", "browser", "os"]
    combined = sessions.groupBy(
        bucket(local_seconds("visitStartTime", tz), "day").alias("date"),
        F.col("geoNetwork.country").alias("country"),
        F.col("device.browser").alias("browser"),
        F.col("device.operatingSystem").alias("os"),
        F.col("fullVisitorId").alias("visitor"),
    ).agg(F.count(F.lit(1)).alias("n"))
    # A set number of tasks: joined to larger ones, each would hold six larger sorts.
    tasks = int(sessions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marked = combined.repartition(tasks, "visitor")
    is_new = {}
    for i, order in enumerate(CUBE_ORDERS):
        before = F.lag(F.struct(*order)).over(Window.partitionBy("visitor").orderBy(*order))
        # How many leading values are those of the visitor's row before; -1 without one.
        same = F.when(F.col("_before").isNull(), -1)
        for k, d in enumerate(order):
            same = same.when(~F.col(d).eqNullSafe(F.col(f"_before.{d}")), k)
        marked = marked.withColumn("_before", before).withColumn(f"_same{i}", same.otherwise(len(order))).drop("_before")
        for k in range(len(order) + 1):
            is_new.setdefault(frozenset(order[:k]), F.col(f"_same{i}") < k)
    subsets = [s for size in range(len(dims) + 1) for s in combinations(dims, size)]
    visitors = [F.count_if(is_new[frozenset(s)]).alias(f"visitors{i}") for i, s in enumerate(subsets)]
    full = marked.groupBy(*dims).agg(F.sum("n").alias("visits"), *visitors)
    totals = F.array(*[
        F.struct(
            F.lit(",".join(subset)).alias("grouped"),
            *[(F.col(d) if d in subset else F.lit(None).cast("long" if d == "date" else "string")).alias(d) for d in dims],
            F.col(f"visitors{i}").alias("visitors"),
        )
        for i, subset in enumerate(subsets)
    ])
    spread = full.select("visits", F.explode(totals).alias("of")).select("visits", "of.*")
    counted = spread.groupBy("grouped", *dims).agg(F.sum("visits").alias("visits"), F.sum("visitors").alias("visitors"))
    return counted.withColumn("date", bucket_key(F.col("date"), "day"))
