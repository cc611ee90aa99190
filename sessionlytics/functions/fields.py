"""Per-session fields derived from the nested session columns.

All are built-in column expressions, so they stay inside whole-stage code
generation and never move rows into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written for a session whose traffic source is null.
NULL_SOURCE_LABEL = "None"


def hit_count() -> Column:
    """Number of hits; 0 for a null or empty array."""
    # The size of the page paths, so that a scan reads no other field of the hits.
    paths = F.col("hits.page.pagePath")
    return F.when(paths.isNull(), 0).otherwise(F.size(paths)).cast("int")


def last_hit_ms() -> Column:
    """``time`` of the last element of ``hits`` as recorded (not the largest).

    Null when hits is null or empty or the last time is null. ``try_element_at``
    gives null on an empty array where ``element_at`` raises under ANSI mode.
    """
    return F.try_element_at(F.col("hits"), F.lit(-1)).getField("time")


def landing_page() -> Column:
    """``pagePath`` of the first hit; null when hits is null or empty."""
    return F.try_element_at(F.col("hits.page.pagePath"), F.lit(1))


def source_label() -> Column:
    """Referral source label: ``source`` followed directly by ``referralPath``,
    or ``source`` alone when the path is null or exactly ``/``. A null source
    is written ``None``. Text is kept exactly.
    """
    source = F.coalesce(F.col("trafficSource.source"), F.lit(NULL_SOURCE_LABEL))
    path = F.col("trafficSource.referralPath")
    return F.when(path.isNull() | (path == F.lit("/")), source).otherwise(
        F.concat(source, path)
    )


def distinct_visitors(visitor: Column | str = "visitorId") -> Column:
    """Exact distinct visitor ids, all null ids together counting as one.

    ``count_distinct`` skips nulls, so one is added when the group has any.
    Spark plans this as a two-level aggregate with map-side combine.
    """
    v = F.col(visitor) if isinstance(visitor, str) else visitor
    return (
        F.count_distinct(v) + F.max(v.isNull()).cast("long")
    ).cast("long")


def approx_distinct_visitors(visitor: Column | str = "visitorId", lg_k: int = 14) -> Column:
    """Estimated distinct visitor ids, all null ids together counting as one.

    Uses the DataSketches HLL sketch: it counts exactly while a group is
    small (coupon list and set modes), so small groups carry no estimation
    error, and switches to a fixed-size HLL (relative error about
    1.04 / sqrt(2^lg_k), 0.8% at the default) for large ones. Sketches merge
    map-side, so a group's state never grows with its number of sessions.
    Sketches skip the empty text, so each id gets a letter before it.
    """
    v = F.col(visitor) if isinstance(visitor, str) else visitor
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), v.cast("string")), lg_k))
    return (estimate + F.max(v.isNull()).cast("long")).cast("long")
