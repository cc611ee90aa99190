"""Estimates about single visitors from what they and others have done."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlytics.functions.timekeys import PACIFIC, bucket, day_number, local_seconds
from sessionlytics.sources.workdir import join_small, stored

# Visitors of a wider group that count as much as the estimate of a narrower one.
PRIOR_VISITORS = 10


def visitor_histories(sessions: DataFrame, cut: str, days: int = 7, tz: str = PACIFIC) -> DataFrame:
    """Visitors seen before local day ``cut``: ``visitorId``, their ``visits`` until then,
    ``away`` (days since the last one) and whether they ``returned`` within ``days`` local
    days from the cut. Copies of a visit count once; visits without a visitor id are left out.
    """
    first = day_number(cut)
    day = bucket(local_seconds("visitStartTime", tz), "day")
    visits = sessions.where("fullVisitorId IS NOT NULL").groupBy("visitId").agg(F.min(F.struct("fullVisitorId", day.alias("day"))).alias("v"))
    before = F.col("v.day") < first
    found = visits.groupBy(F.col("v.fullVisitorId").alias("visitorId")).agg(
        F.count_if(before).alias("visits"),
        (first - F.max(F.when(before, F.col("v.day")))).alias("away"),
        F.coalesce(F.bool_or(F.col("v.day").between(first, first + days - 1)), F.lit(False)).alias("returned"),
    )
    return found.where("visits > 0")


def return_chances(histories: DataFrame) -> DataFrame:
    """``visitorId, returned, chance`` for rows of :func:`visitor_histories`.

    A visitor's chance is the share of returning ones among the other visitors who came
    about as often and have been away about as long. Few such visitors say little, so their
    share is drawn towards that of all who came as often, and this one towards that of
    everybody. The visitor's own return is taken out of every share.
    """
    seen = stored(
        histories.select(
            "visitorId", "returned", F.col("returned").cast("int").alias("own"),
            F.floor(2 * F.log2("visits")).alias("often"), F.floor(F.log2("away")).alias("long"),
        ),
        "visitor-histories",
    )
    groups = seen.groupBy("often", "long").agg(F.count(F.lit(1)).alias("n0"), F.sum("own").alias("r0"))
    # A few dozen groups, whatever the number of visitors.
    for level, keys in ((1, ["often"]), (2, [])):
        wider = Window.partitionBy(*keys)
        groups = groups.withColumns({f"n{level}": F.sum("n0").over(wider), f"r{level}": F.sum("r0").over(wider)})
    placed = join_small(seen, groups, ["often", "long"])
    chance = F.coalesce(F.try_divide(F.col("r2") - F.col("own"), F.col("n2") - 1), F.lit(0.5))
    for level in (1, 0):
        others, back = F.col(f"n{level}") - 1, F.col(f"r{level}") - F.col("own")
        chance = (back + PRIOR_VISITORS * chance) / (others + PRIOR_VISITORS)
    return placed.select("visitorId", "returned", chance.alias("chance"))


def chance_errors(chances: DataFrame) -> DataFrame:
    """Mean squared difference from what happened: ``of_chance``, and ``of_share`` if every
    visitor got the overall share of returning ones.
    """
    own = F.col("returned").cast("double")
    return chances.agg(F.avg((F.col("chance") - own) ** 2).alias("of_chance"), (F.avg(own) * (1 - F.avg(own))).alias("of_share"))
