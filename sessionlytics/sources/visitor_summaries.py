"""Stored summaries of visitors, which answer how many different visitors came in any range
of local hours without reading sessions again.

A summary is a sketch of the visitor ids of one local hour. Sketches of several hours
merge into that of all of them, so visitors who came in several count once. Their size is
fixed (16 kB at most), whatever the number of sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlytics.functions.timekeys import PACIFIC, bucket, bucket_key, local_seconds
from sessionlytics.sources.workdir import path_exists

# Estimates are within 1 % of the exact number in two of three cases.
LG_K = 14
_SCHEMA = "hour bigint, visitors binary"


class VisitorSummaries:
    """The summaries in the folder ``root``, on any Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str, tz: str = PACIFIC):
        self.spark, self.root, self.tz = spark, root, tz

    def add(self, sessions: DataFrame) -> None:
        """Add sessions to the summaries; stored ones are not read. Adding a session again
        changes no estimate. Null visitor ids together count as one visitor.
        """
        # Sketches skip the empty text, so each id gets a letter before it.
        visitor = F.coalesce(F.concat(F.lit("v"), "fullVisitorId"), F.lit("none"))
        hour = bucket(local_seconds("visitStartTime", self.tz), "hour")
        summaries = sessions.groupBy(hour.alias("hour")).agg(F.hll_sketch_agg(visitor, LG_K).alias("visitors"))
        summaries.where("hour IS NOT NULL").write.mode("append").parquet(self.root)

    def read(self) -> DataFrame:
        """``hour`` (hours of local time since 1970) and ``visitors`` (a sketch); an hour has
        a row for each addition.
        """
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(self.root)

    def visitors(self, first_hour: str, last_hour: str) -> int:
        """Estimated different visitors from ``first_hour`` to ``last_hour`` (``yyyyMMddHH``),
        both included.
        """
        chosen = self.read().where(bucket_key(F.col("hour"), "hour").between(first_hour, last_hour))
        return chosen.agg(_estimate()).first()[0] or 0

    def active_visitors(self, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
        """``date, days, visitors``: for each day with sessions, the estimated different
        visitors of the last ``days`` calendar days, that day included.
        """
        day = F.floor(F.col("hour") / 24).cast("long")
        days = self.read().groupBy(day.alias("day")).agg(F.hll_union_agg("visitors").alias("visitors"))
        # A day counts for itself and for the following days of each span.
        counts_for = [F.struct((F.col("day") + later).alias("date"), F.lit(n).alias("days")) for n in spans for later in range(n)]
        merged = days.select(F.explode(F.array(*counts_for)).alias("of"), "visitors").groupBy("of").agg(_estimate().alias("visitors"))
        merged = merged.join(days.select(F.col("day").alias("seen")), F.col("of.date") == F.col("seen"), "left_semi")
        return merged.select(bucket_key(F.col("of.date"), "day").alias("date"), F.col("of.days").alias("days"), "visitors")


def _estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("visitors"))
