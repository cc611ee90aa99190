"""Jobs that keep stored reports and stores right after the fact: reports of past days
that late files change, and visitors who ask to be erased.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlytics.functions import fields
from sessionlytics.functions.timekeys import PACIFIC, bucket, bucket_key, local_seconds
from sessionlytics.operators import lines as line_ops
from sessionlytics.plans.exports import session_lines
from sessionlytics.plans.reports import web_sessions
from sessionlytics.sources.erasure import erase
from sessionlytics.sources.reports import write_report_csv
from sessionlytics.sources.session_table import SessionTable
from sessionlytics.sources.workdir import list_dirs, new_run_dir, stored

log = logging.getLogger(__name__)

# The visitor that the shop's own monitoring visits as.
MONITORING_VISITOR = "7305519264418820035"

_REVISION = "number int, file_date string, day string, time string, visits long, visitors long"


class HourlyReports:
    """``visit_per_hour<day>`` and ``visitor_per_hour<day>`` of every local day, kept up to
    date in the folder ``root`` while export files arrive.

        <root>/sessions                the session table that the files are added to
        <root>/visit_per_hour<day>     a day's report as it stands
        <root>/revisions/<n>-<id>      the reports written after the n-th load; written last

    A run that stops halfway leaves its load without a revision. Run again with the same
    files, it loads nothing twice and writes the reports of that load.
    """

    def __init__(self, spark: SparkSession, root: str, tz: str = PACIFIC):
        self.spark, self.root, self.tz = spark, root.rstrip("/"), tz
        self.table = SessionTable(spark, f"{self.root}/sessions", tz)

    def _revisions(self) -> dict[str, int]:
        """Each finished revision's folder and the number of the last load it covers."""
        folders = list_dirs(self.spark, f"{self.root}/revisions")
        return {name: int(name.split("-")[0]) for name, done in folders if done}

    def add(self, lines: DataFrame, file_date: str, next_date: str | None = None) -> list[str]:
        """Load ``lines``, all files of ``file_date``, and write the reports of the days that
        they add sessions to, and of days before the next files' date that have none yet.
        Days from ``next_date`` on wait for their own files. Returns the days written.
        """
        self.table.load(lines)
        days_of = self.table.days_of_loads()
        covered = max(self._revisions().values(), default=0)
        if max(days_of, default=0) <= covered:
            return []
        touched = {day for number, days in days_of.items() if number > covered for day in days}
        waiting = {day for days in days_of.values() for day in days if day >= file_date}
        due = sorted(day for day in touched | waiting if next_date is None or day < next_date)
        # At most 24 rows for each day.
        hours = stored(self._hours(due), "hourly-reports")
        for day in due:
            of_day = hours.where(F.col("day") == day).coalesce(1)
            for name, column in (("visit_per_hour", "visits"), ("visitor_per_hour", "visitors")):
                write_report_csv(of_day.select("time", column), self.root, name, day, overwrite=True, single_file=False)
        number = max(days_of)
        revision = hours.select(F.lit(number).alias("number"), F.lit(file_date).alias("file_date"), "*")
        revision.coalesce(1).write.parquet(f"{self.root}/revisions/{number:08d}-{uuid.uuid4().hex}")
        log.info("files of %s: wrote the hourly reports of %s", file_date, ", ".join(due) or "no day")
        return due

    def _hours(self, days: Sequence[str]) -> DataFrame:
        hour = bucket(local_seconds("visitStartTime", self.tz), "hour")
        counted = self.table.read(days).groupBy("day", hour.alias("_h")).agg(
            F.count(F.lit(1)).alias("visits"), fields.distinct_visitors("fullVisitorId").alias("visitors")
        )
        return counted.select("day", bucket_key(F.col("_h"), "hour").alias("time"), "visits", "visitors")

    def changes(self) -> DataFrame:
        """``time, first_visits, visits, first_visitors, visitors`` of every hour: what its
        day's report said once all files dated up to that day were in (0 if the hour was not
        in it), and what it says now.
        """
        folders = [f"{self.root}/revisions/{name}" for name in self._revisions()]
        written = self.spark.read.schema(_REVISION).parquet(*folders) if folders else self.spark.createDataFrame([], _REVISION)
        # Files of a later date make a correction.
        first = F.col("file_date") <= F.col("day")
        return written.groupBy("time").agg(
            *[
                column
                for name in ("visits", "visitors")
                for column in (
                    F.coalesce(F.max(F.when(first, F.col(name))), F.lit(0)).alias(f"first_{name}"),
                    F.max_by(name, "number").alias(name),
                )
            ]
        )


def revise_daily_reports(spark, tables_dir, out_root=None):
    """The correction job, run for each date's export files as they arrive. Returns every
    hour's visits and visitors as first written and as they finally stand.
    """
    reports = HourlyReports(spark, out_root or new_run_dir(spark, "hourly-reports"))
    # Laid out by date once, so that each run reads its own files only.
    arrivals = new_run_dir(spark, "arrivals")
    lines = session_lines(spark, tables_dir)
    dated = lines.withColumn("file_date", line_ops.file_day(F.col("path"))).where("file_date IS NOT NULL")
    dated.hint("rebalance", "file_date").write.partitionBy("file_date").parquet(arrivals)
    dates = sorted(name.removeprefix("file_date=") for name, _ in list_dirs(spark, arrivals) if name.startswith("file_date="))
    for date, next_date in zip(dates, [*dates[1:], None]):
        reports.add(spark.read.schema(lines.schema).parquet(f"{arrivals}/file_date={date}"), date, next_date)
    return reports.changes()


def erase_visitors(spark, tables_dir, ids=(MONITORING_VISITOR,), out_root=None):
    """Erase all sessions of the visitors ``ids`` from the session table, kept in parts by
    export date, and from the export lines, kept in parts by file. Returns ``store, part,
    removed, kept`` for every part.
    """
    root = out_root or new_run_dir(spark, "erasure")
    theirs = F.coalesce(F.col("fullVisitorId").isin(list(ids)), F.lit(False))
    sessions = erase(web_sessions(spark, tables_dir).withColumn("theirs", theirs), "date", f"{root}/web_sessions")
    lines = erase(line_ops.lines_of_visitors(session_lines(spark, tables_dir), ids), "path", f"{root}/session_lines", ["line_no"])
    named = [e.parts().select(F.lit(name).alias("store"), "*") for name, e in (("web_sessions", sessions), ("session_lines", lines))]
    return named[0].unionByName(named[1])
