"""Jobs over daily export lines: loading a date range, the daily and range
report jobs, re-sorting, sampling and topic backfill.

Lines come from a stored line table (``session_lines.parquet``: path,
line_no, line) or from the files themselves through
:func:`sessionlytics.sources.exports.read_export_files`; both give the
same rows. Outputs go under ``out_root``, by default a new folder under the
session's shared checkpoint directory.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sessionlytics.functions.fields import hit_count
from sessionlytics.functions.timekeys import PACIFIC, on_local_days
from sessionlytics.operators import lines as line_ops
from sessionlytics.operators import referrals, reports
from sessionlytics.operators.sessions import session_facts
from sessionlytics.plans.reports import FIRST_DAY, LAST_DAY, REPORT_DAY, read_table
from sessionlytics.sources import reports as report_files
from sessionlytics.sources.exports import write_line_files
from sessionlytics.sources.session_table import SessionTable
from sessionlytics.sources.workdir import new_run_dir, path_exists, reliable_checkpoint, stored

log = logging.getLogger(__name__)

SCAN_START, SCAN_STOP = "20241101", "20241107"


def session_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "session_lines")


@dataclass
class LoadResult:
    """Typed sessions of a date range, and what was rejected on the way."""

    sessions: DataFrame
    quarantine_path: str
    rejected: int


def counting_rejected(parsed: DataFrame, seen: Observation) -> DataFrame:
    """``parsed``, with the number of its rejected lines observed as ``n``."""
    return parsed.observe(seen, F.count_if(F.col("reason").isNotNull()).alias("n"))


def _stored_facts(parsed: DataFrame, purpose: str, build) -> DataFrame:
    """What ``build`` makes of the valid sessions, stored once. The number of rejected
    lines is logged.
    """
    left_out = Observation("left_out")
    facts = stored(build(line_ops.valid_sessions(counting_rejected(parsed, left_out), keep=())), purpose)
    log.info("left out %d invalid or empty lines", int(left_out.get["n"]))
    return facts


def load_date_range(
    lines: DataFrame, start: str, stop: str, quarantine_path: str
) -> LoadResult:
    """Parse the lines of the files dated ``start..stop`` (inclusive).

    The parsed lines are checkpointed once, so the input is read and parsed
    a single time; rejected lines are written to ``quarantine_path`` with
    their reason while their number is observed in the same pass.
    """
    parsed = line_ops.parse_lines(line_ops.select_files(lines, start, stop)).drop("trimmed")
    # Of valid lines only the typed columns are stored, of rejected ones the text.
    parsed = reliable_checkpoint(parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))))
    seen = Observation("rejected_lines")
    rejected = line_ops.rejected_lines(parsed).observe(seen, F.count(F.lit(1)).alias("n"))
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    n_rejected = int(seen.get["n"])
    log.info("rejected %d lines of files dated %s..%s", n_rejected, start, stop)
    return LoadResult(line_ops.valid_sessions(parsed), quarantine_path, n_rejected)


def scan_date_range(spark, tables_dir, start=SCAN_START, stop=SCAN_STOP, out_root=None):
    """Typed sessions (with path and line_no) of the files dated start..stop."""
    root = out_root or new_run_dir(spark, "scan")
    return load_date_range(
        session_lines(spark, tables_dir), start, stop, f"{root}/quarantine"
    ).sessions


def validate_session_lines(spark, tables_dir, out_root=None):
    """Quarantine table of every line that cannot become a session, with its
    reason; written as Parquet and returned as read back.
    """
    root = out_root or new_run_dir(spark, "quarantine")
    parsed = line_ops.parse_lines(session_lines(spark, tables_dir))
    line_ops.rejected_lines(parsed).write.mode("errorifexists").parquet(root)
    return spark.read.parquet(root)


def sessions_per_stored_day(table: SessionTable) -> DataFrame:
    """``day, sessions, late, hits`` of each day in the table; late sessions come from files
    dated after their day.
    """
    late = F.count_if(line_ops.file_day(F.col("path")) > F.col("day"))
    return table.read().groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"), late.alias("late"), F.sum(hit_count()).alias("hits")
    )


def load_session_table(spark, tables_dir, out_root=None, first_stop="20241102"):
    """The load job, run twice: files dated up to ``first_stop``, then all files, of which
    it takes the new ones. Returns the number of sessions, late ones and hits per day.
    """
    table = SessionTable(spark, out_root or new_run_dir(spark, "session-table"))
    for stop in (first_stop, "99999999"):
        table.load(line_ops.select_files(session_lines(spark, tables_dir), "00000000", stop))
    return sessions_per_stored_day(table)


def sort_sessions_by_time(spark, tables_dir, out_root=None):
    """Valid lines of every file ordered by visit start time; also written as
    one sorted text file per input file. The number of lines left out is
    logged.
    """
    root = out_root or new_run_dir(spark, "sorted")
    parsed = line_ops.parse_lines(session_lines(spark, tables_dir))
    left_out = Observation("left_out")
    counted = counting_rejected(parsed, left_out)
    # Stored before the sort, which reads its input twice.
    counted = reliable_checkpoint(counted.select("path", "visitStartTime", "trimmed", "reason"))
    tagged = line_ops.sorted_valid_lines(counted)
    log.info("left out %d invalid or empty lines", int(left_out.get["n"]))
    write_line_files(tagged, root, ["visitStartTime", "line"])
    return line_ops.sort_by_start_time(counted, tagged)


def systematic_sample(spark, tables_dir, n=100, out_root=None):
    """Every n-th line of each file, unchanged; also written as one
    text file per input file.
    """
    root = out_root or new_run_dir(spark, "sample")
    sample = line_ops.systematic_sample(session_lines(spark, tables_dir), n)
    write_line_files(sample, root, ["line_no"])
    return sample


def publish_sessions(
    spark,
    tables_dir,
    start=FIRST_DAY,
    stop=LAST_DAY,
    topic="topic1",
    sink_format="parquet",
    sink_options=None,
):
    """Backfill: one topic message per valid line of the files dated
    start..stop, value = the original line bytes, timestamp = visit start.

    ``sink_format="kafka"`` with ``kafka.bootstrap.servers`` in
    ``sink_options`` publishes to a broker (Spark's Kafka sink sets the record
    time itself); the default writes the messages as a Parquet topic folder
    under the shared checkpoint directory. The number of skipped lines is
    logged.
    """
    parsed = line_ops.parse_lines(line_ops.select_files(session_lines(spark, tables_dir), start, stop))
    skipped = Observation("skipped_lines")
    counted = counting_rejected(parsed, skipped)
    messages = line_ops.session_messages(counted)
    if sink_format == "kafka":
        (
            messages.select(F.lit(topic).alias("topic"), "value")
            .write.format("kafka")
            .options(**(sink_options or {}))
            .save()
        )
        log.info("skipped %d lines", int(skipped.get["n"]))
        return messages
    opts = dict(sink_options or {})
    path = opts.pop("path", None) or f"{new_run_dir(spark, 'topics')}/{topic}"
    messages.withColumn("topic", F.lit(topic)).write.options(**opts).format(sink_format).save(path)
    log.info("skipped %d lines", int(skipped.get["n"]))
    return spark.read.format(sink_format).load(path).select("path", "line_no", "value", "timestamp")


def _refuse_existing(spark: SparkSession, paths: list[str]) -> None:
    existing = [p for p in paths if path_exists(spark, p)]
    if existing:
        raise FileExistsError(f"outputs already exist (pass overwrite=True): {existing}")


def _summary(rows: list[tuple[str, DataFrame, str | None]]) -> DataFrame:
    """``report, rows, total`` from the written reports read back."""
    parts = []
    for name, df, total_col in rows:
        total = F.sum(total_col).cast("long") if total_col else F.lit(None).cast("long")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), total.alias("total")).select(
                F.lit(name).alias("report"), "rows", "total"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_reports(
    spark,
    tables_dir,
    start=FIRST_DAY,
    stop=REPORT_DAY,
    out_root=None,
    overwrite=False,
    tz=PACIFIC,
    lines: DataFrame | None = None,
):
    """The daily job: visits per hour, visitors per hour and the referral flow
    of report day ``stop``, from the export files dated start..stop.

    Writes ``visit_per_hour<stop>/`` and ``visitor_per_hour<stop>/`` (one CSV
    each) and ``referral_path<stop>.json``. The day's sessions are parsed
    and stored once and feed all three reports. Returns ``report, rows,
    total`` per written report.
    """
    root = out_root or new_run_dir(spark, "daily")
    outputs = [
        report_files.report_dir(root, "visit_per_hour", stop),
        report_files.report_dir(root, "visitor_per_hour", stop),
        report_files.flow_path(root, stop),
    ]
    if not overwrite:
        _refuse_existing(spark, outputs)
    src = lines if lines is not None else session_lines(spark, tables_dir)
    parsed = line_ops.parse_lines(line_ops.select_files(src, start, stop))
    # Only what the three reports read; text keys are made after aggregation.
    facts = _stored_facts(
        parsed, "daily-sessions",
        lambda sessions: session_facts(sessions.where(on_local_days("visitStartTime", [stop], tz)), tz).select(
            "visitStartTime", "local_s", "visitorId", "target", "source", "hit_count"
        ),
    )

    report_files.write_report_csv(
        reports.count_sessions(facts, "hour", tz=tz), root, "visit_per_hour", stop, overwrite
    )
    report_files.write_report_csv(
        reports.count_visitors(facts, "hour", tz=tz), root, "visitor_per_hour", stop, overwrite
    )
    report_files.write_flow_json(referrals.referral_flow_document(facts, stop, tz=tz), root, stop, overwrite)

    links = report_files.read_flow_json(spark, root, stop).select(F.explode("links").alias("l"))
    return _summary(
        [
            ("visit_per_hour", report_files.read_report_csv(spark, root, "visit_per_hour", stop), "visits"),
            ("visitor_per_hour", report_files.read_report_csv(spark, root, "visitor_per_hour", stop), "visitors"),
            ("referral_path", links.select("l.value"), "value"),
        ],
    )


MONTHLY_REPORTS = [
    "hourly_visit_pattern",
    "popular_os",
    "popular_browser",
    "country_dist",
    "average_visit_duration",
    "popular_page",
]


def monthly_reports(
    spark,
    tables_dir,
    start=FIRST_DAY,
    stop=LAST_DAY,
    out_root=None,
    overwrite=False,
    tz=PACIFIC,
    lines: DataFrame | None = None,
):
    """The range job: six reports over every session loaded from the files
    dated start..stop (not only the stop day): hour of day, OS, browser,
    country, mean duration and page hits, each written to ``<name><stop>/``.

    The loaded sessions are narrowed to the columns the reports use
    (including the page paths of their hits) and stored once, so each report
    reads its own columns.
    Returns ``report, rows, total`` per written report.
    """
    root = out_root or new_run_dir(spark, "monthly")
    if not overwrite:
        _refuse_existing(spark, [report_files.report_dir(root, n, stop) for n in MONTHLY_REPORTS])
    src = lines if lines is not None else session_lines(spark, tables_dir)
    parsed = line_ops.parse_lines(line_ops.select_files(src, start, stop))
    # Only what the six reports read; text keys are made after aggregation.
    facts = _stored_facts(
        parsed, "range-sessions",
        lambda sessions: session_facts(sessions, tz, with_pages=True).select(
            "visitStartTime", "local_s", "visitorId", "os", "browser", "country",
            "last_hit_ms", "pages",
        ),
    )

    built = {
        "hourly_visit_pattern": (reports.hourly_visit_pattern(facts, tz), "visits"),
        "popular_os": (reports.count_sessions(facts, "day", "os", tz=tz), "count"),
        "popular_browser": (reports.count_sessions(facts, "day", "browser", tz=tz), "count"),
        "country_dist": (reports.count_sessions(facts, "day", "country", tz=tz), "count"),
        "average_visit_duration": (reports.average_duration(facts, "day", tz), None),
        "popular_page": (reports.page_hits_per_day(facts, tz), "count"),
    }
    for name, (df, _) in built.items():
        report_files.write_report_csv(df, root, name, stop, overwrite)
    return _summary(
        [
            (name, report_files.read_report_csv(spark, root, name, stop), total)
            for name, (_, total) in built.items()
        ],
    )
