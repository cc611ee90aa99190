"""Report jobs over a folder of stored tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``web_sessions.parquet`` and the others) and returns the report as
a DataFrame, with the standard parameters as defaults: Pacific time, report
day 2024-11-03 and the fourteen days 2024-10-27 to 2024-11-09.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlytics.functions import timekeys
from sessionlytics.operators import journeys, referrals, reports, sessions, visitors
from sessionlytics.operators.ordering import with_position
from sessionlytics.sources import reports as report_files
from sessionlytics.sources.visitor_summaries import VisitorSummaries
from sessionlytics.sources.workdir import new_run_dir, stored

log = logging.getLogger(__name__)

REPORT_DAY = "20241103"
FIRST_DAY = "20241027"
LAST_DAY = "20241109"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def web_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_sessions")


def local_time_keys(spark, tables_dir):
    return timekeys.local_time_keys(web_sessions(spark, tables_dir))


def filter_report_day(spark, tables_dir, day=REPORT_DAY):
    return timekeys.filter_report_day(web_sessions(spark, tables_dir), day)


def flatten_sessions(spark, tables_dir):
    return sessions.flatten_sessions(web_sessions(spark, tables_dir))


def session_count(spark, tables_dir):
    return sessions.session_count(web_sessions(spark, tables_dir))


def preview_sessions(spark, tables_dir, n=5):
    return sessions.preview_sessions(web_sessions(spark, tables_dir), n)


def session_duration(spark, tables_dir):
    return sessions.session_duration(web_sessions(spark, tables_dir))


def session_hits(spark, tables_dir):
    return sessions.session_hits(web_sessions(spark, tables_dir))


def session_referral(spark, tables_dir):
    return sessions.session_referral(web_sessions(spark, tables_dir))


def visits_per_hour(spark, tables_dir, day=REPORT_DAY):
    return reports.visits_per_hour(web_sessions(spark, tables_dir), day)


def visitors_per_hour(spark, tables_dir, day=REPORT_DAY):
    return reports.visitors_per_hour(web_sessions(spark, tables_dir), day)


def visits_per_hour_range(spark, tables_dir):
    return reports.count_sessions(web_sessions(spark, tables_dir), "hour")


def visitors_per_hour_range(spark, tables_dir):
    return reports.count_visitors(web_sessions(spark, tables_dir), "hour")


def approx_visitors_per_hour(spark, tables_dir):
    return reports.approx_visitors(web_sessions(spark, tables_dir), "hour")


def visits_per_minute(spark, tables_dir):
    return reports.count_sessions(web_sessions(spark, tables_dir), "minute")


def visitors_per_minute(spark, tables_dir):
    return reports.count_visitors(web_sessions(spark, tables_dir), "minute")


def hourly_visit_pattern(spark, tables_dir):
    return reports.hourly_visit_pattern(web_sessions(spark, tables_dir))


def os_per_day(spark, tables_dir):
    return reports.count_sessions(web_sessions(spark, tables_dir), "day", "os")


def browser_per_day(spark, tables_dir):
    return reports.count_sessions(web_sessions(spark, tables_dir), "day", "browser")


def os_per_hour(spark, tables_dir):
    return reports.count_sessions(web_sessions(spark, tables_dir), "hour", "os")


def browser_per_hour(spark, tables_dir):
    return reports.count_sessions(web_sessions(spark, tables_dir), "hour", "browser")


def sessions_per_source_per_hour(spark, tables_dir):
    """Sessions per local hour and referral source label (every session)."""
    return reports.count_sessions(web_sessions(spark, tables_dir), "hour", "source_label")


def country_per_day(spark, tables_dir):
    return reports.count_sessions(web_sessions(spark, tables_dir), "day", "country")


def devices_per_day(spark, tables_dir):
    return reports.devices_per_day(web_sessions(spark, tables_dir))


def visitor_return_intervals(spark, tables_dir):
    return reports.visitor_return_intervals(web_sessions(spark, tables_dir))


def country_day_pivot(spark, tables_dir, first_day=FIRST_DAY, last_day=LAST_DAY):
    days = timekeys.days_between(first_day, last_day)
    return reports.country_day_pivot(web_sessions(spark, tables_dir), days)


def dimension_series(spark, tables_dir):
    return reports.dimension_series(os_per_day(spark, tables_dir), "os")


def avg_duration_per_day(spark, tables_dir):
    return reports.average_duration(web_sessions(spark, tables_dir), "day")


def avg_duration_per_hour(spark, tables_dir):
    return reports.average_duration(web_sessions(spark, tables_dir), "hour")


def page_hits_per_day(spark, tables_dir):
    return reports.page_hits_per_day(web_sessions(spark, tables_dir))


def top_pages_per_day(spark, tables_dir, n=10, out_root=None, stop_date=LAST_DAY):
    """The ranking, also written as one CSV with a header and no index column
    under ``<out_root>/top_popular_page<stop_date>/``.
    """
    ranking = reports.top_pages_per_day(web_sessions(spark, tables_dir), n)
    root = out_root or new_run_dir(spark, "reports")
    report_files.write_report_csv(ranking, root, "top_popular_page", stop_date)
    return report_files.read_report_csv(spark, root, "top_popular_page", stop_date)


def report_key_order(spark, tables_dir):
    """os_per_day sorted by (time, os) in binary order with a 1-based position."""
    return with_position(
        os_per_day(spark, tables_dir),
        [F.col("time").asc_nulls_first(), F.col("os").asc_nulls_first()],
    ).select("position", "time", "os", "count")


def parse_report_time(spark, tables_dir):
    return timekeys.parse_report_time(visits_per_hour_range(spark, tables_dir))


def referral_pairs(spark, tables_dir):
    return referrals.referral_pairs(web_sessions(spark, tables_dir))


def top_landing_pages(spark, tables_dir, day=REPORT_DAY, k=5):
    return referrals.top_landing_pages(web_sessions(spark, tables_dir), day, k)


def top_referral_sources(spark, tables_dir, day=REPORT_DAY, k=5):
    return referrals.top_referral_sources(web_sessions(spark, tables_dir), day, k)


def referral_relabel(spark, tables_dir, day=REPORT_DAY, k=5):
    return referrals.referral_relabel(web_sessions(spark, tables_dir), day, k)


def referral_links(spark, tables_dir, day=REPORT_DAY, k=5):
    return referrals.referral_links(web_sessions(spark, tables_dir), day, k)


def referral_nodes(spark, tables_dir, day=REPORT_DAY, k=5):
    return referrals.referral_nodes(web_sessions(spark, tables_dir), day, k)


def referral_flow_document(spark, tables_dir, day=REPORT_DAY, k=5, out_root=None):
    """The report day's flow document, also written as ``referral_path<day>.json``."""
    document = referrals.referral_flow_document(web_sessions(spark, tables_dir), day, k)
    root = out_root or new_run_dir(spark, "reports")
    report_files.write_flow_json(document, root, day)
    return report_files.read_flow_json(spark, root, day)


def referral_links_per_day(spark, tables_dir, k=5):
    return referrals.referral_links_per_day(web_sessions(spark, tables_dir), k)


def referral_flow_documents_per_day(spark, tables_dir, k=5):
    return referrals.referral_flow_documents_per_day(web_sessions(spark, tables_dir), k)


def exit_pages_per_day(spark, tables_dir):
    return reports.exit_pages_per_day(web_sessions(spark, tables_dir))


def bounce_rate_per_day(spark, tables_dir):
    return reports.bounce_rate_per_day(web_sessions(spark, tables_dir))


def order_attribution(spark, tables_dir):
    return journeys.order_attribution(web_sessions(spark, tables_dir))


def checkout_funnel_per_day(spark, tables_dir):
    return journeys.checkout_funnel_per_day(web_sessions(spark, tables_dir))


def visitor_retention(spark, tables_dir):
    return journeys.visitor_retention(web_sessions(spark, tables_dir))


def active_visitors(spark, tables_dir, out_root=None):
    """Estimated visitors of the last 1, 7 and 28 days for every day, from summaries that
    are stored per local hour.
    """
    summaries = VisitorSummaries(spark, out_root or new_run_dir(spark, "visitor-summaries"))
    summaries.add(web_sessions(spark, tables_dir))
    return summaries.active_visitors()


def related_pages(spark, tables_dir, k=10):
    return journeys.related_pages(web_sessions(spark, tables_dir), k)


def search_terms(spark, tables_dir):
    return journeys.search_terms(web_sessions(spark, tables_dir))


def audience_cube(spark, tables_dir):
    return reports.audience_cube(web_sessions(spark, tables_dir))


def visitor_return_chances(spark, tables_dir, cut=REPORT_DAY):
    """Each known visitor's chance of a visit in the week from ``cut`` on, beside what
    happened. How far off the chances are is logged.
    """
    histories = visitors.visitor_histories(web_sessions(spark, tables_dir), cut)
    chances = stored(visitors.return_chances(histories), "return-chances")
    errors = visitors.chance_errors(chances).first()
    log.info("mean squared difference of the chances: %s; of the overall share: %s", *errors)
    return chances


def report_csv_sink(spark, tables_dir, out_root=None, stop_date=LAST_DAY, overwrite=False):
    """Write page_hits_per_day as ``popular_page<stop_date>/`` and read it back."""
    root = out_root or new_run_dir(spark, "reports")
    report_files.write_report_csv(
        page_hits_per_day(spark, tables_dir), root, "popular_page", stop_date, overwrite
    )
    return report_files.read_report_csv(spark, root, "popular_page", stop_date)


def report_csv_scan(spark, tables_dir, out_root=None, stop_date=LAST_DAY, parts=4):
    """Save os_per_day as ``popular_os<stop_date>/`` in several part files,
    then read the report back by name and date from all of its parts.
    """
    root = out_root or new_run_dir(spark, "reports")
    report = os_per_day(spark, tables_dir).repartition(parts)
    report_files.write_report_csv(report, root, "popular_os", stop_date, single_file=False)
    return report_files.read_report_csv(spark, root, "popular_os", stop_date)


def flow_json_sink(spark, tables_dir, day=REPORT_DAY, out_root=None):
    """Write the report day's flow document and read it back with its schema."""
    return referral_flow_document(spark, tables_dir, day, out_root=out_root)


def flow_json_scan(spark, tables_dir, day=REPORT_DAY, out_root=None):
    """Write the flow document, read it back and return its links with the positions of
    their nodes. The node list is written to ``<out_root>/referral_nodes<day>/`` as CSV.
    """
    root = out_root or new_run_dir(spark, "reports")
    document = referral_flow_document(spark, tables_dir, day, out_root=root)
    report_files.write_report_csv(report_files.flow_nodes(document), root, "referral_nodes", day)
    return report_files.flow_links(document)
