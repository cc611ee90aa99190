"""Relations that must hold between reports over the same tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sessionlytics.functions.timekeys import filter_report_day
from sessionlytics.operators import lines as line_ops
from sessionlytics.plans import exports
from sessionlytics.plans import reports as jobs
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def total(df, col):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


def test_breakdowns_sum_to_sessions(spark, tables):
    n = jobs.session_count(spark, tables).first().sessions
    assert total(jobs.hourly_visit_pattern(spark, tables), "visits") == n
    assert total(jobs.visits_per_hour_range(spark, tables), "visits") == n
    assert total(jobs.visits_per_minute(spark, tables), "visits") == n
    for name in (
        "os_per_day",
        "browser_per_day",
        "country_per_day",
        "os_per_hour",
        "browser_per_hour",
        "sessions_per_source_per_hour",
    ):
        assert total(getattr(jobs, name)(spark, tables), "count") == n, name


def test_visitors_never_exceed_visits(spark, tables):
    for visits, visitors in (
        (jobs.visits_per_hour(spark, tables), jobs.visitors_per_hour(spark, tables)),
        (jobs.visits_per_minute(spark, tables), jobs.visitors_per_minute(spark, tables)),
    ):
        joined = visits.join(visitors, "time", "full_outer")
        assert joined.where(~(F.col("visitors") <= F.col("visits"))).count() == 0
        assert joined.where(F.col("visits").isNull() | F.col("visitors").isNull()).count() == 0


def test_page_hits_sum_to_hits(spark, tables):
    hits = jobs.web_sessions(spark, tables).agg(F.sum(F.coalesce(F.size("hits"), F.lit(0)))).first()[0]
    assert total(jobs.page_hits_per_day(spark, tables), "count") == hits


def test_links_sum_to_day_sessions_with_hits(spark, tables):
    day = filter_report_day(jobs.web_sessions(spark, tables), jobs.REPORT_DAY)
    with_hits = day.where(F.size("hits") > 0).count()
    assert total(jobs.referral_links(spark, tables), "value") == with_hits
    per_day = jobs.referral_links_per_day(spark, tables).groupBy("date").agg(F.sum("value").alias("v"))
    pairs = jobs.referral_pairs(spark, tables).groupBy("date").agg(F.sum("count").alias("v"))
    assert bag(per_day) == bag(pairs)


def test_top_page_ranks_have_no_gaps(spark, tables):
    ranks = jobs.top_pages_per_day(spark, tables).groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"), F.min("rank").alias("low")
    )
    assert ranks.where((F.col("n") != F.col("top")) | (F.col("low") != 1)).count() == 0


def test_pivot_cells_equal_day_counts(spark, tables):
    pivot = jobs.country_day_pivot(spark, tables)
    days = [c for c in pivot.columns if c != "country"]
    cells = pivot.select(
        "country", F.inline(F.array(*[F.struct(F.lit(d).alias("time"), F.col(d).alias("count")) for d in days]))
    ).where(F.col("count").isNotNull())
    per_day = jobs.country_per_day(spark, tables).where(F.col("time").isin(days))
    assert bag(cells.select("time", "country", "count")) == bag(per_day.select("time", "country", "count"))


def test_series_points_are_the_report_rows(spark, tables):
    series = jobs.dimension_series(spark, tables).select("os", F.inline("points"))
    assert bag(series.select("time", "os", "count")) == bag(jobs.os_per_day(spark, tables))


def test_saved_reports_read_back_equal(spark, tables):
    assert bag(jobs.report_csv_scan(spark, tables)) == bag(jobs.os_per_day(spark, tables))
    links = jobs.flow_json_scan(spark, tables).select("source", "target", "value")
    assert bag(links) == bag(jobs.referral_links(spark, tables))


def test_every_line_is_valid_or_rejected(spark, tables):
    lines = exports.session_lines(spark, tables)
    parsed = line_ops.parse_lines(lines)
    valid = line_ops.valid_sessions(parsed).count()
    rejected = exports.validate_session_lines(spark, tables).count()
    assert valid + rejected == lines.count()
