"""Physical plan shape: pushdown, pruning, no Python evaluation, bounded
broadcasts and per-group limits before the shuffle."""

from __future__ import annotations

import pytest

from sessionlytics.operators import referrals, reports
from sessionlytics.plans import reports as jobs


def formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def plan(df) -> str:
    return formatted(df)


@pytest.fixture(scope="module")
def sessions(spark, sf_mid):
    return jobs.web_sessions(spark, sf_mid)


def test_report_day_filter_reaches_the_scan(sessions):
    text = formatted(reports.visits_per_hour(sessions, "20241103"))
    assert "GreaterThanOrEqual(visitStartTime," in text and "LessThan(visitStartTime," in text
    assert "ReadSchema: struct<visitStartTime:bigint>" in text


def test_nested_columns_are_pruned(sessions):
    text = formatted(reports.count_sessions(sessions, "day", "os"))
    assert "ReadSchema: struct<visitStartTime:bigint,device:struct<operatingSystem:string>>" in text
    pages = formatted(reports.page_hits_per_day(sessions))
    assert "hits:array<struct<page:struct<pagePath:string>>>" in pages


@pytest.mark.parametrize(
    "name",
    [
        "visits_per_hour",
        "visitors_per_minute",
        "os_per_hour",
        "avg_duration_per_day",
        "page_hits_per_day",
        "referral_links",
        "referral_links_per_day",
        "country_day_pivot",
    ],
)
def test_no_python_evaluation(spark, sf_mid, name):
    text = plan(getattr(jobs, name)(spark, sf_mid))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_top_lists_are_broadcast(sessions):
    text = plan(referrals.referral_links(sessions, "20241103"))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "TakeOrderedAndProject" in text


def test_per_day_top_k_is_limited_before_the_shuffle(sessions):
    text = formatted(reports.top_pages_per_day(sessions))
    assert text.count("WindowGroupLimit") >= 2


def test_distinct_visitors_combine_map_side(sessions):
    text = formatted(reports.count_visitors(sessions, "hour"))
    assert text.count("HashAggregate") >= 4


def test_export_reader_does_not_shuffle_lines(spark, out_dir):
    from sessionlytics.sources.exports import read_export_files

    with open(f"{out_dir}/ga_sessions_20160804.json", "w", encoding="utf-8") as f:
        f.write("\n".join(f'{{"visitStartTime": {i}}}' for i in range(100)) + "\n")
    text = formatted(read_export_files(spark, out_dir))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_sorted_files_are_written_without_a_shuffle(spark, sf_mid):
    from sessionlytics.operators import lines as line_ops
    from sessionlytics.plans import exports

    tagged = line_ops.sorted_valid_lines(line_ops.parse_lines(exports.session_lines(spark, sf_mid)))
    write_plan = formatted(tagged.sortWithinPartitions("path", "visitStartTime", "line").select("path", "line"))
    assert "Exchange" not in write_plan
