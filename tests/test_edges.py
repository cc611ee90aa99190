"""Edge cases of the report operators on small tables built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from sessionlytics.functions import timekeys
from sessionlytics.operators import referrals, reports, sessions
from tests.sessions_fixture import session, sessions_df

# 2016-08-04 00:00:00 in Pacific daylight time.
MIDNIGHT = 1470294000


def keys(spark, epochs, tz=timekeys.PACIFIC):
    df = spark.createDataFrame([(e,) for e in epochs], "t long")
    return [r[0] for r in df.select(timekeys.time_key("t", "minute", tz)).collect()]


def test_local_midnight(spark):
    assert keys(spark, [MIDNIGHT - 1, MIDNIGHT]) == ["201608032359", "201608040000"]


def test_spring_gap_is_skipped(spark):
    assert keys(spark, [1457863199, 1457863200]) == ["201603130159", "201603130300"]


def test_autumn_hour_merges(spark):
    assert keys(spark, [1478421000, 1478424600]) == ["201611060130", "201611060130"]


def test_pacific_key_inside_session_zone_gap(spark):
    # 02:30 Pacific on 2016-03-27 does not exist in Berlin, the session zone here.
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert keys(spark, [1459071000]) == ["201603270230"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_keys_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        in_pacific = keys(spark, [1457863199, 1457863200, 1478421000])
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        in_india = keys(spark, [1457863199, 1457863200, 1478421000])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert in_pacific == in_india == ["201603130159", "201603130300", "201611060130"]


def test_key_prefix_law(spark):
    df = spark.createDataFrame([(MIDNIGHT + 3723,)], "visitStartTime long").withColumn("visitId", F.lit(1))
    r = timekeys.local_time_keys(df).first()
    assert r.second == "20160804010203"
    assert r.minute == r.second[:12] and r.hour == r.second[:10] and r.day == r.second[:8]
    assert r.hour_of_day == r.second[8:10]


def test_day_filter_on_25_hour_day(spark):
    # 2016-11-06 has 25 Pacific hours; both 01:xx hours belong to it.
    start = 1478415600  # 2016-11-06 00:00 PDT
    rows = [session(i, start + i * 3600) for i in range(26)]
    kept = timekeys.filter_report_day(sessions_df(spark, rows), "20161106")
    assert kept.count() == 25
    by_hour = reports.visits_per_hour(sessions_df(spark, rows), "20161106").collect()
    assert len(by_hour) == 24
    assert {r.time: r.visits for r in by_hour}["2016110601"] == 2


def test_empty_day_keeps_schema(spark):
    df = sessions_df(spark, [session(1, MIDNIGHT)])
    out = reports.visits_per_hour(df, "20200101")
    assert out.count() == 0 and out.columns == ["time", "visits"]
    doc = referrals.referral_flow_document(df, "20200101").first()
    assert [n.name for n in doc.nodes] == ["other source", "other target"] and doc.links == []


def test_null_visitors_count_once(spark):
    rows = [session(i, MIDNIGHT + i, visitor=v) for i, v in enumerate(["a", "a", None, None])]
    df = sessions_df(spark, rows)
    assert reports.visits_per_hour(df, "20160804").first().visits == 4
    assert reports.visitors_per_hour(df, "20160804").first().visitors == 2
    assert reports.approx_visitors(df, "hour").first().visitors == 2


def test_duration_uses_last_hit_and_skips_zero(spark):
    rows = [
        session(1, MIDNIGHT, hits=[(0, "/a")]),
        session(2, MIDNIGHT, hits=[(0, "/a"), (9000, "/b"), (3000, "/c")]),
        session(3, MIDNIGHT, hits=[(0, "/a"), (5000, "/b")]),
        session(4, MIDNIGHT, hits=[]),
        session(5, MIDNIGHT, hits=None),
    ]
    out = reports.average_duration(sessions_df(spark, rows), "day").collect()
    assert [(r.time, r.duration) for r in out] == [("20160804", 4.0)]


def test_hits_after_midnight_stay_on_start_day(spark):
    rows = [session(1, MIDNIGHT - 60, hits=[(0, "/a"), (120_000, "/b")])]
    out = reports.page_hits_per_day(sessions_df(spark, rows)).collect()
    assert sorted((r.date, r.pagePath) for r in out) == [("20160803", "/a"), ("20160803", "/b")]


def test_source_labels(spark):
    rows = [
        session(1, MIDNIGHT, source="x", referral=None),
        session(2, MIDNIGHT, source="x", referral="/"),
        session(3, MIDNIGHT, source="x", referral="/p"),
        session(4, MIDNIGHT, source=None, referral="/p"),
        session(5, MIDNIGHT, hits=[]),
    ]
    out = sessions.session_referral(sessions_df(spark, rows)).orderBy("visitId").collect()
    assert [r.source for r in out] == ["x", "x", "x/p", "None/p"]


def test_top_five_ties_by_name(spark):
    rows = [session(i, MIDNIGHT, source=s) for i, s in enumerate("fedcba")]
    links = referrals.referral_links(sessions_df(spark, rows), "20160804").collect()
    by_source = {r.source: r.value for r in links}
    assert by_source == {"a": 1, "b": 1, "c": 1, "d": 1, "e": 1, "other source": 1}


def test_few_nodes(spark):
    df = sessions_df(spark, [session(1, MIDNIGHT)])
    nodes = referrals.referral_nodes(df, "20160804").orderBy("position").collect()
    assert [(r.position, r.name) for r in nodes] == [
        (1, "example.com"),
        (2, "/home"),
        (3, "other source"),
        (4, "other target"),
    ]
    links = referrals.referral_links(df, "20160804").collect()
    assert [(r.source, r.target, r.value) for r in links] == [("example.com", "/home", 1)]


def test_null_landing_page_can_be_top(spark):
    rows = [session(1, MIDNIGHT, hits=[(0, None)]), session(2, MIDNIGHT, hits=[(0, None)])]
    links = referrals.referral_links(sessions_df(spark, rows), "20160804").collect()
    assert [(r.target, r.value) for r in links] == [(None, 2)]


def test_few_pages_ranked(spark):
    rows = [session(1, MIDNIGHT, hits=[(0, "/a"), (1, "/b"), (2, "/b"), (3, "/c")])]
    out = reports.top_pages_per_day(sessions_df(spark, rows)).orderBy("rank").collect()
    assert [(r.pagePath, r.rank) for r in out] == [("/b", 1), ("/a", 2), ("/c", 3)]


def test_pivot_cells(spark):
    rows = [session(1, MIDNIGHT, country="Peru"), session(2, MIDNIGHT + 86400, country=None)]
    out = reports.country_day_pivot(sessions_df(spark, rows), ["20160804", "20160805"]).collect()
    got = {r.country: (r["20160804"], r["20160805"]) for r in out}
    assert got == {"Peru": (1, None), None: (None, 1)}


def test_parse_report_time_bad_keys(spark):
    df = spark.createDataFrame(
        [("2016080401", 1), ("2016023001", 1), ("20160804", 1), ("x", 1)], "time string, visits long"
    )
    out = {r.time: r.ts for r in timekeys.parse_report_time(df).collect()}
    assert str(out["2016080401"]) == "2016-08-04 01:00:00"
    assert out["2016023001"] is None and out["20160804"] is None and out["x"] is None
