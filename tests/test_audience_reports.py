"""Search terms, the audience cube and return chances on made-up visits."""

from __future__ import annotations

import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sessionlytics.operators import journeys, reports, visitors
from sessionlytics.plans.reports import visitor_return_chances
from tests.conftest import data_root
from tests.sessions_fixture import session, sessions_df

NOON = 1730487600  # 2024-11-01 12:00 Pacific
DAY = 86400
ORDER = "/ordercompleted.html"


@pytest.mark.parametrize(
    ("page", "term"),
    [
        ("/asearch.html?q=red+mug&p=2", "red mug"), ("/asearch.html?p=2&q=caf%C3%A9&q=x", "café"), ("/asearch.html?q=100%", "100%"),
        ("/asearch.html?q=a+%C3", "a+%C3"), ("/asearch.html?q=%+1", "%+1"), ("/asearch.html?q=a%26b%3Dc", "a&b=c"), ("/asearch.html?q=", None),
        ("/asearch.html?q=&q=x", None), ("/asearch.html", None), ("/asearch.html?Q=x", None), ("/x/asearch.html?q=x", None), (None, None),
        ("/asearch.html?q=%EF%BF%BD", "�"), ("/asearch.html?q=%ef%bf%bd%ff", "%ef%bf%bd%ff"), ("/asearch.html?q=%2B+�", "+ �"),
        ("/asearch.html?q= A ", " A "), ("/asearch.html?q=%ED%A0%80", "%ED%A0%80"),
    ],
)
def test_search_term_is_read_from_the_page(spark, page, term):
    row = spark.createDataFrame([(page,)], "page string").select(journeys.search_term(F.col("page"))).first()
    assert row[0] == term


def test_search_terms_count_visits_orders_and_exits(spark):
    mug, cup = "/asearch.html?q=mug", "/asearch.html?q=cup&p=1"
    paths = [(mug, ORDER, cup), (ORDER, mug), (mug, mug, None), (cup, mug, "/x", ORDER), ("/x",), (), None, (mug, ORDER + "?a")]
    visits = [session(i, NOON, hits=None if p is None else [(0, x) for x in p]) for i, p in enumerate(paths)]
    found = {r["term"]: tuple(r)[1:] for r in journeys.search_terms(sessions_df(spark, visits + visits[:3])).collect()}
    assert found == {"mug": (5, 2, 1), "cup": (2, 1, 1)}
    assert journeys.search_terms(sessions_df(spark, [])).count() == 0


def test_cube_equals_a_count_of_every_subset(spark):
    rows = [(v, o, b, c, d) for v in ("1", "01", None) for o in ("Linux", None) for b in ("x", "X ") for c in ("Peru", None) for d in (0, 1)][::3]
    rows += [("busy", "Linux", "x", "Peru", 0)] * 50
    visits = [session(i, NOON + d * DAY, v, os=o, browser=b, country=c) for i, (v, o, b, c, d) in enumerate(rows)]
    want = {}
    for size in range(5):
        for kept in combinations(range(4), size):
            for v, o, b, c, d in rows:
                values = (f"2024110{1 + d}", c, b, o)
                key = (",".join(("date", "country", "browser", "os")[i] for i in kept), *[x if i in kept else None for i, x in enumerate(values)])
                want.setdefault(key, []).append(v)
    found = reports.audience_cube(sessions_df(spark, visits)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((*k, len(v), len(set(v)))) for k, v in want.items())
    assert reports.audience_cube(sessions_df(spark, [])).count() == 0


def test_cube_shuffles_no_visitor_twice_after_the_subtotals(spark):
    cube = reports.audience_cube(sessions_df(spark, [session(1, NOON)]))
    plan = cube._jdf.queryExecution().executedPlan().toString()
    above = plan[: plan.index("Generate explode")]
    assert above.count("Exchange hashpartitioning") == 1


def test_cube_tells_visitors_apart_before_rows_are_copied_for_subtotals(spark):
    cube = reports.audience_cube(sessions_df(spark, [session(1, NOON)]))
    plan = cube._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Generate explode") :]
    keys = next(line for line in below.splitlines() if "Exchange hashpartitioning" in line)
    assert "date#" in keys and "visitor#" not in keys


def test_own_return_does_not_change_the_chance(spark):
    cut = "20241103"

    def chances(returns):
        visits = [session(i, NOON - (i % 3) * DAY, f"v{i % 40}") for i in range(60)]
        visits += [session(100 + i, NOON + 3 * DAY, f"v{i}") for i in returns]
        visits += [session(200, NOON + 9 * DAY, "v39"), session(201, NOON + 3 * DAY, "new"), session(202, NOON, None)]
        found = visitors.return_chances(visitors.visitor_histories(sessions_df(spark, visits + visits[:9]), cut))
        return {r["visitorId"]: (r["returned"], r["chance"]) for r in found.collect()}

    without, with_it = chances(range(10)), chances(range(11))
    assert len(without) == 40 and sum(r for r, _ in without.values()) == 10
    assert without["v10"][0] is False and with_it["v10"][0] is True
    assert without["v10"][1] == pytest.approx(with_it["v10"][1], abs=1e-12)
    assert with_it["v30"][1] > without["v30"][1]
    single = visitors.return_chances(visitors.visitor_histories(sessions_df(spark, [session(1, NOON)]), cut))
    assert [tuple(r) for r in single.collect()] == [("v1", False, 0.5)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chances_tell_more_than_the_overall_share(spark, folder):
    chances = visitor_return_chances(spark, os.path.join(data_root(), folder))
    of_chance, of_share = visitors.chance_errors(chances).first()
    assert of_chance < 0.95 * of_share
    assert chances.where("chance < 0 OR chance > 1 OR chance IS NULL").isEmpty()
