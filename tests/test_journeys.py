"""Reports along visits and visitors where one visitor or page is in most rows, and one
visit has very many pages. All rows are made up.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sessionlytics.operators import journeys
from sessionlytics.operators.ordering import carry_last
from tests.sessions_fixture import session, sessions_df

NOON = 1730487600  # 2024-11-01 12:00 Pacific


@pytest.fixture
def many_partitions(spark):
    """Small sorts stay spread over partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_last_value_is_carried_over_partitions(spark, many_partitions):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", "busy", "busy", "busy"]), t, rng.choice([None] * 30 + ["x", "y", "z"])) for t in range(600)]
    want, last = [], {}
    for g, t, v in rows:
        last[g] = v or last.get(g)
        want.append((g, t, last[g]))
    df = spark.createDataFrame(rows, "g string, t long, v string").repartition(5)
    found = carry_last(df, "g", ["t"], "v")
    assert found.select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_orders_go_to_the_last_known_source(spark, many_partitions):
    order = ((0, "/home"), (5, "/ordercompleted.html"), (9, "/ordercompleted.html"))
    visits = [
        session(1, NOON, "v", source="ads.example", referral="/x"), session(2, NOON + 1, "v", source="(direct)", hits=order),
        session(3, NOON + 2, "v", source=None, hits=order), session(4, NOON + 3, "v", source="(direct)"),
        session(5, NOON + 4, None, source="(direct)", hits=order), session(6, NOON + 5, None, source="a.example", hits=order, referral="/"),
        session(7, NOON + 5, "w", hits=order, source=None), session(8, NOON + 6, "w", source="later.example"),
        session(2, NOON + 1, "v", source="(direct)", hits=order), session(9, NOON + 7, "z", hits=None),
    ]
    found = {r["source"]: r["orders"] for r in journeys.order_attribution(sessions_df(spark, visits)).collect()}
    assert found == {"ads.example/x": 2, "(direct)": 2, "a.example": 1}


def test_funnel_needs_steps_in_order(spark):
    pages = journeys.CHECKOUT_PAGES
    paths = [pages, pages[::-1], pages[1:], (pages[0], "/x", pages[0], pages[1], None), (), (pages[0] + "?a=1", pages[1]), (pages[0], pages[2], pages[1], pages[2])]
    visits = [session(i, NOON, hits=[(0, p) for p in path]) for i, path in enumerate(paths)]
    visits += [session(50, NOON, hits=None), session(50, NOON, hits=None), session(51, NOON + 86400, hits=None)]
    found = sorted(tuple(r) for r in journeys.checkout_funnel_per_day(sessions_df(spark, visits)).collect())
    assert [r[3] for r in found] == [8, 4, 3, 2, 1, 1, 1, 0, 0, 0, 0, 0]
    assert [r[1:3] for r in found[:6]] == list(enumerate((None, *pages)))


def test_retention_counts_each_visitor_once(spark):
    day = 86400
    visits = [session(i, NOON + d * day, v) for i, (v, d) in enumerate([("a", 0), ("a", 0), ("a", 2), ("a", 2), ("b", 0), ("b", 3), ("c", 2), (None, 1), ("0a", 2)])]
    found = sorted(tuple(r) for r in journeys.visitor_retention(sessions_df(spark, visits * 2)).collect())
    assert found == [("20241101", 0, 2, 2), ("20241101", 2, 1, 2), ("20241101", 3, 1, 2), ("20241103", 0, 2, 2)]


@pytest.mark.parametrize("common", [journeys.COMMON_PAGE, 1 / 20, 1])
def test_related_pages_match_all_pairs(spark, monkeypatch, common):
    monkeypatch.setattr(journeys, "PAGE_BLOCK", 4)
    monkeypatch.setattr(journeys, "COMMON_PAGE", common)
    rng = random.Random(3)
    paths = [["/home", *[f"/p{rng.randrange(12)}" for _ in range(rng.randrange(5))], None] for _ in range(40)]
    paths += [[f"/p{i}" for i in range(30)], [], None, ["/alone"]]
    visits = [session(i, NOON, hits=None if p is None else [(0, x) for x in p]) for i, p in enumerate(paths)]
    seen = [sorted({x for x in p or [] if x}) for p in paths]
    single = Counter(x for p in seen for x in p)
    pairs = Counter(c for p in seen for c in combinations(p, 2))
    both = [(a, b, n) for (a, b), n in pairs.items()] + [(b, a, n) for (a, b), n in pairs.items()]
    want = []
    for page in single:
        tied = sorted((-n / (single[a] + single[b] - n), b, n) for a, b, n in both if a == page)
        want += [(page, r + 1, b, n, -s) for r, (s, b, n) in enumerate(tied[:3])]
    found = journeys.related_pages(sessions_df(spark, visits + visits[:5]), k=3)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_visits_of_a_common_page_are_not_shuffled_to_one_task(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        visits = [session(i, NOON, hits=[(0, "/home"), (1, f"/p{i}")]) for i in range(2000)]
        found = journeys.related_pages(sessions_df(spark, visits))
        assert found.count() == 2000 + 10
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in plan.splitlines() if "BroadcastHashJoin [page#" in line]
    assert any("Inner" in line for line in joins) and any("LeftAnti" in line for line in joins)
