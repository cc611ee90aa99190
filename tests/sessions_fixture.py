"""Small session tables built by tests. All ids, names and paths are made up."""

from __future__ import annotations

from sessionlytics.schema import SESSION_TABLE


def session(
    visit_id,
    start,
    visitor="v1",
    hits=((0, "/home"),),
    browser="Chrome",
    os="Linux",
    country="Peru",
    source="example.com",
    referral=None,
):
    """One session row; ``hits`` is a list of (time_ms, pagePath) or None."""
    hit_rows = None
    if hits is not None:
        hit_rows = [
            {"hitNumber": i + 1, "time": t, "type": "PAGE", "page": {"pagePath": p, "hostname": "shop.example.com"}}
            for i, (t, p) in enumerate(hits)
        ]
    return {
        "visitId": visit_id,
        "fullVisitorId": visitor,
        "visitNumber": 1,
        "visitStartTime": start,
        "date": "20160804",
        "device": {"browser": browser, "deviceCategory": "desktop", "isMobile": False, "operatingSystem": os},
        "geoNetwork": {"country": country},
        "trafficSource": {"source": source, "medium": "referral", "referralPath": referral},
        "hits": hit_rows,
    }


def sessions_df(spark, rows):
    ordered = [tuple(r[f.name] for f in SESSION_TABLE.fields) for r in rows]
    return spark.createDataFrame(ordered, SESSION_TABLE)
