"""Local wall-clock keys against Python's zoneinfo, over random instants and
every offset change of one year, in zones with unusual rules."""

from __future__ import annotations

import datetime as dt
import random
from zoneinfo import ZoneInfo

import pytest

from sessionlytics.functions import timekeys

ZONES = [
    "America/Los_Angeles",
    "Europe/Berlin",
    "Asia/Kolkata",
    "Australia/Lord_Howe",  # 30-minute daylight saving shift
    "Pacific/Chatham",  # offset of 12:45 / 13:45
    "America/St_Johns",  # offset of -3:30 / -2:30
]


def transitions(zone: ZoneInfo, year: int) -> list[int]:
    """Epoch seconds just around each offset change of ``zone`` in ``year``."""
    out = []
    t = int(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    end = int(dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    prev = dt.datetime.fromtimestamp(t, zone).utcoffset()
    while t < end:
        t += 900
        off = dt.datetime.fromtimestamp(t, zone).utcoffset()
        if off != prev:
            lo = t - 900
            while t - lo > 1:
                mid = (lo + t) // 2
                if dt.datetime.fromtimestamp(mid, zone).utcoffset() == prev:
                    lo = mid
                else:
                    t = mid
            out += [t - 2, t - 1, t, t + 1]
            prev = off
    return out


@pytest.mark.parametrize("tz", ZONES)
def test_keys_match_zoneinfo(spark, tz):
    zone = ZoneInfo(tz)
    rng = random.Random(tz)
    epochs = [rng.randint(0, 2_100_000_000) for _ in range(2000)] + transitions(zone, 2016) + transitions(zone, 2024)
    df = spark.createDataFrame([(e,) for e in epochs], "t long")
    got = {r.t: r.k for r in df.select("t", timekeys.second_key("t", tz).alias("k")).collect()}
    want = {e: dt.datetime.fromtimestamp(e, zone).strftime("%Y%m%d%H%M%S") for e in epochs}
    assert got == want


@pytest.mark.parametrize("tz", ["Pacific/Kiritimati", "Pacific/Pago_Pago", "America/Los_Angeles"])
def test_day_filter_matches_zoneinfo(spark, tz):
    zone = ZoneInfo(tz)
    day = "20241103"
    start = int(dt.datetime(2024, 11, 3, tzinfo=dt.timezone.utc).timestamp())
    epochs = list(range(start - 2 * 86400, start + 3 * 86400, 1800))
    epochs += [e + d for e in epochs for d in (-1, 1)]
    df = spark.createDataFrame([(e,) for e in epochs], "t long")
    got = sorted(r.t for r in df.where(timekeys.on_local_days("t", [day], tz)).collect())
    want = sorted(e for e in epochs if dt.datetime.fromtimestamp(e, zone).strftime("%Y%m%d") == day)
    assert got == want
