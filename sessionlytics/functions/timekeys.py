"""Local wall-clock keys for epoch-second timestamps.

Reports bucket sessions by the wall-clock time of a fixed zone (Pacific by
default), written as digit strings: second ``yyyyMMddHHmmss``, minute
``yyyyMMddHHmm``, hour ``yyyyMMddHH``, day ``yyyyMMdd`` and hour of day ``HH``.
In the repeated autumn hour both real hours give the same keys, and no key
names a wall-clock time that falls in the spring gap.

The keys never depend on the session time zone. Reports group on integer
buckets of the local wall clock and format the digit keys only for the
aggregated rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

PACIFIC = "America/Los_Angeles"

# Length of each key: a prefix of the 14-digit second key.
KEY_LENGTHS = {"second": 14, "minute": 12, "hour": 10, "day": 8}

# Zone offsets stay within these bounds, so an instant whose local day is D
# lies between D 00:00 minus 14 hours and D+1 00:00 plus 12 hours (in UTC).
_MAX_EAST = dt.timedelta(hours=14)
_MAX_WEST = dt.timedelta(hours=12)


GRAIN_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Epoch seconds of the years 1 to 9999 but for a day at either end, which zones may shift.
FIRST_SECOND, LAST_SECOND = -62135510400, 253402214399


def instant(epoch_seconds: Column | str) -> Column:
    """Timestamp of epoch seconds; null outside the years 1 to 9999, where the
    conversion would fail or give a wrong key (times in milliseconds, say).
    """
    seconds = _col(epoch_seconds)
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds))


def local_seconds(epoch_seconds: Column | str, tz: str = PACIFIC) -> Column:
    """Wall-clock time in ``tz`` as seconds since 1970-01-01 00:00 (a long).

    ``from_utc_timestamp`` with a literal zone resolves the zone once per
    task and gives the instant whose UTC wall clock equals the local wall
    clock; its epoch seconds are the local wall clock as a plain number, so
    every grain below is integer arithmetic on it. Both real hours of the
    autumn repeat map to the same numbers; no number falls in a spring gap.
    """
    return F.unix_seconds(F.from_utc_timestamp(instant(epoch_seconds), tz))


def bucket(local_secs: Column, grain: str) -> Column:
    """Integer bucket of local wall-clock seconds: the minute, hour or day
    number since the epoch, or the hour of day (0-23) for ``hour_of_day``.
    Grouping on it is much cheaper than grouping on formatted text.
    """
    if grain == "hour_of_day":
        return (F.pmod(local_secs, F.lit(86400)) / 3600).cast("long")
    size = GRAIN_SECONDS[grain]
    return ((local_secs - F.pmod(local_secs, F.lit(size))) / size).cast("long")


def local_digits(local_secs: Column) -> Column:
    """14-digit ``yyyyMMddHHmmss`` text of local wall-clock seconds, built
    from integer fields (no timestamp formatting).
    """
    sod = F.pmod(local_secs, F.lit(86400))
    date = F.date_from_unix_date(((local_secs - sod) / 86400).cast("int"))
    number = (
        F.year(date).cast("long") * 10_000_000_000
        + F.month(date).cast("long") * 100_000_000
        + F.dayofmonth(date).cast("long") * 1_000_000
        + (sod / 3600).cast("long") * 10_000
        + (F.pmod(sod, F.lit(3600)) / 60).cast("long") * 100
        + F.pmod(sod, F.lit(60))
    )
    return F.lpad(number.cast("string"), 14, "0")


def bucket_key(b: Column, grain: str) -> Column:
    """The digit key of a bucket from :func:`bucket`."""
    if grain == "hour_of_day":
        return F.lpad(b.cast("string"), 2, "0")
    return key_of(local_digits(b * GRAIN_SECONDS[grain]), grain)


def second_key(epoch_seconds: Column | str, tz: str = PACIFIC) -> Column:
    """14-digit ``yyyyMMddHHmmss`` wall-clock key."""
    return local_digits(local_seconds(epoch_seconds, tz))


def key_of(second: Column, grain: str) -> Column:
    """Cut a 14-digit second key down to ``minute``, ``hour``, ``day`` or ``hour_of_day``."""
    if grain == "hour_of_day":
        return F.substring(second, 9, 2)
    return F.substring(second, 1, KEY_LENGTHS[grain])


def time_key(epoch_seconds: Column | str, grain: str, tz: str = PACIFIC) -> Column:
    """Wall-clock key of one grain for an epoch-seconds column."""
    return key_of(second_key(epoch_seconds, tz), grain)


def local_time_keys(sessions, tz: str = PACIFIC):
    """Every session with its second, minute, hour, day and hour-of-day keys."""
    sec = second_key("visitStartTime", tz)
    return sessions.select(
        "visitId",
        "visitStartTime",
        sec.alias("second"),
        key_of(sec, "minute").alias("minute"),
        key_of(sec, "hour").alias("hour"),
        key_of(sec, "day").alias("day"),
        key_of(sec, "hour_of_day").alias("hour_of_day"),
    )


def _day(day: str) -> dt.datetime:
    return dt.datetime.strptime(day, "%Y%m%d").replace(tzinfo=dt.timezone.utc)


def epoch_superset(first_day: str, last_day: str) -> tuple[int, int]:
    """Half-open epoch-second range holding every instant of local days
    ``first_day`` to ``last_day`` (inclusive) in any zone.

    It is used as a pushed-down Parquet filter; the exact day test on the key
    then removes the few instants of neighbouring days it lets through.
    """
    lo = _day(first_day) - _MAX_EAST
    hi = _day(last_day) + dt.timedelta(days=1) + _MAX_WEST
    return int(lo.timestamp()), int(hi.timestamp())


def on_local_days(
    epoch_seconds: Column | str, days: Iterable[str], tz: str = PACIFIC
) -> Column:
    """Predicate: the instant falls on one of the local ``days`` (``yyyyMMdd``).

    The epoch range comes first so that Parquet row groups outside it are
    skipped; the key test is exact.
    """
    days = sorted(set(days))
    if not days:
        return F.lit(False)
    lo, hi = epoch_superset(days[0], days[-1])
    t = _col(epoch_seconds)
    numbers = [day_number(d) for d in days]
    day = bucket(local_seconds(t, tz), "day")
    exact = day == F.lit(numbers[0]) if len(numbers) == 1 else day.isin(numbers)
    return (t >= F.lit(lo)) & (t < F.lit(hi)) & exact


def day_number(day: str) -> int:
    """Days since 1970-01-01 of a ``yyyyMMdd`` day."""
    return (_day(day) - _day("19700101")).days


def filter_report_day(sessions, day: str, tz: str = PACIFIC):
    """Sessions whose ``visitStartTime`` falls on local day ``day``, unchanged.

    The export file day (``date``) plays no part: late rows carried by the
    next day's file still belong to the day their visit started.
    """
    return sessions.where(on_local_days("visitStartTime", [day], tz))


def parse_report_time(report, key_col: str = "time", grain: str = "hour"):
    """Add ``ts``: the report key (``yyyyMMdd``, ``yyyyMMddHH`` or
    ``yyyyMMddHHmm`` by ``grain``) read as a wall-clock ``TIMESTAMP_NTZ``.

    A key that does not match the pattern or names no valid date or time
    gives null, never an error. The value is built from its digits, so it
    never passes through the session time zone (where a wall-clock time in
    that zone's spring gap would shift).
    """
    key = F.col(key_col)
    width = KEY_LENGTHS[grain]
    hour = F.substring(key, 9, 2).cast("int") if width >= 10 else F.lit(0)
    minute = F.substring(key, 11, 2).cast("int") if width >= 12 else F.lit(0)
    ts = F.try_make_timestamp_ntz(
        F.substring(key, 1, 4).cast("int"),
        F.substring(key, 5, 2).cast("int"),
        F.substring(key, 7, 2).cast("int"),
        hour,
        minute,
        F.lit(0),
    )
    well_formed = key.rlike(f"^[0-9]{{{width}}}$")
    return report.withColumn("ts", F.when(well_formed, ts))


def days_between(first_day: str, last_day: str) -> list[str]:
    """All ``yyyyMMdd`` days from ``first_day`` to ``last_day`` inclusive."""
    d0, d1 = _day(first_day), _day(last_day)
    out = []
    while d0 <= d1:
        out.append(d0.strftime("%Y%m%d"))
        d0 += dt.timedelta(days=1)
    return out
