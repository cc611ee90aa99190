"""Raw export lines: validation, parsing into typed sessions, re-sorting and
sampling.

A line is valid when, after trimming outer white space, it is a JSON object
whose ``visitStartTime`` is an integer, written as a number or as a numeric
string. Unknown fields are ignored and missing fields are null.

Each line is parsed once with ``from_json`` against a schema whose leaves
are all strings, plus a corrupt-record column. String leaves accept any JSON
token, so a quoted number or a stray scalar type never rejects a line; the
leaves are then cast to their declared types with ``try_cast``. A known
field of the wrong shape (a text where an object belongs) also sets the
corrupt column; for those rare lines a parse of the start time alone decides
whether the JSON itself is broken, and the misshapen field reads as null.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlytics.functions.columns import (
    evaluate_once,
    is_json_object_text,
    strict_json_options,
    trim_outer,
)
from sessionlytics.functions.timekeys import instant
from sessionlytics.operators.ordering import positions_of, tag_sorted

# Export file names carry their day: ga_sessions_yyyyMMdd.json.
FILE_DAY_PATTERN = r"(^|/)ga_sessions_([0-9]{8})\.json$"

# Rejection reasons, checked in this order.
EMPTY, MALFORMED, NO_START_TIME = "empty", "malformed", "no_start_time"

_CORRUPT = "_corrupt_record"
_LOOSE_SCHEMA = (
    "visitStartTime string, fullVisitorId string, "
    "device struct<browser:string, deviceCategory:string, isMobile:string, operatingSystem:string>, "
    "geoNetwork struct<country:string>, "
    "trafficSource struct<source:string, medium:string, referralPath:string>, "
    "hits array<struct<hitNumber:string, time:string, type:string, "
    "page:struct<pagePath:string, hostname:string>>>, "
    f"{_CORRUPT} string"
)


def file_day(path: Column) -> Column:
    """``yyyyMMdd`` from an export file name, or null for other names."""
    day = F.regexp_extract(path, FILE_DAY_PATTERN, 2)
    return F.when(day != "", day)


def select_files(lines: DataFrame, start: str, stop: str) -> DataFrame:
    """Lines of the export files whose file-name day lies in ``start..stop``
    (inclusive), in any folder. The file name decides, not the content.
    """
    day = file_day(F.col("path"))
    return lines.where(day.between(F.lit(start), F.lit(stop)))


def _typed(loose: Column) -> list[Column]:
    """Typed session columns from the all-string parse."""
    hits = F.transform(
        loose.getField("hits"),
        lambda h: F.struct(
            h.getField("hitNumber").try_cast("bigint").alias("hitNumber"),
            h.getField("time").try_cast("bigint").alias("time"),
            h.getField("type").alias("type"),
            h.getField("page").alias("page"),
        ),
    )
    device = loose.getField("device")
    device = F.when(
        device.isNotNull(),
        F.struct(
            device.getField("browser").alias("browser"),
            device.getField("deviceCategory").alias("deviceCategory"),
            device.getField("isMobile").try_cast("boolean").alias("isMobile"),
            device.getField("operatingSystem").alias("operatingSystem"),
        ),
    )
    return [
        loose.getField("fullVisitorId").alias("fullVisitorId"),
        device.alias("device"),
        loose.getField("geoNetwork").alias("geoNetwork"),
        loose.getField("trafficSource").alias("trafficSource"),
        hits.alias("hits"),
    ]


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every input row with ``reason`` (null when valid), ``visitStartTime``
    and the typed session columns (meaningful for valid rows only).
    """
    trimmed = trim_outer(F.col(line_col))
    loose = F.from_json(trimmed, _LOOSE_SCHEMA, strict_json_options(_CORRUPT))
    staged = evaluate_once(lines, _trimmed=trimmed, _loose=loose)
    # The typed parse also flags a known field of the wrong shape (a text
    # where an object belongs). Only for flagged lines, a parse of the start
    # time alone tells broken JSON from such a line, which is still valid.
    flagged = F.col(f"_loose.{_CORRUPT}").isNotNull()
    syntax = F.from_json(
        F.col("_trimmed"), f"visitStartTime string, {_CORRUPT} string", strict_json_options(_CORRUPT)
    )
    broken = F.when(flagged, syntax.getField(_CORRUPT).isNotNull()).otherwise(F.lit(False))
    start = F.when(flagged, syntax.getField("visitStartTime")).otherwise(
        F.col("_loose.visitStartTime")
    )
    start_long = F.when(start.rlike(r"^-?[0-9]+$"), start.try_cast("bigint"))
    reason = (
        F.when(F.col("_trimmed") == "", F.lit(EMPTY))
        .when(
            F.col("_loose").isNull() | broken | ~is_json_object_text(F.col("_trimmed")),
            F.lit(MALFORMED),
        )
        .when(start_long.isNull(), F.lit(NO_START_TIME))
    )
    return staged.select(
        *[F.col(f"`{c}`") for c in lines.columns],
        F.col("_trimmed").alias("trimmed"),
        reason.alias("reason"),
        start_long.alias("visitStartTime"),
        *_typed(F.col("_loose")),
    )


SESSION_COLUMNS = [
    "visitStartTime",
    "fullVisitorId",
    "device",
    "geoNetwork",
    "trafficSource",
    "hits",
]


def valid_sessions(parsed: DataFrame, keep=("path", "line_no")) -> DataFrame:
    """Typed session rows of the valid lines of :func:`parse_lines` output."""
    return parsed.where(F.col("reason").isNull()).select(*keep, *SESSION_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: ``path, line_no, line, reason`` of the invalid lines."""
    return parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def _sort_order() -> list[Column]:
    return [F.col("path").asc_nulls_first(), F.col("visitStartTime"), F.col("line")]


def sorted_valid_lines(parsed: DataFrame) -> DataFrame:
    """Valid lines (trimmed, not re-encoded) range-partitioned and sorted by
    file, visit start time and text, tagged with their partition and index
    (see :func:`sessionlytics.operators.ordering.tag_sorted`).
    """
    valid = parsed.where(F.col("reason").isNull()).select(
        "path", "visitStartTime", F.col("trimmed").alias("line")
    )
    return tag_sorted(valid, _sort_order())


def sort_by_start_time(parsed: DataFrame, tagged: DataFrame | None = None) -> DataFrame:
    """Valid lines of each file in visit start order, ties by the trimmed
    text in binary order: ``path, position, line`` (trimmed, not re-encoded).

    One global range-partitioned sort; positions within each file come from
    per-partition counts, so a large file is spread over many tasks.
    """
    rows = tagged if tagged is not None else sorted_valid_lines(parsed)
    return positions_of(rows, ["path", "line"], group=["path"]).select("path", "position", "line")


def systematic_sample(lines: DataFrame, n: int = 100) -> DataFrame:
    """Lines ``n``, ``2n``, ... of each file by line number, unchanged,
    whatever their content.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    return lines.where(F.col("line_no") % F.lit(n) == 0).select("path", "line_no", "line")


def session_messages(parsed: DataFrame) -> DataFrame:
    """Topic messages for the valid lines: ``path, line_no, value, timestamp``.

    ``value`` is the original line's UTF-8 bytes (not trimmed, not
    re-encoded); ``timestamp`` is the visit start instant, null when out of range.
    """
    return parsed.where(F.col("reason").isNull()).select(
        "path",
        "line_no",
        F.encode(F.col("line"), "UTF-8").alias("value"),
        instant("visitStartTime").alias("timestamp"),
    )


def lines_of_visitors(lines: DataFrame, ids: Sequence[str]) -> DataFrame:
    """``lines`` with ``theirs``: whether a line belongs to one of the visitors ``ids``.

    A JSON object belongs to its ``fullVisitorId``, text or number. Of a line that is no
    JSON object nobody can say whose it is, so it belongs to each id that stands anywhere in
    it as a whole number.
    """
    trimmed = trim_outer(F.col("line"))
    visitor = F.from_json(trimmed, f"fullVisitorId string, {_CORRUPT} string", strict_json_options(_CORRUPT))
    staged = evaluate_once(lines, _trimmed=trimmed, _visitor=visitor)
    readable = F.col("_visitor").isNotNull() & F.col(f"_visitor.{_CORRUPT}").isNull() & is_json_object_text(F.col("_trimmed"))
    named = F.col("_trimmed").rlike(f"(?<![0-9])({'|'.join(re.escape(i) for i in ids)})(?![0-9])") if ids else F.lit(False)
    theirs = F.when(readable, F.col("_visitor.fullVisitorId").isin(list(ids))).otherwise(named)
    return staged.select(*[F.col(f"`{c}`") for c in lines.columns], F.coalesce(theirs, F.lit(False)).alias("theirs"))
