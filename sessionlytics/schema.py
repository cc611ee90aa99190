"""Declared schemas for session exports, topic messages and report outputs.

Every reader in this package uses a declared schema: inference costs an
extra pass over the input, is not stable between files, and turns digit
keys such as ``01`` into numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEVICE = T.StructType(
    [
        T.StructField("browser", T.StringType()),
        T.StructField("deviceCategory", T.StringType()),
        T.StructField("isMobile", T.BooleanType()),
        T.StructField("operatingSystem", T.StringType()),
    ]
)
GEO_NETWORK = T.StructType([T.StructField("country", T.StringType())])
TRAFFIC_SOURCE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("referralPath", T.StringType()),
    ]
)
PAGE = T.StructType(
    [T.StructField("pagePath", T.StringType()), T.StructField("hostname", T.StringType())]
)
HIT = T.StructType(
    [
        T.StructField("hitNumber", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("page", PAGE),
    ]
)
HITS = T.ArrayType(HIT)

# The session fields carried by one line of a daily export file.
SESSION_FIELDS = T.StructType(
    [
        T.StructField("visitStartTime", T.LongType()),
        T.StructField("fullVisitorId", T.StringType()),
        T.StructField("device", DEVICE),
        T.StructField("geoNetwork", GEO_NETWORK),
        T.StructField("trafficSource", TRAFFIC_SOURCE),
        T.StructField("hits", HITS),
    ]
)

# A stored session table: the export fields plus the export id, the visit
# number and the day of the export file that carried the row.
SESSION_TABLE = T.StructType(
    [
        T.StructField("visitId", T.LongType()),
        T.StructField("fullVisitorId", T.StringType()),
        T.StructField("visitNumber", T.LongType()),
        T.StructField("visitStartTime", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("device", DEVICE),
        T.StructField("geoNetwork", GEO_NETWORK),
        T.StructField("trafficSource", TRAFFIC_SOURCE),
        T.StructField("hits", HITS),
    ]
)

# Raw export lines: the file they came from, their 1-based line number, the text.
EXPORT_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Messages as a Kafka source delivers them.
TOPIC_MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The flow document of one report day.
FLOW_DOCUMENT = T.StructType(
    [
        T.StructField(
            "nodes", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))
        ),
        T.StructField(
            "links",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("source", T.StringType()),
                        T.StructField("target", T.StringType()),
                        T.StructField("value", T.LongType()),
                    ]
                )
            ),
        ),
    ]
)

# Serving table of per-minute counts: wall-clock minute text and its count.
MINUTE_COUNTS = T.StructType(
    [T.StructField("begin", T.StringType()), T.StructField("num", T.LongType())]
)


# Output schemas (DDL) of the saved reports, by their file name stem.
REPORT_SCHEMAS = {
    "visit_per_hour": "time string, visits bigint",
    "visitor_per_hour": "time string, visitors bigint",
    "hourly_visit_pattern": "time string, visits bigint",
    "popular_os": "time string, os string, count bigint",
    "popular_browser": "time string, browser string, count bigint",
    "country_dist": "time string, country string, count bigint",
    "average_visit_duration": "time string, duration double",
    "popular_page": "date string, pagePath string, count bigint",
    "referral_nodes": "position bigint, name string",
    "top_popular_page": "date date, pagePath string, count bigint, rank bigint",
}
