"""Report files: CSV reports and the JSON flow document.

A report is written under ``<root>/<name><stop_date>/`` as one CSV part with
a header, and read back by the same name and date with a declared schema, so
digit keys keep their leading zeros. The writer quotes with ``"`` and keeps
outer spaces; empty strings are quoted and nulls are bare empty fields, so
both survive a round trip.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlytics.schema import FLOW_DOCUMENT, REPORT_SCHEMAS

# Options shared by writer and reader so that values round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}
# Written empty strings are quoted (""), so they read back as empty, not null.
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}


def report_dir(root: str, name: str, stop_date: str) -> str:
    """Folder of a saved report: ``<root>/<name><stop_date>``."""
    return f"{root.rstrip('/')}/{name}{stop_date}"


def write_report_csv(
    report: DataFrame,
    root: str,
    name: str,
    stop_date: str,
    overwrite: bool = False,
    single_file: bool = True,
) -> str:
    """Write ``report`` to ``<root>/<name><stop_date>/`` as CSV with a header.

    With ``single_file`` the rows pass through one final shuffle partition
    (``repartition(1)``, not ``coalesce(1)``, so the aggregation feeding it
    keeps its parallelism); meant for reports, whose size is bounded by
    their keys. Fails if the folder exists unless ``overwrite`` is set.
    """
    path = report_dir(root, name, stop_date)
    out = report.repartition(1) if single_file else report
    (
        out.write.mode("overwrite" if overwrite else "errorifexists")
        .options(**CSV_WRITE_OPTIONS)
        .csv(path)
    )
    return path


def read_report_csv(
    spark: SparkSession,
    root: str,
    name: str,
    stop_date: str,
    schema: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read every part file of a saved report with its declared schema.

    ``multiline`` lets quoted values span lines; it reads each file in one
    task, so for large reports known to hold no line breaks in values it can
    be turned off to split files across tasks.
    """
    ddl = schema or REPORT_SCHEMAS[name]
    # The reader would turn a quoted empty field into null like a bare one, so it reads it
    # as a random text, new in each call, and maps that back to "" afterwards.
    empty = f"empty-{uuid.uuid4().hex}"
    options = {**CSV_OPTIONS, "multiLine": "true" if multiline else "false", "emptyValue": empty}
    raw = spark.read.schema(ddl).options(**options).csv(report_dir(root, name, stop_date))
    return raw.select(
        *[
            F.when(F.col(f.name) == empty, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.typeName() == "string"
            else F.col(f.name)
            for f in raw.schema.fields
        ]
    )


def flow_path(root: str, stop_date: str) -> str:
    """Path of a saved flow document: ``<root>/referral_path<stop_date>.json``."""
    return f"{root.rstrip('/')}/referral_path{stop_date}.json"


def write_flow_json(
    document: DataFrame, root: str, stop_date: str, overwrite: bool = False
) -> str:
    """Write the one-row flow document as the single JSON file
    ``<root>/referral_path<stop_date>.json``, keeping null fields.

    Spark writes the row into a staging folder made for this call; its one
    part file is then renamed to the document's name and the staging folder
    removed. Fails if the file exists unless ``overwrite`` is set.
    """
    spark = document.sparkSession
    path = flow_path(root, stop_date)
    fs, target = _fs_path(spark, path)
    if fs.exists(target):
        if not overwrite:
            raise FileExistsError(path)
        fs.delete(target, False)
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    (
        document.select("nodes", "links")
        .repartition(1)
        .write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .json(staging)
    )
    _, staging_path = _fs_path(spark, staging)
    parts = [
        st.getPath()
        for st in fs.listStatus(staging_path)
        if st.getPath().getName().startswith("part-")
    ]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not move the flow document to {path}")
    fs.delete(staging_path, True)
    return path


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def read_flow_json(spark: SparkSession, root: str, stop_date: str) -> DataFrame:
    """Read a saved flow document with its declared schema."""
    return spark.read.schema(FLOW_DOCUMENT).json(flow_path(root, stop_date))


def flow_nodes(document: DataFrame) -> DataFrame:
    """Node list of a flow document: ``position`` (1-based), ``name``."""
    return document.select(F.posexplode("nodes").alias("pos", "node")).select(
        (F.col("pos") + 1).cast("long").alias("position"), F.col("node.name").alias("name")
    )


def flow_links(document: DataFrame) -> DataFrame:
    """Links of a flow document with the positions of their nodes:
    ``source, target, value, source_pos, target_pos``; a position is that of
    the first node with the name, or null if none has it.

    Positions come from array functions on the document row itself, so no
    join is needed.
    """

    def first_pos(name_col: str):
        matches = F.filter(
            F.transform(
                F.col("nodes"),
                lambda n, i: F.when(n.getField("name").eqNullSafe(F.col(name_col)), i + 1),
            ),
            lambda p: p.isNotNull(),
        )
        return F.try_element_at(matches, F.lit(1)).cast("long")

    links = document.select("nodes", F.explode("links").alias("link")).select(
        "nodes",
        F.col("link.source").alias("source"),
        F.col("link.target").alias("target"),
        F.col("link.value").alias("value"),
    )
    return links.select(
        "source", "target", "value", first_pos("source").alias("source_pos"),
        first_pos("target").alias("target_pos"),
    )
