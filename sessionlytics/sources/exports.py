"""Daily session export files: reading them as numbered lines, and writing
line files back out.

``read_export_files`` gives the same ``path, line_no, line`` rows as a
stored line table, so every line operator works on files and tables alike.
Line numbers are exact across file splits: each split's lines are counted,
and a line's number is its index in its split plus the lines of the earlier
splits of the same file. Only the (file, split) counts are combined, never
a whole file in one task.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlytics.schema import EXPORT_LINES
from sessionlytics.sources.workdir import join_small, reliable_checkpoint


# Export file names carry their day: ga_sessions_yyyyMMdd.json.
EXPORT_NAME = re.compile(r"^ga_sessions_([0-9]{8})\.json$")


def export_files_in_range(spark: SparkSession, folder: str, start: str, stop: str) -> list[str]:
    """Paths of the export files under ``folder`` (any depth, any Hadoop file
    system) whose file-name day lies in ``start..stop`` inclusive.

    Only file names are listed, on the driver; no file is opened, so a short
    range is read without touching the rest of the archive.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        path = it.next().getPath()
        m = EXPORT_NAME.match(path.getName())
        if m and start <= m.group(1) <= stop:
            found.append(path.toString())
    return sorted(found)


def read_export_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``path, line_no, line`` for every line of the given text files or folders.

    An empty list gives an empty frame with the same columns.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        return spark.createDataFrame([], EXPORT_LINES)
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        # Lines of one split are contiguous in one partition, so the id
        # minus the split's smallest id is the index within the split.
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    # Stored once: a second scan could split the files differently.
    raw = reliable_checkpoint(raw)
    splits = raw.groupBy("path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        F.col("path").alias("_path"),
        F.col("_block").alias("_blk"),
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    # One row per split.
    joined = join_small(
        raw, offsets, (F.col("path") == F.col("_path")) & (F.col("_block") == F.col("_blk"))
    )
    line_no = (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("long")
    return joined.select("path", line_no.alias("line_no"), "line")


def write_line_files(lines: DataFrame, out_dir: str, order: Sequence[str]) -> str:
    """Write ``line`` text as one file per input file, in the folder
    ``<out_dir>/path=<escaped path>/``, with its lines in the order of ``order``.

    One task writes a file, in a sort that spills to disk; different files are
    written in parallel.
    """
    (
        lines.repartition("path")
        .sortWithinPartitions("path", *order)
        .select("path", "line")
        .write.partitionBy("path")
        .mode("errorifexists")
        .option("maxRecordsPerFile", 0)
        .text(out_dir)
    )
    return out_dir
