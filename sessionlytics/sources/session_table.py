"""The session table: typed sessions of all daily export files loaded so far, stored by
local start day, so that reports read only the days they need.

A load takes the files that no load before it has taken. It writes everything into a
folder of its own, and then one small record that names the folder. Readers and later
loads see recorded folders only. A load that stops halfway therefore leaves nothing
behind that counts, and the next one takes its files again.

Records are numbered, and a record is never written over another. Of two loads that run
at the same time, the second to finish fails and can be run again.

    <root>/records/00000001                     names a load's folder
    <root>/loads/load=<id>/kind=session/day=…   its sessions, by local start day
    <root>/loads/load=<id>/kind=rejected/day=…  its rejected lines, with the reason
    <root>/files/load=<id>                      the files it took
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlytics.functions.timekeys import PACIFIC, bucket, bucket_key, local_seconds
from sessionlytics.operators import lines as line_ops
from sessionlytics.schema import EXPORT_LINES, SESSION_FIELDS
from sessionlytics.sources.workdir import delete_path, list_dirs

log = logging.getLogger(__name__)

# Reason for lines whose start time is outside the years 1 to 9999.
OUT_OF_RANGE = "start_time_out_of_range"

_STORED = T.StructType(
    [*EXPORT_LINES.fields[:2], *SESSION_FIELDS.fields, T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in ("load", "kind", "day")]
)
_FILES = "path string, load string"


@dataclass
class LoadSummary:
    """What one load has added."""

    sessions: int
    rejected: int


class SessionTable:
    """The session table in the folder ``root``, on any Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str, tz: str = PACIFIC):
        self.spark, self.root, self.tz = spark, root.rstrip("/"), tz

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _records(self) -> dict[int, str]:
        """Each record's number and the folder it names. One cut short names none."""
        fs, folder = self._path("records")
        if not fs.exists(folder):
            return {}
        found = {}
        for status in fs.listStatus(folder):
            stream = fs.open(status.getPath())
            try:
                text = bytes(stream.readAllBytes()).decode()
            finally:
                stream.close()
            found[int(status.getPath().getName())] = text.strip() if text.endswith("\n") else ""
        return found

    def _record(self, number: int, load: str) -> None:
        fs, path = self._path(f"records/{number:08d}")
        try:
            stream = fs.create(path, False)
        except Py4JJavaError as e:
            raise RuntimeError(f"another load has finished meanwhile; run this one again: {path}") from e
        try:
            stream.write(bytearray(f"{load}\n".encode()))
        finally:
            stream.close()

    def _loads(self) -> list[str]:
        return sorted(load for load in self._records().values() if load)

    def days_of_loads(self) -> dict[int, set[str]]:
        """For each load, by its number, the local start days of its sessions. Only folder
        names are read.
        """
        found = {}
        for number, load in self._records().items():
            folders = list_dirs(self.spark, f"{self.root}/loads/load={load}/kind=session") if load else []
            found[number] = {name.removeprefix("day=") for name, _ in folders}
        return found

    def loaded_files(self) -> DataFrame:
        """``path`` of every file loaded so far."""
        paths = [f"{self.root}/files/load={load}" for load in self._loads()]
        if not paths:
            return self.spark.createDataFrame([], "path string")
        return self.spark.read.schema(_FILES).option("basePath", f"{self.root}/files").parquet(*paths).select("path")

    def new_files(self, paths: Sequence[str]) -> list[str]:
        """Those of ``paths`` that are not loaded yet, so that old files need not be opened."""

        def plain(path):  # one scheme, however many slashes follow it
            return F.regexp_replace(path, "^([a-z0-9]+):/+", "$1:/")

        offered = self.spark.createDataFrame([(p,) for p in paths], "offered string")
        loaded = self.loaded_files().select(plain("path").alias("loaded"))
        new = offered.join(loaded, plain("offered") == F.col("loaded"), "left_anti")
        return sorted(r["offered"] for r in new.collect())

    def load(self, lines: DataFrame) -> LoadSummary:
        """Add the sessions of the files in ``lines`` (path, line_no, line) that are not
        loaded yet. Without such a file the table stays as it is.
        """
        number, load = max(self._records(), default=0) + 1, uuid.uuid4().hex
        files = f"{self.root}/files/load={load}"
        new = lines.select("path").distinct().join(self.loaded_files(), "path", "left_anti")
        new.write.parquet(files)
        new = self.spark.read.schema("path string").parquet(files)
        if new.isEmpty():
            delete_path(self.spark, files)
            return LoadSummary(0, 0)
        parsed = line_ops.parse_lines(lines.join(new, "path", "left_semi")).drop("trimmed")
        day = bucket_key(bucket(local_seconds("visitStartTime", self.tz), "day"), "day")
        reason = F.coalesce("reason", F.when(day.isNull(), OUT_OF_RANGE))
        seen = Observation("loaded")
        rows = parsed.withColumn("reason", reason).observe(
            seen, F.count_if(F.col("reason").isNull()).alias("sessions"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
        )
        valid = F.col("reason").isNull()
        placed = rows.select(
            "path", "line_no", *SESSION_FIELDS.names, F.when(~valid, F.col("line")).alias("line"), "reason",
            F.when(valid, "session").otherwise("rejected").alias("kind"), F.when(valid, day).otherwise("none").alias("day"),
        )
        # Few files for each day, while a day with most of the rows is still split.
        placed.hint("rebalance", "kind", "day").write.partitionBy("kind", "day").parquet(f"{self.root}/loads/load={load}")
        self._record(number, load)
        summary = LoadSummary(int(seen.get["sessions"]), int(seen.get["rejected"]))
        log.info("loaded %d sessions; rejected %d lines", summary.sessions, summary.rejected)
        return summary

    def _stored(self, kind: str) -> DataFrame:
        paths = [f"{self.root}/loads/load={load}" for load in self._loads()]
        if not paths:
            return self.spark.createDataFrame([], _STORED)
        read = self.spark.read.schema(_STORED).option("basePath", f"{self.root}/loads")
        return read.parquet(*paths).where(F.col("kind") == kind)

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Sessions with their ``path``, ``line_no`` and local start ``day``, of all days or
        of the given ones, whose folders alone are then read.
        """
        sessions = self._stored("session")
        if days is not None:
            sessions = sessions.where(F.col("day").isin(list(days)))
        return sessions.select("path", "line_no", *SESSION_FIELDS.names, "day")

    def rejected(self) -> DataFrame:
        """``path, line_no, line, reason`` of the lines that are no sessions."""
        return self._stored("rejected").select("path", "line_no", "line", "reason")
