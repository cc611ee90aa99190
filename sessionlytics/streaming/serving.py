"""The per-minute serving table and the count changelog that feeds it.

The count topic carries ``{"begin", "num"}`` messages; for one window
``num`` only grows, but a replay after a restart can deliver an older,
smaller value last, possibly in another partition. The serving table keeps
one row per wall-clock minute text (``yyyy-MM-dd HH:mm:ss``).

Two ways of applying updates are offered:

* :func:`apply_updates` merges updates into a table as a DataFrame
  operation (a keyed full outer join), either by ingest order (last write
  wins) or by the largest ``num`` (replays change nothing).
* :class:`ServingTable` is a keyed table on shared storage, written from a
  stream's ``foreachBatch``: each micro-batch lands in its own changelog
  folder named by batch id, so a replayed batch overwrites itself and the
  table stays idempotent; reading folds the changelog over the table's
  prior contents. :func:`upsert_dbapi` is the same upsert against an SQL
  database whose connection the caller supplies.

The table is keyed by minute, so its size grows with the time span covered,
not with the number of sessions.
"""

from __future__ import annotations

import importlib
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlytics.functions.columns import (
    evaluate_once,
    is_json_object_text,
    strict_json_options,
    trim_outer,
)
from sessionlytics.schema import MINUTE_COUNTS

_CORRUPT = "_corrupt_record"
# yyyy-MM-ddTHH:mm:ss, optional fraction, then Z or a numeric offset.
BEGIN_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def _count_payload() -> Column:
    """The parsed count message, or null unless it is UTF-8 text delimited
    like one JSON object.
    """
    text = F.col("value").cast("string")
    framed = F.is_valid_utf8(text) & is_json_object_text(trim_outer(text))
    return F.when(
        framed,
        F.from_json(text, f"begin string, num bigint, {_CORRUPT} string", strict_json_options(_CORRUPT)),
    )


def _valid(p: Column) -> Column:
    begin, num = p.getField("begin"), p.getField("num")
    return (
        p.isNotNull()
        & p.getField(_CORRUPT).isNull()
        & begin.rlike(BEGIN_PATTERN)
        & num.isNotNull()
    )


def decode_counts(messages: DataFrame, keep=("partition", "offset"), skipped=None) -> DataFrame:
    """Valid count messages as ``<keep>, begin, num``: ``begin`` is the
    wall-clock part exactly as written (fraction and offset dropped, no zone
    conversion). Truncated JSON, a null or malformed begin, or a non-integer
    num give no row. ``skipped`` names an observed metric (or is an
    ``Observation``) whose field ``n`` counts these in the same pass.
    """
    keep = list(keep)
    p = F.col("_p")
    begin = p.getField("begin")
    wallclock = F.concat(
        F.regexp_extract(begin, BEGIN_PATTERN, 1), F.lit(" "), F.regexp_extract(begin, BEGIN_PATTERN, 2)
    )
    parsed = evaluate_once(messages.select(*keep, "value"), _p=_count_payload())
    if skipped is not None:
        parsed = parsed.observe(skipped, F.count_if(~F.coalesce(_valid(p), F.lit(False))).alias("n"))
    return parsed.where(_valid(p)).select(*keep, wallclock.alias("begin"), p.getField("num").alias("num"))


def latest_per_key(
    updates: DataFrame, order: list[str] | None = None, key: str = "begin", value: str = "num"
) -> DataFrame:
    """One row per key: the value of the last update by ``order`` (ingest
    order), or the largest value when ``order`` is None.

    ``max_by`` is a partial aggregate, so a key with many updates is reduced
    inside each task before the shuffle.
    """
    if order:
        last = F.max_by(F.col(value), F.struct(*[F.col(c) for c in order]))
        return updates.groupBy(key).agg(last.alias(value))
    return updates.groupBy(key).agg(F.max(value).alias(value))


def apply_updates(
    table: DataFrame, updates: DataFrame, key: str = "begin", value: str = "num"
) -> DataFrame:
    """The table after the (one-per-key) ``updates``: a key present in the
    updates takes its new value, replacing the old one; other rows stay.
    """
    u = updates.select(F.col(key).alias("_k"), F.col(value).alias("_v"))
    joined = table.join(u, table[key].eqNullSafe(u["_k"]), "full_outer")
    return joined.select(
        F.coalesce(F.col("_k"), F.col(key)).alias(key),
        F.when(F.col("_k").isNotNull(), F.col("_v")).otherwise(F.col(value)).alias(value),
    )


class ServingTable:
    """A keyed ``(begin, num)`` table on shared storage, updated per micro-batch.

    ``base`` holds the contents before the run (written once); each batch's
    rows go to ``changes/batch=<id>``, overwriting a replayed batch. Reading
    folds the changes over the base: a key with changes takes the largest
    ``num`` written for it in this run (window counts only grow, and two
    windows sharing a wall-clock text keep the larger), replacing its base
    value.

    So that reads stay cheap on a long-running stream, the changes up to a
    batch are folded into ``compacted/upto=<id>`` (every ``compact_every``
    batches when writing, or on demand); reads then take that snapshot plus
    only the change folders after it, pruned by their batch id.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int | None = 100):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compact_every = compact_every
        # Folders this object wrote; only these may be removed after compaction.
        self._written_batches: set[int] = set()
        self._written_snapshots: set[int] = set()

    @property
    def _base(self) -> str:
        return f"{self.path}/base"

    @property
    def _changes(self) -> str:
        return f"{self.path}/changes"

    @property
    def _compacted(self) -> str:
        return f"{self.path}/compacted"

    def initialise(self, contents: DataFrame) -> None:
        """Store the table's contents before the first batch. A restarted job
        finds them already stored (with their success marker) and keeps them.
        """
        from sessionlytics.sources.workdir import path_exists

        if path_exists(self.spark, f"{self._base}/_SUCCESS"):
            return
        contents.select("begin", "num").write.mode("overwrite").parquet(self._base)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Record one micro-batch of ``(begin, num)`` rows (idempotent per id)."""
        (
            latest_per_key(rows.select("begin", "num"))
            .write.mode("overwrite")
            .parquet(f"{self._changes}/batch={batch_id}")
        )
        self._written_batches.add(batch_id)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def _snapshot(self) -> int | None:
        """Batch id of the newest complete compacted snapshot."""
        from sessionlytics.sources.workdir import list_dirs

        done = [
            int(name.split("=", 1)[1])
            for name, complete in list_dirs(self.spark, self._compacted)
            if name.startswith("upto=") and complete
        ]
        return max(done) if done else None

    def _folded_changes(self, upto: int | None = None) -> DataFrame | None:
        """Largest ``num`` per key over all changes (up to ``upto`` if given)."""
        from sessionlytics.sources.workdir import path_exists

        snapshot = self._snapshot()
        parts = []
        if snapshot is not None:
            parts.append(
                self.spark.read.schema(MINUTE_COUNTS).parquet(f"{self._compacted}/upto={snapshot}")
            )
        if path_exists(self.spark, self._changes):
            changes = self.spark.read.schema("begin string, num bigint, batch int").parquet(
                self._changes
            )
            if snapshot is not None:
                changes = changes.where(F.col("batch") > snapshot)
            if upto is not None:
                changes = changes.where(F.col("batch") <= upto)
            parts.append(changes.select("begin", "num"))
        if not parts:
            return None
        merged = parts[0]
        for p in parts[1:]:
            merged = merged.unionByName(p)
        return latest_per_key(merged)

    def compact(self, upto: int) -> None:
        """Fold the changes up to batch ``upto`` into one snapshot, then remove
        the change folders and older snapshots that this object wrote and the
        snapshot now covers (folders of earlier runs are left in place and
        skipped by reads). A replayed batch that a snapshot already covers
        changes nothing, so no snapshot is overwritten while it is read.
        """
        from sessionlytics.sources.workdir import delete_path

        snapshot = self._snapshot()
        if snapshot is not None and snapshot >= upto:
            return

        folded = self._folded_changes(upto)
        if folded is None:
            return
        folded.write.mode("overwrite").parquet(f"{self._compacted}/upto={upto}")
        for batch_id in sorted(b for b in self._written_batches if b <= upto):
            delete_path(self.spark, f"{self._changes}/batch={batch_id}")
            self._written_batches.discard(batch_id)
        for old in sorted(u for u in self._written_snapshots if u < upto):
            delete_path(self.spark, f"{self._compacted}/upto={old}")
            self._written_snapshots.discard(old)
        self._written_snapshots.add(upto)

    def read(self) -> DataFrame:
        from sessionlytics.sources.workdir import path_exists

        base = (
            self.spark.read.schema(MINUTE_COUNTS).parquet(self._base)
            if path_exists(self.spark, self._base)
            else self.spark.createDataFrame([], MINUTE_COUNTS)
        )
        folded = self._folded_changes()
        return base if folded is None else apply_updates(base, folded)


@dataclass(frozen=True)
class Database:
    """An SQL table that counts are upserted into: the DB-API module of its
    database, the arguments of that module's ``connect``, and the upsert.

    A replay after a restart can deliver an older count last, so the statement
    should keep the larger ``num`` of a minute.
    """

    module: str
    settings: dict
    statement: str

    @classmethod
    def from_file(cls, path: str) -> Database:
        """From a JSON file with the three fields."""
        with open(path, encoding="utf-8") as f:
            return cls(**json.load(f))

    def connect(self):
        return importlib.import_module(self.module).connect(**self.settings)

    def upsert(self, rows: DataFrame) -> None:
        upsert_dbapi(rows, self.connect, self.statement)


def upsert_dbapi(
    rows: DataFrame,
    connect: Callable[[], object],
    statement: str,
    batch_size: int = 1000,
) -> None:
    """Upsert ``(begin, num)`` rows into an SQL table from the executors.

    ``connect`` returns a DB-API connection (it runs on the executors, so it
    must be picklable and carry its own settings); ``statement`` is the
    database's upsert with two parameters, for example
    ``INSERT INTO visitpermin (begin, num) VALUES (?, ?) ON CONFLICT (begin)
    DO UPDATE SET num = excluded.num``. Rows are reduced to one per key
    first, so the statement is a pure replacement and replays are harmless.
    """

    def write_partition(it):
        conn = connect()
        try:
            cur = conn.cursor()
            chunk = []
            for r in it:
                chunk.append((r["begin"], r["num"]))
                if len(chunk) >= batch_size:
                    cur.executemany(statement, chunk)
                    chunk = []
            if chunk:
                cur.executemany(statement, chunk)
            conn.commit()
        finally:
            conn.close()

    latest_per_key(rows.select("begin", "num")).foreachPartition(write_partition)


def reconcile(served: DataFrame, batch: DataFrame) -> DataFrame:
    """Minutes whose served and batch counts differ: ``begin, batch_num,
    served_num``, a missing side being null.
    """
    b = batch.select(F.col("begin").alias("_b"), F.col("num").alias("batch_num"))
    s = served.select(F.col("begin").alias("_s"), F.col("num").alias("served_num"))
    joined = b.join(s, b["_b"] == s["_s"], "full_outer")
    return joined.where(~F.col("batch_num").eqNullSafe(F.col("served_num"))).select(
        F.coalesce("_b", "_s").alias("begin"), "batch_num", "served_num"
    )
