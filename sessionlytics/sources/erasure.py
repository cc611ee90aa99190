"""Erasing rows from stores that are kept in parts (days, files).

An erasure writes only the parts that hold a row to erase, without these rows, into a
folder of its own, and lists the parts that it has looked through:

    <folder>/kept/<part>=…   the rows left in each part that held one to erase
    <folder>/parts           removed and kept rows of every part, written last

The store itself is only read. :meth:`Erasure.apply_to` gives it with the new parts in
place of the old ones. Whoever owns the store then removes the parts listed by
:meth:`Erasure.replaced`, and with them the last copy of what was erased. An erasure
that stopped halfway has no list of parts and cannot be read; it is run again into a new
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Erasure:
    """A finished erasure in ``folder`` from a store with parts by the column ``part``."""

    def __init__(self, spark: SparkSession, folder: str, part: str):
        self.spark, self.folder, self.part = spark, folder.rstrip("/"), part

    def parts(self) -> DataFrame:
        """``part, removed, kept`` (numbers of rows) for every part of the store."""
        return self.spark.read.schema("part string, removed long, kept long").parquet(f"{self.folder}/parts")

    def replaced(self) -> DataFrame:
        """``part`` of every part that held a row to erase, also if nothing is left of it."""
        return self.parts().where("removed > 0").select("part")

    def apply_to(self, store: DataFrame) -> DataFrame:
        """``store`` (its columns as they were) without the erased rows."""
        same = F.col(f"`{self.part}`").eqNullSafe(F.col("_replaced"))
        untouched = store.join(self.replaced().toDF("_replaced"), same, "left_anti")
        if self.replaced().isEmpty():
            return untouched
        new = self.spark.read.schema(store.schema).parquet(f"{self.folder}/kept")
        return untouched.unionByName(new)


def erase(marked: DataFrame, part: str, folder: str, order: list[str] | None = None) -> Erasure:
    """Erase the rows of ``marked`` whose boolean ``theirs`` holds; see the module's text.
    ``part`` is a text column without nulls. Rows are written in the order of ``order``.

    Parts are counted first, from the columns that tell whose a row is. Only the rows of
    parts that change are then written, a large part by several tasks.
    """
    spark = marked.sparkSession
    erasure = Erasure(spark, folder, part)
    counts = marked.groupBy(F.col(part).alias("part")).agg(F.count_if("theirs").alias("removed"), F.count_if(~F.col("theirs")).alias("kept"))
    counts.write.parquet(f"{folder}/counts")
    counts = spark.read.schema("part string, removed long, kept long").parquet(f"{folder}/counts")
    changed = counts.where("removed > 0").select(F.col("part").alias("_changed"))
    left = marked.where("NOT theirs").drop("theirs").join(changed, F.col(part) == F.col("_changed"), "left_semi")
    left = left.hint("rebalance", part).sortWithinPartitions(part, *(order or []))
    left.write.partitionBy(part).parquet(f"{folder}/kept")
    counts.write.parquet(f"{folder}/parts")
    return erasure
