"""Shards of bounded size by extendible hashing.

A document's shard is a prefix of the bits of its hash. All shards start as one;
only those over the byte limit split on the next bit. The directory of prefixes is
found from a histogram of bytes by hash cell, not by moving documents. Cells
that are too large on their own are counted again with more bits, for their own
rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlytics.llm import common

# Bits by which the histogram is finer than the expected number of shards.
SPARE_BITS = 4
SHARD_BYTES = 64 << 20


def _bits(hashes: str, first: int, last: int) -> str:
    """SQL for bits ``first`` to ``last`` (exclusive) of a 128-bit text of bits."""
    return f"substring({hashes}, {first + 1}, {last - first})"


def assign_shards(docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``shard`` (its hash prefix as bits, empty for one
    shard), ``shard_bytes`` and ``shard_rows`` of each row.

    A shard has at most ``max_bytes`` of text; only a document that is larger has
    a shard over the limit, and is alone in it. Null texts have no bytes. The hash
    covers the id, the text and, for rows that repeat both, a number within
    these, so repeated rows can be split like others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), F.xxhash64(F.col(id_col), text).alias("h")
    )
    # Repeated rows differ in their place among the stored rows only.
    rows = common.stored(rows, "shard-rows")
    place = F.struct(F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    repeated = rows.groupBy("h").count().where("count > 1").select(F.col("h").alias("again"))
    numbered = rows.select("doc_id", "n_bytes", "h", F.xxhash64(place).alias("place")).join(repeated, F.col("h") == F.col("again"), "left")
    second = F.when(F.col("again").isNull(), F.xxhash64(F.lit(1), "h")).otherwise(F.xxhash64("h", "place"))
    first = F.when(F.col("again").isNull(), F.col("h")).otherwise(F.xxhash64("place", "h"))
    bits = F.concat(*[F.lpad(F.conv(F.hex(x), 16, 2), 64, "0") for x in (first, second)])
    rows = common.stored(numbered.select("doc_id", "n_bytes", bits.alias("bits")), "shard-bits")

    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = (max(total // max_bytes, 1)).bit_length() + SPARE_BITS
    known, open_rows, start = None, rows, 0
    while True:
        cells = open_rows.groupBy(F.expr(_bits("bits", 0, depth)).alias("cell")).agg(F.sum("n_bytes").alias("b"), F.count("*").alias("n"))
        cells = common.stored(cells, "shard-cells")
        prefixes = (
            cells.select("b", "n", F.explode(F.transform(F.sequence(F.lit(start), F.lit(depth)), lambda d: F.substring("cell", F.lit(1), d))).alias("shard"))
            .groupBy("shard").agg(F.sum("b").alias("shard_bytes"), F.sum("n").alias("shard_rows"))
        )
        fits = prefixes.where((F.col("shard_bytes") <= max_bytes) | (F.col("shard_rows") == 1))
        chosen = (
            cells.select("cell", F.explode(F.transform(F.sequence(F.lit(start), F.lit(depth)), lambda d: F.substring("cell", F.lit(1), d))).alias("shard"))
            .join(fits, "shard")
            .groupBy("cell").agg(F.min_by(F.struct("shard", "shard_bytes", "shard_rows"), F.length("shard")).alias("s"))
        )
        found = open_rows.join(chosen, F.expr(_bits("bits", 0, depth)) == F.col("cell"), "left")
        found = common.stored(found.select("doc_id", "n_bytes", "bits", "s.*"), "shards")
        done = found.where("shard IS NOT NULL").drop("bits")
        known = done if known is None else known.unionByName(done)
        open_rows = found.where("shard IS NULL").select("doc_id", "n_bytes", "bits")
        if open_rows.isEmpty():
            return known
        start, depth = depth + 1, min(depth + 8, 128)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of at most 64 MB of text for the documents table."""
    return assign_shards(common.documents(spark, tables_dir), SHARD_BYTES)
