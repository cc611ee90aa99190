"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlytics.sources.workdir import delete_path, new_run_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents table."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored labels table."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared checkpoint
    directory and read it back: later stages read only the columns they need,
    Spark knows the table's size when it picks a join, and a lost executor
    costs no recomputation.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``df`` stored for the steps inside the ``with`` block, after which its new folder is
    removed. What these steps hand on must itself be stored by then.
    """
    path = new_run_dir(df.sparkSession, purpose)
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        delete_path(df.sparkSession, path)


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``folds``. A null id
    counts as the empty text, so it has a fold too.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_texts(
    docs: DataFrame, marks: DataFrame, label: str, max_rows: int, id_col: str = "doc_id"
) -> DataFrame:
    """``text`` and ``label`` (0/1) of up to ``max_rows`` labelled documents, in
    a fixed pseudo-random order of their ids. Rows without a label are left
    out; a repeated id counts once, with its largest label.
    """
    chosen = (
        marks.where(F.col(id_col).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(id_col).alias("_labelled_id"))
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("_labelled_id"), "_labelled_id")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(chosen, F.col("_id") == F.col("_labelled_id")).select("_id", "text", "label")
