"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on,
with the columns of the documents table; the last returns their token ids. ``run``
applies all of them and stores each stage's documents in the shared checkpoint
folder. Models are trained on the tables in ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlytics.llm import bpe, common, jaccard_join, mixing, secret_scan, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not score as toxic. Null and empty texts stay."""
    model = toxicity.fit_toxicity(common.documents(spark, tables_dir), common.labels(spark, tables_dir))
    return docs.where(toxicity.toxicity(F.col("text"), model) < toxicity.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return jaccard_join.one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    masked = secret_scan.mask_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of small languages repeat until their shares meet the targets. Each
    document stays at least once.
    """
    return mixing.repeat_by_rate(docs, common.labels(spark, tables_dir), power=0.8)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id`` and ``tokens`` of each document."""
    return docs.select("doc_id", bpe.encode_column(F.col("text"), spark, bpe.read_tokenizer()).alias("tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_languages),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the corpus made from the documents table."""
    docs = common.documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = common.stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables_dir)
