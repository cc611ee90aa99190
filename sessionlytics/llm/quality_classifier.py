"""Quality scores from a naive Bayes support vector machine.

A document is the set of its n-grams: three-byte sequences (so that case,
symbols and layout count), words and word pairs. A word that repeats the one
before is read as a ditto mark, which makes runs of any word one n-gram. Each
n-gram's indicator is scaled by its log-count ratio between good and poor
documents, and a linear hinge-loss model is fitted to the scaled indicators by
dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlytics.llm import common
from sessionlytics.llm.ngrams import shingle_hashes, text_blocks, word_hashes

# Labelled documents that the model is fitted to; about 10 kB of n-grams each.
MAX_LABELLED = 8_000
# N-grams share this many weights by their hash.
WEIGHTS = 1 << 18
# Penalty of a margin violation, smoothing of the counts, passes over the examples.
COST, SMOOTHING, PASSES = 1.0, 1.0, 15

_DITTO = np.uint64(0x5851F42D4C957F2D)


def ngram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text, as sorted weight numbers."""
    for _, data, offsets in text_blocks(texts):
        words, owner = word_hashes(data, offsets)
        if len(words) > 1:
            again = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
            words = np.concatenate((words[:1], np.where(again, _DITTO, words[1:])))
        pairs, pair_owner = shingle_hashes(words, owner, 2)
        wide = data.astype(np.uint32)
        bytes3 = (wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(2654435761) >> 14 if len(data) > 2 else wide[:0]
        at = np.arange(len(offsets))
        word_at, pair_at = np.searchsorted(owner, at), np.searchsorted(pair_owner, at)
        words, pairs = ((x >> np.uint64(46)).astype(np.uint32) for x in (words, pairs))
        for i in at[:-1]:
            own = np.concatenate((
                bytes3[offsets[i] : max(offsets[i], offsets[i + 1] - 2)],
                words[word_at[i] : word_at[i + 1]], pairs[pair_at[i] : pair_at[i + 1]],
            ))
            own.sort()
            yield own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own


def count_ratios(examples: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each n-gram's smoothed share in good and in poor examples."""
    shares = []
    for side in (True, False):
        own = [x for x, y in zip(examples, good, strict=True) if y == side]
        counts = SMOOTHING + np.bincount(np.concatenate(own) if own else np.zeros(0, int), minlength=WEIGHTS)
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1])


def fit_hinge(examples: list[np.ndarray], good: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear model with the least squared hinge loss on
    the scaled indicators (each example at unit length), by dual coordinate
    descent. Both classes weigh the same in total.
    """
    side = np.where(good, 1.0, -1.0)
    share = np.where(good, good.mean(), 1 - good.mean())
    slack = 1 / (2 * COST * (0.5 / share))
    values = [scale[x] / max(float(np.linalg.norm(scale[x])), 1e-9) for x in examples]
    weights, bias, dual = np.zeros(len(scale)), 0.0, np.zeros(len(examples))
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(examples)):
            x, v = examples[i], values[i]
            gradient = side[i] * (weights[x] @ v + bias) - 1 + slack[i] * dual[i]
            step = max(dual[i] - gradient / (2 + slack[i]), 0.0) - dual[i]
            if step:
                dual[i] += step
                weights[x] += step * side[i] * v
                bias += step * side[i]
    return weights, bias


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([x.view(np.int32) for x in ngram_sets(batch["text"])], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch["label"], sets], ["label", "ngrams"])


def _margins(scale: np.ndarray, weights: np.ndarray, bias: float):
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for x in ngram_sets(texts):
            ratio = scale[x]
            out.append(float(weights[x] @ ratio) / max(float(np.linalg.norm(ratio)), 1e-9) + bias)
        return pa.array(out, pa.float64())

    return run


def quality(text: Column, model: tuple[np.ndarray, np.ndarray, float]) -> Column:
    """Score from 0 (poor) to 1 (good) of each text; 0.5 on the model's boundary.
    Null and empty texts have no n-grams, so the bias alone decides.
    """
    return 1 / (1 + F.exp(-3 * F.arrow_udf(_margins(*model), "double")(text)))


def fit_quality(docs: DataFrame, marks: DataFrame, max_labelled: int = MAX_LABELLED):
    """Count ratios, weights and bias from up to ``max_labelled`` documents that
    ``marks`` (doc_id, quality) labels. Without examples of both kinds every text
    scores the same.
    """
    sample = common.labelled_texts(docs, marks, "quality", max_labelled)
    rows = sample.mapInArrow(_features, "label int, ngrams array<int>").toArrow()
    good = rows["label"].to_numpy() == 1
    if good.all() or not good.any():
        return np.zeros(WEIGHTS, np.float32), np.zeros(WEIGHTS, np.float32), float(bool(len(good)) and bool(good.all()))
    lists = pa.concat_arrays(rows["ngrams"].chunks)
    examples = np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1])
    scale = count_ratios(examples, good)
    weights, bias = fit_hinge(examples, good, scale)
    return scale.astype(np.float32), weights.astype(np.float32), bias


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document: ``doc_id``, ``held_out``, ``score``, ``predicted``.
    A third of the ids is held out: their labels are never read.
    """
    docs, held_out = common.documents(spark, tables_dir), common.fold(F.col("doc_id"), 3) == 1
    model = fit_quality(docs, common.labels(spark, tables_dir).where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
