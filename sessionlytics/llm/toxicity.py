"""Toxicity scores by compression distance.

Two zstandard dictionaries are made from labelled text, one of wording that is
typical of toxic documents, one of wording that is common in ordinary ones. A
window of a text that the toxic dictionary compresses better than the ordinary
one looks toxic, and a document is as toxic as its most toxic window.

Windows are single words, because a few abusive words make a document toxic
however long it is. zstandard spends several bytes on any match, more than a
short word has to save. So each byte is spelled as three code bytes before it is
compressed, and a match of a few letters then counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlytics.llm import common

# Labelled documents that the dictionaries and the threshold are learned from.
MAX_LABELLED = 20_000
# Words in a dictionary, at most.
DICTIONARY_WORDS = 4_000
# Score from which a document counts as toxic.
TOXIC_SCORE = 0.3
# Longer words are cut into windows of this many bytes.
WINDOW_BYTES = 48
# Windows whose lengths a task remembers.
REMEMBERED = 300_000

_WORD = r"[^\x20\x09-\x0D]+"
_EDGE = ".,;:!?\"'()[]"
_SPELLING = [code.tobytes() for code in np.random.default_rng(1).integers(0, 256, (256, 3), dtype=np.uint8)]


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries (plain text) and the distance that scores TOXIC_SCORE."""

    toxic: bytes
    ordinary: bytes
    threshold: float


def _spelled(text: bytes) -> bytes:
    return b"".join(map(_SPELLING.__getitem__, text))


def _compressor(text: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(_spelled(text), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(
        dict_data=content,
        compression_params=zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTOPT, min_match=6, window_log=18, hash_log=16, chain_log=16,
            search_log=4, target_length=16, write_content_size=False, write_dict_id=False, write_checksum=False,
        ),
    )


def _distances(toxic: bytes, ordinary: bytes):
    """Arrow function: for each text the largest share of a window's length that
    the toxic dictionary saves over the ordinary one, 0 where it saves nothing; -1
    without words.
    """

    def run(texts: pa.Array) -> pa.Array:
        by_toxic, by_ordinary = _compressor(toxic), _compressor(ordinary)
        edge = _EDGE.encode()
        known: dict[bytes, float] = {}

        def distance(word: bytes) -> float:
            most = 0.0
            for i in range(0, len(word), WINDOW_BYTES):
                spelled = _spelled(b" " + word[i : i + WINDOW_BYTES] + b" ")
                length = len(by_toxic.compress(spelled))
                if length < len(spelled):  # else nothing can be saved
                    most = max(most, (len(by_ordinary.compress(spelled)) - length) / len(spelled))
            return most

        def document(text: str) -> float:
            # Bytes are split at space and ASCII 9-13 only.
            words = {word.strip(edge) for word in set(text.lower().encode().split())}
            if len(known) >= REMEMBERED:
                known.clear()
            for word in words.difference(known):
                known[word] = distance(word)
            return max(map(known.__getitem__, words), default=-1.0)

        return pa.array([document(t.as_py() or "") for t in texts], pa.float64())

    return run


def _distance(text: Column, toxic: bytes, ordinary: bytes) -> Column:
    return F.arrow_udf(_distances(toxic, ordinary), "double")(text)


def _dictionaries(sample: DataFrame) -> tuple[bytes, bytes]:
    """Typical words of toxic documents and common words of ordinary ones, the most
    useful last. A word counts once for each word that it follows, so a passage
    that many documents copy weighs no more than one.
    """
    words = F.transform(F.regexp_extract_all(F.lower("text"), F.lit(_WORD.replace("\\x20", " ")), F.lit(0)), lambda w: F.trim(w, F.lit(_EDGE)))
    follows = (
        sample.select("label", words.alias("w"))
        .select("label", F.explode(F.arrays_zip(F.col("w").alias("word"), F.concat(F.array(F.lit("")), "w").alias("before"))).alias("p"))
        .where(F.length("p.word").between(1, WINDOW_BYTES))
        .select("label", "p.word", "p.before")
        .distinct()
    )
    toxic, ordinary = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    counts = common.stored(follows.groupBy("word").agg(toxic.alias("t"), ordinary.alias("o")), "toxicity-words")
    total = counts.agg(F.sum("t"), F.sum("o")).first()
    n_toxic, n_ordinary = (max(x or 0, 1) for x in total)
    ratio = (F.col("t") / n_toxic) / ((F.col("o") + 0.5) / n_ordinary)
    evidence = F.col("t") * F.ln(ratio)
    typical = counts.where((F.col("t") > 0) & (ratio > 3)).where(evidence >= 12)
    found = [
        [r[0] for r in chosen.limit(DICTIONARY_WORDS).collect()]
        for chosen in (
            typical.orderBy(F.desc("t"), "word").select("word"),
            counts.where("o > 0").orderBy(F.desc("o"), "word").select("word"),
        )
    ]
    return tuple((" " + " ".join(reversed(words)) + " ").encode() for words in found)


def fit_toxicity(docs: DataFrame, marks: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from up to ``max_labelled`` documents that ``marks`` (doc_id, toxic)
    labels. The threshold is the distance with the best F1 on these. Without toxic
    examples nothing is toxic.
    """
    sample = common.stored(common.labelled_texts(docs, marks, "toxic", max_labelled), "toxicity-sample")
    toxic, ordinary = _dictionaries(sample)
    scored = sample.repartition(sample.sparkSession.sparkContext.defaultParallelism).select(
        "label", _distance(F.col("text"), toxic, ordinary).alias("d")
    ).toPandas()
    steps = np.arange(0.05, 1.0, 0.01)
    is_toxic = scored["label"].to_numpy() == 1
    if not is_toxic.any():
        return ToxicityModel(toxic, ordinary, 2.0)
    distance = scored["d"].to_numpy()
    f1 = np.array([2 * (is_toxic & (distance >= s)).sum() / ((distance >= s).sum() + is_toxic.sum()) for s in steps])
    best = steps[f1 >= f1.max() - 1e-3]
    return ToxicityModel(toxic, ordinary, float(best[len(best) // 2]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each text; TOXIC_SCORE at the model's threshold. Null,
    empty and blank texts score near 0.
    """
    distance = _distance(text, model.toxic, model.ordinary)
    odds = math.log(TOXIC_SCORE / (1 - TOXIC_SCORE))
    return 1 / (1 + F.exp(-(20 * (distance - model.threshold) + odds)))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document: ``doc_id``, ``held_out``, ``score``, ``predicted``.
    A quarter of the ids is held out: their labels are never read.
    """
    docs, held_out = common.documents(spark, tables_dir), common.fold(F.col("doc_id"), 4) == 2
    model = fit_toxicity(docs, common.labels(spark, tables_dir).where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
