"""Which sets the similarity join compares by their texts. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from sessionlytics.llm import jaccard_join


def test_sketches_differ_in_no_more_bits_than_sets():
    rng = np.random.default_rng(3)
    for size in (1, 50, 5000):
        a, b = (np.unique(rng.integers(0, 2 * size, size, dtype=np.uint64)) for _ in range(2))
        bits = np.bitwise_count(jaccard_join._sketch(a) ^ jaccard_join._sketch(b)).sum()
        assert bits <= len(np.setxor1d(a, b)) and not (jaccard_join._sketch(a) ^ jaccard_join._sketch(a)).any()


def test_texts_that_share_only_a_passage_are_not_compared(spark, monkeypatch):
    rng = random.Random(8)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage = words(60)
    texts = [f"{passage} {words(40)}" for _ in range(20)]
    texts.append(texts[0] + " end")
    compared, measure = [], jaccard_join._measure

    def spy(docs, described, pairs, *rest):
        compared.extend(pairs.collect())
        return measure(docs, described, pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_measure", spy)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.jaccard_components(docs).collect()}
    assert found == {i: i for i in range(20)} | {20: 0}
    assert len(compared) == 1


def test_long_texts_that_share_only_a_passage_are_not_compared(spark, monkeypatch):
    rng = random.Random(9)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage = words(900)
    texts = [f"{passage} {words(3000)}" for _ in range(6)]
    texts.append(texts[0] + " end")
    compared, measure = [], jaccard_join._measure

    def spy(docs, described, pairs, *rest):
        compared.extend(pairs.collect())
        return measure(docs, described, pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_measure", spy)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.jaccard_components(docs).collect()}
    assert found == {i: i for i in range(6)} | {6: 0}
    assert len(compared) == 1
