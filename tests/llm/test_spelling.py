"""Spelling variants against a search through all pairs, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sessionlytics.llm import spelling


def _docs(spark, texts):
    # The extra columns have names that the operator uses itself.
    return spark.createDataFrame([(t, "x", 7) for t in texts], "text string, word string, n int")


def _brute(texts):
    n = Counter(w for t in texts for w in (t or "").split())
    n = {w: c for w, c in n.items() if len(w) >= 7 and c >= 2}
    near = {w: sorted((x for x in n if spelling.one_edit_apart(w, x)), key=lambda x: (-n[x], x)) for w in n}
    form = {w: x[0] for w, x in near.items() if x and n[x[0]] >= 10 * n[w]}
    out = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return sorted(out)


def _words(rng):
    """Words of few letters and syllables, so that many are near and lists are long."""
    base = ["".join(rng.choices(["an", "na", "tion", "e", "é", "b"], k=rng.randint(3, 7))) for _ in range(150)]
    base += ["nationen" * 5 + x for x in ("a", "ab", "ac", "b", "")] + ["bananan" + "x" * i for i in range(30, 40)]
    for w in list(base):
        i = rng.randrange(len(w))
        base += [w[:i] + w[i + 1 :], w[:i] + "x" + w[i:], w[:i] + "y" + w[i + 1 :]]
    return [w for w in base for _ in range(rng.choice([1, 2, 3, 20, 300]))]


@pytest.mark.parametrize("frequent, long_list", [(64, 1000), (3, 5), (0, 0)])
def test_matches_all_pairs(spark, monkeypatch, frequent, long_list):
    # Small limits, so that few words lead to long grams, divided lists and several blocks.
    for name, value in {"FREQUENT": frequent, "LONG_LIST": long_list, "SEEN": 1, "PAIRS": 500, "ROWS": 300}.items():
        monkeypatch.setattr(spelling, name, value)
    words = _words(random.Random(6))
    texts = [None, "", " \n", " ".join(words[::2]), " ".join(words[1::2])]
    found = spelling.spelling_variants(_docs(spark, texts)).collect()
    assert sorted(map(tuple, found)) == _brute(texts)


def test_words_and_case(spark):
    texts = ["ÉTUDIER Étudier étudier", "abcdefg1ABCDEFG", "short short", "a" * 200_000, "a" * 200_000, "a" * 200_001 + " " + "a" * 200_001]
    counts = {r["word"]: r["n"] for r in spelling.word_counts(_docs(spark, texts)).collect()}
    assert counts == {"Étudier": 2, "abcdefg": 2, "a" * 200_000: 2, "a" * 200_001: 2}
    near = {r["n_near"] for r in spelling.spelling_variants(_docs(spark, texts[3:])).collect()}
    assert near == {1}


def test_empty_table_and_short_words(spark):
    assert spelling.spelling_variants(_docs(spark, ["a"]).limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(_docs(spark, ["a"]), least_letters=3)


def test_one_edit_changes_no_more_grams_than_the_bound():
    rng = random.Random(2)
    for _ in range(2000):
        word = "".join(rng.choices("abc", k=rng.randint(7, 12)))
        frequent = {"".join(rng.choices("abc", k=rng.randint(2, 5))): 100 for _ in range(40)}
        i = rng.randrange(len(word) + 1)
        other = word[:i] + rng.choice("abc") * rng.randint(0, 1) + word[i + rng.randint(0, 1) :]
        found, most = spelling.grams(word, frequent, 5)
        kept = Counter(found) & Counter(spelling.grams(other, frequent, 5)[0])
        assert kept.total() >= len(found) - most > 0
