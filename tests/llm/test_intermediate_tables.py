"""What the similarity join leaves in the shared checkpoint folder. All texts are made up."""

from __future__ import annotations

import random

from sessionlytics.llm import common, components, jaccard_join


def _folders(monkeypatch):
    """The purposes of tables written from now on and of those removed again."""
    written, removed = [], []
    new, delete = common.new_run_dir, common.delete_path
    monkeypatch.setattr(common, "new_run_dir", lambda spark, purpose: written.append(new(spark, purpose)) or written[-1])
    monkeypatch.setattr(common, "delete_path", lambda spark, path: removed.append(path) or delete(spark, path))
    return written, removed


def test_tables_that_no_step_reads_are_removed(spark, monkeypatch):
    written, removed = _folders(monkeypatch)
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(40)) for _ in range(30)]
    texts += [t + " end" for t in texts[:10]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.jaccard_components(docs).collect()}
    assert all(found[30 + i] == found[i] == i for i in range(10)) and len(found) == 40
    assert set(removed) <= set(written)
    left = {path.rsplit("/", 1)[1].rsplit("-", 1)[0] for path in set(written) - set(removed)}
    assert left == {"jaccard-sets", "jaccard-mixed", "components"}


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.jaccard_components(docs).count() == 0
    assert jaccard_join.one_of_each_group(docs).count() == 0


def test_long_chains_are_one_component(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7)]
    random.Random(2).shuffle(edges)
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_steps_to_components_are_small_queries(spark, monkeypatch):
    joins, store = [], components.temporary

    def spy(df, purpose):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return store(df, purpose)

    monkeypatch.setattr(components, "temporary", spy)
    edges = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(30, 40)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(21), 0) | dict.fromkeys([*range(30, 40), 50], 30)
    assert max(joins) == 1
