"""Referral flow: which sources bring sessions to which landing pages.

A session's landing page (target) is the page of its first hit, and its
source label is the traffic source joined with the referral path. Pairs are
counted first; the top-k lists are chosen from those counts, independently
for sources and targets; names outside them are pooled as ``other source`` /
``other target``.

The top-k list of one day is at most ``k`` rows, so joining it is a
broadcast of a proven size; per-day lists are broadcast after a size check. Null names stay null and are matched with
null-safe equality plus a match flag, so a null page can be a top target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlytics.functions.timekeys import PACIFIC, bucket, bucket_key, on_local_days
from sessionlytics.operators.reports import as_facts, top_per_group
from sessionlytics.sources.workdir import join_small, reliable_checkpoint

OTHER_SOURCE = "other source"
OTHER_TARGET = "other target"
# Top lists of at most this many names are broadcast; Spark decides about longer ones.
BROADCAST_K = 10_000


def _check_k(k: int) -> None:
    if k <= 0:
        raise ValueError(f"k must be positive, got {k}")


def referral_pairs(sessions: DataFrame, day: str | None = None, tz: str = PACIFIC) -> DataFrame:
    """Sessions with at least one hit per local day, landing page and source
    label: ``date, target, source, count``. Limited to one day if given.
    """
    facts = as_facts(sessions, tz)
    if day is not None:
        facts = facts.where(on_local_days("visitStartTime", [day], tz))
    counted = (
        facts.where(F.col("hit_count") > 0)
        .groupBy(bucket(F.col("local_s"), "day").alias("_d"), "target", "source")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counted.select(bucket_key(F.col("_d"), "day").alias("date"), "target", "source", "count")


def _shared_pairs(sessions: DataFrame, day: str | None, tz: str) -> DataFrame:
    """Pairs that feed several branches (the pairs themselves and both top
    lists), checkpointed once so the sessions are scanned once rather than
    once per branch. The pairs are an aggregate, far smaller than the input.
    """
    return reliable_checkpoint(referral_pairs(sessions, day, tz))


def _top(pairs: DataFrame, name: str, k: int) -> DataFrame:
    """``rank, <name>, count`` of the k names with most sessions, by count
    descending then name ascending in binary order (null first).

    Planned as a top-k (``TakeOrderedAndProject``); the rank window then
    runs over at most k rows.
    """
    _check_k(k)
    order = [F.col("count").desc(), F.col(name).asc_nulls_first()]
    top = (
        pairs.groupBy(name)
        .agg(F.sum("count").cast("long").alias("count"))
        .orderBy(*order)
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(*order)).cast("long")
    return top.select(rank.alias("rank"), name, "count")


def top_landing_pages(
    sessions: DataFrame, day: str, k: int = 5, tz: str = PACIFIC
) -> DataFrame:
    """The k landing pages with most sessions on ``day``: ``rank, target, count``."""
    return _top(referral_pairs(sessions, day, tz), "target", k)


def top_referral_sources(
    sessions: DataFrame, day: str, k: int = 5, tz: str = PACIFIC
) -> DataFrame:
    """The k source labels with most sessions on ``day``: ``rank, source, count``."""
    return _top(referral_pairs(sessions, day, tz), "source", k)


def _relabel(
    pairs: DataFrame,
    top_sources: DataFrame,
    top_targets: DataFrame,
    keys: list[str],
    broadcast: bool,
) -> DataFrame:
    """Rename names outside their top list; ``keys`` are extra join keys (the day).

    ``broadcast`` is set when the top lists hold at most k rows; per-day lists
    hold k rows per day, so Spark decides by their size (:func:`join_small`).
    """

    def side(top: DataFrame, name: str, tag: str) -> DataFrame:
        cols = [F.col(c).alias(f"{tag}_{c}") for c in keys]
        out = top.select(*cols, F.col(name).alias(f"{tag}_name"), F.lit(True).alias(tag))
        return F.broadcast(out) if broadcast else out

    def join(left: DataFrame, right: DataFrame, on) -> DataFrame:
        return left.join(right, on, "left") if broadcast else join_small(left, right, on, "left")

    def cond(tag: str, name: str):
        c = F.col(name).eqNullSafe(F.col(f"{tag}_name"))
        for k in keys:
            c = c & (F.col(k) == F.col(f"{tag}_{k}"))
        return c

    joined = join(pairs, side(top_sources, "source", "_s"), cond("_s", "source"))
    joined = join(joined, side(top_targets, "target", "_t"), cond("_t", "target"))
    return joined.select(
        *[F.col(c) for c in keys],
        F.when(F.col("_s"), F.col("source")).otherwise(F.lit(OTHER_SOURCE)).alias("source"),
        F.when(F.col("_t"), F.col("target")).otherwise(F.lit(OTHER_TARGET)).alias("target"),
        F.col("count"),
    )


def referral_relabel(
    sessions: DataFrame, day: str, k: int = 5, tz: str = PACIFIC
) -> DataFrame:
    """Report-day pairs with names outside the top k renamed: ``source,
    target, count``. Pairs are not merged.
    """
    pairs = _shared_pairs(sessions, day, tz)
    return _relabel(pairs, _top(pairs, "source", k), _top(pairs, "target", k), [], k <= BROADCAST_K)


def referral_links(sessions: DataFrame, day: str, k: int = 5, tz: str = PACIFIC) -> DataFrame:
    """Report-day flow links after relabelling: ``source, target, value``
    (at most (k+1) x (k+1) rows).
    """
    return (
        referral_relabel(sessions, day, k, tz)
        .groupBy("source", "target")
        .agg(F.sum("count").cast("long").alias("value"))
    )


def referral_nodes(sessions: DataFrame, day: str, k: int = 5, tz: str = PACIFIC) -> DataFrame:
    """Ordered flow nodes: ``position, name``. Top sources in rank order, top
    targets in rank order, then ``other source`` and ``other target``, always
    listed and never de-duplicated.
    """
    pairs = _shared_pairs(sessions, day, tz)
    return _nodes(_top(pairs, "source", k), _top(pairs, "target", k), pairs.sparkSession)


def _nodes(top_sources: DataFrame, top_targets: DataFrame, spark) -> DataFrame:
    others = spark.createDataFrame(
        [(2, 1, OTHER_SOURCE), (3, 1, OTHER_TARGET)], "part int, rank long, name string"
    )
    parts = (
        top_sources.select(F.lit(0).alias("part"), "rank", F.col("source").alias("name"))
        .unionByName(top_targets.select(F.lit(1).alias("part"), "rank", F.col("target").alias("name")))
        .unionByName(others)
    )
    # At most 2k + 2 rows, so one ordered window is cheap.
    position = F.row_number().over(Window.orderBy("part", "rank")).cast("long")
    return parts.select(position.alias("position"), "name")


def _document(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Pack nodes and links into one row without joining two one-row frames."""
    node = F.struct(F.col("position"), F.col("name"))
    link = F.struct(F.col("source"), F.col("target"), F.col("value"))
    stacked = nodes.select(node.alias("n"), F.lit(None).cast(link_type()).alias("l")).unionByName(
        links.select(F.lit(None).cast(node_type()).alias("n"), link.alias("l"))
    )
    return stacked.agg(
        F.transform(
            F.sort_array(F.collect_list("n")), lambda x: F.struct(x.getField("name").alias("name"))
        ).alias("nodes"),
        F.sort_array(F.collect_list("l")).alias("links"),
    )


def node_type() -> str:
    return "struct<position:bigint,name:string>"


def link_type() -> str:
    return "struct<source:string,target:string,value:bigint>"


def referral_flow_document(
    sessions: DataFrame, day: str, k: int = 5, tz: str = PACIFIC
) -> DataFrame:
    """The report day's flow as one row: ``nodes array<struct<name>>`` in
    position order and ``links array<struct<source, target, value>>`` ordered
    by source then target.
    """
    pairs = _shared_pairs(sessions, day, tz)
    top_s, top_t = _top(pairs, "source", k), _top(pairs, "target", k)
    links = (
        _relabel(pairs, top_s, top_t, [], k <= BROADCAST_K)
        .groupBy("source", "target")
        .agg(F.sum("count").cast("long").alias("value"))
    )
    return _document(_nodes(top_s, top_t, pairs.sparkSession), links)


def referral_links_per_day(sessions: DataFrame, k: int = 5, tz: str = PACIFIC) -> DataFrame:
    """Flow links of every local day at once, each day with its own top k:
    ``date, source, target, value``.

    The per-day top lists are at most k rows per day, taken with a
    ``WindowGroupLimit`` so no day's full name list is gathered in one task.
    """
    _check_k(k)
    pairs = _shared_pairs(sessions, None, tz)

    def per_day_top(name: str) -> DataFrame:
        totals = pairs.groupBy("date", name).agg(F.sum("count").cast("long").alias("count"))
        return top_per_group(
            totals, ["date"], [F.col("count").desc(), F.col(name).asc_nulls_first()], k
        )

    relabelled = _relabel(pairs, per_day_top("source"), per_day_top("target"), ["date"], False)
    return relabelled.groupBy("date", "source", "target").agg(
        F.sum("count").cast("long").alias("value")
    )


def referral_flow_documents_per_day(
    sessions: DataFrame, k: int = 5, tz: str = PACIFIC
) -> DataFrame:
    """The flow document of every local day with sessions that have hits:
    ``date, nodes, links``, each day with its own top k sources and landing
    pages (as :func:`referral_flow_document` for that day).

    Each day's document holds at most 2k + 2 nodes and (k+1)^2 links, so the
    per-day collection is bounded whatever the day's traffic.
    """
    _check_k(k)
    pairs = _shared_pairs(sessions, None, tz)

    def per_day_top(name: str) -> DataFrame:
        totals = pairs.groupBy("date", name).agg(F.sum("count").cast("long").alias("count"))
        return top_per_group(
            totals, ["date"], [F.col("count").desc(), F.col(name).asc_nulls_first()], k
        )

    top_s, top_t = per_day_top("source"), per_day_top("target")
    links = (
        _relabel(pairs, top_s, top_t, ["date"], False)
        .groupBy("date", "source", "target")
        .agg(F.sum("count").cast("long").alias("value"))
    )
    others = pairs.select("date").distinct().select(
        "date",
        F.inline(
            F.array(
                F.struct(F.lit(2).alias("part"), F.lit(1).cast("long").alias("rank"), F.lit(OTHER_SOURCE).alias("name")),
                F.struct(F.lit(3).alias("part"), F.lit(1).cast("long").alias("rank"), F.lit(OTHER_TARGET).alias("name")),
            )
        ),
    )
    nodes = (
        top_s.select("date", F.lit(0).alias("part"), "rank", F.col("source").alias("name"))
        .unionByName(top_t.select("date", F.lit(1).alias("part"), "rank", F.col("target").alias("name")))
        .unionByName(others)
    )
    node = F.struct(F.col("part"), F.col("rank"), F.col("name"))
    link = F.struct(F.col("source"), F.col("target"), F.col("value"))
    node_t = "struct<part:int,rank:bigint,name:string>"
    stacked = nodes.select("date", node.alias("n"), F.lit(None).cast(link_type()).alias("l")).unionByName(
        links.select("date", F.lit(None).cast(node_t).alias("n"), link.alias("l"))
    )
    return stacked.groupBy("date").agg(
        F.transform(
            F.sort_array(F.collect_list("n")), lambda x: F.struct(x.getField("name").alias("name"))
        ).alias("nodes"),
        F.sort_array(F.collect_list("l")).alias("links"),
    )
