"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlytics.llm.common import stored, temporary


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node is either a centre or has one edge, to a centre."""
    ends = F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("below")), F.struct(F.col("v").alias("node"), F.lit(0).alias("below"))))
    nodes = edges.select(ends.alias("end")).groupBy("end.node").agg(F.sum("end.below").alias("below"), F.count("*").alias("n"))
    return nodes.where("below > 0 AND n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of
    the undirected ``edges`` (a, b: long, not null).

    Alternates two steps until the edges are stars around the smallest nodes:
    each node sends its larger neighbours to its smallest one, then its smaller
    ones. Both only take minima per node, so a hub is combined before the
    shuffle, and a few passes are enough even for long chains. Each step is stored, so
    Spark's driver plans only small queries.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    passed = ExitStack()
    edges = passed.enter_context(temporary(edges, "components"))
    while not _are_stars(edges):
        kept = ExitStack()
        with passed:  # the edges of the pass before go once the new ones are stored
            least = edges.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m"))
            large = edges.join(least, F.col("v") == F.col("n"), "left").select("u", F.coalesce("m", "v").alias("v")).distinct()
            large = passed.enter_context(temporary(large, "components"))
            least = large.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m"))
            sent = F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
            small = large.join(least, F.col("u") == F.col("n")).select(F.inline(sent)).where("u <> v").distinct()
            edges = kept.enter_context(temporary(small, "components"))
        passed = kept
    with passed:
        edges = stored(edges, "components")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
