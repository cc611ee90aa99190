"""Hard negatives for contrastive training: rows of another label that score close to,
but clearly below, an anchor's positives.

Vectors are whole numbers, so scores (inner products) are exact. Several rows share
one multiplication: their components, biased so that none is negative, lie in separate
fields of one wide integer. The product with an anchor's component multiplies all
fields at once, and their sums are the scores, still apart. Doubles hold integers of
53 bits exactly, so these products run in a matrix library.

Anchors and rows are dealt to blocks of bounded size, and each pair of blocks meets in
one task, which returns its best rows only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlytics.llm.common import stored

# Rows, and anchors, in a block.
BLOCK_ROWS = 4096
# Anchors whose scores a task holds at once.
SLICE = 256
# Bits of an integer that a double holds exactly.
WIDE_BITS = 53
# Components from this size on are multiplied one by one.
LARGE = 1 << 20


def _packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of each anchor with each row, several rows to a multiplication."""
    least_a, least_r = int(anchors.min(initial=0)), int(rows.min(initial=0))
    a, r = anchors - least_a, rows - least_r
    bits = max(1, (a.shape[1] * int(a.max(initial=0)) * int(r.max(initial=0))).bit_length())
    fields = max(1, WIDE_BITS // bits)
    n = len(rows)
    r = np.concatenate((r, np.zeros((-n % fields, r.shape[1]), np.int64)))
    packed = sum(r[k::fields].astype(np.float64) * 2.0 ** (bits * k) for k in range(fields))
    sums = (a.astype(np.float64) @ packed.T).astype(np.int64)
    scores = np.empty((len(anchors), len(r)), np.int64)
    for k in range(fields):
        scores[:, k::fields] = (sums >> (bits * k)) & ((1 << bits) - 1)
    unbias = least_a * rows.sum(1)[None, :] + least_r * anchors.sum(1)[:, None] - anchors.shape[1] * least_a * least_r
    return scores[:, :n] + unbias


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of each anchor with each row (int64 matrices of the same
    width). Scores beyond a long become the nearest long.
    """
    large_a, large_r = ((x >= LARGE) | (x <= -LARGE) for x in (anchors, rows))
    large_a, large_r = large_a.any(1), large_r.any(1)
    scores = np.empty((len(anchors), len(rows)), np.int64)
    # Fields must fit into the wide integer at least once.
    fits = anchors.shape[1] * (2 * LARGE) ** 2 < 1 << WIDE_BITS
    if fits:
        scores[np.ix_(~large_a, ~large_r)] = _packed_products(anchors[~large_a], rows[~large_r])
    else:
        large_a = np.ones(len(anchors), bool)
    bounds = np.iinfo(np.int64)
    for own, other in ((large_a, np.ones(len(rows), bool)), (~large_a, large_r)):
        if own.any() and other.any():
            exact = anchors[own].astype(object) @ rows[other].astype(object).T
            scores[np.ix_(own, other)] = np.clip(exact, bounds.min, bounds.max).astype(np.int64)
    return scores


def _first(scores: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` places among ``at`` with the highest scores; of equal ones the first."""
    own = scores[at]
    if len(own) > k:
        keep = own >= np.partition(own, len(own) - k)[len(own) - k]
        at, own = at[keep], own[keep]
    return at[np.lexsort((at, ~own))[:k]]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; short ones end in zeros."""
    lists = vectors.combine_chunks()
    lengths = np.asarray(lists.value_lengths())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width)[None, :] < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _meet(choose, names: list[str]):
    """Arrow function over a block of anchors and one of rows: for each anchor, what
    ``choose`` takes from the scores of the rows, which are in the order of their ids.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        is_anchor = table["is_anchor"].to_numpy()
        width = max(pa.compute.max(pa.compute.list_value_length(table["vector"])).as_py() or 0, 1)
        own, rows = table.filter(pa.array(is_anchor)), table.filter(pa.array(~is_anchor))
        a, r = _matrix(own["vector"], width), _matrix(rows["vector"], width)
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        found = [[] for _ in names]
        for start in range(0, len(a), SLICE):
            scores = inner_products(a[start : start + SLICE], r)
            for line, anchor in zip(scores, own.slice(start, SLICE).select(["id", "label", "positives"]).to_pylist(), strict=True):
                for values in choose(line, ids, labels, anchor):
                    for column, value in zip(found, values, strict=True):
                        column.append(value)
        flat = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in found]
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(names, flat, strict=True)})

    return run


def _positives(k: int):
    def choose(scores, ids, labels, anchor):
        at = _first(scores, np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"])), k)
        yield np.full(len(at), anchor["id"]), ids[at], scores[at]

    return choose


def _negatives(k: int, low: int, high: int):
    def choose(scores, ids, labels, anchor):
        other = (labels != anchor["label"]) & (ids != anchor["id"])
        for place, positive in enumerate(anchor["positives"]):
            least, most = -(-low * positive // 100), high * positive // 100
            at = _first(scores, np.flatnonzero(other & (scores >= least) & (scores <= most)), k)
            yield np.full(len(at), anchor["id"]), np.full(len(at), place), ids[at], scores[at]

    return choose


def _blockwise(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], choose, names: list[str]) -> DataFrame:
    """``choose`` on every pair of a block of ``anchors`` and one of ``rows``."""
    n_anchors, n_rows = blocks
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    dealt = anchors.select(
        F.expr(f"pmod(xxhash64(id), {n_anchors})").cast("int").alias("a"), every[1].alias("r"), F.lit(True).alias("is_anchor"),
        "id", "label", "vector", "positives",
    ).unionByName(rows.select(
        every[0].alias("a"), F.expr(f"pmod(xxhash64(spread), {n_rows})").cast("int").alias("r"), F.lit(False).alias("is_anchor"),
        "id", "label", "vector", F.lit(None).cast("array<bigint>").alias("positives"),
    ))
    return dealt.groupBy("a", "r").applyInArrow(_meet(choose, names), ", ".join(f"{n} long" for n in names))


def integer_vectors(rows: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` (each component times ``scale``, rounded down) of
    the rows whose label is not null and whose components are all finite numbers.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"),
    )


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives of the rows for which ``is_anchor`` (over the columns of ``rows``)
    holds: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the first ``positives`` other rows of its label by score,
    then id. For each, the first ``negatives`` rows of other labels that score ``low`` to
    ``high`` percent of the positive's score are ranked from 1. Anchors without positives
    or negatives give no rows.

    Rows with a null id, label, vector or component, or one that is not finite, take no
    part. A vector shorter than others counts as ending in zeros. Rows that share an id
    are each compared, but never with an anchor of this id, and one of them is the anchor.
    Other columns of ``rows`` are not read.
    """
    marked = rows.withColumn(id_col, F.when(is_anchor, F.col(id_col)))
    chosen = integer_vectors(marked, scale, id_col, vector_col, label_col)
    chosen = chosen.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("of")).select("id", "of.*")
    anchors = stored(chosen, "anchors")
    everything = integer_vectors(rows, scale, id_col, vector_col, label_col)
    everything = stored(everything.withColumn("spread", F.monotonically_increasing_id()), "integer-vectors")
    blocks = tuple(max(1, -(-x.count() // BLOCK_ROWS)) for x in (anchors, everything))

    alone = anchors.withColumn("positives", F.array().cast("array<bigint>"))
    near = _blockwise(alone, everything, blocks, _positives(positives), ["anchor_id", "positive_id", "positive_score"])
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = stored(near.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < positives), "positives")

    scores = near.groupBy(F.col("anchor_id").alias("of")).agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("best"))
    ready = anchors.join(scores, F.col("id") == F.col("of")).withColumn("positives", F.col("best.positive_score"))
    found = _blockwise(ready, everything, blocks, _negatives(negatives, low, high), ["anchor_id", "place", "negative_id", "negative_score"])
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return found.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
