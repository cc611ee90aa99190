"""Exact Jaccard similarity join of documents on word shingles, as a join in the
metric space of shingle sets.

The Jaccard distance is a metric, so pivots can cut the space into regions that
are joined on their own. Shingle sets of different texts are almost always at
distance 1 from each other, so whole documents make useless first pivots; the
first pivots here are single shingles. A set lies in the region of its first
shingle in a global order, and the link radius bounds how far its partners can
lie: it is copied into the regions of its next shingles up to the point beyond
which no linked partner can be without a shared region. Within a region the
documents nearest to the region's centre are the next pivots, and every later
member is compared with them. Regions whose members this puts into one component
are finished. The rest of the others goes on to the next level; regions that are
still mixed after the last one are merged by their pivot and joined in blocks.

Frequent shingles come last in the order, so a passage that many documents share
gathers only documents which consist of little else. Exact copies count as one
set. Nothing is capped: the order and the number of pivots change the amount of
work, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlytics.llm import common
from sessionlytics.llm.components import connected_components
from sessionlytics.llm.ngrams import shingle_sets

# A shingle in more sets' regions than this comes late in the order.
FREQUENT = 64
# Cells of the table of frequent shingles (one bit each, so at most 2 MB). A rare
# shingle that shares a frequent one's cell also comes late, for all sets alike.
CELL_BITS = 24
# Longs in a set's sketch, whose bits tell whether an odd number of shingles fall there.
SKETCH_LONGS = 8
# Sets of more shingles fill such a sketch; they have a second one of this many longs.
LONG_SET = 1000
LONG_SKETCH_LONGS = 128
# Pivots of each region at the first and at the second level. Regions with more
# sets that are in different components after these are joined in blocks.
PIVOTS = (1, 32)
# Sets in a block; a task holds two blocks.
BLOCK_SETS = 1000
# Sets compared with one copy of a pivot; a pivot with more has several copies.
GROUP_ROWS = 2000


def _keep_length(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Smallest number of shingles that a linked partner shares with a set of ``n``."""
    return -(-percent * n // 100)


def _fingerprint(shingles: np.ndarray) -> int:
    """64-bit hash of a sorted set of hashes, as a signed long."""
    if not len(shingles):
        return 0
    odd = np.arange(1, 2 * len(shingles), 2, dtype=np.uint64)
    total = int(np.add.reduce((shingles ^ (shingles >> np.uint64(29))) * odd))
    return (total ^ len(shingles)) - (1 << 63)


def _sketch(shingles: np.ndarray, longs: int = SKETCH_LONGS) -> np.ndarray:
    """One bit for each of 64 * ``longs`` cells: whether it holds an odd number of the
    set's shingles. Sets differ in at least as many shingles as their sketches in bits.
    """
    held = np.bincount((shingles % np.uint64(64 * longs)).astype(np.int64), minlength=64 * longs)
    return np.packbits((held & 1).astype(bool)).view(np.int64)


def _in_table(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each hash lies in a cell that is marked in a table of :func:`_bit_table`."""
    cell = (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)
    return (table[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1


def _region_order(shingles: np.ndarray, frequent: np.ndarray | None) -> tuple[np.ndarray, int]:
    """The set in the global order (rare shingles by hash, then frequent ones by
    hash), and how many are rare.
    """
    if frequent is None:
        return shingles, len(shingles)
    late = _in_table(shingles, frequent)
    return np.concatenate((shingles[~late], shingles[late])), int((~late).sum())


def _describe(size: int, percent: int):
    """Arrow function: for each document its set's size, fingerprint and sketches and its
    first regions, for a set that the batch holds more than once only in one row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, sets, counts, sketches, long_sketches, regions = set(), [], [], [], [], []
            for own in shingle_sets(batch["text"], size):
                key = _fingerprint(own)
                sets.append(key)
                counts.append(len(own))
                sketches.append(_sketch(own))
                long_sketches.append(_sketch(own, LONG_SKETCH_LONGS) if len(own) > LONG_SET else None)
                first = own[: len(own) - _keep_length(len(own), percent) + 1] if len(own) else own
                regions.append(None if key in seen else first.view(np.int64))
                seen.add(key)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(sets, pa.int64()), pa.array(counts, pa.int64()), pa.array(sketches, pa.list_(pa.int64())), pa.array(long_sketches, pa.list_(pa.int64())), pa.array(regions, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "set_id", "n_shingles", "sketch", "long_sketch", "regions"],
            )

    return run


def _members(size: int, percent: int, table):
    """Arrow function: a row for each region that a document's set lies in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.frombuffer(table.value, np.uint8)
        for batch in batches:
            seen, parts, heads = set(), [], []
            for own in shingle_sets(batch["text"], size):
                key = _fingerprint(own)
                if len(own) and key not in seen:
                    seen.add(key)
                    ordered, rare = _region_order(own, frequent)
                    parts.append(ordered[: len(own) - _keep_length(len(own), percent) + 1])
                    heads.append((key, len(own), rare, len(parts[-1])))
            if not parts:
                continue
            keys, sizes, rare, copies = np.array(heads, np.int64).T
            place = np.concatenate([np.arange(n) for n in copies])
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (np.concatenate(parts).view(np.int64), np.repeat(keys, copies), np.repeat(sizes, copies).astype(np.int32), np.repeat(rare, copies).astype(np.int32), place.astype(np.int32))],
                ["region", "set_id", "n", "rare", "place"],
            )

    return run


def _verify(size: int, percent: int):
    """Arrow function over rows (pivot, part, is_member, set_id, text) sorted by
    these, so each pivot's own text comes first: the other sets linked to it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, centre = None, np.zeros(0, np.uint64)
        for batch in batches:
            a, part, own, b = (batch[c].to_pylist() for c in ("pivot", "part", "is_member", "set_id"))
            out = []
            for i, shingles in enumerate(shingle_sets(batch["text"], size)):
                if not own[i]:
                    group, centre = (a[i], part[i]), shingles
                elif group == (a[i], part[i]) and len(centre):
                    at = np.minimum(np.searchsorted(centre, shingles), len(centre) - 1)
                    shared = int(np.count_nonzero(centre[at] == shingles))
                    if 100 * shared >= percent * (len(centre) + len(shingles) - shared):
                        out.append((a[i], b[i]))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["a", "b"])

    return run


def _frequent_table(described: DataFrame) -> np.ndarray:
    """Bits of the cells that hold a shingle of at least FREQUENT sets' regions."""
    shingle = F.explode("regions").alias("shingle")
    return _bit_table(described.select(shingle).groupBy("shingle").count().where(F.col("count") >= FREQUENT), "shingle")


def _bit_table(rows: DataFrame, hashes: str) -> np.ndarray:
    """Bits of the cells that hold one of the column's 64-bit ``hashes``."""
    cell = F.shiftrightunsigned(hashes, 64 - CELL_BITS)
    words = (
        rows.select(cell.alias("cell")).groupBy(F.shiftright("cell", 5).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 31 as int))")).alias("bits"))
    ).toArrow()
    table = np.zeros(1 << (CELL_BITS - 5), np.uint32)
    table[words["word"].to_numpy().astype(np.int64)] = words["bits"].to_numpy().astype(np.uint32)
    return table.view(np.uint8)


def _ranked(members: DataFrame, pivots: int) -> DataFrame:
    """The members that share a region with an earlier one: their rank in it, and
    the region's first ``pivots`` members as far as they precede them.
    """
    members = members.repartition("region")  # before columns are made from others, so these are not shuffled
    if "component" not in members.columns:  # each set is one of its own at first
        members = members.withColumn("component", F.col("set_id"))
    order = Window.partitionBy("region").orderBy("rare", "set_id")
    row = F.struct("set_id", "n", "place", "component")
    return members.select(
        "*",
        F.row_number().over(order).alias("rank"),
        F.array(*[F.nth_value(row, k + 1).over(order) for k in range(pivots)]).alias("pivots"),
    ).where("rank > 1")


def _region_pairs(ranked: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a pivot and a later member of its region that can be linked.

    A pair is left out where its sizes differ too much, or where too few shingles
    follow the region's in the order. The region of the first shingle that a
    linked pair shares has enough of them, so no link is lost.
    """
    near = ranked.select("set_id", "n", "place", "component", F.explode("pivots").alias("p"))
    small, large = F.least("n", "p.n"), F.greatest("n", "p.n")
    least_shared = F.ceil(percent * (small + large) / (100 + percent))
    room = F.least(F.col("n") - F.col("place"), F.col("p.n") - F.col("p.place"))
    fits = (F.col("p.component") != F.col("component")) & (100 * small >= percent * large) & (room >= least_shared)
    return near.where(fits).select(F.col("p.set_id").alias("a"), F.col("set_id").alias("b"))


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of sets (a, b) without those whose sketches differ in more bits than the
    shingles of linked sets can.
    """
    short = sets.select("set_id", F.struct("n_shingles", "sketch"))
    both = pairs.join(short.toDF("a", "x"), "a").join(short.toDF("b", "y"), "b")
    differ = sum(F.bit_count(F.get("x.sketch", F.lit(i)).bitwiseXOR(F.get("y.sketch", F.lit(i)))) for i in range(SKETCH_LONGS))
    total = F.col("x.n_shingles") + F.col("y.n_shingles")
    alike = both.where(100 * (total - differ) >= percent * (total + differ)).select("a", "b", total.alias("total"))
    # What is left of long sets is held against their long sketches; other pairs stay.
    long_sets = sets.where("long_sketch IS NOT NULL").select("set_id", "long_sketch")
    both = alike.join(long_sets.toDF("a", "x"), "a", "left").join(long_sets.toDF("b", "y"), "b", "left")
    bits = F.zip_with("x", "y", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.coalesce(F.aggregate(bits, F.lit(0), lambda n, m: n + m), F.lit(0))
    return both.where(100 * (F.col("total") - differ) >= percent * (F.col("total") + differ)).select("a", "b")


def _texts_of(docs: DataFrame, sets: DataFrame, roles: DataFrame, used: ExitStack) -> DataFrame:
    """``roles`` with the text of one document of each ``set_id``, to be read before ``used``
    is closed. Texts without a role are mostly left out before the shuffle.
    """
    wanted = used.enter_context(common.temporary(roles.join(sets.select("set_id", "of"), "set_id"), "jaccard-roles"))
    table = docs.sparkSession.sparkContext.broadcast(_bit_table(wanted, "of.text_hash").tobytes())

    def has_role(hashes: pa.Array) -> pa.Array:
        return pa.array(_in_table(hashes.to_numpy(zero_copy_only=False).view(np.uint64), np.frombuffer(table.value, np.uint8)))

    texts = docs.where(F.arrow_udf(has_role, "boolean")("text_hash")).select(F.col("doc_id").alias("id"), "text", "text_hash")
    same = (F.col("text_hash") == F.col("of.text_hash")) & F.col("id").eqNullSafe(F.col("of.doc_id"))
    return texts.join(wanted, same).select(*roles.columns, "text")


def _measure(docs: DataFrame, sets: DataFrame, pairs: DataFrame, size: int, percent: int, used: ExitStack) -> DataFrame:
    """The linked ones among the pairs of sets (a, b). The sets paired with one
    pivot are compared in groups, each with a copy of its text.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts"))
    grouped = pairs.join(parts, "a").select(
        F.col("a").alias("pivot"), F.expr("pmod(xxhash64(b), parts)").alias("part"), F.lit(True).alias("is_member"), F.col("b").alias("set_id")
    )
    roles = grouped.unionByName(
        grouped.select("pivot", "part", F.lit(False).alias("is_member"), F.col("pivot").alias("set_id")).distinct()
    )
    return (
        _texts_of(docs, sets, roles, used)
        .repartition("pivot", "part")
        .sortWithinPartitions("pivot", "part", "is_member", "set_id")
        .mapInArrow(_verify(size, percent), "a long, b long")
    )


def _block_links(size: int, percent: int):
    """Arrow function over the texts of two blocks: each set with the smallest set
    of its component among them.
    """

    def run(rows: pa.Table) -> pa.Table:
        ids = rows["set_id"].to_numpy()
        sets = list(shingle_sets(pa.concat_arrays(rows["text"].chunks), size))
        counts = np.array([len(x) for x in sets])
        owner = np.repeat(np.arange(len(sets)), counts)
        _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common_column = np.cumsum(held > 1) - 1  # a shingle of one set is in no intersection
        used = held[column] > 1
        owner, column = owner[used], common_column[column[used]]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int(column.max(initial=-1)) + 1, 4096):
            part = (column >= first) & (column < first + 4096)
            holds = np.zeros((len(sets), 4096), np.float32)
            holds[owner[part], column[part] - first] = 1
            shared += holds @ holds.T
        linked = 100 * shared >= percent * (counts[:, None] + counts[None, :] - shared)
        least, before = ids.copy(), None
        while before is None or (least != before).any():
            before = least
            least = np.minimum(before, np.where(linked, before[None, :], np.iinfo(np.int64).max).min(1))
        return pa.table({"a": ids, "b": least})

    return run


def _join_blocks(docs: DataFrame, sets: DataFrame, members: DataFrame, size: int, percent: int, used: ExitStack) -> DataFrame:
    """Links that connect the sets of each region, whatever its size. Regions with
    the same first pivot are one. Its sets are dealt to blocks, and each pair of
    blocks is joined in a task of its own.
    """
    pivot = members.groupBy("region").agg(F.min(F.struct("rare", "set_id"))["set_id"].alias("pivot"))
    placed = members.join(pivot, "region").select("pivot", "set_id").distinct()
    blocks = placed.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    own = F.expr("pmod(xxhash64(set_id), blocks)")
    other = F.explode(F.expr("sequence(0L, greatest(blocks - 2, 0L))"))
    # With one or two blocks all sets meet in one task; else in a task for each pair of blocks.
    dealt = placed.join(blocks, "pivot").select("pivot", "set_id", "blocks", own.alias("own"), other.alias("k"))
    mate = F.when(F.col("k") < F.col("own"), F.col("k")).otherwise(F.col("k") + 1)
    many = F.col("blocks") > 2
    roles = dealt.select(
        "pivot", "set_id",
        F.when(many, F.least("own", mate)).otherwise(0).alias("low"), F.when(many, F.greatest("own", mate)).otherwise(0).alias("high"),
    )
    rows = _texts_of(docs, sets, roles, used)
    return rows.groupBy("pivot", "low", "high").applyInArrow(_block_links(size, percent), "a long, b long").where("a <> b")


def jaccard_components(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_shingles`` (distinct ``size``-word
    shingles) and ``component_id``, the smallest id that links reach from it. Two
    documents are linked when their sets share at least ``percent`` % of their
    union.

    A text with fewer words than ``size`` has its whole word sequence as its only
    shingle. Null, empty and blank texts have no shingles and stay alone, with
    their own id (which may be null). Repeated rows each give a row. A null id
    counts in a component only when no member has an id. Other columns of
    ``docs`` are not read.
    """
    placed = _placed(docs, size, percent, id_col, text_col)
    least = placed.where("n_shingles > 0").groupBy(F.col("component").alias("key")).agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, (F.col("component") == F.col("key")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _placed(docs: DataFrame, size: int, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``component`` (the smallest set of
    it) for each row of ``docs``.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.mapInArrow(_describe(size, percent), f"doc_id {id_type}, text_hash long, set_id long, n_shingles long, sketch array<long>, long_sketch array<long>, regions array<long>")
    with common.temporary(rows, "jaccard-sets") as rows:
        table = spark.sparkContext.broadcast(_frequent_table(rows).tobytes())
        described = common.stored(rows.select("doc_id", "text_hash", "set_id", "n_shingles"), "jaccard-sets")
        # One row for each set, with the document that lends it its text.
        of = F.min(F.struct("text_hash", "doc_id")).alias("of")
        sets = rows.groupBy("set_id").agg(of, *[F.first(c).alias(c) for c in ("n_shingles", "sketch", "long_sketch")])
        sets = common.stored(sets, "jaccard-sets")
    members = docs.mapInArrow(_members(size, percent, table), "region long, set_id long, n int, rare int, place int")
    components = None
    for pivots in PIVOTS:
        with ExitStack() as used:  # only components and the mixed regions go on
            ranked = used.enter_context(common.temporary(_ranked(members, pivots), "jaccard-regions"))
            pairs = used.enter_context(common.temporary(_alike(_region_pairs(ranked, percent).distinct(), sets, percent), "jaccard-candidates"))
            components = _extended(components, _measure(docs, sets, pairs, size, percent, used))
            members = _mixed_regions(ranked.where(F.col("rank") > pivots), components)
    if not members.isEmpty():
        with ExitStack() as used:
            components = _extended(components, _join_blocks(docs, sets, members, size, percent, used))
    return described.join(components, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component", "set_id").alias("component")
    )


def _extended(components: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components after ``links`` (a, b) join those that were known before."""
    if components is not None:
        links = links.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b")))
    return connected_components(links)


def _mixed_regions(members: DataFrame, components: DataFrame) -> DataFrame:
    """The members of regions that hold sets of different components."""
    placed = members.drop("component").join(components, F.col("set_id") == F.col("node"), "left").select(
        "region", "set_id", "n", "rare", "place", F.coalesce("component", "set_id").alias("component")
    )
    mixed = placed.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return common.stored(placed.join(mixed.select("region"), "region", "left_semi"), "jaccard-mixed")


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each component, with all its columns: the one with the smallest
    ``doc_id``, then the smallest hash of its text. A null id is the largest. Texts
    without words all stay.
    """
    placed = common.stored(_placed(docs, size, percent).where("n_shingles > 0"), "jaccard-placed")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = placed.groupBy(F.col("component").alias("key")).agg(F.min(place).alias("first"), F.count("*").alias("rows")).where("rows > 1")
    # The texts that go, and those that stay but have exact repeats with the same id.
    marks = (
        placed.join(first, F.col("component") == F.col("key"))
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.min(place == F.col("first")).alias("_stays"), F.count("*").alias("_rows"))
        .where("NOT _stays OR _rows > 1")
    )
    # Whole rows travel as one column, so no name in docs can clash.
    text = F.coalesce(F.col("row.text"), F.lit(""))
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash"))
    marked = docs.select(F.struct("*").alias("row")).join(common.stored(marks, "jaccard-marks"), same, "left")
    single = marked.where(F.col("_hash").isNull()).select("row.*")
    return single.unionByName(marked.where("_stays").dropDuplicates(["_id", "_hash"]).select("row.*"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: four-word shingles, links at
    85 % of the union.
    """
    return jaccard_components(common.documents(spark, tables_dir), size=4, percent=85)
