"""Order MinHash fingerprints, which tell apart texts that hold the same passages in
another order.

The k-mers of a text are its runs of words, each numbered by how often it has
occurred before, so repeats count. A fingerprint has one value for each of several
hash orders: the k-mers that come first in that order, put back into text order and
hashed together. Two texts agree in a value if they share these k-mers and hold them
in the same order, so both replaced and moved passages lower their likeness.

The orders are dealt in rounds. In each round a k-mer enters one order, and after all
rounds it has been in each order once; an order ranks k-mers by round, then by hash.
Every ranking of a text's k-mers is as likely as any other, as with a separate hash
function for each order, but the first ones of all orders are known after a few rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlytics.functions.columns import evaluate_once
from sessionlytics.llm import common
from sessionlytics.llm.text_columns import hashed, let, places_by_hash, windows, words

# Words in a k-mer, hash orders, and k-mers taken from each order. A prime number of
# orders lets a start and a stride lead each k-mer through all of them.
KMER_WORDS = 2
ORDERS = 67
TUPLE = 2
# K-mers that each order gets on average before its first ones are looked for.
ENOUGH = 16
# Bits of a ranked k-mer below its order, and of these the ones below its round.
ORDER_BITS, ROUND_BITS = 56, 49
# Ranges of ids for each shuffle partition when documents are put in order.
RANGES = 4


def _numbered(keys: str) -> Column:
    """K-mers in text order with their occurrence number hashed in; texts in which
    none repeats need no search for these.
    """
    items = F.col(keys)

    def occurrences(s: Column) -> Column:
        """For each place, in order, the place and the number in one long."""

        def begins(p: Column, j: Column) -> Column:
            return ~F.get(items, F.get(s, j - 1)).eqNullSafe(F.get(items, p))

        firsts = F.filter(F.transform(s, lambda p, j: F.when(begins(p, j), j)), lambda j: j.isNotNull())
        runs = let(firsts, lambda f: F.flatten(F.transform(f, lambda a, r: F.transform(
            F.slice(s, a + 1, F.coalesce(F.get(f, r + 1), F.size(s)) - a),
            lambda p, n: F.shiftleft(p.cast("long"), 32).bitwiseOR(n.cast("long")),
        ))))
        return F.sort_array(runs)

    plain = F.transform(items, lambda k: F.xxhash64(k, F.lit(0)))
    numbered = F.zip_with(items, let(places_by_hash(keys), occurrences), lambda k, o: F.xxhash64(k, o.bitwiseAND((1 << 32) - 1).cast("int")))
    return F.when(F.size(F.array_distinct(items)) == F.size(items), plain).otherwise(numbered)


def _ranked(items: Column, rounds: Column) -> Column:
    """Each item's order, round and hash in one number, for the first ``rounds``."""

    def rank(x: Column, t: Column) -> Column:
        start, stride = F.pmod(x, F.lit(ORDERS)), F.pmod(F.shiftright(x, 20), F.lit(ORDERS - 1)) + 1
        order = F.coalesce((start + stride * t) % ORDERS, F.lit(0).cast("long"))
        value = F.xxhash64(x, t).bitwiseAND((1 << ROUND_BITS) - 1)
        return F.shiftleft(order, ORDER_BITS).bitwiseOR(F.shiftleft(t.cast("long"), ROUND_BITS)).bitwiseOR(value)

    return F.flatten(F.transform(items, lambda x: F.transform(F.sequence(F.lit(0), rounds - 1), lambda t: rank(x, t))))


def _first_of_orders(ranked: str) -> Column:
    """The first TUPLE numbers of each order, from sorted ones."""

    def first(x: Column, i: Column) -> Column:
        return ~F.shiftright(F.get(ranked, i - TUPLE), ORDER_BITS).eqNullSafe(F.shiftright(x, ORDER_BITS))

    return F.filter(ranked, first)


def add_signature(docs: DataFrame, text: Column, name: str) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as an array of ORDERS longs. Null and
    blank texts have an empty one.
    """
    docs = evaluate_once(docs, _h=hashed(words(text)))
    kmers = F.when(F.size("_h") < KMER_WORDS, F.col("_h")).otherwise(windows("_h", KMER_WORDS))
    docs = evaluate_once(docs, _k=kmers)
    docs = evaluate_once(docs, _n=_numbered("_k"), _l=F.least(F.size("_k"), F.lit(TUPLE)))
    few = F.least(F.lit(ORDERS), F.ceil(F.lit(ENOUGH * ORDERS) / F.greatest(F.size("_n"), F.lit(1)))).cast("int")
    docs = evaluate_once(docs, _r=_ranked(F.col("_n"), few))
    docs = evaluate_once(docs, _s=F.sort_array("_r"))
    docs = evaluate_once(docs, _f=_first_of_orders("_s"))
    # Where an order is still short of k-mers, all rounds are needed.
    short = F.size("_f") < F.col("_l") * ORDERS
    docs = evaluate_once(docs, _all=F.when(short, _ranked(F.col("_n"), F.lit(ORDERS))))
    docs = evaluate_once(docs, _sorted=F.sort_array("_all"))
    first = F.when(short, _first_of_orders("_sorted")).otherwise(F.col("_f"))
    # An intersection keeps the order of its first array, here that of the text.
    docs = evaluate_once(docs, _t=F.array_intersect(F.coalesce("_all", "_r"), first))
    docs = evaluate_once(docs, _o=F.sort_array(F.transform("_t", lambda x, i: F.shiftright(x, ORDER_BITS) * (ORDERS * TUPLE) + i)))

    def value(k: Column) -> Column:
        return F.xxhash64(*[F.get("_t", (F.get("_o", k * F.col("_l") + F.least(F.lit(j), F.col("_l") - 1)) % (ORDERS * TUPLE)).cast("int")) for j in range(TUPLE)])

    values = F.when(F.size("_t") > 0, F.transform(F.sequence(F.lit(0), F.lit(ORDERS - 1)), value)).otherwise(F.array().cast("array<bigint>"))
    return evaluate_once(docs, **{name: values}).drop("_h", "_k", "_n", "_l", "_r", "_s", "_f", "_all", "_sorted", "_t", "_o")


def likeness(a: Column, b: Column) -> Column:
    """Share of orders in which two fingerprints agree, 0 to 1; two empty ones are
    alike.
    """
    longer = F.greatest(F.size(a), F.size(b))
    agree = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    return F.when(longer == 0, 1.0).otherwise(agree / longer)


def _as_text(signature: Column) -> Column:
    return F.array_join(F.transform(signature, lambda v: F.lpad(F.hex(v), 16, "0")), "")


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id", prepare=None) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the document with the next smaller id;
    the one with the smallest has those of the largest. Null ids come last. Rows
    with the same id follow each other by the hash of all columns of ``docs``.

    ``prepare`` adds columns to each document first; it runs once for each, and
    ``columns`` may name what it adds.

    Documents are dealt to ranges of ids, so no task orders all of them. A copy of the
    first one of each range closes the range before it. Only ids say which these are.
    """
    ranges = RANGES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(id_col, [k / ranges for k in range(1, ranges)])).first()[0]
    above = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts or [])))), lambda c: c < F.col(id_col))) if cuts else F.lit(0)
    own = [F.col(f"`{c}`") for c in docs.columns]
    dealt = docs.withColumns({"_tie": F.xxhash64(*own), "_range": F.when(F.col(id_col).isNull(), -1).otherwise(above), "_copy": F.lit(False)})
    first = dealt.groupBy(F.col("_range").alias("r")).agg(F.max(F.struct(F.col(id_col).alias("id"), "_tie")).alias("f"))
    up = Window.orderBy("r")
    lowest = F.first("r").over(up.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first = F.broadcast(first.withColumn("closes", F.coalesce(F.lead("r").over(up), lowest)))  # a row for each range
    same = (F.col("_range") == F.col("r")) & F.col(id_col).eqNullSafe(F.col("f.id")) & (F.col("_tie") == F.col("f._tie"))
    copies = dealt.join(first, same).select(*own, "_tie", F.col("closes").alias("_range"), F.lit(True).alias("_copy"))
    both = dealt.unionByName(copies)
    both = prepare(both) if prepare else both
    order = Window.partitionBy("_range").orderBy("_copy", F.col(id_col).desc_nulls_last(), F.desc("_tie"))
    return both.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("NOT _copy").drop("_tie", "_range", "_copy")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, of its text with the last third replaced by the
    beginning of the next document, and how alike these and the next one's are.
    """
    docs = common.documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs, ["text", "signature"], prepare=lambda rows: add_signature(rows, F.col("text"), "signature"))
    length = F.length("text")
    cut = F.floor(length / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - cut), F.substring("next.text", F.lit(1), cut))
    docs = evaluate_once(docs, edited=edited, n_chars=length.cast("long"))
    docs = add_signature(docs, F.col("edited"), "edited_signature")
    return docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        _as_text(F.col("signature")).alias("fingerprint"), _as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next.signature")).alias("near_next"),
    )
