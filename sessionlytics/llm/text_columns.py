"""Column expressions over the words of a text, for operators that run in Spark's
own functions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """Runs of characters other than space and ASCII 9-13; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \x09-\x0D]+"), "")


def hashed(items: Column) -> Column:
    """64-bit hash of each item of an array."""
    return F.transform(items, lambda x: F.xxhash64(x))


def windows(hashes: str, size: int) -> Column:
    """Hash of each run of ``size`` items of the array column ``hashes``."""
    run = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - size), lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(size)])
    )
    return F.when(F.size(hashes) >= size, run).otherwise(F.array().cast("array<bigint>"))


# Bits of a packed number that hold a place in the text; the rest are of the hash.
PLACE_BITS = 22


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, though ``use`` reads it for each
    item of an array.
    """
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def places_by_hash(hashes: str) -> Column:
    """Places of the items of the array column ``hashes``, ordered by hash and then
    by place, so equal items are neighbours.

    A hash's upper bits and its place share one number where this is exact: all
    places fit, and no two hashes differ in their lower bits only. Numbers sort much
    faster than the pairs that other texts need.
    """
    low = (1 << PLACE_BITS) - 1
    keys = F.col(hashes)
    upper = F.transform(keys, lambda h: h.bitwiseAND(~low))
    exact = (F.size(keys) <= low + 1) & (F.size(F.array_distinct(upper)) == F.size(F.array_distinct(keys)))
    packed = F.sort_array(F.transform(keys, lambda h, i: h.bitwiseAND(~low).bitwiseOR(i.cast("long"))))
    pairs = F.sort_array(F.transform(keys, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    return F.when(exact, F.transform(packed, lambda x: x.bitwiseAND(low).cast("int"))).otherwise(F.transform(pairs, lambda x: x["place"]))
