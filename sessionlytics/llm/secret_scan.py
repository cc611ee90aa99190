"""Secrets in texts, found with a trigram index.

Each rule is a regular expression. The trigrams that any match must hold are
derived from it as alternatives of sets (``password`` or ``token`` or ...). The
index lists the texts that hold each of these trigrams; intersecting its lists
gives the few texts in which a rule can match, and only these are searched. Rules
without mandatory trigrams (runs of hex digits) search every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlytics.functions.columns import evaluate_once
from sessionlytics.llm import common

_SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``pattern`` must mean the same in Java and in Python. Of
    its matches only those count whose ``group`` has ``shortest`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Published formats of further credentials.
MORE_RULES = (
    Rule("github", "(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + MORE_RULES


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams of which every match holds at least one set
    whole, or None where a match need not hold any.
    """
    # Each way through the pattern: its trigrams so far, and the text that it ends with.
    ways = [(frozenset(), "")]

    def closed(way: tuple[frozenset[str], str]) -> tuple[frozenset[str], str]:
        held, text = way
        return held | {text[i : i + 3] for i in range(len(text) - 2)}, ""

    def follow(ways: list, items) -> list:
        for op, value in items:
            kind = str(op)
            if kind == "LITERAL":
                ways = [(held, text + chr(value).lower()) for held, text in ways]
            elif kind == "SUBPATTERN":
                ways = follow(ways, value[-1])
            elif kind == "BRANCH":
                ways = [way for branch in value[1] for way in follow(ways, branch)]
            elif kind == "MAX_REPEAT" and value[:2] == (0, 1):
                ways = ways + follow(ways, value[2])
            elif kind == "MAX_REPEAT" and value[0] > 0:
                ways = [closed(way) for way in follow(ways, value[2])]
            else:
                ways = [closed(way) for way in ways]
            ways = list(dict.fromkeys(ways))
        return ways

    found = {closed(way)[0] for way in follow(ways, re._parser.parse(pattern))}
    found = {a for a in found if not any(b < a for b in found)}
    return None if frozenset() in found else sorted(found, key=sorted)


def _candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``key`` of each text in which rules can match, and these ``rules`` as bits."""
    spark = texts.sparkSession
    clauses = [(i, c) for i, rule in enumerate(rules) for c in trigram_query(rule.pattern) or []]
    trigrams = sorted({t for _, held in clauses for t in held})
    held = F.array_compact(F.array(*[F.when(F.col("lower").contains(t), F.lit(t)) for t in trigrams]))
    postings = evaluate_once(texts, lower=F.lower("text")).select("key", F.explode(held).alias("trigram"))
    wanted = spark.createDataFrame(
        [(n, rule, t, 1 << k, (1 << len(c)) - 1) for n, (rule, c) in enumerate(clauses) for k, t in enumerate(sorted(c))],
        "clause int, rule int, trigram string, bit long, whole long",
    )
    return (
        postings.join(F.broadcast(wanted), "trigram")  # a row for each trigram of the rules
        .groupBy("key", "clause", "rule", "whole").agg(F.bit_or("bit").alias("bits"))
        .where("bits = whole")
        .groupBy("key").agg(F.bit_or(F.expr("shiftleft(1L, rule)")).alias("rules"))
    )


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of the rule's matches, in code points with the end exclusive: the text
    between matches gives their positions.
    """
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        whole.alias("match"),
        (F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole).alias("part"),
    )

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end")))
        counts = F.coalesce(F.length(x["part"]) >= rule.shortest, F.lit(False))
        return F.struct(end.alias("at"), F.when(counts, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, nothing, step, lambda done: done["spans"])).otherwise(F.array().cast(_SPAN))


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``secrets``: the spans (start, rank,
    kind, end) of the rules' matches, by start and then in the rules' order.

    Matches of one rule do not overlap, those of different rules may. Null and
    empty texts have none. A column named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(text.alias("text")).withColumn("key", F.xxhash64("text"))
    candidates = common.stored(_candidates(texts, rules), "secret-candidates").select(F.col("key").alias("_secret_key"), F.col("rules").alias("_secret_rules"))
    found = []
    for rank, rule in enumerate(rules):
        spans = _spans(text, rule, rank)
        if trigram_query(rule.pattern) is not None:
            can_match = F.coalesce(F.col("_secret_rules"), F.lit(0)).bitwiseAND(1 << rank) != 0
            spans = F.when(can_match, spans).otherwise(F.array().cast(_SPAN))
        found.append(spans)
    joined = docs.join(candidates, F.xxhash64(text) == F.col("_secret_key"), "left")
    return joined.withColumn("secrets", F.sort_array(F.concat(*found))).drop("_secret_key", "_secret_rules")


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with each secret in its text replaced by ``[SECRET]``; overlapping
    spans are replaced as one. Texts without secrets are unchanged.
    """
    text = F.col("text")

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        fresh = s["start"] >= done["at"]
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(done["text"], gap, F.lit("[SECRET]"))).otherwise(done["text"]).alias("text"),
        )

    masked = F.aggregate(
        "secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    found = scan_secrets(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), rules)
    clean = F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))
    return found.select(*[clean.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: counts of the base kinds, a digest of their spans,
    and the spans of all kinds as text.
    """
    found = scan_secrets(common.documents(spark, tables_dir).select("doc_id", "text")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    ranks = F.transform("secrets", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, r))).cast("long").alias(f"n_{rule.kind}") for r, rule in enumerate(BASE_RULES)]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))
