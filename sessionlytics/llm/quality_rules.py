"""Quality rules learned as a decision list.

Each document gets a few statistics. From labelled documents a list of rules is
learned by sequential covering: a rule grows by the threshold condition that best
separates poor from good documents among those that no earlier rule covers, is cut
back to its best beginning on documents kept apart, and is kept if it is precise
enough on these. The list becomes one Spark conditional expression, and its rules
read like ``upper_share > 0.6``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlytics.functions.columns import evaluate_once
from sessionlytics.llm import common
from sessionlytics.llm.text_columns import WHITE_SPACE, hashed, let, places_by_hash, windows, words

# Labelled documents that the rules are learned from, thresholds tried for each
# statistic, conditions in a rule, rules, and the precision that a rule must have.
MAX_LABELLED = 20_000
THRESHOLDS = 24
MAX_CONDITIONS = 3
MAX_RULES = 8
LEAST_PRECISION = 0.95

STATISTICS = {
    "symbol_share": "n_symbols / word_chars",
    "upper_share": "n_upper / word_chars",
    "marks_share": "n_marks / word_chars",
    "mean_word": "word_chars / n_words",
    "distinct_share": "n_distinct / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "duplicate_lines": "n_dup_lines / n_words",
}


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _repeated_words(keys: str, size: int) -> Column:
    """Number of words in windows of ``size`` words that occur twice or more. The
    places of repeated windows are found by sorting; each adds the words that the
    one before it didn't reach.
    """

    def repeated(s: Column) -> Column:
        def same(p: Column, j: Column) -> Column:
            return F.get(keys, F.get(s, j)).eqNullSafe(F.get(keys, p))

        return F.sort_array(F.filter(s, lambda p, j: same(p, j - 1) | same(p, j + 1)))

    found = let(places_by_hash(keys), repeated)
    start = F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(
        found, start, lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(size), i - a["last"])).alias("n")), lambda a: a["n"]
    )
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), covered).otherwise(0)


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts over each whole text (``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and others, all long) and the
    shares in STATISTICS. Null texts count as empty. Shares of a text without
    words are null. Columns of these names are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_distinct", *STATISTICS]
    docs = docs.drop(*names)
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.trim(x, F.lit(WHITE_SPACE)) != "")
    docs = evaluate_once(docs, _words=words(text), _lines=lines)
    docs = evaluate_once(docs, _hashes=hashed(F.col("_words")))
    docs = evaluate_once(docs, _windows=windows("_hashes", 5))
    length = F.length(text)
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": length - _without(text, "#*$%&|<>"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words("_windows", 5),
        "n_upper": length - _without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_marks": length - _without(text, "!?"),
        "n_distinct": F.size(F.array_distinct("_hashes")),
    }
    docs = evaluate_once(docs, **{k: c.cast("long") for k, c in counts.items()}).drop("_words", "_lines", "_hashes", "_windows")
    return docs.withColumns({k: F.expr(f"try_divide({e.replace(' / ', ', ')})") for k, e in STATISTICS.items()})


def base_failed() -> Column:
    """Texts of under ten words, and those with over a fifth in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _holds(rule: list[tuple[str, str, float]]) -> Column:
    out = F.lit(True)
    for name, side, value in rule:
        out = out & F.coalesce(F.col(name) > value if side == ">" else F.col(name) <= value, F.lit(False))
    return out


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> list[tuple[str, str, float]]:
    """The conditions that raise the information about poor documents most."""
    rule: list[tuple[str, str, float]] = []
    names = list(cuts)
    place = F.array(*[sum((F.coalesce(F.col(n) > c, F.lit(False)).cast("int") for c in cuts[n]), F.lit(0)) for n in names])
    for _ in range(MAX_CONDITIONS):
        table = rows.where(_holds(rule)).select("label", F.posexplode(place)).groupBy("pos", "col").agg(
            F.count_if(F.col("label") == 0).alias("poor"), F.count_if(F.col("label") == 1).alias("good")
        ).collect()
        poor, good = (sum(r[k] for r in table if r["pos"] == 0) for k in ("poor", "good"))
        if not poor or not good:
            break
        best = (0.0, None)
        for i, name in enumerate(names):
            own = {r["col"]: (r["poor"], r["good"]) for r in table if r["pos"] == i}
            for k, cut in enumerate(cuts[name]):
                over = [sum(v[side] for c, v in own.items() if c > k) for side in (0, 1)]
                for side, (p, n) in ((">", over), ("<=", (poor - over[0], good - over[1]))):
                    if p:
                        gain = p * (math.log2(p / (p + n)) - math.log2(poor / (poor + good)))
                        best = max(best, (gain, (name, side, cut)), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
    return rule


def learn_rules(statistics: DataFrame) -> list[list[tuple[str, str, float]]]:
    """Ordered rules for poor documents, from rows of STATISTICS and ``label`` (0
    poor, 1 good). Each is a list of (statistic, ``>`` or ``<=``, threshold). No
    rules without examples of both kinds.
    """
    names = list(STATISTICS)
    shares = [k / (THRESHOLDS + 1) for k in range(1, THRESHOLDS + 1)]
    found = statistics.groupBy("label").agg(*[F.percentile_approx(n, shares, 1000).alias(n) for n in names]).collect()
    cuts = {n: sorted({v for row in found for v in row[n] or []}) for n in names}
    cuts = {n: v for n, v in cuts.items() if v}
    rows = statistics.withColumn("apart", F.pmod(F.xxhash64(*names), F.lit(3)) == 0)
    rules: list[list[tuple[str, str, float]]] = []
    while cuts and len(rules) < MAX_RULES:
        rule = _grow(rows.where(~F.col("apart")), cuts)
        if not rule:
            break
        starts = [rule[: k + 1] for k in range(len(rule))]
        tested = rows.where("apart").agg(*[
            F.count_if(_holds(s) & (F.col("label") == side)).alias(f"{k}_{side}") for k, s in enumerate(starts) for side in (0, 1)
        ]).first()
        hits = [(tested[f"{k}_0"], tested[f"{k}_1"]) for k in range(len(starts))]
        worth = [(p - n) / (p + n) if p + n else -1.0 for p, n in hits]
        k = worth.index(max(worth))
        if hits[k][0] < LEAST_PRECISION * max(sum(hits[k]), 1):
            break
        rules.append(starts[k])
        rows = rows.where(~_holds(starts[k]))
    return rules


def verdict(rules: list[list[tuple[str, str, float]]]) -> Column:
    """The decision list as a conditional expression: false for rows of the first
    rule that holds, true where none does.
    """
    out = None
    for rule in rules:
        out = F.when(_holds(rule), False) if out is None else out.when(_holds(rule), False)
    return F.lit(True) if out is None else out.otherwise(True)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each document, whether it fails the fixed base rules, and
    whether it is kept by these and by rules learned from the labelled documents.
    """
    docs = common.documents(spark, tables_dir)
    sample = text_statistics(common.labelled_texts(docs, common.labels(spark, tables_dir), "quality", MAX_LABELLED))
    rules = learn_rules(common.stored(sample.where(~base_failed()).select("label", *STATISTICS), "quality-statistics"))
    judged = text_statistics(docs.select("doc_id", "text")).withColumn("base_failed", base_failed())
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & verdict(rules)).alias("kept"),
    )
