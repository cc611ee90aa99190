"""Mixing rates that bring a corpus to target shares of its domains.

Only some documents carry a domain label. A naive Bayes model trained on these
gives every document a share in each domain, so a text in two languages counts in
both. Each document then gets a rate, how often it is to be read: the expected number
of tokens in each domain meets its target, no rate falls below a given least one, and
rates are otherwise as equal as they can be.

Such rates follow from one number for each domain, its pull: a document's rate is
lowered by its shares times the pulls. Newton's method finds the pulls, so a domain
needs no more steps for being small. Each step is one sum over the corpus that returns
a small table for the domains.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlytics.functions.columns import evaluate_once
from sessionlytics.llm import common
from sessionlytics.llm.quality_classifier import WEIGHTS, ngram_sets

# Labelled documents that the domain model is trained on.
MAX_LABELLED = 5_000
# The relative distance from the targets that ends the search, and the sums over the
# corpus after which targets count as out of reach.
NEAR, MOST_SUMS = 0.002, 100


@dataclass(frozen=True)
class DomainModel:
    """Names of the domains, log shares of the n-grams in each, log prior and how
    sharply a document's evidence decides.
    """

    names: list[str]
    shares: np.ndarray
    prior: np.ndarray
    sharpness: float


def _posteriors(model: DomainModel, texts: pa.Array, sharpness: float | None = None) -> np.ndarray:
    """Shares of each text in each domain: the mean evidence of its n-grams, times
    the sharpness. A text without n-grams has the prior's shares.
    """
    evidence = np.array([model.shares[:, x].mean(1) if len(x) else np.zeros(len(model.names)) for x in ngram_sets(texts)])
    scores = evidence.reshape(-1, len(model.names)) * (model.sharpness if sharpness is None else sharpness) + model.prior
    odds = np.exp(scores - scores.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


def fit_domains(docs: DataFrame, marks: DataFrame, domain_col: str, max_labelled: int = MAX_LABELLED) -> DomainModel:
    """Train on up to ``max_labelled`` documents of those that ``marks`` lists by
    doc_id, with their ``domain_col`` as label. Rows without one are left out.
    The sharpness is the one that predicts a part kept aside best.
    """
    chosen = common.labelled_texts(docs, marks.select("doc_id", F.lit(1).alias("listed")), "listed", max_labelled)
    domain = docs.where(F.col(domain_col).isNotNull()).groupBy(F.col("doc_id").alias("of")).agg(F.min(domain_col).cast("string").alias("domain"))
    rows = chosen.join(domain, F.col("_id") == F.col("of")).select("text", "domain").toArrow()
    names = sorted(set(rows["domain"].to_pylist()))
    if len(names) < 2:
        return DomainModel(names or ["all"], np.zeros((1, WEIGHTS), np.float32), np.zeros(1), 1.0)
    texts = pa.concat_arrays(rows["text"].chunks)
    label = np.array([names.index(x) for x in rows["domain"].to_pylist()])
    aside = np.arange(len(label)) % 5 == 0
    counts = np.full((len(names), WEIGHTS), 0.5)
    for i, ngrams in enumerate(ngram_sets(texts)):
        if not aside[i]:
            counts[label[i], ngrams] += 1
    shares = np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)
    prior = np.log((np.bincount(label[~aside], minlength=len(names)) + 1) / (len(label) + len(names)))
    model = DomainModel(names, shares, prior, 1.0)
    kept, truth = texts.filter(pa.array(aside)), label[aside]
    loss = {s: -np.log(_posteriors(model, kept, s)[np.arange(len(truth)), truth] + 1e-9).mean() for s in (1.0, 3.0, 10.0, 30.0, 100.0)}
    return DomainModel(names, shares, prior, min(loss, key=loss.get))


def domain_shares(text: Column, spark: SparkSession, model: DomainModel) -> Column:
    """Each text's share in each domain of the model, as an array of doubles."""
    shared = spark.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(list(_posteriors(shared.value, texts)), pa.list_(pa.float64()))

    return F.arrow_udf(run, "array<double>")(text)


def _free_rate(pulls: np.ndarray, least: float) -> Column:
    """Rate of a row under the pulls, before the least rate is enforced."""
    pulled = F.zip_with("shares", F.array(*[F.lit(float(p)) for p in pulls]), lambda a, b: a * b)
    return F.lit(max(1.0, float(least))) - F.aggregate(pulled, F.lit(0.0), lambda a, x: a + x)


def _find_pulls(weighed: DataFrame, size: int, weights: list[float] | None, power: float, least: float) -> np.ndarray:
    """Pulls that bring the domains' totals to their targets. They minimize a convex
    function whose slope is the distance from the targets.
    """
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    share = [F.get("shares", F.lit(k)) for k in range(size)]
    n, free, low = F.col("n_tokens"), F.col("_free"), F.lit(float(least))
    sums = [F.sum(n * F.greatest(free, low) * s) for s in share]
    sums += [F.sum(F.when(free >= low, n * share[i] * share[j])) for i, j in pairs]
    sums.append(F.sum(n * F.when(free >= low, free * free / 2).otherwise(low * free - low * low / 2)))

    def measure(pulls: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        found = [x or 0.0 for x in evaluate_once(weighed, _free=_free_rate(pulls, least)).agg(*sums).first()]
        bend = np.zeros((size, size))
        for (i, j), x in zip(pairs, found[size:-1], strict=True):
            bend[i, j] = bend[j, i] = x
        return np.array(found[:size]), bend, found[-1]

    pulls = np.zeros(size)
    now, bend, height = measure(pulls)
    present = now / max(1.0, least)
    if present.sum() <= 0:
        return pulls
    goal = np.array(weights, float) if weights else present**power * (present > 0)
    goal = goal / goal.sum()
    fixed = present.sum() if least == 0 else None  # with a least rate, the total may grow
    asked = goal > 0

    def distance(now: np.ndarray) -> float:
        return np.abs(now[asked] / ((fixed or now.sum()) * goal[asked]) - 1).max()

    used = 1
    while distance(now) > NEAR and used < MOST_SUMS:
        system = np.zeros((size + 1, size + 1))
        system[:size, :size] = bend + np.diag(1e-6 * present + 1e-12 * present.sum())
        slope = now - (fixed or 0.0) * goal
        if fixed is None:  # pulls then balance over the targets, which leaves the total open
            system[size, :size] = system[:size, size] = goal * present.sum()
        else:
            system[size, size] = 1.0
        step = np.linalg.solve(system, np.append(slope, 0.0))[:size]
        length = 1.0
        while used < MOST_SUMS:
            used += 1
            tried = measure(pulls + length * step)
            change = tried[2] - height + (fixed or 0.0) * length * (goal @ step)
            if change <= -1e-4 * length * (slope @ step) + 1e-12 * abs(height):
                break
            length /= 2
        pulls = pulls + length * step
        now, bend, height = tried
    if distance(now) > NEAR:
        shares = (now / now.sum()).round(6).tolist()
        warnings.warn(f"no rates bring the domains to the shares {goal.round(6).tolist()}; reached {shares}", stacklevel=3)
    return pulls


def fit_rates(weighed: DataFrame, weights: list[float] | None = None, power: float = 0.5, least: float = 0.0) -> DataFrame:
    """Add ``rate`` to rows of ``shares`` (in each domain) and ``n_tokens``.

    Targets are ``weights``, or the domains' present shares to the ``power``, which
    lifts small domains. The total stays as it is when ``least`` is 0. Otherwise it
    grows as far as the targets need when no rate is below ``least``. Targets that no
    rates can meet cause a warning with the shares reached. A corpus without tokens
    has rates of 1, or ``least`` if that is more.
    """
    size = weighed.agg(F.max(F.size("shares"))).first()[0] or 0
    if not size:
        return weighed.withColumn("rate", F.lit(max(1.0, float(least))))
    pulls = _find_pulls(weighed, size, weights, power, least)
    return weighed.withColumn("rate", F.greatest(_free_rate(pulls, least), F.lit(float(least))))


def mixing_rates(
    docs: DataFrame, marks: DataFrame, domain_col: str = "lang", power: float = 0.5, least: float = 0.0,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """``docs`` with ``shares`` (in each domain, by name's order), ``n_tokens`` (words)
    and ``rate``. Null and empty texts have no tokens. Columns of these names are
    replaced. Targets are ``weights`` by domain name, where a domain not named has
    none, or else the present shares to the ``power``.
    """
    model = fit_domains(docs, marks, domain_col)
    if unknown := set(weights or {}) - set(model.names):
        raise ValueError(f"no labelled documents in {sorted(unknown)}; domains are {model.names}")
    targets = [weights.get(name, 0.0) for name in model.names] if weights else None
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[ \x09-\x0D]+"), lambda w: w != ""))
    shares = domain_shares(F.col("text"), docs.sparkSession, model)
    weighed = common.stored(docs.withColumn("n_tokens", words.cast("long")).withColumn("shares", shares), "mixing-shares")
    return fit_rates(weighed, targets, power, least)


def repeat_by_rate(
    docs: DataFrame, marks: DataFrame, domain_col: str = "lang", power: float = 0.5, weights: dict[str, float] | None = None
) -> DataFrame:
    """Each document as often as its rate says, at least once. The fraction of a rate
    is the chance of one more copy, drawn from the id and the text's hash. Rows
    keep their columns. Targets are as in ``mixing_rates``.
    """
    rated = mixing_rates(docs.select(F.struct("*").alias("row"), "doc_id", "text", domain_col), marks, domain_col, power, 1.0, weights)
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    copies = F.greatest(F.floor(F.col("rate") + draw).cast("int"), F.lit(1))
    return rated.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate of each document that brings the languages' token totals to the square
    roots of their present shares. Languages are the domains: the table's sources
    do not differ in wording, so no classifier can tell them apart.
    """
    docs = common.documents(spark, tables_dir).select("doc_id", "lang", "text")
    rates = mixing_rates(docs, common.labels(spark, tables_dir))
    return rates.select("doc_id", "n_tokens", "shares", "rate")
