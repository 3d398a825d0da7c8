"""Mixing a corpus to target weights when documents belong to domains only in part.

A naive Bayes classifier over hashed words, fitted on labelled documents, gives
every document a share in each domain.  Distributed projected-gradient least
squares then finds a rate for every document (how often it is to be seen) such
that the expected tokens of each domain meet the targets.  All of it is built-in
column functions, so no row leaves the JVM.
"""

from __future__ import annotations

import json
import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.session import materialize

log = logging.getLogger(__name__)

#: Labelled documents of each domain that the classifier is fitted on at most, about; chosen by a hash of their text.
LEARNING_DOCUMENTS = 10_000
#: Buckets that words are hashed to.
BUCKETS = 2048
#: Part of each domain's words that is spread over all buckets.
SPREAD = 0.01
#: Words that a document's evidence counts as, so that long documents can keep a share in several domains.
EVIDENCE_WORDS = 20
#: The fit ends when every domain is this close to its target.
TOLERANCE = 0.002
#: It gives up when a step takes away less than this part of the remaining squared gap.
PROGRESS = 0.01
#: How often the total is doubled when stated weights cannot be met with it.
DOUBLINGS = 5
#: Columns that :func:`mix` adds.
ADDED = ("tokens", "shares", "rate", "copies")


def _words(text: Column) -> Column:
    """Hash buckets of a text's words, from 1; null and empty texts have none."""
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), lambda w: w != "")
    return F.transform(found, lambda w: F.pmod(F.hash(w), F.lit(BUCKETS)) + 1)


def learn(docs: DataFrame, domain: str, text: str = "text") -> tuple[list[str], list[list[float]]]:
    """Domains, and for every word bucket the log-likelihood of each domain.

    The domains are all those of documents with words.  Each is fitted on up to
    about :data:`LEARNING_DOCUMENTS` of its different texts, at least on one,
    and counts alike, whatever its size.
    """
    labelled = docs.where(F.col(domain).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(domain).cast("string").alias("domain"),
        F.col(text).alias("text"),
        F.pmod(F.xxhash64(text, F.lit(7)), F.lit(2**40)).alias("place"),
    )
    reach = F.greatest(F.min("place"), (F.lit(2.0**40) * LEARNING_DOCUMENTS / F.count("*")).cast("long"))
    sizes = labelled.groupBy("domain").agg(reach.alias("reach"))
    chosen = labelled.join(F.broadcast(sizes), "domain").where("place <= reach").select("domain", "text").distinct()
    counts = (
        chosen.select("domain", F.explode(_words(F.col("text"))).alias("bucket"))
        .groupBy("domain", "bucket")
        .agg(F.count("*").alias("n"))
        .collect()  # at most domains x buckets rows
    )
    domains = sorted({r["domain"] for r in counts})
    tables = [[0.0] * len(domains) for _ in range(BUCKETS)]
    for r in counts:
        tables[r["bucket"] - 1][domains.index(r["domain"])] += r["n"]
    totals = [sum(t[d] for t in tables) for d in range(len(domains))]

    def chance(n: float, total: float) -> float:
        """A small part is spread evenly, so that an unseen word costs all domains the same."""
        return (1 - SPREAD) * n / max(1.0, total) + SPREAD / BUCKETS

    return domains, [[round(math.log(chance(n, total)), 4) for n, total in zip(t, totals)] for t in tables]


def _constant(values: list) -> Column:
    """A constant array (of arrays) of doubles, folded into the plan once rather than built for each row."""
    written = json.dumps(values).replace("[", "array(").replace("]", ")")
    return F.expr(written).cast("array<array<double>>" if isinstance(values[0], list) else "array<double>")


def posteriors(words: Column, likelihoods: list[list[float]]) -> Column:
    """Share in each domain of a text given by its word buckets; equal shares for a text without words."""
    scale = F.lit(float(EVIDENCE_WORDS)) / F.greatest(F.size(words), F.lit(EVIDENCE_WORDS))

    def evidence(domain: int) -> Column:
        table = _constant([row[domain] for row in likelihoods])
        return F.aggregate(words, F.lit(0.0), lambda total, w: total + F.element_at(table, w)) * scale

    return F.array(*(evidence(d) for d in range(len(likelihoods[0]))))


def _normalised(evidence: Column) -> Column:
    risen = F.transform(evidence, lambda x: F.exp(x - F.array_max(evidence)))
    return F.transform(risen, lambda x: x / F.aggregate(risen, F.lit(0.0), lambda a, b: a + b))


def fit_rates(shares: DataFrame, targets: list[float], least: float = 0.0) -> tuple[Column, bool]:
    """Rate of each row of ``shares`` (``__tokens``, ``__shares``) as a column expression, and whether it meets ``targets``.

    Minimises the squared gap between the expected tokens of each domain and
    ``targets``, weighted by the domain's size, over rates of at least
    ``least``.  A step moves a rate by the row's shares times one number for
    each domain, so a rate is an expression over those few numbers, and each
    step is one aggregation that every task does a part of.

    The gradient is scaled by how much the domains overlap in the rows that are
    free to move, so that domains with much in common need few steps as well.
    Where that does not lower the gap, a plain gradient step is taken instead.
    """
    tokens, part, n = F.col("__tokens").cast("double"), F.col("__shares"), len(targets)
    wanted = np.array(targets)

    def dot(numbers: list[float]) -> Column:
        return F.aggregate(F.zip_with(part, _constant(numbers), lambda p, m: p * m), F.lit(0.0), lambda a, b: a + b)

    def rates(moves: list[list[float]]) -> Column:
        if not moves:
            return F.lit(1.0)
        return F.aggregate(
            _constant(moves),
            F.lit(1.0),
            lambda r, step: F.greatest(
                F.lit(least),
                r - F.aggregate(F.zip_with(part, step, lambda p, m: p * m), F.lit(0.0), lambda a, b: a + b),
            ),
        )

    def sums(weight: Column, columns: list[Column]) -> np.ndarray:
        weighed = shares.select("__shares", weight.alias("__weight"))  # one evaluation for all the sums
        return np.array([x or 0.0 for x in weighed.agg(*(F.sum(F.col("__weight") * c) for c in columns)).first()])

    def totals(moves: list[list[float]]) -> np.ndarray:
        return sums(tokens * rates(moves), [part[d] for d in range(n)])

    def overlap(moves: list[list[float]], gradient: list[float]) -> np.ndarray:
        free = F.when((rates(moves) > least) | (dot(gradient) < 0), tokens).otherwise(0.0)
        pairs = [(i, j) for i in range(n) for j in range(i, n)]
        found = np.zeros((n, n))
        for (i, j), x in zip(pairs, sums(free, [part[i] * part[j] for i, j in pairs])):
            found[i, j] = found[j, i] = x
        return found

    moves: list[list[float]] = []
    sizes = reached = totals(moves)
    safe = np.maximum(sizes, 1.0)
    gap = lambda of: float(((of - wanted) ** 2 / safe).sum())
    while not (met := bool((np.abs(reached - wanted) <= TOLERANCE * np.maximum(wanted, 1.0)).all())):
        plain = (reached - wanted) / safe
        scaled = np.linalg.lstsq(overlap(moves, plain.tolist()), reached - wanted, rcond=1e-9)[0]
        for move in (scaled, plain):
            tried = [*moves, move.tolist()]
            found = totals(tried)
            if gap(found) < (1 - PROGRESS) * gap(reached):
                break
        else:
            break
        moves, reached = tried, found
    return rates(moves), met


def gentle_targets(sizes: list[float], power: float = 0.7) -> list[float]:
    """Domain totals with shares in proportion to ``size ** power`` that no domain has to shrink for."""
    raised = [s**power if s > 0 else 0.0 for s in sizes]
    scale = max((s / r for s, r in zip(sizes, raised) if r), default=0.0)
    return [r * scale for r in raised]


def _mixed(docs: DataFrame, domain: str, weights: dict[str, float] | None, text: str, least: float) -> DataFrame:
    """``docs`` with the columns of :data:`ADDED`, each with ``__`` before its name."""
    domains, likelihoods = learn(docs, domain, text)
    if missing := sorted(d for d, w in (weights or {}).items() if w and d not in domains):
        raise ValueError(f"no documents with words in domains {missing}")
    words = _words(F.col(text))
    if not domains:
        none = F.create_map().cast("map<string,double>")
        return docs.withColumns(
            {"__tokens": F.size(words).cast("long"), "__shares": none, "__rate": F.lit(1.0), "__copies": F.lit(1)}
        )
    marked = materialize(
        docs.withColumn("__words", words)
        .withColumns({"__tokens": F.size("__words").cast("long"), "__shares": posteriors(F.col("__words"), likelihoods)})
        .drop("__words")
        .withColumn("__shares", _normalised(F.col("__shares")))
    )
    row = marked.agg(*(F.sum(F.col("__tokens") * F.col("__shares")[d]) for d in range(len(domains)))).first()
    sizes = [float(x or 0.0) for x in row]
    if weights:
        wanted = [weights.get(d, 0.0) for d in domains]
        scale = max((s / w for s, w in zip(sizes, wanted) if w), default=0.0)
        for _ in range(DOUBLINGS + 1):
            rate, met = fit_rates(marked, [w * scale for w in wanted], least)
            if met:
                break
            scale *= 2  # with more repeats in all, the domains can lie further apart
        else:
            raise ValueError(f"no rates of {least} or more give the domains {domains} the weights {wanted}; they have too much in common")
    else:
        rate, met = fit_rates(marked, gentle_targets(sizes), least)
        if not met:
            log.warning("the domains %s have too much in common to raise the small ones fully", domains)
    chance = F.pmod(F.xxhash64(F.col(text), F.lit(11)), F.lit(1_000_000)) / 1_000_000
    return marked.withColumn("__rate", rate).withColumns(
        {
            "__copies": (F.floor("__rate") + (chance < F.col("__rate") - F.floor("__rate")).cast("int")).cast("int"),
            "__shares": F.map_from_arrays(F.array(*map(F.lit, domains)), "__shares"),
        }
    )


def mix(
    docs: DataFrame,
    domain: str = "lang",
    weights: dict[str, float] | None = None,
    text: str = "text",
    least: float = 1.0,
) -> DataFrame:
    """``docs`` with ``tokens`` (words), ``shares`` (by domain), ``rate`` and ``copies``.

    ``weights`` are the wanted shares of the domains' tokens, and may only name
    domains that have documents with words.  The total is chosen so that the
    largest shortfall is filled by repeating documents rather than by leaving
    others out, and grows where that is not enough; weights that no rates can
    give are refused.  Without weights the small domains are raised gently, as
    far as their documents allow.  ``least`` is the smallest rate.  ``copies``
    is the rate rounded up or down by a hash of the text, so that it is met on
    average and repeated rows are treated alike.  Documents without words have
    equal shares.  A table without any labelled document keeps rate 1, as does
    one without rows.  Columns of ``docs`` with the names of new ones give way.
    """
    kept = [c for c in docs.columns if c.lower() not in ADDED]
    return _mixed(docs, domain, weights, text, least).select(*kept, *[F.col(f"__{c}").alias(c) for c in ADDED])


def repeat(
    docs: DataFrame,
    domain: str = "lang",
    weights: dict[str, float] | None = None,
    text: str = "text",
    least: float = 1.0,
) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, as often as the ``copies`` of :func:`mix` say."""
    mixed = _mixed(docs, domain, weights, text, least)
    return mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("__copies")))).select(*docs.columns)
