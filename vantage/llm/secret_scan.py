"""Secrets in texts, and how widely each one is spread over repositories and owners.

A value that many owners carry is an example copied from documentation; a value
that only one owner holds looks live.  The patterns run inside the workers, the
ownership counts are aggregations over hashes of the values, so no secret
leaves its document in the clear.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.session import materialize

#: Kinds with their pattern, the group that holds the secret and its least length, in reporting order.
PATTERNS = {
    "assign": (
        r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
        r"|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    # a match of fewer digits is dropped anyway, so runs below the least length need not match
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", 0, 40),
    "hosted_token": (r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_)[A-Za-z0-9_-]{16,}", 0, 20),
    # only tried where a run of token characters begins, so each run is read once
    "web_token": (r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+", 0, 30),
}
BASE_KINDS = ("assign", "access", "hex")

#: Strings one of which every match of a kind contains, in lower case; texts without them are passed over.
HINTS = {
    "assign": ("password", "passwd", "secret", "token", "api"),
    "access": ("akia",),
    "private_key": ("-----begin ",),
    "hosted_token": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "github_pat_", "glpat-", "xox", "sk_live_"),
    "web_token": ("eyj",),
}

#: A value held by at least so many owners, or in so many repositories of fewer, is a copied example.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 3, 100

FOUND = "array<struct<kind:string,start:int,end:int,from:int,to:int,digest:string>>"

_COMPILED = {kind: (re.compile(pattern), group, least) for kind, (pattern, group, least) in PATTERNS.items()}
_ORDER = {kind: i for i, kind in enumerate(PATTERNS)}


def find(text: str | None) -> list[tuple[str, int, int, int, int]]:
    """Kind, span of the match and span of the secret inside it, by start and then kind.

    Positions count code points and ends are exclusive.  Matches of one kind do
    not overlap; those of different kinds may.
    """
    if not text:
        return []
    low, found = text.lower(), []
    for kind, (pattern, group, least) in _COMPILED.items():
        if kind in HINTS and not any(h in low for h in HINTS[kind]):
            continue
        for match in pattern.finditer(text):
            start, end = match.span(group)
            if end - start >= least:
                found.append((kind, *match.span(), start, end))
    return sorted(found, key=lambda x: (x[1], _ORDER[x[0]]))


def _rows(text: str | None) -> list[dict]:
    return [
        {"kind": k, "start": s, "end": e, "from": a, "to": b,
         "digest": sha256(text[a:b].encode("utf-8", "surrogatepass")).hexdigest()}
        for k, s, e, a, b in find(text)
    ]


def ownership(found: DataFrame, repository: str, owner: str, secrets: str = "found") -> DataFrame:
    """Distinct repositories and owners of each digest in ``secrets``: ``digest``, ``repositories``, ``owners``.

    Repeats are removed before the counts, so a value copied into a third of
    all documents reaches its final group as one row for each repository.
    """
    held = found.select(
        F.explode(F.array_distinct(F.col(f"{secrets}.digest"))).alias("digest"),
        F.col(repository).alias("__repository"),
        F.col(owner).alias("__owner"),
    )
    repositories = held.groupBy("digest", "__repository").agg(F.count("*")).groupBy("digest").agg(
        F.count("__repository").alias("repositories")
    )
    owners = held.groupBy("digest", "__owner").agg(F.count("*")).groupBy("digest").agg(F.count("__owner").alias("owners"))
    return repositories.join(owners, "digest")


def _scanned(docs: DataFrame, text: str, repository: str, owner: str) -> DataFrame:
    """``docs`` with ``__found`` and ``__live``."""

    @F.pandas_udf(FOUND)
    def searched(texts: pd.Series) -> pd.Series:
        return pd.Series([_rows(t) for t in texts], dtype="object")

    rows = materialize(docs.withColumns({"__found": searched(F.col(text)), "__row": F.monotonically_increasing_id()}))
    holding = rows.where(F.size("__found") > 0)
    spread = ownership(holding, repository, owner, "__found")
    copied = (F.col("owners") >= EXAMPLE_OWNERS) | (F.col("repositories") >= EXAMPLE_REPOSITORIES)
    live = (
        holding.select("__row", F.explode(F.array_distinct(F.col("__found.digest"))).alias("digest"))
        .join(spread.where(~copied), "digest")
        .groupBy("__row")
        .agg(F.sort_array(F.collect_list("digest")).alias("__live"))
    )
    return rows.join(live, "__row", "left").withColumn("__live", F.coalesce("__live", F.array().cast("array<string>"))).drop("__row")


def scan(docs: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """``docs`` with ``found`` (the secrets of each whole text) and ``live`` (digests that look live).

    A secret is live if fewer than :data:`EXAMPLE_OWNERS` owners and
    :data:`EXAMPLE_REPOSITORIES` repositories hold its value anywhere in the
    table; null ones do not count.  Null and empty texts hold no secrets.  Rows
    may repeat and keys may be null.  Columns of ``docs`` that are called
    ``found`` or ``live`` give way to the new ones.
    """
    kept = [c for c in docs.columns if c.lower() not in ("found", "live")]
    return _scanned(docs, text, repository, owner).select(*kept, F.col("__found").alias("found"), F.col("__live").alias("live"))


def redact(docs: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """``docs`` with every live secret replaced by ``[secret]``; copied examples and all else stay as they are.

    A column ``n_chars``, where there is one, is set to the new length.
    """

    @F.pandas_udf("string")
    def covered(texts: pd.Series, found: pd.Series, live: pd.Series) -> pd.Series:
        return pd.Series([_cover(t, f, set(d)) if len(d) else t for t, f, d in zip(texts, found, live)], dtype="object")

    holds = F.size("__live") > 0
    cleaned = _scanned(docs, text, repository, owner).withColumn(
        text, F.when(holds, covered(F.col(text), F.col("__found"), F.col("__live"))).otherwise(F.col(text))
    )
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.when(holds, F.length(text).cast(kind)).otherwise(F.col("n_chars")))
    return cleaned.select(*docs.columns)


def _cover(text: str, found: Iterator[dict], live: set[str]) -> str:
    parts, at = [], 0
    for start, end in sorted((f["from"], f["to"]) for f in found if f["digest"] in live):
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
