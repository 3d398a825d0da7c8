"""Approximate nearest neighbours by windows on several Hilbert curves.

Each curve runs through another random projection and shift of the vectors, so
neighbours that one curve tears apart lie close together on another.  The curve
is cut into ranges of equal size; a query meets the rows of its own range and
of the ranges beside it, exact scores rank what it meets, and the best over all
curves are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.llm.hilbert import positions
from vantage.session import materialize

#: Curves, dimensions of a projection, bits of a coordinate, ranges of a curve (fewer in small
#: tables), ranges beside a query's own.
CURVES, DIMENSIONS, BITS, RANGES, REACH = 12, 4, 10, 16, 1
#: Rows and queries that meet in one task at most, on average.
TASK_ROWS, TASK_QUERIES = 16_384, 8_192
#: Pairs of a query and a row whose exact score is computed at once.
PAIRS = 200_000
SEED = 20


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null, not zero, all components finite numbers."""
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(real & F.exists(vector, lambda x: x != 0), F.lit(False))


def _keys(vectors: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Place of each vector on each curve.

    An added coordinate makes all rows equally long and queries are stretched to
    that length, so that the nearest rows are those of the largest inner product.
    """
    size = np.linalg.norm(vectors, axis=1)
    if query:
        points = np.column_stack([vectors * (longest / size)[:, None], np.zeros(len(size))])
    else:
        points = np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - size**2, 0))])
    chance = np.random.default_rng(SEED)
    places = []
    for _ in range(CURVES):
        axes = np.linalg.qr(chance.normal(size=(points.shape[1], min(DIMENSIONS, points.shape[1]))))[0]
        scaled = points @ axes / (4 * longest / points.shape[1] ** 0.5)  # nearly all lie between -1 and 1
        shifted = (scaled + 1) * 0.35 + 0.3 * chance.random(axes.shape[1])
        places.append(positions(np.clip(shifted * 2**BITS, 0, 2**BITS - 1), BITS))
    return np.column_stack(places)


def best_pairs(scores: np.ndarray, q: np.ndarray, x: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` best columns of each row of ``scores``, with exact scores; of equal ones the first columns.

    ``scores`` holds the products of ``q`` and ``x`` up to rounding, so all that
    come close to the k-th best are computed again before they are ranked.
    """
    least = np.full(len(q), -np.inf)
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
        least = least - 1e-9 * np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max()
    close = (scores >= least[:, None]) & (scores > -np.inf)
    before = np.cumsum(close.sum(axis=1))
    at = 0
    while at < len(q):
        end = max(at + 1, int(np.searchsorted(before, (before[at - 1] if at else 0) + PAIRS, "right")))
        i, j = np.nonzero(close[at:end])
        i += at
        exact = (q[i] * x[j]).sum(axis=1)
        order = np.lexsort((j, -exact, i))
        i, j, exact = i[order], j[order], exact[order]
        kept = np.arange(len(i)) - np.searchsorted(i, i) < k
        yield i[kept], j[kept], exact[kept]
        at = end


def nearest(rows: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest inner product found for each query row.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``, ties going to
    the smaller key.  Vectors that are null or zero, or hold null or non-finite
    components, take no part, nor do those whose length is not the most common
    one.  A query never meets its own row but does meet repeats of it.  With
    fewer rows than ``k`` all that were found are returned.
    """
    source = rows.select(
        F.col(key).alias("id"), F.col(vector).alias("v"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    ).where(usable(F.col(vector)))
    about = source.agg(
        F.count("*"), F.count_if("is_query"), F.mode(F.size("v")),
        F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)),
    ).first()
    total, asked, dims = about[0], about[1], about[2] or 0
    longest = float(about[3] or 1.0) ** 0.5

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                vectors = np.stack(pdf["v"].to_numpy()).astype(np.float64)
                yield pdf.assign(at=list(_keys(vectors, longest, False)), ask=list(_keys(vectors, longest, True)))

    kind = source.schema["v"].dataType.simpleString()
    id_kind = source.schema["id"].dataType.simpleString()
    placed = materialize(
        source.where(F.size("v") == dims)
        .withColumn("row", F.monotonically_increasing_id())
        .mapInPandas(place, f"id {id_kind}, v {kind}, is_query boolean, row long, at array<long>, ask array<long>")
    )
    # two ranges, which is all that a query at an end of the curve meets, hold what it asks for
    count = max(1, min(RANGES, 2 * total // (k + 1)))
    cuts = [i / count for i in range(1, count)]
    edges = [[]] * CURVES
    if cuts:
        edges = placed.agg(*(F.percentile_approx(F.col("at")[c], cuts, 2000) for c in range(CURVES))).first()
    # each edge once, so that the next number is always the next range with rows
    edges = [sorted(set(e or [0])) for e in edges]
    row_parts = max(1, -(-total // (count * TASK_ROWS)))
    query_parts = max(1, -(-asked * (2 * REACH + 1) // (count * TASK_QUERIES)))

    def ranges(of: str) -> Column:
        """The number of the range on every curve, with the number of the curve."""
        found = [
            F.struct(F.lit(c).alias("curve"), sum((F.col(of)[c] > e).cast("int") for e in edges[c]).alias("range"))
            for c in range(CURVES)
        ]
        return F.explode(F.array(*found))

    def part(n: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("row", F.lit(salt)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = (
        placed.select("id", "row", "v", ranges("at").alias("r"), part(row_parts, 1).alias("rp"))
        .select("id", "row", "v", "r.curve", "r.range", "rp", every(query_parts).alias("qp"))
    )
    queries = (
        placed.where("is_query")
        .select("id", "row", "v", ranges("ask").alias("r"), part(query_parts, 2).alias("qp"))
        .select("id", "row", "v", "r.curve", F.explode(F.sequence(F.col("r.range") - REACH, F.col("r.range") + REACH)).alias("range"), "qp")
        .select("id", "row", "v", "curve", "range", every(row_parts).alias("rp"), "qp")
    )

    def best(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(rows):
            rows = rows.sort_values("id", kind="stable")
            x, row = np.stack(rows["v"].to_numpy()).astype(np.float64), rows["row"].to_numpy()
            step = max(1, 8_000_000 // len(x))
            for at in range(0, len(asking), step):
                some = asking.iloc[at : at + step]
                q = np.stack(some["v"].to_numpy()).astype(np.float64)
                scores = q @ x.T
                scores[some["row"].to_numpy()[:, None] == row[None]] = -np.inf
                for i, j, score in best_pairs(scores, q, x, k):
                    found.append(
                        pd.DataFrame({
                            "query_id": some["id"].to_numpy()[i], "query_row": some["row"].to_numpy()[i],
                            "id": rows["id"].to_numpy()[j], "row": row[j], "score": score,
                        })
                    )
        return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "query_row", "id", "row", "score"])

    where = ["curve", "range", "rp", "qp"]
    met = queries.groupBy(*where).cogroup(candidates.groupBy(*where)).applyInPandas(
        best, f"query_id {id_kind}, query_row long, id {id_kind}, row long, score double"
    )
    once = met.groupBy("query_row", "row").agg(F.first("query_id").alias("query_id"), F.first("id").alias("id"), F.max("score").alias("score"))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "id", "row")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score"
    )
