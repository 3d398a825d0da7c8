"""Exact running sums and exact quantiles that do not put a whole group on one task.

Rows are dealt out by ranges of (group, order value) and written once with the
number of their range, so a large group spreads over many tasks and the ranges
cannot change between readings.  A window then runs within each range, and
every range adds the sum of its group's earlier ranges.  There are at most as
many (group, range) pairs as groups and ranges together, so the table of these
sums stays small.  NULL is a group like any other.

Inputs are usually *count tables* (one row per distinct value with its
counts), so a value repeated a billion times is already one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.session import materialize


def join_groups(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on equal keys where NULL equals NULL; the keys come from ``left``."""
    if not keys:
        return left.crossJoin(right)  # one group, so ``right`` is a single row
    renamed = right.select(*(F.col(c).alias(f"__r_{c}" if c in keys else c) for c in right.columns))
    same = F.lit(True)
    for c in keys:
        same = same & left[c].eqNullSafe(renamed[f"__r_{c}"])
    return left.join(renamed, same).drop(*(f"__r_{c}" for c in keys))


def running_totals(
    df: DataFrame,
    by: list[str],
    order: list[str] | str,
    sums: list[str],
    buckets: int | None = None,
    next_value: bool = False,
) -> DataFrame:
    """Add ``<s>_before`` for each column in ``sums``: the sum over rows of the same ``by``
    group that come strictly earlier in ``order``.

    ``order`` is one column or a list whose full tuple is unique within a
    group.  ``buckets`` is the number of ranges, by default that of shuffle
    partitions.  With ``next_value`` also add ``next_<order[0]>``, the
    following row's value.
    """
    order = [order] if isinstance(order, str) else list(order)
    ranges = df.repartitionByRange(*([buckets] if buckets else []), *by, *order)
    dealt = materialize(ranges.withColumn("__range", F.spark_partition_id()))
    keys = [*by, "__range"]
    within = Window.partitionBy(*by).orderBy("__range") if by else Window.orderBy("__range")
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(*keys).agg(*(F.sum(s).alias(s) for s in sums), F.min(order[0]).alias("__first"))
    offsets = totals.select(
        *keys,
        *(F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"__off_{s}") for s in sums),
        F.lead("__first").over(within).alias("__next_first"),
    )
    rows = Window.partitionBy(*keys).orderBy(*order)
    before = rows.rowsBetween(Window.unboundedPreceding, -1)
    inner = dealt.select(
        "*",
        *(F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"__in_{s}") for s in sums),
        *([F.lead(order[0]).over(rows).alias("__next_in")] if next_value else []),
    )
    joined = join_groups(inner, offsets, keys)
    cols = [F.col(c) for c in df.columns]
    cols += [(F.col(f"__off_{s}") + F.col(f"__in_{s}")).alias(f"{s}_before") for s in sums]
    if next_value:
        cols.append(F.coalesce("__next_in", "__next_first").alias(f"next_{order[0]}"))
    return joined.select(*cols)


def value_counts(df: DataFrame, by: list[str], value: str, weights: dict[str, Column] | None = None) -> DataFrame:
    """Count table: one row per group and distinct non-null value with ``n`` (and weighted sums)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, w in (weights or {}).items():
        aggs.append(F.sum(w).alias(name))
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(*aggs)


def exact_quantiles(
    counts: DataFrame,
    by: list[str],
    value: str,
    qs: list[float],
    n: str = "n",
    buckets: int | None = None,
) -> DataFrame:
    """Interpolated quantiles at zero-based position ``q (N - 1)`` from a count table.

    Returns ``by..., q, quantile``; groups with no values give no rows.
    """
    ranked = running_totals(counts, by, value, [n], buckets)
    totals = counts.groupBy(*by).agg(F.sum(n).alias("__N"))
    position = F.array(
        *(
            F.struct(F.lit(float(q)).alias("q"), (F.lit(float(q)) * (F.col("__N") - 1)).alias("at"))
            for q in qs
        )
    )
    low, high = F.col(f"{n}_before"), F.col(f"{n}_before") + F.col(n)

    def holds(place: Column) -> Column:
        return (place >= low) & (place < high)

    # a row answers only for the positions that it holds itself or just before the next value
    hit = (
        join_groups(ranked, totals, by)
        .withColumn(
            "__t", F.explode(F.filter(position, lambda t: holds(F.floor(t["at"])) | holds(F.floor(t["at"]) + 1)))
        )
        .select(
            *by,
            F.col("__t.q").alias("q"),
            F.col("__t.at").alias("__at"),
            F.when(holds(F.floor("__t.at")), F.col(value)).alias("__low"),
            F.when(holds(F.floor("__t.at") + 1), F.col(value)).alias("__high"),
        )
    )
    found = hit.groupBy(*by, "q").agg(F.max("__low").alias("__low"), F.max("__high").alias("__high"), F.first("__at").alias("__at"))
    part = F.col("__at") - F.floor("__at")
    quantile = F.when((part == 0) | F.col("__high").isNull(), F.col("__low")).otherwise(
        F.col("__low") + part * (F.col("__high") - F.col("__low"))
    )
    return found.select(*by, "q", quantile.cast("double").alias("quantile"))
