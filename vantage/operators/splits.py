"""Temporal and stratified splits of the entity table.

Stratified choices rank each applicant inside its class by a seeded hash of
its id, so the split depends on the seed and the ids only - not on row order
or partitioning - and the ranks come from bucketed running sums instead of a
window over a whole class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vantage.operators.cumulative import running_totals


def date_cut(df: DataFrame, date_col: str, q: float = 0.7) -> DataFrame:
    """One row: the interpolated ``q`` quantile of the dates, in days since 1970-01-01.

    ``percentile`` keeps one counter per distinct value, and dates have few
    distinct values (one per day), so the exact quantile is cheap.
    """
    return df.where(F.col(date_col).isNotNull()).agg(
        F.percentile(F.unix_date(F.col(date_col)).cast("double"), F.lit(q)).alias("cut_days")
    )


def temporal_split(entities: DataFrame, date_col: str = "application_date", q: float = 0.7) -> DataFrame:
    """Tag rows with a non-null date ``early`` (date at or before the cut) or ``late``."""
    cut = date_cut(entities, date_col, q)
    dated = entities.where(F.col(date_col).isNotNull())
    # ``cut`` is a single row.
    return dated.crossJoin(F.broadcast(cut)).select(
        *entities.columns,
        F.when(F.unix_date(F.col(date_col)) <= F.col("cut_days"), F.lit("early")).otherwise(F.lit("late")).alias(
            "period"
        ),
    )


def seeded_rank(df: DataFrame, key: str, by: list[str], seed: int) -> DataFrame:
    """Add ``__rank``: the 0-based rank of each row inside its ``by`` group by a seeded hash of ``key``."""
    h = df.withColumn("__h", F.xxhash64(F.lit(seed), F.col(key))).withColumn("__one", F.lit(1))
    r = running_totals(h, by, ["__h", key], ["__one"])
    return r.withColumnRenamed("__one_before", "__rank").drop("__one")


def stratified_split(
    entities: DataFrame, key: str = "sk_id_curr", label: str = "target", valid_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split`` (train or valid): ``ceil(share n)`` valid rows shared among classes by largest remainder."""
    counts = entities.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    quotas = _largest_remainder_quotas(counts, label, valid_share)
    ranked = seeded_rank(entities, key, [label], seed)
    # One row per class: bounded by the number of label values.
    j = ranked.join(F.broadcast(quotas), label, "left")
    return j.select(
        *entities.columns,
        F.when(F.col("__rank") < F.col("__quota"), F.lit("valid")).otherwise(F.lit("train")).alias("split"),
    )


def _largest_remainder_quotas(counts: DataFrame, label: str, share: float) -> DataFrame:
    total = F.sum("__n").over(_whole())
    exact = F.col("__n") * F.col("__k") / F.col("__total")
    base = counts.withColumn("__total", total).withColumn(
        "__k", F.ceil(F.lit(share) * F.col("__total") - F.lit(1e-9))
    )
    base = base.withColumn("__floor", F.floor(exact)).withColumn("__frac", exact - F.floor(exact))
    left = F.col("__k") - F.sum("__floor").over(_whole())
    order = _whole_ordered(F.col("__frac").desc(), F.col(label).desc())
    extra = F.when(F.row_number().over(order) <= left, 1).otherwise(0)
    return base.select(label, (F.col("__floor") + extra).alias("__quota"))


def _whole():
    # Used only over the per-class count table (one row per class).
    return Window.partitionBy(F.lit(0))


def _whole_ordered(*cols):
    return Window.partitionBy(F.lit(0)).orderBy(*cols)


def stratified_folds(
    entities: DataFrame, key: str = "sk_id_curr", label: str = "target", k: int = 5, seed: int = 42
) -> DataFrame:
    """Add ``fold`` in ``0..k-1``: class-balanced and seeded.

    Each class deals its seeded ranks round-robin, starting where the previous
    class stopped, so per-class fold sizes differ by at most one and overall
    sizes by at most one as well.
    """
    counts = entities.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        label,
        F.coalesce(F.sum("__n").over(_whole_ordered(F.col(label)).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "__offset"
        ),
    )
    ranked = seeded_rank(entities, key, [label], seed)
    j = ranked.join(F.broadcast(offsets), label, "left")
    return j.select(*entities.columns, F.pmod(F.col("__rank") + F.col("__offset"), F.lit(k)).cast("int").alias("fold"))