"""Two-sample drift tests per feature, all read from one count table.

The reference/current frame is unpivoted to ``(period, feature, value)`` and
aggregated once to ``(feature, value, n_ref, n_cur)``: a value repeated
millions of times is one row, and the aggregate combines map-side.  Every test
below is an aggregate over that table, and the order-based ones (KS,
Wasserstein, PSI edges) use the bucketed running sums of
:mod:`vantage.operators.cumulative`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.functions.stats import chi2_sf, kolmogorov_q, normal_two_sided_p
from vantage.operators.cumulative import exact_quantiles, running_totals

REFERENCE, CURRENT = "reference", "current"


def long_values(frame: DataFrame, features: list[str], keep: list[str] | None = None) -> DataFrame:
    """``(keep..., period, feature, value)`` with ``value`` as double; NULLs kept."""
    keep = keep or []
    kv = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    )
    return frame.select(*keep, "period", kv.alias("kv")).select(*keep, "period", "kv.feature", "kv.value")


def count_table(frame: DataFrame, features: list[str]) -> DataFrame:
    """``(feature, value, n_ref, n_cur)`` over non-null values."""
    long = long_values(frame, features).where(F.col("value").isNotNull())
    return long.groupBy("feature", "value").agg(
        F.count_if(F.col("period") == REFERENCE).alias("n_ref"),
        F.count_if(F.col("period") == CURRENT).alias("n_cur"),
    )


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("feature").agg(
        F.sum("n_ref").alias("tot_ref"),
        F.sum("n_cur").alias("tot_cur"),
        F.count(F.lit(1)).alias("n_values"),
        F.count_if(F.col("n_ref") > 0).alias("k_ref"),
    )


def _with_totals(counts: DataFrame) -> DataFrame:
    # One row per feature; an empty period has no shares, so its statistics are NULL.
    totals = _totals(counts).withColumns({c: F.nullif(F.col(c), F.lit(0)) for c in ("tot_ref", "tot_cur")})
    return counts.join(F.broadcast(totals), "feature")


def _xlogx_ratio(a: F.Column, b: F.Column) -> F.Column:
    return F.when(a > 0, a * F.log(a / b)).otherwise(F.lit(0.0))


def statistics(counts: DataFrame, ordered: bool = True) -> DataFrame:
    """What all tests need of each feature, in one aggregation over the count table.

    ``ordered`` adds the two that need the values in order: the largest gap
    between the empirical distribution functions, and the area between them.
    """
    p, q = F.col("n_ref") / F.col("tot_ref"), F.col("n_cur") / F.col("tot_cur")
    middle, expected = (p + q) / 2, p * F.col("tot_cur")
    found = {
        **{c: F.first(c) for c in ("tot_ref", "tot_cur", "n_values", "k_ref")},
        "divergence": F.sum(0.5 * _xlogx_ratio(p, middle) + 0.5 * _xlogx_ratio(q, middle)),
        "chi_statistic": F.sum(F.when(F.col("n_ref") > 0, (F.col("n_cur") - expected) ** 2 / expected).otherwise(F.lit(0.0))),
        "unseen": F.count_if((F.col("n_ref") == 0) & (F.col("n_cur") > 0)),
        "lowest": F.min_by(F.struct("n_ref", "n_cur"), F.col("value")),
    }
    if ordered:
        counts = running_totals(counts, ["feature"], "value", ["n_ref", "n_cur"], next_value=True)
        up_to = lambda name: (F.col(f"n_{name}_before") + F.col(f"n_{name}")) / F.col(f"tot_{name}")
        gap = F.abs(up_to("ref") - up_to("cur"))
        step = F.when(F.col("next_value").isNotNull(), gap * (F.col("next_value") - F.col("value"))).otherwise(0.0)
        found |= {"ks_statistic": F.max(gap), "area": F.sum(step)}
    return _with_totals(counts).groupBy("feature").agg(*[value.alias(name) for name, value in found.items()])


def _ks_p() -> F.Column:
    n, m = F.col("tot_ref"), F.col("tot_cur")
    return kolmogorov_q(F.col("ks_statistic") * F.sqrt(n * m / (n + m)))


def _chi_square_p() -> F.Column:
    return F.when(F.col("unseen") > 0, F.lit(0.0)).when(F.col("k_ref") <= 1, F.lit(1.0)).otherwise(
        chi2_sf(F.col("chi_statistic"), (F.col("k_ref") - 1).cast("double"))
    )


def _z() -> F.Column:
    n, m = F.col("tot_ref"), F.col("tot_cur")
    p1, p2 = F.col("lowest.n_ref") / n, F.col("lowest.n_cur") / m
    pooled = (p1 * n + p2 * m) / (n + m)
    deviation = F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    return F.when((pooled <= 0) | (pooled >= 1), F.lit(0.0)).otherwise((p1 - p2) / deviation)


def _normed() -> F.Column:
    return F.col("area") / F.greatest(F.coalesce(F.col("ref_sd"), F.lit(0.0)), F.lit(0.001))


def _js_distance() -> F.Column:
    return F.sqrt(F.greatest(F.col("divergence"), F.lit(0.0)))


def ks(counts: DataFrame) -> DataFrame:
    """``feature, ks_statistic, p_value, drifted`` (p at or below 0.05)."""
    out = statistics(counts).select("feature", "ks_statistic", _ks_p().alias("p_value"))
    return out.withColumn("drifted", F.col("p_value") <= 0.05)


def wasserstein(counts: DataFrame, reference_sd: DataFrame) -> DataFrame:
    """``feature, distance, normed, drifted``: area between the CDFs over max(reference sd, 0.001)."""
    # One row per feature.
    out = statistics(counts).join(F.broadcast(reference_sd), "feature", "left")
    return out.select("feature", F.col("area").alias("distance"), _normed().alias("normed")).withColumn(
        "drifted", F.col("normed") >= 0.1
    )


def reference_sd(frame: DataFrame, features: list[str]) -> DataFrame:
    """Population standard deviation of each feature's reference values."""
    long = long_values(frame.where(F.col("period") == REFERENCE), features)
    return long.groupBy("feature").agg(F.stddev_pop("value").alias("ref_sd"))


def jensen_shannon(counts: DataFrame) -> DataFrame:
    """``feature, distance, drifted``: sqrt of the JS divergence (natural log) of value shares."""
    out = statistics(counts, ordered=False).select("feature", _js_distance().alias("distance"))
    return out.withColumn("drifted", F.col("distance") >= 0.1)


def chi_square(counts: DataFrame) -> DataFrame:
    """``feature, statistic, p_value, drifted``: current counts against scaled reference shares."""
    found = statistics(counts, ordered=False)
    out = found.select("feature", F.col("chi_statistic").alias("statistic"), _chi_square_p().alias("p_value"))
    return out.withColumn("drifted", F.col("p_value") < 0.05)


def z_test(counts: DataFrame) -> DataFrame:
    """``feature, z, p_value, drifted`` for features with at most two distinct values."""
    out = statistics(counts, ordered=False).where(F.col("n_values") <= 2).select("feature", _z().alias("z"))
    return out.withColumn("p_value", normal_two_sided_p(F.col("z"))).withColumn("drifted", F.col("p_value") < 0.05)


DECILES = [i / 10 for i in range(1, 10)]


def psi_edges(counts: DataFrame) -> DataFrame:
    """``feature, edges``: distinct interpolated reference deciles, ascending (at most 9 per feature)."""
    ref = counts.where(F.col("n_ref") > 0).select("feature", "value", F.col("n_ref").alias("n"))
    q = exact_quantiles(ref, ["feature"], "value", DECILES)
    return q.groupBy("feature").agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("edges"))


def binned(counts: DataFrame, edges: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Sum counts into bins (-inf, e1], (e1, e2], ..., (ek, +inf) per feature."""
    extra = extra or []
    # One row of at most nine edges per feature.
    j = counts.join(F.broadcast(edges), "feature")
    b = F.size(F.filter(F.col("edges"), lambda e: e < F.col("value")))
    sums = [c for c in counts.columns if c.startswith("n_")]
    return j.groupBy(*extra, "feature", b.alias("bin")).agg(*[F.sum(c).alias(c) for c in sums])


def psi_from_bins(bins: DataFrame, edges: DataFrame, ref_col: str, cur_col: str, extra: list[str] | None = None,
                  floor: float = 1e-4) -> DataFrame:
    """``extra..., feature, n_bins, psi`` with every bin present and shares floored at ``floor``."""
    extra = extra or []
    keys = bins.select(*extra, "feature").distinct() if extra else edges.select("feature")
    grid = keys.join(F.broadcast(edges), "feature").select(
        *extra, "feature", F.size("edges").alias("__k"), F.explode(F.sequence(F.lit(0), F.size("edges"))).alias("bin")
    )
    full = grid.join(bins, [*extra, "feature", "bin"], "left").na.fill(0, [ref_col, cur_col])
    tot = full.groupBy(*extra, "feature").agg(
        F.nullif(F.sum(ref_col), F.lit(0)).alias("__R"), F.nullif(F.sum(cur_col), F.lit(0)).alias("__C")
    )
    j = full.join(tot, [*extra, "feature"])
    r = F.greatest(F.col(ref_col) / F.col("__R"), F.lit(floor))
    c = F.greatest(F.col(cur_col) / F.col("__C"), F.lit(floor))
    agg = j.groupBy(*extra, "feature").agg(
        (F.first("__k") + 1).cast("int").alias("n_bins"), F.sum((c - r) * F.log(c / r)).alias("psi")
    )
    return agg


def psi(counts: DataFrame) -> DataFrame:
    """``feature, n_bins, psi`` over bins cut at the reference deciles."""
    edges = psi_edges(counts)
    return psi_from_bins(binned(counts, edges), edges, "n_ref", "n_cur")


THRESHOLDS = {"ks": 0.05, "chisquare": 0.05, "z": 0.05, "wasserstein": 0.1, "jensenshannon": 0.1}


def by_column(counts: DataFrame, ref_sd: DataFrame, small_sample: int = 1000) -> DataFrame:
    """Per feature, the test chosen by reference size and value count, its score, threshold and verdict."""
    # One row per feature.
    j = statistics(counts).join(F.broadcast(ref_sd), "feature", "left")
    j = j.select(
        "feature", F.coalesce("tot_ref", F.lit(0)).alias("tot_ref"), "n_values",
        _ks_p().alias("ks_p"), _chi_square_p().alias("chi_p"), normal_two_sided_p(_z()).alias("z_p"),
        _normed().alias("w"), _js_distance().alias("js"),
    )
    small = F.col("tot_ref") <= small_sample
    v = F.col("n_values")
    method = (
        F.when(small & (v > 5), "ks")
        .when(small & (v >= 3), "chisquare")
        .when(small, "z")
        .when(v > 5, "wasserstein")
        .otherwise("jensenshannon")
    )
    score = (
        F.when(F.col("method") == "ks", F.col("ks_p"))
        .when(F.col("method") == "chisquare", F.col("chi_p"))
        .when(F.col("method") == "z", F.col("z_p"))
        .when(F.col("method") == "wasserstein", F.col("w"))
        .otherwise(F.col("js"))
    )
    threshold = F.when(F.col("method").isin("ks", "chisquare", "z"), F.lit(0.05)).otherwise(F.lit(0.1))
    drifted = (
        F.when(F.col("method") == "ks", F.col("score") <= F.col("threshold"))
        .when(F.col("method").isin("chisquare", "z"), F.col("score") < F.col("threshold"))
        .otherwise(F.col("score") >= F.col("threshold"))
    )
    return (
        j.withColumn("method", method)
        .withColumn("score", score)
        .withColumn("threshold", threshold)
        .withColumn("drifted", F.coalesce(drifted, F.lit(False)))
        .select("feature", "method", "score", "threshold", "drifted")
    )


def dataset_drift(per_column: DataFrame, share: float = 0.5) -> DataFrame:
    """One row: features, drifted features, their share, and the dataset verdict."""
    agg = per_column.agg(
        F.count(F.lit(1)).cast("int").alias("n_features"), F.count_if("drifted").cast("int").alias("n_drifted")
    )
    return agg.select(
        "n_features",
        "n_drifted",
        (F.col("n_drifted") / F.col("n_features")).alias("share_drifted"),
    ).withColumn("dataset_drift", F.col("share_drifted") >= share)
