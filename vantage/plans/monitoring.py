"""Drift and data-quality jobs comparing early (reference) and late (current) applicants.

:func:`reference_and_current_frame` retrieves the features once and writes
them to the checkpoint folder; every test reads that copy, and the drift
tests share one count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage import schemas
from vantage.operators import asof, drift, quality, splits
from vantage.plans.retrieval import NOW, entity_table
from vantage.session import materialize, work_dir
from vantage.sources import tables

KEY = schemas.KEY
FEATURES = schemas.FEATURES


def reference_and_current_frame(spark: SparkSession, root: str, now: str = NOW) -> DataFrame:
    """Early/late applicants with the 15 features as known ``now``, NULLs kept, written once.

    Extra columns: ``application_date`` and a stable ``row_id``.
    """
    periods = splits.temporal_split(entity_table(spark, root)).select(
        KEY,
        "application_date",
        F.when(F.col("period") == "early", drift.REFERENCE).otherwise(drift.CURRENT).alias("period"),
    )
    def build():
        # The join drops other keys: leaving them out of each history first would double what a task sorts.
        feats = asof.features_at(tables.histories(spark, root), now)
        rc = feats.join(periods, KEY).select(KEY, "period", "application_date", *FEATURES)
        return rc.withColumn("row_id", F.monotonically_increasing_id())

    return materialize(build())


def zero_filled(rc: DataFrame) -> DataFrame:
    return rc.na.fill(0, FEATURES)


def reference_and_current(spark: SparkSession, root: str) -> DataFrame:
    """Early and late applicants' zero-filled features as known now, tagged with their period."""
    return zero_filled(reference_and_current_frame(spark, root)).select(KEY, "period", *FEATURES)


class DriftInputs:
    """The zero-filled frame, its count table and reference deviations, each computed once."""

    def __init__(self, spark: SparkSession, root: str, now: str = NOW):
        self.raw = reference_and_current_frame(spark, root, now)
        self.filled = zero_filled(self.raw)
        self.counts = materialize(drift.count_table(self.filled, FEATURES))
        self.ref_sd = drift.reference_sd(self.filled, FEATURES)


def drift_ks(spark: SparkSession, root: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic and p-value per feature."""
    return drift.ks(DriftInputs(spark, root).counts)


def drift_wasserstein(spark: SparkSession, root: str) -> DataFrame:
    """Earth mover's distance per feature, normalised by the reference deviation."""
    d = DriftInputs(spark, root)
    return drift.wasserstein(d.counts, d.ref_sd)


def drift_jensen_shannon(spark: SparkSession, root: str) -> DataFrame:
    """Jensen-Shannon distance between the value shares of the two periods."""
    return drift.jensen_shannon(DriftInputs(spark, root).counts)


def drift_chi_square(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square goodness of fit of current counts against reference shares."""
    return drift.chi_square(DriftInputs(spark, root).counts)


def drift_z_test(spark: SparkSession, root: str) -> DataFrame:
    """Pooled two-proportion z-test for two-valued features."""
    return drift.z_test(DriftInputs(spark, root).counts)


def drift_psi(spark: SparkSession, root: str) -> DataFrame:
    """Population stability index over bins cut at the reference deciles."""
    return drift.psi(DriftInputs(spark, root).counts)


def drift_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Per feature, the test chosen by data size and value count, with score and verdict."""
    d = DriftInputs(spark, root)
    return drift.by_column(d.counts, d.ref_sd)


def dataset_drift(spark: SparkSession, root: str) -> DataFrame:
    """Number and share of drifted features and the one-half dataset rule."""
    d = DriftInputs(spark, root)
    return drift.dataset_drift(drift.by_column(d.counts, d.ref_sd))


def retrain_signal(psi: DataFrame, ks: DataFrame, limits: DataFrame) -> DataFrame:
    """Join PSI and KS to per-feature limits; NULL or missing limits never trigger."""
    lim = limits.select(F.col("feature_name").alias("feature"), "psi_limit", "ks_limit")
    j = psi.select("feature", "psi").join(ks.select("feature", "ks_statistic"), "feature")
    # The limits table has one row per stored feature.
    j = j.join(F.broadcast(lim), "feature", "left")
    pe = F.coalesce(F.col("psi") > F.col("psi_limit"), F.lit(False))
    ke = F.coalesce(F.col("ks_statistic") > F.col("ks_limit"), F.lit(False))
    return j.select(
        "feature",
        "psi",
        "psi_limit",
        pe.alias("psi_exceeded"),
        "ks_statistic",
        "ks_limit",
        ke.alias("ks_exceeded"),
        (pe | ke).alias("retrain"),
    )


def retrain_trigger(spark: SparkSession, root: str) -> DataFrame:
    """Features whose PSI or KS statistic is past that feature's own limit."""
    d = DriftInputs(spark, root)
    return retrain_signal(drift.psi(d.counts), drift.ks(d.counts), tables.drift_limits(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per period and feature quality profile, before zero-filling."""
    return quality.column_profile(reference_and_current_frame(spark, root), FEATURES)


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per period dataset-level quality counts over the 15 features, before zero-filling."""
    return quality.dataset_profile(reference_and_current_frame(spark, root), FEATURES)


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman correlation of every feature pair within each period."""
    rc = zero_filled(reference_and_current_frame(spark, root))
    return quality.correlation_matrix(rc, FEATURES, [drift.REFERENCE, drift.CURRENT])


def monthly_psi_trend(spark: SparkSession, root: str) -> DataFrame:
    """PSI of every feature for each month of the current period against the whole reference."""
    d = DriftInputs(spark, root)
    edges = drift.psi_edges(d.counts)
    ref_bins = drift.binned(d.counts.select("feature", "value", "n_ref"), edges)
    cur = drift.long_values(
        d.filled.where(F.col("period") == drift.CURRENT).withColumn("month_end", F.last_day("application_date")),
        FEATURES,
        ["month_end"],
    )
    cur_counts = cur.groupBy("month_end", "feature", "value").agg(F.count(F.lit(1)).alias("n_cur"))
    cur_bins = drift.binned(cur_counts, edges, ["month_end"])
    months = cur_counts.groupBy("month_end", "feature").agg(F.sum("n_cur").alias("n_rows"))
    # Reference bins (at most ten rows per feature) go to every month.
    keys = months.select("month_end", "feature")
    ref_full = keys.join(F.broadcast(ref_bins), "feature")
    both = ref_full.join(cur_bins, ["month_end", "feature", "bin"], "full_outer")
    psi = drift.psi_from_bins(both, edges, "n_ref", "n_cur", ["month_end"])
    return psi.join(months, ["month_end", "feature"]).select("month_end", "feature", "n_rows", "psi")


def approx_feature_quartiles(spark: SparkSession, root: str, rank_error: float = 0.001) -> DataFrame:
    """Approximate quartiles per period and feature within ``rank_error`` of rank, from sketches."""
    rc = zero_filled(reference_and_current_frame(spark, root))
    long = drift.long_values(rc, FEATURES)
    accuracy = int(round(10.0 / rank_error))
    q = long.groupBy("period", "feature").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("__q"),
    )
    return q.select("period", "feature", "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


def approx_drift_ks(spark: SparkSession, root: str, grid: int = 1000) -> DataFrame:
    """KS statistic per feature estimated on a grid of pooled approximate quantiles.

    One ``percentile_approx`` sketch per feature gives at most ``grid`` edges
    (the only thing that reaches the driver); Spark ML's ``Bucketizer`` then
    places every value with a binary search, counts per bucket and period are
    summed, and the largest gap between the two bucketed CDFs at the edges
    estimates the statistic.  Between two edges each CDF moves by at most one
    bucket's share of its period, which bounds the error.
    """
    import math

    from pyspark.ml.feature import Bucketizer

    rc = zero_filled(reference_and_current_frame(spark, root))
    long = drift.long_values(rc, FEATURES)
    fr = [i / grid for i in range(1, grid)]
    sketches = long.groupBy("feature").agg(F.percentile_approx("value", fr, 20 * grid).alias("edges")).collect()
    edges = {r["feature"]: sorted(set(r["edges"])) for r in sketches}
    # Buckets are (e_j, e_j+1]: a split just above each edge puts values equal to it below.
    splits = [[-math.inf] + [math.nextafter(e, math.inf) for e in edges[f]] + [math.inf] for f in FEATURES]
    bucketed = Bucketizer(
        splitsArray=splits, inputCols=list(FEATURES), outputCols=[f"__b_{f}" for f in FEATURES]
    ).transform(rc.select("period", *[F.col(f).cast("double").alias(f) for f in FEATURES]))
    kv = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"__b_{f}").alias("bucket")) for f in FEATURES]))
    counts = bucketed.select("period", kv.alias("kv")).groupBy("kv.feature", "kv.bucket").agg(
        F.count_if(F.col("period") == drift.REFERENCE).alias("n_ref"),
        F.count_if(F.col("period") == drift.CURRENT).alias("n_cur"),
    )
    from pyspark.sql import Window

    # At most ``grid`` buckets per feature: a per-feature window over them is small.
    w = Window.partitionBy("feature").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tot = Window.partitionBy("feature")
    gap = F.abs(F.sum("n_ref").over(w) / F.sum("n_ref").over(tot) - F.sum("n_cur").over(w) / F.sum("n_cur").over(tot))
    est = counts.select("feature", gap.alias("g")).groupBy("feature").agg(F.max("g").alias("ks_estimate"))
    lim = tables.drift_limits(spark, root).select(F.col("feature_name").alias("feature"), "ks_limit")
    # The limits table has one row per stored feature.
    out = est.join(F.broadcast(lim), "feature", "left")
    return out.select(
        "feature", "ks_estimate", F.coalesce(F.col("ks_estimate") > F.col("ks_limit"), F.lit(False)).alias("drifted_estimate")
    )

REPORT_TABLES = ("drift_by_column", "dataset_drift", "column_profile", "dataset_profile", "feature_correlations")


def write_drift_report(spark: SparkSession, d: DriftInputs, version: str, reports_root: str | None = None) -> DataFrame:
    """Write the report tables under ``version``, replacing only that version's earlier rows.

    Each table is partitioned by ``version`` and written with dynamic partition
    overwrite.  Returns the dataset verdict as written.
    """
    root = reports_root or work_dir(spark, "reports")
    per_column = drift.by_column(d.counts, d.ref_sd)
    parts = {
        "drift_by_column": per_column,
        "dataset_drift": drift.dataset_drift(per_column),
        "column_profile": quality.column_profile(d.raw, FEATURES),
        "dataset_profile": quality.dataset_profile(d.raw, FEATURES),
        "feature_correlations": quality.correlation_matrix(d.filled, FEATURES, [drift.REFERENCE, drift.CURRENT]),
    }
    for name, df in parts.items():
        (
            df.withColumn("version", F.lit(version))
            .coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("version")
            .parquet(f"{root}/{name}")
        )
    return read_report(spark, "dataset_drift", version, root)


def read_report(spark: SparkSession, name: str, version: str, reports_root: str | None = None) -> DataFrame:
    root = reports_root or work_dir(spark, "reports")
    return spark.read.parquet(f"{root}/{name}").where(F.col("version") == version)


def drift_report(spark: SparkSession, root: str, version: str = "v1") -> DataFrame:
    """Write the versioned drift and quality report; return its per-feature drift rows."""
    d = DriftInputs(spark, root)
    write_drift_report(spark, d, version)
    return read_report(spark, "drift_by_column", version).select(
        "version", "feature", "method", "score", "threshold", "drifted"
    )


# --------------------------------------------------------------------------- SQL statements of the results

#: The drift and profile statements read a view ``periods``: the frame of
#: :func:`reference_and_current_frame`, before its gaps are filled.
_FILLED = f"""filled AS (SELECT sk_id_curr, period, {", ".join(f"coalesce({f}, 0) AS {f}" for f in FEATURES)} FROM periods)"""


def _long(src: str) -> str:
    return " UNION ALL ".join(f"SELECT period, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM {src}" for f in FEATURES)


COLUMN_PROFILE_SQL = f"""WITH lv AS ({_long('periods')}),
fin AS (SELECT period, feature, CASE WHEN isfinite(value) THEN value END AS v FROM lv),
mom AS (SELECT period, feature, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_missing,
               count(*) FILTER (WHERE isinf(value)) AS n_infinite, count(DISTINCT value) AS n_distinct,
               count(value) AS nonnull FROM lv GROUP BY 1, 2),
st AS (SELECT period, feature, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25,
              quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM fin GROUP BY 1, 2),
vc AS (SELECT period, feature, value, count(*) AS n,
              row_number() OVER (PARTITION BY period, feature ORDER BY count(*) DESC, value) AS r
       FROM lv WHERE value IS NOT NULL GROUP BY 1, 2, 3)
SELECT m.period, m.feature, m.n_rows, m.n_missing, m.n_infinite, m.n_distinct, s.mean, s.std, s.min, s.p25, s.p50, s.p75,
       s.max, vc.value AS most_common, vc.n / m.nonnull AS most_common_share
FROM mom m JOIN st s USING (period, feature) LEFT JOIN vc ON vc.period = m.period AND vc.feature = m.feature AND vc.r = 1
"""

_CDF = f"""{_FILLED},
lv AS ({_long('filled')}),
cnt AS (SELECT feature, value, count(*) FILTER (WHERE period = 'reference') AS nr,
               count(*) FILTER (WHERE period = 'current') AS nc FROM lv GROUP BY 1, 2),
cdf AS (SELECT feature, value,
               sum(nr) OVER (PARTITION BY feature ORDER BY value) / sum(nr) OVER (PARTITION BY feature) AS fr,
               sum(nc) OVER (PARTITION BY feature ORDER BY value) / sum(nc) OVER (PARTITION BY feature) AS fc,
               lead(value) OVER (PARTITION BY feature ORDER BY value) AS nxt,
               sum(nr) OVER (PARTITION BY feature) AS n, sum(nc) OVER (PARTITION BY feature) AS m FROM cnt)"""

DRIFT_KS_SQL = f"""WITH {_CDF},
k AS (SELECT feature, max(abs(fr - fc)) AS d, any_value(n) AS n, any_value(m) AS m FROM cdf GROUP BY 1),
x AS (SELECT feature, d, d * sqrt(n * m / (n + m)) AS x FROM k)
SELECT feature, d AS ks_statistic,
       CASE WHEN x < 0.2 THEN 1.0 ELSE greatest(0.0, least(1.0, (SELECT sum(2 * CASE WHEN i % 2 = 1 THEN 1 ELSE -1 END
            * exp(-2 * i * i * x * x)) FROM range(1, 101) r(i)))) END AS p_value,
       CASE WHEN x < 0.2 THEN 1.0 ELSE greatest(0.0, least(1.0, (SELECT sum(2 * CASE WHEN i % 2 = 1 THEN 1 ELSE -1 END
            * exp(-2 * i * i * x * x)) FROM range(1, 101) r(i)))) END <= 0.05 AS drifted
FROM x"""

DRIFT_WASSERSTEIN_SQL = f"""WITH {_CDF},
w AS (SELECT feature, sum(CASE WHEN nxt IS NULL THEN 0 ELSE abs(fr - fc) * (nxt - value) END) AS distance FROM cdf GROUP BY 1),
sd AS (SELECT feature, stddev_pop(value) AS s FROM lv WHERE period = 'reference' GROUP BY 1)
SELECT feature, distance, distance / greatest(coalesce(s, 0), 0.001) AS normed,
       distance / greatest(coalesce(s, 0), 0.001) >= 0.1 AS drifted
FROM w LEFT JOIN sd USING (feature)"""

DRIFT_JENSEN_SHANNON_SQL = f"""WITH {_CDF},
sh AS (SELECT feature, nr / sum(nr) OVER (PARTITION BY feature) AS p, nc / sum(nc) OVER (PARTITION BY feature) AS q FROM cnt),
js AS (SELECT feature, sum(0.5 * CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END
                          + 0.5 * CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) AS dv FROM sh GROUP BY 1)
SELECT feature, sqrt(greatest(dv, 0)) AS distance, sqrt(greatest(dv, 0)) >= 0.1 AS drifted FROM js"""
