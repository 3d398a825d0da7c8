"""Column and dataset quality profiles and feature correlations per period."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.operators.cumulative import exact_quantiles, running_totals
from vantage.operators.drift import long_values
from vantage.session import discard, materialize


def column_profile(frame: DataFrame, features: list[str]) -> DataFrame:
    """Per period and feature: counts, missing, infinite, distinct, moments, quartiles, range and mode."""
    long = long_values(frame, features)
    finite = F.when(~F.isnan("value") & (F.abs("value") != F.lit(float("inf"))), F.col("value"))
    moments = long.groupBy("period", "feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.count_if(F.abs("value") == F.lit(float("inf"))).alias("n_infinite"),
        F.avg(finite).alias("mean"),
        F.stddev_samp(finite).alias("std"),
        F.min(finite).alias("min"),
        F.max(finite).alias("max"),
    )
    counts = long.where(F.col("value").isNotNull()).groupBy("period", "feature", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    distinct = counts.groupBy("period", "feature").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum("n").alias("__nonnull"),
        F.min_by(F.struct("value", "n"), F.struct(-F.col("n"), F.col("value"))).alias("__mode"),
    )
    finite_counts = counts.where(~F.isnan("value") & (F.abs("value") != F.lit(float("inf"))))
    q = exact_quantiles(finite_counts, ["period", "feature"], "value", [0.25, 0.5, 0.75])
    quart = q.groupBy("period", "feature").agg(
        *[F.max(F.when(F.col("q") == v, F.col("quantile"))).alias(n) for v, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    out = moments.join(distinct, ["period", "feature"], "left").join(quart, ["period", "feature"], "left")
    return out.select(
        "period",
        "feature",
        "n_rows",
        "n_missing",
        "n_infinite",
        F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
        F.col("__mode.value").alias("most_common"),
        (F.col("__mode.n") / F.col("__nonnull")).alias("most_common_share"),
    )


def dataset_profile(frame: DataFrame, features: list[str], almost: float = 0.95) -> DataFrame:
    """Per period: missing cells, empty and constant columns, repeated rows and columns."""
    n_missing_row = sum((F.col(f).isNull().cast("int") for f in features), F.lit(0))
    pairs = list(combinations(range(len(features)), 2))
    row_agg = frame.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(n_missing_row).alias("missing_cells"),
        F.count_if(n_missing_row > 0).alias("rows_with_missing"),
        F.count_if(n_missing_row == len(features)).alias("empty_rows"),
        *[F.count(F.col(f)).alias(f"__nn{i}") for i, f in enumerate(features)],
        *[
            F.count_if(~F.col(features[a]).cast("double").eqNullSafe(F.col(features[b]).cast("double"))).alias(
                f"__ne{a}_{b}"
            )
            for a, b in pairs
        ],
    )
    dup_col = [
        F.exists(F.array(*[F.col(f"__ne{a}_{b}") for a in range(b)]), lambda ne: ne == 0).cast("int")
        for b in range(1, len(features))
    ]
    empty_cols = sum(((F.col(f"__nn{i}") == 0).cast("int") for i in range(len(features))), F.lit(0))
    per_row = row_agg.select(
        "period",
        "n_rows",
        F.lit(len(features)).cast("int").alias("n_columns"),
        "missing_cells",
        "rows_with_missing",
        "empty_rows",
        empty_cols.cast("int").alias("empty_columns"),
        sum(dup_col, F.lit(0)).cast("int").alias("duplicated_columns"),
    )
    distinct_rows = frame.groupBy("period", *features).agg(F.count(F.lit(1)).alias("__c")).groupBy("period").agg(
        F.count(F.lit(1)).alias("__distinct")
    )
    long = long_values(frame, features).where(F.col("value").isNotNull())
    per_value = long.groupBy("period", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    per_feature = per_value.groupBy("period", "feature").agg(F.count(F.lit(1)).alias("__d"), F.max("n").alias("__top"))
    out = per_row.join(distinct_rows, "period").join(
        per_feature.groupBy("period").agg(
            F.count_if(F.col("__d") == 1).alias("__constant"), F.collect_list(F.struct("__top")).alias("__tops")
        ),
        "period",
        "left",
    )
    almost_constant = F.size(F.filter(F.col("__tops"), lambda t: t["__top"] >= F.lit(almost) * F.col("n_rows")))
    return out.select(
        "period",
        "n_rows",
        "n_columns",
        "missing_cells",
        "rows_with_missing",
        "empty_rows",
        "empty_columns",
        F.coalesce("__constant", F.lit(0)).cast("int").alias("constant_columns"),
        F.coalesce(almost_constant, F.lit(0)).cast("int").alias("almost_constant_columns"),
        (F.col("n_rows") - F.col("__distinct")).alias("duplicated_rows"),
        "duplicated_columns",
    )


#: A value is common if more than one row in so many holds it; each feature has at most as many of these.
COMMON = 1000
#: Rows whose ranks one task puts together again.
ROWS_PER_TASK = 200_000
#: Values, other than common ones, whose ranks one task looks up.
VALUES_PER_TASK = 500_000


def ranks(frame: DataFrame, features: list[str], row_id: str) -> DataFrame:
    """Each value replaced by its mean rank within its period and feature; equal values share one.

    ``row_id`` must identify rows stably (the frame should be materialised).
    Ranks come from the count table, so a value that a billion rows share is
    ranked once; they then find their rows by value.  Common values find them by
    broadcast, as a join by value would gather their rows in one task.  A row's
    ranks are put together after its task is chosen: before that, every task
    would hold a piece of nearly every row.  Tasks grow in number with the rows,
    not in size.
    """
    keys = ["period", "feature", "value"]
    rows = frame.count()
    tasks, lookups = (max(1, -(-n // most)) for n, most in ((rows, ROWS_PER_TASK), (rows * len(features), VALUES_PER_TASK)))
    long = long_values(frame, features, [row_id])
    counts = materialize(long_values(frame.repartition(tasks, row_id), features).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
    ranked = running_totals(counts, ["period", "feature"], "value", ["n"])
    place = F.array_position(F.array(*map(F.lit, features)), F.col("feature")).cast("int")
    found = materialize(ranked.select(*keys, "n", place.alias("place"), (F.col("n_before") + (F.col("n") + 1) / 2.0).alias("rank")))
    common = F.broadcast(found.where(F.col("n") * COMMON > rows).drop("n"))
    # A join deals floating-point keys anew, over as many tasks as the session sets; whole numbers stay as dealt here.
    # The hash of a single double is unique to it, as each of its steps can be undone.
    coded = ["period", "feature", "code"]
    rest, others = (
        df.where(F.col("value").isNotNull()).withColumn("code", F.xxhash64("value")).drop("value", "n")
        for df in (long.join(common, keys, "left_anti"), found.where(F.col("n") * COMMON <= rows))
    )
    placed = long.join(common, keys).drop("value").unionByName(
        rest.join(others.repartition(lookups, *coded), coded).drop("code")
    )
    return (
        placed.select("period", row_id, "place", "rank")
        .repartition(tasks, "period", row_id)
        .groupBy("period", row_id)
        .agg(*[F.max(F.when(F.col("place") == i, F.col("rank"))).alias(f) for i, f in enumerate(features, start=1)])
    )


def correlation_matrix(frame: DataFrame, features: list[str], periods: list[str], row_id: str = "row_id") -> DataFrame:
    """Pearson and Spearman per period and feature pair; Spearman is Pearson over :func:`ranks`.

    Each matrix is one aggregation of products over the rows; only the
    ``k x k`` matrices reach the driver.  NULL where a column is constant or a
    period has fewer than two rows.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    from concurrent.futures import ThreadPoolExecutor

    spark = frame.sparkSession
    vec = VectorAssembler(inputCols=[f"__c_{f}" for f in features], outputCol="__v", handleInvalid="keep")
    sizes = {r["period"]: r["count"] for r in frame.groupBy("period").count().collect()}
    ranked = materialize(ranks(frame, features, row_id))
    sources = [df.select("period", *[F.col(f).cast("double").alias(f"__c_{f}") for f in features]) for df in (frame, ranked)]

    def matrices(period):
        if sizes.get(period, 0) < 2:
            return None
        parts = [vec.transform(s.where(F.col("period") == period)).select("__v") for s in sources]
        return [Correlation.corr(part, "__v").first()[0].toArray() for part in parts]

    # The periods' jobs are independent; submitting them together overlaps their scheduling.
    with ThreadPoolExecutor(max_workers=max(1, len(periods))) as pool:
        results = dict(zip(periods, pool.map(matrices, periods)))
    discard(ranked)
    rows = []
    for period in periods:
        mats = results[period]
        for a, b in combinations(range(len(features)), 2):
            vals = [None, None]
            if mats is not None:
                vals = [None if v != v else float(v) for v in (mats[0][a, b], mats[1][a, b])]
            rows.append((period, features[a], features[b], *vals))
    return spark.createDataFrame(rows, "period string, feature_a string, feature_b string, pearson double, spearman double")
