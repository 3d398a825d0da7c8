"""Shape, completeness and integrity checks of the input tables and the store.

Each job scans its tables once with one aggregate over all columns (counts
of NULLs, NaNs, zeros, ...), then turns the single wide row into one row per
column with ``stack`` - the wide row is bounded by the number of columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vantage import schemas
from vantage.sources import tables

KEY, TS = schemas.KEY, schemas.TS


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of every input table."""
    parts = []
    for name in tables.INPUT_TABLES:
        df = tables.read(spark, root, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
            )
        )
    return _union(parts)


TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS n_columns FROM {t}"
    for t in tables.INPUT_TABLES
)


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of each non-null label value among raw application rows."""
    app = tables.application_train(spark, root).where(F.col("TARGET").isNotNull())
    counts = app.groupBy(F.col("TARGET").alias("target")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("__total"))
    # One row per label value and a single total row.
    return counts.crossJoin(F.broadcast(total)).select("target", "n", (F.col("n") / F.col("__total")).alias("share"))


LABEL_DISTRIBUTION_SQL = """
SELECT TARGET AS target, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM application_train WHERE TARGET IS NOT NULL GROUP BY TARGET
"""


def _is_double(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def _stack(df: DataFrame, labels: list[str], blocks: list[list[F.Column]], names: list[str]) -> DataFrame:
    """Turn one wide row of per-column statistics into one row per column."""
    rows = F.explode(
        F.array(*[F.struct(F.lit(l).alias("column_name"), *[c.alias(n) for c, n in zip(b, names)]) for l, b in zip(labels, blocks)])
    )
    return df.select(rows.alias("r")).select("r.*")


def missing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Percent of NULL (and, for doubles, NaN) values in every raw column, to two decimals, ties to even."""
    parts = []
    for name in tables.RAW_TABLES:
        df = tables.read(spark, root, name)
        fields = df.schema.fields
        miss = [
            F.count_if(F.col(f.name).isNull() | (F.isnan(F.col(f.name)) if _is_double(f.dataType) else F.lit(False)))
            for f in fields
        ]
        wide = df.agg(F.count(F.lit(1)).alias("__n"), *[m.alias(f"__m{i}") for i, m in enumerate(miss)])
        pct = [
            [F.bround(F.lit(100.0) * F.col(f"__m{i}") / F.col("__n"), 2)] for i in range(len(fields))
        ]
        long = _stack(wide, [f.name for f in fields], pct, ["missing_pct"])
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", "missing_pct"))
    return _union(parts)


def _raw_columns():
    from vantage import schemas as sch

    for table, schema in sch.RAW_SCHEMAS.items():
        for f in schema.fields:
            yield table, f.name, f.dataType


MISSING_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"round_even(100.0 * count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if isinstance(dt, T.DoubleType) else "")
    + f") / count(*), 2) AS missing_pct FROM {t}"
    for t, c, dt in _raw_columns()
)


def raw_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing, NaN, zero and negative counts, range and mean of every numeric raw column."""
    parts = []
    for name in tables.RAW_TABLES:
        df = tables.read(spark, root, name)
        numeric = [f for f in df.schema.fields if isinstance(f.dataType, (T.LongType, T.IntegerType, T.DoubleType))]
        aggs = [F.count(F.lit(1)).alias("__n")]
        for i, f in enumerate(numeric):
            c = F.col(f.name)
            val = F.when(~F.isnan(c), c.cast("double")) if _is_double(f.dataType) else c.cast("double")
            aggs += [
                F.count_if(c.isNull()).alias(f"__null{i}"),
                (F.count_if(F.isnan(c)) if _is_double(f.dataType) else F.lit(0).cast("long")).alias(f"__nan{i}"),
                F.count_if(c == 0).alias(f"__zero{i}"),
                F.count_if(c < 0).alias(f"__neg{i}"),
                F.min(val).alias(f"__min{i}"),
                F.max(val).alias(f"__max{i}"),
                F.avg(val).alias(f"__mean{i}"),
            ]
        wide = df.agg(*aggs)
        names = ["n_rows", "n_null", "n_nan", "n_zero", "n_negative", "min_value", "max_value", "mean_value"]
        blocks = [
            [F.col("__n")] + [F.col(f"__{k}{i}") for k in ("null", "nan", "zero", "neg", "min", "max", "mean")]
            for i in range(len(numeric))
        ]
        long = _stack(wide, [f.name for f in numeric], blocks, names)
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", *names))
    return _union(parts)


def _profile_sql(t: str, c: str, dt: T.DataType) -> str:
    is_d = isinstance(dt, T.DoubleType)
    val = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if is_d else f"CAST({c} AS DOUBLE)"
    nan = f"count(*) FILTER (WHERE isnan({c}))" if is_d else "CAST(0 AS BIGINT)"
    return (
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        f"{nan} AS n_nan, count(*) FILTER (WHERE {c} = 0) AS n_zero, count(*) FILTER (WHERE {c} < 0) AS n_negative, "
        f"CAST(min({val}) AS DOUBLE) AS min_value, CAST(max({val}) AS DOUBLE) AS max_value, avg({val}) AS mean_value FROM {t}"
    )


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(t, c, dt) for t, c, dt in _raw_columns() if isinstance(dt, (T.LongType, T.DoubleType))
)


def monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Application rows per calendar month, labelled by month end, empty months as zero."""
    app = tables.application_train(spark, root).where(F.col("APPLICATION_DATE").isNotNull())
    counts = app.groupBy(F.last_day("APPLICATION_DATE").alias("month_end")).agg(
        F.count(F.lit(1)).alias("n_applications")
    )
    months = _month_range(counts, "month_end")
    return months.join(counts, "month_end", "left").select(
        "month_end", F.coalesce("n_applications", F.lit(0)).alias("n_applications")
    )


def _month_range(df: DataFrame, month_end: str) -> DataFrame:
    """Every month end from the smallest to the largest in ``df`` (one row per month)."""
    bounds = df.agg(F.min(month_end).alias("__lo"), F.max(month_end).alias("__hi"))
    first = F.trunc(F.col("__lo"), "month")
    return bounds.select(
        F.explode(F.sequence(first, F.trunc(F.col("__hi"), "month"), F.expr("INTERVAL 1 MONTH"))).alias("__m")
    ).select(F.last_day("__m").alias(month_end))


MONTHLY_VOLUME_SQL = """
WITH c AS (SELECT last_day(APPLICATION_DATE) AS month_end, count(*) AS n FROM application_train
           WHERE APPLICATION_DATE IS NOT NULL GROUP BY 1),
m AS (SELECT last_day(CAST(g AS DATE)) AS month_end FROM (SELECT min(month_end) lo, max(month_end) hi FROM c),
      generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH) t(g))
SELECT m.month_end, coalesce(c.n, 0) AS n_applications FROM m LEFT JOIN c USING (month_end)
"""


def label_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Applicants and default rate per application month of the entity table."""
    from vantage.plans.retrieval import entity_table

    ent = entity_table(spark, root).where(F.col("application_date").isNotNull())
    counts = ent.groupBy(F.last_day("application_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("n_applicants"), F.count_if(F.col("target") == 1).alias("n_positive")
    )
    months = _month_range(counts, "month_end")
    j = months.join(counts, "month_end", "left")
    return j.select(
        "month_end",
        F.coalesce("n_applicants", F.lit(0)).alias("n_applicants"),
        F.coalesce("n_positive", F.lit(0)).alias("n_positive"),
        (F.col("n_positive") / F.col("n_applicants")).alias("positive_rate"),
    )


LABEL_RATE_BY_MONTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM application_train WHERE SK_ID_CURR IS NOT NULL),
e AS (SELECT d.* FROM d JOIN (SELECT SK_ID_CURR FROM d GROUP BY 1 HAVING count(*) = 1) o USING (SK_ID_CURR)
      WHERE APPLICATION_DATE IS NOT NULL),
c AS (SELECT last_day(APPLICATION_DATE) AS month_end, count(*) AS n, count(*) FILTER (WHERE TARGET = 1) AS p FROM e GROUP BY 1),
m AS (SELECT last_day(CAST(g AS DATE)) AS month_end FROM (SELECT min(month_end) lo, max(month_end) hi FROM c),
      generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH) t(g))
SELECT m.month_end, coalesce(c.n, 0) AS n_applicants, coalesce(c.p, 0) AS n_positive, c.p / c.n AS positive_rate
FROM m LEFT JOIN c USING (month_end)
"""


def referential_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each child table whose applicant id is NULL or unknown to the applications."""
    known = tables.application_train(spark, root).select(F.col("SK_ID_CURR").alias("__id")).distinct()
    children = {
        "bureau": "SK_ID_CURR",
        "previous_application": "SK_ID_CURR",
        "features_application": KEY,
        "features_bureau_history": KEY,
        "features_previous_loans": KEY,
        "score_requests": KEY,
    }
    parts = []
    for name, col in children.items():
        ids = tables.read(spark, root, name).select(F.col(col).alias("__cid"))
        # Pre-aggregate to one row per id so a catch-all id is one row in the join.
        per_id = ids.groupBy("__cid").agg(F.count(F.lit(1)).alias("__n"))
        j = per_id.join(known, per_id["__cid"] == known["__id"], "left")
        unknown = F.col("__cid").isNotNull() & F.col("__id").isNull()
        parts.append(
            j.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).alias("n_rows"),
                F.coalesce(F.sum(F.when(F.col("__cid").isNull(), F.col("__n"))), F.lit(0)).alias("null_id_rows"),
                F.coalesce(F.sum(F.when(unknown, F.col("__n"))), F.lit(0)).alias("unknown_id_rows"),
                F.count_if(unknown).alias("unknown_ids"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return _union(parts)


REFERENTIAL_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS null_id_rows,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL)) AS unknown_id_rows,
       count(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL)) AS unknown_ids
    FROM {t}"""
    for t, c in [
        ("bureau", "SK_ID_CURR"),
        ("previous_application", "SK_ID_CURR"),
        ("features_application", "sk_id_curr"),
        ("features_bureau_history", "sk_id_curr"),
        ("features_previous_loans", "sk_id_curr"),
        ("score_requests", "sk_id_curr"),
    ]
)


def key_violations(history: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Keys of a snapshot table that break its primary key: a NULL part, or several rows.

    One aggregate per key; the number of versions is the distinct full rows
    (NULLs equal) under the key.
    """
    row = F.struct(*[F.col(c) for c in history.columns])
    per_key = history.groupBy(key, ts).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(row).alias("n_versions")
    )
    bad = per_key.where(F.col(key).isNull() | F.col(ts).isNull() | (F.col("n_rows") > 1))
    return bad.withColumn("conflicting", F.col("n_versions") > 1)


def store_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Store keys with a NULL part or on more than one row, per history table; empty means valid."""
    parts = [
        key_violations(tables.history(spark, root, g)).select(
            F.lit(g.table).alias("table_name"), KEY, TS, "n_rows", "n_versions", "conflicting"
        )
        for g in schemas.GROUPS
    ]
    return _union(parts)


STORE_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{g.table}' AS table_name, sk_id_curr, feature_timestamp, count(*) AS n_rows,
       count(DISTINCT t) AS n_versions, count(DISTINCT t) > 1 AS conflicting
    FROM (SELECT sk_id_curr, feature_timestamp, {g.table} AS t FROM {g.table}) x
    GROUP BY sk_id_curr, feature_timestamp
    HAVING sk_id_curr IS NULL OR feature_timestamp IS NULL OR count(*) > 1"""
    for g in schemas.GROUPS
)


def feature_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored feature: group, position, stored type and description.

    The description travels with the column as ``metadata["comment"]``; the
    catalog reads it back from the described schemas of the history tables.
    """
    rows = []
    position = 0
    for g in schemas.GROUPS:
        described = describe_columns(tables.history(spark, root, g), g)
        for field in described.schema.fields:
            if field.name in (KEY, TS):
                continue
            position += 1
            rows.append(
                (field.name, g.name, position, field.dataType.simpleString(), field.metadata.get("comment", ""))
            )
    schema = "feature string, feature_group string, position int, data_type string, description string"
    return spark.createDataFrame(rows, schema)


def describe_columns(history: DataFrame, group: schemas.FeatureGroup) -> DataFrame:
    """Attach each feature's description to its column as metadata (kept by Parquet writes)."""
    notes = {f: d for f, _, d in group.features}
    return history.select(
        *[F.col(c).alias(c, metadata={"comment": notes[c]}) if c in notes else F.col(c) for c in history.columns]
    )


def approx_distinct_values(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values of every stored column (HyperLogLog++, within ``rsd``).

    Columns are unpivoted to ``(column, 64-bit value hash)`` so each column gets
    one sketch in a grouped aggregate, merged map-side; the result is the same
    for the same input.
    """
    parts = []
    for g in schemas.GROUPS:
        df = tables.history(spark, root, g)
        cols = df.columns
        long = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h"),
                        )
                        for c in cols
                    ]
                )
            ).alias("kv")
        ).select("kv.*")
        parts.append(
            long.groupBy("column_name").agg(
                F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("h", rsd).alias("approx_distinct")
            ).select(F.lit(g.table).alias("table_name"), "column_name", "n_rows", "approx_distinct")
        )
    return _union(parts)
