"""Per-entity features computed from the raw tables.

Every aggregate here is one ``groupBy(key).agg(...)`` of algebraic functions
(counts, sums, averages), so Spark combines map-side before the shuffle and a
catch-all id with a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage import schemas
from vantage.functions.columns import known, safe_ratio

APPLICATION_INPUTS = (
    "SK_ID_CURR",
    "AMT_INCOME_TOTAL",
    "AMT_CREDIT",
    "AMT_ANNUITY",
    "DAYS_EMPLOYED",
)


def require_columns(df: DataFrame, columns) -> None:
    """Fail with ``KeyError`` naming the input columns that are missing."""
    present = set(df.columns)
    absent = [c for c in columns if c not in present]
    if absent:
        raise KeyError(f"missing input columns: {absent}")


def application_features(app: DataFrame) -> DataFrame:
    """One row per application row: four amounts passed through and two income ratios."""
    require_columns(app, APPLICATION_INPUTS)
    income = F.col("AMT_INCOME_TOTAL")
    return app.select(
        F.col("SK_ID_CURR").alias(schemas.KEY),
        income.alias("amt_income_total"),
        F.col("AMT_CREDIT").alias("amt_credit"),
        F.col("AMT_ANNUITY").alias("amt_annuity"),
        F.col("DAYS_EMPLOYED").cast("int").alias("days_employed"),
        safe_ratio(F.col("AMT_CREDIT"), income).alias("credit_income_ratio"),
        safe_ratio(F.col("AMT_ANNUITY"), income).alias("annuity_income_ratio"),
    )


def bureau_features(bureau: DataFrame, active_status: str = "Active") -> DataFrame:
    """Per applicant: loans, active loans, mean overdue days and summed debt over summed credit."""
    require_columns(
        bureau,
        ("SK_ID_CURR", "CREDIT_ACTIVE", "DAYS_CREDIT_OVERDUE", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT"),
    )
    debt = F.col("AMT_CREDIT_SUM_DEBT")
    debt_or_zero = F.when(debt.isNull() | F.isnan(debt), F.lit(0.0)).otherwise(debt)
    return (
        bureau.where(F.col("SK_ID_CURR").isNotNull())
        .groupBy(F.col("SK_ID_CURR").alias(schemas.KEY))
        .agg(
            F.count(F.lit(1)).cast("int").alias("num_prior_loans"),
            F.count_if(F.col("CREDIT_ACTIVE") == F.lit(active_status)).cast("int").alias("num_active_loans"),
            F.avg(known(F.col("DAYS_CREDIT_OVERDUE"))).alias("avg_days_credit_overdue"),
            F.sum(debt_or_zero).alias("_debt"),
            F.sum(F.col("AMT_CREDIT_SUM")).alias("_credit"),
        )
        .select(
            schemas.KEY,
            "num_prior_loans",
            "num_active_loans",
            "avg_days_credit_overdue",
            safe_ratio(F.col("_debt"), F.col("_credit")).alias("total_debt_to_credit_ratio"),
        )
    )


def previous_loan_features(
    prev: DataFrame, approved: str = "Approved", refused: str = "Refused"
) -> DataFrame:
    """Per applicant: earlier applications, approvals, refusals, approval rate and mean amount asked."""
    require_columns(prev, ("SK_ID_CURR", "NAME_CONTRACT_STATUS", "AMT_APPLICATION"))
    status = F.col("NAME_CONTRACT_STATUS")
    return (
        prev.where(F.col("SK_ID_CURR").isNotNull())
        .groupBy(F.col("SK_ID_CURR").alias(schemas.KEY))
        .agg(
            F.count(F.lit(1)).cast("int").alias("num_previous_applications"),
            F.count_if(status == F.lit(approved)).cast("int").alias("num_approved"),
            F.count_if(status == F.lit(refused)).cast("int").alias("num_refused"),
            F.avg(F.col("AMT_APPLICATION")).alias("avg_amt_application"),
        )
        .select(
            schemas.KEY,
            "num_previous_applications",
            "num_approved",
            "num_refused",
            (F.col("num_approved") / F.col("num_previous_applications")).alias("approval_rate"),
            "avg_amt_application",
        )
    )


def stamp(features: DataFrame, group: schemas.FeatureGroup, run_time) -> DataFrame:
    """Add the run's snapshot time and cast to the stored schema, in stored column order.

    Each feature column carries its description as ``metadata["comment"]``,
    which Parquet keeps, so the stored tables describe themselves.
    """
    ts = F.lit(run_time).cast("timestamp_ntz")
    cols = [F.col(schemas.KEY).cast("long").alias(schemas.KEY), ts.alias(schemas.TS)]
    cols += [F.col(f).cast(t).alias(f, metadata={"comment": d}) for f, t, d in group.features]
    return features.select(*cols)
