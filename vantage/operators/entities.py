"""The entity table: one row per applicant, the left side of every retrieval."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage import schemas

_VALUE_COLUMNS = (
    "TARGET",
    "AMT_INCOME_TOTAL",
    "AMT_CREDIT",
    "AMT_ANNUITY",
    "DAYS_EMPLOYED",
    "APPLICATION_DATE",
)


def _versions(app: DataFrame) -> DataFrame:
    """Per applicant id, its values and whether all its rows ``agree`` on them.

    Rows agree if each column has one value or is NULL throughout; anything else
    is a resubmission with other values.  Minimum, maximum and count of each
    column hash-aggregate and combine map-side, so nothing is sorted and a
    heavily repeated id never lands whole on one task.
    """
    bounds = [f(c).alias(f"{name}_{c}") for c in _VALUE_COLUMNS for name, f in (("lo", F.min), ("hi", F.max), ("n", F.count))]
    seen = app.where(F.col("SK_ID_CURR").isNotNull()).groupBy("SK_ID_CURR").agg(F.count("*").alias("n_rows"), *bounds)
    same = [F.col(f"lo_{c}").eqNullSafe(F.col(f"hi_{c}")) & F.col(f"n_{c}").isin(0, F.col("n_rows")) for c in _VALUE_COLUMNS]
    return seen.select(
        "SK_ID_CURR", *[F.col(f"lo_{c}").alias(c) for c in _VALUE_COLUMNS], reduce(and_, same).alias("agree")
    )


def accepted_applications(app: DataFrame) -> DataFrame:
    """The single distinct application row of each applicant whose rows agree."""
    return _versions(app).where("agree").drop("agree")


def entity_table(app: DataFrame) -> DataFrame:
    """sk_id_curr, target (smallint), application_date for applicants whose rows agree."""
    return accepted_applications(app).select(
        F.col("SK_ID_CURR").alias(schemas.KEY),
        F.col("TARGET").cast("smallint").alias("target"),
        F.col("APPLICATION_DATE").alias("application_date"),
    )


def quarantined_applicants(app: DataFrame) -> DataFrame:
    """Applicants refused because their application rows disagree, with their version count."""
    row = F.struct(*[F.col(c) for c in _VALUE_COLUMNS])
    refused = _versions(app).where("NOT agree").select("SK_ID_CURR")
    return (
        app.join(refused, "SK_ID_CURR", "left_semi")
        .groupBy(F.col("SK_ID_CURR").alias(schemas.KEY))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(row).alias("n_versions"))
        .withColumn("reason", F.lit("application rows disagree"))
    )
