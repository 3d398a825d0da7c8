"""Reading the input tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vantage import schemas

RAW_TABLES = ("application_train", "bureau", "previous_application")
HISTORY_TABLES = tuple(g.table for g in schemas.GROUPS)
INPUT_TABLES = RAW_TABLES + HISTORY_TABLES + ("score_requests", "drift_limits")


def table_path(root: str, name: str) -> str:
    root = root.rstrip("/")
    return f"{root}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table as it is now; column pruning and filters reach the scan from the caller's plan."""
    return spark.read.parquet(table_path(root, name))


def application_train(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "application_train")


def bureau(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "bureau")


def previous_application(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "previous_application")


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "score_requests")


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "request_outcomes")


def drift_limits(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "drift_limits")


def history(spark: SparkSession, root: str, group: schemas.FeatureGroup) -> DataFrame:
    return read(spark, root, group.table)


def histories(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three snapshot histories keyed by group name."""
    return {g.name: history(spark, root, g) for g in schemas.GROUPS}
