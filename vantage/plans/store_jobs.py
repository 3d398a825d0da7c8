"""Ingest, export and store-building jobs.

Outputs go under the session's shared working folder
(:func:`vantage.session.work_dir`); the library functions they call take
explicit paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vantage.operators import cleaning
from vantage.session import work_dir
from vantage.sources import raw, store, tables

BUILD_TIME = "2026-02-01 00:00:00"
APPEND_TIME = "2026-03-15 00:00:00"


def raw_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed Parquet copies of the three raw tables, with rows written per table."""
    return raw.raw_ingest(spark, root, work_dir(spark, "raw"))


def raw_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """The three raw tables cleaned and written, records of no application apart; counts of what was changed."""
    return cleaning.clean({name: tables.read(spark, root, name) for name in tables.RAW_TABLES}, work_dir(spark, "cleaned"))


def _cleaning_sql(name: str, columns: dict[str, str], apart: bool) -> str:
    """Counts of one table; ``columns`` gives the cleaned value of every column that cleaning may change."""
    status = next((c for c in columns if c in cleaning.STATUSES), None)
    blanked = [f"count(*) FILTER (WHERE {c} IS NOT NULL AND {v} IS NULL)" for c, v in columns.items() if c != status]
    fixed = f"count(*) FILTER (WHERE {columns[status]} <> {status})" if status else "0"
    unknown = f"count(*) FILTER (WHERE {status} IS NOT NULL AND {columns[status]} IS NULL)" if status else "0"
    lost = "SK_ID_CURR IS NULL OR SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL)"
    return f"""
    SELECT '{name}' AS table_name, n_rows, n_status_fixed, n_status_unknown, n_blanked,
           n_rows - n_different AS n_repeats, n_quarantined, n_different - n_quarantined AS n_clean
    FROM (SELECT count(*) AS n_rows, {fixed} AS n_status_fixed, {unknown} AS n_status_unknown,
                 {" + ".join(blanked)} AS n_blanked FROM {name}),
         (SELECT count(*) AS n_different, count(*) FILTER (WHERE {lost if apart else "false"}) AS n_quarantined
          FROM (SELECT DISTINCT * REPLACE ({", ".join(f"{v} AS {c}" for c, v in columns.items())}) FROM {name}))"""


def _status_sql(column: str) -> str:
    names = " ".join(f"WHEN '{n.lower()}' THEN '{n}'" for n in cleaning.STATUSES[column])
    bare = rf"regexp_replace({column}, '^[\x09-\x0D\x{{85}}\p{{Z}}]+|[\x09-\x0D\x{{85}}\p{{Z}}]+$', '', 'g')"
    return f"CASE translate({bare}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') {names} END"


def _known_sql(*columns: str) -> dict[str, str]:
    return {c: f"CASE WHEN NOT isnan({c}) THEN {c} + 0.0 END" for c in columns}


RAW_CLEANING_SQL = " UNION ALL ".join(
    [
        _cleaning_sql(
            "application_train",
            {"DAYS_EMPLOYED": "nullif(DAYS_EMPLOYED, 365243)", **_known_sql("AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY")},
            apart=False,
        ),
        _cleaning_sql(
            "bureau",
            {"CREDIT_ACTIVE": _status_sql("CREDIT_ACTIVE"), **_known_sql("DAYS_CREDIT_OVERDUE", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT")},
            apart=True,
        ),
        _cleaning_sql(
            "previous_application",
            {"NAME_CONTRACT_STATUS": _status_sql("NAME_CONTRACT_STATUS"), **_known_sql("AMT_APPLICATION", "AMT_CREDIT")},
            apart=True,
        ),
    ]
)


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The raw applications written as a headed CSV folder and read back with their schema."""
    return raw.csv_export(spark, root, work_dir(spark, "export", "application_train_csv"))


def feature_store_build(spark: SparkSession, root: str, run_time: str = BUILD_TIME) -> DataFrame:
    """Entity, quarantine and feature tables built from the raw tables at ``run_time``."""
    return store.build(
        spark,
        work_dir(spark, "feature_store"),
        tables.application_train(spark, root),
        tables.bureau(spark, root),
        tables.previous_application(spark, root),
        run_time,
    )


def append_run(spark: SparkSession, root: str, store_root: str, run_time: str = APPEND_TIME) -> DataFrame:
    """Append the snapshot computed from the raw tables at ``run_time`` to the store at ``store_root``."""
    batches = store.feature_batches(
        tables.application_train(spark, root), tables.bureau(spark, root), tables.previous_application(spark, root), run_time
    )
    return store.append_snapshot(spark, store_root, batches)
