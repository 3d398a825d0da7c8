"""Every job with a SQL statement of its result matches DuckDB on the shared tables."""

import pytest

from vantage import testing
from vantage.plans import monitoring, profiling, retrieval, scorecard, store_jobs
from vantage.sources.tables import INPUT_TABLES

CASES = [
    (retrieval, "entity_table"),
    (retrieval, "application_features"),
    (retrieval, "bureau_features"),
    (retrieval, "previous_loan_features"),
    (retrieval, "entity_filter"),
    (retrieval, "entity_history"),
    (retrieval, "latest_snapshot_time"),
    (retrieval, "snapshot_staleness"),
    (retrieval, "entity_sample"),
    (retrieval, "point_in_time_join"),
    (retrieval, "point_in_time_training_set"),
    (retrieval, "feature_group_history_as_of"),
    (retrieval, "feature_timeline"),
    (retrieval, "request_dedup"),
    (retrieval, "top_bureau_applicants"),
    (retrieval, "request_delay_by_channel"),
    (scorecard, "impute_defaults"),
    (scorecard, "zscore"),
    (scorecard, "interaction_flags"),
    (scorecard, "risk_scorecard"),
    (scorecard, "time_fraction"),
    (scorecard, "temporal_split"),
    (scorecard, "class_weights"),
    (scorecard, "standard_scale"),
    (scorecard, "roc_auc"),
    (scorecard, "average_precision"),
    (scorecard, "score_summary"),
    (profiling, "table_shape"),
    (profiling, "label_distribution"),
    (profiling, "monthly_volume"),
    (profiling, "referential_check"),
    (profiling, "store_key_check"),
    (profiling, "missing_rates"),
    (profiling, "raw_column_profile"),
    (profiling, "label_rate_by_month"),
    (scorecard, "auc_by_period"),
    (scorecard, "model_comparison"),
    (scorecard, "scorecard_calibration"),
    (store_jobs, "raw_cleaning"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql(spark, data_dir, folder, module, name):
    root = f"{data_dir}/{folder}"
    actual = getattr(module, name)(spark, root).toPandas()
    expected = testing.duckdb_result(getattr(module, name.upper() + "_SQL"), root, INPUT_TABLES)
    assert testing.frames_match(actual, expected) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_and_profile_match_sql(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    monitoring.reference_and_current_frame(spark, root, monitoring.NOW).toPandas().to_parquet(f"{scratch}/periods.parquet")
    for name in ("column_profile", "drift_ks", "drift_wasserstein", "drift_jensen_shannon"):
        actual = getattr(monitoring, name)(spark, root).toPandas()
        expected = testing.duckdb_result(getattr(monitoring, name.upper() + "_SQL"), scratch, ["periods"])
        assert testing.frames_match(actual, expected) is None, name
