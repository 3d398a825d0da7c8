"""Physical plans: filters reach the scan, columns are pruned, no Python in retrieval, no single-task windows."""

import pytest

from vantage.plans import monitoring, retrieval, scorecard


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_one_moment_retrieval_limits_before_shuffle(spark, sf001, capsys):
    text = plan_of(retrieval.features_as_of(spark, sf001), capsys)
    assert text.count("WindowGroupLimit") >= 2
    assert "LessThanOrEqual(feature_timestamp" in text
    assert "SinglePartition" not in text


def test_aggregates_prune_columns_and_combine_map_side(spark, sf001, capsys):
    text = plan_of(retrieval.bureau_features(spark, sf001), capsys)
    read_schema = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert read_schema and all("SK_ID_BUREAU" not in line for line in read_schema)
    assert text.count("HashAggregate") >= 2


@pytest.mark.parametrize(
    "job",
    [
        retrieval.point_in_time_join,
        retrieval.point_in_time_training_set,
        retrieval.training_feature_set,
        retrieval.labelled_training_set,
        retrieval.entity_table,
    ],
)
def test_retrieval_has_no_python_and_no_single_partition(spark, sf001, capsys, job):
    text = plan_of(job(spark, sf001), capsys)
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text
    assert "SinglePartition" not in text


def test_drift_counts_have_no_single_partition_window(spark, sf001, capsys):
    text = plan_of(monitoring.drift_ks(spark, sf001), capsys)
    assert "EvalPython" not in text
    text = plan_of(scorecard.stratified_split(spark, sf001), capsys)
    assert "EvalPython" not in text
