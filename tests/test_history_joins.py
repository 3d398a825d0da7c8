"""How the plans bring stored histories and applicants together. The tables are made up and need no rows."""

import pytest

from vantage import schemas
from vantage.plans import monitoring, retrieval


@pytest.fixture()
def plan_of(spark, scratch, capsys):
    found = {"application_train": schemas.APPLICATION_TRAIN} | {g.table: g.schema for g in schemas.GROUPS}
    for name, schema in found.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def plan(query):
        frame = query(spark, scratch)
        capsys.readouterr()
        frame.explain()
        return capsys.readouterr().out

    yield plan
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_periods_meet_each_history_once(plan_of, monkeypatch):
    monkeypatch.setattr(monitoring, "materialize", lambda frame: frame)
    plan = plan_of(monitoring.reference_and_current_frame)
    assert plan.count("SortMergeJoin") == 3 and "LeftSemi" not in plan


def test_labels_meet_each_history_once(plan_of):
    plan = plan_of(retrieval.labelled_training_set)
    assert plan.count("SortMergeJoin") == 3 and "LeftSemi" not in plan
