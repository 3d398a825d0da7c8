"""Mean ranks of common and other values, and how the rows' ranks come together. All rows are made up."""

import re

import pandas as pd
import pytest

from vantage.operators import quality


@pytest.fixture()
def frame(spark):
    rows = [
        (i, "reference" if i % 3 else "current", float(i % 4 and i * 7 % 50), float(i % 2), -0.0 if i % 2 else 0.0)
        for i in range(200)
    ]
    return spark.createDataFrame(rows, "row_id long, period string, a double, b double, c double")


@pytest.mark.parametrize("common", [1, 10, 1000])
def test_ranks_match_pandas(frame, monkeypatch, common):
    monkeypatch.setattr(quality, "COMMON", common, raising=False)
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 30, raising=False)
    got = quality.ranks(frame, ["a", "b", "c"], "row_id").toPandas().set_index("row_id").sort_index()
    rows = frame.toPandas().set_index("row_id").sort_index()
    expected = rows.groupby("period")[["a", "b", "c"]].rank(method="average")
    pd.testing.assert_frame_equal(got[["a", "b", "c"]], expected)


def test_rows_are_dealt_before_their_ranks_are_put_together(frame, monkeypatch, capsys):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 30, raising=False)
    ranked = quality.ranks(frame, ["a", "b", "c"], "row_id")
    capsys.readouterr()
    ranked.explain()
    above = capsys.readouterr().out.split("Exchange hashpartitioning(period")[0]
    assert above.count("HashAggregate") == 2  # no task gathers pieces of rows that belong to others
    assert ranked.rdd.getNumPartitions() == 7


def test_tasks_grow_in_number_with_the_rows(frame, monkeypatch, capsys):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 30, raising=False)
    monkeypatch.setattr(quality, "VALUES_PER_TASK", 50, raising=False)
    spark = frame.sparkSession
    monkeypatch.setattr(quality, "COMMON", 1, raising=False)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        quality.ranks(frame, ["a", "b", "c"], "row_id").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt = re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", capsys.readouterr().out)
    assert dealt == ["7", "12", "12"]  # rows, and both sides of the look-up
