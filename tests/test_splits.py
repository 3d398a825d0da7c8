"""Temporal and stratified splits and monthly counts.

Applicants and dates are made up for the tests.
"""

import datetime as dt
import math

from pyspark.sql import functions as F

from vantage.operators import splits
from vantage.plans import profiling


def test_temporal_cut_and_monthly_counts(spark, scratch):
    dates = [dt.date(2023, 1, 1), dt.date(2023, 1, 11), dt.date(2023, 3, 2), dt.date(2023, 3, 12), dt.date(2023, 4, 1)]
    ent = spark.createDataFrame([(i, 0, d) for i, d in enumerate(dates)] + [(99, 0, None)], "sk_id_curr long, target smallint, application_date date")
    got = {r.sk_id_curr: r.period for r in splits.temporal_split(ent).collect()}
    assert 99 not in got
    assert [got[i] for i in range(5)] == ["early", "early", "early", "late", "late"]
    # Monthly volume over a made-up raw table with an empty February.
    app = spark.createDataFrame(
        [(i, 0, 1.0, 1.0, 1.0, -1, d) for i, d in enumerate(dates)],
        "SK_ID_CURR long, TARGET long, AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, DAYS_EMPLOYED long, APPLICATION_DATE date",
    )
    app.write.parquet(f"{scratch}/application_train.parquet")
    vol = profiling.monthly_volume(spark, scratch).orderBy("month_end").collect()
    assert [(r.month_end.month, r.n_applications) for r in vol] == [(1, 2), (2, 0), (3, 2), (4, 1)]


def population(spark, n_pos=37, n_neg=263):
    rows = [(i, 1) for i in range(n_pos)] + [(1000 + i, 0) for i in range(n_neg)]
    return spark.createDataFrame(rows, "sk_id_curr long, target smallint")


def test_stratified_split_quotas_and_repeatability(spark):
    ent = population(spark)
    a = splits.stratified_split(ent, seed=42)
    valid = a.where("split = 'valid'")
    assert valid.count() == math.ceil(0.2 * 300)
    per_class = {r.target: r["count"] for r in valid.groupBy("target").count().collect()}
    assert per_class[1] in (7, 8) and per_class[0] in (52, 53) and sum(per_class.values()) == 60
    b = splits.stratified_split(ent.repartition(5).orderBy(F.rand(1)), seed=42)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = splits.stratified_split(ent, seed=7)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_stratified_folds_balanced(spark):
    ent = population(spark, 23, 177)
    f = splits.stratified_folds(ent, k=5, seed=42)
    per = f.groupBy("target", "fold").count().collect()
    for t in (0, 1):
        sizes = [r["count"] for r in per if r.target == t]
        assert max(sizes) - min(sizes) <= 1
    overall = [r["count"] for r in f.groupBy("fold").count().collect()]
    assert len(overall) == 5 and max(overall) - min(overall) <= 2
    assert f.count() == 200 and f.select("sk_id_curr").distinct().count() == 200
