"""Point-in-time retrieval: as-of bounds, ties, NULLs, unknown ids and hot keys.

Snapshot and request rows are made up for the tests.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from vantage import schemas
from vantage.operators import asof

APP_SCHEMA = schemas.APPLICATION.schema


def app_history(spark):
    rows = [
        (1, dt.datetime(2023, 1, 17), 31000.0, 93000.0, 6200.0, -41, 3.0, 0.2),
        (1, dt.datetime(2023, 8, 9), 42000.0, 84000.0, 4200.0, -245, 2.0, 0.1),
        (2, dt.datetime(2023, 4, 22), 12500.0, 50000.0, 2500.0, -3070, 4.0, 0.2),
    ]
    return spark.createDataFrame(rows, APP_SCHEMA)


def ids(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "sk_id_curr long")


def incomes(df):
    return sorted(r.amt_income_total for r in df.collect())


def test_earlier_snapshot_chosen(spark):
    got = asof.latest_at(app_history(spark).join(ids(spark, 1), "sk_id_curr", "left_semi"), "2023-03-01")
    assert incomes(got) == [31000.0]


def test_no_future_rows_and_latest_chosen(spark):
    h = app_history(spark)
    early = asof.latest_at(h, "2023-02-01")
    assert early.where(F.col("feature_timestamp") > F.lit("2023-02-01").cast("timestamp_ntz")).count() == 0
    assert incomes(asof.latest_at(h.join(ids(spark, 1), "sk_id_curr", "left_semi"), "2023-12-31")) == [42000.0]


def test_bound_is_inclusive(spark):
    got = asof.latest_at(app_history(spark).where("sk_id_curr = 1"), "2023-08-09 00:00:00")
    assert incomes(got) == [42000.0]


def test_one_row_per_entity_and_unknown_or_empty_ids(spark):
    h = app_history(spark)
    assert asof.latest_at(h, "2023-12-31").groupBy("sk_id_curr").count().where("count > 1").count() == 0
    none = asof.latest_at(h.join(ids(spark, 2, 99), "sk_id_curr", "left_semi"), "2023-02-01")
    assert none.count() == 0 and none.columns == h.columns
    empty = asof.latest_at(h.join(spark.createDataFrame([], "sk_id_curr long"), "sk_id_curr", "left_semi"), "2024-01-01")
    assert empty.count() == 0
    twice = asof.latest_at(h.join(ids(spark, 1, 1), "sk_id_curr", "left_semi"), "2024-01-01")
    assert twice.count() == 1


def test_ties_all_returned_and_null_not_filled(spark):
    rows = [
        (1, dt.datetime(2023, 1, 1), 1.0, 1.0, 1.0, 1, 1.0, 1.0),
        (1, dt.datetime(2023, 2, 1), 2.0, 2.0, None, 1, 1.0, None),
        (1, dt.datetime(2023, 2, 1), 3.0, 3.0, 3.0, 1, 1.0, 1.0),
    ]
    h = spark.createDataFrame(rows, APP_SCHEMA)
    got = asof.latest_at(h, "2023-03-01").orderBy("amt_income_total").collect()
    assert [r.amt_income_total for r in got] == [2.0, 3.0]
    assert got[0].amt_annuity is None


def test_training_set_requires_application_snapshot(spark):
    h = app_history(spark)
    bureau = spark.createDataFrame(
        [(3, dt.datetime(2023, 1, 1), 1, 1, 0.0, 0.0)], schemas.BUREAU_HISTORY.schema
    )
    prev = spark.createDataFrame([], schemas.PREVIOUS_LOANS.schema)
    out = asof.features_at({"application": h, "bureau_history": bureau, "previous_loans": prev}, "2023-12-31", ids(spark, 1, 2, 3))
    assert sorted(r.sk_id_curr for r in out.collect()) == [1, 2]
    assert out.columns == ["sk_id_curr", "feature_timestamp", *schemas.FEATURES]


def brute_asof(spine_rows, snap_rows):
    out = []
    for key, t in spine_rows:
        cands = [s for s in snap_rows if s[0] == key and key is not None and t is not None and s[1] <= t]
        best = max((s[1] for s in cands), default=None)
        out.append((key, t, best))
    return sorted(out, key=lambda r: (r[0] is None, r[0] or 0, r[1] or dt.datetime.min))


def test_per_row_asof_matches_brute_force_with_hot_key(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    snaps = [(k, base + dt.timedelta(hours=rnd.randint(0, 24 * 60))) for k in range(1, 6) for _ in range(4)]
    snaps.append((1, base + dt.timedelta(days=10)))  # exact boundary candidate
    spine = [(1, base + dt.timedelta(hours=rnd.randint(0, 24 * 70))) for _ in range(300)]  # hot key
    spine += [(rnd.randint(1, 7), base + dt.timedelta(hours=rnd.randint(0, 24 * 70))) for _ in range(100)]
    spine += [(1, base + dt.timedelta(days=10)), (None, base), (2, None)]
    spine_df = spark.createDataFrame(spine, "k long, t timestamp_ntz")
    snap_df = spark.createDataFrame(snaps, "sk_id_curr long, feature_timestamp timestamp_ntz")
    out = asof.asof_times(spine_df, "k", "t", {"g": snap_df})
    got = sorted(
        ((r.k, r.t, r.asof_g) for r in out.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1] or dt.datetime.min)
    )
    assert got == brute_asof(spine, snaps)


def test_later_snapshots_change_nothing(spark):
    h = app_history(spark)
    later = spark.createDataFrame([(1, dt.datetime(2030, 1, 1), 9.0, 9.0, 9.0, 9, 9.0, 9.0)], APP_SCHEMA)
    a = sorted(map(tuple, asof.latest_at(h, "2024-01-01").collect()))
    b = sorted(map(tuple, asof.latest_at(h.unionByName(later), "2024-01-01").collect()))
    assert a == b
