"""The serving table and retrieval at many moments against plain loops.

Snapshots are made up for the tests.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from vantage import schemas
from vantage.operators import asof, serving

DAYS = [dt.datetime(2024, 1, 1) + dt.timedelta(days=3 * i) for i in range(30)]


@pytest.fixture(scope="module")
def histories(spark):
    """Few applicants with many snapshots, repeated rows, ties, NULL and NaN values, and NULL keys."""
    rng = random.Random(11)
    out = {}
    for g in schemas.GROUPS:
        rows = []
        for _ in range(160):
            key = rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, None])
            values = [
                rng.choice([None, 1, 2]) if t.typeName() == "integer" else rng.choice([None, 0.5, 1.5, float("nan")]) for _, t, _ in g.features
            ]
            rows.append((key, rng.choice(DAYS), *values))
        rows += rows[:7]
        out[g.name] = spark.createDataFrame(rows, g.schema).repartition(3).cache()
    return out


def order(value):
    """NULL lowest, NaN highest."""
    return (0, 0) if value is None else (2, 0) if value != value else (1, value)


def served_by_hand(histories, moment):
    out = {}
    for i, g in enumerate(schemas.GROUPS):
        for r in histories[g.name].collect():
            if r.sk_id_curr is not None and r.feature_timestamp <= moment:
                row = out.setdefault(r.sk_id_curr, [None] * 3)
                if row[i] is None or [order(v) for v in r[1:]] > [order(v) for v in row[i][1:]]:
                    row[i] = tuple(r)
    return {
        key: tuple(g and g[1] for g in groups) + tuple(v for g, s in zip(groups, schemas.GROUPS) for v in (g[2:] if g else [None] * len(s.features)))
        for key, groups in out.items()
    }


def as_found(df):
    rows = df.drop("change").collect()
    assert len({r.sk_id_curr for r in rows}) == len(rows)
    return {r.sk_id_curr: repr(tuple(r)[1:]) for r in rows}


def expected(histories, moment):
    return {k: repr(v) for k, v in served_by_hand(histories, moment).items()}


def test_features_at_each_moment_equal_one_retrieval_each(spark, histories):
    moments = ["2023-12-01", str(DAYS[3]), "2024-01-20 12:00:00", "2024-02-11", "2024-02-12", "2025-01-01"]
    ids = spark.createDataFrame([(1, "a"), (2, "b"), (4, None), (77, "c")], "sk_id_curr long, tag string")
    found = asof.features_at_each(histories, moments, ids)
    assert found.columns == ["as_of", "sk_id_curr", "tag", "feature_timestamp", *schemas.FEATURES]
    rows = found.collect()
    for moment in moments:
        mine = sorted(repr((r.sk_id_curr, *r[3:])) for r in rows if r.as_of == dt.datetime.fromisoformat(moment))
        alone = asof.features_at(histories, moment, ids.select("sk_id_curr"))
        assert mine == sorted(repr(tuple(r)) for r in alone.collect())
    assert len(rows) > 20


def test_rows_without_a_key_spread_and_hot_keys_match_loops(spark):
    rng = random.Random(2)
    times = [dt.datetime(2024, 1, rng.randrange(1, 9), rng.randrange(24)) for _ in range(60)]
    source = spark.createDataFrame([(1, t) for t in times[:40]] + [(2, t) for t in times[40:]], "sk_id_curr long, feature_timestamp timestamp_ntz")
    spine = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([*times, None])) for i in range(500)]
    spine_df = spark.createDataFrame(spine, "n long, k long, t timestamp_ntz")
    found = asof.asof_times(spine_df, "k", "t", {"g": source})
    assert found.columns == ["n", "k", "t", "asof_g"]
    of = {1: times[:40], 2: times[40:]}
    by_hand = {n: max((s for s in of.get(k, []) if t and s <= t), default=None) for n, k, t in spine}
    assert {r.n: r.asof_g for r in found.collect()} == by_hand

    seen = found.where(F.col("k").isNull()).select(F.spark_partition_id().alias("p"), "n")
    conf = "spark.sql.autoBroadcastJoinThreshold"
    kept, adaptive = spark.conf.get(conf), "spark.sql.adaptive.enabled"
    try:
        spark.conf.set(conf, "-1")
        spark.conf.set(adaptive, "false")
        shares = [r["count"] for r in asof.asof_times(spine_df, "k", "t", {"g": source}).where("k is null").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(conf, kept)
        spark.conf.set(adaptive, "true")
    assert max(shares) < sum(shares) / 2
    assert seen.count() == sum(shares)
