"""Cleaning of raw tables and the feature timeline by their laws.

Raw rows and snapshots are made up for the tests, odd ones included.
"""

import datetime as dt
import random

import pytest

from vantage import schemas
from vantage.operators import serving, timeline

NAN = float("nan")


@pytest.fixture()
def raw(spark):
    day = dt.date(2025, 1, 1)
    applications = [
        (1, 0, NAN, 5.0, 0.0, 365243, day),
        (1, 0, None, 5.0, -0.0, 365243, day),
        (2, 1, 1.0, 2.0, 3.0, -10, None),
        (None, 1, 1.0, 2.0, 3.0, -10, None),
    ]
    bureau = [
        (1, 10, "Active", 0.0, 1.0, 1.0),
        (1, 10, "  aCTIVE\n", 0.0, 1.0, 1.0),
        (1, 11, "bad  debt", NAN, 1.0, 1.0),
        (2, 12, "İ", 0.0, 1.0, None),
        (7, 13, "Sold", 0.0, 1.0, None),
        (None, 14, None, 0.0, 1.0, None),
    ]
    return {
        "application_train": spark.createDataFrame(applications, schemas.APPLICATION_TRAIN),
        "bureau": spark.createDataFrame(bureau, schemas.BUREAU),
        "previous_application": spark.createDataFrame([], schemas.PREVIOUS_APPLICATION),
    }


@pytest.fixture(scope="module")
def histories(spark):
    """Several snapshots a day, ties, repeats, NULL and NaN values, and NULL applicants."""
    rng = random.Random(3)
    times = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * i) for i in range(40)]
    out = {}
    for g in schemas.GROUPS:
        rows = []
        for _ in range(120):
            one, other = rng.choice([None, 1, 2]), rng.choice([None, 0.5, NAN])
            values = [one if t.typeName() == "integer" else other for _, t, _ in g.features]
            rows.append((rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice(times), *values))
        out[g.name] = spark.createDataFrame(rows + rows[:9], g.schema).repartition(3).cache()
    return out


def test_spans_join_up_and_hold_what_the_serving_table_would(spark, histories):
    spans = timeline.feature_timeline(histories).cache()
    by_key = {}
    for r in sorted(spans.collect(), key=lambda r: (r.sk_id_curr, r.valid_from)):
        by_key.setdefault(r.sk_id_curr, []).append(r)
    assert set(by_key) == {1, 2, 3, 4}
    for rows in by_key.values():
        assert [r.valid_to for r in rows] == [r.valid_from for r in rows[1:]] + [None]
        assert all(repr(a[3:]) != repr(b[3:]) for a, b in zip(rows, rows[1:]))
    for moment in ("2023-12-31 00:00:00", "2024-01-03 05:00:00", "2024-01-09 00:00:00", "2025-01-01 00:00:00"):
        served = serving.newest(histories, moment).select(
            "sk_id_curr", *[f"{g.name}.{f}" for g in schemas.GROUPS for f in g.feature_names]
        )
        known = timeline.at(spans, moment).select(*served.columns)
        assert sorted(map(repr, known.collect())) == sorted(map(repr, served.collect()))
