"""Typed ingest, CSV round trip and the versioned snapshot store on constructed rows.

Applications, bureau loans and earlier applications are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vantage import schemas
from vantage.sources import csv_files, raw, store

APP = "SK_ID_CURR long, TARGET long, AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, DAYS_EMPLOYED long, APPLICATION_DATE date"
BUREAU = "SK_ID_CURR long, SK_ID_BUREAU long, CREDIT_ACTIVE string, DAYS_CREDIT_OVERDUE double, AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double"
PREV = "SK_ID_PREV long, SK_ID_CURR long, NAME_CONTRACT_STATUS string, AMT_APPLICATION double, AMT_CREDIT double"


def raw_tables(spark):
    d = dt.date(2024, 5, 1)
    app = spark.createDataFrame(
        [(1, 0, 10.0, 20.0, 1.0, -5, d), (1, 0, 10.0, 20.0, 1.0, -5, d), (2, 1, 0.0, 5.0, None, 365243, None), (3, 0, 1.0, 1.0, 1.0, -1, d), (3, 1, 1.0, 1.0, 1.0, -1, d)],
        APP,
    )
    bureau = spark.createDataFrame([(1, 10, "Active", 1.0, 5.0, 1.0), (None, 11, "Closed", 1.0, 1.0, 1.0), (7, 12, "Closed", None, None, None)], BUREAU)
    prev = spark.createDataFrame([(20, 2, "Approved", 3.0, 3.0), (21, 2, "approved", 0.0, None)], PREV)
    return app, bureau, prev


def test_csv_round_trip_keeps_rows_and_types(spark, scratch):
    app, _, _ = raw_tables(spark)
    src = f"{scratch}/in"
    app.write.parquet(f"{src}/application_train.parquet")
    back = raw.csv_export(spark, src, f"{scratch}/csv")
    assert back.schema == schemas.APPLICATION_TRAIN
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, app.collect()), key=str)
    header = spark.read.text(f"{scratch}/csv").first().value
    assert header.split(",") == [f.name for f in schemas.APPLICATION_TRAIN.fields]


def test_csv_scan_with_overrides_and_csv_ingest(spark, scratch):
    app, bureau, prev = raw_tables(spark)
    for name, df in (("application_train", app), ("bureau", bureau), ("previous_application", prev)):
        csv_files.write(df, f"{scratch}/csv/{name}")
    scanned = raw.read_csv(spark, f"{scratch}/csv/application_train", {"TARGET": T.ShortType()})
    assert dict(scanned.dtypes)["TARGET"] == "smallint"
    assert dict(scanned.dtypes)["APPLICATION_DATE"] == "date"
    with pytest.raises(KeyError):
        raw.read_csv(spark, f"{scratch}/csv/application_train", {"NOPE": T.LongType()})
    counts = {r.table_name: r.row_count for r in raw.raw_ingest(spark, f"{scratch}/csv", f"{scratch}/typed", fmt="csv").collect()}
    assert counts == {"application_train": 5, "bureau": 3, "previous_application": 2}
    back = spark.read.parquet(f"{scratch}/typed/application_train")
    assert back.schema == schemas.APPLICATION_TRAIN
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, app.collect()), key=str)


def test_ingest_fails_on_values_that_do_not_fit(spark, scratch):
    bad = spark.createDataFrame([("1", "x")], "SK_ID_CURR string, TARGET string")
    bad.write.parquet(f"{scratch}/t")
    with pytest.raises(KeyError):
        raw.read_typed(spark, f"{scratch}/t", schemas.APPLICATION_TRAIN)
    for number, (value, stored, fits) in enumerate(
        [(1.5, "double", False), (2.0, "double", True), (1e30, "double", False), ("x", "string", False), (None, "double", True)]
    ):
        spark.createDataFrame([(value,)], f"n {stored}").write.parquet(f"{scratch}/{number}")
        read = raw.read_typed(spark, f"{scratch}/{number}", T.StructType([T.StructField("n", T.LongType())]))
        if fits:
            assert read.first().n == value
        else:
            with pytest.raises(Exception, match="does not fit"):
                read.collect()


def test_build_then_append_then_compact(spark, scratch):
    app, bureau, prev = raw_tables(spark)
    root = f"{scratch}/store"
    built = {r.table_name: r.row_count for r in store.build(spark, root, app, bureau, prev, "2026-02-01 00:00:00").collect()}
    assert built == {"entities": 2, "quarantine": 1, "features_application": 2, "features_bureau_history": 2, "features_previous_loans": 1}
    s = store.SnapshotStore(spark, root)
    stamped = s.read_group(schemas.APPLICATION)
    assert stamped.select("feature_timestamp").distinct().first()[0] == dt.datetime(2026, 2, 1)
    assert [(f.name, f.dataType) for f in stamped.schema.fields] == [
        (f.name, f.dataType) for f in schemas.APPLICATION.schema.fields
    ]
    assert stamped.schema["credit_income_ratio"].metadata["comment"].startswith("Credit asked")

    batches = store.feature_batches(app, bureau, prev, "2026-03-15 00:00:00")
    res = {r.table_name: r for r in store.append_snapshot(spark, root, batches).collect()}
    assert res["features_application"].rows_appended == 2 and res["features_application"].rows_after == 4
    again = {r.table_name: r for r in store.append_snapshot(spark, root, batches).collect()}
    assert again["features_application"].rows_appended == 0 and again["features_application"].rows_refused == 2
    assert s.read_group(schemas.APPLICATION).count() == 4

    compacted = {r.table_name: r for r in store.compact(spark, root).collect()}
    assert compacted["features_application"].rows_after == 4
    assert s.current_version("features_application") == "v00002"


def test_append_matches_columns_by_name_and_rejects_unknown(spark, scratch):
    root = f"{scratch}/store"
    seed = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 1, 0, 1.0, 0.5)], schemas.BUREAU_HISTORY.schema)
    store.seed_from_tables(
        spark,
        root,
        {
            "features_application": spark.createDataFrame([], schemas.APPLICATION.schema),
            "features_bureau_history": seed,
            "features_previous_loans": spark.createDataFrame([], schemas.PREVIOUS_LOANS.schema),
        },
    )
    reordered = spark.createDataFrame(
        [(0.25, 2, dt.datetime(2024, 2, 1), 3)], "total_debt_to_credit_ratio double, sk_id_curr long, feature_timestamp timestamp_ntz, num_prior_loans long"
    )
    res = store.append_snapshot(spark, root, {"features_bureau_history": reordered}).first()
    assert res.rows_appended == 1
    row = store.SnapshotStore(spark, root).read_group(schemas.BUREAU_HISTORY).where("sk_id_curr = 2").first()
    assert row.num_prior_loans == 3 and row.num_active_loans is None and row.total_debt_to_credit_ratio == 0.25
    with pytest.raises(ValueError):
        store.align_to_schema(reordered.withColumn("surprise", F.lit(1)), schemas.BUREAU_HISTORY.schema)


def test_key_violations_found(spark):
    rows = [(1, dt.datetime(2024, 1, 1)), (1, dt.datetime(2024, 1, 1)), (None, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "sk_id_curr long, feature_timestamp timestamp_ntz")
    assert store.key_problems(df).count() == 2


ODD_TEXTS = [None, "", " a ", "a,b", 'a "quoted" word', '"', '""', "two\nlines", "a\rb", "c\r\nd", "\\", 'x\\"y', "#", " ", "\t", "NULL", "nan", "\n"]


def test_csv_keeps_every_text(spark, scratch):
    rows = list(enumerate(ODD_TEXTS))
    csv_files.write(spark.createDataFrame(rows, "n long, t string").repartition(3), f"{scratch}/csv")
    back = raw.read_csv(spark, f"{scratch}/csv")
    assert back.dtypes == [("n", "bigint"), ("t", "string")]
    assert sorted(map(tuple, back.collect())) == rows
    with pytest.raises(ValueError):
        csv_files.write(back.select("t"), f"{scratch}/one")


@pytest.mark.parametrize(
    "values, kind",
    [
        (["1", "+2", None, "-9223372036854775808"], "bigint"),
        (["1", "2", "9223372036854775808"], "double"),
        (["1"] * 50 + ["0.5"], "double"),
        (["1e3", ".5", "7.", "NaN", "-Infinity"], "double"),
        ([None, None], "double"),
        (["1", ""], "string"),
        (["1", " 2"], "string"),
        (["1d"], "string"),
        (["2024-02-29", None], "date"),
        (["2024-02-30"], "string"),
    ],
)
def test_column_types_come_from_all_values(spark, values, kind):
    text = spark.createDataFrame([(v,) for v in values], "`a.b` string").repartition(4)
    assert csv_files.find_types(text)["a.b"].simpleString() == kind
