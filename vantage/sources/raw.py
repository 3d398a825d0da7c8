"""Typed ingest of the raw tables and headed CSV export.

Values must fit their declared types: one that does not fails the job instead
of being rounded or becoming NULL, whatever the session's casting rules.  Rows written are
counted on the written files, which Parquet answers from its footers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vantage import schemas
from vantage.sources import csv_files, tables
from vantage.sources.batches import BatchTable


def _fitting(column: Column, stored: T.DataType, declared: T.DataType) -> Column:
    """``column`` in its declared type; a value that would be lost or rounded to an integer fails the job."""
    if stored == declared:
        return column
    value = column.try_cast(declared)
    fits = value.isNotNull() | column.isNull()
    if isinstance(declared, T.DateType) and isinstance(stored, T.StringType):
        fits = column.isNull() | F.coalesce(value.cast("string") == column, F.lit(False))  # a time of day would be lost
    if isinstance(declared, T.IntegralType) and isinstance(stored, T.FractionalType):
        fits = column.isNull() | F.coalesce(value.cast(stored) == column, F.lit(False))
    refusal = F.concat(column.cast("string"), F.lit(f" does not fit type {declared.simpleString()}"))
    return F.when(fits, value).otherwise(F.raise_error(refusal).cast(declared))


def read_typed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema``; fail on missing columns or values that do not fit.

    Values are cast column by column as stored or, from CSV, as text; overflow,
    fractions in an integer column and unparsable values fail.
    """
    df = csv_files.read_text(spark, path) if fmt == "csv" else spark.read.parquet(path)
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise KeyError(f"{path}: missing columns {missing}")
    columns = [(present[f.name.lower()], f) for f in schema.fields]
    return df.select(*[_fitting(F.col(c), df.schema[c].dataType, f.dataType).alias(f.name) for c, f in columns])


def read_csv(
    spark: SparkSession, path: str, overrides: dict[str, T.DataType] | None = None, dates: bool = True
) -> DataFrame:
    """Read headed CSV with types found from all rows, some columns forced to given types.

    Text stays as it was; a value that does not fit its forced type fails the
    read.  Without ``dates``, only forced columns become dates.
    """
    text = csv_files.read_text(spark, path)
    forced = {k.lower(): v for k, v in (overrides or {}).items()}
    unknown = set(forced) - {c.lower() for c in text.columns}
    if unknown:
        raise KeyError(f"override for columns not in the file: {sorted(unknown)}")
    types = csv_files.find_types(text.select(*[F.col(f"`{c}`") for c in text.columns if c.lower() not in forced]), dates)
    return text.select(
        *[_fitting(F.col(f"`{c}`"), T.StringType(), forced.get(c.lower(), types.get(c))).alias(c) for c in text.columns]
    )


def ingest_csv(spark: SparkSession, files: dict[str, str], out_root: str, overrides: dict[str, T.DataType]) -> DataFrame:
    """Turn each folder of CSV files, by table name, into a typed table under ``out_root``.

    An earlier table is replaced once the new one is whole; if a value does not
    fit its override, it stays.  Overrides hold for every table that has the
    column.  Returns ``table_name, column_name, column_type, n_rows, n_null,
    n_distinct`` of what was written; NaN is one value, and 0 and -0 are one.
    """
    found = []
    for name, path in files.items():
        columns = {c.lower() for c in csv_files.read_text(spark, path).columns}
        mine = {c: t for c, t in overrides.items() if c.lower() in columns}
        table = BatchTable(spark, f"{out_root.rstrip('/')}/{name}")
        table.replace(read_csv(spark, path, mine, dates=False))
        typed = table.read()
        counts = [f(F.col(f"`{c}`")).alias(f"{kind}{i}") for i, c in enumerate(typed.columns) for kind, f in (("n", F.count), ("d", F.count_distinct))]
        row = typed.agg(F.count(F.lit(1)).alias("rows"), *counts).first()
        for i, (column, kind) in enumerate(typed.dtypes):
            found.append((name, column, kind, row["rows"], row["rows"] - row[f"n{i}"], row[f"d{i}"]))
    return spark.createDataFrame(
        found, "table_name string, column_name string, column_type string, n_rows bigint, n_null bigint, n_distinct bigint"
    )


def write_counted(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet", **options) -> int:
    """Write ``df`` and return the number of rows in the written output."""
    writer = df.write.mode(mode)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path).count()


def raw_ingest(spark: SparkSession, source_root: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Read the three raw tables with declared schemas and write each as typed Parquet.

    Returns ``table_name, row_count, column_count``; rerunning replaces the outputs.
    """
    rows = []
    for name, schema in schemas.RAW_SCHEMAS.items():
        src = tables.table_path(source_root, name) if fmt == "parquet" else f"{source_root.rstrip('/')}/{name}"
        df = read_typed(spark, src, schema, fmt)
        n = write_counted(df, f"{out_root.rstrip('/')}/{name}")
        rows.append((name, n, len(schema.fields)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def csv_export(spark: SparkSession, source_root: str, out_path: str) -> DataFrame:
    """Write the raw applications as headed CSV and return the rows read back with their schema."""
    app = read_typed(spark, tables.table_path(source_root, "application_train"), schemas.APPLICATION_TRAIN)
    csv_files.write(app, out_path)
    return read_typed(spark, out_path, schemas.APPLICATION_TRAIN, "csv")
