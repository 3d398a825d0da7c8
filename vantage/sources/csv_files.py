"""Headed CSV files that keep every value, and column types found from all rows.

Text comes back as it was: blanks at its ends, quotes, commas and line breaks
survive, and an empty text differs from a missing value, which is an empty field
without quotes.  As quoted text may hold line breaks, one task reads a whole
file; large deliveries should come as many files, as :func:`write` makes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FORMAT = {
    "header": True,
    "escape": '"',  # a quote inside a text is written twice
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NO_NUMBER = r"(?i)^(nan|[+-]?inf(inity)?)$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def write(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headed CSV files, replacing an earlier one: ISO dates, doubles without loss."""
    if len(df.columns) < 2:
        raise ValueError("a missing value in a single column would be an empty line, which readers skip")
    (
        df.write.mode("overwrite")
        .options(**_FORMAT, nullValue="", emptyValue='""')
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column of the files as text; a field without quotes and content is NULL."""
    absent = uuid.uuid4().hex  # what the reader takes for NULL must not be any text in the files
    return spark.read.options(**_FORMAT, multiLine=True, nullValue=absent, emptyValue="", mode="FAILFAST").csv(path)


def find_types(text: DataFrame, dates: bool = True) -> dict[str, T.DataType]:
    """The type of each text column by all its values, in one pass over the rows.

    ``bigint`` if each is a whole number of 64 bits, else ``double`` if each is a
    number, NaN or an infinity, else, with ``dates``, ``date`` if each is an ISO
    date, else ``string``.  A column without values is ``double``.
    """

    def every(value: Column, test: Column) -> Column:
        return F.coalesce(F.bool_and(F.when(value.isNotNull(), test)), F.lit(True))

    tests = []
    for i, name in enumerate(text.columns):
        value = F.col(f"`{name}`")
        tests += [
            F.count(value).alias(f"n{i}"),
            every(value, value.rlike(_WHOLE) & value.try_cast("bigint").isNotNull()).alias(f"whole{i}"),
            every(value, value.rlike(_NUMBER) | value.rlike(_NO_NUMBER)).alias(f"number{i}"),
            every(value, value.rlike(_DATE) & value.try_cast("date").isNotNull()).alias(f"date{i}"),
        ]
    seen = text.agg(*tests).first()

    def kind(i: int) -> T.DataType:
        if seen[f"n{i}"] and seen[f"whole{i}"]:
            return T.LongType()
        if seen[f"number{i}"]:
            return T.DoubleType()
        return T.DateType() if dates and seen[f"date{i}"] else T.StringType()

    return {name: kind(i) for i, name in enumerate(text.columns)}
