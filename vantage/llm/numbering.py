"""Gapless row numbers over a whole table, counted by many tasks at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.operators.cumulative import join_groups
from vantage.session import materialize


def number(df: DataFrame, by: list[str], order: list[Column], into: str) -> DataFrame:
    """Add ``into``: each row's place, from 0, in its ``by`` group by ``order``.

    Rows are dealt out by ranges of group and order, each task numbers its own
    range, and a range begins where the group's earlier ones end.  Rows that are
    equal in everything are told apart by where they were read, so even a table
    of copies spreads over all tasks.  NULL is a group like any other.
    """
    at, part = F.col("__at"), F.shiftright("__at", 33)  # the number of the task stands above 33 bits of place in it
    keys = [*(F.col(c) for c in by), *order, F.col("__copy")]
    dealt = materialize(
        df.withColumn("__copy", F.monotonically_increasing_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .drop("__copy")
        .withColumn("__at", F.monotonically_increasing_id())
    ).withColumn("__part", part)
    earlier = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        dealt.groupBy(*by, "__part")
        .agg(F.count(F.lit(1)).alias("__rows"), F.min("__at").alias("__first"))
        .select(*by, "__part", (F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"))
    )
    return join_groups(dealt, begins, [*by, "__part"]).select(*df.columns, (at + F.col("__shift")).alias(into))
