"""The serving table: one row of newest features per applicant, kept up to date by small writes.

A refresh reads only the snapshots taken since the last one and appends a new
row for each applicant that has any; nobody else's row is written again.
Readers take each applicant's newest row, and :func:`compact` drops the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage import schemas
from vantage.operators import asof
from vantage.sources.batches import BatchTable

KEY, TS = schemas.KEY, schemas.TS
WRITTEN = "refreshed_at"

#: The column with the time of the snapshot that a group's features come from.
TIMES = {
    schemas.APPLICATION.name: "application_time",
    schemas.BUREAU_HISTORY.name: "bureau_time",
    schemas.PREVIOUS_LOANS.name: "previous_loans_time",
}
COLUMNS = [KEY, "change", *TIMES.values(), *schemas.FEATURES]


def newest(histories: dict[str, DataFrame], until, after=None) -> DataFrame:
    """Per applicant, a struct for each group with its newest snapshot up to ``until`` and later than ``after``.

    NULL where the group has none.  Of snapshots at one time the greatest
    counts, comparing features in store order, NULL lowest and NaN highest.  All
    groups meet in one aggregation, which combines before its shuffle.
    """

    def rows(group: schemas.FeatureGroup) -> DataFrame:
        history = histories[group.name]
        inside = F.col(KEY).isNotNull() & (F.col(TS) <= asof.moment(until))
        if after is not None:
            inside &= F.col(TS) > asof.moment(after)
        return history.where(inside).select(KEY, F.struct(TS, *group.feature_names).alias(group.name))

    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(rows, schemas.GROUPS))
    return union.groupBy(KEY).agg(*[F.max(g.name).alias(g.name) for g in schemas.GROUPS])


def current(table: BatchTable) -> DataFrame:
    """Each applicant's row as of the last refresh."""
    return asof.latest_at(table.read(), table.latest().notes[WRITTEN], ts=WRITTEN).select(*COLUMNS)


def refresh(table: BatchTable, histories: dict[str, DataFrame], now: str) -> DataFrame:
    """Bring the table from its last refresh to ``now`` and return the rows written.

    ``change`` is ``insert`` for applicants that are new to the table, else
    ``update``; groups without a new snapshot keep their values.  The first
    refresh of a table writes everybody.  Snapshots must be stored in the order
    of their times: one that arrives with a time before the last refresh is only
    seen by :func:`rebuild`.
    """
    last = table.latest()
    found = newest(histories, now, last and last.notes[WRITTEN])
    if last:
        served = current(table).select(
            KEY,
            *[
                F.when(F.col(TIMES[g.name]).isNotNull(), F.struct(F.col(TIMES[g.name]).alias(TS), *g.feature_names)).alias(f"old_{g.name}")
                for g in schemas.GROUPS
            ],
            F.lit("update").alias("change"),
        )
        found = found.join(served, KEY, "left").select(
            KEY, F.coalesce("change", F.lit("insert")).alias("change"),
            *[F.coalesce(g.name, f"old_{g.name}").alias(g.name) for g in schemas.GROUPS],
        )
    return _write(table.append, found, now, table)


def rebuild(table: BatchTable, histories: dict[str, DataFrame], now: str) -> DataFrame:
    """Replace the table by one built anew from all snapshots up to ``now``."""
    return _write(table.replace, newest(histories, now), now, table)


def compact(table: BatchTable) -> int:
    """Keep each applicant's newest row alone; returns the number of rows."""
    moment = table.latest().notes[WRITTEN]
    rows = current(table).withColumn(WRITTEN, asof.moment(moment))
    return table.replace(rows, notes={WRITTEN: moment})


def _write(write, found: DataFrame, now: str, table: BatchTable) -> DataFrame:
    if "change" not in found.columns:
        found = found.withColumn("change", F.lit("insert"))
    flat = found.select(
        KEY, "change",
        *[F.col(f"{g.name}.{TS}").alias(TIMES[g.name]) for g in schemas.GROUPS],
        *[f"{g.name}.{f}" for g in schemas.GROUPS for f in g.feature_names],
        asof.moment(now).alias(WRITTEN),
    )
    written = write(flat, notes={WRITTEN: now})
    rows = table.read().where(F.col(WRITTEN) == asof.moment(now)).select(*COLUMNS)
    return rows if written else rows.limit(0)
