"""Cleaning of the raw tables before features are built.

Statuses are unified, stand-in values are blanked, repeated rows collapse, and
records that belong to no application are set apart.  Cleaning a cleaned table
changes nothing.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vantage.session import discard, materialize
from vantage.sources.batches import BatchTable

#: The names that a status column may hold.
STATUSES = {
    "CREDIT_ACTIVE": ("Active", "Closed", "Sold", "Bad debt"),
    "NAME_CONTRACT_STATUS": ("Approved", "Refused", "Cancelled", "Unused offer"),
}
#: Numbers that stand for a missing value: "not employed" is delivered as a thousand years.
STAND_INS = {"DAYS_EMPLOYED": 365243}

APPLICATIONS = "application_train"
APPLICANT = "SK_ID_CURR"


def status_name(status: Column, names: tuple[str, ...]) -> Column:
    """The one of ``names`` that ``status`` means, else NULL; outer white space and the case of A-Z don't count."""

    def plain(text: Column) -> Column:
        return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

    bare = plain(F.regexp_replace(status, r"(?U)\A\s+|\s+\z", ""))
    return F.coalesce(*[F.when(bare == plain(F.lit(n)), F.lit(n)) for n in names])


def _is_stand_in(field: T.StructField) -> Column | None:
    """Whether a value only stands for a missing one; None for columns that have no such values."""
    column, found = F.col(field.name), None
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        found = F.isnan(column)
    if field.name in STAND_INS:
        stand_in = column == STAND_INS[field.name]
        found = stand_in if found is None else found | stand_in
    return None if found is None else F.coalesce(found, F.lit(False))


def unify(raw: DataFrame) -> DataFrame:
    """``raw`` with unified statuses and without stand-in values, row by row."""
    changed = {c: status_name(F.col(c), names) for c, names in STATUSES.items() if c in raw.columns}
    for field in raw.schema.fields:
        if (stand_in := _is_stand_in(field)) is not None:
            changed[field.name] = F.when(~stand_in, F.col(field.name))
    return raw.withColumns(changed) if changed else raw


def changes(raw: DataFrame) -> DataFrame:
    """One row: ``n_rows, n_status_fixed, n_status_unknown, n_blanked`` of what :func:`unify` does to ``raw``."""
    fixed, unknown = [F.lit(0)], [F.lit(0)]
    for c, names in STATUSES.items():
        if c in raw.columns:
            name = status_name(F.col(c), names)
            fixed.append(F.count_if(name != F.col(c)))
            unknown.append(F.count_if(name.isNull() & F.col(c).isNotNull()))
    blanked = [F.count_if(s) for s in map(_is_stand_in, raw.schema.fields) if s is not None]
    total = lambda counts: sum(counts[1:], counts[0]).cast("bigint")
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        total(fixed).alias("n_status_fixed"),
        total(unknown).alias("n_status_unknown"),
        total([F.lit(0), *blanked]).alias("n_blanked"),
    )


def clean(raw: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write each raw table cleaned, and what belongs to no application to ``<name>_quarantine``.

    The tables go to ``out_root`` as :class:`BatchTable`; a rerun takes the
    place of the earlier ones.  Returns per table what was changed and how many
    rows were dropped as repeats, set apart and kept.  The raw tables stay as
    delivered.
    """
    spark = raw[APPLICATIONS].sparkSession
    applicants = raw[APPLICATIONS].select(APPLICANT).where(F.col(APPLICANT).isNotNull()).distinct()
    report = []
    for name, table in raw.items():
        rows = materialize(unify(table).distinct())
        target, apart = (BatchTable(spark, f"{out_root.rstrip('/')}/{n}") for n in (name, f"{name}_quarantine"))
        if name == APPLICATIONS:
            kept, quarantined = target.replace(rows), 0
        else:
            kept = target.replace(rows.join(applicants, APPLICANT, "left_semi").select(*rows.columns))
            quarantined = apart.replace(rows.join(applicants, APPLICANT, "left_anti").select(*rows.columns))
        discard(rows)
        found = changes(table).first()
        report.append((name, *found, found["n_rows"] - kept - quarantined, quarantined, kept))
    return spark.createDataFrame(
        report,
        "table_name string, n_rows bigint, n_status_fixed bigint, n_status_unknown bigint, n_blanked bigint, "
        "n_repeats bigint, n_quarantined bigint, n_clean bigint",
    )
