"""One timeline per applicant from the three snapshot histories.

Each row is a span in which none of the fifteen features changed, so the state
at any past moment is one lookup: ``valid_from <= moment < valid_to``.

A snapshot struct starts with its time, so what is known at a moment is simply
the greatest struct up to it.  That greatest struct is found in two steps, days
first and then the moments inside each day; an applicant with very many
snapshots is thereby spread over as many tasks as they have days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage import schemas
from vantage.session import materialize

KEY, TS = schemas.KEY, schemas.TS

_DAY = "__day"
_NAMES = [g.name for g in schemas.GROUPS]


def _moments(histories: dict[str, DataFrame]) -> DataFrame:
    """A row for each applicant and snapshot time, with each group's snapshot of that time as a struct.

    Of snapshots that tie, the greatest counts, comparing features in store
    order with NULL lowest and NaN highest.
    """
    snapshots = [
        histories[g.name]
        .where(F.col(KEY).isNotNull() & F.col(TS).isNotNull())
        .select(KEY, F.col(TS).alias("valid_from"), F.struct(TS, *g.feature_names).alias(g.name))
        for g in schemas.GROUPS
    ]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), snapshots)
    found = union.groupBy(KEY, "valid_from").agg(*[F.max(n).alias(n) for n in _NAMES])
    return found.withColumn(_DAY, F.to_date("valid_from"))


def _features(prefix: str) -> Column:
    return F.struct(*[F.col(f"{prefix}{g.name}")[f].alias(f) for g in schemas.GROUPS for f in g.feature_names])


def feature_timeline(histories: dict[str, DataFrame]) -> DataFrame:
    """Spans of unchanged features: ``sk_id_curr, valid_from, valid_to`` and the fifteen features.

    ``valid_to`` is exclusive and NULL for an applicant's last span.  A group
    without a snapshot yet has NULL features.  NULL equals NULL and NaN equals
    NaN when spans are told apart.  Repeated snapshots change nothing, and those
    without an applicant or a time are passed over.
    """
    moments = _moments(histories)
    earlier_days = Window.partitionBy(KEY).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        moments.groupBy(KEY, _DAY)
        .agg(*[F.max(n).alias(n) for n in _NAMES])
        .select(KEY, _DAY, *[F.max(n).over(earlier_days).alias(f"carried_{n}") for n in _NAMES])
    )
    in_day = Window.partitionBy(KEY, _DAY).orderBy("valid_from")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_day.rowsBetween(Window.unboundedPreceding, -1)
    states = moments.join(carried, [KEY, _DAY]).select(
        KEY,
        _DAY,
        "valid_from",
        *[F.greatest(f"carried_{n}", F.max(n).over(so_far)).alias(f"now_{n}") for n in _NAMES],
        *[F.greatest(f"carried_{n}", F.max(n).over(before)).alias(f"old_{n}") for n in _NAMES],
    )
    first = reduce(lambda a, b: a & b, [F.col(f"old_{n}").isNull() for n in _NAMES])
    starts = materialize(
        states.where(first | ~_features("now_").eqNullSafe(_features("old_"))).select(
            KEY, _DAY, "valid_from", _features("now_").alias("features")
        )
    )
    next_day = F.lead("opening").over(Window.partitionBy(KEY).orderBy(_DAY)).alias("next_day")
    days = starts.groupBy(KEY, _DAY).agg(F.min("valid_from").alias("opening")).select(KEY, _DAY, next_day)
    end = F.coalesce(F.lead("valid_from").over(in_day), "next_day")
    return starts.join(days, [KEY, _DAY]).select(KEY, "valid_from", end.alias("valid_to"), "features.*")


def at(timeline: DataFrame, moment: str) -> DataFrame:
    """The row of every applicant known at ``moment``."""
    when = F.lit(moment).cast("timestamp_ntz")
    return timeline.where((F.col("valid_from") <= when) & (F.col("valid_to").isNull() | (F.col("valid_to") > when)))
