"""Point-in-time retrieval from the snapshot store.

Two shapes:

* :func:`latest_at` - one moment for every key.  A ``rank() == 1`` window over
  ``partitionBy(key).orderBy(desc(ts))``; Spark plans a partial
  ``WindowGroupLimit`` before the shuffle, so each task forwards only its
  newest rows per key (ties kept) and a key with many snapshots stays cheap.
* :func:`states` - many moments for every key, such as monthly run dates: each
  snapshot row holds from the first moment at or after it to the one where a
  newer snapshot takes over, so it is written once, not once for each moment.
* :func:`asof_times` - a separate moment on every spine row.  Spark has no
  as-of join and an inequality join pairs every spine row with every snapshot
  of its key.  Instead snapshot times are gathered by key and day, each day
  gets the newest time before it, and spine rows meet their day in an
  equi-join.  Only one row for each key and day is ever put in order, and a hot
  key's spine rows can be split over tasks like those of any join.  Whole
  snapshot rows are then attached with an equi-join on ``(key, time)``, so tied
  snapshots all come back and a NULL in the chosen row is never filled from an
  older one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vantage import schemas

KEY = schemas.KEY
TS = schemas.TS

_K, _T, _B, _SPREAD = "__asof_key", "__asof_time", "__asof_day", "__asof_spread"


def moment(value) -> F.Column:
    """A literal TIMESTAMP_NTZ moment from a string or datetime."""
    return F.lit(value).cast("timestamp_ntz")


def latest_at(history: DataFrame, as_of, key: str = KEY, ts: str = TS) -> DataFrame:
    """Per key, all rows with the greatest ``ts <= as_of`` (inclusive; ties and repeats kept)."""
    w = Window.partitionBy(key).orderBy(F.col(ts).desc())
    return (
        history.where(F.col(key).isNotNull() & (F.col(ts) <= moment(as_of)))
        .withColumn("__rank", F.rank().over(w))
        .where(F.col("__rank") == 1)
        .drop("__rank")
    )


def latest_times(history: DataFrame, as_of, key: str = KEY, ts: str = TS) -> DataFrame:
    """Per key, the greatest ``ts <= as_of``; one row per key however many rows tie."""
    return (
        history.where(F.col(key).isNotNull() & (F.col(ts) <= moment(as_of)))
        .groupBy(key)
        .agg(F.max(ts).alias(ts))
    )


def assemble_groups(
    app: DataFrame, bureau: DataFrame, prev: DataFrame, key: str = KEY, ts: str = TS
) -> DataFrame:
    """Application rows left-joined to the other two groups; only the application time is kept."""
    out = app.join(bureau.drop(ts), key, "left").join(prev.drop(ts), key, "left")
    return out.select(key, ts, *schemas.FEATURES)


def features_at(histories: dict[str, DataFrame], as_of, ids: DataFrame | None = None) -> DataFrame:
    """The three groups as of one moment, for all keys or for the keys in ``ids``.

    ``ids`` is a one-column DataFrame of keys; it is applied as a semi-join
    before ranking, so only requested keys are shuffled.
    """
    picked = {}
    for g in schemas.GROUPS:
        h = histories[g.name]
        if ids is not None:
            h = h.join(ids, KEY, "left_semi")
        picked[g.name] = latest_at(h, as_of)
    return assemble_groups(
        picked[schemas.APPLICATION.name],
        picked[schemas.BUREAU_HISTORY.name],
        picked[schemas.PREVIOUS_LOANS.name],
    )


def distinct_ids(df: DataFrame, column: str = KEY) -> DataFrame:
    """Distinct non-null keys as a one-column frame named ``sk_id_curr``."""
    return df.select(F.col(column).alias(KEY)).where(F.col(KEY).isNotNull()).distinct()


def asof_times(
    spine: DataFrame,
    key: str,
    at: str,
    sources: dict[str, DataFrame],
    unit: str = "DAY",
    source_key: str = KEY,
    source_ts: str = TS,
) -> DataFrame:
    """Add ``asof_<name>``: per spine row, the greatest source time ``<= spine[at]`` of its key.

    ``at`` must be a TIMESTAMP_NTZ column of the spine; the bound is inclusive
    (subtract one microsecond for an exclusive one).  NULL where the key or time
    is NULL or no snapshot is old enough.  Spine rows are neither dropped nor
    multiplied.
    """
    day = F.date_trunc(unit, F.col(_T)).cast("timestamp_ntz")
    times, newest = (lambda name: f"__times_{name}"), (lambda name: f"asof_{name}")
    snaps = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [
            df.select(F.col(source_key).alias(_K), F.col(source_ts).cast("timestamp_ntz").alias(_T))
            .where(F.col(_K).isNotNull() & F.col(_T).isNotNull())
            .select(_K, day.alias(_B), F.col(_T).alias(times(name)))
            for name, df in sources.items()
        ],
    )
    known = F.col(_K).isNotNull() & F.col(_T).isNotNull()
    hashed = [c for c, kind in spine.dtypes if "map<" not in kind and kind != "variant"]
    body = spine.withColumn(_K, F.col(key)).withColumn(_T, F.col(at)).withColumn(_B, day)
    # rows without a key or moment match nothing; the join must not gather them in one task
    body = body.withColumn(_SPREAD, F.when(known, F.lit(0)).otherwise(F.xxhash64(*hashed)))

    asked = body.where(known).select(_K, _B, F.lit(True).alias("__asked")).distinct()
    days = (
        snaps.unionByName(asked, allowMissingColumns=True)
        .groupBy(_K, _B)
        .agg(F.bool_or("__asked").alias("__asked"), *[F.collect_set(times(n)).alias(times(n)) for n in sources])
    )
    earlier = Window.partitionBy(_K).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    before = [F.max(F.array_max(times(n))).over(earlier).alias(newest(n)) for n in sources]
    days = days.select("*", *before).where("__asked").withColumn(_SPREAD, F.lit(0).cast("bigint"))

    def latest(name: str) -> F.Column:
        return F.coalesce(F.array_max(F.filter(times(name), lambda t: t <= F.col(_T))), newest(name)).alias(newest(name))

    joined = body.join(days, [_K, _B, _SPREAD], "left")
    return joined.select(*[F.col(f"`{c}`") for c in spine.columns], *[latest(n) for n in sources])


def states(history: DataFrame, moments: list[str], columns: list[str], gaps: bool = False) -> DataFrame:
    """Snapshot rows with the moments at which they are the key's newest: ``first`` up to, not with, ``end``.

    Both are places in ``moments``, which must be in order.  Tied rows each come
    back; snapshots that no moment sees do not.  With ``gaps`` a key's moments
    before its first snapshot get a row of NULLs, so all of them are covered.
    """
    due = F.size(F.filter(F.array(*map(moment, moments)), lambda m: m < F.col(TS)))
    seen = history.where(F.col(KEY).isNotNull() & (F.col(TS) <= moment(moments[-1]))).select(KEY, TS, *columns, due.alias("first"))
    newest = Window.partitionBy(KEY, "first").orderBy(F.col(TS).desc())
    later = Window.partitionBy(KEY).orderBy("first").rangeBetween(1, Window.unboundedFollowing)
    held = (
        seen.withColumn("__rank", F.rank().over(newest)).where("__rank = 1").drop("__rank")
        .withColumn("end", F.coalesce(F.min("first").over(later), F.lit(len(moments))))
    )
    if not gaps:
        return held
    opening = F.row_number().over(Window.partitionBy(KEY).orderBy("first")) == 1
    row = F.struct(TS, *columns, "first", "end")
    empty = F.struct(
        *[F.lit(None).cast(history.schema[c].dataType).alias(c) for c in (TS, *columns)], F.lit(0).alias("first"), F.col("first").alias("end")
    )
    rows = F.when(opening & (F.col("first") > 0), F.array(row, empty)).otherwise(F.array(row))
    return held.select(KEY, rows.alias("rows")).select(KEY, F.inline("rows"))


def features_at_each(histories: dict[str, DataFrame], moments: list[str], ids: DataFrame) -> DataFrame:
    """The three groups as of each of ``moments`` for the rows of ``ids``, tied snapshots in every combination.

    Returns ``as_of``, the columns of ``ids`` and those of :func:`features_at`.
    Groups meet by applicant while a row still stands for all its moments; only
    the result has a row for each.
    """
    keys = ids.select(KEY)
    out = states(histories[schemas.APPLICATION.name].join(keys, KEY, "left_semi"), moments, schemas.APPLICATION.feature_names)
    for g in (schemas.BUREAU_HISTORY, schemas.PREVIOUS_LOANS):
        other = states(histories[g.name].join(keys, KEY, "left_semi"), moments, g.feature_names, gaps=True).select(
            F.col(KEY).alias(_K), F.col("first").alias("__first"), F.col("end").alias("__end"), *g.feature_names
        )
        together = (F.col(KEY) == F.col(_K)) & (F.col("first") < F.col("__end")) & (F.col("__first") < F.col("end"))
        out = (
            out.join(other, together, "left")
            .withColumn("first", F.greatest("first", "__first"))
            .withColumn("end", F.least("end", "__end"))
            .drop(_K, "__first", "__end")
        )
    place = F.explode(F.sequence(F.col("first") + 1, F.col("end")))
    out = out.join(ids, KEY).select("*", place.alias("__at"))
    return out.select(
        F.element_at(F.array(*map(moment, moments)), F.col("__at")).alias("as_of"), *ids.columns, TS, *schemas.FEATURES
    )


def attach(
    spine: DataFrame,
    key: str,
    time_col: str,
    history: DataFrame,
    columns: list[str],
    how: str = "left",
    history_key: str = KEY,
    history_ts: str = TS,
) -> DataFrame:
    """Join the whole history rows whose ``(key, ts)`` equals the spine's ``(key, time_col)``.

    Tied rows at that time each give an output row; ``how='left'`` keeps
    unmatched spine rows with NULL columns.
    """
    right = history.select(
        F.col(history_key).alias("__attach_key"),
        F.col(history_ts).alias("__attach_ts"),
        *[F.col(c) for c in columns],
    )
    cond = (F.col(key) == F.col("__attach_key")) & (F.col(time_col) == F.col("__attach_ts"))
    return spine.join(right, cond, how).drop("__attach_key", "__attach_ts")


def features_per_row(
    spine: DataFrame,
    key: str,
    at: str,
    histories: dict[str, DataFrame],
    require_application: bool = False,
    prefilter: bool = False,
) -> DataFrame:
    """For each spine row, each group's snapshot rows as known at ``spine[at]`` (inclusive).

    Adds ``feature_timestamp`` (the application snapshot's time) and the 15
    features.  Tied snapshots multiply rows.  With ``require_application`` a
    spine row without an application snapshot in time is dropped.

    With ``prefilter`` the histories are first semi-joined to the spine's
    distinct keys: for a small spine (a micro-batch of requests) that key set
    is broadcast and only the requested applicants' snapshots are shuffled,
    instead of the whole store.
    """
    if prefilter:
        keys = spine.select(F.col(key).alias(KEY)).where(F.col(KEY).isNotNull()).distinct()
        histories = {name: h.join(keys, KEY, "left_semi") for name, h in histories.items()}
    timed = asof_times(spine, key, at, {g.name: histories[g.name] for g in schemas.GROUPS})
    out = timed
    for g in schemas.GROUPS:
        how = "inner" if (require_application and g is schemas.APPLICATION) else "left"
        out = attach(out, key, f"asof_{g.name}", histories[g.name], g.feature_names, how)
    app_time = f"asof_{schemas.APPLICATION.name}"
    return out.withColumnRenamed(app_time, TS).drop(
        *[f"asof_{g.name}" for g in schemas.GROUPS if g is not schemas.APPLICATION]
    )
