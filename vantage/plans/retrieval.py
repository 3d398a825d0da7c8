"""Entity, feature and retrieval jobs.

Each public job takes ``(spark, root)`` where ``root`` is a folder of Parquet
tables, and returns a lazy DataFrame.  The ``*_SQL`` constants state the same
result in plain SQL over tables registered under their names; tests run them
in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vantage import schemas
from vantage.functions.columns import date_midnight, utc_wall_clock
from vantage.operators import asof, entities, features, timeline
from vantage.sources import tables

AS_OF = "2025-07-01 00:00:00"
NOW = "2026-06-01 00:00:00"
KEY, TS = schemas.KEY, schemas.TS


# --------------------------------------------------------------------------- entities and features


def entity_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per applicant whose application rows agree (exact repeats collapse)."""
    return entities.entity_table(tables.application_train(spark, root))


ENTITY_TABLE_SQL = """
WITH d AS (SELECT DISTINCT * FROM application_train WHERE SK_ID_CURR IS NOT NULL),
one AS (SELECT SK_ID_CURR FROM d GROUP BY SK_ID_CURR HAVING count(*) = 1)
SELECT d.SK_ID_CURR AS sk_id_curr, CAST(d.TARGET AS SMALLINT) AS target, d.APPLICATION_DATE AS application_date
FROM d JOIN one USING (SK_ID_CURR)
"""


def application_features(spark: SparkSession, root: str) -> DataFrame:
    """Per application row: amounts, days employed and the two income ratios."""
    return features.application_features(tables.application_train(spark, root))


APPLICATION_FEATURES_SQL = """
SELECT SK_ID_CURR AS sk_id_curr, AMT_INCOME_TOTAL AS amt_income_total, AMT_CREDIT AS amt_credit,
       AMT_ANNUITY AS amt_annuity, CAST(DAYS_EMPLOYED AS INTEGER) AS days_employed,
       CASE WHEN AMT_INCOME_TOTAL = 0 THEN NULL ELSE AMT_CREDIT / AMT_INCOME_TOTAL END AS credit_income_ratio,
       CASE WHEN AMT_INCOME_TOTAL = 0 THEN NULL ELSE AMT_ANNUITY / AMT_INCOME_TOTAL END AS annuity_income_ratio
FROM application_train
"""


def bureau_features(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant id of the bureau table: loan counts, mean overdue days, debt over credit."""
    return features.bureau_features(tables.bureau(spark, root))


BUREAU_FEATURES_SQL = """
SELECT SK_ID_CURR AS sk_id_curr,
       CAST(count(*) AS INTEGER) AS num_prior_loans,
       CAST(count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS INTEGER) AS num_active_loans,
       avg(CASE WHEN isnan(DAYS_CREDIT_OVERDUE) THEN NULL ELSE DAYS_CREDIT_OVERDUE END) AS avg_days_credit_overdue,
       CASE WHEN sum(AMT_CREDIT_SUM) = 0 THEN NULL
            ELSE sum(CASE WHEN AMT_CREDIT_SUM_DEBT IS NULL OR isnan(AMT_CREDIT_SUM_DEBT) THEN 0
                          ELSE AMT_CREDIT_SUM_DEBT END) / sum(AMT_CREDIT_SUM) END AS total_debt_to_credit_ratio
FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""


def previous_loan_features(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant id of earlier applications: counts, approval rate, mean amount asked."""
    return features.previous_loan_features(tables.previous_application(spark, root))


PREVIOUS_LOAN_FEATURES_SQL = """
SELECT SK_ID_CURR AS sk_id_curr,
       CAST(count(*) AS INTEGER) AS num_previous_applications,
       CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS INTEGER) AS num_approved,
       CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS INTEGER) AS num_refused,
       count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') / count(*) AS approval_rate,
       avg(AMT_APPLICATION) AS avg_amt_application
FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""


# --------------------------------------------------------------------------- one-moment retrieval


def features_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per applicant, the whole application snapshot(s) with the latest time at or before ``as_of``."""
    return asof.latest_at(tables.history(spark, root, schemas.APPLICATION), as_of)


def _requested_ids(spark: SparkSession, root: str) -> DataFrame:
    return asof.distinct_ids(tables.score_requests(spark, root), KEY)


def entity_filter(spark: SparkSession, root: str) -> DataFrame:
    """Bureau rows of applicants named in scoring requests, once per stored occurrence."""
    ids = tables.score_requests(spark, root).select(F.col(KEY).alias("SK_ID_CURR"))
    return tables.bureau(spark, root).join(ids, "SK_ID_CURR", "left_semi")


ENTITY_FILTER_SQL = """
SELECT * FROM bureau WHERE SK_ID_CURR IN (SELECT sk_id_curr FROM score_requests WHERE sk_id_curr IS NOT NULL)
"""


def entity_history(spark: SparkSession, root: str) -> DataFrame:
    """Every stored application snapshot of requested applicants, at every time."""
    app = tables.history(spark, root, schemas.APPLICATION)
    return app.join(_requested_ids(spark, root), KEY, "left_semi")


ENTITY_HISTORY_SQL = """
SELECT * FROM features_application
WHERE sk_id_curr IN (SELECT sk_id_curr FROM score_requests WHERE sk_id_curr IS NOT NULL)
"""


def training_feature_set(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Requested applicants' three groups as of one moment, joined onto the application snapshot."""
    return asof.features_at(tables.histories(spark, root), as_of, _requested_ids(spark, root))


_FEATURE_LIST = ", ".join(schemas.FEATURES)

def labelled_training_set(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """All labelled applicants with their 15 features as known at ``as_of``, plus the label."""
    labels = entity_table(spark, root).select(KEY, "target")
    # The join drops other keys: leaving them out of each history first would double what a task sorts.
    feats = asof.features_at(tables.histories(spark, root), as_of)
    return feats.join(labels, KEY, "inner").select(KEY, TS, *schemas.FEATURES, "target")


#: The first day of each month in which the stored runs happened, and of the month after.
RUN_DATES = [f"{month // 12}-{month % 12 + 1:02d}-01 00:00:00" for month in range(2023 * 12 + 1, 2026 * 12 + 3)]


def feature_group_history_as_of(spark: SparkSession, root: str, run_dates: list[str] = RUN_DATES) -> DataFrame:
    """Labelled applicants with their 15 features as known at each run date, to train on many snapshots at once.

    An applicant appears from its first application snapshot on; a snapshot
    comes back at every later date until a newer one replaces it.
    """
    labels = entity_table(spark, root).select(KEY, "target")
    rows = asof.features_at_each(tables.histories(spark, root), run_dates, labels)
    return rows.select("as_of", KEY, TS, *schemas.FEATURES, "target")


FEATURE_GROUP_HISTORY_AS_OF_SQL = f"""
WITH runs AS (SELECT unnest([{", ".join(f"TIMESTAMP '{d}'" for d in RUN_DATES)}]) AS as_of),
{", ".join(f"""{g.name} AS (
    SELECT as_of, h.* FROM runs JOIN {g.table} h ON feature_timestamp <= as_of WHERE sk_id_curr IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY as_of, sk_id_curr ORDER BY feature_timestamp DESC) = 1)""" for g in schemas.GROUPS)},
entities AS ({ENTITY_TABLE_SQL})
SELECT a.as_of, a.sk_id_curr, a.feature_timestamp, {", ".join(schemas.FEATURES)}, target
FROM application a JOIN entities USING (sk_id_curr)
LEFT JOIN bureau_history b ON b.as_of = a.as_of AND b.sk_id_curr = a.sk_id_curr
LEFT JOIN previous_loans p ON p.as_of = a.as_of AND p.sk_id_curr = a.sk_id_curr
"""


def feature_timeline(spark: SparkSession, root: str) -> DataFrame:
    """All three groups' snapshots as one timeline per applicant, a row for each span of unchanged features."""
    return timeline.feature_timeline(tables.histories(spark, root))


FEATURE_TIMELINE_SQL = f"""
WITH {", ".join(f"""{g.name} AS (
    SELECT * FROM {g.table} WHERE sk_id_curr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr, feature_timestamp
                               ORDER BY {", ".join(f"{f} DESC NULLS LAST" for f in g.feature_names)}) = 1)""" for g in schemas.GROUPS)},
moments AS ({" UNION ".join(f"SELECT sk_id_curr, feature_timestamp AS valid_from FROM {g.name}" for g in schemas.GROUPS)}),
known AS (
    SELECT m.*, {", ".join(schemas.FEATURES)} FROM moments m
    {" ".join(f"ASOF LEFT JOIN {g.name} ON {g.name}.sk_id_curr = m.sk_id_curr AND {g.name}.feature_timestamp <= m.valid_from" for g in schemas.GROUPS)}),
starts AS (
    SELECT * FROM known
    WINDOW moment AS (PARTITION BY sk_id_curr ORDER BY valid_from)
    QUALIFY row_number() OVER moment = 1 OR {" OR ".join(f"{f} IS DISTINCT FROM lag({f}) OVER moment" for f in schemas.FEATURES)})
SELECT sk_id_curr, valid_from, lead(valid_from) OVER (PARTITION BY sk_id_curr ORDER BY valid_from) AS valid_to,
       {", ".join(schemas.FEATURES)}
FROM starts
"""


def latest_snapshot_time(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per history table and applicant, the newest snapshot time at or before ``as_of``."""
    parts = [
        asof.latest_times(tables.history(spark, root, g), as_of)
        .select(F.lit(g.table).alias("table_name"), KEY, F.col(TS).alias("latest_feature_timestamp"))
        for g in schemas.GROUPS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


LATEST_SNAPSHOT_TIME_SQL = " UNION ALL ".join(
    f"""SELECT '{g.table}' AS table_name, sk_id_curr, max(feature_timestamp) AS latest_feature_timestamp
    FROM {g.table} WHERE feature_timestamp <= TIMESTAMP '{AS_OF}' AND sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""
    for g in schemas.GROUPS
)


def snapshot_staleness(spark: SparkSession, root: str, as_of: str = AS_OF, stale_days: float = 35.0) -> DataFrame:
    """Per history table: how old the latest snapshot is at ``as_of`` for applicants that have one."""
    age = F.timestamp_diff("MICROSECOND", F.col("latest_feature_timestamp"), asof.moment(as_of)).cast("double") / 86400e6
    return (
        latest_snapshot_time(spark, root, as_of)
        .withColumn("age", age)
        .groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("n_entities"),
            F.min("age").alias("min_age_days"),
            F.avg("age").alias("mean_age_days"),
            F.max("age").alias("max_age_days"),
            F.count_if(F.col("age") > stale_days).alias("n_stale"),
        )
    )


SNAPSHOT_STALENESS_SQL = f"""
WITH l AS ({LATEST_SNAPSHOT_TIME_SQL}),
a AS (SELECT table_name, epoch_us(TIMESTAMP '{AS_OF}' - latest_feature_timestamp) / 86400e6 AS age FROM l)
SELECT table_name, count(*) AS n_entities, min(age) AS min_age_days, avg(age) AS mean_age_days,
       max(age) AS max_age_days, count(*) FILTER (WHERE age > 35) AS n_stale
FROM a GROUP BY table_name
"""


def retrieval_audit(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per history table: requested, returned, rows, rows from the future, keys returned twice."""
    ids = _requested_ids(spark, root)
    n_requested = ids.agg(F.count(F.lit(1)).alias("n_requested"))
    parts = []
    for g in schemas.GROUPS:
        got = asof.latest_at(tables.history(spark, root, g).join(ids, KEY, "left_semi"), as_of)
        per_key = got.groupBy(KEY).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col(TS) > asof.moment(as_of)).alias("future")
        )
        parts.append(
            per_key.agg(
                F.count(F.lit(1)).alias("n_returned"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
                F.coalesce(F.sum("future"), F.lit(0)).alias("n_future_rows"),
                F.count_if(F.col("n") > 1).alias("n_repeated"),
            ).select(F.lit(g.table).alias("table_name"), "*")
        )
    audited = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return audited.crossJoin(F.broadcast(n_requested)).select(
        "table_name", "n_requested", "n_returned", "n_rows", "n_future_rows", "n_repeated"
    )


def entity_sample(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` smallest applicant ids of the entity table: a repeatable spot-check sample."""
    return entity_table(spark, root).orderBy(KEY).limit(n)


ENTITY_SAMPLE_SQL = f"SELECT * FROM ({ENTITY_TABLE_SQL}) ORDER BY sk_id_curr LIMIT 5"


# --------------------------------------------------------------------------- per-row retrieval


def request_spine(requests: DataFrame) -> DataFrame:
    """Distinct (request_id, sk_id_curr, requested_at): client retries count once."""
    return requests.select("request_id", KEY, "requested_at").distinct()


def attach_application(spine: DataFrame, app_history: DataFrame) -> DataFrame:
    """Each request with its applicant's application snapshot(s) as known at ``requested_at``."""
    at = spine.withColumn("__at", utc_wall_clock(F.col("requested_at")))
    timed = asof.asof_times(at, KEY, "__at", {schemas.APPLICATION.name: app_history})
    out = asof.attach(
        timed, KEY, "asof_application", app_history, schemas.APPLICATION.feature_names, "left"
    )
    return out.select(
        "request_id",
        KEY,
        "requested_at",
        F.col("asof_application").alias(TS),
        *schemas.APPLICATION.feature_names,
    )


def point_in_time_join(spark: SparkSession, root: str) -> DataFrame:
    """Every scoring request with the application snapshot known at that request's own moment."""
    spine = request_spine(tables.score_requests(spark, root))
    return attach_application(spine, tables.history(spark, root, schemas.APPLICATION))


POINT_IN_TIME_JOIN_SQL = f"""
WITH s AS (SELECT DISTINCT request_id, sk_id_curr, requested_at FROM score_requests),
m AS (SELECT s.request_id, s.sk_id_curr, s.requested_at, max(f.feature_timestamp) AS t
      FROM s LEFT JOIN features_application f
        ON f.sk_id_curr = s.sk_id_curr AND f.feature_timestamp <= timezone('UTC', s.requested_at)
      GROUP BY ALL)
SELECT m.request_id, m.sk_id_curr, m.requested_at, f.feature_timestamp,
       {", ".join("f." + c for c in schemas.APPLICATION.feature_names)}
FROM m LEFT JOIN features_application f ON f.sk_id_curr = m.sk_id_curr AND f.feature_timestamp = m.t
"""


def point_in_time_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with features as known at the end of each applicant's own application date."""
    app = tables.application_train(spark, root)
    spine = (
        app.where(F.col("SK_ID_CURR").isNotNull() & F.col("APPLICATION_DATE").isNotNull())
        .distinct()
        .select(
            F.col("SK_ID_CURR").alias(KEY),
            F.col("APPLICATION_DATE").alias("application_date"),
            F.col("TARGET").cast("smallint").alias("target"),
        )
        # Known by the end of the day: strictly before the next midnight.
        .withColumn("__at", date_midnight(F.date_add("application_date", 1)) - F.expr("INTERVAL 1 MICROSECOND"))
    )
    out = asof.features_per_row(spine, KEY, "__at", tables.histories(spark, root))
    return out.select(KEY, "application_date", TS, *schemas.FEATURES, "target")


def _pit_group_sql(table: str, cols: list[str]) -> str:
    return f"""(SELECT s.rid, {", ".join("f." + c for c in cols)}, f.feature_timestamp
      FROM spine s JOIN {table} f ON f.sk_id_curr = s.sk_id_curr AND f.feature_timestamp = (
        SELECT max(g.feature_timestamp) FROM {table} g WHERE g.sk_id_curr = s.sk_id_curr
          AND g.feature_timestamp < CAST(s.application_date + INTERVAL 1 DAY AS TIMESTAMP)))"""


POINT_IN_TIME_TRAINING_SET_SQL = f"""
WITH spine AS (SELECT row_number() OVER () AS rid, SK_ID_CURR AS sk_id_curr, APPLICATION_DATE AS application_date,
                      CAST(TARGET AS SMALLINT) AS target
               FROM (SELECT DISTINCT * FROM application_train
                     WHERE SK_ID_CURR IS NOT NULL AND APPLICATION_DATE IS NOT NULL))
SELECT s.sk_id_curr, s.application_date, a.feature_timestamp, {_FEATURE_LIST}, s.target
FROM spine s
LEFT JOIN {_pit_group_sql('features_application', schemas.APPLICATION.feature_names)} a ON a.rid = s.rid
LEFT JOIN {_pit_group_sql('features_bureau_history', schemas.BUREAU_HISTORY.feature_names)} b ON b.rid = s.rid
LEFT JOIN {_pit_group_sql('features_previous_loans', schemas.PREVIOUS_LOANS.feature_names)} p ON p.rid = s.rid
"""


def request_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per request_id: retries collapsed, first delivery, delivery count and delay."""
    req = tables.score_requests(spark, root)
    out = req.groupBy("request_id").agg(
        F.first(KEY, ignorenulls=True).alias(KEY),
        F.first("requested_at", ignorenulls=True).alias("requested_at"),
        F.first("channel", ignorenulls=True).alias("channel"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )
    delay = F.timestamp_diff("MICROSECOND", F.col("requested_at"), F.col("first_received_at")).cast("double") / 1e6
    return out.withColumn("delay_seconds", delay)


REQUEST_DEDUP_SQL = """
SELECT request_id, any_value(sk_id_curr) AS sk_id_curr, any_value(requested_at) AS requested_at,
       any_value(channel) AS channel, min(received_at) AS first_received_at, count(*) AS n_deliveries,
       epoch_us(min(received_at) - any_value(requested_at)) / 1e6 AS delay_seconds
FROM score_requests GROUP BY request_id
"""


def top_bureau_applicants(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` applicant ids with the most bureau rows and their share of all rows."""
    b = tables.bureau(spark, root).select("SK_ID_CURR")
    total = b.agg(F.count(F.lit(1)).alias("__total"))
    counts = b.where(F.col("SK_ID_CURR").isNotNull()).groupBy("SK_ID_CURR").agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col("SK_ID_CURR").asc()).limit(n)
    # The rank window runs over the ``n`` rows kept by the top-n limit only.
    w = Window.orderBy(F.col("n_rows").desc(), F.col("SK_ID_CURR").asc())
    return top.crossJoin(F.broadcast(total)).select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("SK_ID_CURR").alias(KEY),
        "n_rows",
        (F.col("n_rows") / F.col("__total")).alias("share"),
    )


TOP_BUREAU_APPLICANTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, sk_id_curr) AS INTEGER) AS rank, sk_id_curr, n_rows,
       n_rows / (SELECT count(*) FROM bureau) AS share
FROM (SELECT SK_ID_CURR AS sk_id_curr, count(*) AS n_rows FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY 1)
ORDER BY n_rows DESC, sk_id_curr LIMIT 10
"""


def request_delay_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC request date and channel: requests and exact delay quantiles of their first delivery.

    Requests are deduplicated first (retries collapse); the median, 90th and
    99th percentiles (interpolated) and the maximum of ``delay_seconds`` show
    late or stuck clients.  A NULL channel is its own group.
    """
    from vantage.operators.cumulative import exact_quantiles, value_counts

    keys = ["request_date", "channel"]
    per = request_dedup(spark, root).withColumn("request_date", F.to_date(utc_wall_clock(F.col("requested_at"))))
    stats = per.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_requests"), F.max("delay_seconds").alias("max_delay_seconds"))
    q = exact_quantiles(value_counts(per, keys, "delay_seconds"), keys, "delay_seconds", [0.5, 0.9, 0.99])
    wide = q.groupBy(*keys).agg(
        *[F.max(F.when(F.col("q") == v, F.col("quantile"))).alias(n) for v, n in ((0.5, "p50_delay_seconds"), (0.9, "p90_delay_seconds"), (0.99, "p99_delay_seconds"))]
    ).select(*[F.col(k).alias(f"__q_{k}") for k in keys], "p50_delay_seconds", "p90_delay_seconds", "p99_delay_seconds")
    cond = (F.col("request_date").eqNullSafe(F.col("__q_request_date"))) & (F.col("channel").eqNullSafe(F.col("__q_channel")))
    return stats.join(wide, cond, "left").select(
        *keys, "n_requests", "p50_delay_seconds", "p90_delay_seconds", "p99_delay_seconds", "max_delay_seconds"
    )


REQUEST_DELAY_BY_CHANNEL_SQL = f"""
WITH d AS ({REQUEST_DEDUP_SQL})
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS request_date, channel, count(*) AS n_requests,
       quantile_cont(delay_seconds, 0.5) AS p50_delay_seconds, quantile_cont(delay_seconds, 0.9) AS p90_delay_seconds,
       quantile_cont(delay_seconds, 0.99) AS p99_delay_seconds, max(delay_seconds) AS max_delay_seconds
FROM d GROUP BY 1, 2
"""
