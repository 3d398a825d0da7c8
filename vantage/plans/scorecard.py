"""Applicant transforms, splits and the deterministic risk scorecard with its metrics.

Every job takes ``(spark, root)`` and returns a lazy DataFrame.  ``*_SQL``
constants state the same result for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage import schemas
from vantage.operators import metrics, splits, transforms
from vantage.session import materialize
from vantage.plans.retrieval import ENTITY_TABLE_SQL, entity_table
from vantage.sources import tables

KEY = schemas.KEY
APP_FEATURES6 = schemas.APPLICATION.feature_names


def _base(spark: SparkSession, root: str) -> DataFrame:
    return materialize(
        transforms.applicant_base(
            tables.application_train(spark, root), tables.bureau(spark, root), tables.previous_application(spark, root)
        )
    )


def impute_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant: active loans, mean overdue days and approval rate, neutral where unknown."""
    return transforms.impute_defaults(_base(spark, root))


# Applicant values shared by the SQL statements below.
_BASE_CTE = f"""
acc AS (SELECT d.* FROM (SELECT DISTINCT * FROM application_train WHERE SK_ID_CURR IS NOT NULL) d
        JOIN (SELECT SK_ID_CURR FROM (SELECT DISTINCT * FROM application_train WHERE SK_ID_CURR IS NOT NULL)
              GROUP BY SK_ID_CURR HAVING count(*) = 1) o USING (SK_ID_CURR)),
bur AS (SELECT SK_ID_CURR, count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS num_active_loans,
               avg(CASE WHEN isnan(DAYS_CREDIT_OVERDUE) THEN NULL ELSE DAYS_CREDIT_OVERDUE END) AS ovd
        FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY 1),
prv AS (SELECT SK_ID_CURR, count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') / count(*) AS rate
        FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY 1),
base AS (SELECT a.SK_ID_CURR AS sk_id_curr, CAST(a.TARGET AS SMALLINT) AS target, a.APPLICATION_DATE AS application_date,
                CASE WHEN a.AMT_INCOME_TOTAL = 0 THEN NULL ELSE a.AMT_CREDIT / a.AMT_INCOME_TOTAL END AS credit_income_ratio,
                CASE WHEN a.AMT_INCOME_TOTAL = 0 THEN NULL ELSE a.AMT_ANNUITY / a.AMT_INCOME_TOTAL END AS annuity_income_ratio,
                CAST(coalesce(b.num_active_loans, 0) AS INTEGER) AS num_active_loans,
                coalesce(b.ovd, 0.0) AS avg_days_credit_overdue, coalesce(p.rate, 0.5) AS approval_rate
         FROM acc a LEFT JOIN bur b USING (SK_ID_CURR) LEFT JOIN prv p USING (SK_ID_CURR))"""

IMPUTE_DEFAULTS_SQL = f"""WITH {_BASE_CTE}
SELECT sk_id_curr, num_active_loans, avg_days_credit_overdue, approval_rate FROM base"""


def zscore(spark: SparkSession, root: str) -> DataFrame:
    """Credit-to-income ratio and imputed mean overdue days, standardised over all applicants."""
    z = transforms.zscores(_base(spark, root), ["credit_income_ratio", "avg_days_credit_overdue"])
    return z.select(
        KEY, "credit_income_ratio", "z_credit_income_ratio", "avg_days_credit_overdue", "z_avg_days_credit_overdue"
    )


_Z_CTE = f"""{_BASE_CTE},
st AS (SELECT avg(credit_income_ratio) m1, stddev_samp(credit_income_ratio) s1,
              avg(avg_days_credit_overdue) m2, stddev_samp(avg_days_credit_overdue) s2 FROM base),
z AS (SELECT base.*, CASE WHEN s1 <> 0 THEN (credit_income_ratio - m1) / s1 END AS z_credit_income_ratio,
             CASE WHEN s2 <> 0 THEN (avg_days_credit_overdue - m2) / s2 END AS z_avg_days_credit_overdue
      FROM base, st),
med AS (SELECT quantile_cont(credit_income_ratio, 0.5) mc, quantile_cont(annuity_income_ratio, 0.5) ma FROM base),
fl AS (SELECT z.*, coalesce(credit_income_ratio > mc, false) <> (num_active_loans >= 2) AS xor1,
              coalesce(avg_days_credit_overdue > 15, false) <> coalesce(annuity_income_ratio > ma, false) AS xor2
       FROM z, med),
sc AS (SELECT fl.*, 0.55 * z_credit_income_ratio + 0.35 * z_avg_days_credit_overdue - 1.1 * approval_rate
                    + 1.4 * CAST(xor1 AS DOUBLE) + 1.1 * CAST(xor2 AS DOUBLE) AS risk FROM fl),
card AS (SELECT sc.*, 1 / (1 + exp(3.6 - risk)) AS probability FROM sc)"""

ZSCORE_SQL = f"""WITH {_Z_CTE}
SELECT sk_id_curr, credit_income_ratio, z_credit_income_ratio, avg_days_credit_overdue, z_avg_days_credit_overdue FROM z"""


def interaction_flags(spark: SparkSession, root: str) -> DataFrame:
    """Two exclusive-or risk flags per applicant, against exact medians of the income ratios."""
    return transforms.interaction_flags(_base(spark, root)).select(KEY, "xor1", "xor2")


INTERACTION_FLAGS_SQL = f"WITH {_Z_CTE} SELECT sk_id_curr, xor1, xor2 FROM fl"


def _scorecard(spark: SparkSession, root: str) -> DataFrame:
    return materialize(transforms.scorecard(_base(spark, root)))


def risk_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic risk score and default probability per applicant."""
    return _scorecard(spark, root).select(KEY, "risk", "probability")


RISK_SCORECARD_SQL = f"WITH {_Z_CTE} SELECT sk_id_curr, risk, probability FROM card"


def time_fraction(spark: SparkSession, root: str) -> DataFrame:
    """Each applicant's position in the three-year application window."""
    ent = entity_table(spark, root)
    return ent.select(KEY, transforms.time_fraction(ent, "application_date"))


TIME_FRACTION_SQL = f"""SELECT sk_id_curr, datediff('day', DATE '2023-01-01', application_date) / 1095.0 AS time_fraction
FROM ({ENTITY_TABLE_SQL})"""


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Applicants with a date, early or late of the interpolated 0.7 quantile of dates."""
    ent = entity_table(spark, root)
    return splits.temporal_split(ent).select(KEY, "application_date", "period")


TEMPORAL_SPLIT_SQL = f"""WITH e AS ({ENTITY_TABLE_SQL}),
c AS (SELECT quantile_cont(epoch(application_date::TIMESTAMP) / 86400.0, 0.7) AS cut FROM e WHERE application_date IS NOT NULL)
SELECT sk_id_curr, application_date,
       CASE WHEN epoch(application_date::TIMESTAMP) / 86400.0 <= cut THEN 'early' ELSE 'late' END AS period
FROM e, c WHERE application_date IS NOT NULL"""


def approx_temporal_split(spark: SparkSession, root: str, q: float = 0.7, rank_error: float = 0.001) -> DataFrame:
    """Early and late periods cut at an approximate date quantile within ``rank_error``.

    One ``percentile_approx`` pass with accuracy ``1 / rank_error`` replaces the
    exact quantile: its memory is bounded whatever the number of applicants.
    """
    ent = entity_table(spark, root).where(F.col("application_date").isNotNull())
    accuracy = int(round(1.0 / rank_error)) * 2
    cut = ent.agg(F.percentile_approx(F.unix_date("application_date"), F.lit(q), F.lit(accuracy)).alias("__cut"))
    return ent.crossJoin(F.broadcast(cut)).select(
        KEY,
        "application_date",
        F.when(F.unix_date("application_date") <= F.col("__cut"), "early").otherwise("late").alias("period"),
    )


def stratified_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of applicants that keeps the label shares."""
    ent = entity_table(spark, root).select(KEY, "target")
    return splits.stratified_split(ent, seed=seed)


def stratified_folds(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Five class-balanced, seeded folds of the applicants."""
    ent = entity_table(spark, root).select(KEY, "target")
    return splits.stratified_folds(ent, k=5, seed=seed)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Class counts, the positive up-weighting factor and balanced per-class weights."""
    ent = entity_table(spark, root)
    c = ent.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("target") == 1).alias("n_positive"),
        F.count_if(F.col("target") == 0).alias("n_negative"),
    )
    return c.select(
        "n",
        "n_positive",
        "n_negative",
        (F.col("n_negative") / F.greatest(F.col("n_positive"), F.lit(1))).alias("scale_pos_weight"),
        F.when(F.col("n_positive") > 0, F.col("n") / (2 * F.col("n_positive"))).alias("weight_positive"),
        F.when(F.col("n_negative") > 0, F.col("n") / (2 * F.col("n_negative"))).alias("weight_negative"),
    )


CLASS_WEIGHTS_SQL = f"""WITH e AS ({ENTITY_TABLE_SQL}),
c AS (SELECT count(*) n, count(*) FILTER (WHERE target = 1) n_positive, count(*) FILTER (WHERE target = 0) n_negative FROM e)
SELECT n, n_positive, n_negative, n_negative / greatest(n_positive, 1) AS scale_pos_weight,
       CASE WHEN n_positive > 0 THEN n / (2 * n_positive) END AS weight_positive,
       CASE WHEN n_negative > 0 THEN n / (2 * n_negative) END AS weight_negative FROM c"""


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Application features scaled by mean and population deviation of the early period."""
    base = _base(spark, root).select(KEY, "application_date", *APP_FEATURES6)
    base = base.withColumn("days_employed", F.col("days_employed").cast("double")).na.fill(0.0, APP_FEATURES6)
    fit = splits.temporal_split(base).where(F.col("period") == "early")
    return transforms.standard_scale(base, APP_FEATURES6, fit).select(KEY, *APP_FEATURES6)


_SCALE_COLS = ", ".join(
    f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE (coalesce({c}, 0) - m_{c}) / s_{c} END AS {c}" for c in APP_FEATURES6
)
_SCALE_STATS = ", ".join(f"avg(coalesce({c}, 0)) m_{c}, stddev_pop(coalesce({c}, 0)) s_{c}" for c in APP_FEATURES6)

STANDARD_SCALE_SQL = f"""WITH acc AS (SELECT d.* FROM (SELECT DISTINCT * FROM application_train WHERE SK_ID_CURR IS NOT NULL) d
        JOIN (SELECT SK_ID_CURR FROM (SELECT DISTINCT * FROM application_train WHERE SK_ID_CURR IS NOT NULL)
              GROUP BY SK_ID_CURR HAVING count(*) = 1) o USING (SK_ID_CURR)),
f AS (SELECT SK_ID_CURR AS sk_id_curr, APPLICATION_DATE AS application_date, AMT_INCOME_TOTAL AS amt_income_total,
             AMT_CREDIT AS amt_credit, AMT_ANNUITY AS amt_annuity, CAST(DAYS_EMPLOYED AS DOUBLE) AS days_employed,
             CASE WHEN AMT_INCOME_TOTAL = 0 THEN NULL ELSE AMT_CREDIT / AMT_INCOME_TOTAL END AS credit_income_ratio,
             CASE WHEN AMT_INCOME_TOTAL = 0 THEN NULL ELSE AMT_ANNUITY / AMT_INCOME_TOTAL END AS annuity_income_ratio FROM acc),
c AS (SELECT quantile_cont(epoch(application_date::TIMESTAMP) / 86400.0, 0.7) AS cut FROM f WHERE application_date IS NOT NULL),
st AS (SELECT {_SCALE_STATS} FROM f, c WHERE epoch(application_date::TIMESTAMP) / 86400.0 <= cut)
SELECT sk_id_curr, {_SCALE_COLS} FROM f, st"""


# --------------------------------------------------------------------------- scorecard metrics


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return _scorecard(spark, root).select(KEY, "target", "application_date", "probability", "credit_income_ratio")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of the scorecard probability against the default label."""
    counts = metrics.score_counts(_scored(spark, root), "probability", "target")
    return metrics.roc_auc(counts)


def _auc_sql(score: str, src: str, by: str = "") -> str:
    g = f"{by}, " if by else ""
    on = f"p.{by} = n.{by} AND " if by else ""
    return f"""(SELECT {g.replace(', ', '')}{', ' if by else ''}
        count(*) FILTER (WHERE target = 1) AS n_positive, count(*) FILTER (WHERE target <> 1) AS n_negative,
        (SELECT sum(CASE WHEN p.{score} > n.{score} THEN 1.0 WHEN p.{score} = n.{score} THEN 0.5 ELSE 0 END)
           FROM {src} p, {src} n WHERE {on}p.target = 1 AND n.target <> 1 AND p.{score} IS NOT NULL AND n.{score} IS NOT NULL)
        AS wins FROM {src} WHERE {score} IS NOT NULL)"""


ROC_AUC_SQL = f"""WITH {_Z_CTE}, s AS (SELECT * FROM card WHERE probability IS NOT NULL),
pos AS (SELECT probability FROM s WHERE target = 1), neg AS (SELECT probability FROM s WHERE target <> 1)
SELECT (SELECT count(*) FROM pos) AS n_positive, (SELECT count(*) FROM neg) AS n_negative,
       (SELECT sum(CASE WHEN p.probability > n.probability THEN 1.0 WHEN p.probability = n.probability THEN 0.5 ELSE 0 END)
        FROM pos p, neg n) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) AS roc_auc"""


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Step-sum average precision of the scorecard probability."""
    counts = metrics.score_counts(_scored(spark, root), "probability", "target")
    return metrics.average_precision(counts)


AVERAGE_PRECISION_SQL = f"""WITH {_Z_CTE}, s AS (SELECT * FROM card WHERE probability IS NOT NULL),
t AS (SELECT probability AS th, count(*) FILTER (WHERE target = 1) AS pos FROM s GROUP BY 1),
pr AS (SELECT th, pos, (SELECT count(*) FILTER (WHERE target = 1) FROM s WHERE probability >= th) AS tp,
              (SELECT count(*) FROM s WHERE probability >= th) AS k FROM t)
SELECT (SELECT count(*) FILTER (WHERE target = 1) FROM s) AS n_positive,
       sum(pos / (SELECT count(*) FILTER (WHERE target = 1) FROM s) * tp / k) AS average_precision FROM pr"""


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard against the plain credit-to-income ratio: AUC, average precision and AUC gain."""
    scored = _scored(spark, root)
    long = scored.select(
        KEY,
        "target",
        F.explode(
            F.array(
                F.struct(F.lit("scorecard").alias("model"), F.col("probability").alias("s")),
                F.struct(F.lit("credit_ratio").alias("model"), F.col("credit_income_ratio").alias("s")),
            )
        ).alias("m"),
    ).select(KEY, "target", "m.model", F.col("m.s").alias("s"))
    counts = metrics.score_counts(long, "s", "target", ["model"])
    auc = metrics.roc_auc(counts, ["model"])
    ap = metrics.average_precision(counts, ["model"]).select("model", "average_precision")
    out = auc.join(ap, "model").withColumn("n_scored", F.col("n_positive") + F.col("n_negative"))
    # Two rows, one per scorer.
    base = out.where(F.col("model") == "credit_ratio").select(F.col("roc_auc").alias("__base"))
    return out.crossJoin(F.broadcast(base)).select(
        "model", "n_scored", "roc_auc", "average_precision", (F.col("roc_auc") - F.col("__base")).alias("auc_gain")
    )


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number and mean of non-null scorecard probabilities in the late period."""
    late = splits.temporal_split(_scored(spark, root)).where(F.col("period") == "late")
    return late.agg(
        F.count("probability").alias("n_scored"), F.avg("probability").alias("mean_score")
    )


SCORE_SUMMARY_SQL = f"""WITH {_Z_CTE},
c AS (SELECT quantile_cont(epoch(application_date::TIMESTAMP) / 86400.0, 0.7) AS cut FROM base WHERE application_date IS NOT NULL)
SELECT count(probability) AS n_scored, avg(probability) AS mean_score FROM card, c
WHERE application_date IS NOT NULL AND epoch(application_date::TIMESTAMP) / 86400.0 > cut"""


def auc_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard ROC AUC and default rate in the early and late periods."""
    per = splits.temporal_split(_scored(spark, root))
    counts = metrics.score_counts(per, "probability", "target", ["period"])
    auc = metrics.roc_auc(counts, ["period"])
    return auc.select(
        "period",
        (F.col("n_positive") + F.col("n_negative")).alias("n_scored"),
        (F.col("n_positive") / (F.col("n_positive") + F.col("n_negative"))).alias("positive_rate"),
        "roc_auc",
    )


AUC_BY_PERIOD_SQL = f"""WITH {_Z_CTE},
c AS (SELECT quantile_cont(epoch(application_date::TIMESTAMP) / 86400.0, 0.7) AS cut FROM base WHERE application_date IS NOT NULL),
s AS (SELECT card.*, CASE WHEN epoch(application_date::TIMESTAMP) / 86400.0 <= cut THEN 'early' ELSE 'late' END AS period
      FROM card, c WHERE application_date IS NOT NULL AND probability IS NOT NULL),
agg AS (SELECT period, count(*) AS n_scored, count(*) FILTER (WHERE target = 1) AS npos,
               count(*) FILTER (WHERE target <> 1) AS nneg FROM s GROUP BY 1),
w AS (SELECT p.period, sum(CASE WHEN p.probability > n.probability THEN 1.0 WHEN p.probability = n.probability THEN 0.5 ELSE 0 END) AS wins
      FROM s p JOIN s n ON p.period = n.period AND p.target = 1 AND n.target <> 1 GROUP BY 1)
SELECT agg.period, n_scored, npos / n_scored AS positive_rate,
       CASE WHEN npos > 0 AND nneg > 0 THEN w.wins / (npos * nneg) END AS roc_auc
FROM agg LEFT JOIN w USING (period)"""


def _scorer_sql(model: str, score: str) -> str:
    return f"""SELECT '{model}' AS model, target, {score} AS s FROM card WHERE {score} IS NOT NULL"""


MODEL_COMPARISON_SQL = f"""WITH {_Z_CTE},
l AS ({_scorer_sql('scorecard', 'probability')} UNION ALL {_scorer_sql('credit_ratio', 'credit_income_ratio')}),
agg AS (SELECT model, count(*) AS n_scored, count(*) FILTER (WHERE target = 1) AS npos, count(*) FILTER (WHERE target <> 1) AS nneg
        FROM l GROUP BY 1),
w AS (SELECT p.model, sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0 END) AS wins
      FROM l p JOIN l n ON p.model = n.model AND p.target = 1 AND n.target <> 1 GROUP BY 1),
t AS (SELECT model, s, count(*) FILTER (WHERE target = 1) AS pos FROM l GROUP BY 1, 2),
pr AS (SELECT t.model, t.pos, (SELECT count(*) FILTER (WHERE target = 1) FROM l x WHERE x.model = t.model AND x.s >= t.s) AS tp,
              (SELECT count(*) FROM l x WHERE x.model = t.model AND x.s >= t.s) AS k FROM t),
ap AS (SELECT pr.model, sum(pr.pos / agg.npos * pr.tp / pr.k) AS average_precision FROM pr JOIN agg USING (model) GROUP BY 1),
auc AS (SELECT agg.model, n_scored, CASE WHEN npos > 0 AND nneg > 0 THEN w.wins / (npos * nneg) END AS roc_auc
        FROM agg LEFT JOIN w USING (model))
SELECT auc.model, n_scored, roc_auc, average_precision,
       roc_auc - (SELECT roc_auc FROM auc WHERE model = 'credit_ratio') AS auc_gain
FROM auc JOIN ap USING (model)"""


def scorecard_calibration(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Predicted against observed default rate per bin of scorecard probability.

    Bins are cut at the exact interpolated quantiles of the non-null
    probabilities (``bins`` equal shares; repeated edges merged) and are
    ``(e_j, e_j+1]``.  Per bin: applicants, mean probability, observed default
    rate and their gap - a monitoring table for whether the probabilities can
    be read as default rates.
    """
    from vantage.operators.cumulative import exact_quantiles, value_counts

    scored = _scored(spark, root).where(F.col("probability").isNotNull())
    qs = [i / bins for i in range(1, bins)]
    edges = exact_quantiles(
        value_counts(scored.withColumn("__g", F.lit(0)), ["__g"], "probability"), ["__g"], "probability", qs
    ).agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("edges"))
    # A single row of at most ``bins - 1`` edges.
    j = scored.crossJoin(F.broadcast(edges))
    b = F.size(F.filter(F.col("edges"), lambda e: e < F.col("probability")))
    out = j.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_applicants"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("target").cast("double")).alias("default_rate"),
    )
    return out.withColumn("gap", F.col("mean_probability") - F.col("default_rate")).withColumn(
        "bin", F.col("bin").cast("int")
    )


SCORECARD_CALIBRATION_SQL = f"""WITH {_Z_CTE},
s AS (SELECT * FROM card WHERE probability IS NOT NULL),
e AS (SELECT list_distinct(quantile_cont(probability, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS edges FROM s),
b AS (SELECT s.*, CAST(len(list_filter(e.edges, lambda x: x < s.probability)) AS INTEGER) AS bin FROM s, e)
SELECT bin, count(*) AS n_applicants, min(probability) AS min_probability, max(probability) AS max_probability,
       avg(probability) AS mean_probability, avg(CAST(target AS DOUBLE)) AS default_rate,
       avg(probability) - avg(CAST(target AS DOUBLE)) AS gap
FROM b GROUP BY bin"""
