"""Training, evaluation and scoring jobs.

Rows come from the point-in-time labelled training set; applicants go to the
training or held-out part by the seeded stratified split.  Models are saved as
``PipelineModel`` folders under the working folder, and every training run
appends its parameters and metrics to a runs table.
"""

from __future__ import annotations

import datetime
import itertools
import json
import math
import random
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage import schemas
from vantage.operators import asof, metrics, models, splits
from vantage.plans.retrieval import NOW, entity_table, labelled_training_set
from vantage.session import materialize, work_dir
from vantage.sources import tables
from vantage.sources.batches import BatchTable

KEY = schemas.KEY
FEATURES = schemas.FEATURES

#: The boosted-tree search grid: 5 x 4 x 4 x 4 x 3 x 3 = 2,880 points.
GRID = {
    "max_depth": [3, 4, 5, 6, 8],
    "learning_rate": [0.01, 0.03, 0.05, 0.1],
    "n_estimators": [200, 400, 600, 800],
    "subsample": [0.7, 0.8, 0.9, 1.0],
    "colsample": [0.6, 0.8, 1.0],
    "min_child_weight": [1, 3, 5],
}

#: Default boosted-tree settings: 100 trees of depth 6, learning rate 0.3, full sampling, 256 bins.
DEFAULT_TREES = {"max_depth": 6, "learning_rate": 0.3, "n_estimators": 100, "subsample": 1.0, "colsample": 1.0,
                 "min_child_weight": 1}


def _model_path(spark: SparkSession, *name: str) -> str:
    return work_dir(spark, "models", *name)


def split_rows(spark: SparkSession, root: str, as_of: str = "2025-07-01 00:00:00", seed: int = 42):
    """(train, valid): labelled rows with ``label``, split by applicant, both written once."""
    def build():
        rows = labelled_training_set(spark, root, as_of)
        split = splits.stratified_split(entity_table(spark, root).select(KEY, "target"), seed=seed).select(KEY, "split")
        return rows.join(split, KEY).withColumn(models.LABEL, F.col("target").cast("double"))

    both = materialize(build())
    return both.where(F.col("split") == "train"), both.where(F.col("split") == "valid")


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Labelled training rows as a zero-filled 15-feature vector and a double label."""
    return models.feature_matrix(labelled_training_set(spark, root))


def held_out_metrics(scored: DataFrame) -> tuple[float | None, float | None]:
    counts = metrics.score_counts(scored, "probability", models.LABEL)
    auc = metrics.roc_auc(counts).first()["roc_auc"]
    ap = metrics.average_precision(counts).first()["average_precision"]
    return auc, ap


#: Training rows that one task may hold; more rows than this on every core are split further.
ROWS_PER_TASK = 4_000_000


def gathered(train: DataFrame, rows: int) -> DataFrame:
    """``train`` in no more parts than there are cores, unless these would get too large.

    A fit passes over its rows hundreds of times, and each time every part sends
    its own statistics of all tree nodes: many small parts cost more than the rows.
    """
    return train.coalesce(max(train.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK)))


def fit_logistic(train: DataFrame):
    """Balanced-weight logistic model on standardised features; returns (model, n_train)."""
    n_neg, n_pos = models.class_balance(train)
    n = n_neg + n_pos
    w_pos = n / (2 * n_pos) if n_pos else 0.0
    w_neg = n / (2 * n_neg) if n_neg else 0.0
    stats = models.fit_scaling(train, FEATURES)
    weighted = models.with_weights(gathered(train, n), w_pos, w_neg)
    return models.logistic_pipeline(stats, FEATURES, n).fit(weighted), n


def fit_trees(train: DataFrame, params: dict, seed: int = 42):
    """Boosted trees with positives weighted negatives / max(positives, 1)."""
    n_neg, n_pos = models.class_balance(train)
    weighted = models.with_weights(gathered(train, n_neg + n_pos), n_neg / max(n_pos, 1), 1.0)
    pipe = models.tree_pipeline(
        FEATURES,
        max_depth=params["max_depth"],
        n_trees=params["n_estimators"],
        step=params["learning_rate"],
        subsample=params["subsample"],
        colsample=params["colsample"],
        min_child=params["min_child_weight"],
        seed=seed,
    )
    return pipe.fit(weighted)


def save_baseline(spark: SparkSession, root: str) -> str:
    """Fit the baseline on the training part and save it in a folder of its own, which is returned."""
    path = f"{_model_path(spark, 'baselines')}/{uuid.uuid4().hex}"
    fit_logistic(split_rows(spark, root)[0])[0].write().save(path)
    return path


def logistic_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Class-weighted L2 logistic baseline on standardised features, with held-out ROC AUC."""
    train, valid = split_rows(spark, root)
    model, n_train = fit_logistic(train)
    model.write().overwrite().save(_model_path(spark, "logistic_baseline"))
    lr = model.stages[-1]
    auc, _ = held_out_metrics(models.probability(model, valid))
    n_valid = valid.count()
    row = (n_train, n_valid, len(FEATURES), float(lr.intercept), [float(c) for c in lr.coefficients], auc)
    return spark.createDataFrame(
        [row],
        "n_train bigint, n_valid bigint, n_features int, intercept double, coefficients array<double>, roc_auc_valid double",
    )


def boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees with default settings and up-weighted positives, with held-out AUC and AP."""
    train, valid = split_rows(spark, root)
    model = fit_trees(train, DEFAULT_TREES)
    model.write().overwrite().save(_model_path(spark, "boosted_trees"))
    auc, ap = held_out_metrics(models.probability(model, valid))
    return spark.createDataFrame(
        [(DEFAULT_TREES["n_estimators"], DEFAULT_TREES["max_depth"], auc, ap)],
        "n_trees int, max_depth int, roc_auc_valid double, average_precision_valid double",
    )


def grid_points() -> list[dict]:
    keys = list(GRID)
    return [dict(zip(keys, values)) for values in itertools.product(*[GRID[k] for k in keys])]


def draw_candidates(n: int = 30, seed: int = 42) -> list[dict]:
    """``n`` distinct grid points drawn with ``seed``, numbered from 1 in draw order."""
    points = grid_points()
    return [points[i] for i in random.Random(seed).sample(range(len(points)), n)]


def search(
    spark: SparkSession,
    train: DataFrame,
    folds: DataFrame,
    candidates: list[dict],
    k: int = 5,
    parallelism: int = 4,
) -> list[dict]:
    """Mean and deviation of held-out-fold ROC AUC per candidate; fits run as concurrent Spark jobs."""
    with_fold = materialize(train.join(folds.select(KEY, "fold"), KEY))

    def one(job):
        ci, fold = job
        fit_rows = with_fold.where(F.col("fold") != fold)
        held = with_fold.where(F.col("fold") == fold)
        model = fit_trees(fit_rows, candidates[ci])
        auc, _ = held_out_metrics(models.probability(model, held))
        return ci, fold, auc

    jobs = [(ci, f) for ci in range(len(candidates)) for f in range(k)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(one, jobs))
    table = []
    for ci, cand in enumerate(candidates):
        aucs = [a for c, _, a in results if c == ci and a is not None]
        mean = sum(aucs) / len(aucs) if aucs else None
        std = math.sqrt(sum((a - mean) ** 2 for a in aucs) / len(aucs)) if aucs else None
        table.append({"candidate": ci + 1, **cand, "mean_auc": mean, "std_auc": std})
    order = sorted(table, key=lambda r: (-(r["mean_auc"] if r["mean_auc"] is not None else -1), r["candidate"]))
    for rank, r in enumerate(order, start=1):
        r["rank"] = rank
    return table


CANDIDATE_SCHEMA = (
    "candidate int, max_depth int, learning_rate double, n_estimators int, subsample double, colsample double, "
    "min_child_weight int, mean_auc double, std_auc double, rank int"
)


def random_search(
    spark: SparkSession, root: str, n_candidates: int = 30, k: int = 5, seed: int = 42, parallelism: int = 4
) -> DataFrame:
    """Seeded random search over the boosted-tree grid by mean ROC AUC over stratified folds.

    The best candidate is refitted on all training rows and saved; the
    candidate table is written beside the models.
    """
    train, _ = split_rows(spark, root, seed=seed)
    folds = splits.stratified_folds(entity_table(spark, root).select(KEY, "target"), k=k, seed=seed)
    candidates = draw_candidates(n_candidates, seed)
    table = search(spark, train, folds, candidates, k, parallelism)
    best = min(table, key=lambda r: r["rank"])
    fit_trees(train, best).write().overwrite().save(_model_path(spark, "random_search_best"))
    cols = [c.split()[0] for c in CANDIDATE_SCHEMA.split(", ")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in table], CANDIDATE_SCHEMA)
    df.write.mode("overwrite").parquet(work_dir(spark, "runs", "random_search_candidates"))
    return df


def train_models(
    spark: SparkSession,
    root: str,
    as_of: str = "2025-07-01 00:00:00",
    candidates: list[dict] | None = None,
    k: int = 5,
    seed: int = 42,
    parallelism: int = 4,
) -> DataFrame:
    """Baseline and boosted trees on the labelled rows as of a moment, evaluated on the held-out fifth.

    The trees' settings are the best of ``candidates`` (by default 30 drawn from
    the grid) over ``k`` folds of the training part; a single candidate needs no
    search.  Both models are saved in folders of their own and recorded in the
    table of runs, where :func:`model_in_use` finds the trees for scoring.
    """
    train, valid = split_rows(spark, root, as_of, seed)
    n_train, n_valid = train.count(), valid.count()
    candidates = candidates or draw_candidates(seed=seed)
    settings = candidates[0]
    if len(candidates) > 1:
        folds = splits.stratified_folds(entity_table(spark, root).select(KEY, "target"), k=k, seed=seed)
        settings = candidates[min(search(spark, train, folds, candidates, k, parallelism), key=lambda r: r["rank"])["candidate"] - 1]
    run, recorded = uuid.uuid4().hex, datetime.datetime.now(datetime.timezone.utc)
    rows, first = [], None
    for name, model in (("baseline", fit_logistic(train)[0]), ("boosted", fit_trees(train, settings, seed))):
        auc, ap = held_out_metrics(models.probability(model, valid))
        first = auc if name == "baseline" else first
        gain = auc - first if auc is not None and first is not None else None
        path = f"{_model_path(spark, 'runs')}/{run}/{name}"
        model.write().save(path)
        used = json.dumps({"as_of": as_of, "seed": seed, "folds": k, "candidates": len(candidates), **(settings if name == "boosted" else {})})
        rows.append((run, recorded, root, name, path, used, auc, ap, gain, n_train, n_valid))
    _runs(spark).append(spark.createDataFrame(rows, RUN_SCHEMA))
    return spark.createDataFrame([(r[3], *r[6:]) for r in rows], RESULT_SCHEMA)


RESULT_SCHEMA = "model string, roc_auc double, average_precision double, auc_gain double, n_train bigint, n_valid bigint"
RUN_SCHEMA = "run string, recorded_at timestamp, source string, model string, path string, settings string, " + RESULT_SCHEMA.split(", ", 1)[1]


def _runs(spark: SparkSession) -> BatchTable:
    return BatchTable(spark, work_dir(spark, "runs", "training"))


def training_runs(spark: SparkSession) -> DataFrame:
    """Every recorded training run: a row for each model with its folder, settings and held-out metrics."""
    return _runs(spark).read() if _runs(spark).latest() else spark.createDataFrame([], RUN_SCHEMA)


def model_in_use(spark: SparkSession, root: str) -> str:
    """The folder of the boosted trees that the newest training run over ``root`` saved."""
    mine = training_runs(spark).where((F.col("source") == root) & (F.col("model") == "boosted"))
    newest = mine.orderBy(F.col("recorded_at").desc()).first()
    if newest is None:
        raise LookupError(f"no training run over {root} is recorded")
    return newest["path"]


def features_now(spark: SparkSession, root: str, ids: DataFrame, now: str = NOW) -> DataFrame:
    return asof.features_at(tables.histories(spark, root), now, ids)


def score_batch(spark: SparkSession, root: str, model_path: str, now: str = NOW) -> DataFrame:
    """Probability of default and 0/1 score for requested applicants, from features as of ``now``.

    ``model_path`` holds a saved model, such as the one of :func:`model_in_use`;
    a missing one fails the job.
    """
    model = PipelineModel.load(model_path)
    ids = asof.distinct_ids(tables.score_requests(spark, root))
    feats = features_now(spark, root, ids, now)
    return models.probability(model, feats).select(KEY, "probability", "score")


def score_drift(spark: SparkSession, root: str, model_path: str) -> DataFrame:
    """Mean scores per period and the KS statistic between the periods' probabilities."""
    from vantage.operators import drift
    from vantage.plans.monitoring import reference_and_current

    model = PipelineModel.load(model_path)
    scored = models.probability(model, reference_and_current(spark, root)).select("period", "probability")
    scored = materialize(scored)
    counts = scored.groupBy(F.lit("probability").alias("feature"), F.col("probability").alias("value")).agg(
        F.count_if(F.col("period") == drift.REFERENCE).alias("n_ref"),
        F.count_if(F.col("period") == drift.CURRENT).alias("n_cur"),
    )
    ks = drift.ks(counts).select("ks_statistic")
    means = scored.agg(
        F.count_if(F.col("period") == drift.REFERENCE).alias("n_reference"),
        F.count_if(F.col("period") == drift.CURRENT).alias("n_current"),
        F.avg(F.when(F.col("period") == drift.REFERENCE, F.col("probability"))).alias("mean_reference"),
        F.avg(F.when(F.col("period") == drift.CURRENT, F.col("probability"))).alias("mean_current"),
    )
    return means.crossJoin(ks)


def retrain_when_drifted(spark: SparkSession, root: str, now: str = NOW, **search_args) -> DataFrame:
    """Run the training job only when the drift trigger flags a feature; report what happened.

    The new model is then the one that :func:`model_in_use` finds.
    """
    from vantage.plans.monitoring import retrain_trigger

    n = retrain_trigger(spark, root).agg(F.count_if("retrain").alias("n")).first()["n"]
    auc = None
    if n > 0:
        res = train_models(spark, root, as_of=now, **search_args)
        auc = res.where(F.col("model") == "boosted").first()["roc_auc"]
    return spark.createDataFrame([(int(n), n > 0, auc)], "n_triggered int, retrained boolean, roc_auc double")


def monitor_batch(spark: SparkSession, root: str, model_path: str, now: str = NOW, version: str = "latest_batch") -> DataFrame:
    """Score the late slice, write its scores, rewrite the drift report as ``version``, summarise."""
    from vantage.plans.monitoring import DriftInputs, write_drift_report
    from vantage.operators import drift

    model = PipelineModel.load(model_path)
    d = DriftInputs(spark, root, now)
    current = d.filled.where(F.col("period") == drift.CURRENT)
    scored = models.probability(model, current).select(KEY, "probability", "score")
    scored.write.mode("overwrite").parquet(work_dir(spark, "scores", version))
    written = spark.read.parquet(work_dir(spark, "scores", version))
    summary = written.agg(F.count(F.lit(1)).alias("n_scored"), F.avg("probability").alias("mean_score"))
    verdict = write_drift_report(spark, d, version).select("n_drifted", "share_drifted", "dataset_drift")
    return summary.crossJoin(verdict).select(
        F.lit(version).alias("version"), "n_scored", "mean_score", "n_drifted", "share_drifted", "dataset_drift"
    )


__all__ = [
    "feature_matrix",
    "logistic_baseline",
    "boosted_trees",
    "random_search",
    "train_models",
    "score_batch",
    "score_drift",
    "retrain_when_drifted",
    "monitor_batch",
]
