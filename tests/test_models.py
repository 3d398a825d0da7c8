"""Models judged by outcome on a constructed exclusive-or label.

Features and labels are random numbers made up for the tests.
"""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from vantage.plans import training


def test_candidate_draw_is_seeded_and_distinct():
    a = training.draw_candidates(30, 42)
    assert a == training.draw_candidates(30, 42)
    assert len({tuple(sorted(c.items())) for c in a}) == 30
    assert len(training.grid_points()) == 2880


def test_score_batch_laws(spark, data_dir, scratch):
    from vantage.operators import asof
    from vantage.plans.retrieval import NOW
    from vantage.sources import tables

    root = f"{data_dir}/sf0.001"
    train, _ = training.split_rows(spark, root)
    training.fit_logistic(train)[0].write().save(f"{scratch}/model")
    scored = training.score_batch(spark, root, f"{scratch}/model")
    rows = scored.collect()
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert all(r.score == int(r.probability > 0.5) for r in rows)
    ids = asof.distinct_ids(tables.score_requests(spark, root))
    expected = asof.features_at(tables.histories(spark, root), NOW, ids).select("sk_id_curr").distinct()
    assert {r.sk_id_curr for r in rows} == {r.sk_id_curr for r in expected.collect()}
    with pytest.raises(Exception, match="no-such-model"):
        training.score_batch(spark, root, f"{scratch}/no-such-model")


def test_training_run_is_recorded_and_its_trees_are_used(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    with pytest.raises(LookupError):
        training.model_in_use(spark, "/no/such/tables")
    small = dict(training.DEFAULT_TREES, n_estimators=3, max_depth=2)
    before = training.training_runs(spark).count()
    found = {r.model: r for r in training.train_models(spark, root, candidates=[small, dict(small, max_depth=1)], k=2).collect()}
    assert set(found) == {"baseline", "boosted"} and found["baseline"].auc_gain == 0.0
    assert found["boosted"].auc_gain == pytest.approx(found["boosted"].roc_auc - found["baseline"].roc_auc)
    runs = training.training_runs(spark)
    assert runs.count() == before + 2
    path = training.model_in_use(spark, root)
    assert len(PipelineModel.load(path).stages[-1].trees) == 3

    # a drift signal trains anew, and its trees take over; without one nothing happens
    from vantage.plans import monitoring

    signal = lambda *flags: lambda *_: spark.createDataFrame([(f,) for f in flags], "retrain boolean")
    monkeypatch.setattr(monitoring, "retrain_trigger", signal(False, False))
    assert tuple(training.retrain_when_drifted(spark, root).first()) == (0, False, None)
    assert training.model_in_use(spark, root) == path
    monkeypatch.setattr(monitoring, "retrain_trigger", signal(True, False))
    row = training.retrain_when_drifted(spark, root, candidates=[small]).first()
    assert row.n_triggered == 1 and row.retrained and 0 <= row.roc_auc <= 1
    assert training.model_in_use(spark, root) != path
