"""Jobs without a SQL statement, checked against brute force on the odd tables."""

import numpy as np
import pandas as pd
import pytest

from vantage import schemas
from vantage.plans import monitoring, profiling, scorecard


@pytest.fixture(scope="module")
def rc(spark, odd):
    return monitoring.reference_and_current(spark, odd).toPandas()


def test_psi_matches_numpy(spark, odd, rc):
    got = monitoring.drift_psi(spark, odd).toPandas().set_index("feature")
    ref = rc[rc.period == "reference"]
    cur = rc[rc.period == "current"]
    for f in schemas.FEATURES:
        a = ref[f].astype(float).to_numpy()
        b = cur[f].astype(float).to_numpy()
        edges = np.unique(np.quantile(a, [i / 10 for i in range(1, 10)]))
        ra = np.maximum(np.bincount(np.searchsorted(edges, a, "left"), minlength=len(edges) + 1) / len(a), 1e-4)
        rb = np.maximum(np.bincount(np.searchsorted(edges, b, "left"), minlength=len(edges) + 1) / len(b), 1e-4)
        assert got.loc[f, "psi"] == pytest.approx(float(np.sum((rb - ra) * np.log(rb / ra))), abs=1e-9)
        assert got.loc[f, "n_bins"] == len(edges) + 1


def test_approx_ks_within_bound(spark, odd):
    exact = monitoring.drift_ks(spark, odd).toPandas().set_index("feature")
    est = monitoring.approx_drift_ks(spark, odd).toPandas().set_index("feature")
    assert (est.ks_estimate - exact.ks_statistic).abs().max() <= 0.01


def test_approx_quartiles_rank_error(spark, odd, rc):
    got = monitoring.approx_feature_quartiles(spark, odd).toPandas()
    for r in got.itertuples():
        vals = rc[rc.period == r.period][r.feature].astype(float).to_numpy()
        n = len(vals)
        assert r.n == n
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert v in set(vals)
            assert (vals < v).sum() <= q * n + 0.001 * n
            assert (vals <= v).sum() >= q * n - 0.001 * n


def test_approx_distinct_within_five_percent(spark, odd):
    got = profiling.approx_distinct_values(spark, odd).toPandas()
    for g in schemas.GROUPS:
        df = pd.read_parquet(f"{odd}/{g.table}.parquet")
        for r in got[got.table_name == g.table].itertuples():
            d = df[r.column_name].dropna().nunique()
            assert r.n_rows == len(df)
            assert abs(r.approx_distinct - d) <= 0.05 * d


def test_approx_temporal_split_rank_error(spark, odd):
    got = scorecard.approx_temporal_split(spark, odd).toPandas()
    exact = scorecard.temporal_split(spark, odd).toPandas().set_index("sk_id_curr")
    dates = pd.to_datetime(got.application_date)
    early = dates[got.period.values == "early"]
    cut = early.max()
    n = len(dates)
    assert (dates < cut).sum() <= 0.7 * n + 0.001 * n
    assert (dates <= cut).sum() >= 0.7 * n - 0.001 * n
    assert set(got.sk_id_curr) == set(exact.index)


def test_drift_choice_and_verdict(spark, odd):
    per = monitoring.drift_by_column(spark, odd).toPandas()
    assert len(per) == 15
    assert set(per.method) <= {"ks", "chisquare", "z", "wasserstein", "jensenshannon"}
    verdict = monitoring.dataset_drift(spark, odd).first()
    assert verdict.n_features == 15 and verdict.n_drifted == int(per.drifted.sum())
    assert verdict.dataset_drift == (verdict.share_drifted >= 0.5)


def test_dataset_profile_counts(spark, odd):
    raw = monitoring.reference_and_current_frame(spark, odd).toPandas()
    got = monitoring.dataset_profile(spark, odd).toPandas().set_index("period")
    for period, part in raw.groupby("period"):
        feats = part[schemas.FEATURES]
        row = got.loc[period]
        assert row.n_rows == len(part)
        assert row.missing_cells == int(feats.isna().sum().sum())
        assert row.rows_with_missing == int(feats.isna().any(axis=1).sum())
        assert row.duplicated_rows == len(feats) - len(feats.astype(object).where(feats.notna(), None).drop_duplicates())
        assert row.constant_columns == int((feats.nunique(dropna=True) == 1).sum())


def test_correlations_match_pandas(spark, odd, rc):
    got = monitoring.feature_correlations(spark, odd).toPandas()
    assert len(got) == 2 * 105
    for period, part in rc.groupby("period"):
        feats = part[schemas.FEATURES].astype(float)
        pear = feats.corr(method="pearson")
        spear = feats.rank(method="average").corr(method="pearson")
        for r in got[got.period == period].itertuples():
            for value, ref in ((r.pearson, pear.loc[r.feature_a, r.feature_b]), (r.spearman, spear.loc[r.feature_a, r.feature_b])):
                if pd.isna(ref):
                    assert value is None or pd.isna(value)
                else:
                    assert value == pytest.approx(ref, abs=1e-9)


def test_monthly_psi_matches_numpy(spark, odd):
    got = monitoring.monthly_psi_trend(spark, odd).toPandas()
    frame = monitoring.reference_and_current_frame(spark, odd).toPandas()
    frame[schemas.FEATURES] = frame[schemas.FEATURES].fillna(0)
    ref = frame[frame.period == "reference"]
    cur = frame[frame.period == "current"].copy()
    cur["month_end"] = pd.to_datetime(cur.application_date) + pd.offsets.MonthEnd(0)
    months = sorted(cur.month_end.unique())
    assert len(got) == len(months) * 15
    for r in got.itertuples():
        part = cur[cur.month_end == pd.Timestamp(r.month_end)]
        a = ref[r.feature].astype(float).to_numpy()
        b = part[r.feature].astype(float).to_numpy()
        edges = np.unique(np.quantile(a, [i / 10 for i in range(1, 10)]))
        ra = np.maximum(np.bincount(np.searchsorted(edges, a, "left"), minlength=len(edges) + 1) / len(a), 1e-4)
        rb = np.maximum(np.bincount(np.searchsorted(edges, b, "left"), minlength=len(edges) + 1) / len(b), 1e-4)
        assert r.n_rows == len(part)
        assert r.psi == pytest.approx(float(np.sum((rb - ra) * np.log(rb / ra))), abs=1e-9)


def test_report_versions_replace_only_themselves(spark, odd, scratch):
    inputs = monitoring.DriftInputs(spark, odd)
    reports = f"{scratch}/reports"
    monitoring.write_drift_report(spark, inputs, "v1", reports)
    monitoring.write_drift_report(spark, inputs, "v2", reports)
    monitoring.write_drift_report(spark, inputs, "v1", reports)
    per = spark.read.parquet(f"{reports}/drift_by_column")
    counts = {r.version: r["count"] for r in per.groupBy("version").count().collect()}
    assert counts == {"v1": 15, "v2": 15}
    for name in monitoring.REPORT_TABLES:
        versions = {r.version for r in spark.read.parquet(f"{reports}/{name}").select("version").distinct().collect()}
        assert versions == {"v1", "v2"}
    verdict = monitoring.read_report(spark, "dataset_drift", "v1", reports).first()
    assert verdict.n_features == 15
