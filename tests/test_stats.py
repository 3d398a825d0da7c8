"""Drift statistics and ranking metrics against hand-computed values.

Values and labels are made up for the tests.
"""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vantage.functions.stats import chi2_sf_values
from vantage.operators import cumulative, drift


def frame(spark, ref, cur):
    rows = [("reference", float(v)) for v in ref] + [("current", float(v)) for v in cur]
    return spark.createDataFrame(rows, "period string, x double")


def counts_from_shares(spark, ref_counts, cur_counts):
    rows = [("x", float(i), r, c) for i, (r, c) in enumerate(zip(ref_counts, cur_counts))]
    return spark.createDataFrame(rows, "feature string, value double, n_ref long, n_cur long")


def test_ks_and_wasserstein(spark):
    f = frame(spark, [1, 2, 2, 3, 5], [2, 3, 4, 6])
    counts = drift.count_table(f, ["x"])
    ks = drift.ks(counts).first()
    assert ks.ks_statistic == pytest.approx(0.35)
    w = drift.wasserstein(counts, drift.reference_sd(f, ["x"])).first()
    assert w.distance == pytest.approx(1.15)
    assert w.normed == pytest.approx(0.847791, abs=1e-6)


def test_js_chi_square_and_psi_from_counts(spark):
    counts = counts_from_shares(spark, [50, 30, 20], [20, 30, 50])
    assert drift.jensen_shannon(counts).first().distance == pytest.approx(0.257710, abs=1e-6)
    chi = drift.chi_square(counts).first()
    assert chi.statistic == pytest.approx(63.0)
    assert chi.p_value == pytest.approx(math.exp(-63.0 / 2), rel=1e-6)
    ref = [0] * 50 + [1] * 30 + [2] * 20
    f = frame(spark, ref, [0] * 20 + [1] * 30 + [2] * 50)
    edges = drift.psi_edges(drift.count_table(f, ["x"])).first().edges
    expected = sorted(set(np.quantile(np.array(ref, dtype=float), [i / 10 for i in range(1, 10)]).tolist()))
    assert edges == pytest.approx(expected)


def test_psi_hand_value(spark):
    bins = spark.createDataFrame([("x", 0, 50, 20), ("x", 1, 30, 30), ("x", 2, 20, 50)], "feature string, bin int, n_ref long, n_cur long")
    edges = spark.createDataFrame([("x", [1.0, 2.0])], "feature string, edges array<double>")
    r = drift.psi_from_bins(bins, edges, "n_ref", "n_cur").first()
    assert r.psi == pytest.approx(0.549774, abs=1e-6) and r.n_bins == 3


@pytest.mark.parametrize("size", [1000, 1001])
def test_each_column_gets_the_score_of_its_test(spark, size):
    rng = np.random.default_rng(6)
    draw = lambda n, shift: [(float(rng.normal(shift)), float(rng.integers(0, 4 + shift) > 2) * 2 + float(rng.integers(2)), float(rng.random() < 0.3 + shift / 9)) for _ in range(n)]
    rows = [("reference", *r) for r in draw(size, 0)] + [("current", *r) for r in draw(300, 1)]
    f = spark.createDataFrame(rows, "period string, many double, few double, two double")
    names = ["many", "few", "two"]
    counts, sd = drift.count_table(f, names), drift.reference_sd(f, names)
    got = {r.feature: r for r in drift.by_column(counts, sd).collect()}
    of = lambda table, column: {r.feature: (r[column], r.drifted) for r in table.collect()}
    if size <= 1000:
        expected = {
            "many": ("ks", of(drift.ks(counts), "p_value")), "few": ("chisquare", of(drift.chi_square(counts), "p_value")),
            "two": ("z", of(drift.z_test(counts), "p_value")),
        }
    else:
        js = of(drift.jensen_shannon(counts), "distance")
        expected = {"many": ("wasserstein", of(drift.wasserstein(counts, sd), "normed")), "few": ("jensenshannon", js), "two": ("jensenshannon", js)}
    for name, (method, found) in expected.items():
        assert (got[name].method, got[name].drifted) == (method, found[name][1])
        assert got[name].score == pytest.approx(found[name][0], rel=1e-12)


def test_unseen_current_value_gives_zero_p(spark):
    counts = counts_from_shares(spark, [10, 10, 0], [5, 5, 1])
    assert drift.chi_square(counts).first().p_value == 0.0


def test_z_test(spark):
    f = frame(spark, [0] * 50 + [1] * 50, [0] * 30 + [1] * 70)
    r = drift.z_test(drift.count_table(f, ["x"])).first()
    assert r.z == pytest.approx(2.886751, abs=1e-6)
    assert r.p_value == pytest.approx(math.erfc(2.886751 / math.sqrt(2)), rel=1e-5)


def test_chi2_tail_matches_closed_forms():
    x = np.array([0.5, 3.0, 10.0, 63.0])
    assert np.allclose(chi2_sf_values(x, np.full(4, 2.0)), np.exp(-x / 2), rtol=1e-9)
    assert np.allclose(chi2_sf_values(x, np.full(4, 1.0)), [math.erfc(math.sqrt(v / 2)) for v in x], rtol=1e-7)


def test_bucketed_running_sums_equal_single_pass(spark):
    rng = np.random.default_rng(3)
    rows = [(g, float(v), int(n)) for g in ("a", "b") for v, n in zip(rng.normal(size=400), rng.integers(1, 5, 400))]
    rows.append(("a", 0.0, 5000))  # one heavy value
    df = spark.createDataFrame(rows, "g string, v double, n long").groupBy("g", "v").agg(F.sum("n").alias("n"))
    single = cumulative.running_totals(df, ["g"], "v", ["n"], next_value=True)
    bucketed = cumulative.running_totals(df, ["g"], "v", ["n"], buckets=7, next_value=True)
    key = lambda r: (r.g, r.v)
    assert sorted(map(tuple, single.collect()), key=lambda t: (t[0], t[1])) == sorted(
        map(tuple, bucketed.select(*single.columns).collect()), key=lambda t: (t[0], t[1])
    )
    del key


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    vals = np.round(rng.normal(size=501), 2)
    df = spark.createDataFrame([("a", float(v)) for v in vals], "g string, v double")
    counts = cumulative.value_counts(df, ["g"], "v")
    qs = [0.1, 0.25, 0.5, 0.7, 0.9]
    got = {r.q: r.quantile for r in cumulative.exact_quantiles(counts, ["g"], "v", qs, buckets=5).collect()}
    for q in qs:
        assert got[q] == pytest.approx(float(np.quantile(vals, q)))


def test_a_null_group_has_sums_and_quantiles_like_any_other(spark):
    rows = [(g, float(v), 1) for g in ("a", None) for v in range(20)]
    counts = spark.createDataFrame(rows, "g string, value double, n long")
    for buckets in (None, 5):
        medians = {r["g"]: r["quantile"] for r in cumulative.exact_quantiles(counts, ["g"], "value", [0.5], buckets=buckets).collect()}
        assert medians == {"a": 9.5, None: 9.5}
        sums = cumulative.running_totals(counts, ["g"], "value", ["n"], buckets=buckets).collect()
        assert sorted((str(r["g"]), r["n_before"]) for r in sums) == sorted((str(g), int(v)) for g, v, _ in rows)


def test_chi_square_tail_holds_for_very_many_degrees_of_freedom():
    assert abs(chi2_sf_values(np.array([1e8]), np.array([1e8]))[0] - 0.5) < 1e-3
