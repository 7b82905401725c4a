import numpy as np
import pytest

from txnrisk.functions import stats
from txnrisk.operators import drift, evaluation
from txnrisk.operators.ordered import prefix_before


def _brute_auc(scores, labels):
    pos = scores[labels == 1]
    neg = scores[labels == 0]
    if len(pos) == 0 or len(neg) == 0:
        return None
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_prefix_sums_match_cumsum_across_ranges(spark):
    rng = np.random.default_rng(1)
    vals = np.unique(rng.normal(size=3000))
    w = rng.integers(1, 5, size=len(vals))
    df = spark.createDataFrame([(float(v), int(x)) for v, x in zip(vals, w)], "v double, w long")
    out = prefix_before(df, "v", {"below": ("sum", "w"), "mx": ("max", "w")}, ranges=7,
                        with_next=True).orderBy("v").collect()
    expected = np.concatenate([[0], np.cumsum(w)[:-1]])
    assert [r["below"] for r in out] == list(expected)
    running_max = [None] + list(np.maximum.accumulate(w)[:-1])
    assert [r["mx"] for r in out] == running_max
    assert [r["_next"] for r in out][:-1] == list(vals[1:]) and out[-1]["_next"] is None


def test_roc_auc_exact_with_ties(spark):
    rng = np.random.default_rng(7)
    scores = np.round(rng.random(800), 2)  # many ties
    labels = (rng.random(800) < scores * 0.5).astype(int)
    rows = [(float(s), int(y)) for s, y in zip(scores, labels)] + [(0.5, None), (0.5, 2)]
    df = spark.createDataFrame(rows, "fraud_probability double, isFraud int")
    got = evaluation.roc_auc(df).first()["auc_roc"]
    assert got == pytest.approx(_brute_auc(scores, labels), abs=1e-12)
    approx = evaluation.approx_roc_auc(df).first()["auc_roc"]
    assert abs(approx - got) <= 0.005
    one_class = spark.createDataFrame([(0.1, 0), (0.2, 0)], "fraud_probability double, isFraud int")
    assert evaluation.roc_auc(one_class).first()["auc_roc"] is None
    assert evaluation.approx_roc_auc(one_class).first()["auc_roc"] is None
    empty = one_class.limit(0)
    assert evaluation.approx_roc_auc(empty).first()["auc_roc"] is None


def test_confusion_and_sweep(spark):
    rows = [(0.6, 1), (0.4, 1), (0.7, 0), (0.2, 0), (0.5, 0), (0.9, None)]
    df = spark.createDataFrame(rows, "fraud_probability double, isFraud int")
    cm = evaluation.confusion_matrix(df).first().asDict()
    assert cm == {"tn": 2, "fp": 1, "fn": 1, "tp": 1}
    sweep = {r["threshold"]: r for r in evaluation.threshold_sweep(df).collect()}
    assert len(sweep) == 19 and sweep[0.5]["flagged"] == 2 and sweep[0.05]["tp"] == 2
    assert sweep[0.95]["precision"] == 0.0 and sweep[0.95]["f1"] == 0.0


def _np_ks(a, b):
    xs = np.union1d(a, b)
    fa = np.searchsorted(np.sort(a), xs, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), xs, side="right") / len(b)
    return np.abs(fa - fb).max()


def _np_wasserstein(a, b):
    xs = np.union1d(a, b)
    fa = np.searchsorted(np.sort(a), xs, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), xs, side="right") / len(b)
    return (np.abs(fa - fb)[:-1] * np.diff(xs)).sum() / max(np.std(a), 0.001)


def test_drift_statistics_match_numpy(spark):
    rng = np.random.default_rng(3)
    a = np.round(rng.normal(0, 1, 400), 3)
    b = np.round(rng.normal(0.3, 1.2, 300), 3)
    ca = rng.integers(0, 3, 400)
    cb = rng.integers(0, 3, 300)
    ref = spark.createDataFrame([(float(x), int(c), None) for x, c in zip(a, ca)] + [(float("nan"), None, 1)],
                                "x double, c int, isFraud int")
    cur = spark.createDataFrame([(float(x), int(c)) for x, c in zip(b, cb)], "x double, c int")
    res = {r["column_name"]: r for r in drift.test_results(drift.drop_labels(ref), cur, ["x", "c"]).collect()}
    assert res["x"]["ks_statistic"] == pytest.approx(_np_ks(a, b), abs=1e-12)
    assert res["x"]["wasserstein_statistic"] == pytest.approx(_np_wasserstein(a, b), rel=1e-9)
    n, m = 400, 300
    assert res["x"]["ks_p"] == pytest.approx(stats.kolmogorov_q(np.sqrt(n * m / (n + m)) * _np_ks(a, b)))
    counts_a = np.bincount(ca, minlength=3)
    counts_b = np.bincount(cb, minlength=3)
    expected = counts_a * m / n
    chi = ((counts_b - expected) ** 2 / expected).sum()
    assert res["c"]["chi_statistic"] == pytest.approx(chi, rel=1e-9)
    p, q = counts_a / n, counts_b / m
    mid = (p + q) / 2
    js = np.sqrt((np.sum(p * np.log(p / mid)) + np.sum(q * np.log(q / mid))) / 2)
    assert res["c"]["js_statistic"] == pytest.approx(js, rel=1e-9)
    approx = {r["column_name"]: r["statistic"] for r in drift.approx_ks(ref, cur, ["x", "c"]).collect()}
    assert abs(approx["x"] - _np_ks(a, b)) <= 0.01


def test_table_never_drifts_from_itself(spark):
    rng = np.random.default_rng(5)
    df = spark.createDataFrame([(float(x), int(c)) for x, c in zip(rng.normal(size=2000), rng.integers(0, 2, 2000))],
                               "x double, c int")
    res = drift.test_results(df, df, ["x", "c"])
    per_col = drift.detect_drift(res, 2000, ["x", "c"]).collect()
    assert [r["column_name"] for r in per_col] == ["x", "c"]
    assert not any(r["drift"] for r in per_col)
    assert all(r["statistic"] == pytest.approx(0.0, abs=1e-12) for r in per_col)
    verdict = drift.dataset_drift(drift.detect_drift(res, 2000, ["x", "c"])).first()
    assert verdict["dataset_drift"] is False and verdict["columns"] == 2


def test_drift_with_an_empty_side_has_no_statistic(spark):
    full = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    holed = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0)], "x double, y double")
    for ref, cur in ((full, holed), (holed, full)):
        res = drift.test_results(ref, cur, ["x", "y"])
        for test in (drift.ks_drift, drift.wasserstein_drift, drift.chi_square_drift, drift.proportion_drift,
                     drift.jensen_shannon_drift):
            row = {r["column_name"]: r for r in test(res).collect()}.get("x")
            assert row is None or (row["statistic"], row["p_value"], row["drift"]) == (None, None, False)
        for size in (3, 5000):
            got = {r["column_name"]: r for r in drift.detect_drift(res, size, ["x", "y"]).collect()}
            assert got["x"]["statistic"] is None and got["x"]["drift"] is False
            assert got["y"]["statistic"] is not None


def test_infinite_values_do_not_drift_from_themselves(spark):
    rows = [(float(v),) for v in (1, 2, 3, 4, 5, 6, 7)] + [(float("inf"),), (float("-inf"),)]
    df = spark.createDataFrame(rows, "x double")
    res = drift.test_results(df, df, ["x"])
    for size in (9, 5000):
        row = drift.detect_drift(res, size, ["x"]).first()
        assert row["statistic"] == 0.0 and row["drift"] is False


def test_tail_helpers():
    assert stats.kolmogorov_q(0.0) == 1.0
    assert stats.kolmogorov_q(1.36) == pytest.approx(0.0494, abs=5e-4)
    assert stats.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert stats.chi2_sf(9.487729036781154, 4) == pytest.approx(0.05, abs=1e-9)
    assert stats.normal_two_sided(1.959963984540054) == pytest.approx(0.05, abs=1e-12)
    assert stats.chi2_sf(float("inf"), 2) == 0.0


def test_each_week_has_its_own_drift_results(spark):
    """A week gets what a comparison of that week alone gives, also for values that only another week has."""
    ref = spark.createDataFrame([(float(i % 50), i % 2) for i in range(1500)], "x double, c int")
    weeks = {"2026-04-06": [(float(i % 50), 1) for i in range(300)], "2026-04-13": [(float(i % 80) + 9, 2) for i in range(200)],
             "2026-04-20": [(None, None)]}
    live = spark.createDataFrame([(w, *row) for w, rows in weeks.items() for row in rows], "week string, x double, c int")
    names = [f"{w} {c}" for w in weeks for c in ("x", "c")]
    counts = drift.value_counts_by_week(ref, live, ["x", "c"], list(weeks))
    found = {r["column_name"]: tuple(r)[1:] for r in drift.detect_drift(drift.counted_results(counts, names, 5), 1500, names).collect()}
    for week in weeks:
        alone = drift.detect_drift(drift.test_results(ref, live.where(f"week = '{week}'"), ["x", "c"], 5), 1500, ["x", "c"])
        for r in alone.collect():
            for value, expected in zip(found[f"{week} {r['column_name']}"], tuple(r)[1:], strict=True):
                assert value == (pytest.approx(expected, rel=1e-12, abs=1e-12) if isinstance(expected, float) else expected)
