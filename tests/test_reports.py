import datetime as dt

from pyspark.sql import functions as F
import pytest

from txnrisk.operators import reports
from txnrisk.schema import SCORED_SCHEMA


def _scored(spark):
    base = dt.datetime(2026, 4, 1, 12, 0, 0)
    rows = []
    specs = [  # type, amount, p, model, rule, flag, level, isFraud
        ("TRANSFER", 300000.0, 0.9, True, True, True, "HIGH", 1),
        ("TRANSFER", float("nan"), 0.2, False, True, True, "HIGH", 0),
        ("CASH_OUT", None, 0.6, True, False, True, "MEDIUM", 1),
        ("CASH_OUT", 100.0, 0.1, False, None, None, "LOW", 0),
        ("PAYMENT", 50.0, 1.0, True, False, True, "HIGH", None),
        (None, 10.0, 0.0, False, False, False, "LOW", 0),
        ("transfer", 7.0, 0.3, False, False, False, "LOW", 0),
    ]
    for i, (t, amt, p, m, r, f, lvl, y) in enumerate(specs):
        rows.append((i, base + dt.timedelta(minutes=i % 3), i % 4, t, amt, "C", 1.0, 0.0, "D", 0.0, 0.0, y, 0,
                     True, True, 1.0, i % 24, True, 1, p, m, r, "x", f, lvl, base))
    # Copies of one row stay copies.
    rows.append(rows[0])
    return spark.createDataFrame(rows, SCORED_SCHEMA)


def test_headline_aggregates(spark):
    df = _scored(spark)
    o = reports.overview(df).first()
    assert o["total_indexed"] == 8 and o["throughput"] == 8
    assert o["flagged"] == 5
    assert o["capital_at_risk"] == pytest.approx(300000.0 * 2 + 50.0)
    assert o["threat_share"] == pytest.approx(5 / 8)
    e = reports.overview(df.limit(0)).first()
    assert e["total_indexed"] == 0 and e["capital_at_risk"] == 0.0 and e["risk_band"] is None


def test_grouped_reports_match_pandas(spark):
    df = _scored(spark)
    pdf = df.toPandas()
    by_type = {r["type"]: r for r in reports.fraud_rate_by_type(df).collect()}
    for t, g in pdf[pdf["type"].notna()].groupby("type"):
        f = g["fraud_flag"].fillna(False).astype(bool)
        assert by_type[t]["txs"] == int(g["amount"].notna().sum())
        assert by_type[t]["frauds"] == int(f.sum())
    overlap = {r["category"]: r["rows"] for r in reports.detector_overlap(df).collect()}
    assert overlap == {"Both": 2, "Rule Only": 1, "Model Only": 2}
    hist = reports.score_histogram(df).collect()
    by_bin = {r["bin"]: r["rows"] for r in hist}
    assert len(hist) == 50 and sum(by_bin.values()) == 8
    assert by_bin[49] == 1 and by_bin[45] == 2 and by_bin[0] == 1
    badges = {r["badge"]: r["rows"] for r in reports.alert_badge_counts(df).collect()}
    assert badges == {"HIGH": 3, "MED": 1, "LOW": 1}
    assert int(pdf["fraud_flag"].fillna(False).astype(bool).sum()) == 5


def test_top_k_and_sampling(spark):
    df = _scored(spark)
    top = reports.latest(df, 3).collect()
    assert [r["record_ts"] for r in top] == sorted([r["record_ts"] for r in top], reverse=True)
    assert len(reports.alerts(df, 30).collect()) == 5
    assert reports.sample_points(df, 1000).count() == 8
    s1 = [r["msg_id"] for r in reports.sample_points(df, 4).collect()]
    s2 = [r["msg_id"] for r in reports.sample_points(df.repartition(3), 4).collect()]
    assert s1 == s2
    assert reports.explorer(df, [], None).count() == 0


def test_report_formatting(spark):
    rows = [(1, dt.datetime(2026, 4, 1, 7, 5, 9), 1234.565, 0.12345), (2, dt.datetime(2026, 4, 1, 0, 0, 0), float("nan"), 1.0)]
    df = spark.createDataFrame(rows, "msg_id bigint, record_ts timestamp, amount double, fraud_probability double")
    got = {r["msg_id"]: r for r in reports.format_report_fields(df).collect()}
    assert got[1]["amount_whole"] == "$1,235" and got[1]["time_text"] == "07:05:09"
    # 0.12345 is stored as 0.123450000000000004..., so it rounds up.
    assert got[1]["probability_text"] == "0.1235"
    assert got[1]["percent_text"] == "12.3%"
    assert got[2]["amount_text"] is None and got[2]["percent_text"] == "100.0%"


def test_cut_top_k_equals_plain_top_k(spark):
    rows = [(i, dt.datetime(2026, 4, 1) + dt.timedelta(seconds=(i * 7919) % 5000), float(i), i % 3 == 0, 1.0)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "msg_id bigint, record_ts timestamp, amount double, fraud_flag boolean, "
                                     "oldbalanceOrg double")
    cut = [r["msg_id"] for r in reports.latest(df, 40).collect()]
    plain = [r["msg_id"] for r in df.orderBy(F.col("record_ts").desc(), F.col("msg_id").desc()).limit(40).collect()]
    assert cut == plain
    sample = [r["msg_id"] for r in reports.sample_points(df, 25).collect()]
    import hashlib
    expected = sorted(range(3000), key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))[:25]
    assert sample == expected


def test_approximate_quantiles_stay_within_rank_error(spark):
    import math

    import numpy as np

    rng = np.random.default_rng(11)
    ps = np.round(rng.beta(0.5, 3.0, 5000), 4)  # ties on purpose
    types = rng.choice(["A", "B", None], 5000, p=[0.7, 0.25, 0.05])
    df = spark.createDataFrame([(None if t is None else str(t), float(p)) for t, p in zip(types, ps)],
                               "type string, fraud_probability double")
    for r in reports.approx_score_quantiles(df).collect():
        vals = np.sort(ps[types == r["type"]] if r["type"] is not None else ps[[t is None for t in types]])
        n = len(vals)
        assert r["rows"] == n
        for q, got in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            target = math.ceil(q * n)
            ranks = np.nonzero(vals == got)[0] + 1
            assert len(ranks) > 0 and np.min(np.abs(ranks - target)) <= 0.01 * n
