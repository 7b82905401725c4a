import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.operators.scoring import score_transactions, traverse
from txnrisk.schema import TRANSACTION_SCHEMA

# step, type, amount, sender old, sender new, recipient old, recipient new -> p, model, rule, risk
CASES = [
    ("ordinary", 1, "PAYMENT", 500.0, 2000.0, 1500.0, 0.0, 0.0, 0.119203, False, False, "LOW"),
    ("both", 10, "TRANSFER", 250000.0, 250000.0, 0.0, 0.0, 0.0, 0.867036, True, True, "HIGH"),
    ("model only", 10, "CASH_OUT", 50000.0, 50000.0, 0.0, 100.0, 100.0, 0.777300, True, False, "MEDIUM"),
    ("rule only", 10, "TRANSFER", 300000.0, 0.0, 0.0, 0.0, 0.0, 0.294215, False, True, "HIGH"),
    ("at the limit", 10, "TRANSFER", 200000.0, 0.0, 0.0, 0.0, 0.0, 0.294215, False, False, "LOW"),
    ("credited", 10, "CASH_OUT", 250000.0, 250000.0, 0.0, 0.0, 250000.0, 0.468791, False, False, "LOW"),
    ("hour wraps", 24, "TRANSFER", 250000.0, 250000.0, 0.0, 0.0, 0.0, 0.904651, True, True, "HIGH"),
    ("unknown type", 10, "WIRE", 250000.0, 250000.0, 0.0, 0.0, 0.0, 0.201813, False, False, "LOW"),
]


def _frame(spark, cases):
    rows = [(c[1], c[2], c[3], "C1", c[4], c[5], "C2", c[6], c[7], 0, 0) for c in cases]
    df = spark.createDataFrame(rows, TRANSACTION_SCHEMA)
    return df.withColumn("case", F.element_at(F.array(*[F.lit(c[0]) for c in cases]),
                                              F.monotonically_increasing_id().cast("int") + 1))


@pytest.mark.parametrize("route", ["expression", "arrow"])
def test_decision_boundaries(spark, fixed_model, route):
    rows = [(c[0], c[1], c[2], c[3], "C1", c[4], c[5], "C2", c[6], c[7], 0, 0) for c in CASES]
    df = spark.createDataFrame(rows, "case string, " + TRANSACTION_SCHEMA.simpleString()[7:-1].replace(":", " "))
    got = {r["case"]: r for r in score_transactions(df, fixed_model, route=route).collect()}
    for case in CASES:
        r = got[case[0]]
        assert r["fraud_probability"] == pytest.approx(case[8], abs=1e-6), case[0]
        assert r["model_flag"] is case[9], case[0]
        assert r["rule_engine_flag"] is case[10], case[0]
        assert r["risk_level"] == case[11], case[0]
        expected_reason = ("Large logical transfer with zeroed origin and unchanged destination."
                           if case[10] else "None")
        assert r["rule_triggered"] == expected_reason


def test_null_rule_keeps_flag_unknown(spark, fixed_model):
    # Null balances make the rule unknown; the model alone says no.
    df = spark.createDataFrame([(10, "TRANSFER", 250000.0, "C1", 250000.0, None, "C2", 0.0, 0.0, 0, 0)],
                               TRANSACTION_SCHEMA)
    r = score_transactions(df, fixed_model).first()
    assert r["rule_engine_flag"] is None
    assert r["rule_triggered"] == "None"
    assert r["risk_level"] in ("LOW", "MEDIUM", "HIGH")
    if not r["model_flag"]:
        assert r["fraud_flag"] is None and r["risk_level"] == "LOW"


def test_routes_agree_on_odd_inputs(spark, fixed_model):
    odd = [
        (1, "TRANSFER", float("nan"), "C1", -1.0, 0.0, "C2", 0.0, -0.0, None, None),
        (-1, "CASH_OUT", float("inf"), "C1", None, None, "C2", None, None, 1, 0),
        (None, None, None, None, None, None, None, None, None, None, None),
        (2147483647, "transfer", 1e308, "C1", 0.0, 0.0, "C2", float("nan"), float("nan"), 0, 0),
    ]
    df = spark.createDataFrame(odd, TRANSACTION_SCHEMA).withColumn("id", F.monotonically_increasing_id())
    a = {r["id"]: r["fraud_probability"] for r in score_transactions(df, fixed_model, route="arrow").collect()}
    e = {r["id"]: r["fraud_probability"] for r in score_transactions(df, fixed_model, route="expression").collect()}
    assert a.keys() == e.keys()
    for k in a:
        assert a[k] == pytest.approx(e[k], abs=1e-15)
        assert 0.0 < a[k] < 1.0


def test_float32_rounding_at_threshold(fixed_model):
    # 100000.001 rounds to float32 100000.0, which is not below the threshold.
    x = np.full((2, 11), 0.0)
    x[:, 0] = [99999.99, 100000.001]
    x[:, 9] = 0.0
    p = traverse(fixed_model, x)
    margin_low = -2.5 - 1.0 + (-0.5) + 0.0
    assert p[0] == pytest.approx(1 / (1 + math.exp(-margin_low)))
    assert p[1] != p[0]
