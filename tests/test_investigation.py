import datetime as dt
import os
import random

import numpy as np
import pandas as pd
import pytest

from txnrisk.operators.explanations import explain_scores, typical_values
from txnrisk.operators.rings import account_rings
from txnrisk.operators.scoring import featurize_and_score, traverse
from txnrisk.sources.messages import parse_transaction_messages
from txnrisk.streaming import job
from txnrisk.streaming.predictions import read_predictions, write_predictions

START = dt.datetime(2026, 4, 1)
PAYMENTS = "nameOrig string, nameDest string, amount double, record_ts timestamp"


def _plain_rings(rows):
    """Rings by merging sets, one transaction after the other."""
    ring = {}
    named = [r for r in rows if r[0] and r[1]]
    for a, b, *_ in named:
        merged = ring.get(a, {a}) | ring.get(b, {b})
        ring.update(dict.fromkeys(merged, merged))
    out = set()
    for account, members in ring.items():
        own = [r for r in named if r[0] in members]
        amount = sum(r[2] for r in own if r[2] is not None and r[2] == r[2])
        times = [r[3] for r in own]
        out.add((account, min(members), len(members), len(own), round(amount, 6), min(times), max(times)))
    return out


def test_rings_equal_merged_sets(spark):
    draw = random.Random(3)
    pairs = [(f"N{draw.randrange(400)}", f"N{draw.randrange(400)}") for _ in range(170)]
    pairs += [(f"K{i:03d}", f"K{i + 1:03d}") for i in range(120)]            # a long chain
    pairs += [("hub", f"H{i}") for i in range(60)] + [("self", "self"), ("hub ", "Hub"), ("h​ub", "\U0001F600"), ("￮", "h​ub")]
    pairs += [(None, "hub"), ("hub", None), ("", "N1"), ("N2", "")] + pairs[:5]
    amounts = [None, float("nan"), 1.5, 10.0, -2.25]
    rows = [(a, b, amounts[i % 5], START + dt.timedelta(minutes=draw.randrange(10_000))) for i, (a, b) in enumerate(pairs)]
    found = account_rings(spark.createDataFrame(rows, PAYMENTS)).select(
        "account", "ring_id", "ring_accounts", "ring_transactions", "ring_amount", "ring_first_ts", "ring_last_ts").collect()
    assert len(found) == len({r["account"] for r in found})
    assert {(*r[:4], round(r[4], 6), *r[5:]) for r in found} == _plain_rings(rows)
    assert account_rings(spark.createDataFrame([(None, "a", 1.0, START)], PAYMENTS)).collect() == []


def test_typical_values_are_lower_medians(spark):
    rows = [(1.0, 5.0, None), (2.0, float("nan"), None), (3.0, 7.0, float("nan")), (10.0, None, None)]
    assert typical_values(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]) == {"a": 2.0, "b": 5.0, "c": None}


def test_explanations_equal_scoring_one_changed_input_at_a_time(spark, fixed_model):
    schema = ("msg_id long, step int, type string, amount double, oldbalanceOrg double, newbalanceOrig double, "
              "oldbalanceDest double, newbalanceDest double")
    rows = [(1, 5, "TRANSFER", 250000.0, 250000.0, 0.0, 0.0, 0.0), (2, 30, "PAYMENT", None, 10.0, 5.0, float("nan"), 1.0)]
    scored = featurize_and_score(spark.createDataFrame(rows, schema), fixed_model, route="arrow")
    typical = {c: 1.0 for c in fixed_model.feature_cols} | {"amount": 100.0, "hour_of_day": 5.0, "step": 0.0, "amount_to_balance_ratio": None}
    found = explain_scores(scored, fixed_model, typical).toPandas().set_index(["msg_id", "feature"])
    inputs = scored.toPandas().set_index("msg_id")
    x = inputs[list(fixed_model.feature_cols)].astype(float)
    assert len(found) == 2 * len(fixed_model.feature_cols)
    for (msg_id, feature), row in found.iterrows():
        changed = x.loc[[msg_id]].copy()
        changed[feature] = np.nan if typical[feature] is None else typical[feature]
        assert row["probability_if_typical"] == pytest.approx(traverse(fixed_model, changed.to_numpy())[0], abs=1e-12)
        assert row["fraud_probability"] == inputs.loc[msg_id, "fraud_probability"]
        assert row["value"] == x.loc[msg_id, feature] or pd.isna(row["value"]) and pd.isna(x.loc[msg_id, feature])
    assert (found["probability_if_typical"] != found["fraud_probability"]).any()


def test_each_transaction_is_published_once(spark, fixed_model, tmp_path):
    """Made-up messages that are landed twice or sent again, within a micro-batch, across them and after a restart."""
    def record(step):
        return f'{{"step": {step}, "type": "TRANSFER", "amount": 250000.0, "nameOrig": "C1"}}'.encode()

    files = [[(1, b"a", record(1)), (1, b"a", record(1)), (2, b"a", record(2)), (3, b"a", record(1)), (4, b"b", record(1)), (5, None, record(1))],
             [(6, b"a", record(2)), (7, b"a", record(3)), (8, b"", record(1)), (9, b"a", b"not json")],
             [(10, None, record(1)), (11, b"a", record(3)), (12, b"a", record(3) + b" "), (13, b"a", record(1))]]
    landing, topic = str(tmp_path / "landing"), str(tmp_path / "topic")

    def run(part):
        for i in part:
            rows = [(n, 0, n, START + dt.timedelta(minutes=n), key, value) for n, key, value in files[i]]
            spark.createDataFrame(rows, job.LANDED_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"chunk-{i}"))
        source = job.read_message_stream(spark, "parquet", {"maxFilesPerTrigger": "1"}, os.path.join(landing, "chunk-*"), job.LANDED_SCHEMA)
        job.await_all([write_predictions(source, fixed_model, topic, str(tmp_path / "checkpoint"), trigger={"availableNow": True})])

    run([0, 1])
    run([2])
    found = read_predictions(spark, topic).orderBy("msg_id").collect()
    assert [(r["msg_id"], r["msg_key"] and bytes(r["msg_key"])) for r in found] == [
        (1, b"a"), (2, b"a"), (4, b"b"), (5, None), (7, b"a"), (8, bytearray(b"")), (12, b"a")]
    assert all(r["record_ts"] == START + dt.timedelta(minutes=r["msg_id"]) and r["model_version"] == "7" for r in found)
    assert parse_transaction_messages(spark.read.parquet(os.path.join(landing, "chunk-*"))).count() == 14 - 1
