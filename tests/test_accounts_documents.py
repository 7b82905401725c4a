import datetime as dt

import pandas as pd
import pytest

from txnrisk.operators.accounts import velocity
from txnrisk.schema import SCORED_SCHEMA
from txnrisk.sources.documents import document_writer, read_documents


def test_documents_read_back_as_written(spark, tmp_path):
    """Made-up rows with values that text forms easily lose."""
    names = SCORED_SCHEMA.fieldNames()
    text = "a \n\t\u2028\u0001 \U0001F600 \\ \" NaN null  "
    odd = [float("nan"), float("inf"), float("-inf"), 0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, None]
    rows = [{**dict.fromkeys(names), "msg_id": i, "record_ts": dt.datetime(2026, 4, 1, 23, 59, 59, 123456 + i), "amount": value,
             "nameOrig": text if i % 2 else "", "rule_triggered": "None", "fraud_flag": None if i % 3 else True} for i, value in enumerate(odd)]
    scored = spark.createDataFrame([tuple(r.values()) for r in rows + rows[:1]], SCORED_SCHEMA)
    path = str(tmp_path / "documents")
    assert read_documents(spark, SCORED_SCHEMA, path).count() == 0
    write = document_writer(path)
    write(scored, 0)
    write(scored, 0)  # run again after a failure
    found = read_documents(spark, SCORED_SCHEMA, path)
    assert found.count() == 9 and found.exceptAll(scored).count() == 0 and scored.exceptAll(found).count() == 0


def test_velocity_equals_pandas(spark):
    start, names = dt.datetime(2026, 4, 1, 22, 30), ["C1", "C1", "C1", None, "", "c1"]
    amounts = [1.5, None, float("nan"), float("inf"), -3.0, 10.0, 0.0]
    rows = [(names[i % 6], start + dt.timedelta(minutes=37 * (i * i % 91)), amounts[i % 7]) for i in range(400)]
    found = velocity(spark.createDataFrame(rows, "nameOrig string, record_ts timestamp, amount double")).toPandas()
    frame = pd.DataFrame(rows, columns=["name", "at", "amount"])
    frame["name"] = frame["name"].fillna("<null>")
    frame["amount"] = frame["amount"].where(frame["amount"].abs() < float("inf"), 0.0)
    days = frame.groupby("name")["at"].agg(lambda at: at.dt.date.nunique())
    hours = frame.groupby(["name", frame["at"].dt.floor("h")])["amount"].agg(["size", "sum"])
    assert len(found) == len(hours)
    for r in found.itertuples():
        name = "<null>" if pd.isna(r.nameOrig) else r.nameOrig
        size, total = hours.loc[(name, r.hour_start)]
        mean = (frame["name"] == name).sum() / days[name]
        assert (r.transactions, r.daily_mean_transactions, r.transactions_ratio) == pytest.approx((size, mean, size / mean))
        mean = frame.loc[frame["name"] == name, "amount"].sum() / days[name]
        assert r.amount == pytest.approx(total) and (pd.isna(r.amount_ratio) if mean <= 0 else r.amount_ratio == pytest.approx(total / mean))
