"""The scored store: one scoring pass, running totals that equal a recount, and a store that keeps up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from test_streaming import LANDED, _land, _record, _stream
from txnrisk.operators import reports, totals
from txnrisk.streaming import job

DRAIN = {"availableNow": True}


def same_rows(left, right):
    return left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def recount(scored):
    return totals.merged(totals.batch_sums(scored))


def test_totals_equal_a_recount_after_late_and_repeated_batches(spark, fixed_model, tmp_path, monkeypatch):
    monkeypatch.setattr(job, "FOLD_BATCHES", 2)
    landing, paths = str(tmp_path / "landing"), job.StreamPaths.under(str(tmp_path / "out"))
    _land(spark, landing, [[(1, _record(1, 250_000.0)), (200, _record(1, float("nan"), "PAYMENT"))], [(2, _record(2, 300_000.0))],
                           [(3, _record(3, 5.0)), (4, b"{}")]])
    assert job.scored_totals(spark, paths).count() == 0
    real = job.publish_folder

    def fail_once(frame, path, *more):
        if path.startswith(paths.sums) and path.endswith("=1"):
            monkeypatch.setattr(job, "publish_folder", real)
            raise RuntimeError("made-up failure after the rows were stored")
        real(frame, path, *more)

    monkeypatch.setattr(job, "publish_folder", fail_once)
    with pytest.raises(Exception, match="made-up failure"):
        job.run_stream_job(_stream(spark, landing), fixed_model, paths, trigger=DRAIN)
    stored = job.read_scored(spark, paths.scored)
    scored_at = stored.agg(F.max("processed_at")).first()[0]
    job.run_stream_job(_stream(spark, landing), fixed_model, paths, trigger=DRAIN)
    stored = job.read_scored(spark, paths.scored)
    assert stored.count() == 4 and os.path.exists(os.path.join(paths.totals, "upto=1"))
    # The batch that had been stored before the failure wasn't scored again.
    assert stored.where(F.col("processed_at") <= F.lit(scored_at)).count() == 3
    assert same_rows(job.scored_totals(spark, paths), recount(stored))


def test_messages_are_scored_once_for_all_sinks(spark, fixed_model, tmp_path):
    """A failed dead-letter sink repeats its own work only."""
    landing, paths = str(tmp_path / "landing"), job.StreamPaths.under(str(tmp_path / "out"))
    _land(spark, landing, [[(1, _record(1, 10.0)), (2, b"no record")]])

    def fail(batch, batch_id):
        raise RuntimeError("made-up sink failure for the test")

    with pytest.raises(Exception, match="made-up sink failure"):
        job.run_stream_job(_stream(spark, landing), fixed_model, paths, trigger=DRAIN, writers={"dead_letter_sink": fail})
    before = job.read_scored(spark, paths.scored).collect()
    job.run_stream_job(_stream(spark, landing), fixed_model, paths, trigger=DRAIN)
    assert job.read_scored(spark, paths.scored).collect() == before and len(before) == 1
    assert [r["value"] for r in job.read_dead_letters(spark, paths.dead_letters).collect()] == ["no record"]
    with pytest.raises(ValueError, match="checkpoint"):
        job.write_scored(_stream(spark, landing), fixed_model,
                         job.StreamPaths(**{**paths.__dict__, "checkpoints": str(tmp_path / "other")}))


def test_reports_from_totals_equal_reports_from_rows(spark, fixed_model):
    from txnrisk.schema import SCORED_SCHEMA

    at = dt.datetime(2026, 4, 1, 23, 59)
    made = [("TRANSFER", 10.0, 0.9, True, "HIGH"), ("TRANSFER", float("nan"), 0.6, True, "MEDIUM"), ("TRANSFER", None, 0.1, None, "LOW"),
            (None, 7.0, 0.7, True, "MEDIUM"), ("PAYMENT", None, 0.2, False, "LOW"), ("DEBIT", None, 0.95, True, "HIGH")]
    names = ["type", "amount", "fraud_probability", "fraud_flag", "risk_level"]
    rows = [{**dict.fromkeys(SCORED_SCHEMA.fieldNames()), "msg_id": i, "record_ts": at + dt.timedelta(minutes=i), **dict(zip(names, row))}
            for i, row in enumerate(made)]
    for kept in (rows, []):
        scored = spark.createDataFrame([tuple(r.values()) for r in kept], SCORED_SCHEMA)
        sums = recount(scored)
        for name in ("overview", "fraud_rate_by_type", "avg_exposure_by_type", "fraud_exposure_by_type", "risk_distribution"):
            expected = {tuple(r) for r in getattr(reports, name)(scored).collect()}
            found = {tuple(r) for r in getattr(totals, name)(sums).collect()}
            assert {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in found} == \
                {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in expected}, name


def test_the_store_keeps_up_with_the_landing_folder(spark, data_dir, tmp_path):
    from txnrisk.plans import reports as plans
    from txnrisk.plans.store import current_store

    for name in ("model_registry", "model_nodes"):
        spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))

    def land(ids, mode):
        spark.createDataFrame([(i, 0, i, dt.datetime(2026, 4, 1), b"C1", _record(1, 5.0)) for i in ids], LANDED) \
            .write.mode(mode).parquet(str(tmp_path / "payment_messages.parquet"))

    def rows():
        return plans.total_scored_rows(spark, str(tmp_path)).first()[0]

    land(range(5), "append")
    assert rows() == 5
    first = current_store(spark, str(tmp_path))
    assert current_store(spark, str(tmp_path)) == first
    land([5], "append")
    assert rows() == 6 and current_store(spark, str(tmp_path)) == first
    land([7, 8], "overwrite")  # the scored files are gone
    assert rows() == 2 and current_store(spark, str(tmp_path)) != first
    assert plans.latest_scored_rows(spark, str(tmp_path)).count() == 2
