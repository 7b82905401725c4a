import os

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import training
from txnrisk.operators.evaluation import roc_auc
from txnrisk.plans import training as training_plan
from txnrisk.schema import MONEY_FIELDS
from txnrisk.sources.model_store import bundle_from_rows, load_bundle


def test_trained_model_is_published_and_scores_like_mllib(spark, data_dir, tmp_path):
    out = str(tmp_path / "run")
    run = training_plan.training_run(spark, data_dir, out, n_trees=5).first()
    published = load_bundle(spark.read.parquet(os.path.join(out, "registry")), spark.read.parquet(os.path.join(out, "model_nodes")),
                            version=run["model_version"])
    assert published.n_trees == 5 and published.base_score == 0.5
    assert training.read_holdout(spark, os.path.join(out, "holdout")).count() == run["n_test"]
    found = training_plan.published_model_parity(spark, data_dir, n_trees=5).first()
    assert found["rows"] == found["agreeing_rows"] == run["n_test"] and found["agreeing_share"] == 1.0


def test_training_rows_are_dealt_out_evenly(spark, monkeypatch):
    """A table stored in one part is still trained on by all cores, in tasks of bounded size."""
    class Given:
        def __init__(self, stages):
            pass

        def fit(self, data):
            return data

    monkeypatch.setattr(training, "Pipeline", Given)
    monkeypatch.setattr(training, "ROWS_PER_TASK", 500)
    rows = spark.range(4000, numPartitions=1).select(F.col("id").cast("double").alias("amount"), (F.col("id") % 9 == 0).cast("int").alias("isFraud"))
    sizes = [r["count"] for r in training.fit(rows, ["amount"], 8.0).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and len(sizes) % spark.sparkContext.defaultParallelism == 0 and max(sizes) <= 520


def test_odd_inputs_score_alike_once_published(spark, tmp_path):
    """Missing, NaN and infinite values, values beyond 32-bit floats, and values next to thresholds."""
    odd = [None, float("nan"), float("inf"), float("-inf"), 1e300, -1e300, 16777217.0, 16777216.0, 16777218.0, 0.1, -1e15, -2e15]
    rows = [(i, "TRANSFER" if i % 3 else "PAYMENT", i, odd[i % 12], float(i % 7), odd[i * 5 % 11], 0.1 * (i % 4), odd[i * 7 % 12],
             int(i % 12 in (0, 2, 5, 6, 10) or i % 7 == 3)) for i in range(1200)]
    frame = spark.createDataFrame(rows, "line_no long, type string, step int, " + ", ".join(f"{c} double" for c in MONEY_FIELDS)
                                  + ", isFraud int")
    from txnrisk.functions.features import with_features

    featured = with_features(frame, ["TRANSFER", "PAYMENT"])
    model = training.fit(featured, training_plan.FEATURE_ORDER, 1.0, n_trees=8)
    model.write().save(str(tmp_path / "model"))
    nodes = training.export_tree_nodes(spark, model, str(tmp_path / "model"), training_plan.FEATURE_ORDER, 1).collect()
    published = bundle_from_rows({"model_version": 1, "stage": "candidate", "base_score": 0.5,
                                  "feature_cols": training_plan.FEATURE_ORDER, "type_codes": ["TRANSFER", "PAYMENT"]}, nodes)
    fitted = training.predict_proba(model, featured, training_plan.FEATURE_ORDER, "p_fitted")
    assert roc_auc(fitted, "p_fitted").first()[0] > 0.95  # the odd values matter
    assert training.parity(fitted, published).first()["agreeing_share"] == 1.0


@pytest.mark.parametrize("drifted", [False, True])
def test_retraining_follows_the_drift_verdict(spark, data_dir, monkeypatch, drifted):
    verdict = spark.createDataFrame([(0.6 if drifted else 0.1, drifted)], "share_of_drifted_columns double, dataset_drift boolean")
    monkeypatch.setattr(training_plan, "dataset_drift_verdict", lambda *_: verdict)
    found = training_plan.retrain_on_drift(spark, data_dir, n_trees=3).first()
    assert found["dataset_drift"] == drifted and (found["model_version"] is not None) == drifted
    if drifted:
        live = training_plan.stream_rows(spark, data_dir).where("isFraud IN (0, 1)").select("msg_id").distinct().count()
        n = live + training_plan.ledger(spark, data_dir).count()
        assert (found["n_train"] + found["n_test"], found["n_test"]) == (n, -(-n // 5)) and found["auc_roc"] > 0.5
