"""Training plans: split, class weight, fit, holdout scoring and the recorded training run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.features import with_features
from txnrisk.functions.rows import one_row
from txnrisk.operators import evaluation, training
from txnrisk.operators.models import apply_type_mapping, fit_type_mapping, type_code_list
from txnrisk.plans.common import ledger, registry, stream_rows
from txnrisk.plans.drift import dataset_drift_verdict
from txnrisk.schema import FEATURE_COLUMNS, MONEY_FIELDS
from txnrisk.sources.model_store import load_bundle
from txnrisk.sources.workspace import scratch_path, write_once

FEATURE_ORDER = list(MONEY_FIELDS) + list(FEATURE_COLUMNS)


def stratified_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Split the history and write its test part, features and label, as the holdout table."""
    split, _ = _training_frame(spark, root)
    training.write_holdout(split.filter(F.col("part") == "test"), scratch_path(spark, "holdout"), FEATURE_ORDER)
    return split.select("line_no", "isFraud", "part")


def class_weight(spark: SparkSession, root: str) -> DataFrame:
    return training.class_weight(training.stratified_split(ledger(spark, root)))


def _training_frame(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """History with features, type codes learned in order of first appearance, and the split."""
    history = write_once(ledger(spark, root), "typed-ledger")
    mapping = write_once(fit_type_mapping(history), "type-mapping")
    return _split_frame(history, mapping), mapping


def _split_frame(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Typed transactions with features and their part, 'train' or 'test'.

    A missing type has no code, as in a published model.
    """
    coded = apply_type_mapping(with_features(rows, []), mapping)
    coded = coded.withColumn("type_encoded", F.when(F.col("type").isNotNull(), F.col("type_encoded")).otherwise(-1))
    return write_once(training.stratified_split(coded), "split")


def _fit_and_score(split: DataFrame, n_trees: int = 100):
    """The fitted model, the scored test part and the class weight of the train part."""
    weight = training.class_weight(split).first()["scale_pos_weight"]
    model = training.fit(split.filter(F.col("part") == "train"), FEATURE_ORDER, weight, n_trees=n_trees)
    return model, training.predict_proba(model, split.filter(F.col("part") == "test"), FEATURE_ORDER), weight


def score_holdout_with_trained_model(spark: SparkSession, root: str) -> DataFrame:
    _, scored_test, _ = _fit_and_score(_training_frame(spark, root)[0])
    return scored_test.select("line_no", "isFraud", "fraud_probability")


def train_and_publish(split: DataFrame, mapping: DataFrame, version: int, out_dir: str,
                      n_trees: int = 100) -> tuple[DataFrame, DataFrame]:
    """Train on the rows of ``split``, measure on its test part, and publish under ``out_dir``.

    Writes the holdout table (line_no, features, label), the fitted model
    with its feature order and type codes, a runs record with the
    parameters and metrics, and a registry row for the new version. Returns
    that record and the test part as the fitted model scores it.
    """
    spark = split.sparkSession
    model, scored_test, weight = _fit_and_score(split, n_trees)
    scored_test = write_once(scored_test, "scored-holdout")
    training.write_holdout(split.filter(F.col("part") == "test"), os.path.join(out_dir, "holdout"), FEATURE_ORDER)
    model_path = os.path.join(out_dir, "models", f"v{version}")
    pipeline_path = os.path.join(model_path, "pipeline")
    model.write().save(pipeline_path)
    training.export_tree_nodes(spark, model, pipeline_path, FEATURE_ORDER, version) \
        .write.mode("append").parquet(os.path.join(out_dir, "model_nodes"))
    codes = type_code_list(mapping)
    codes.select(F.array(*[F.lit(c) for c in FEATURE_ORDER]).alias("feature_cols"), "type_codes") \
        .write.json(os.path.join(model_path, "feature_config"))
    mapping.write.parquet(os.path.join(model_path, "type_mapping"))
    metrics = evaluation.evaluation_summary(scored_test)
    counts = split.agg(F.count_if(F.col("part") == "train").alias("n_train"),
                       F.count_if(F.col("part") == "test").alias("n_test"))
    run = one_row(counts, metrics).select(
        F.lit(version).alias("model_version"), "n_train", "n_test", F.lit(weight).cast("double").alias("scale_pos_weight"),
        F.coalesce("auc_roc", F.lit(0.0)).alias("auc_roc"), "precision", "recall", "f1")
    run = write_once(run, "training-run")
    run.withColumns({"n_estimators": F.lit(n_trees), "max_depth": F.lit(6), "random_state": F.lit(42)}) \
        .write.mode("append").parquet(os.path.join(out_dir, "runs"))
    # Registry row in the same layout as the published registry; the node table
    # above makes the new version scorable by the stream job (base_score 0.5:
    # the MLlib margin is carried by the exported leaves).
    codes.select(
        F.lit(version).alias("model_version"), F.lit("txn-risk-gbt").alias("model_name"),
        F.lit("candidate").alias("stage"), F.current_timestamp().alias("created_at"),
        F.lit(n_trees).alias("n_trees"), F.lit(6).alias("max_depth"), F.lit(0.3).alias("learning_rate"),
        F.lit(0.5).alias("base_score"), F.lit(float(weight or 1.0)).alias("scale_pos_weight"),
        F.array(*[F.lit(c) for c in FEATURE_ORDER]).alias("feature_cols"), "type_codes",
        F.lit(model_path).alias("notes"),
    ).write.mode("append").parquet(os.path.join(out_dir, "registry"))
    return run, scored_test


def next_version(spark: SparkSession, root: str) -> int:
    return int(registry(spark, root).agg(F.max("model_version")).first()[0] or 0) + 1


def training_run(spark: SparkSession, root: str, out_dir: str, n_trees: int = 100) -> DataFrame:
    """Train on the labelled history and publish the new version under ``out_dir``; returns the run's record."""
    return train_and_publish(*_training_frame(spark, root), next_version(spark, root), out_dir, n_trees)[0]


def train_fraud_model(spark: SparkSession, root: str) -> DataFrame:
    return training_run(spark, root, scratch_path(spark, "training-run"))


def published_model_parity(spark: SparkSession, root: str, n_trees: int = 100) -> DataFrame:
    """On how many holdout rows a model trained here scores the same once it is published and read back.

    Publishing must not change a model, so anything below all rows means
    that the stream job would score differently from what was evaluated.
    """
    out_dir = scratch_path(spark, "training-run")
    run, fitted = train_and_publish(*_training_frame(spark, root), next_version(spark, root), out_dir, n_trees)
    published = load_bundle(spark.read.parquet(os.path.join(out_dir, "registry")),
                            spark.read.parquet(os.path.join(out_dir, "model_nodes")), version=run.first()["model_version"])
    return training.parity(fitted.withColumnRenamed("fraud_probability", "p_fitted"), published)


def retrain_on_drift(spark: SparkSession, root: str, n_trees: int = 100) -> DataFrame:
    """Check the live stream for drift and, if the data set has drifted, train on history and stream together.

    The new version is published like any other. Labelled messages of the
    stream count once each, however often they landed. Without drift nothing
    is trained and the run's columns are null.
    """
    verdict = write_once(dataset_drift_verdict(spark, root).select("share_of_drifted_columns", "dataset_drift"), "drift-verdict")
    run_columns = ["model_version", "n_train", "n_test", "auc_roc", "precision", "recall", "f1"]
    if not verdict.first()["dataset_drift"]:
        kinds = ["int", "bigint", "bigint", *["double"] * 4]
        return verdict.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in zip(run_columns, kinds)])
    history = write_once(ledger(spark, root), "typed-ledger")
    live = stream_rows(spark, root).where("isFraud IN (0, 1)").dropDuplicates(["msg_id"])
    # Messages get numbers of their own below the history's line numbers.
    numbered = live.withColumn("line_no", -1 - F.col("msg_id")).select(history.columns)
    mapping = write_once(fit_type_mapping(history), "type-mapping")
    run, _ = train_and_publish(_split_frame(history.unionByName(numbered), mapping), mapping, next_version(spark, root),
                               scratch_path(spark, "training-run"), n_trees)
    return one_row(verdict, run.select(*run_columns))


def _split_sql() -> str:
    from txnrisk.plans.ledger import _ACCEPTED_LEDGER_SQL

    return _ACCEPTED_LEDGER_SQL + r""", counts AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE isFraud = 1) AS n1 FROM accepted
), quotas AS (
  SELECT n, n1, (n + 4) // 5 AS n_test, (2 * ((n + 4) // 5) * n1 + n) // (2 * n) AS k1 FROM counts
), ranked AS (
  SELECT line_no, isFraud, CASE WHEN isFraud = 1 THEN 1 ELSE 0 END AS cls,
         row_number() OVER (PARTITION BY CASE WHEN isFraud = 1 THEN 1 ELSE 0 END
                            ORDER BY md5('42:' || CAST(line_no AS VARCHAR)), line_no) AS rk
  FROM accepted
)
SELECT line_no, isFraud,
       CASE WHEN rk <= CASE WHEN cls = 1 THEN k1 ELSE n_test - k1 END THEN 'test' ELSE 'train' END AS part
FROM ranked, quotas"""


# Reference SQL (DuckDB) for the 80/20 stratified split with a test share of one fifth.
STRATIFIED_SPLIT_SQL = _split_sql()


# Reference SQL (DuckDB): negatives over positives among the train rows of the split.
CLASS_WEIGHT_SQL = """
WITH split AS (""" + STRATIFIED_SPLIT_SQL + """)
SELECT count(*) FILTER (WHERE coalesce(isFraud, 0) <> 1) AS negatives,
       count(*) FILTER (WHERE isFraud = 1) AS positives,
       CASE WHEN count(*) FILTER (WHERE isFraud = 1) > 0 THEN
         count(*) FILTER (WHERE coalesce(isFraud, 0) <> 1) / CAST(count(*) FILTER (WHERE isFraud = 1) AS DOUBLE) END
         AS scale_pos_weight
FROM split WHERE part = 'train'"""
