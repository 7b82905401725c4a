"""Model quality plans on the live stream and the labelled history."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.rows import one_row
from txnrisk.operators import evaluation, training
from txnrisk.operators.scoring import featurize_and_score, score_versions
from txnrisk.plans.common import bundle, ledger, registry, stream_rows
from txnrisk.plans.store import stored_scores
from txnrisk.sources.workspace import write_once


METRICS = ("rows", "tn", "fp", "fn", "tp", "precision", "recall", "f1", "auc_roc")
LOG_SCHEMA = ("model_version int, rows bigint, tn bigint, fp bigint, fn bigint, tp bigint, precision double, recall double, "
              "f1 double, auc_roc double, evaluated_at timestamp")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.confusion_matrix(stored_scores(spark, root))


def precision_recall_f1(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.precision_recall_f1(stored_scores(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.roc_auc(stored_scores(spark, root))


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.approx_roc_auc(stored_scores(spark, root))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.threshold_sweep(stored_scores(spark, root))


def label_agreement_by_type(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.label_agreement_by_type(stored_scores(spark, root))


def champion_challenger_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Both models on every stream row: flags, mean gap and each model's AUC."""
    champion = bundle(spark, root, stage="champion")
    challenger = bundle(spark, root, stage="challenger")
    rows = stream_rows(spark, root).select("msg_id", "isFraud", *champion_inputs())
    both = featurize_and_score(rows, champion, output="p_champion")
    both = featurize_and_score(both, challenger, output="p_challenger")
    both = write_once(both.select("isFraud", "p_champion", "p_challenger"), "both-scores")
    summary = both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("p_champion") > 0.5).alias("champion_flagged"),
        F.count_if(F.col("p_challenger") > 0.5).alias("challenger_flagged"),
        F.count_if((F.col("p_champion") > 0.5) & (F.col("p_challenger") > 0.5)).alias("both_flagged"),
        F.avg(F.abs(F.col("p_champion") - F.col("p_challenger"))).alias("mean_abs_difference"))
    auc_c = evaluation.roc_auc(both, "p_champion").select(F.col("auc_roc").alias("champion_auc"))
    auc_h = evaluation.roc_auc(both, "p_challenger").select(F.col("auc_roc").alias("challenger_auc"))
    return one_row(summary, auc_c, auc_h)


def champion_inputs() -> list[str]:
    return ["step", "type", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]


def evaluate_registered_model(spark: SparkSession, root: str, evaluations: str | None = None) -> DataFrame:
    """The latest registered version scored on the whole labelled history.

    With ``evaluations``, the path of a Parquet table, the row is appended to
    it with the time as ``evaluated_at``, so a record of all versions builds up.
    """
    latest = bundle(spark, root, stage=None)
    scored_history = featurize_and_score(ledger(spark, root), latest)
    summary = evaluation.evaluation_summary(scored_history)
    record = summary.select(F.lit(latest.model_version).alias("model_version"), "rows", "tn", "fp", "fn", "tp",
                            "precision", "recall", "f1", "auc_roc")
    record = write_once(record, "evaluation")
    if evaluations:
        record.withColumn("evaluated_at", F.current_timestamp()).write.mode("append").parquet(evaluations)
    return record


def evaluation_history(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Evaluate every registered version on the holdout, log it, and return each version's newest entry.

    ``log`` is the path of a Parquet table that keeps all evaluations, by
    default ``evaluation_log`` in the warehouse folder. The holdout is scored
    by all versions in one pass.
    """
    log = log or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "evaluation_log")
    versions = registry(spark, root).select("model_version", "stage")
    bundles = [bundle(spark, root, stage=None, version=r["model_version"]) for r in versions.orderBy("model_version").collect()]
    holdout = training.stratified_split(ledger(spark, root)).where("part = 'test'")
    scores = write_once(score_versions(holdout, bundles).select("isFraud", *[f"p_{b.model_version}" for b in bundles]),
                        "holdout-scores")
    for model in bundles:
        evaluation.evaluation_summary(scores, score_col=f"p_{model.model_version}").select(
            F.lit(model.model_version).cast("int").alias("model_version"), *METRICS, F.current_timestamp().alias("evaluated_at")
        ).write.mode("append").parquet(log)
    entries = spark.read.schema(LOG_SCHEMA).parquet(log)
    newest = entries.groupBy("model_version").agg(F.max_by(F.struct(*METRICS), "evaluated_at").alias("_newest"))
    return versions.join(newest, "model_version").select("model_version", "stage", "_newest.*")


def _latest_evaluation_sql() -> str:
    from txnrisk.plans.ledger import ledger_scoring_sql

    return ledger_scoring_sql("model_version = (SELECT max(model_version) FROM model_registry)") + r""",
labelled AS (
  SELECT s.fraud_probability AS p, CASE WHEN f.isFraud = 1 THEN 1 ELSE 0 END AS y
  FROM scores s JOIN feats f USING (line_no)
), counts AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE p <= 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE p > 0.5 AND y = 0) AS fp,
    count(*) FILTER (WHERE p <= 0.5 AND y = 1) AS fn, count(*) FILTER (WHERE p > 0.5 AND y = 1) AS tp
  FROM labelled
), ranked AS (
  SELECT y, rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0 AS r FROM labelled
), auc AS (
  SELECT CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN
    (sum(r) FILTER (WHERE y = 1) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * CAST(sum(1 - y) AS DOUBLE)) END AS auc_roc
  FROM ranked
), prf AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / CAST(tp + fp AS DOUBLE) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / CAST(tp + fn AS DOUBLE) END AS recall
  FROM counts
)
SELECT (SELECT model_version FROM chosen) AS model_version, rows, tn, fp, fn, tp, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  auc_roc
FROM prf, auc"""


# Reference SQL (DuckDB): the latest registered version re-evaluated on the whole history.
LATEST_MODEL_EVALUATION_SQL = _latest_evaluation_sql()
