from pyspark.sql import functions as F

from txnrisk.operators import evaluation
from txnrisk.operators.scoring import featurize_and_score, score_versions
from txnrisk.plans import evaluation as plans
from txnrisk.plans.common import bundle, ledger
from txnrisk.plans.training import stratified_holdout_split


def test_one_pass_scores_as_each_model_alone(spark, data_dir):
    models = [bundle(spark, data_dir, stage="champion"), bundle(spark, data_dir, stage="challenger")]
    rows = ledger(spark, data_dir)
    both = score_versions(rows, models)
    for model in models:
        alone = featurize_and_score(rows, model, output="alone").select("line_no", "alone")
        gap = both.join(alone, "line_no").agg(F.max(F.abs(F.col("alone") - F.col(f"p_{model.model_version}")))).first()[0]
        assert gap == 0


def test_the_log_keeps_evaluations_and_gives_the_newest(spark, data_dir, tmp_path):
    log = str(tmp_path / "log")
    first = {r["model_version"]: r for r in plans.evaluation_history(spark, data_dir, log).collect()}
    # A made-up older and a made-up newer entry: only the newer one may show.
    entry = spark.read.parquet(log).where("model_version = 1").limit(1)
    for days, rows in ((-1, 111), (1, 222)):
        entry.withColumns({"rows": F.lit(rows).cast("long"), "evaluated_at": F.col("evaluated_at") + F.make_dt_interval(F.lit(days))}) \
            .write.parquet(f"{log}-{days}")
        spark.read.parquet(f"{log}-{days}").write.mode("append").parquet(log)
    again = {r["model_version"]: r for r in plans.evaluation_history(spark, data_dir, log).collect()}
    assert again[1]["rows"] == 222 and all(again[v] == first[v] for v in first if v != 1)
    assert spark.read.parquet(log).count() == 2 * len(first) + 2
    model = bundle(spark, data_dir)
    test = stratified_holdout_split(spark, data_dir).where("part = 'test'").select("line_no")
    scored = featurize_and_score(ledger(spark, data_dir).join(test, "line_no"), model)
    expected = evaluation.evaluation_summary(scored).first()
    assert {k: first[model.model_version][k] for k in ("rows", "tp", "fp", "fn", "tn", "auc_roc")} == \
        {k: expected[k] for k in ("rows", "tp", "fp", "fn", "tn", "auc_roc")}
