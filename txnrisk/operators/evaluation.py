"""Classifier evaluation: confusion counts, precision/recall/F1, ROC AUC, threshold sweep.

Rows count when the label is 0 or 1; other labels and nulls are left out.
Predicted positive means probability strictly above the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.rows import one_row
from txnrisk.operators.ordered import prefix_before

LABEL = "isFraud"
SCORE = "fraud_probability"


def labelled(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Rows whose label is 0 or 1."""
    return df.filter(F.col(label_col).isin(0, 1))


def _counts(pred: Column, label: Column) -> list[Column]:
    return [
        F.count_if(~pred & (label == 0)).alias("tn"),
        F.count_if(pred & (label == 0)).alias("fp"),
        F.count_if(~pred & (label == 1)).alias("fn"),
        F.count_if(pred & (label == 1)).alias("tp"),
    ]


def predict_label(threshold: float = 0.5, score_col: str = SCORE) -> Column:
    """Predicted class: 1 when the probability is strictly above ``threshold``, else 0."""
    return F.when(F.col(score_col) > F.lit(threshold), 1).otherwise(0)


def confusion_matrix(df: DataFrame, threshold: float = 0.5, score_col: str = SCORE,
                     label_col: str = LABEL) -> DataFrame:
    """tn, fp, fn, tp of ``score > threshold`` against the label."""
    pred = F.coalesce(F.col(score_col) > F.lit(threshold), F.lit(False))
    return labelled(df, label_col).agg(*_counts(pred, F.col(label_col)))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def prf_columns(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """precision, recall and F1, each 0 on a zero denominator."""
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = F.when((precision + recall) == 0, F.lit(0.0)) \
        .otherwise(2.0 * precision * recall / (precision + recall))
    return {"precision": precision, "recall": recall, "f1": f1}


def precision_recall_f1(df: DataFrame, threshold: float = 0.5, score_col: str = SCORE,
                        label_col: str = LABEL) -> DataFrame:
    cm = confusion_matrix(df, threshold, score_col, label_col)
    cols = prf_columns(F.col("tp"), F.col("fp"), F.col("fn"))
    return cm.select(*[c.alias(name) for name, c in cols.items()])


def _auc_from_groups(grouped: DataFrame, num: Column) -> DataFrame:
    total = grouped.agg(num.alias("_num"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return total.select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0),
               F.col("_num") / (F.col("_p").cast("double") * F.col("_n"))).alias("auc_roc"))


def roc_auc(df: DataFrame, score_col: str = SCORE, label_col: str = LABEL) -> DataFrame:
    """Exact area under the ROC curve; tied scores count one half; null if a class is empty.

    Rows collapse to one per distinct score first (a hot score is one row),
    then the negatives below each score come from range-wise running sums.
    """
    rows = labelled(df, label_col).filter(F.col(score_col).isNotNull())
    per_score = rows.groupBy(F.col(score_col).alias("_s")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"), F.count_if(F.col(label_col) == 0).alias("neg"))
    below = prefix_before(per_score, "_s", {"_neg_below": ("sum", "neg")})
    return _auc_from_groups(below, F.sum(F.col("pos") * (F.col("_neg_below") + 0.5 * F.col("neg"))))


def approx_roc_auc(df: DataFrame, score_col: str = SCORE, label_col: str = LABEL,
                   bins: int = 100_000) -> DataFrame:
    """ROC AUC from a histogram of the log-odds of the scores.

    Pairs in one bin count one half, so the error is at most half the share
    of pairs that meet in a bin. Log-odds spread the scores near 0 and 1,
    where most of them lie; a score of exactly 0 or 1 has an end bin.
    """
    rows = labelled(df, label_col).filter(F.col(score_col).isNotNull())
    p = F.greatest(F.lit(1e-15), F.least(F.lit(1 - 1e-15), F.col(score_col).cast("double")))
    place = F.floor((F.log(p / (1 - p)) + 35) / 70 * bins)
    grouped = rows.groupBy(place.alias("_k")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"), F.count_if(F.col(label_col) == 0).alias("neg"))
    # At most ``bins`` rows, whatever the size of the input.
    w = Window.orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    below = grouped.withColumn("_neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    return _auc_from_groups(below, F.sum(F.col("pos") * (F.col("_neg_below") + 0.5 * F.col("neg"))))


def threshold_sweep(df: DataFrame, thresholds: list[float] | None = None,
                    score_col: str = SCORE, label_col: str = LABEL) -> DataFrame:
    """Flagged, tp, fp, fn, precision, recall and F1 at each threshold, in one scan."""
    ts = thresholds if thresholds is not None else [k / 20 for k in range(1, 20)]
    y = F.col(label_col)
    aggs = []
    for i, t in enumerate(ts):
        pred = F.coalesce(F.col(score_col) > F.lit(t), F.lit(False))
        aggs += [F.count_if(pred).alias(f"f{i}"), F.count_if(pred & (y == 1)).alias(f"tp{i}"),
                 F.count_if(pred & (y == 0)).alias(f"fp{i}"), F.count_if(~pred & (y == 1)).alias(f"fn{i}")]
    wide = labelled(df, label_col).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"f{i}").alias("flagged"),
                              F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"),
                              F.col(f"fn{i}").alias("fn")) for i, t in enumerate(ts)])
    long = wide.select(F.explode(rows).alias("r")).select("r.*")
    return long.withColumns(prf_columns(F.col("tp"), F.col("fp"), F.col("fn")))


def label_agreement_by_type(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Per type: tp, fp, fn, tn of fraud_flag (null as not flagged) against the label."""
    flag = F.coalesce(F.col("fraud_flag"), F.lit(False))
    y = F.col(label_col)
    return labelled(df, label_col).groupBy("type").agg(
        F.count_if(flag & (y == 1)).alias("tp"), F.count_if(flag & (y == 0)).alias("fp"),
        F.count_if(~flag & (y == 1)).alias("fn"), F.count_if(~flag & (y == 0)).alias("tn"))


def evaluation_summary(scored: DataFrame, threshold: float = 0.5, score_col: str = SCORE,
                       label_col: str = LABEL) -> DataFrame:
    """rows, confusion counts, precision, recall, F1 and exact AUC in one row.

    The label is positive when 1 and negative otherwise (null included).
    """
    y = F.when(F.col(label_col) == 1, 1).otherwise(0)
    binary = scored.withColumn("_y", y)
    pred = F.coalesce(F.col(score_col) > F.lit(threshold), F.lit(False))
    cm = binary.agg(F.count(F.lit(1)).alias("rows"), *_counts(pred, F.col("_y")))
    cm = cm.withColumns(prf_columns(F.col("tp"), F.col("fp"), F.col("fn")))
    return one_row(cm, roc_auc(binary, score_col, "_y"))
