"""Training: stratified holdout split, class weight, boosted trees and the training run.

The split is exact and repeatable: within each class rows are ordered by
``md5('<seed>:<id>')`` and the first ``k`` of the class go to test, with
``n_test = ceil(test_size * n)`` and the positive quota rounded half up.
Ranks are computed per hash range (the hash is uniform, so ranges are
balanced), so no class is gathered in one task and the result does not
depend on partitioning.

The classifier is MLlib's distributed gradient-boosted trees with the
positive class weighted by negatives / positives of the training part.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.functions.hashing import seeded_md5
from txnrisk.operators.scoring import featurize_and_score
from txnrisk.sources.model_store import ModelBundle

ROWS_PER_RANGE = 250_000

# Most training rows that one task holds in memory and passes over for each level of each tree.
ROWS_PER_TASK = 1_000_000

# The largest 32-bit float.
LARGEST = float(np.finfo(np.float32).max)


def _model_inputs(df: DataFrame, feature_cols: list[str]) -> tuple[DataFrame, list[str]]:
    """The model inputs as the published trees see them, named ``_in_<col>``.

    Those compare 32-bit floats, so the fit gets the same. MLlib rejects NaN
    and infinite inputs: infinities become the largest floats, and missing
    and NaN values the smallest, which lies on the first branch of every split.
    """
    cols = {}
    for c in feature_cols:
        x = F.col(f"`{c}`").cast("double")
        rounded = F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("float").cast("double")))
        cols[f"_in_{c}"] = F.when(x.isNull() | F.isnan(x), F.lit(-LARGEST)).otherwise(rounded)
    return df.withColumns(cols), list(cols)


def split_quotas(n: int, n1: int, test_size: float) -> tuple[int, int, int]:
    """(n_test, positive quota, negative quota) with exact rational arithmetic."""
    n_test = math.ceil(Fraction(str(test_size)) * n)
    k1 = (2 * n_test * n1 + n) // (2 * n) if n else 0
    return n_test, k1, n_test - k1


def stratified_split(df: DataFrame, label_col: str = "isFraud", test_size: float = 0.2,
                     seed: int = 42, id_col: str = "line_no") -> DataFrame:
    """Add ``part`` ('train' or 'test') keeping the positive share in both parts."""
    positive = F.coalesce(F.col(label_col) == 1, F.lit(False))
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(positive).alias("n1")).first()
    n, n1 = int(stats["n"]), int(stats["n1"])
    _, k1, k0 = split_quotas(n, n1, test_size)
    n_ranges = max(1, math.ceil(n / ROWS_PER_RANGE))
    h = seeded_md5(seed, F.col(id_col))
    prefix = F.conv(F.substring(h, 1, 8), 16, 10).cast("double")
    keyed = df.withColumns({
        "_cls": positive.cast("int"), "_h": h,
        "_range": F.floor(prefix * n_ranges / 4294967296.0).cast("int"),
    })
    per_range = keyed.groupBy("_cls", "_range").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy("_cls").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per class and hash range: a small table, broadcast to the join.
    offsets = per_range.withColumn("_off", F.coalesce(F.sum("_c").over(earlier), F.lit(0))).drop("_c")
    ranked = keyed.join(F.broadcast(offsets), ["_cls", "_range"])
    within = Window.partitionBy("_cls", "_range").orderBy("_h", id_col)
    rank = F.col("_off") + F.row_number().over(within)
    quota = F.when(F.col("_cls") == 1, F.lit(k1)).otherwise(F.lit(k0))
    return ranked.withColumn("part", F.when(rank <= quota, "test").otherwise("train")) \
        .drop("_cls", "_h", "_range", "_off")


def class_weight(split: DataFrame, label_col: str = "isFraud") -> DataFrame:
    """negatives, positives and negatives / positives over the train part."""
    train = split.filter(F.col("part") == "train")
    out = train.agg(F.count_if(~F.coalesce(F.col(label_col) == 1, F.lit(False))).alias("negatives"),
                    F.count_if(F.coalesce(F.col(label_col) == 1, F.lit(False))).alias("positives"))
    return out.withColumn("scale_pos_weight", F.when(F.col("positives") > 0,
                                                     F.col("negatives") / F.col("positives")))


def in_even_tasks(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out evenly, over a multiple of the cluster's cores and at most ``ROWS_PER_TASK`` each.

    Every level of every tree waits for its slowest task, and a stored table
    can come in a few large parts or even one.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * max(1, math.ceil(rows.count() / (cores * ROWS_PER_TASK))))


def fit(train: DataFrame, feature_cols: list[str], scale_pos_weight: float | None,
        label_col: str = "isFraud", n_trees: int = 100, max_depth: int = 6,
        learning_rate: float = 0.3, seed: int = 42, checkpoint_interval: int = 10) -> PipelineModel:
    """Fit weighted boosted trees on ``feature_cols``; returns the fitted pipeline."""
    weight = float(scale_pos_weight) if scale_pos_weight else 1.0
    train, inputs = _model_inputs(train, list(feature_cols))
    data = train.select(*inputs, F.when(F.col(label_col) == 1, 1.0).otherwise(0.0).alias("_label"),
                        F.when(F.col(label_col) == 1, F.lit(weight)).otherwise(F.lit(1.0)).alias("_weight"))
    assembler = VectorAssembler(inputCols=inputs, outputCol="_features")
    gbt = GBTClassifier(featuresCol="_features", labelCol="_label", weightCol="_weight",
                        maxIter=n_trees, maxDepth=max_depth, stepSize=learning_rate, seed=seed,
                        checkpointInterval=checkpoint_interval)
    gbt.setProbabilityCol("_probability").setRawPredictionCol("_raw").setPredictionCol("_prediction")
    return Pipeline(stages=[assembler, gbt]).fit(in_even_tasks(data))


def predict_proba(model: PipelineModel, df: DataFrame, feature_cols: list[str],
                  output: str = "fraud_probability") -> DataFrame:
    """Class-1 probability of a fitted pipeline, as a plain double column."""
    prepared, inputs = _model_inputs(df, list(feature_cols))
    out = model.transform(prepared)
    return out.withColumn(output, vector_to_array(F.col("_probability"))[1]) \
        .drop("_features", "_raw", "_probability", "_prediction", *inputs)


def write_holdout(test: DataFrame, path: str, feature_cols: list[str], label_col: str = "isFraud",
                  id_col: str = "line_no", mode: str = "errorifexists") -> None:
    """Save the test part as one table of id, features and label (rows stay aligned by id)."""
    test.select(id_col, *feature_cols, label_col).write.mode(mode).parquet(path)


def read_holdout(spark, path: str) -> DataFrame:
    """Reload a holdout written by :func:`write_holdout`."""
    return spark.read.parquet(path)


def parity(fitted: DataFrame, published: ModelBundle, tolerance: float = 1e-9) -> DataFrame:
    """How many rows the published copy of a model scores as the fitted model did (``p_fitted``)."""
    both = featurize_and_score(fitted, published)
    agrees = F.abs(F.col("p_fitted") - F.col("fraud_probability")) <= tolerance
    counted = both.agg(F.count(F.lit(1)).alias("rows"), F.count_if(agrees).alias("agreeing_rows"))
    return counted.select(F.lit(published.model_version).cast("int").alias("model_version"), "rows", "agreeing_rows",
                          F.try_divide("agreeing_rows", "rows").alias("agreeing_share"))


@F.pandas_udf(T.FloatType())
def _just_above(t: pd.Series) -> pd.Series:
    """Smallest float32 above the largest float32 <= t: f32(x) < it exactly when f32(x) <= t."""
    v = t.to_numpy(dtype=np.float64, na_value=np.nan)
    f = v.astype(np.float32)
    down = np.where(f.astype(np.float64) > v, np.nextafter(f, np.float32(-np.inf)), f)
    return pd.Series(np.nextafter(down, np.float32(np.inf)), dtype="float32")


def export_tree_nodes(spark, model: PipelineModel, model_path: str, feature_cols: list[str],
                      version: int) -> DataFrame:
    """The fitted trees as node-table rows that the pipeline's own scorer reads.

    Reads the tree data MLlib saved under ``model_path``. MLlib sends
    ``x <= t`` left and predicts ``sigmoid(2 * sum(weight * leaf))``, so a
    leaf becomes ``2 * weight * prediction`` (with ``base_score`` 0.5) and a
    threshold becomes the float32 bound that keeps ``x <= t`` on the yes
    side. Missing inputs follow the left branch, as the smallest input does.
    """
    from txnrisk.session import ship_package

    gbt = model.stages[-1]
    ship_package(spark)
    stage_dir = f"{model_path}/stages/{len(model.stages) - 1}_{gbt.uid}"
    data = spark.read.parquet(f"{stage_dir}/data").select("treeID", "nodeData.*")
    weights = F.array(*[F.lit(float(w)) for w in gbt.treeWeights])
    names = F.array(*[F.lit(c) for c in feature_cols])
    leaf = F.col("leftChild") < 0
    return data.select(
        (F.lit(version).cast("long") * 1_000_000_000_000 + F.col("treeID").cast("long") * 1_000_000
         + F.col("id")).alias("node_uid"),
        F.lit(version).cast("int").alias("model_version"),
        F.col("treeID").alias("tree"), F.col("id").alias("node"),
        F.when(~leaf, F.element_at(names, F.col("split.featureIndex") + 1)).alias("feature"),
        F.when(~leaf, _just_above(F.try_element_at(F.col("split.leftCategoriesOrThreshold"), F.lit(1)))).alias("threshold"),
        F.when(~leaf, F.col("leftChild")).alias("yes_node"),
        F.when(~leaf, F.col("rightChild")).alias("no_node"),
        F.when(~leaf, F.col("leftChild")).alias("missing_node"),
        F.when(leaf, 2.0 * F.element_at(weights, F.col("treeID") + 1) * F.col("prediction")).alias("leaf_value"),
    )
