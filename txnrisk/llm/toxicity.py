"""Toxicity scores by FTRL-proximal logistic regression over hashed n-grams.

Features are the presence of words, word pairs and pairs with one word
between them, each hashed to one of 2^``BITS`` coordinates. Every coordinate
has its own learning rate, and the L1 term leaves most weights at zero, so
the model is a short list of (coordinate, weight) whose size the number of
coordinates bounds; it is broadcast to score all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.words import mixed, plain_words
from txnrisk.session import ship_package
from txnrisk.sources.tables import read_table

BITS = 22
TRAINING_ROWS = 20_000  # labelled documents that the model learns from, at most about so many
THRESHOLD = 0.7


@dataclass(frozen=True)
class FtrlSettings:
    """Learning-rate and regularisation constants of the optimiser."""

    alpha: float = 6.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    passes: int = 4
    least_texts: int = 3  # coordinates seen in fewer texts get no weight


@dataclass(frozen=True)
class SparseModel:
    """Bias and the non-zero weights by coordinate."""

    bias: float
    coordinates: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        weights = np.zeros(1 << BITS, np.float32)
        weights[self.coordinates] = self.weights
        return weights


def ngram_coordinates(text: str) -> np.ndarray:
    """Distinct coordinates of the words, pairs and skip-pairs of ``text``."""
    words = mixed(plain_words(text) + np.uint64(1))
    shifted = words * np.uint64(3)
    grams = np.concatenate([words, mixed(shifted[:-1] + words[1:]), mixed(shifted[:-2] ^ words[2:])])
    return np.unique((grams >> np.uint64(64 - BITS)).astype(np.int32))


def fit_ftrl(texts: list[str], labels: np.ndarray, settings: FtrlSettings = FtrlSettings()) -> SparseModel:
    """Fit on ``texts`` with 0/1 ``labels``, one update per text and pass. Without both labels all weights are 0."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    rate = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 0.5
    bias = float(np.log(rate / (1 - rate)))

    def weights(at):
        zi = z[at]
        return np.where(np.abs(zi) <= settings.l1, 0.0, (np.sign(zi) * settings.l1 - zi)
                        / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2))

    rows = [ngram_coordinates(t) for t in texts] if len(set(labels)) == 2 else []
    seen = np.zeros(1 << BITS, np.int32)
    for at in rows:
        seen[at] += 1
    rows = [at[seen[at] >= settings.least_texts] for at in rows]
    for turn in range(settings.passes):
        for i in np.random.default_rng(turn).permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -35, 35))) - labels[i]
            bias -= 0.01 * error
            root = np.sqrt(n[at])
            n[at] += error * error
            z[at] += error - (np.sqrt(n[at]) - root) / settings.alpha * w
    found = np.flatnonzero(np.abs(z) > settings.l1)
    return SparseModel(bias, found, weights(found))


def train_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                   max_rows: int = TRAINING_ROWS) -> SparseModel:
    """Learn from documents with a label ``toxic`` of 0 or 1 whose ``doc_id`` meets ``usable``.

    Of more than ``max_rows`` such labels a share is taken by a hash of the
    id, so one task can learn from the sample. Null ids and labels are left out.
    """
    ship_package(documents.sparkSession)
    labelled = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    if usable is not None:
        labelled = labelled.where(usable)
    labelled = labelled.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
    share = min(1.0, max_rows / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample's ids are bounded by max_rows, so they can be broadcast.
    sample = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "label": []}), *batches]).sort_values(["doc_id", "text"])
        model = fit_ftrl(rows["text"].tolist(), rows["label"].to_numpy(float))
        yield pd.DataFrame({"coordinate": np.concatenate([[-1], model.coordinates]).astype("int64"),
                            "weight": np.concatenate([[model.bias], model.weights])})

    found = sample.repartition(1).mapInPandas(fit, "coordinate long, weight double").toPandas()
    bias = found["coordinate"] < 0
    return SparseModel(float(found["weight"][bias].iloc[0]) if bias.any() else 0.0,
                       found["coordinate"][~bias].to_numpy(), found["weight"][~bias].to_numpy())


def score_toxicity(documents: DataFrame, model: SparseModel, text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """``documents`` with ``score_col``, the probability that the whole text is toxic.

    A null or empty text gets the score of the bias. A column that has the
    name ``score_col`` already is replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, bias = shared.value.dense(), shared.value.bias
        for texts in batches:
            margins = np.array([weights[ngram_coordinates(t or "")].sum() for t in texts], float) + bias
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -35, 35))))

    return documents.withColumn(score_col, score(F.col(text_col)))


def drop_toxic(documents: DataFrame, model: SparseModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` whose score is below ``threshold``, with their own columns."""
    return score_toxicity(documents, model, score_col="__toxicity").where(F.col("__toxicity") < threshold).drop("__toxicity")


def held_out(id_col: str, folds: int) -> Column:
    """Whether the id falls into fold 1 of ``folds`` by the CRC-32 of its text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 1, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    documents = read_table(spark, root, "documents")
    model = train_toxicity(documents, read_table(spark, root, "labels"), ~held_out("doc_id", 3))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id", 3).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
