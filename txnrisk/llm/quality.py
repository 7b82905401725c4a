"""Document quality by co-training of a text view and a metadata view.

One classifier sees only what a text is like (case, symbols, repetition),
the other only what is known about the document (source, language, length).
In each round either one labels the unlabelled documents that it is sure of,
and the other one learns from them. A last small model weighs both views'
calibrated scores on labelled documents that neither has learnt from, so a
view that can't tell quality has no say.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.toxicity import held_out
from txnrisk.session import ship_package
from txnrisk.sources.tables import read_table

SAMPLE_ROWS = 20_000  # labelled documents, and as many unlabelled ones, to learn from at most, about
ROUNDS = 4
SURE = 0.97           # probability from which a view labels a document for the other
BINS = 16
KEEP = 0.5

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SENTENCE = b".,;:'\"-()"
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _SENTENCE)


def text_traits(text: str) -> list[float]:
    """Shares of capitals, digits, symbols, spaces and distinct words and lines, word lengths, and repetition."""
    raw = text.encode("utf-8", "replace")
    size, words, lines = max(1, len(raw)), raw.split(), raw.split(b"\n")
    n = max(1, len(words))

    def share(chars: bytes) -> float:
        return 1 - len(raw.translate(None, chars)) / size if raw else 0.0

    common = Counter(words).most_common(1)[0][1] / n if words else 0.0
    return [share(_UPPER), share(_DIGITS), share(_SYMBOLS), share(b" \n\t\r"), share(b".,"), len(set(words)) / n,
            len(set(lines)) / len(lines), sum(map(len, words)) / n, common, max(map(len, words), default=0),
            sum(w.isupper() for w in words) / n, np.log1p(n)]


def metadata_traits(source: str | None, lang: str | None, n_chars: float) -> list[float]:
    """Source and language as one of a few hash values, and the length."""
    return [zlib.crc32(str(source).encode()) % BINS, zlib.crc32(str(source).encode()) // BINS % BINS,
            zlib.crc32(str(lang).encode()) % BINS, np.log1p(max(0.0, n_chars)) if n_chars == n_chars else 0.0]


@dataclass(frozen=True)
class BinnedModel:
    """Additive logistic model: a weight for each trait's bin."""

    edges: np.ndarray    # traits x (BINS - 1)
    weights: np.ndarray  # traits x BINS
    bias: float

    def margins(self, traits: np.ndarray) -> np.ndarray:
        found = np.full(len(traits), self.bias)
        for k, (edges, weights) in enumerate(zip(self.edges, self.weights)):
            found += weights[np.searchsorted(edges, traits[:, k], side="right")]
        return found


def probability(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -35, 35)))


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, ridge: float, steps: int = 12) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton's method; the last one is the bias."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    weights, penalty = np.zeros(inputs.shape[1]), np.full(inputs.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = probability(inputs @ weights)
        slope = inputs.T @ (labels - p) - penalty * weights
        curve = (inputs * (p * (1 - p) + 1e-9)[:, None]).T @ inputs + np.diag(penalty)
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def fit_binned(traits: np.ndarray, labels: np.ndarray, edges: np.ndarray) -> BinnedModel:
    places = np.stack([np.searchsorted(e, traits[:, k], side="right") for k, e in enumerate(edges)], axis=1)
    hot = (places[:, :, None] == np.arange(BINS)).reshape(len(traits), len(edges) * BINS).astype(float)
    weights = fit_logistic(hot, labels, ridge=1.0)
    return BinnedModel(edges, weights[:-1].reshape(len(edges), BINS), float(weights[-1]))


@dataclass(frozen=True)
class QualityModel:
    """Both views and the weights that combine their margins."""

    views: tuple[BinnedModel, BinnedModel]
    mix: np.ndarray

    def scores(self, text: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality by the text view, by the metadata view and by both."""
        a, b = self.views[0].margins(text), self.views[1].margins(metadata)
        return probability(a), probability(b), probability(a * self.mix[0] + b * self.mix[1] + self.mix[2])


def co_train(text: np.ndarray, metadata: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS) -> QualityModel:
    """Fit on rows with a label of 0 or 1; NaN marks an unlabelled row. Rows are taken to be in random order."""
    views = (text, metadata)
    edges = [np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T if len(v) else np.zeros((v.shape[1], BINS - 1)) for v in views]
    labelled = np.flatnonzero(~np.isnan(labels))
    weigh, learn = labelled[::4], np.delete(labelled, np.s_[::4])
    known = [np.full(len(labels), np.nan) for _ in views]
    for k in known:
        k[learn] = labels[learn]
    models = [fit_binned(v, np.zeros(0), e) if not len(learn) else None for v, e in zip((t[:0] for t in views), edges)]
    for _ in range(rounds if len(learn) else 0):
        models = [fit_binned(v[~np.isnan(k)], k[~np.isnan(k)], e) for v, k, e in zip(views, known, edges)]
        for own, other in ((0, 1), (1, 0)):
            good = probability(models[own].margins(views[own]))
            sure = np.isnan(labels) & np.isnan(known[other]) & ((good >= SURE) | (good <= 1 - SURE))
            known[other][sure] = good[sure] > 0.5
    margins = np.column_stack([m.margins(v[weigh]) for m, v in zip(models, views)])
    return QualityModel(tuple(models), fit_logistic(margins, labels[weigh], ridge=0.1))


def _traits(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    text = np.array([text_traits(t or "") for t in rows["text"]], float).reshape(len(rows), -1)
    metadata = np.array([metadata_traits(*r) for r in zip(rows["source"], rows["lang"], rows["n_chars"])], float)
    return text, metadata.reshape(len(rows), -1)


def _inputs(*more: Column) -> list[Column]:
    return ["doc_id", "text", F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
            F.col("n_chars").cast("double").alias("n_chars"), *more]


def train_quality(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                  max_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from labelled documents (``quality`` 0 or 1) whose ``doc_id`` meets ``usable``, and from unlabelled ones.

    Of either kind a share chosen by a hash of the id is used, so that about
    ``max_rows`` rows of a few numbers come to Spark's driver.
    """
    ship_package(documents.sparkSession)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    labelled = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    if usable is not None:
        labelled = labelled.where(usable)
    labelled = labelled.groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    chosen = labelled.where(draw < max_rows / max(1, labelled.count()))
    without = documents.join(labels.select("doc_id"), "doc_id", "left_anti").select("doc_id").where(
        draw < max_rows / max(1, documents.count())).select("doc_id", F.lit(None).cast("double").alias("label"))
    # Both parts are bounded by max_rows, so they can be broadcast.
    sample = documents.select(*_inputs()).join(F.broadcast(chosen.unionByName(without)), "doc_id")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            text, metadata = _traits(rows)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "label": rows["label"], "text": list(text), "metadata": list(metadata)})

    found = sample.mapInPandas(describe, "doc_id long, label double, text array<double>, metadata array<double>").toPandas()
    found = found.sort_values("doc_id", key=lambda ids: pd.util.hash_array(ids.to_numpy()))
    n = len(text_traits("")), len(metadata_traits("", "", 0.0))
    text, metadata = (np.array(found[c].tolist(), float).reshape(len(found), k) for c, k in zip(("text", "metadata"), n))
    return co_train(text, metadata, found["label"].to_numpy(float))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``text_score``, ``metadata_score`` and ``score``, the probability of good quality, of every document.

    A null text is scored as an empty one, and null metadata as a value of its own.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            by_text, by_metadata, both = shared.value.scores(*_traits(rows))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "text_score": by_text, "metadata_score": by_metadata, "score": both})

    return documents.select(*_inputs()).mapInPandas(
        score, "doc_id long, text_score double, metadata_score double, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones, and whether it is good enough to keep."""
    documents = read_table(spark, root, "documents")
    model = train_quality(documents, read_table(spark, root, "labels"), ~held_out("doc_id", 3))
    return (score_quality(documents, model).withColumn("held_out", held_out("doc_id", 3))
            .withColumn("kept", F.col("score") >= KEEP))
