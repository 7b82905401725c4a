"""Turn the documents of a folder into packed training sequences.

Toxic documents go, then exact copies and near copies, then the rest is
sampled to the target mixture and packed. Each stage reads what the one
before kept, as a stored table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.exact_duplicates import drop_exact_duplicates
from txnrisk.llm.mixing import sample_mixture
from txnrisk.llm.ngram_join import drop_similar
from txnrisk.llm.packing import pack_texts
from txnrisk.llm.pieces import tokenizer_path
from txnrisk.llm.stored import stored
from txnrisk.llm.toxicity import drop_toxic, train_toxicity
from txnrisk.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model learnt from the folder's labels doesn't reject."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each family of nearly equal texts."""
    return drop_similar(docs)


def to_target_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with the target shares of sources, languages and topics."""
    return sample_mixture(docs)


def to_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each part of each document in the training sequences."""
    return pack_texts(docs, tokenizer_path("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mixture", to_target_mixture),
    ("packing", to_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
