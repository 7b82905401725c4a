"""Shared inputs of the query plans: typed history, parsed stream and scored rows.

Nothing here is kept from one call to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.scoring import score_transactions
from txnrisk.sources.ledger import coerce_transactions
from txnrisk.sources.messages import parse_transaction_messages
from txnrisk.sources.model_store import ModelBundle, load_bundle
from txnrisk.sources.tables import read_table, spread


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_registry")


def nodes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_nodes")


def bundle(spark: SparkSession, root: str, stage: str | None = "champion",
           version: int | None = None) -> ModelBundle:
    """A registered model: by stage (default the champion), by version, or the latest."""
    return load_bundle(registry(spark, root), nodes(spark, root), stage=stage, version=version)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """Typed history: every ledger line whose fields convert."""
    return coerce_transactions(spread(read_table(spark, root, "ledger_rows")))


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payment_messages")


def stream_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parsed landed messages with a usable step (duplicates kept)."""
    return parse_transaction_messages(spread(messages(spark, root)))


def scored(spark: SparkSession, root: str, route: str = "auto") -> DataFrame:
    """Every landed message scored anew, in batch form, when the result is read.

    Reports read the stored scores instead (:mod:`txnrisk.plans.store`).
    """
    return score_transactions(stream_rows(spark, root), bundle(spark, root), route=route)
