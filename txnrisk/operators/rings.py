"""Accounts that transactions connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.sources.workspace import write_once


def connected(links: DataFrame) -> DataFrame:
    """Each ``node`` of ``links`` (columns ``a`` and ``b``) and the ``root`` that all nodes connected to it share.

    In each round every node gives way to the one among itself and its
    neighbours that comes first in a new random order, and the links are
    rewritten accordingly. A constant share of the nodes disappears each
    time whatever the shape, so long chains need few rounds. The rounds'
    choices, each table smaller than the one before, are then followed back.
    """
    edges = write_once(links.select("a", "b").distinct(), "ring-links")
    choices = []
    while not edges.isEmpty():
        def placed(node: str) -> Column:
            return F.struct(F.xxhash64(node, F.lit(len(choices))).alias("place"), F.col(node).alias("node"))

        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(F.least(placed("a"), placed("b"))).alias("first"))
        # Stored, so that a join in which one account has very many links can be split.
        chosen = write_once(first.select(F.col("a").alias("node"), F.col("first.node").alias("root")), "ring-choice")
        choices.append(chosen)
        moved = (edges.join(chosen.select(F.col("node").alias("a"), F.col("root").alias("_a")), "a")
                 .join(chosen.select(F.col("node").alias("b"), F.col("root").alias("_b")), "b"))
        edges = write_once(moved.where("_a <> _b").select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
                           .distinct(), "ring-links")
    if not choices:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    roots = choices.pop()
    while choices:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("_later"))
        roots = write_once(choices.pop().join(later, "root", "left").select("node", F.coalesce("_later", "root").alias("root")),
                           "ring-roots")
    return roots


def account_rings(transactions: DataFrame) -> DataFrame:
    """One row per account of each ring that ``transactions`` form, with the ring's size, amount and time span.

    Sender and recipient of a transaction belong to one ring, which is named
    after its smallest account. Transactions without one of the two names
    are left out, and so are amounts that are null or NaN.
    """
    named = transactions.where("nameOrig <> '' and nameDest <> ''")
    real = F.when(~F.isnan("amount"), F.col("amount"))
    # Summed by sender first: a ring's rows are then as many as its senders.
    sent = named.groupBy(F.col("nameOrig").alias("account")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(real).alias("amount"), F.min("record_ts").alias("first"), F.max("record_ts").alias("last"))
    accounts = write_once(connected(named.select(F.col("nameOrig").alias("a"), F.col("nameDest").alias("b")))
                          .withColumnRenamed("node", "account").join(sent, "account", "left"), "ring-accounts")
    rings = write_once(accounts.groupBy("root").agg(
        F.min("account").alias("ring_id"), F.count(F.lit(1)).alias("ring_accounts"), F.sum("rows").alias("ring_transactions"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("ring_amount"), F.min("first").alias("ring_first_ts"),
        F.max("last").alias("ring_last_ts")), "rings")
    return accounts.select("account", "root").join(rings, "root").drop("root")
