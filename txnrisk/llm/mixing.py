"""Sample documents so that the token shares of sources, languages and topics meet targets.

Tokens are summed per cell (source, language, topic). Rare values share a
target with others, as a target of their own would decide how much of the
whole table can stay. Iterative proportional fitting then rakes the cell
weights to one set of marginal targets after the other until all hold. A
document's probability of being kept is its cell's weight over the largest
weight that more than a sliver of the tokens has, so the sample has the
target shares in expectation and is as large as it can be without repeating
documents. All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.stored import ROW, numbered, stored
from txnrisk.sources.tables import read_table

DIMENSIONS = ("source", "lang", "topic")
TEMPERING = 0.9    # target share of a value: its present share to this power
TOLERANCE = 0.001  # largest relative gap between a marginal and its target
LEAST_SHARE = 0.01  # values with a smaller share of the tokens have no target of their own
SLIVER = 0.001      # share of the tokens whose weights may exceed the one that is kept whole


def topic_of(text: Column) -> Column:
    """A coarse topic by what the whole text mentions: licence, contact, table, or prose."""
    return (F.when(F.lower(text).rlike("licen[cs]e|copyright"), "licence")
            .when(text.rlike(r"[\w.]+@[\w.]+|https?://"), "contact")
            .when(text.contains(" | "), "table").otherwise("prose"))


def n_words(text: Column) -> Column:
    """Words between white space; 0 for an empty text."""
    return F.regexp_count(text, F.lit(r"\S+"))


def target_groups(cells: DataFrame, dimension: str, least: float = LEAST_SHARE) -> DataFrame:
    """Every value of ``dimension`` with its ``group``: the value whose name stands for all that share a target.

    Values with less than the share ``least`` of the tokens form one group if
    they reach it together, and else join the smallest value that does.
    """
    sizes = cells.groupBy(dimension).agg(F.sum("tokens").alias("size"))
    floor = least * (cells.agg(F.sum("tokens")).first()[0] or 0)
    rare, value = F.col("size") < floor, F.col(dimension)
    together, first_rare, smallest = sizes.agg(
        F.sum(F.when(rare, F.col("size"))), F.min(F.when(rare, value)),
        F.min(F.when(~rare, F.struct("size", value.alias("value"))))["value"]).first()
    shared = first_rare if (together or 0) >= floor else smallest
    return sizes.select(dimension, F.when(rare, F.lit(shared)).otherwise(value).alias("group"))


def tempered_targets(cells: DataFrame, dimension: str, power: float = TEMPERING) -> DataFrame:
    """Target share of every value: its share of the tokens to ``power``, scaled to add up to 1.

    A power under 1 lowers large values and raises small ones.
    """
    raised = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raised"))
    whole = raised.agg(F.sum("raised")).first()[0] or 1.0
    return raised.select(dimension, (F.col("raised") / whole).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE, turns: int = 100) -> DataFrame:
    """``cells`` with ``weight``, raked until every dimension's weighted token shares meet its targets.

    ``targets`` has per dimension a table of its values and their ``target``.
    Targets that contradict each other can't all be met; raking then ends
    after ``turns``, with the last dimension's met.
    """
    current = cells.withColumn("weight", F.lit(1.0))
    for name, target in targets.items():
        current = current.join(target.withColumnRenamed("target", f"target_{name}"), name)
    current = stored(current, "raked")
    total = current.agg(F.sum("tokens")).first()[0] or 1
    for _ in range(turns):
        gap = F.lit(0.0)
        for name in targets:
            shares = current.groupBy(name).agg((F.sum(F.col("tokens") * F.col("weight")) / total).alias("share"))
            factor = F.col(f"target_{name}") / F.col("share")
            current = (current.join(shares, name)
                       .withColumns({"weight": F.col("weight") * factor, f"gap_{name}": F.abs(factor - 1)}).drop("share"))
            gap = F.greatest(gap, F.col(f"gap_{name}"))
        current = stored(current.withColumn("gap", gap).drop(*[f"gap_{n}" for n in targets]), "raked")
        if (current.agg(F.max("gap")).first()[0] or 0) <= tolerance:
            break
        current = current.drop("gap")
    return current.select(*targets, "tokens", "weight")


def mix(documents: DataFrame, topic: Column | None = None, seed: int = 0) -> DataFrame:
    """One row per row of ``documents``: ``ROW``, its cell, ``tokens``, ``probability`` and ``kept``.

    Cells are ``source``, ``lang`` and ``topic`` (by default
    :func:`topic_of` the text). Null values form values of their own, and
    rare values are weighed with their :func:`target_groups`. A document
    without words has no tokens to weigh and is kept. The draw is a
    hash of the row's id and text, so it is the same each time.
    ``documents`` must be a stored table.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(numbered(documents).select(
        ROW, "doc_id", *[F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in ("source", "lang")],
        (topic_of(text) if topic is None else topic).alias("topic"), n_words(text).cast("long").alias("tokens"),
        (F.pmod(F.xxhash64(F.lit(seed), "doc_id", text), F.lit(1 << 40)) / (1 << 40)).alias("draw")), "mixing-rows")
    cells = rows.where("tokens > 0").groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens"))
    cells = stored(cells, "mixing-cells")
    members = cells
    for d in DIMENSIONS:
        members = members.join(target_groups(cells, d).withColumnRenamed("group", f"{d}_group"), d)
    members = stored(members, "mixing-groups")
    grouped = stored(members.groupBy(*[F.col(f"{d}_group").alias(d) for d in DIMENSIONS])
                     .agg(F.sum("tokens").alias("tokens")), "grouped-cells")
    raked = rake(grouped, {d: tempered_targets(grouped, d) for d in DIMENSIONS})
    whole = raked.agg(F.percentile("weight", F.lit(1 - SLIVER), F.col("tokens"))).first()[0] or 1.0
    weights = members.join(raked.select("weight", *[F.col(d).alias(f"{d}_group") for d in DIMENSIONS]),
                           [f"{d}_group" for d in DIMENSIONS]).select(*DIMENSIONS, "weight")
    return (rows.join(weights, list(DIMENSIONS), "left")
            .withColumn("probability", F.when(F.col("tokens") > 0, F.least(F.lit(1.0), F.col("weight") / whole)).otherwise(1.0))
            .select(ROW, "doc_id", *DIMENSIONS, "tokens", "probability", (F.col("draw") < F.col("probability")).alias("kept")))


def sample_mixture(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``documents`` that :func:`mix` keeps, with all their columns."""
    return numbered(documents).join(mix(documents, seed=seed).where("kept").select(ROW), ROW, "left_semi").drop(ROW)


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Probability with which each document enters the training mixture, and whether it does."""
    return mix(read_table(spark, root, "documents")).drop(ROW)
