"""Batch plans over the landed message topic: parsing, routing, scoring and checks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.decisions import rule_engine_flag, rule_triggered
from txnrisk.operators import accounts, landing, windows
from txnrisk.plans.common import bundle, ledger, messages, stream_rows
from txnrisk.plans.store import current_store, stored_scores
from txnrisk.schema import SCORED_SCHEMA, TRANSACTION_FIELDS
from txnrisk.sources import messages as msg
from txnrisk.sources.documents import document_writer, read_documents
from txnrisk.sources.tables import table_path
from txnrisk.sources.workspace import make_folder, publish_folder, scratch_path, write_once
from txnrisk.streaming import job


def parse_transaction_messages(spark: SparkSession, root: str) -> DataFrame:
    return stream_rows(spark, root)


def route_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Append the topic's unusable messages to their own sink, under its own checkpoint; returns the sink."""
    path = scratch_path(spark, "dead-letters")
    source = job.read_message_table(spark, table_path(root, "payment_messages"))
    job.await_all([job.write_dead_letters(source, f"{path}/rows", f"{path}/checkpoint", {"availableNow": True})])
    return job.read_dead_letters(spark, f"{path}/rows")


def dedupe_landed_messages(spark: SparkSession, root: str) -> DataFrame:
    return msg.dedupe_landed(messages(spark, root))


def score_transaction_stream(spark: SparkSession, root: str) -> DataFrame:
    """The main job: the landed topic read as a stream into its three sinks; returns the scored table.

    Dead letters and window metrics go to their own folders beside it. Each
    run works under a new folder, so it covers the whole topic.
    """
    paths = job.StreamPaths.under(scratch_path(spark, "stream-job"))
    source = job.read_message_table(spark, table_path(root, "payment_messages"))
    job.run_stream_job(source, bundle(spark, root), paths, trigger={"availableNow": True})
    return job.read_scored(spark, paths.scored)


def window_metrics_batch(spark: SparkSession, root: str) -> DataFrame:
    return windows.window_metrics(stored_scores(spark, root))


def avro_contract_violations(spark: SparkSession, root: str) -> DataFrame:
    return landing.contract_violations(stream_rows(spark, root))


def dead_letter_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return landing.dead_letter_rate_by_hour(messages(spark, root))


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    return landing.late_messages(messages(spark, root))


def rule_engine_hits(spark: SparkSession, root: str) -> DataFrame:
    rows = stream_rows(spark, root).withColumn("rule_engine_flag", rule_engine_flag())
    return rows.filter(F.col("rule_engine_flag")).select(
        "msg_id", "record_ts", "type", "amount", "nameOrig", "nameDest",
        rule_triggered(F.col("rule_engine_flag")).alias("rule_triggered"))


def legacy_flag_agreement(spark: SparkSession, root: str) -> DataFrame:
    rows = stream_rows(spark, root).withColumn("rule_engine_flag", rule_engine_flag())
    return rows.groupBy("isFlaggedFraud", "rule_engine_flag").agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB) for the lateness report; the tests compare the plan with it.
LATE_MESSAGES_SQL = r"""
WITH ids AS (SELECT DISTINCT msg_id, record_ts FROM payment_messages),
lead AS (
  SELECT msg_id, record_ts,
         max(record_ts) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lead_ts
  FROM ids
)
SELECT msg_id, record_ts, (epoch_us(lead_ts) - epoch_us(record_ts)) / 1000000.0 AS lag_seconds
FROM lead WHERE epoch_us(lead_ts) - epoch_us(record_ts) > 600000000"""

# Reference SQL (DuckDB): copies written twice share a msg_id and are identical.
DEDUPED_MESSAGES_SQL = "SELECT DISTINCT * FROM payment_messages"


def topic_loss_audit(spark: SparkSession, root: str) -> DataFrame:
    """Records that the topic lost before they landed; the stream job doesn't stop for them."""
    return landing.topic_losses(messages(spark, root))


def processing_time_window_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Windowed metrics by time of scoring, as operators watch them live."""
    paths = job.StreamPaths.under(scratch_path(spark, "stream-job"))
    source = job.read_message_table(spark, table_path(root, "payment_messages"))
    job.run_stream_job(source, bundle(spark, root), paths, trigger={"availableNow": True}, time_col="processed_at")
    return job.current_window_metrics(spark, paths.window_metrics)


def replay_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Publish the dead letters that can be recovered again, and keep the rest as they are; returns what became of each."""
    path = scratch_path(spark, "replayed-letters")
    letters = write_once(msg.recover_dead_letters(msg.route_dead_letters(messages(spark, root))), "dead-letters")
    msg.write_messages(msg.encode_messages(letters.where("recovered"), "msg_id"), "parquet", path=f"{path}/published")
    letters.where("NOT recovered").select("msg_id", "value").write.parquet(f"{path}/dead_letters")
    return letters.drop("value")


def scored_document_store(spark: SparkSession, root: str, fmt: str = "json", options: dict[str, str] | None = None) -> DataFrame:
    """Keep the scored transactions as documents, and read them back with their declared types.

    The documents follow the scored store, so nothing is scored for them.
    """
    path = None if fmt != "json" and options else scratch_path(spark, "scored-documents")
    paths = current_store(spark, root)
    # A checkpoint of this run's own: it writes a new document store.
    follower = replace(paths, checkpoints=scratch_path(spark, "document-checkpoints"))
    job.await_all([job.write_followed(spark, follower, "document_sink", document_writer(path, fmt, options), {"availableNow": True})])
    return read_documents(spark, SCORED_SCHEMA, path, fmt, options)


def replay_history_through_stream(spark: SparkSession, root: str, parts: int = 4) -> DataFrame:
    """Publish the labelled history to a topic folder while the stream job reads it, and return what it stored.

    Every accepted line becomes one message. The job runs after each part
    that is published and resumes from its checkpoints.
    """
    home = scratch_path(spark, "history-replay")
    topic, paths, champion = f"{home}/topic", job.StreamPaths.under(f"{home}/stream"), bundle(spark, root)
    sent = msg.encode_messages(ledger(spark, root)).select(
        F.col("line_no").alias("msg_id"), F.lit(0).alias("topic_part"), F.col("line_no").alias("topic_offset"),
        F.current_timestamp().alias("record_ts"), F.col("msg_key").cast("binary").alias("msg_key"),
        F.col("msg_value").cast("binary").alias("msg_value"))
    sent = write_once(sent, "history-messages")
    make_folder(spark, topic)
    for part in range(parts):
        publish_folder(sent.where(F.pmod(F.xxhash64("msg_id"), F.lit(parts)) == part), f"{topic}/part={part}")
        source = job.read_message_stream(spark, "parquet", path=topic, schema=f"{job.LANDED_SCHEMA}, part int").drop("part")
        job.run_stream_job(source, champion, paths, trigger={"availableNow": True})
    return job.read_scored(spark, paths.scored).select(
        *TRANSACTION_FIELDS, "fraud_probability", "model_flag", "rule_engine_flag", "fraud_flag", "risk_level")


def sender_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and amount per sending account and hour against the account's daily mean, to see bursts."""
    return accounts.velocity(stream_rows(spark, root).dropDuplicates(["msg_id"]))
