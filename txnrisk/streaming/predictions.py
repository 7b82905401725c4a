"""Publish one prediction per transaction, however often its message arrives."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.operators.scoring import score_transactions
from txnrisk.sources import messages as msg
from txnrisk.sources.model_store import ModelBundle
from txnrisk.streaming.job import batch_writer, start_sink

PREDICTION_SCHEMA = ("msg_id bigint, record_ts timestamp, msg_key binary, fraud_probability double, fraud_flag boolean, "
                     "rule_triggered string, risk_level string, model_version string")


def first_predictions(source: DataFrame, bundle: ModelBundle, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The prediction for each new transaction in a stream of messages, for a sink in update mode.

    Messages with the same key and the same bytes are one transaction. The
    state keeps its digest and first prediction, so a message sent again much
    later is still known. A group that a micro-batch touches is new if all of its
    messages came in that micro-batch, which their common time tells. Of these
    the smallest ``msg_id`` counts. State grows with the number of
    transactions; keep it in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
    """
    digest = F.unhex(F.sha2("msg_value", 256))
    parsed = msg.parse_messages(source.withColumn("_digest", digest))
    scored = score_transactions(msg.valid_rows(parsed, ("msg_id", "record_ts", "msg_key", "_digest")), bundle, cfg)
    values = ["fraud_probability", "fraud_flag", "rule_triggered", "risk_level"]
    seen = scored.withColumn("_batch", F.current_timestamp()).groupBy("msg_key", "_digest").agg(
        F.min(F.struct("msg_id", "record_ts", *values)).alias("first"),
        F.min("_batch").alias("_since"), F.max("_batch").alias("_now"))
    return seen.where("_since = _now").select(
        "first.msg_id", "first.record_ts", "msg_key", *[f"first.{c}" for c in values],
        F.lit(str(bundle.model_version)).alias("model_version"))


def write_predictions(source: DataFrame, bundle: ModelBundle, path: str, checkpoint: str, cfg: RiskConfig = DEFAULT_CONFIG,
                      trigger: dict | None = None, writer: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Publish the predictions to the folder ``path``, or with ``writer`` to another topic.

    A micro-batch that runs again after a failure is published once.
    """
    return start_sink(first_predictions(source, bundle, cfg), "prediction_sink", checkpoint, "update", trigger,
                      writer or batch_writer(path))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PREDICTION_SCHEMA).parquet(path).drop("batch_id")
