"""The stream scoring job: one message source, scored once, fanned out to several sinks.

Each micro-batch is parsed and scored once. It leaves three folders:

* scored rows: every usable message with features, probability and decisions;
* rejected messages, as their original payload;
* sums per window, type and risk level, from which the running totals and
  the window metrics follow without reading the rows again.

The other sinks are streaming queries of their own over these folders: dead
letters go to their topic or folder, and window metrics are merged under a
watermark and emitted in update mode. Each query has its own checkpoint, so
a sink that fails or starts later repeats no other work. Further sinks can
:func:`follow_scored` in the same way.

A micro-batch folder appears only when it is complete and never changes
(:func:`txnrisk.sources.workspace.publish_folder`). A micro-batch that runs again
after a failure skips what it had published. A failing write raises and
fails the query instead of being skipped.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.operators.scoring import score_transactions
from txnrisk.operators.totals import SUMS_SCHEMA, batch_sums, merged
from txnrisk.operators.windows import merged_window_metrics, with_lateness
from txnrisk.schema import SCORED_SCHEMA, WINDOW_METRICS_SCHEMA
from txnrisk.sources import messages as msg
from txnrisk.sources.model_store import ModelBundle
from txnrisk.sources.workspace import folder_exists, folder_numbers, make_folder, publish_folder

LANDED_SCHEMA = ("msg_id bigint, topic_part int, topic_offset bigint, record_ts timestamp, "
                 "msg_key binary, msg_value binary")
LANDED_COLUMNS = ("msg_id", "topic_part", "topic_offset", "record_ts", "msg_key", "msg_value")


# The totals of all micro-batches so far are folded into one folder after this many.
FOLD_BATCHES = 50

# Messages that one task parses and scores at a time, as Spark shuffles them.
TASK_BYTES = "16m"


@dataclass(frozen=True)
class StreamPaths:
    """Output folders and the checkpoint root of one deployment of the job; they belong together."""

    scored: str
    dead_letters: str
    window_metrics: str
    checkpoints: str
    rejected: str
    sums: str
    totals: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        return cls(*(os.path.join(root, name) for name in (
            "scored", "dead_letters", "window_metrics", "checkpoints", "rejected", "sums", "totals")))


def read_message_stream(spark: SparkSession, fmt: str, options: dict[str, str] | None = None,
                        path: str | None = None, schema=None) -> DataFrame:
    """Subscribe to the transaction topic (Kafka) or a landing folder.

    For Kafka the job starts at the latest offset and tolerates data loss,
    and the Kafka columns are renamed to the landed-table names. A folder
    of landed Parquet files is read in file order; pass
    ``maxFilesPerTrigger`` to bound each micro-batch. A Kafka record's
    ``msg_id`` is derived from its partition and offset, so a replayed
    micro-batch reproduces the same ids.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "latest")
        opts.setdefault("failOnDataLoss", "false")
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
            F.col("partition").alias("topic_part"),
            F.col("offset").alias("topic_offset"), F.col("timestamp").alias("record_ts"),
            F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))
    reader = spark.readStream.format(fmt).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_message_table(spark: SparkSession, path: str) -> DataFrame:
    """The landed topic at ``path``, one Parquet file or a folder of them, as a stream."""
    # A stream takes a single file only by a pattern, so the last letter is written as one.
    return read_message_stream(spark, "parquet", path=f"{path[:-1]}[{path[-1]}]", schema=LANDED_SCHEMA)


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def batch_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that publishes each micro-batch as ``path/batch_id=<id>``, once."""
    return lambda batch, batch_id: publish_folder(batch, batch_folder(path, batch_id), fmt)


def in_even_parts(batch: DataFrame) -> DataFrame:
    """Deal a micro-batch out to tasks of at most about ``TASK_BYTES`` each, however many messages it has.

    Files can't be relied on for that: a Parquet row group is read by one
    task, whatever its size. The settings belong to the stream's own session;
    the second one lets them hold for a batch that is kept in memory.
    """
    conf = batch.sparkSession.conf
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)
    conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
    return batch.hint("rebalance")


def start_sink(frame: DataFrame, name: str, checkpoint: str, mode: str, trigger: dict | None,
               writer: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Start a streaming query that hands each micro-batch of ``frame`` to ``writer``."""
    return (frame.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(writer).trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def write_dead_letters(source: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                       writer: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Append the rejected payloads of a message stream (id and text value) to their own sink."""
    return start_sink(msg.dead_letters(msg.parse_messages(source)), "dead_letter_sink", checkpoint, "append", trigger,
                       writer or batch_writer(path))


def write_scored(source: DataFrame, bundle: ModelBundle, paths: StreamPaths, cfg: RiskConfig = DEFAULT_CONFIG,
                 trigger: dict | None = None, writer: Callable[[DataFrame, int], None] | None = None,
                 time_col: str = "record_ts", name: str = "scored_sink") -> StreamingQuery:
    """Parse and score each micro-batch once and publish its rows, rejected messages and sums.

    ``writer`` replaces the function that writes the scored rows; it must
    leave them in ``paths.scored`` all the same. Sums are cut by windows of
    ``time_col``.
    """
    spark = source.sparkSession
    checkpoint = os.path.join(paths.checkpoints, "scored_sink")
    if folder_numbers(spark, paths.scored, "batch_id") and not folder_exists(spark, checkpoint):
        raise ValueError(f"{paths.scored} holds the rows of a stream whose checkpoint {checkpoint} is missing")
    write_rows = writer or batch_writer(paths.scored)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, rejected = (batch_folder(path, batch_id) for path in (paths.scored, paths.rejected))
        if not (folder_exists(spark, rows) and folder_exists(spark, rejected)):
            # Both outputs read this, so it holds each message in one form only.
            sorted_out = msg.records_or_payloads(msg.parse_messages(in_even_parts(batch))).persist()
            try:
                scored = score_transactions(sorted_out.where("step IS NOT NULL").drop("value"), bundle, cfg)
                write_rows(scored.select(*SCORED_SCHEMA.fieldNames()), batch_id)
                publish_folder(sorted_out.where("step IS NULL").select("msg_id", "value"), rejected)
            finally:
                sorted_out.unpersist()
        stored = batch.sparkSession.read.schema(SCORED_SCHEMA).parquet(rows)
        # One file: the window metrics take in one micro-batch after the other.
        publish_folder(batch_sums(stored, time_col, cfg).repartition(1), batch_folder(paths.sums, batch_id))
        if (batch_id + 1) % FOLD_BATCHES == 0:
            publish_folder(scored_totals(batch.sparkSession, paths).repartition(1), os.path.join(paths.totals, f"upto={batch_id}"))

    return start_sink(source.select("msg_id", "record_ts", "msg_value"), name, checkpoint, "append", trigger, write)


def _follow(spark: SparkSession, path: str, schema: str, options: dict[str, str] | None = None) -> DataFrame:
    """The published micro-batches in ``path`` as a stream."""
    make_folder(spark, path)
    return spark.readStream.schema(f"{schema}, batch_id bigint").options(**(options or {})).parquet(path).drop("batch_id")


def follow_scored(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The scored rows as a stream, for sinks beyond the job's own; nothing is scored again."""
    return _follow(spark, paths.scored, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCORED_SCHEMA))


def write_followed(spark: SparkSession, paths: StreamPaths, name: str, writer: Callable[[DataFrame, int], None],
                   trigger: dict | None = None) -> StreamingQuery:
    """Pass the scored rows on to one more sink, under a checkpoint named like it."""
    return start_sink(follow_scored(spark, paths), name, os.path.join(paths.checkpoints, name), "append", trigger, writer)


def write_rejected(spark: SparkSession, paths: StreamPaths, trigger: dict | None = None,
                   writer: Callable[[DataFrame, int], None] | None = None, name: str = "dead_letter_sink") -> StreamingQuery:
    """Pass rejected messages on to the dead-letter topic or folder."""
    return start_sink(_follow(spark, paths.rejected, "msg_id bigint, value string"), name,
                       os.path.join(paths.checkpoints, "dead_letter_sink"), "append", trigger,
                       writer or batch_writer(paths.dead_letters))


def write_window_metrics(spark: SparkSession, paths: StreamPaths, cfg: RiskConfig = DEFAULT_CONFIG,
                         trigger: dict | None = None, writer: Callable[[DataFrame, int], None] | None = None,
                         name: str = "window_metrics") -> StreamingQuery:
    """Merge the micro-batches' sums to windowed metrics and emit changed rows (update mode)."""
    sums = _follow(spark, paths.sums, SUMS_SCHEMA, {"maxFilesPerTrigger": "1"})
    return start_sink(merged_window_metrics(with_lateness(sums, "time", cfg), cfg), name,
                       os.path.join(paths.checkpoints, "window_metrics"), "update", trigger,
                       writer or batch_writer(paths.window_metrics))


SINK_NAMES = ("dead_letter_sink", "scored_sink", "window_metrics")


def _start_followers(spark: SparkSession, paths: StreamPaths, cfg: RiskConfig, trigger: dict | None, name_prefix: str,
                     writers: dict[str, Callable[[DataFrame, int], None]]) -> list[StreamingQuery]:
    return [write_rejected(spark, paths, trigger, writers.get("dead_letter_sink"), f"{name_prefix}dead_letter_sink"),
            write_window_metrics(spark, paths, cfg, trigger, writers.get("window_metrics"), f"{name_prefix}window_metrics")]


def start_stream_job(source: DataFrame, bundle: ModelBundle, paths: StreamPaths,
                     cfg: RiskConfig = DEFAULT_CONFIG, trigger: dict | None = None,
                     name_prefix: str = "",
                     writers: dict[str, Callable[[DataFrame, int], None]] | None = None,
                     time_col: str = "record_ts") -> list[StreamingQuery]:
    """Start the three queries of the job; each resumes from its own checkpoint.

    ``writers`` replaces the foreachBatch function of a sink by name (for
    example a Kafka writer for dead letters); the default publishes Parquet
    folders per micro-batch. Windows are cut by ``time_col``: the record
    time, or ``processed_at`` for the time of scoring.
    """
    writers = writers or {}
    first = write_scored(source, bundle, paths, cfg, trigger, writers.get("scored_sink"), time_col, f"{name_prefix}scored_sink")
    return [first, *_start_followers(source.sparkSession, paths, cfg, trigger, name_prefix, writers)]


def await_all(queries: list[StreamingQuery], timeout: float | None = None, poll_seconds: float = 0.5) -> None:
    """Wait until every query has ended. If one fails, the others are stopped and its error is raised at once.

    Queries that still run after ``timeout`` seconds raise a ``TimeoutError``;
    they are left running.
    """
    until = None if timeout is None else time.monotonic() + timeout
    while True:
        failed = next((q for q in queries if not q.isActive and q.exception() is not None), None)
        if failed is not None:
            for other in queries:
                if other.isActive:
                    other.stop()
            raise failed.exception()
        running = [q for q in queries if q.isActive]
        if not running:
            return
        if until is not None and time.monotonic() > until:
            raise TimeoutError(f"still running: {', '.join(str(q.name) for q in running)}")
        time.sleep(poll_seconds)


def run_stream_job(source: DataFrame, bundle: ModelBundle, paths: StreamPaths,
                   cfg: RiskConfig = DEFAULT_CONFIG, trigger: dict | None = None,
                   writers: dict[str, Callable[[DataFrame, int], None]] | None = None,
                   time_col: str = "record_ts") -> None:
    """Run the job until every query ends.

    ``{"availableNow": True}`` drains the source and stops. The sinks that
    follow the scored rows then start after those are complete.
    """
    if not (trigger or {}).get("availableNow"):
        await_all(start_stream_job(source, bundle, paths, cfg, trigger, writers=writers, time_col=time_col))
        return
    writers = writers or {}
    await_all([write_scored(source, bundle, paths, cfg, trigger, writers.get("scored_sink"), time_col)])
    await_all(_start_followers(source.sparkSession, paths, cfg, trigger, "", writers))


def scored_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Running totals of the scored table per hour, type and risk level.

    Reads the last folded totals and the sums of the micro-batches since,
    at most ``FOLD_BATCHES`` small files however long the job has run.
    """
    folded = folder_numbers(spark, paths.totals, "upto")
    since = [n for n in folder_numbers(spark, paths.sums, "batch_id") if not folded or n > folded[-1]]
    places = [batch_folder(paths.sums, n) for n in since] + [os.path.join(paths.totals, f"upto={n}") for n in folded[-1:]]
    if not places:
        return merged(spark.createDataFrame([], SUMS_SCHEMA))
    return merged(spark.read.schema(SUMS_SCHEMA).parquet(*places))


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    """The scored store with its explicit schema; an empty or missing store gives no rows."""
    try:
        return spark.read.schema(SCORED_SCHEMA).parquet(path).select(*SCORED_SCHEMA.fieldNames())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], SCORED_SCHEMA)
        raise


def scored_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Per micro-batch folder of the scored store: rows, and the first and last message id and record time."""
    return spark.read.schema("msg_id bigint, record_ts timestamp, batch_id bigint").parquet(path).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("msg_id").alias("first_msg_id"), F.max("msg_id").alias("last_msg_id"),
        F.min("record_ts").alias("first_record_ts"), F.max("record_ts").alias("last_record_ts"))


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    schema = "msg_id bigint, value string"
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def compact_window_metrics(spark: SparkSession, path: str, compacted: str, before_batch: int,
                           mode: str = "errorifexists") -> None:
    """Fold the emissions of micro-batches below ``before_batch`` into one table.

    Windows closed by the watermark never change again, so a long-running
    job can periodically replace its old emission folders by their merged
    rows (later emission wins) and keep :func:`current_window_metrics`
    reading a small log. The compacted table carries the last batch id it
    covers, so merging it with newer emissions stays correct.
    """
    schema = T.StructType(WINDOW_METRICS_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    old = spark.read.schema(schema).parquet(path).filter(F.col("batch_id") < before_batch)
    values = [c for c in WINDOW_METRICS_SCHEMA.fieldNames() if c not in ("window", "type")]
    latest = F.max_by(F.struct(*values, "batch_id"), F.col("batch_id"))
    old.groupBy("window", "type").agg(latest.alias("_v")).select(
        "window", "type", *[F.col(f"_v.{c}").alias(c) for c in values], F.col("_v.batch_id").alias("batch_id")
    ).write.mode(mode).parquet(compacted)


def current_window_metrics(spark: SparkSession, path: str) -> DataFrame:
    """One current row per window and type: the latest micro-batch's emission wins.

    Every micro-batch's emitted rows sit in their own ``batch_id`` folder,
    so a replayed micro-batch replaces its own rows and the merge below
    (latest batch per key, aggregated partially) stays idempotent.
    """
    schema = T.StructType(WINDOW_METRICS_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    try:
        emitted = spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], WINDOW_METRICS_SCHEMA)
        raise
    values = [c for c in WINDOW_METRICS_SCHEMA.fieldNames() if c not in ("window", "type")]
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return emitted.groupBy("window", "type").agg(latest.alias("_v")).select(
        "window", "type", *[F.col(f"_v.{c}").alias(c) for c in values])
