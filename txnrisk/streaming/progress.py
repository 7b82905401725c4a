"""Micro-batch progress of running stream queries as a table keyed by query and batch."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

PROGRESS_SCHEMA = (
    "query_name string, query_id string, run_id string, batch_id bigint, ts string, "
    "num_input_rows bigint, input_rows_per_second double, processed_rows_per_second double, "
    "batch_duration_ms bigint"
)


class ProgressRecorder(StreamingQueryListener):
    """Keeps one small record per reported micro-batch.

    A long-running job calls :meth:`flush` now and then to append the
    records to a table and empty the buffer. Nothing is dropped in between.
    """

    def __init__(self) -> None:
        self._rows: list[tuple] = []
        self._lock = threading.Lock()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        duration = (p.durationMs or {}).get("triggerExecution")
        row = (p.name, str(p.id), str(p.runId), int(p.batchId), p.timestamp, int(p.numInputRows),
               float(p.inputRowsPerSecond), float(p.processedRowsPerSecond),
               int(duration) if duration is not None else None)
        with self._lock:
            self._rows.append(row)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def table(self, spark: SparkSession) -> DataFrame:
        """Buffered progress; the timestamp is parsed to TIMESTAMP."""
        with self._lock:
            rows = list(self._rows)
        df = spark.createDataFrame(rows, PROGRESS_SCHEMA)
        return df.withColumn("ts", df["ts"].cast("timestamp"))

    def flush(self, spark: SparkSession, path: str) -> int:
        """Append the buffered records to the Parquet table at ``path``; returns how many."""
        with self._lock:
            rows = list(self._rows)
        if rows:
            df = spark.createDataFrame(rows, PROGRESS_SCHEMA)
            df.withColumn("ts", df["ts"].cast("timestamp")).write.mode("append").parquet(path)
        # Only what was written leaves the buffer; a failed write keeps it.
        with self._lock:
            del self._rows[:len(rows)]
        return len(rows)


def record_progress(spark: SparkSession) -> ProgressRecorder:
    """Register a recorder on the session's stream manager and return it."""
    recorder = ProgressRecorder()
    spark.streams.addListener(recorder)
    return recorder
