"""Container log indexing as a stream: the batch tagging, filed under one folder per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txnrisk.operators.monitoring import tag_logs


def start_log_indexing(logs: DataFrame, path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Tag each shipped line and append it to ``path/day=yyyy.MM.dd`` (exactly once per file sink)."""
    return (tag_logs(logs).writeStream.format("parquet").partitionBy("day")
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start(path))
