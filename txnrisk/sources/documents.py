"""Scored transactions as documents instead of columns.

A document store keeps one document per row and has no schema of its own, so
the reader brings the declared types. ``json`` folders need no connector;
any other format that Spark can write and read, such as ``mongodb``, works
with its own options.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txnrisk.sources.workspace import folder_exists, publish_folder
from txnrisk.streaming.job import batch_folder

# JSON texts that read back as written: times with microseconds in UTC, NaN
# and infinities by name, and control characters inside texts.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC", "allowNonNumericNumbers": "true",
                "allowUnquotedControlChars": "true", "mode": "FAILFAST"}


def _options(fmt: str, options: dict[str, str] | None) -> dict[str, str]:
    return {**(JSON_OPTIONS if fmt == "json" else {}), **(options or {})}


def document_writer(path: str | None, fmt: str = "json", options: dict[str, str] | None = None) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that appends each micro-batch to a document store.

    With a ``path`` each micro-batch is one folder that is published once.
    A store without one, addressed by ``options`` alone, gets the documents
    appended; give it a unique key if a micro-batch that runs again must not
    repeat them.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if path:
            publish_folder(batch, batch_folder(path, batch_id), fmt, _options(fmt, options))
        else:
            batch.write.format(fmt).mode("append").options(**_options(fmt, options)).save()

    return write


def read_documents(spark: SparkSession, schema: T.StructType, path: str | None = None, fmt: str = "json",
                   options: dict[str, str] | None = None) -> DataFrame:
    """All documents with the declared types of ``schema``; a field that a document lacks is null.

    A folder that doesn't exist yet gives no rows.
    """
    if path and not folder_exists(spark, path):
        return spark.createDataFrame([], schema)
    found = spark.read.format(fmt).schema(schema).options(**_options(fmt, options)).load(path)
    return found.select(*schema.fieldNames())
