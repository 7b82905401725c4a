"""The lasting scored store of a landing folder.

Reports read what the stream job has stored; they score nothing. Before a
report reads, the job scores the messages that landed since its last run,
from its own checkpoint. Stores lie in the folder that ``spark.txnrisk.store``
names. Without that setting they last as long as the application, under its
checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.plans.common import bundle
from txnrisk.sources.tables import table_path
from txnrisk.sources.workspace import checkpoint_root, folder_exists, folder_numbers, make_folder, publish_folder
from txnrisk.streaming import job

FILES_SCHEMA = "path string, modificationTime timestamp, length bigint"
_ONE_WRITER = threading.Lock()


def table_files(spark: SparkSession, root: str, *names: str) -> DataFrame:
    """Path, time and size of each file of some landed tables; their content isn't read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(
        [table_path(root, name) for name in names]).select("path", "modificationTime", "length")


def _compare(files: DataFrame, path: str) -> tuple[bool, bool]:
    """Whether some of the files listed in ``path`` are gone or changed, and whether ``files`` has others."""
    listed = files.sparkSession.read.schema(FILES_SCHEMA).parquet(path)
    sides = listed.withColumn("side", F.lit(-1)).unionByName(files.withColumn("side", F.lit(1)))
    low, high = sides.groupBy(*files.columns).agg(F.sum("side").alias("side")).agg(F.min("side"), F.max("side")).first()
    return (low or 0) < 0, (high or 0) > 0


def current_store(spark: SparkSession, root: str) -> job.StreamPaths:
    """The scored store of the topic landed in ``root``, after scoring what is new there.

    Files may be added to the topic at any time. If the models have changed,
    or a file that was scored has changed or is gone, a new store is begun.
    One application at a time may keep up a store; others can read it with
    the functions of :mod:`txnrisk.streaming.job`.
    """
    models = table_files(spark, root, "model_registry", "model_nodes").orderBy("path").collect()
    name = hashlib.sha256(f"{table_path(root, 'payment_messages')} {models}".encode()).hexdigest()[:16]
    home = os.path.join(spark.conf.get("spark.txnrisk.store", None) or os.path.join(checkpoint_root(spark), "scored-stores"), name)
    with _ONE_WRITER:
        files = table_files(spark, root, "payment_messages")
        version = max(folder_numbers(spark, home, "store"), default=0)
        here = os.path.join(home, f"store={version}")
        runs = folder_numbers(spark, os.path.join(here, "begun"), "run")
        if runs:
            # The last run may have scored any file that was there when it began.
            changed, more = _compare(files, os.path.join(here, "begun", f"run={runs[-1]}"))
            if changed:
                here, runs = os.path.join(home, f"store={version + 1}"), []
            elif not more and folder_exists(spark, os.path.join(here, "done", f"run={runs[-1]}")):
                return job.StreamPaths.under(here)
        run = runs[-1] + 1 if runs else 0
        publish_folder(files, os.path.join(here, "begun", f"run={run}"))
        paths = job.StreamPaths.under(here)
        source = job.read_message_table(spark, table_path(root, "payment_messages"))
        # Reports need no other sink; those can follow the store whenever they are started.
        job.await_all([job.write_scored(source, bundle(spark, root), paths, trigger={"availableNow": True})])
        make_folder(spark, os.path.join(here, "done", f"run={run}"))
        return paths


def stored_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every scored message; a report reads only the columns that it needs."""
    return job.read_scored(spark, current_store(spark, root).scored)


def stored_totals(spark: SparkSession, root: str) -> DataFrame:
    """The store's running totals per hour, type and risk level."""
    return job.scored_totals(spark, current_store(spark, root))
