"""A SparkSession configured for the risk jobs."""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC times, adaptive execution with skew
# handling, and Arrow batches for the vectorised scorer.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "20000",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "txnrisk",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    The vectorised scorer and the statistics helpers run in Python workers.
    The package is zipped on the driver and distributed with
    ``SparkContext.addPyFile``, the programmatic form of ``--py-files``;
    a cluster that already has the package installed is unaffected.
    """
    import os
    import shutil
    import tempfile

    import txnrisk

    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId in _SHIPPED:
            return
        package_dir = os.path.dirname(os.path.abspath(txnrisk.__file__))
        staging = tempfile.mkdtemp(prefix="txnrisk-code-")
        archive = shutil.make_archive(os.path.join(staging, "txnrisk"), "zip",
                                      root_dir=os.path.dirname(package_dir), base_dir="txnrisk")
        sc.addPyFile(archive)
        _SHIPPED.add(sc.applicationId)
