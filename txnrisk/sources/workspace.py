"""Shared working folders for lineage cuts, saved bundles and stream state.

Jobs write intermediate tables under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``). Only a local-mode session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for local sessions when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnrisk-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``name``."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def write_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the checkpoint root, and read back.

    For rows that one job reads several times. The table belongs to that job
    alone, so a later job always works on current data.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _on_store(spark: SparkSession, path: str):
    """The file system that holds ``path``, whatever its kind, and the path in its own form."""
    sc = spark.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(sc._jsc.hadoopConfiguration()), place


def folder_exists(spark: SparkSession, path: str) -> bool:
    store, place = _on_store(spark, path)
    return store.exists(place)


def make_folder(spark: SparkSession, path: str) -> None:
    store, place = _on_store(spark, path)
    store.mkdirs(place)


def folder_numbers(spark: SparkSession, path: str, key: str) -> list[int]:
    """The numbers ``n`` of the folders ``key=n`` in ``path``, ascending; none if ``path`` doesn't exist."""
    store, place = _on_store(spark, path)
    if not store.exists(place):
        return []
    names = [entry.getPath().getName() for entry in store.listStatus(place)]
    return sorted(int(name[len(key) + 1:]) for name in names if name.startswith(f"{key}="))


def publish_folder(df: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Write ``df`` so that the folder ``path`` appears only once it is complete.

    A folder that exists is complete already and stays as it is, so work
    that is done again after a failure doesn't change what readers have
    seen. Rows are written to a hidden folder beside ``path``, which is then
    renamed; the file system must rename folders in one step, as HDFS does.
    """
    spark = df.sparkSession
    if folder_exists(spark, path):
        return
    parent, name = os.path.split(path)
    staged = os.path.join(parent, f"_{name}-{uuid.uuid4().hex}")
    df.write.format(fmt).options(**(options or {})).save(staged)
    store, source = _on_store(spark, staged)
    if not store.rename(source, _on_store(spark, path)[1]):
        raise OSError(f"could not rename {staged} to {path}")
