"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.sources.workspace import scratch_path

# Row number within a stored table.
ROW = "__row"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    This cuts the lineage and fixes generated numbers: an executor that is
    lost afterwards costs nothing, because the table is not on its disk.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(documents: DataFrame) -> DataFrame:
    """``documents`` with a number for each row in the column ``ROW``.

    Rows can be told apart although ids are null or repeat. A number is made
    of the row's file and its place in that file, so it is the same in every
    job, however the cluster's size splits the scan. ``documents`` must be a
    stored Parquet table.
    """
    def plain(path: Column) -> Column:
        return F.regexp_replace(path, "^([^/:]+:)/+", "$1/")  # file:///a and file:/a are one path

    files = documents.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit("\n".join(sorted(documents.inputFiles()))), "\n")).alias("__file", "__path"))
    place = documents.metadataColumn("_metadata")
    placed = documents.select("*", place["row_index"].alias("__index"), plain(place["file_path"]).alias("__path"))
    file = F.coalesce("__file", F.raise_error(F.concat(F.lit("not a file of the table: "), "__path")).cast("int"))
    return (placed.join(F.broadcast(files.select("__file", plain(F.col("__path")).alias("__path"))), "__path", "left")
            .withColumn(ROW, F.shiftleft(file.cast("long"), 40) + F.col("__index")).drop("__file", "__path", "__index"))
