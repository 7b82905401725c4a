"""Repeatable hashing for sampling, routing and splits.

MD5 is used because every SQL engine offers it, so a sample or a traffic
split can be reproduced outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed: int, id_col: Column) -> Column:
    """Lower-case hex MD5 of the text '<seed>:<id>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))


def unit_interval(seed: int, id_col: Column) -> Column:
    """First 8 hex digits of :func:`seeded_md5` as an unsigned integer over 2^32."""
    head = F.substring(seeded_md5(seed, id_col), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(4294967296.0)
