"""The labelled transaction history: a headed CSV, kept as text until converted.

Conversion rules (one line at a time, all as native Column expressions):

* leading and trailing white space is ignored before a number is read;
* ``step`` and the labels take an optional sign and decimal digits within
  the 32-bit signed range (``1.0`` is rejected);
* money fields take a decimal number with optional sign, fraction and
  exponent, or NaN / Infinity in any case (``1,234.50`` and ``abc`` are
  rejected);
* a null or empty ``step`` or money field rejects the line; a null or empty
  label becomes 0; ``type`` and the names are kept exactly as given.

Rejected lines are not lost: :func:`ledger_rejects` lists each with the
first field that failed, so accepted and rejected lines partition the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.rows import rows_where
from txnrisk.schema import INT_FIELDS, LABEL_FIELDS, MONEY_FIELDS, TRANSACTION_FIELDS

# Accepted spellings, matched after trimming white space.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
MONEY_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(?i:nan|infinity)$"


# White space ignored around numbers: the characters of the regex class \s.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _trimmed(name: str) -> Column:
    return F.trim(F.col(name), F.lit(WHITE_SPACE))


def _int_value(name: str) -> Column:
    text = _trimmed(name)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def _money_value(name: str) -> Column:
    text = _trimmed(name)
    return F.when(text.rlike(MONEY_PATTERN), text.try_cast("double"))


def _is_blank(name: str) -> Column:
    return F.col(name).isNull() | (_trimmed(name) == "")


def _converted(name: str) -> Column:
    """Typed value of one field, null when the field does not convert."""
    if name in LABEL_FIELDS:
        return F.when(_is_blank(name), F.lit(0)).otherwise(_int_value(name))
    if name in INT_FIELDS:
        return _int_value(name)
    if name in MONEY_FIELDS:
        return _money_value(name)
    return F.col(name)


def _fails(name: str) -> Column:
    """True when ``name`` makes the line unconvertible; never null."""
    if name in LABEL_FIELDS:
        return ~_is_blank(name) & _int_value(name).isNull()
    if name in INT_FIELDS or name in MONEY_FIELDS:
        return _converted(name).isNull()
    return F.lit(False)


def _first_failure() -> Column:
    """Name of the first failing field in header order, null when the line converts."""
    expr = F.lit(None).cast("string")
    for name in reversed(TRANSACTION_FIELDS):
        expr = F.when(_fails(name), F.lit(name)).otherwise(expr)
    return expr


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed transaction CSV as text, one column per header field.

    Every field stays a string so that :func:`coerce_transactions` decides
    what converts; short lines give null trailing fields. ``line_no`` is
    unique and increases with file name and line (it is not dense), which is
    what first-appearance ordering needs.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("mode", "PERMISSIVE").csv(path))
    place = {"_file": F.col("_metadata.file_path"), "_start": F.col("_metadata.file_block_start")}
    # One row per split of a file, numbered by file name and position in the file.
    splits = raw.select(*[c.alias(n) for n, c in place.items()]).distinct().withColumn(
        "_split", F.row_number().over(Window.orderBy("_file", "_start")).cast("bigint"))
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return (raw.withColumns({**place, "_row": row}).join(splits, list(place))
            .withColumn("line_no", F.shiftleft("_split", 33) + F.col("_row")).drop(*place, "_split", "_row"))


def coerce_transactions(raw: DataFrame, id_col: str = "line_no") -> DataFrame:
    """Typed transaction rows for every line whose fields all convert."""
    typed = raw.withColumn("_failed", _first_failure())
    return rows_where(typed, F.col("_failed").isNull(),
                      [F.col(id_col), *[_converted(name).alias(name) for name in TRANSACTION_FIELDS]])


def ledger_rejects(raw: DataFrame, id_col: str = "line_no") -> DataFrame:
    """Lines that do not convert: id, first failing field and its raw text."""
    failed = raw.withColumn("field", _first_failure())
    raw_value = F.lit(None).cast("string")
    for name in TRANSACTION_FIELDS:
        raw_value = F.when(F.col("field") == name, F.col(name)).otherwise(raw_value)
    return rows_where(failed, F.col("field").isNotNull(),
                      [F.col(id_col), F.col("field"), raw_value.alias("raw_value")])


def quarantine(raw: DataFrame, accepted_path: str, rejected_path: str,
               id_col: str = "line_no", mode: str = "errorifexists") -> None:
    """Write the typed rows and the rejected lines as two tables."""
    coerce_transactions(raw, id_col).write.mode(mode).parquet(accepted_path)
    ledger_rejects(raw, id_col).write.mode(mode).parquet(rejected_path)
