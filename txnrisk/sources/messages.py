"""The transaction topic: publish, land, parse and route messages.

A message carries the sender name as key and the record as UTF-8 JSON.
Parsing follows the fixed record schema: names are case-sensitive, single
quotes and the NaN token are accepted, unknown fields are ignored, a field
of the wrong JSON kind becomes null. Only ``step`` is checked: a record
without a usable 32-bit integer ``step`` is a dead letter, kept as its
original payload. Valid rows and dead letters partition the input exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.functions.rows import rows_where
from txnrisk.schema import MONEY_FIELDS, TRANSACTION_FIELDS, TRANSACTION_SCHEMA

PARSED = "_record"

# from_json options: permissive records, single quotes and NaN tokens allowed.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "true", "allowNonNumericNumbers": "true"}


def payload_text(value_col: str = "msg_value") -> Column:
    """The message value as UTF-8 text (null stays null)."""
    return F.col(value_col).cast("string")


def one_object(text: Column, schema: T.StructType | str, options: dict[str, str], seal: str) -> Column:
    """The record in ``text``, null unless the text is one JSON object alone.

    The text is read as the first element of an array whose second one
    carries a digest of the text in the text field ``seal``. No text holds
    its own digest, so only if it is one complete object are there two
    elements with the digest in its place; what follows an object, or closes
    the array early, isn't ignored.
    """
    fields = schema if isinstance(schema, str) else ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    sealed = F.concat(F.lit("["), text, F.lit(f',{{"{seal}":"'), F.md5(text), F.lit('"}]'))
    records = F.from_json(sealed, f"array<struct<{fields}>>", options)
    # A lambda names the array, so the text is parsed once.
    whole = lambda found: (F.size(found) == 2) & (found[1][seal].cast("string") == F.md5(text))
    return F.transform(F.array(records), lambda found: F.when(whole(found), found[0]))[0]


def parse_messages(df: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add the parsed record struct; the raw payload stays for dead letters."""
    return df.withColumn(PARSED, one_object(payload_text(value_col), TRANSACTION_SCHEMA, JSON_OPTIONS, "type"))


def usable(parsed: DataFrame) -> Column:
    """True when the record has a non-null integer step; never null."""
    return F.col(f"{PARSED}.step").isNotNull()


def valid_rows(parsed: DataFrame, keep: tuple[str, ...] = ("msg_id", "record_ts")) -> DataFrame:
    """Usable records flattened to typed columns, after the kept landing columns."""
    return rows_where(parsed, usable(parsed), [
        *[F.col(c) for c in keep], *[F.col(f"{PARSED}.{name}").alias(name) for name in TRANSACTION_FIELDS]
    ])


def dead_letters(parsed: DataFrame, keep: tuple[str, ...] = ("msg_id",),
                 value_col: str = "msg_value") -> DataFrame:
    """The exact complement of :func:`valid_rows`, as the original text payload."""
    return rows_where(parsed, ~usable(parsed), [*[F.col(c) for c in keep], payload_text(value_col).alias("value")])


def records_or_payloads(parsed: DataFrame, keep: tuple[str, ...] = ("msg_id", "record_ts"),
                        value_col: str = "msg_value") -> DataFrame:
    """Every message with its typed columns, and its text payload as ``value`` if it is a dead letter.

    Dead letters are the rows without ``step``. Plain columns of usable records
    take a fifth of the memory of the parsed struct beside its payload.
    """
    return parsed.select(*keep, *[F.col(f"{PARSED}.{name}").alias(name) for name in TRANSACTION_FIELDS],
                         F.when(~usable(parsed), payload_text(value_col)).alias("value"))


def parse_transaction_messages(messages: DataFrame) -> DataFrame:
    """Landed messages to typed transaction rows (duplicates kept)."""
    return valid_rows(parse_messages(messages))


def route_dead_letters(messages: DataFrame) -> DataFrame:
    """Landed messages without a usable step, as ``msg_id`` and text ``value``."""
    return dead_letters(parse_messages(messages))


def recover_dead_letters(dead: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """Every dead letter with ``recovered`` and, if its step was only spelled wrongly, the record's fields.

    A step may be a string of digits with a sign and white space around it,
    or a number with a zero fraction. The payload stays in ``value``.
    """
    def with_step(kind: T.DataType) -> T.StructType:
        return T.StructType([T.StructField("step", kind) if f.name == "step" else f for f in TRANSACTION_SCHEMA.fields])

    # Read as a number, a string gives null; read as text, both give their spelling.
    read = dead.withColumns({"_number": one_object(F.col("value"), with_step(T.DoubleType()), JSON_OPTIONS, "type"),
                             "_text": one_object(F.col("value"), with_step(T.StringType()), JSON_OPTIONS, "type")})
    number, text = F.col("_number.step"), F.col("_text.step")
    step = F.when(number.isNotNull(), F.when((number % 1 == 0) & (F.abs(number + 0.5) < 2**31), number.cast("int"))).otherwise(
        F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.regexp_replace(text, r"\s", "").try_cast("int")))
    out = read.withColumns({"step": step, "recovered": step.isNotNull()})
    return out.select(id_col, "recovered", "step", *[F.when(F.col("recovered"), F.col(f"_text.{name}")).alias(name)
                                                     for name in TRANSACTION_FIELDS if name != "step"], "value")


def dedupe_landed(messages: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """One row per landing id; the landing wrote some rows twice as identical copies.

    Producer re-sends carry a new id and are kept. The aggregation is partial
    before the shuffle, so repeated ids collapse map-side.
    """
    return messages.dropDuplicates([id_col])


def encode_messages(df: DataFrame, id_col: str = "line_no") -> DataFrame:
    """Key = nameOrig, value = the record as JSON text (NaN written as the token NaN)."""
    record = F.struct(*[F.col(name) for name in TRANSACTION_FIELDS])
    text = F.to_json(record, {"ignoreNullFields": "false"})
    # Quotes inside a text value are escaped, so only the money fields themselves match.
    bare = F.regexp_replace(text, f'"({"|".join(MONEY_FIELDS)})":"(NaN|-?Infinity)"', '"$1":$2')
    return df.select(
        F.col(id_col),
        F.col("nameOrig").alias("msg_key"),
        bare.alias("msg_value"),
    )


def write_messages(messages: DataFrame, sink: str, options: dict[str, str] | None = None,
                   path: str | None = None, mode: str = "errorifexists") -> None:
    """Publish keyed messages in bulk to a Kafka topic or a folder.

    For ``sink='kafka'`` pass ``kafka.bootstrap.servers`` and ``topic`` in
    ``options``; the producer settings ``acks=all`` and idempotence make
    every message acknowledged before the write completes. Any other sink
    is a file format written to ``path``.
    """
    opts = dict(options or {})
    out = messages.select(
        F.col("msg_key").cast("binary").alias("key"), F.col("msg_value").cast("binary").alias("value")
    )
    if sink == "kafka":
        opts.setdefault("kafka.acks", "all")
        opts.setdefault("kafka.enable.idempotence", "true")
        opts.setdefault("kafka.compression.type", "lz4")
        out.write.format("kafka").options(**opts).save()
    else:
        messages.write.format(sink).options(**opts).mode(mode).save(path)
