"""Batch form of the prediction service: validate requests, route variants, score.

Fields of request bodies are read as VARIANT, which keeps each field's JSON kind, so
the checks follow the service's request schema exactly:

* integer fields (``step``, the labels) accept JSON integers, numbers with
  a zero fraction and strings holding an integer, of any size;
* money fields accept numbers and strings holding a decimal number;
* ``type`` and the names accept only strings;
* the nine record fields are required and non-null; the labels may be
  absent or null; unknown fields are ignored; names are case-sensitive.

A body that is not one JSON object fails as ``body``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.features import encode_type
from txnrisk.functions.hashing import unit_interval
from txnrisk.functions.rows import rows_where
from txnrisk.operators.scoring import featurize_and_score
from txnrisk.schema import INT_FIELDS, LABEL_FIELDS, MONEY_FIELDS, TEXT_FIELDS, TRANSACTION_FIELDS, TRANSACTION_TYPES
from txnrisk.sources.messages import one_object
from txnrisk.sources.model_store import ModelBundle
from txnrisk.sources.workspace import write_once

BODY = "_body"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _kind(name: str) -> Column:
    return F.col(f"_k_{name}")


def _text(name: str) -> Column:
    return F.col(f"_s_{name}")


def _number(name: str) -> Column:
    return F.col(f"_d_{name}")


def _read_fields(calls: DataFrame, body_col: str) -> DataFrame:
    """Each field's JSON kind (null when absent, VOID for null), text and number, read once.

    The last value counts if a body names a field twice.
    """
    body = one_object(F.col(body_col), ", ".join(f"`{name}` variant" for name in TRANSACTION_FIELDS), STRICT_JSON, "type")
    parsed = calls.withColumn(BODY, body)
    cols = {"_is_object": F.col(BODY).isNotNull()}
    for name in TRANSACTION_FIELDS:
        value = F.col(f"{BODY}.{name}")
        cols[f"_k_{name}"] = F.schema_of_variant(value)
        cols[f"_s_{name}"] = F.try_variant_get(value, "$", "string")
        if name not in TEXT_FIELDS:
            cols[f"_d_{name}"] = F.try_variant_get(value, "$", "double")
    return parsed.withColumns(cols).drop(BODY)


def _is_number(kind: Column) -> Column:
    return kind.isin(*INTEGER_KINDS) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def _is_integer(name: str) -> Column:
    kind, number = _kind(name), _number(name)
    return (_is_number(kind) & (number % 1 == 0)) | ((kind == "STRING") & _text(name).rlike(INTEGER_TEXT))


def _int_value(name: str) -> Column:
    """The integer as BIGINT; null as well where it is larger than that."""
    return F.when(_is_integer(name), F.trim(_text(name)).try_cast("decimal(38,0)").try_cast("bigint"))


def _money_value(name: str) -> Column:
    kind, text = _kind(name), _text(name)
    from_number = F.when(_is_number(kind), _number(name))
    from_text = F.when((kind == "STRING") & text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
    return F.coalesce(from_number, from_text)


def _value(name: str) -> Column:
    if name in INT_FIELDS:
        return _int_value(name)
    if name in MONEY_FIELDS:
        return _money_value(name)
    return F.when(_kind(name) == "STRING", _text(name))


def _violation(name: str) -> Column:
    present = _kind(name).isNotNull() & (_kind(name) != "VOID")
    accepted = F.coalesce(_is_integer(name), F.lit(False)) if name in INT_FIELDS else _value(name).isNotNull()
    return F.when((present if name in LABEL_FIELDS else F.lit(True)) & ~(present & accepted), F.lit(name))


def _checked(calls: DataFrame, body_col: str) -> DataFrame:
    fields = _read_fields(calls, body_col)
    field_checks = F.array_compact(F.array(*[_violation(name) for name in TRANSACTION_FIELDS]))
    violations = F.when(F.col("_is_object"), field_checks).otherwise(F.array(F.lit("body")))
    return fields.withColumn("violations", violations)


def validate_requests(calls: DataFrame, id_col: str = "call_id", body_col: str = "body") -> DataFrame:
    """Per call: ``valid`` and the failing fields in record order ([] when none)."""
    return _checked(calls, body_col).select(
        id_col, (F.size("violations") == 0).alias("valid"), "violations")


def valid_requests(calls: DataFrame, id_col: str = "call_id", body_col: str = "body") -> DataFrame:
    """Valid requests as typed transaction rows (numeric strings read as numbers)."""
    checked = _checked(calls, body_col)
    return rows_where(checked, F.size("violations") == 0,
                      [F.col(id_col), *[_value(name).alias(name) for name in TRANSACTION_FIELDS]])


def assign_variant(df: DataFrame, fraction: float, seed: int = 42, id_col: str = "call_id",
                   has_challenger: bool = True) -> DataFrame:
    """challenger when a challenger exists and md5-derived u < fraction, else champion."""
    if not has_challenger or fraction <= 0:
        return df.withColumn("variant", F.lit("champion"))
    u = unit_interval(seed, F.col(id_col))
    return df.withColumn("variant", F.when(u < F.lit(fraction), "challenger").otherwise("champion"))


def coding_skew(requests: DataFrame, model: ModelBundle, fixed: Sequence[str] = TRANSACTION_TYPES) -> DataFrame:
    """How far ``model`` shifts if types are encoded by the ``fixed`` order instead of its own; one row."""
    both = featurize_and_score(requests, model, output="_own")
    both = featurize_and_score(both, replace(model, type_codes=tuple(fixed)), output="_fixed")
    return both.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(encode_type(model.type_codes) != encode_type(fixed)).alias("miscoded"),
        F.count_if((F.col("_own") > 0.5) != (F.col("_fixed") > 0.5)).alias("flags_changed"),
        F.avg(F.abs(F.col("_own") - F.col("_fixed"))).alias("mean_abs_difference")).select(
        F.lit(model.model_version).cast("int").alias("model_version"), F.lit(model.stage).alias("stage"), "*")


def predict(requests: DataFrame, champion: ModelBundle, challenger: ModelBundle | None = None,
            fraction: float = 0.0, seed: int = 42, id_col: str = "call_id") -> DataFrame:
    """Score valid requests with the assigned model: probability, version and variant.

    Each variant's rows are scored only by their own model (two filtered
    branches, then a union), so no row is scored twice. No business rule is
    applied, as in the online service.
    """
    routed = assign_variant(requests, fraction, seed, id_col, challenger is not None)
    if challenger is not None and not routed.isStreaming:
        # Both branches read the validated requests; parse the bodies once.
        routed = write_once(routed, "routed-requests")
    branches = [("champion", champion)] + ([("challenger", challenger)] if challenger else [])
    out = None
    for name, model in branches:
        part = routed.filter(F.col("variant") == name)
        part = featurize_and_score(part, model).select(
            id_col, "fraud_probability", F.lit(str(model.model_version)).alias("model_version"), "variant")
        out = part if out is None else out.unionByName(part)
    return out
