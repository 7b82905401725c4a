"""The six derived model features, written once for batch and stream alike.

Each function returns a Column over the transaction fields, so the features
stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.schema import INDICATOR_FEATURES, MONEY_FIELDS


def balance_drained() -> Column:
    """1 when the sender's balance after the transaction is exactly 0; null gives 0."""
    return F.when(F.col("newbalanceOrig") == 0.0, 1).otherwise(0)


def dest_balance_unchanged() -> Column:
    """1 when the recipient balance did not move (NaN equals NaN); null gives 0."""
    return F.when(F.col("newbalanceDest") == F.col("oldbalanceDest"), 1).otherwise(0)


def amount_to_balance_ratio() -> Column:
    """amount / (oldbalanceOrg + 1); null on a null operand or a zero divisor."""
    return F.try_divide(F.col("amount"), F.col("oldbalanceOrg") + F.lit(1.0))


def hour_of_day() -> Column:
    """step modulo 24 in 0..23 (step -1 gives 23)."""
    return F.pmod(F.col("step"), F.lit(24))


def is_transfer_or_cashout() -> Column:
    """1 when type is exactly TRANSFER or CASH_OUT (case and spaces matter)."""
    return F.when(F.col("type").isin("TRANSFER", "CASH_OUT"), 1).otherwise(0)


def encode_type(type_codes: Sequence[str]) -> Column:
    """Position of ``type`` in the model's code list, from 0; -1 when absent or null."""
    codes = F.array(*[F.lit(code) for code in type_codes])
    pos = F.array_position(codes, F.col("type"))
    return F.when(pos > 0, (pos - 1).cast("int")).otherwise(F.lit(-1))


def with_features(df: DataFrame, type_codes: Sequence[str]) -> DataFrame:
    """Append the six features as integers and doubles (the model-input form)."""
    return df.withColumns({
        "balance_drained": balance_drained(),
        "dest_balance_unchanged": dest_balance_unchanged(),
        "amount_to_balance_ratio": amount_to_balance_ratio(),
        "hour_of_day": hour_of_day(),
        "is_transfer_or_cashout": is_transfer_or_cashout(),
        "type_encoded": encode_type(type_codes),
    })


def indicators_to_boolean(df: DataFrame) -> DataFrame:
    """Rewrite the three 0/1 indicators as booleans, as the scored table stores them."""
    return df.withColumns({name: F.col(name) == 1 for name in INDICATOR_FEATURES})


def indicators_to_int(df: DataFrame) -> DataFrame:
    """Inverse of :func:`indicators_to_boolean` for stored scored rows."""
    return df.withColumns({name: F.col(name).cast("int") for name in INDICATOR_FEATURES})


def feature_matrix(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """The model inputs in ``feature_cols`` order, all as doubles."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in feature_cols])


__all__ = [
    "MONEY_FIELDS", "amount_to_balance_ratio", "balance_drained", "dest_balance_unchanged",
    "encode_type", "feature_matrix", "hour_of_day", "indicators_to_boolean",
    "indicators_to_int", "is_transfer_or_cashout", "with_features",
]
