"""The transaction record and the derived schemas, declared once.

Field spellings follow the source data: ``oldbalanceOrg`` has no ``i``,
``newbalanceOrig`` does.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven transaction fields in record order.
TRANSACTION_FIELDS = (
    "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
)
INT_FIELDS = ("step", "isFraud", "isFlaggedFraud")
MONEY_FIELDS = ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
TEXT_FIELDS = ("type", "nameOrig", "nameDest")
LABEL_FIELDS = ("isFraud", "isFlaggedFraud")

# Fields the prediction service and the published record contract require.
REQUIRED_FIELDS = TRANSACTION_FIELDS[:9]

# The five transaction types of the record contract.
TRANSACTION_TYPES = ("PAYMENT", "TRANSFER", "CASH_OUT", "DEBIT", "CASH_IN")


def _field_type(name: str) -> T.DataType:
    if name in INT_FIELDS:
        return T.IntegerType()
    if name in MONEY_FIELDS:
        return T.DoubleType()
    return T.StringType()


TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(name, _field_type(name), True) for name in TRANSACTION_FIELDS]
)

# Derived model inputs, in the order the models expect after the money fields.
FEATURE_COLUMNS = (
    "balance_drained", "dest_balance_unchanged", "amount_to_balance_ratio",
    "hour_of_day", "is_transfer_or_cashout", "type_encoded",
)
INDICATOR_FEATURES = ("balance_drained", "dest_balance_unchanged", "is_transfer_or_cashout")

# Columns the scoring job appends to each transaction.
SCORED_EXTRA_SCHEMA = T.StructType([
    T.StructField("balance_drained", T.BooleanType()),
    T.StructField("dest_balance_unchanged", T.BooleanType()),
    T.StructField("amount_to_balance_ratio", T.DoubleType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("is_transfer_or_cashout", T.BooleanType()),
    T.StructField("type_encoded", T.IntegerType()),
    T.StructField("fraud_probability", T.DoubleType()),
    T.StructField("model_flag", T.BooleanType()),
    T.StructField("rule_engine_flag", T.BooleanType()),
    T.StructField("rule_triggered", T.StringType()),
    T.StructField("fraud_flag", T.BooleanType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
])

# A scored stream row: landing id and record time, the record, then the decisions.
SCORED_SCHEMA = T.StructType(
    [T.StructField("msg_id", T.LongType()), T.StructField("record_ts", T.TimestampType())]
    + list(TRANSACTION_SCHEMA.fields)
    + list(SCORED_EXTRA_SCHEMA.fields)
)

WINDOW_METRICS_SCHEMA = T.StructType([
    T.StructField("window", T.StructType([
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
    ])),
    T.StructField("type", T.StringType()),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("fraud_count", T.LongType()),
    T.StructField("avg_fraud_score", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])
