"""Plans for investigators: why an alert was raised, and which accounts belong to one case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.features import indicators_to_int, with_features
from txnrisk.operators.explanations import explain_scores, typical_values
from txnrisk.operators.rings import account_rings
from txnrisk.plans.common import bundle, ledger
from txnrisk.plans.store import stored_scores


def explain_model_alerts(spark: SparkSession, root: str) -> DataFrame:
    """What each input contributed to the probability of every transaction that the model flagged.

    Typical values are those of the labelled history.
    """
    champion = bundle(spark, root)
    typical = typical_values(with_features(ledger(spark, root), champion.type_codes), champion.feature_cols)
    flagged = stored_scores(spark, root).where("model_flag").dropDuplicates(["msg_id"])
    return explain_scores(indicators_to_int(flagged), champion, typical)


def fraud_rings(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that flagged transactions connect, with the size and money of their ring."""
    flagged = stored_scores(spark, root).where("fraud_flag").select("msg_id", "record_ts", "nameOrig", "nameDest", "amount")
    return account_rings(flagged.dropDuplicates(["msg_id"]))
