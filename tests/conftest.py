import os
import sys

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def fixed_model():
    """Three small trees (is_transfer_or_cashout, dest_balance_unchanged, amount paths)."""
    from txnrisk.sources.model_store import bundle_from_rows

    feature_cols = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
                    "balance_drained", "dest_balance_unchanged", "amount_to_balance_ratio",
                    "hour_of_day", "is_transfer_or_cashout", "type_encoded"]
    meta = {"model_version": 7, "stage": "champion", "base_score": 0.5, "feature_cols": feature_cols,
            "type_codes": ["PAYMENT", "TRANSFER", "CASH_OUT", "DEBIT", "CASH_IN"]}

    def split(tree, node, feature, thr, yes, no, missing):
        return {"tree": tree, "node": node, "feature": feature, "threshold": thr, "yes_node": yes,
                "no_node": no, "missing_node": missing, "leaf_value": None}

    def leaf(tree, node, value):
        return {"tree": tree, "node": node, "feature": None, "threshold": None, "yes_node": None,
                "no_node": None, "missing_node": None, "leaf_value": value}

    rows = [
        split(0, 0, "is_transfer_or_cashout", 0.5, 1, 2, 1), leaf(0, 1, -2.5),
        split(0, 2, "balance_drained", 0.5, 3, 4, 3), leaf(0, 3, -1.0), leaf(0, 4, 0.75),
        split(1, 0, "dest_balance_unchanged", 0.5, 1, 2, 1), leaf(1, 1, -1.0),
        split(1, 2, "amount_to_balance_ratio", 2.0, 3, 4, 3), leaf(1, 3, 1.0), leaf(1, 4, -1.75),
        split(2, 0, "amount", 100000.0, 1, 2, 1), leaf(2, 1, -0.5),
        split(2, 2, "hour_of_day", 6.0, 3, 4, 3), leaf(2, 3, 0.5), leaf(2, 4, 0.125),
    ]
    return bundle_from_rows(meta, rows)
