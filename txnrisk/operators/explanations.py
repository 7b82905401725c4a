"""Which inputs drive a model's fraud probability."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.operators.drift import values_by_column
from txnrisk.operators.ordered import prefix_before
from txnrisk.operators.scoring import traverse
from txnrisk.session import ship_package
from txnrisk.sources.model_store import ModelBundle
from txnrisk.sources.workspace import write_once


def typical_values(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """The median of each column, without null and NaN; of two middle values the lower. None if nothing remains.

    Exact: equal values are counted first, and running counts are made per value range.
    """
    counts = write_once(values_by_column(df, cols).groupBy("_col", "value").agg(F.count(F.lit(1)).alias("n")), "input-values")
    ranked = prefix_before(counts, "value", {"below": ("sum", "n")}, group_cols=["_col"])
    totals = counts.groupBy("_col").agg(F.sum("n").alias("total"))
    upper_half = ranked.join(totals, "_col").where(2 * (F.col("below") + F.col("n")) >= F.col("total"))
    found = dict(upper_half.groupBy("_col").agg(F.min("value")).collect())  # a row per column
    return {name: found.get(i) for i, name in enumerate(cols)}


def explain_scores(scored: DataFrame, bundle: ModelBundle, typical: Mapping[str, float | None], id_col: str = "msg_id") -> DataFrame:
    """One row per scored transaction and model input: the probability if only this input had its typical value.

    ``scored`` holds the model inputs as numbers and ``fraud_probability``.
    Inputs that are derived from another one stay as they are.
    """
    ship_package(scored.sparkSession)
    cols = bundle.feature_cols
    shared = scored.sparkSession.sparkContext.broadcast((bundle, [np.nan if typical[c] is None else typical[c] for c in cols]))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def if_typical(given: pd.Series, *inputs: pd.Series) -> pd.Series:
        model, values = shared.value
        x = np.column_stack([s.to_numpy(dtype=np.float64, na_value=np.nan) for s in inputs])
        found = np.repeat(given.to_numpy(dtype=np.float64)[:, None], len(values), axis=1)
        for i, value in enumerate(values):
            other = np.flatnonzero(x[:, i] != value)
            if len(other):
                changed = x[other]
                changed[:, i] = value
                found[other, i] = traverse(model, changed)
        return pd.Series(list(found))

    inputs = [F.col(f"`{c}`").cast("double") for c in cols]
    rows = [F.struct(F.lit(c).alias("feature"), value.alias("value"), F.lit(typical[c]).cast("double").alias("typical_value"),
                     F.col("fraud_probability"), F.col("_if_typical")[i].alias("probability_if_typical"))
            for i, (c, value) in enumerate(zip(cols, inputs))]
    return (scored.withColumn("_if_typical", if_typical("fraud_probability", *inputs))
            .select(id_col, F.inline(F.array(*rows))))
