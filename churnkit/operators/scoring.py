"""Scoring rows with a network.

The forward pass runs in a scalar Pandas UDF: Spark ships only the feature
columns to Python in Arrow batches and keeps every other column JVM-side, so
raw columns pass through untouched and nothing is joined back. The network's
parameters (about a thousand doubles) travel inside the UDF closure. Scoring
adds no shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from churnkit.functions import network as _network_module
from churnkit.functions import ship_by_value
from churnkit.functions.network import Network, forward
from churnkit.operators.features import FeatureState, raw_feature_columns, scaled_feature_columns


def probability_udf(net: Network):
    """Pandas UDF: feature columns -> probability (NULL when any feature is NULL or NaN)."""
    ship_by_value(_network_module)
    weights = [w.copy() for w in net.weights]
    biases = [b.copy() for b in net.biases]
    activation, slope = net.activation, float(net.slope)

    @pandas_udf("double")
    def churn_probability(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype="float64", na_value=np.nan) for c in cols])
        ok = ~np.isnan(x).any(axis=1)
        out = np.full(len(x), np.nan)
        if ok.any():
            local = Network(weights, biases, activation, slope)
            out[ok] = forward(local, x[ok])
        return pd.Series(out).where(ok, None)

    return churn_probability


def probability_column(net: Network, features: list[Column]) -> Column:
    return probability_udf(net)(*features)


def predicted_class(p: Column) -> Column:
    """1 when p > 0.5, else 0 (p = 0.5 is class 0); NULL stays NULL."""
    return F.when(p.isNotNull(), (p > 0.5).cast("int"))


def score_features(df: DataFrame, net: Network, features: list[str]) -> DataFrame:
    """Append churn_probability and predicted_churn from already-scaled feature columns."""
    scored = df.withColumn("churn_probability", probability_column(net, [F.col(f) for f in features]))
    return scored.withColumn("predicted_churn", predicted_class(F.col("churn_probability")))


def score_raw(df: DataFrame, net: Network, state: FeatureState) -> DataFrame:
    """Append churn_probability and predicted_churn computed from raw columns.

    Features resolve by name, so the input column order never matters, and the
    label is not needed.
    """
    feats = scaled_feature_columns(df, state)
    p = probability_column(net, [feats[f] for f in state.features()])
    scored = df.withColumn("churn_probability", p)
    return scored.withColumn("predicted_churn", predicted_class(F.col("churn_probability")))


def score_together(df: DataFrame, models: dict[str, tuple[Network, FeatureState]], keep: list[str]) -> DataFrame:
    """``keep`` and one probability column per model, from a single pass through Python.

    Each distinct unscaled feature is sent once, however many models read it;
    every model scales its own inputs inside the task.
    """
    sent: dict[tuple, int] = {}
    columns: list[Column] = []
    inputs = []
    for net, state in models.values():
        raw, logs, sources = raw_feature_columns(df, state), set(state.log_columns), state.sources()
        picked = []
        for f in state.features():
            key = (sources[f], f in logs)
            if key not in sent:
                sent[key] = len(columns)
                columns.append(raw[f])
            picked.append(sent[key])
        low, spread = np.array([state.scale[f] for f in state.features()], dtype=float).T
        inputs.append((net, picked, low, spread))
    names = list(models)
    probabilities = _probabilities_udf(inputs)(*columns)
    scored = df.select(*keep, probabilities.alias("_p"))
    value = lambda i: F.col("_p")[f"p{i}"]
    return scored.select(*keep, *[F.when(~F.isnan(value(i)), value(i)).alias(n) for i, n in enumerate(names)])


def _probabilities_udf(inputs: list[tuple[Network, list[int], np.ndarray, np.ndarray]]):
    ship_by_value(_network_module)

    @pandas_udf(", ".join(f"p{i} double" for i in range(len(inputs))))
    def churn_probabilities(*cols: pd.Series) -> pd.DataFrame:
        raw = np.column_stack([c.to_numpy(dtype="float64", na_value=np.nan) for c in cols])
        out = {}
        for i, (net, picked, low, spread) in enumerate(inputs):
            x = raw[:, picked]
            ok = ~np.isnan(x).any(axis=1)
            scaled = np.where(spread == 0, 0.0, (x[ok] - low) / np.where(spread == 0, 1.0, spread))
            p = np.full(len(x), np.nan)
            if ok.any():
                p[ok] = forward(net, scaled)
            out[f"p{i}"] = p
        return pd.DataFrame(out)

    return churn_probabilities
