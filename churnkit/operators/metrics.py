"""Classification metrics over scored tables: single aggregations, and a distributed ranking."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions import ship_by_value
from churnkit.functions.columns import cross_entropy


def _scored(df: DataFrame, label: str, p: str) -> DataFrame:
    return df.filter(F.col(label).isNotNull() & F.col(p).isNotNull() & ~F.isnan(F.col(p)))


def metric_aggregates(label: str = "churn", p: str = "churn_probability", cls: str = "predicted_churn") -> list[Column]:
    y, q, c = F.col(label), F.col(p), F.col(cls)
    n = F.count(F.lit(1))
    return [
        n.alias("n_rows"),
        (F.lit(100.0) * F.count_if(c == y) / n).alias("accuracy_pct"),
        F.avg(cross_entropy(y, q)).alias("log_loss"),
        F.count_if((y == 0) & (c == 0)).alias("tn"),
        F.count_if((y == 0) & (c == 1)).alias("fp"),
        F.count_if((y == 1) & (c == 0)).alias("fn"),
        F.count_if((y == 1) & (c == 1)).alias("tp"),
    ]


def accuracy(df: DataFrame, label: str = "churn", p: str = "churn_probability", cls: str = "predicted_churn") -> DataFrame:
    """n_rows and accuracy as a percentage over labelled, scored rows."""
    return _scored(df, label, p).agg(*metric_aggregates(label, p, cls)).select(
        "n_rows", F.when(F.col("n_rows") > 0, F.col("accuracy_pct")).alias("accuracy_pct")
    )


def log_loss(df: DataFrame, label: str = "churn", p: str = "churn_probability") -> DataFrame:
    """n_rows and the mean clipped binary cross-entropy (natural log, eps 1e-15)."""
    return _scored(df, label, p).agg(F.count(F.lit(1)).alias("n_rows"), F.avg(cross_entropy(F.col(label), F.col(p))).alias("log_loss"))


def confusion_matrix(df: DataFrame, label: str = "churn", p: str = "churn_probability", cls: str = "predicted_churn") -> DataFrame:
    """Four rows (actual, predicted, cell, n), zero cells included; 0 is Stay, 1 is Churn."""
    counts = _scored(df, label, p).agg(*metric_aggregates(label, p, cls)[3:])
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).cast("bigint").alias("actual"),
                        F.lit(b).cast("int").alias("predicted"),
                        F.lit(name).alias("cell"),
                        F.col(name).cast("bigint").alias("n"),
                    )
                    for a, b, name in cells
                ]
            )
        )
    )


def evaluation(df: DataFrame, group: list[str], label: str = "churn", p: str = "churn_probability", cls: str = "predicted_churn") -> DataFrame:
    """Per group: n_rows, accuracy_pct, log_loss, tn, fp, fn, tp."""
    return _scored(df, label, p).groupBy(*group).agg(*metric_aggregates(label, p, cls))


def _ranked_part(group: list[str]):
    """Build the mapInPandas function that sums up a part's sorted counts.

    Per group: the least probability, churned and stayed rows, and the pairs within the part that are ranked rightly.
    """

    def run(batches):
        found: dict = {}
        for pdf in batches:
            for key, rows in pdf.groupby(group, sort=False, dropna=False):
                low, churn, stay, right = found.get(key, (rows["_p"].iloc[0], 0, 0, 0.0))
                c, s = rows["_churn"].to_numpy(), rows["_stay"].to_numpy()
                right += float((c * (stay + s.cumsum() - s / 2)).sum())
                found[key] = low, churn + int(c.sum()), stay + int(s.sum()), right
        yield pd.DataFrame([(*key, *sums) for key, sums in found.items()], columns=[*group, "_low", "_churn", "_stay", "_right"])

    return run


def ranking_quality(df: DataFrame, group: list[str], label: str = "churn", p: str = "churn_probability") -> DataFrame:
    """Per group: n_churn, n_stay and auc, the share of (churned, stayed) pairs ranked rightly, ties counting half.

    No pair is formed and no group is sorted in one task. Rows are first counted per
    distinct probability; those counts are range-partitioned and sorted, and each
    part is summed up in one pass. Of the parts below it, a part only needs the
    number of stayed rows.
    """
    ship_by_value(sys.modules[__name__])
    y = F.col(label)
    counts = _scored(df, label, p).groupBy(*group, F.col(p).alias("_p")).agg(F.count_if(y == 1).alias("_churn"), F.count_if(y == 0).alias("_stay"))
    keys = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counts.select(*group).schema)
    ranked = counts.repartitionByRange(*group, "_p").sortWithinPartitions(*group, "_p")
    parts = ranked.mapInPandas(_ranked_part(group), f"{keys}, _low double, _churn bigint, _stay bigint, _right double")
    below = F.sum("_stay").over(Window.partitionBy(*group).orderBy("_low")) - F.col("_stay")
    totals = parts.withColumn("_below", below).groupBy(*group).agg(
        F.sum("_churn").alias("n_churn"), F.sum("_stay").alias("n_stay"), F.sum(F.col("_right") + F.col("_churn").cast("double") * F.col("_below")).alias("_right")
    )
    pairs = F.col("n_churn").cast("double") * F.col("n_stay")
    return totals.select(*group, "n_churn", "n_stay", F.when(pairs > 0, F.col("_right") / pairs).alias("auc"))
