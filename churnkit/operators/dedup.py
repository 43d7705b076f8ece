"""Duplicate detection on the data columns (ids and load metadata are never compared).

Grouping treats NULL as equal to NULL and NaN as equal to NaN (Spark normalises
floating keys). The keep-one step is a ``row_number() == 1`` window filter,
which Spark plans with a partial group limit before the shuffle, so a hot
group of identical rows is reduced map-side instead of landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drop_duplicates(df: DataFrame, columns: list[str], order: list[str]) -> DataFrame:
    """One row per group of rows equal in ``columns``: the member smallest by ``order``."""
    w = Window.partitionBy(*columns).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def duplicate_groups(df: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Groups of two or more equal rows with their size, distinct keys and smallest key.

    A single hash aggregation with map-side combine; the distinct-key count is
    planned as a two-phase aggregation.
    """
    return (
        df.groupBy(*columns)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(key).alias("n_record_ids"),
            F.min(key).alias("keep_record_id"),
        )
        .filter(F.col("n_rows") >= 2)
    )
