"""Per-subscriber monthly history with month-over-month usage changes.

The job runs in two steps so that no step holds a hot subscriber in one task:

1. ``monthly_usage``: current records grouped by (subscriber_id, snapshot_month).
   The sums are partial aggregates, combined map-side before the shuffle. A pooled
   line with a large share of all records leaves one row per month per map task.
2. ``subscriber_history``: ``lag`` over a window per subscriber, ordered by month.
   After step 1 a subscriber holds at most one row per calendar month, so the
   window's group size depends on the span of months, not on the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUBSCRIBER = "subscriber_id"
MONTH = "snapshot_month"


def monthly_usage(current: DataFrame, columns: list[str]) -> DataFrame:
    """Records and usage totals per subscriber and month.

    A usage value counts when it is present and not negative; the negative codes
    in the landed data mean "not measured". A total is NULL when no record of the
    month has a value for that column.
    """
    aggs = [F.count(F.lit(1)).alias("n_records")]
    for c in columns:
        v = F.col(c)
        aggs.append(F.sum(F.when(v >= 0, v)).alias(c))
    return current.groupBy(SUBSCRIBER, MONTH).agg(*aggs)


def subscriber_history(current: DataFrame, columns: list[str]) -> DataFrame:
    """One row per subscriber and month with totals and changes since the previous month held.

    ``prev_month`` is the latest earlier month with a snapshot of the subscriber
    (NULL for the first), ``months_since_prev`` the calendar months between them,
    and ``<column>_change`` the total minus the previous month's total (NULL when
    either is NULL).
    """
    monthly = monthly_usage(current, columns)
    w = Window.partitionBy(SUBSCRIBER).orderBy(F.col(MONTH).asc_nulls_first())
    prev_month = F.lag(MONTH).over(w)
    out = [
        F.col(SUBSCRIBER),
        F.col(MONTH),
        F.col("n_records"),
        prev_month.alias("prev_month"),
        F.months_between(F.col(MONTH), prev_month).cast("int").alias("months_since_prev"),
    ]
    for c in columns:
        out.append(F.col(c))
        out.append((F.col(c) - F.lag(c).over(w)).alias(f"{c}_change"))
    return monthly.select(*out)
