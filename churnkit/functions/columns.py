"""Column expressions shared by the operators. All run JVM-side inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(c: str | Column) -> Column:
    """True when a value is neither NULL nor NaN (NaN only exists in floating columns)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def missing(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col)


def value_or_null(c: str | Column) -> Column:
    """The value as double, with NaN turned into NULL."""
    col = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(~F.isnan(col), col)


def log1p_or_null(c: str | Column) -> Column:
    """ln(1 + x) as double; NULL for NULL, NaN or x <= -1."""
    x = value_or_null(c)
    return F.when(x > -1.0, F.log1p(x))


def minmax_scaled(x: Column, min_value: Column | float, value_range: Column | float) -> Column:
    """(x - min) / range; a zero range gives 0.0 for non-null rows, no clipping."""
    lo = min_value if isinstance(min_value, Column) else F.lit(float(min_value))
    rng = value_range if isinstance(value_range, Column) else F.lit(float(value_range))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(rng == 0, F.lit(0.0)).otherwise((x - lo) / rng)


def indicator(c: str | Column, category) -> Column:
    """1 when the value equals the category, else 0; NULL gives 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce((col == F.lit(category)).cast("int"), F.lit(0))


def normalize_header(raw: Column) -> Column:
    """Raw CSV header name -> lower snake case.

    Strip outer spaces, replace each non-overlapping pair of spaces by one in a single
    left-to-right pass, spaces to underscores, lower case. ``regexp_replace`` scans
    left to right without overlap, which is exactly the single pass wanted.
    """
    stripped = F.regexp_replace(raw, r"^ +| +$", "")
    halved = F.regexp_replace(stripped, "  ", " ")
    return F.lower(F.regexp_replace(halved, " ", "_"))


def clipped_probability(p: Column, eps: float = 1e-15) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def cross_entropy(y: Column, p: Column, eps: float = 1e-15) -> Column:
    """Per-row binary cross-entropy with p clipped to [eps, 1 - eps], natural log."""
    q = clipped_probability(p, eps)
    yd = y.cast("double")
    return -(yd * F.log(q) + (F.lit(1.0) - yd) * F.log(F.lit(1.0) - q))
