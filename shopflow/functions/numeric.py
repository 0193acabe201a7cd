"""Rounding, guarded division and equal-width binning as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, ties to even (banker's rounding).

    Spark's ``round`` rounds half up; business ratios here are reported with
    half-to-even rounding, which ``rint`` (IEEE round-to-nearest-even) gives
    after scaling.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = F.lit(float(10**places))
    return F.rint(c * scale) / scale


def safe_ratio(num: Column, den: Column, default: float | None = None) -> Column:
    """``num / den`` as double; ``default`` (or null) when the denominator is 0 or null."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    return ratio if default is None else F.coalesce(ratio, F.lit(float(default)))


def nan_to_null(col: Column) -> Column:
    """Treat floating NaN as missing."""
    return F.nanvl(col.cast("double"), F.lit(None).cast("double"))


def bin_edges(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Range of equal-width bins over [lo, hi]; a constant v spans v ± 0.5."""
    const = lo == hi
    start = F.when(const, lo - F.lit(0.5)).otherwise(lo)
    stop = F.when(const, hi + F.lit(0.5)).otherwise(hi)
    return start, stop


def bin_index(value: Column, start: Column, stop: Column, bins: int) -> Column:
    """1-based bin of ``value`` among ``bins`` equal bins from ``start`` to ``stop``.

    Each bin holds its left edge, the last one also its right edge. Values
    outside the range give null.
    """
    raw = F.floor((value - start) * F.lit(float(bins)) / (stop - start)).cast("int") + F.lit(1)
    inside = (value >= start) & (value <= stop)
    return F.when(inside, F.least(raw, F.lit(bins)))
