"""Pick one version per key from tables that receive repeated deliveries.

Both helpers aggregate ``min``/``max`` of a struct led by the ordering column,
so Spark combines map-side before the shuffle (a redelivered row never crosses
the network twice) and ties are broken by the remaining columns, which keeps the
choice deterministic whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: str | list[str], order_col: str, latest: bool) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col).alias(order_col), *[F.col(c) for c in rest]).alias("_v")
    agg = F.max(packed) if latest else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_v"))
    return out.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in [order_col] + rest]).select(*df.columns)


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str = "_ingest_ts") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``."""
    return _pick(df, key, order_col, latest=True)


def earliest_per_key(df: DataFrame, key: str | list[str], order_col: str = "_ingest_ts") -> DataFrame:
    """One row per key: the row with the smallest ``order_col``."""
    return _pick(df, key, order_col, latest=False)
