"""Exact ranks, prefix sums and quantiles without a single-task window.

A window ordered over a whole table (or over a handful of groups) runs in one
task. Instead, rows are range-partitioned on the ordering, the partitioned
copy is checkpointed (so recomputation after a lost executor sees the same
partitions), per-partition totals form a small table (one row per group and
partition) whose prefix sums are broadcast back as offsets, and the running
sum inside each partition is an ordinary window over that partition only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def running_sum(df: DataFrame, order_cols: list[str], value_cols: list[str],
                group_cols: list[str] | None = None, suffix: str = "_cum",
                partitions: int | None = None) -> DataFrame:
    """Add ``<value><suffix>``: the inclusive running sum of each value column.

    Rows are ordered by ``order_cols`` within each group of ``group_cols``;
    ``group_cols + order_cols`` must identify a row so the order is total.
    Groups are meant to be few (features, classes, windows): the broadcast
    offset table has one row per group and range partition.
    """
    groups = list(group_cols or [])
    n = partitions or _partitions(df)
    ranged = (
        df.repartitionByRange(n, *[F.col(c) for c in groups + order_cols])
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy(*groups, "_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_pid", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in value_cols]
    )
    # One offset row per (group, partition): bounded by groups x partitions.
    inside = Window.partitionBy(*groups, "_pid").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    keys = groups + ["_pid"]
    out = ranged.join(F.broadcast(offsets), keys, "inner") if groups else ranged.join(F.broadcast(offsets), "_pid")
    return out.select(
        *[c for c in df.columns],
        *[(F.col(f"_o_{c}") + F.sum(c).over(inside)).alias(f"{c}{suffix}") for c in value_cols],
    )


def row_number(df: DataFrame, order_cols: list[str], group_cols: list[str] | None = None,
               name: str = "row_no") -> DataFrame:
    """1-based position of each row in ``order_cols`` order within its group (exact, distributed)."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_sum(ones, order_cols, ["_one"], group_cols)
    return ranked.withColumnRenamed("_one_cum", name).drop("_one")


def exact_quantiles(values: DataFrame, group_col: str, value_col: str, probs: dict[str, float]) -> DataFrame:
    """Per group, quantiles by linear interpolation between order statistics.

    Position (n - 1) x p from 0, as numpy's default. Null values are ignored.
    Returns one row per group with a column per entry of ``probs``.
    """
    vals = values.select(group_col, value_col).filter(F.col(value_col).isNotNull())
    vals = vals.withColumn("_tie", F.monotonically_increasing_id())
    ranked = row_number(vals, [value_col, "_tie"], [group_col], "_pos")
    counts = vals.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    wanted = []
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(float(p))
        wanted.append(F.struct(F.lit(name).alias("q"), pos.alias("pos")))
    targets = counts.select(group_col, "_n", F.explode(F.array(*wanted)).alias("t")).select(
        group_col, "_n", F.col("t.q").alias("q"), F.col("t.pos").alias("pos")
    )
    # Each quantile needs the order statistics at floor(pos) and floor(pos) + 1 (1-based +1).
    need = targets.select(
        group_col, "q", "pos",
        F.explode(F.array(F.floor("pos") + 1, F.least(F.floor("pos") + 2, F.col("_n")))).alias("_pos"),
    ).withColumn("_pos", F.col("_pos").cast("long"))
    picked = need.join(ranked.select(group_col, "_pos", value_col), [group_col, "_pos"], "inner")
    lo = F.min(F.struct("_pos", F.col(value_col).alias("v"))).getField("v")
    hi = F.max(F.struct("_pos", F.col(value_col).alias("v"))).getField("v")
    per_q = picked.groupBy(group_col, "q", "pos").agg(lo.alias("lo"), hi.alias("hi"))
    frac = F.col("pos") - F.floor("pos")
    per_q = per_q.select(group_col, "q", (F.col("lo") + (F.col("hi") - F.col("lo")) * frac).alias("v"))
    return per_q.groupBy(group_col).pivot("q", list(probs)).agg(F.first("v"))


def unpivot_features(df: DataFrame, ids: list[str], features: list[str], name: str = "feature",
                     value: str = "value") -> DataFrame:
    """Long table (ids..., feature, value) with values as double."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in features])
    return cast.unpivot(ids, features, name, value)

