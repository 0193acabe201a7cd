"""Quality gate: compare a cleaned table with its bronze source before publishing.

The gate passes when the key has no nulls and the silver table keeps at least
80% of the bronze rows. Only two counts per side are needed; Catalyst prunes
both scans to the key column, so the check costs a fraction of the clean itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_ROW_RATIO = 0.80

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("checked_at", T.TimestampType()),
        T.StructField("bronze_count", T.LongType()),
        T.StructField("silver_count", T.LongType()),
        T.StructField("row_ratio", T.DoubleType()),
        T.StructField("pk_nulls", T.LongType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("issues", T.ArrayType(T.StringType())),
    ]
)


class QualityGateError(RuntimeError):
    """Raised when a table fails its gate; carries the report row."""

    def __init__(self, report: dict):
        super().__init__(f"quality gate failed for {report['table']}: {report['issues']}")
        self.report = report


def gate_figures(table: str, key: str, bronze_count: int, silver_count: int, pk_nulls: int,
                 checked_at: dt.datetime, min_ratio: float = MIN_ROW_RATIO) -> dict:
    """The report for already-counted sides. The pass test uses the unrounded ratio."""
    ratio = silver_count / bronze_count if bronze_count else 0.0
    issues = []
    if pk_nulls > 0:
        issues.append(f"CRITICAL: {key} has {pk_nulls} nulls")
    if ratio < min_ratio:
        issues.append(f"CRITICAL: row count {silver_count} is only {ratio * 100:.1f}% of bronze {bronze_count}")
    return {
        "table": table,
        "checked_at": checked_at,
        "bronze_count": int(bronze_count),
        "silver_count": int(silver_count),
        "row_ratio": round(ratio, 4),
        "pk_nulls": int(pk_nulls),
        "passed": pk_nulls == 0 and ratio >= min_ratio,
        "issues": issues,
    }


def check(table: str, bronze: DataFrame, silver: DataFrame, key: str, checked_at: dt.datetime,
          min_ratio: float = MIN_ROW_RATIO) -> dict:
    """Count both sides in one job and return the gate report as a dict.

    Each side is a one-row aggregate that reads only what it needs (the
    silver side only its key), and both rows come back together.
    """
    b = bronze.agg(F.count(F.lit(1)).alias("n"), F.lit(0).cast("long").alias("nulls")).withColumn("side", F.lit("b"))
    s = silver.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(key).isNull()).alias("nulls")).withColumn(
        "side", F.lit("s"))
    got = {r["side"]: r for r in b.unionByName(s).collect()}
    return gate_figures(table, key, got["b"]["n"], got["s"]["n"], got["s"]["nulls"], checked_at, min_ratio)


def report_frame(spark: SparkSession, reports: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[f.name] for f in REPORT_SCHEMA.fields) for r in reports], REPORT_SCHEMA)
