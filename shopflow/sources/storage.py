"""Layered table storage: append-only bronze batches and dated snapshots.

Bronze is partitioned by ``_batch_id`` and silver, gold and the stores by a
date column. Writes use dynamic partition overwrite, so rerunning a batch or a
day replaces exactly that partition and leaves the others alone; a retried task
or job is therefore idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def append_batch(df: DataFrame, path: str) -> None:
    """Add one bronze batch (rows carry ``_batch_id``); a rerun replaces only that batch."""
    _overwrite_partitions(df, path, "_batch_id")


def snapshot_path(path: str, snapshot_date: dt.date, date_col: str = "snapshot_date") -> str:
    """The partition folder of one day."""
    return f"{path}/{date_col}={snapshot_date:%Y-%m-%d}"


def write_snapshot(df: DataFrame, path: str, snapshot_date: dt.date, date_col: str = "snapshot_date") -> None:
    """Write ``df`` as the snapshot of ``snapshot_date``; a same-day rerun replaces it, with no rows too."""
    df.drop(date_col).write.mode("overwrite").parquet(snapshot_path(path, snapshot_date, date_col))


def write_partitioned(df: DataFrame, path: str, date_col: str) -> None:
    """Write rows that already carry ``date_col``, replacing only the dates they hold."""
    _overwrite_partitions(df, path, date_col)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_batches(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame | None:
    """All batches or snapshots of a stored table, unioned by column name."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException:
        if missing_ok:
            return None
        raise


def read_snapshot(
    spark: SparkSession, path: str, snapshot_date: dt.date | None = None, date_col: str = "snapshot_date"
) -> DataFrame:
    """One snapshot of a stored table: the named date, or the latest one.

    The date filter is a partition filter, so only that folder is read.
    """
    df = spark.read.parquet(path)
    if snapshot_date is None:
        snapshot_date = df.agg(F.max(date_col)).first()[0]
    if snapshot_date is None:  # no snapshot has rows
        return df.drop(date_col)
    return df.filter(F.col(date_col) == F.lit(snapshot_date)).drop(date_col)


# Marker for a null field in exported CSV files.
CSV_NULL = "\\N"


def export_table(df: DataFrame, csv_path: str | None = None, json_path: str | None = None,
                 jdbc: dict | None = None) -> None:
    """Export a table as a CSV folder with a header, a JSON-lines folder and/or a database table.

    Each target is replaced, never appended to. CSV keeps values exactly:
    surrounding spaces are not trimmed, empty strings are written as ``""``
    and nulls as ``\\N``, so both survive a round trip. ``jdbc`` holds
    ``url``, ``dbtable`` and connection ``properties`` for ``DataFrameWriter.jdbc``.
    """
    if csv_path:
        (
            df.write.mode("overwrite").option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", CSV_NULL).option("emptyValue", '""')
            .csv(csv_path)
        )
    if json_path:
        df.write.mode("overwrite").option("ignoreNullFields", False).json(json_path)
    if jdbc:
        df.write.mode("overwrite").jdbc(jdbc["url"], jdbc["dbtable"], properties=jdbc.get("properties", {}))
