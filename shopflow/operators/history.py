"""Current-state and versioned views of entities that are delivered again and again.

``merge_latest`` folds new deliveries into a current table by key: the row
with the latest ``_ingest_ts`` wins, so merging a batch twice, or an old batch
after a newer one, changes nothing. ``history`` builds type-2 validity
intervals; ``extend_history`` appends a new batch to an existing history by
touching only the customers that appear in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.current import latest_per_key

CUSTOMER_SOURCE = ["full_name", "email", "city", "signup_date", "segment"]
HISTORY_COLUMNS = ["customer_id", "valid_from", "full_name", "email", "city", "signup_date", "segment",
                   "valid_to", "is_current"]


def merge_latest(current: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    """Current table after merging ``incoming`` rows: latest ``_ingest_ts`` per key wins."""
    rows = incoming if current is None else current.unionByName(incoming.select(*current.columns))
    return latest_per_key(rows, key)


def _versions(rows: DataFrame) -> DataFrame:
    """Per customer, rows that start a new version (first row, or values differ from the previous row)."""
    w = Window.partitionBy("customer_id").orderBy("_ingest_ts")
    prev = F.lag(F.struct(*[F.col(c) for c in CUSTOMER_SOURCE])).over(w)
    same = prev.isNotNull() & prev.eqNullSafe(F.struct(*[F.col(c) for c in CUSTOMER_SOURCE]))
    return rows.withColumn("_same", same).filter(~F.col("_same")).drop("_same")


def history(customers: DataFrame) -> DataFrame:
    """One row per customer and consecutive distinct version, with validity interval.

    Windows are per customer; a customer has one row per delivery, a small
    bounded group.
    """
    rows = customers.select("customer_id", "_ingest_ts", *CUSTOMER_SOURCE).dropDuplicates()
    starts = _versions(rows)
    w = Window.partitionBy("customer_id").orderBy("_ingest_ts")
    nxt = F.lead("_ingest_ts").over(w)
    return starts.select(
        "customer_id", F.col("_ingest_ts").alias("valid_from"), *CUSTOMER_SOURCE,
        nxt.alias("valid_to"), nxt.isNull().alias("is_current"),
    )


def extend_history(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """History after a newer batch lands: open versions of its customers are closed or kept.

    Only customers present in ``batch`` are recomputed, from their current
    version and the new rows; every other history row passes through.
    """
    new_rows = batch.select("customer_id", "_ingest_ts", *CUSTOMER_SOURCE)
    touched = new_rows.select("customer_id").distinct()
    keep = existing.join(touched, "customer_id", "left_anti")
    mine = existing.join(touched, "customer_id", "left_semi")
    closed = mine.filter(~F.col("is_current"))
    open_rows = mine.filter(F.col("is_current")).select(
        "customer_id", F.col("valid_from").alias("_ingest_ts"), *CUSTOMER_SOURCE
    )
    redone = history(open_rows.unionByName(new_rows))
    return keep.unionByName(closed).unionByName(redone.select(*HISTORY_COLUMNS)).select(*HISTORY_COLUMNS)
