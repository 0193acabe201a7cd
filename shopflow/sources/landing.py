"""Access to the landed (raw) tables and to the job's working storage.

Landed tables are Parquet files named ``<table>.parquet`` under a root folder.
Working storage (bronze, silver, gold, stores, stream checkpoints) lives under
the shared folder named by ``spark.checkpoint.dir``, so every executor of a
cluster sees it and a lost executor never loses a result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# The landed record tables of the shop, with their primary keys.
KEYS = {
    "customers": "customer_id",
    "shop_orders": "order_id",
    "order_items": "order_item_id",
    "products": "product_id",
    "inventory": "inventory_id",
    "promotions": "promo_id",
    "clickstream": "event_id",
    "order_returns": "return_id",
}

# Every landed table, record tables first, then the file landings.
LANDED_TABLES = list(KEYS) + ["catalogue_lines", "reviews", "weekly_sheets", "product_images"]

LINEAGE_COLUMNS = ["_source_system", "_ingest_ts", "_ingest_date", "_batch_id", "_file_name"]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root``."""
    return spark.read.parquet(table_path(root, name))


def source_columns(df: DataFrame) -> list[str]:
    """Columns of a landed table without lineage."""
    return [c for c in df.columns if c not in LINEAGE_COLUMNS]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables."""
    d = None
    try:
        d = spark.sparkContext.getCheckpointDir()
    except Exception:
        d = None
    d = d or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job storage")
    return d


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's stored tables under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "shopflow", f"{purpose}-{uuid.uuid4().hex[:12]}")
