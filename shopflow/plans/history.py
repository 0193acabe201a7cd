"""Incremental jobs: current-state upserts, customer history and incremental silver refresh.

Each job keeps a log of the batches it has completed. A run picks the logged-
out batches in ``_ingest_ts`` order, writes its result, and only then appends
to the log, so a run stopped half-way is simply repeated: the result of a
repeated merge is the same, because the latest delivery per key always wins.

Current tables are rewritten as a new numbered version per run and the log
row names the version, so readers always see a complete table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import history as hist
from shopflow.operators import quality, silver
from shopflow.sources import storage
from shopflow.sources.landing import new_workspace, read_table

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount", "ship_date", "promo_id",
                 "has_missing_ship_date", "_ingest_ts", "_batch_id"]
CUSTOMER_COLUMNS = ["customer_id", "full_name", "email_hashed", "city", "signup_date", "segment", "_ingest_ts"]


def batches_in_order(bronze: DataFrame) -> list[str]:
    """Batch ids of a landed table in ``_ingest_ts`` order (one row per batch reaches the driver)."""
    rows = bronze.groupBy("_batch_id").agg(F.min("_ingest_ts").alias("t")).orderBy("t", "_batch_id").collect()
    return [r[0] for r in rows]


def chunks(items: list[str], runs: int) -> list[list[str]]:
    size = max(1, -(-len(items) // max(runs, 1)))
    return [items[i:i + size] for i in range(0, len(items), size)]


class BatchLog:
    """Durable record of completed batches, one Parquet table per job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def done(self) -> set[str]:
        if not storage.table_exists(self.spark, self.path):
            return set()
        return {r[0] for r in self.spark.read.parquet(self.path).select("_batch_id").distinct().collect()}

    def latest_version(self) -> int | None:
        if not storage.table_exists(self.spark, self.path):
            return None
        return self.spark.read.parquet(self.path).agg(F.max("version")).first()[0]

    def commit(self, batches: list[str], version: int) -> None:
        rows = [(b, version, dt.datetime.now()) for b in batches]
        frame = self.spark.createDataFrame(rows, "_batch_id string, version int, completed_at timestamp")
        frame.write.mode("append").parquet(self.path)


def _version_path(table_path: str, version: int) -> str:
    return os.path.join(table_path, f"version={version:06d}")


def merge_runs(spark: SparkSession, bronze: DataFrame, prepare, key: str, table_path: str, log: BatchLog,
               runs: int, repeat_last: bool = True) -> DataFrame:
    """Merge pending batches in ``runs`` runs; optionally repeat the last run as a restart would."""
    order = batches_in_order(bronze)
    plan = chunks([b for b in order if b not in log.done()], runs)
    if repeat_last and plan:
        plan.append(plan[-1])
    for batch_ids in plan:
        version = log.latest_version()
        current = None if version is None else spark.read.parquet(_version_path(table_path, version))
        incoming = prepare(bronze.filter(F.col("_batch_id").isin(batch_ids)))
        merged = hist.merge_latest(current, incoming, key)
        nxt = 0 if version is None else version + 1
        merged.write.mode("overwrite").parquet(_version_path(table_path, nxt))
        log.commit(batch_ids, nxt)
    return spark.read.parquet(_version_path(table_path, log.latest_version()))


def _prepare_orders(rows: DataFrame) -> DataFrame:
    return silver.clean_orders(rows).select(*ORDER_COLUMNS)


def _prepare_customers(rows: DataFrame) -> DataFrame:
    return rows.select(*silver.customer_attributes(rows), "_ingest_ts")


def upsert_current_orders(spark: SparkSession, root: str, lake: str | None = None, runs: int = 4) -> DataFrame:
    """Current orders: each weekly batch merged by order_id, latest delivery winning."""
    lake = lake or new_workspace(spark, "current")
    path = os.path.join(lake, "current_orders")
    log = BatchLog(spark, os.path.join(lake, "_log", "current_orders"))
    out = merge_runs(spark, read_table(spark, root, "shop_orders"), _prepare_orders, "order_id", path, log, runs)
    return out.select(*ORDER_COLUMNS)


def upsert_current_customers(spark: SparkSession, root: str, lake: str | None = None, runs: int = 4) -> DataFrame:
    """Current customers: the latest delivered version of each customer, cleaned."""
    lake = lake or new_workspace(spark, "current")
    path = os.path.join(lake, "current_customers")
    log = BatchLog(spark, os.path.join(lake, "_log", "current_customers"))
    out = merge_runs(spark, read_table(spark, root, "customers"), _prepare_customers, "customer_id", path, log, runs)
    return out.select(*CUSTOMER_COLUMNS)


def customer_history(spark: SparkSession, root: str, lake: str | None = None, runs: int = 4) -> DataFrame:
    """Versioned customer history, extended run by run as batches land."""
    lake = lake or new_workspace(spark, "history")
    path = os.path.join(lake, "customer_history")
    log = BatchLog(spark, os.path.join(lake, "_log", "customer_history"))
    bronze = read_table(spark, root, "customers")
    for batch_ids in chunks([b for b in batches_in_order(bronze) if b not in log.done()], runs):
        version = log.latest_version()
        rows = bronze.filter(F.col("_batch_id").isin(batch_ids))
        if version is None:
            updated = hist.history(rows)
        else:
            updated = hist.extend_history(spark.read.parquet(_version_path(path, version)), rows)
        nxt = 0 if version is None else version + 1
        updated.write.mode("overwrite").parquet(_version_path(path, nxt))
        log.commit(batch_ids, nxt)
    return spark.read.parquet(_version_path(path, log.latest_version())).select(*hist.HISTORY_COLUMNS)


def _new_customers(spark: SparkSession, rows: DataFrame, silver_path: str, run_no: int) -> DataFrame:
    """Customers first delivered in these batches (not in silver from an earlier run)."""
    first = silver.clean_customers(rows)
    if not storage.table_exists(spark, silver_path):
        return first
    known = spark.read.parquet(silver_path).filter(F.col("_run") != run_no).select("customer_id")
    return first.join(known, "customer_id", "left_anti")


def incremental_silver_refresh(spark: SparkSession, root: str, lake: str | None = None, runs: int = 2,
                               stop_in_last_run: bool = True) -> DataFrame:
    """Clean only the bronze batches not yet processed; reruns and restarts change nothing.

    Each run writes its new rows as one partition (``_run``) of the silver
    table and then logs its batches. A run that stops before logging leaves
    the same batches pending, so the restarted run gets the same number and
    replaces exactly that partition: nothing is lost or doubled. Each run's
    new rows pass the quality gate before they are written.
    ``stop_in_last_run`` rehearses such a stop on the last run.
    """
    lake = lake or new_workspace(spark, "incremental")
    out = []
    for table, clean, source, key in silver.SILVER_TABLES:
        bronze = read_table(spark, root, source)
        path = os.path.join(lake, "silver", table)
        log = BatchLog(spark, os.path.join(lake, "_log", table))
        done, latest = log.done(), log.latest_version()
        plan = chunks([b for b in batches_in_order(bronze) if b not in done], runs)
        run_no = 0 if latest is None else latest + 1
        for i, batch_ids in enumerate(plan):
            attempts = 2 if stop_in_last_run and i == len(plan) - 1 else 1
            for attempt in range(attempts):
                rows = bronze.filter(F.col("_batch_id").isin(batch_ids))
                cleaned = _new_customers(spark, rows, path, run_no) if table == "customers" else clean(rows)
                report = quality.check(table, rows, cleaned, key, dt.datetime.now(),
                                       min_ratio=0.0 if table == "customers" else quality.MIN_ROW_RATIO)
                if not report["passed"]:
                    raise quality.QualityGateError(report)
                storage.write_partitioned(cleaned.withColumn("_run", F.lit(run_no)), path, "_run")
                if attempt == attempts - 1:
                    log.commit(batch_ids, run_no)
            run_no += 1
        counts = spark.read.parquet(path).groupBy("_batch_id").agg(F.count(F.lit(1)).alias("rows"))
        out.append(counts.select(F.lit(table).alias("silver_table"), "_batch_id", "rows"))
    result = out[0]
    for frame in out[1:]:
        result = result.unionByName(frame)
    return result


# Reference SQL (DuckDB dialect) for the final state of each job.
def _sql():
    from shopflow.plans.gold import CURRENT_ORDERS_SQL
    from shopflow.plans.silver import SILVER_CUSTOMERS_SQL

    current_orders = f"SELECT {', '.join(ORDER_COLUMNS)} FROM ({CURRENT_ORDERS_SQL}) o"
    latest_customers = SILVER_CUSTOMERS_SQL.replace("ORDER BY _ingest_ts)", "ORDER BY _ingest_ts DESC)")
    current_customers = f"SELECT {', '.join(CUSTOMER_COLUMNS)} FROM ({latest_customers}) c"
    history = """
WITH r AS (SELECT DISTINCT customer_id, _ingest_ts, full_name, email, city, signup_date, segment FROM customers),
v AS (SELECT *, lag(struct_pack(full_name, email, city, signup_date, segment))
        OVER (PARTITION BY customer_id ORDER BY _ingest_ts) AS prev FROM r),
s AS (SELECT * FROM v WHERE prev IS NULL
        OR prev IS DISTINCT FROM struct_pack(full_name, email, city, signup_date, segment))
SELECT customer_id, _ingest_ts AS valid_from, full_name, email, city, signup_date, segment,
  lead(_ingest_ts) OVER (PARTITION BY customer_id ORDER BY _ingest_ts) AS valid_to,
  lead(_ingest_ts) OVER (PARTITION BY customer_id ORDER BY _ingest_ts) IS NULL AS is_current
FROM s
"""
    per_batch = " UNION ALL ".join(
        f"SELECT '{t}' AS silver_table, _batch_id, count(*) AS rows FROM {src} GROUP BY _batch_id"
        for t, _, src, _ in silver.SILVER_TABLES if t != "customers"
    )
    incremental = f"""
{per_batch}
UNION ALL
SELECT 'customers', _batch_id, count(*) FROM (
  SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_ts) = 1) f
GROUP BY _batch_id
"""
    return current_orders, current_customers, history, incremental


UPSERT_CURRENT_ORDERS_SQL, UPSERT_CURRENT_CUSTOMERS_SQL, CUSTOMER_HISTORY_SQL, INCREMENTAL_SILVER_REFRESH_SQL = _sql()
