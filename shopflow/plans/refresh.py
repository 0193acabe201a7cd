"""The daily run: silver tables, then everything that is computed from them.

Results name the silver tables they need. A table that fails its gate is not
published, and what needs it is skipped instead of being computed from an older copy.
Each finished table is written to a log at once. A run that was stopped goes on with
the tables that its log lacks; after a whole run the next one starts anew and
replaces the day's snapshots.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import kpis
from shopflow.plans import gold, silver
from shopflow.plans.features import DEFAULT_FEATURE_DATE, features_from
from shopflow.sources import storage
from shopflow.sources.landing import new_workspace

LOG_SCHEMA = "run int, layer string, table_name string, state string, rows bigint"


@dataclass(frozen=True)
class Result:
    """A table computed from published silver tables."""

    layer: str
    name: str
    needs: tuple[str, ...]
    build: Callable[[gold.PublishedTables], DataFrame]

    def path(self, lake: str) -> str:
        return gold.gold_path(lake, self.name) if self.layer == "gold" else os.path.join(lake, self.layer, self.name)


def _kpi(name: str) -> Result:
    return Result("gold", name, gold.KPI_INPUTS[name], lambda t: gold.compute_kpi(t, name))


RESULTS = [
    *map(_kpi, gold.KPI_INPUTS),
    Result("view", "executive_monthly", ("orders",), lambda t: kpis.executive_monthly(t.orders)),
    Result("view", "customer_ltv", ("customers", "orders"), lambda t: kpis.customer_ltv(t.customers, t.orders)),
    Result("view", "inventory_health", ("inventory", "products"), lambda t: kpis.inventory_health(t.inventory, t.products)),
    Result("features", "customer_features", ("customers", "orders", "returns", "clickstream_events"), lambda t: features_from(t, DEFAULT_FEATURE_DATE)),
]


class RunLog:
    """What the day's run has finished so far."""

    def __init__(self, spark: SparkSession, lake: str, run_date: dt.date, tables: int):
        self.spark, self.path = spark, storage.snapshot_path(os.path.join(lake, "refresh_log"), run_date, "run_date")
        rows = spark.read.schema(LOG_SCHEMA).parquet(self.path).collect() if storage.table_exists(spark, self.path) else []
        last = max((r.run for r in rows), default=1)
        done = {r.table_name: r for r in rows if r.run == last}
        self.run, self.done = (last + 1, {}) if len(done) == tables else (last, done)

    def finish(self, layer: str, name: str, state: str, rows: int | None) -> None:
        entry = self.spark.createDataFrame([(self.run, layer, name, state, rows)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.path)
        self.done[name] = entry.first()

    def table(self) -> DataFrame:
        return self.spark.createDataFrame(list(self.done.values()), LOG_SCHEMA).drop("run")


def daily_refresh(spark: SparkSession, root: str, lake: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Publish the day's silver tables, KPIs, dashboard views and churn features; one row per table with its state."""
    lake = lake or new_workspace(spark, "refresh")
    run_ts = run_ts or dt.datetime.now()
    day = run_ts.date()
    names = list(gold.PublishedTables.NAMES.values())
    log = RunLog(spark, lake, day, len(names) + len(RESULTS))
    for table in names:
        if table not in log.done:
            report = silver.refresh_table(spark, root, table, lake, run_ts)
            silver.store_reports(spark, lake, [report], day)
            log.finish("silver", table, *(("published", report["silver_count"]) if report["passed"] else ("failed", None)))
    tables = gold.PublishedTables(spark, lake, day)
    for result in RESULTS:
        if result.name in log.done:
            continue
        if any(log.done[table].state != "published" for table in result.needs):
            log.finish(result.layer, result.name, "skipped", None)
            continue
        storage.write_snapshot(result.build(tables), result.path(lake), day)
        stored = spark.read.parquet(storage.snapshot_path(result.path(lake), day))
        log.finish(result.layer, result.name, "published", stored.agg(F.count(F.lit(1))).first()[0])
    return log.table()
