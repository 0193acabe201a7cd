"""Point-in-time churn features per customer.

Every fact table is filtered to what was known at the cutoff and reduced to
one row per customer with a single conditional aggregate (one scan, one
shuffle per fact table); the three per-customer tables then join the customer
dimension. A fact row dated after the cutoff can never change a feature.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.cleaning import parse_iso_date, wall_clock
from shopflow.functions.numeric import safe_ratio
from shopflow.operators.current import latest_per_key

# Model input columns, in model order.
FEATURES = [
    "days_since_last_order",
    "order_count_30d",
    "order_count_90d",
    "avg_order_value_90d",
    "total_spend_lifetime",
    "return_rate",
    "promo_usage_rate",
    "session_count_7d",
    "cart_abandonment_rate",
    "customer_segment_encoded",
    "days_since_signup",
    "is_high_value",
]
LABEL = "churned"

# Segment codes; any other segment (or none) is encoded as regular.
SEGMENT_CODES = {"premium": 2, "regular": 1, "occasional": 0}
NO_ORDER_DAYS = 999
MAX_RECENCY_DAYS = 365
CHURN_AFTER_DAYS = 30
HIGH_VALUE_SPEND = 5000
MONEY = "decimal(38,9)"

CLICK_COLUMNS = ["event_id", "customer_id", "product_id", "event_type", "session_id", "event_timestamp", "cart_value"]
RETURN_COLUMNS = ["return_id", "order_id", "customer_id", "return_date", "refund_amount", "reason"]


def feature_inputs(orders: DataFrame, returns: DataFrame, clicks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Reduce silver facts to the rows features read: current orders, distinct returns and clicks.

    These are independent of the feature date, so a backfill can store them
    once and compute every date from the compact copies.
    """
    current = latest_per_key(
        orders.select("order_id", "_ingest_ts", "customer_id", "order_date", "total_amount", "promo_id"), "order_id"
    ).drop("_ingest_ts")
    rets = (
        returns.select(*RETURN_COLUMNS).distinct()
        .filter(F.col("order_id").isNotNull())
        .select("return_id", "order_id", "customer_id", parse_iso_date("return_date").alias("return_date"))
    )
    clk = clicks.select(*CLICK_COLUMNS).distinct().select("customer_id", "event_type", "session_id", "event_timestamp")
    return current, rets, clk


def customer_features(customers: DataFrame, orders: DataFrame, returns: DataFrame, clicks: DataFrame,
                      feature_date: dt.date, created_ts: dt.datetime | None = None) -> DataFrame:
    """Features and label as of midnight starting ``feature_date``, one row per customer.

    ``orders``, ``returns`` and ``clicks`` are the outputs of :func:`feature_inputs`.
    """
    d = F.lit(feature_date)
    cutoff = wall_clock(dt.datetime.combine(feature_date, dt.time()))

    known = orders.filter(F.col("order_date") <= d)
    # Money is summed as decimal, so a feature value never depends on the order
    # in which partitions are combined.
    amount = F.col("total_amount").cast(MONEY)
    in_90 = F.col("order_date") >= F.date_sub(d, 90)
    order_agg = known.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_if(F.col("order_date") >= F.date_sub(d, 30)).alias("order_count_30d"),
        F.count_if(in_90).alias("order_count_90d"),
        safe_ratio(F.sum(F.when(in_90, amount)).cast("double"), F.count(F.when(in_90, amount)))
        .alias("avg_order_value_90d"),
        F.sum(amount).cast("double").alias("total_spend_lifetime"),
        F.count(F.lit(1)).alias("orders"),
        F.count("promo_id").alias("promo_orders"),
    )

    owner = known.select("order_id", F.col("customer_id").alias("order_customer")).distinct()
    ret_agg = (
        returns.filter(F.col("return_date") <= d)
        .join(owner, "order_id", "left")
        .select(F.coalesce(F.col("customer_id"), F.col("order_customer")).alias("customer_id"))
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("returns"))
    )

    seen = clicks.filter((F.col("event_timestamp") <= cutoff) & F.col("customer_id").isNotNull())
    week_start = F.timestamp_add("DAY", F.lit(-7), cutoff)
    click_agg = seen.groupBy("customer_id").agg(
        F.countDistinct(F.when(F.col("event_timestamp") >= week_start, F.col("session_id"))).alias("session_count_7d"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("adds"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    )

    base = customers.select("customer_id", "segment", "signup_date")
    j = base.join(order_agg, "customer_id", "left").join(ret_agg, "customer_id", "left").join(
        click_agg, "customer_id", "left"
    )

    recency = F.coalesce(F.datediff(d, F.col("last_order_date")), F.lit(NO_ORDER_DAYS)).cast("long")
    orders_n = F.coalesce(F.col("orders"), F.lit(0))
    spend = F.coalesce(F.col("total_spend_lifetime"), F.lit(0.0))
    adds = F.coalesce(F.col("adds"), F.lit(0))
    purchases = F.coalesce(F.col("purchases"), F.lit(0))
    seg = F.col("segment")
    seg_code = F.lit(SEGMENT_CODES["regular"])
    for name, code in SEGMENT_CODES.items():
        seg_code = F.when(seg == name, F.lit(code)).otherwise(seg_code)
    created = F.lit(created_ts) if created_ts else F.current_timestamp()

    return j.select(
        "customer_id",
        F.least(recency, F.lit(MAX_RECENCY_DAYS).cast("long")).alias("days_since_last_order"),
        F.coalesce(F.col("order_count_30d"), F.lit(0)).cast("long").alias("order_count_30d"),
        F.coalesce(F.col("order_count_90d"), F.lit(0)).cast("long").alias("order_count_90d"),
        F.coalesce(F.col("avg_order_value_90d"), F.lit(0.0)).alias("avg_order_value_90d"),
        spend.alias("total_spend_lifetime"),
        F.least(
            safe_ratio(F.coalesce(F.col("returns"), F.lit(0)), orders_n, 0.0), F.lit(1.0)
        ).alias("return_rate"),
        safe_ratio(F.coalesce(F.col("promo_orders"), F.lit(0)), orders_n, 0.0).alias("promo_usage_rate"),
        F.coalesce(F.col("session_count_7d"), F.lit(0)).cast("long").alias("session_count_7d"),
        safe_ratio(adds - F.least(purchases, adds), adds, 0.0).alias("cart_abandonment_rate"),
        seg_code.cast("int").alias("customer_segment_encoded"),
        F.coalesce(F.datediff(d, F.col("signup_date")), F.lit(0)).cast("long").alias("days_since_signup"),
        (spend > HIGH_VALUE_SPEND).cast("int").alias("is_high_value"),
        (recency > CHURN_AFTER_DAYS).cast("int").alias(LABEL),
        d.alias("feature_date"),
        created.cast("timestamp").alias("_created_ts"),
    )


def forward_churn_label(customers: DataFrame, orders: DataFrame, feature_date: dt.date,
                        horizon_days: int = 180) -> DataFrame:
    """1 when the customer places no order in the ``horizon_days`` days after ``feature_date``."""
    d = F.lit(feature_date)
    active = (
        latest_per_key(orders.select("order_id", "_ingest_ts", "customer_id", "order_date"), "order_id")
        .filter(F.col("customer_id").isNotNull())
        .filter((F.col("order_date") > d) & (F.col("order_date") <= F.date_add(d, horizon_days)))
        .select("customer_id")
        .distinct()
        .withColumn("_ordered", F.lit(True))
    )
    return customers.select("customer_id").join(active, "customer_id", "left").select(
        "customer_id",
        d.alias("feature_date"),
        F.when(F.col("_ordered"), 0).otherwise(1).cast("int").alias("churned_forward"),
    )


def forward_outcomes(scored: DataFrame, orders: DataFrame, dates: list[dt.date], horizon_days: int) -> DataFrame:
    """``scored`` (customer_id, prediction_date, ...) with ``churned_forward`` at each row's date.

    An order says something about the few dates whose horizon it falls into, so all dates take one pass.
    """
    starts = F.array(*[F.lit(d) for d in dates])
    ordered = (
        latest_per_key(orders.select("order_id", "_ingest_ts", "customer_id", "order_date"), "order_id")
        .filter(F.col("customer_id").isNotNull())
        .select("customer_id", F.explode(F.filter(starts, lambda d: (F.col("order_date") > d) & (
            F.col("order_date") <= F.date_add(d, horizon_days)))).alias("prediction_date"))
        .distinct().withColumn("_ordered", F.lit(0))
    )
    return scored.join(ordered, ["customer_id", "prediction_date"], "left").withColumn(
        "churned_forward", F.coalesce("_ordered", F.lit(1))).drop("_ordered")


def complete_rows(store: DataFrame) -> DataFrame:
    """Feature store rows with every feature and the label present (model input)."""
    return store.dropna(subset=FEATURES + [LABEL])
