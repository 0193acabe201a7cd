"""Silver cleaners: one per landed record table.

Each cleaner is a pure DataFrame function of the bronze rows. Only
``clean_customers`` removes rows (one per customer); the others are row-wise
``select`` projections, so they keep repeats, fuse into one code-generated
stage, and work unchanged on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import cleaning as C
from shopflow.operators.current import earliest_per_key

_LINEAGE = ["_source_system", "_ingest_ts", "_ingest_date", "_batch_id"]


def _lineage(df: DataFrame, with_file: bool = False) -> list:
    cols = list(_LINEAGE) + (["_file_name"] if with_file else [])
    return [F.col(c) for c in cols if c in df.columns]


def _customer_expressions() -> dict:
    return {
        "customer_id": F.col("customer_id"),
        "full_name": C.title_case("full_name"),
        "email_hashed": F.sha2(F.col("email"), 256),
        "city": F.coalesce(F.col("city"), F.lit("Unknown")),
        "signup_date": C.parse_mixed_date("signup_date"),
        "segment": F.col("segment"),
    }


def customer_attributes(df: DataFrame) -> list:
    """Cleaned customer columns: title-case name, hashed email, filled city, parsed signup date."""
    return [e.alias(name) for name, e in _customer_expressions().items()]


# Source column behind each cleaned customer attribute.
_CUSTOMER_SOURCE = {"full_name": "full_name", "email_hashed": "email", "city": "city",
                    "signup_date": "signup_date", "segment": "segment"}


def clean_customers(bronze: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per customer_id, from its earliest delivery, with cleaned attributes.

    ``columns`` limits the output to ``customer_id`` and those attributes, so
    the scan reads only their source columns; the chosen delivery is the same,
    since deliveries of a customer at one time are identical copies.
    """
    if columns is None:
        first = earliest_per_key(bronze, "customer_id")
        return first.select(*customer_attributes(first), *_lineage(first))
    raw = [_CUSTOMER_SOURCE[c] for c in columns]
    first = earliest_per_key(bronze.select("customer_id", "_ingest_ts", *raw), "customer_id")
    exprs = _customer_expressions()
    return first.select(exprs["customer_id"].alias("customer_id"), *[exprs[c].alias(c) for c in columns])


def order_attributes(df: DataFrame) -> list:
    """Cleaned order columns: canonical status, numeric amount, typed dates, ship-date flag."""
    ship = C.parse_iso_date("ship_date")
    return [
        F.col("order_id"),
        F.col("customer_id"),
        C.parse_iso_date("order_date").alias("order_date"),
        C.canonical_status("status").alias("status"),
        C.parse_amount("total_amount", ",").alias("total_amount"),
        ship.alias("ship_date"),
        F.col("promo_id"),
        ship.isNull().alias("has_missing_ship_date"),
    ]


def clean_orders(bronze: DataFrame) -> DataFrame:
    return bronze.select(*order_attributes(bronze), *_lineage(bronze))


def clean_order_items(bronze: DataFrame) -> DataFrame:
    qty = F.coalesce(F.col("quantity"), F.lit(0)).cast("long")
    return bronze.select(
        "order_item_id",
        "order_id",
        "product_id",
        qty.alias("quantity"),
        C.fill_double("unit_price", 0.0).alias("unit_price"),
        (qty <= 0).alias("has_invalid_quantity"),
        *_lineage(bronze),
    )


def clean_products(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "product_id",
        C.strip_ws("product_name").alias("product_name"),
        C.strip_ws(C.strip_tags("description")).alias("description"),
        C.whole_number("category_id", -1).alias("category_id"),
        "category_name",
        "price",
        *_lineage(bronze),
    )


def clean_inventory(bronze: DataFrame) -> DataFrame:
    stock = F.coalesce(F.col("stock_qty"), F.lit(0)).cast("long")
    return bronze.select(
        "inventory_id",
        "product_id",
        C.strip_ws("warehouse_id").alias("warehouse_id"),
        F.greatest(stock, F.lit(0).cast("long")).alias("stock_qty"),
        "last_updated",
        (stock < 0).alias("is_writeoff"),
        *_lineage(bronze),
    )


def clean_returns(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "return_id",
        "order_id",
        "customer_id",
        "return_date",
        C.parse_amount("refund_amount", "Rs.").alias("refund_amount"),
        "reason",
        F.col("order_id").isNull().alias("has_missing_order_id"),
        *_lineage(bronze, with_file=True),
    )


def clickstream_attributes(df: DataFrame) -> list:
    return [
        F.col("event_id"),
        F.col("customer_id"),
        F.col("product_id"),
        C.fix_values("event_type", C.EVENT_TYPE_FIXES).alias("event_type"),
        F.col("session_id"),
        C.unify_timestamp(F.col("timestamp").cast("string")).alias("event_timestamp"),
        F.col("cart_value"),
        F.col("session_id").isNull().alias("has_null_session"),
    ]


def clean_clickstream(bronze: DataFrame) -> DataFrame:
    return bronze.select(*clickstream_attributes(bronze), *_lineage(bronze, with_file=True))


# Silver table name, cleaner, landed source table and key, in publishing order.
SILVER_TABLES = [
    ("customers", clean_customers, "customers", "customer_id"),
    ("orders", clean_orders, "shop_orders", "order_id"),
    ("order_items", clean_order_items, "order_items", "order_item_id"),
    ("products", clean_products, "products", "product_id"),
    ("inventory", clean_inventory, "inventory", "inventory_id"),
    ("returns", clean_returns, "order_returns", "return_id"),
    ("clickstream_events", clean_clickstream, "clickstream", "event_id"),
]
