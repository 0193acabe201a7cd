"""What customers looked at in the days before a date.

Joining a busy account's orders with its events would multiply them. Here both are
reduced to days first, and a running total over a customer's days answers for every
date, so the work per account is bounded by the number of days it was active.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _up_to_day(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)


def _within(last: Column, days: int) -> Column:
    return last >= F.date_sub("day", days)


def visits_up_to(events: DataFrame, dates: DataFrame, days: int) -> DataFrame:
    """Sessions and the last active day of each customer in the ``days`` before each date, that date included.

    ``events`` has customer_id, session_id (null: activity outside sessions) and day; ``dates``
    has distinct pairs of customer_id and day.
    """
    active = events.select("customer_id", "session_id", "day").distinct()
    # A session counts from each of its days until its next one, at most for the whole period.
    following = F.lead("day").over(Window.partitionBy("customer_id", "session_id").orderBy("day"))
    spells = active.filter("session_id IS NOT NULL").withColumn("until", F.least(F.date_add("day", days + 1), following))
    none = F.lit(None).cast("date")
    changes = spells.select("customer_id", "day", F.lit(1).alias("change"), none.alias("active")).unionAll(
        spells.select("customer_id", "until", F.lit(-1), none)).unionAll(
        active.select("customer_id", "day", F.lit(0), "day")).groupBy("customer_id", "day").agg(
        F.sum("change").alias("change"), F.max("active").alias("active"))
    known = changes.withColumn("asked", F.lit(False)).unionAll(dates.select("customer_id", "day", F.lit(0).cast("long"), none, F.lit(True)))
    so_far = _up_to_day(["customer_id"])
    totals = known.select("customer_id", "day", "asked", F.sum("change").over(so_far).alias("visits"), F.max("active").over(so_far).alias("last"))
    return totals.filter("asked").select("customer_id", "day", "visits", F.when(_within(F.col("last"), days), F.col("last")).alias("last_visit"))


def viewed_up_to(views: DataFrame, dates: DataFrame, days: int) -> DataFrame:
    """Those of ``dates`` (distinct customer_id, product_id, day) whose product the customer viewed in the ``days`` before."""
    keys = ["customer_id", "product_id"]
    seen = views.select(*keys, "day").distinct()
    known = seen.select(*keys, "day", F.col("day").alias("viewed"), F.lit(False).alias("asked")).unionAll(
        dates.select(*keys, "day", F.lit(None).cast("date"), F.lit(True)))
    latest = known.withColumn("viewed", F.max("viewed").over(_up_to_day(keys)))
    return latest.filter(F.col("asked") & _within(F.col("viewed"), days)).select(*keys, "day")
