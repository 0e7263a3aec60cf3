"""Purchases held against the list prices that were valid at their time.

The price at a moment is the last change at or before it. Purchases and price
changes are brought together per product and day, with the price that the day
began with, so a product with a large share of all purchases is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day
from eventlens.operators.metrics import PURCHASE, is_type


def with_list_price(rows: DataFrame, changes: DataFrame, at: str = "event_timestamp") -> DataFrame:
    """Add ``list_price`` and ``list_currency`` as they were for each row's product at time ``at``.

    ``changes`` has ``product_id``, ``valid_from``, ``change_id``, ``list_price``
    and ``currency``; of changes at one time the one with the greatest
    ``change_id`` holds. A null price holds like any other. Rows before the
    first change, without a product or without a time get nulls.
    """
    price = F.struct(F.col("list_price").alias("amount"), F.col("currency").alias("currency"))
    steps = changes.where(F.col("product_id").isNotNull() & F.col("valid_from").isNotNull()).groupBy(
        "product_id", F.col("valid_from").alias("_at")).agg(F.max_by(price, F.coalesce("change_id", F.lit(-(2**63)))).alias("_price"))
    steps = steps.withColumn("_day", F.unix_date(utc_day("_at")))
    dated = rows.withColumns({"_at": F.col(at), "_day": F.unix_date(utc_day(at))})

    # The price that each day starts with, over one row per product and day.
    days = steps.groupBy("product_id", "_day").agg(F.max_by("_price", "_at").alias("_last")).unionByName(
        dated.select("product_id", "_day").distinct(), allowMissingColumns=True)
    earlier = Window.partitionBy("product_id").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    starts = days.select("product_id", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_start")).distinct()

    # Changes come before rows of the same time.
    both = dated.withColumn("_row", F.lit(1)).unionByName(steps.withColumn("_row", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy("product_id", "_day").orderBy("_at", "_row").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_today", F.last("_price", ignorenulls=True).over(so_far)).where("_row = 1")
    found = found.join(starts, ["product_id", "_day"], "left")
    valid = F.when(F.col(at).isNotNull(), F.coalesce("_today", "_start"))
    return found.select(*[F.col(c) for c in rows.columns], valid["amount"].alias("list_price"), valid["currency"].alias("list_currency"))


def purchases_against_list_price(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Per product: purchases, those that can be compared, and their revenue over the list prices of their time."""
    bought = events.where(is_type(PURCHASE) & F.col("product_id").isNotNull() & F.col("event_timestamp").isNotNull())
    priced = with_list_price(bought.select("product_id", "event_timestamp", "quantity", "total_amount", "currency"), changes)
    known = F.col("quantity").isNotNull() & F.col("total_amount").isNotNull() & F.col("list_price").isNotNull()
    compared = F.coalesce(known & (F.col("currency") == F.col("list_currency")), F.lit(False))

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(compared, amount)), F.lit(0.0))

    return priced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_if(compared).alias("compared"), total(F.col("total_amount")).alias("revenue"),
        total(F.col("quantity") * F.col("list_price")).alias("list_value"),
    ).withColumn("price_ratio", F.try_divide("revenue", "list_value"))
