"""How soon after the sale items are refunded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def refund_delay_curve(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per product, the estimated percentage of items refunded within so many days of the sale.

    Recent items may still be refunded, so a plain share would be too low. The estimate
    (Kaplan-Meier) compares the refunds of each delay with the items that were watched that
    long: sold early enough before the newest row of either table and not refunded sooner.
    An item counts by its earliest refund. One row per product and delay that occurs. Items are
    counted per product and number of days first, so the running totals see one row for each.
    """
    newest = items.select("created_at").unionByName(refunds.select("created_at")).agg(F.to_date(F.max("created_at")))
    earliest = refunds.groupBy("order_item_id").agg(F.min("created_at").alias("refunded_at"))
    delay = F.greatest(F.datediff("refunded_at", "created_at"), F.lit(0))
    watched = (
        items.join(earliest, "order_item_id", "left")
        # An item is watched until its refund, or to the end of the data.
        .groupBy("product_id", F.coalesce(F.when(F.col("refunded_at").isNotNull(), delay), F.datediff(newest.scalar(), "created_at")).alias("days"))
        .agg(F.count("refunded_at").alias("refunded_items"), F.count(F.lit(1)).alias("items"))
    )
    by_days = Window.partitionBy("product_id").orderBy("days")
    at_risk = F.sum("items").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        watched.withColumn("items_at_risk", at_risk)
        .filter("refunded_items > 0")
        .withColumn("kept", F.product(1 - F.col("refunded_items") / F.col("items_at_risk")).over(by_days))
        .select("product_id", "days", "refunded_items", "items_at_risk", (100 * (1 - F.col("kept"))).alias("refunded_pct"))
    )
