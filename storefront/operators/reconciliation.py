"""Orders whose amounts disagree with their items, or that were refunded beyond what was paid.

Items and refunds are reduced to one row per order before they meet, so the joins
never multiply rows and an order with very many items is merged before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OID = "order_id"
ITEM = "order_item_id"


def revenue_reconciliation(orders: DataFrame, items: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per order id that fails a check; orders in agreement have none.

    ``order_missing``: items or refunds name an order that does not exist.
    ``items_differ``: the items' total or number is not the order's.
    ``over_refunded_usd``: what was refunded beyond the price of each refunded item;
    an unknown item has no price, so all of its refunds count.
    """
    zero = F.lit(0).cast("decimal(22,2)")
    sold = items.groupBy(OID).agg(F.sum("price_usd").alias("items_usd"), F.count(F.lit(1)).alias("n_items"))
    refunded_items = refunds.groupBy(OID, ITEM).agg(F.sum("refund_amount_usd").alias("refunded"))
    excess = F.col("refunded") - F.coalesce(F.col("item_price"), F.lit(0).cast("decimal(12,2)"))
    refunded = (
        refunded_items.join(items.select(ITEM, F.col("price_usd").alias("item_price")), ITEM, "left")
        .groupBy(OID)
        .agg(
            F.sum("refunded").cast("decimal(22,2)").alias("refunded_usd"),
            F.sum(F.when(excess > 0, excess)).cast("decimal(23,2)").alias("over_refunded_usd"),
        )
    )
    stored = orders.select(OID, F.col("price_usd").alias("order_usd"), "items_purchased", F.lit(True).alias("stored"))
    items_usd = F.coalesce(F.col("items_usd"), zero)
    differ = (items_usd != F.col("order_usd")) | (F.coalesce("n_items", F.lit(0)) != F.col("items_purchased"))
    compared = stored.join(sold, OID, "full").join(refunded, OID, "full").select(
        OID,
        "order_usd",
        items_usd.alias("items_usd"),
        F.coalesce(F.col("refunded_usd"), zero).alias("refunded_usd"),
        F.col("stored").isNull().alias("order_missing"),
        (F.col("stored").isNotNull() & F.coalesce(differ, F.lit(False))).alias("items_differ"),
        F.coalesce(F.col("over_refunded_usd"), F.lit(0).cast("decimal(23,2)")).alias("over_refunded_usd"),
    )
    return compared.filter(F.col("order_missing") | F.col("items_differ") | (F.col("over_refunded_usd") > 0))
