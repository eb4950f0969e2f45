"""Sales, margin and refund reports over orders, order items and refunds.

Refunds are first reduced to one row per refunded item (count and amount), so
joining them to items never multiplies item rows, however often an item was
refunded. Items and orders are never joined to sessions here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions import TimeRange, pct

ITEM = "order_item_id"


def monthly_sales(orders: DataFrame, year: int = 2012) -> DataFrame:
    """Orders, revenue and margin per month of order time within one calendar year."""
    # A range on the raw column rather than year(created_at) = y, so the
    # predicate reaches the Parquet scan.
    window = TimeRange.half_open(f"{year:04d}-01-01", f"{year + 1:04d}-01-01")
    return (
        orders.filter(window.contains("created_at"))
        .groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"))
        .agg(
            F.count("order_id").alias("number_of_sales"),
            F.sum("price_usd").alias("total_revenue"),
            F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("total_margin"),
        )
    )


def refunds_by_item(refunds: DataFrame) -> DataFrame:
    """One row per refunded item: refund rows and total amount paid."""
    return refunds.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("n_refunds"),
        F.sum("refund_amount_usd").alias("refunded_usd"),
    )


def refund_rates(
    items: DataFrame,
    refunds: DataFrame,
    window: TimeRange = TimeRange.before("2014-10-15"),
    product_ids: Sequence[int] = (1, 2, 3, 4),
) -> DataFrame:
    """Per sale month and product: items sold and the percentage ever refunded."""
    kept = items.filter(window.contains("created_at")).join(
        refunds_by_item(refunds).select(ITEM, F.lit(1).alias("refunded")), ITEM, "left"
    )
    aggs = []
    for p in product_ids:
        is_p = F.col("product_id") == p
        aggs += [
            F.count(F.when(is_p, F.lit(1))).alias(f"p{p}_orders"),
            F.count(F.when(is_p & F.col("refunded").isNotNull(), F.lit(1))).alias(f"p{p}_refunded"),
        ]
    agg = kept.groupBy(
        F.year("created_at").alias("yr"), F.month("created_at").alias("mo")
    ).agg(*aggs)
    cols = ["yr", "mo"]
    for p in product_ids:
        cols += [
            F.col(f"p{p}_orders"),
            pct(F.col(f"p{p}_refunded"), F.col(f"p{p}_orders")).alias(f"p{p}_refund_rt"),
        ]
    return agg.select(*cols)


def product_monthly_margin(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Monthly items, revenue, cost, margin and refunds per product, with margin net of refunds."""
    joined = items.join(refunds_by_item(refunds), ITEM, "left")
    agg = joined.groupBy(
        F.year("created_at").alias("year"), F.month("created_at").alias("month"), "product_id"
    ).agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.sum("price_usd").alias("revenue_usd"),
        F.sum("cogs_usd").alias("cogs_usd"),
        F.count("n_refunds").alias("refunded_items"),
        F.coalesce(F.sum("refunded_usd"), F.lit(0)).cast("decimal(22,2)").alias("refunds_usd"),
    )
    return agg.select(
        "year", "month", "product_id", "items_sold", "revenue_usd", "cogs_usd",
        (F.col("revenue_usd") - F.col("cogs_usd")).alias("margin_usd"),
        "refunded_items",
        "refunds_usd",
        (F.col("revenue_usd") - F.col("cogs_usd") - F.col("refunds_usd")).alias("net_margin_usd"),
    )


def cross_sell_matrix(items: DataFrame, product_ids: Sequence[int] = (1, 2, 3, 4)) -> DataFrame:
    """Per primary product: orders, and orders that also carried each product as a cross-sell."""
    per_order = items.groupBy("order_id").agg(
        F.min(F.when(F.col("is_primary_item") == 1, F.col("product_id"))).alias("primary_product_id"),
        *[
            F.max(
                F.when((F.col("is_primary_item") == 0) & (F.col("product_id") == p), F.lit(1))
            ).alias(f"x{p}")
            for p in product_ids
        ],
    )
    return (
        per_order.filter(F.col("primary_product_id").isNotNull())
        .groupBy("primary_product_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            *[F.count(f"x{p}").alias(f"x_sell_p{p}") for p in product_ids],
        )
    )


def refund_breakdown(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per month of refund and product: refunds paid, split into full and partial, and amounts.

    A refund is partial when its amount is below the refunded item's price.
    Refunds of unknown items are left out.
    """
    priced = refunds.join(
        items.select(ITEM, "product_id", F.col("price_usd").alias("item_price")), ITEM, "inner"
    )
    partial = F.col("refund_amount_usd") < F.col("item_price")
    return priced.groupBy(
        F.year("created_at").alias("year"), F.month("created_at").alias("month"), "product_id"
    ).agg(
        F.count(F.lit(1)).alias("refunds"),
        F.count(F.when(~partial, F.lit(1))).alias("full_refunds"),
        F.count(F.when(partial, F.lit(1))).alias("partial_refunds"),
        F.sum("refund_amount_usd").cast("decimal(22,2)").alias("refunded_usd"),
        F.sum(F.when(partial, F.col("item_price") - F.col("refund_amount_usd"))).cast("decimal(22,2)").alias(
            "kept_on_partial_usd"
        ),
    )


def product_sales_mix(orders: DataFrame) -> DataFrame:
    """Orders, revenue and margin per order month and primary product, with its share of the month's orders.

    Shows how new products add to or take from the existing ones. The share
    is taken over the aggregated rows (one per month and product), so the
    window sorts a handful of rows per month, never the orders.
    """
    agg = orders.groupBy(
        F.year("created_at").alias("year"), F.month("created_at").alias("month"), "primary_product_id"
    ).agg(
        F.count("order_id").alias("orders"),
        F.sum("price_usd").alias("revenue"),
        F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin"),
    )
    month_orders = F.sum("orders").over(Window.partitionBy("year", "month"))
    return agg.select(
        "year", "month", "primary_product_id", "orders", "revenue", "margin",
        pct(F.col("orders"), month_orders).alias("order_share_pct"),
    )
