"""What each month's new visitors do in later months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions import pct
from storefront.operators.conversion import sessions_with_orders


def visitor_cohort_retention(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Visitors, orders and revenue per month of first visit and number of months since.

    A visitor's first session decides the cohort; an order counts in its session's
    month. Sessions are first reduced to one row per visitor and month, so the window
    that finds the first month sorts at most one row per month, even for a visitor
    with a large share of all sessions. Months without sessions have no row, and
    ``revenue_usd`` is NULL where nobody ordered.
    """
    active = (
        sessions_with_orders(sessions, orders)
        .groupBy("user_id", F.trunc("created_at", "month").alias("month"))
        .agg(F.sum("n_orders").alias("orders"), F.sum("order_revenue").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", months.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue_usd"),
    )
    # Every visitor is active in the first month, so that row holds the size of the cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "months_since", "visitors",
        pct(F.col("visitors"), size).alias("retention_pct"),
        "orders", "revenue_usd",
    )
