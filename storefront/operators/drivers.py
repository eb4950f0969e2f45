"""What moves the shop's conversion from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions import DEFAULT_CHANNEL_RULES, channel_group
from storefront.operators.conversion import sessions_with_orders

SEGMENT = ("channel_group", "device_type")


def conversion_change_drivers(sessions: DataFrame, orders: DataFrame, rules=DEFAULT_CHANNEL_RULES) -> DataFrame:
    """Per month and segment, its part in the change of conversion since the last month with sessions.

    A segment is a channel group on a device type. Its mix effect comes from its share of the
    traffic, weighted by how much better than average it converts; its rate effect from its
    own conversion. Both are in percentage points and add up over the segments to the whole
    change. A segment that is absent in one month is taken to convert as in the other. Sessions
    are reduced to one row per month and segment before months are compared.
    """
    monthly = (
        sessions_with_orders(sessions, orders)
        .groupBy(F.trunc("created_at", "month").alias("month"), channel_group(rules).alias("channel_group"), "device_type")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("n_orders").alias("orders"))
    )
    by_month = Window.orderBy("month")
    totals = (
        monthly.groupBy("month")
        .agg(F.sum("sessions").alias("all_sessions"), F.sum("orders").alias("all_orders"))
        .select("*", *[F.lag(c).over(by_month).alias(f"{c}_0") for c in ("all_sessions", "all_orders")],
                F.lead("month").over(by_month).alias("next_month"))
    )
    placed = monthly.join(totals.select("month", "next_month"), "month")
    none = F.lit(0).cast("bigint")
    # Each month's figures count once as the later month and once as the earlier month of the next.
    later = placed.select("month", *SEGMENT, "sessions", "orders", none.alias("sessions_0"), none.alias("orders_0"))
    earlier = placed.filter("next_month IS NOT NULL").select(
        F.col("next_month").alias("month"), *SEGMENT, none.alias("sessions"), none.alias("orders"),
        F.col("sessions").alias("sessions_0"), F.col("orders").alias("orders_0"),
    )
    pairs = (
        later.unionByName(earlier)
        .groupBy("month", *SEGMENT)
        .agg(*[F.sum(c).alias(c) for c in ("sessions", "orders", "sessions_0", "orders_0")])
        .join(totals.filter("all_sessions_0 IS NOT NULL"), "month")
    )
    share_0, share_1 = F.col("sessions_0") / F.col("all_sessions_0"), F.col("sessions") / F.col("all_sessions")
    own_0, own_1 = (F.try_divide(f"orders{m}", f"sessions{m}") for m in ("_0", ""))
    rate_0, rate_1 = F.coalesce(own_0, own_1), F.coalesce(own_1, own_0)
    average = F.col("all_orders_0") / F.col("all_sessions_0") + F.col("all_orders") / F.col("all_sessions")
    return pairs.select(
        "month", *SEGMENT, "sessions", "orders",
        F.round(50 * (share_1 - share_0) * (rate_0 + rate_1 - average), 6).alias("mix_effect_pp"),
        F.round(50 * (rate_1 - rate_0) * (share_0 + share_1), 6).alias("rate_effect_pp"),
    )
