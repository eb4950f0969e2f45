"""Session-to-order conversion reports.

All of them share one kernel: orders are first reduced to one row per session
(count, revenue, items, orders per primary product), then left-joined to the
kept sessions, so every row after the join is exactly one session. Distinct
session counts become plain row counts, distinct order counts become sums of
per-session counts (order ids are unique), and the "joined rows" counting of
some reports, where a session with k orders counts k times, is the sum of
``greatest(k, 1)``. No distinct aggregate and no row fan-out is needed, so the
plan is one shuffle per input plus a partial-then-final aggregate.

Orders join a session whenever they were placed; the window applies to the
session only. Orders whose session is missing from the sessions table drop out
of the left join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions import (
    TimeRange,
    channel_group,
    count_ratio,
    money_ratio,
    pct,
    period_label,
    sunday_week,
    weekday_monday0,
)

SID = "website_session_id"
MONEY_SUM = "decimal(22,2)"


def orders_by_session(orders: DataFrame, product_ids: Sequence[int] = ()) -> DataFrame:
    """One row per ordering session: order count, revenue, items and per-product counts."""
    aggs = [
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("price_usd").alias("order_revenue"),
        F.sum("items_purchased").alias("order_items"),
    ]
    aggs += [
        F.count(F.when(F.col("primary_product_id") == p, F.lit(1))).alias(f"n_orders_p{p}")
        for p in product_ids
    ]
    return orders.groupBy(SID).agg(*aggs)


def sessions_with_orders(
    sessions: DataFrame, orders: DataFrame, product_ids: Sequence[int] = ()
) -> DataFrame:
    """Each session with its order measures; sessions without orders get count 0."""
    per = orders_by_session(orders, product_ids)
    out = sessions.join(per, SID, "left").withColumn(
        "n_orders", F.coalesce(F.col("n_orders"), F.lit(0))
    )
    for p in product_ids:
        out = out.withColumn(f"n_orders_p{p}", F.coalesce(F.col(f"n_orders_p{p}"), F.lit(0)))
    return out


def _joined_rows() -> Column:
    """Rows of a session-order left join: k for k >= 1 orders, else 1."""
    return F.sum(F.greatest(F.col("n_orders"), F.lit(1))).cast("bigint")


def _orders() -> Column:
    return F.sum("n_orders").cast("bigint")


def _revenue() -> Column:
    return F.sum("order_revenue").cast(MONEY_SUM)


def _segment(sessions: DataFrame, window: TimeRange, source: str, campaign: str) -> DataFrame:
    return sessions.filter(
        window.contains("created_at")
        & (F.col("utm_source") == F.lit(source))
        & (F.col("utm_campaign") == F.lit(campaign))
    )


def source_conversion(
    sessions: DataFrame,
    orders: DataFrame,
    window: TimeRange = TimeRange.before("2012-04-14"),
    source: str = "findit",
    campaign: str = "nonbrand",
) -> DataFrame:
    """One row: joined session-order rows, orders and their percentage for one paid segment."""
    kept = sessions_with_orders(_segment(sessions, window, source, campaign), orders)
    agg = kept.agg(
        F.coalesce(_joined_rows(), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(_orders(), F.lit(0)).cast("bigint").alias("orders"),
    )
    return agg.select("sessions", "orders", pct(F.col("orders"), F.col("sessions")).alias("conv_rate"))


def device_conversion(
    sessions: DataFrame,
    orders: DataFrame,
    window: TimeRange = TimeRange.before("2012-05-11"),
    source: str = "findit",
    campaign: str = "nonbrand",
) -> DataFrame:
    """Per device type: joined rows, orders and conversion of one paid segment."""
    kept = sessions_with_orders(_segment(sessions, window, source, campaign), orders)
    agg = kept.groupBy("device_type").agg(_joined_rows().alias("sessions"), _orders().alias("orders"))
    return agg.select(
        "device_type", "sessions", "orders", pct(F.col("orders"), F.col("sessions")).alias("conv_rate")
    )


def _distinct_summary(grouped, extra: Sequence[Column] = ()) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("sessions"), _orders().alias("orders"), *extra
    )


def monthly_seasonality(
    sessions: DataFrame, orders: DataFrame, window: TimeRange = TimeRange.before("2013-01-01")
) -> DataFrame:
    """Distinct sessions and orders per calendar month of session start."""
    kept = sessions_with_orders(sessions.filter(window.contains("created_at")), orders)
    return _distinct_summary(
        kept.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"))
    )


def weekly_seasonality(
    sessions: DataFrame, orders: DataFrame, window: TimeRange = TimeRange.before("2013-01-01")
) -> DataFrame:
    """Distinct sessions and orders per Sunday-first week, labelled by its first date with data."""
    kept = sessions_with_orders(sessions.filter(window.contains("created_at")), orders)
    agg = kept.groupBy(
        F.year("created_at").alias("year"), sunday_week("created_at").alias("week")
    ).agg(
        F.min(F.to_date("created_at")).alias("week_start"),
        F.count(F.lit(1)).alias("sessions"),
        _orders().alias("orders"),
    )
    return agg.select("year", "week", "week_start", "sessions", "orders")


def product_launch_trend(
    sessions: DataFrame,
    orders: DataFrame,
    window: TimeRange = TimeRange.open("2012-04-01", "2013-04-01"),
    product_ids: Sequence[int] = (1, 2),
) -> DataFrame:
    """Monthly joined rows, orders, conversion, revenue per session and orders per product."""
    kept = sessions_with_orders(sessions.filter(window.contains("created_at")), orders, product_ids)
    agg = kept.groupBy(
        F.year("created_at").alias("year"), F.month("created_at").alias("month")
    ).agg(
        _joined_rows().alias("sessions"),
        _orders().alias("orders"),
        _revenue().alias("total_revenue"),
        F.count(F.lit(1)).alias("distinct_sessions"),
        *[F.sum(f"n_orders_p{p}").cast("bigint").alias(f"product_{p}_orders") for p in product_ids],
    )
    return agg.select(
        "year",
        "month",
        "sessions",
        "orders",
        pct(F.col("orders"), F.col("sessions")).alias("conv_rate_perc"),
        "total_revenue",
        money_ratio(F.col("total_revenue"), F.col("distinct_sessions")).alias("revenue_per_session"),
        *[f"product_{p}_orders" for p in product_ids],
    )


def _distinct_conversion(grouped, revenue_name: str, per_session_name: str) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("sessions"),
        _orders().alias("orders"),
        _revenue().alias(revenue_name),
    ).withColumn("conv_rate_pct", pct(F.col("orders"), F.col("sessions"))).withColumn(
        per_session_name, money_ratio(F.col(revenue_name), F.col("sessions"))
    )


def portfolio_expansion(
    sessions: DataFrame,
    orders: DataFrame,
    window: TimeRange = TimeRange.closed("2013-11-12", "2014-01-12"),
    cutover: str = "2013-12-12",
    labels: tuple[str, str] = ("A. Pre_Product_3", "B. Post_Product_3"),
) -> DataFrame:
    """Before and after a launch: sessions, orders, conversion, revenue, items and per-order values."""
    kept = sessions_with_orders(sessions.filter(window.contains("created_at")), orders)
    kept = kept.withColumn("time_period", period_label("created_at", cutover, *labels))
    agg = kept.groupBy("time_period").agg(
        F.count(F.lit(1)).alias("sessions"),
        _orders().alias("orders"),
        _revenue().alias("total_revenue"),
        F.sum("order_items").cast("bigint").alias("total_products_sold"),
    )
    return agg.select(
        "time_period",
        "sessions",
        "orders",
        pct(F.col("orders"), F.col("sessions")).alias("conv_rate_pct"),
        "total_revenue",
        "total_products_sold",
        money_ratio(F.col("total_revenue"), F.col("orders")).alias("average_order_value"),
        count_ratio(F.col("total_products_sold"), F.col("orders")).alias("products_per_order"),
        money_ratio(F.col("total_revenue"), F.col("sessions")).alias("revenue_per_session"),
    )


def new_vs_repeat_conversion(
    sessions: DataFrame,
    orders: DataFrame,
    window: TimeRange = TimeRange.half_open("2014-01-01", "2014-11-08"),
) -> DataFrame:
    """Sessions, orders, conversion and revenue for new versus repeat sessions."""
    kept = sessions_with_orders(sessions.filter(window.contains("created_at")), orders)
    out = _distinct_conversion(kept.groupBy("is_repeat_session"), "total_revenue", "rev_per_session")
    return out.select(
        "is_repeat_session", "sessions", "orders", "conv_rate_pct", "total_revenue", "rev_per_session"
    )


def channel_monthly_conversion(sessions: DataFrame, orders: DataFrame, rules=None) -> DataFrame:
    """Monthly sessions, orders, conversion and revenue per channel group, whole history."""
    labelled = sessions.withColumn("channel_group", _channel(rules))
    kept = sessions_with_orders(labelled, orders)
    out = _distinct_conversion(
        kept.groupBy(
            F.year("created_at").alias("year"), F.month("created_at").alias("month"), "channel_group"
        ),
        "revenue",
        "revenue_per_session",
    )
    return out.select(
        "year", "month", "channel_group", "sessions", "orders", "conv_rate_pct", "revenue",
        "revenue_per_session",
    )


def device_channel_conversion(sessions: DataFrame, orders: DataFrame, rules=None) -> DataFrame:
    """Sessions, orders and conversion per device type and channel group, whole history."""
    labelled = sessions.withColumn("channel_group", _channel(rules))
    kept = sessions_with_orders(labelled, orders)
    agg = _distinct_summary(kept.groupBy("device_type", "channel_group"))
    return agg.select(
        "device_type", "channel_group", "sessions", "orders",
        pct(F.col("orders"), F.col("sessions")).alias("conv_rate_pct"),
    )


def weekday_hour_conversion(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders and conversion per weekday and hour of session start."""
    kept = sessions_with_orders(sessions, orders)
    agg = _distinct_summary(
        kept.groupBy(weekday_monday0("created_at").alias("wkday"), F.hour("created_at").alias("hr"))
    )
    return agg.select(
        "wkday", "hr", "sessions", "orders", pct(F.col("orders"), F.col("sessions")).alias("conv_rate_pct")
    )


def _channel(rules) -> Column:
    return channel_group() if rules is None else channel_group(rules)


def ad_content_conversion(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly sessions, orders, conversion and revenue per paid source, campaign and ad id.

    Unpaid sessions (no source) are left out; tags compare byte for byte.
    """
    paid = sessions.filter(F.col("utm_source").isNotNull())
    kept = sessions_with_orders(paid, orders)
    out = _distinct_conversion(
        kept.groupBy(
            F.year("created_at").alias("year"),
            F.month("created_at").alias("month"),
            "utm_source",
            "utm_campaign",
            "utm_content",
        ),
        "revenue",
        "revenue_per_session",
    )
    return out.select(
        "year", "month", "utm_source", "utm_campaign", "utm_content", "sessions", "orders",
        "conv_rate_pct", "revenue",
    )


def bid_change_impact(
    sessions: DataFrame,
    orders: DataFrame,
    window: TimeRange = TimeRange.half_open("2012-04-15", "2012-06-24"),
    cutover: str = "2012-05-20",
    source: str = "findit",
    campaign: str = "nonbrand",
    labels: tuple[str, str] = ("A. Pre_Bid_Change", "B. Post_Bid_Change"),
) -> DataFrame:
    """Before and after a bid change on one paid segment: per device, sessions, orders, conversion and revenue.

    Weekly sessions per device show whether a raised bid bought volume; this
    report adds whether the extra sessions convert and what they earn per
    session. NULL devices form a group of their own.
    """
    kept = sessions_with_orders(_segment(sessions, window, source, campaign), orders)
    kept = kept.withColumn("time_period", period_label("created_at", cutover, *labels))
    agg = kept.groupBy("time_period", "device_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        _orders().alias("orders"),
        _revenue().alias("revenue"),
    )
    return agg.select(
        "time_period",
        "device_type",
        "sessions",
        "orders",
        pct(F.col("orders"), F.col("sessions")).alias("conv_rate_pct"),
        "revenue",
        money_ratio(F.col("revenue"), F.col("sessions")).alias("revenue_per_session"),
    )
