"""Session-level measures from pageviews: landing pages, bounces, depth, split tests and facts.

Pageview copies (same id, same values, from a replayed log batch) are removed
by one shuffle on the pageview id, which spreads a hot session's rows evenly.
Per-session measures are then aggregates grouped by session with map-side
partial aggregation; the landing and exit rows are the least and greatest
(id, ...) structs, so no per-session sort is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions import TimeRange, channel_group, mean_of, pct
from storefront.operators.conversion import orders_by_session
from storefront.operators.paths import after_first_anchor

SID = "website_session_id"
PID = "website_pageview_id"
URL = "pageview_url"


def distinct_pageviews(pageviews: DataFrame) -> DataFrame:
    """One row per pageview id; copies of an id are equal in every column."""
    return pageviews.select(SID, PID, URL, "created_at").distinct()


def session_pageview_stats(pageviews: DataFrame) -> DataFrame:
    """Per session: distinct pageviews, landing and exit rows, first and last view time."""
    pv = distinct_pageviews(pageviews)
    return pv.groupBy(SID).agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.min(F.struct(F.col(PID), F.col(URL), F.col("created_at"))).alias("landing"),
        F.max(F.struct(F.col(PID), F.col(URL))).alias("exit"),
        F.min("created_at").alias("first_pageview_at"),
        F.max("created_at").alias("last_pageview_at"),
    )


def landing_page_bounce_rates(pageviews: DataFrame) -> DataFrame:
    """Monthly sessions and bounce rate per landing page; a bounce is a one-pageview session."""
    s = session_pageview_stats(pageviews)
    agg = s.groupBy(
        F.year("landing.created_at").alias("year"),
        F.month("landing.created_at").alias("month"),
        F.col(f"landing.{URL}").alias("landing_url"),
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("pageviews") == 1, F.lit(1))).alias("bounced_sessions"),
    )
    return agg.select(
        "year", "month", "landing_url", "sessions", "bounced_sessions",
        pct(F.col("bounced_sessions"), F.col("sessions")).alias("bounce_rate_pct"),
    )


def lander_test(
    sessions: DataFrame,
    pageviews: DataFrame,
    orders: DataFrame,
    window: TimeRange = TimeRange.half_open("2012-06-19", "2012-07-29"),
    source: str = "findit",
    campaign: str = "nonbrand",
    landers: Sequence[str] = ("/home", "/lander-1"),
) -> DataFrame:
    """Bounce and conversion of a paid segment by landing page during a split test."""
    kept = sessions.filter(
        window.contains("created_at")
        & (F.col("utm_source") == source)
        & (F.col("utm_campaign") == campaign)
    ).select(SID)
    pv = distinct_pageviews(pageviews.join(kept, SID, "left_semi"))
    per = pv.groupBy(SID).agg(
        F.min(F.struct(F.col(PID), F.col(URL))).alias("landing"),
        F.count(F.lit(1)).alias("pageviews"),
    )
    joined = (
        per.filter(F.col(f"landing.{URL}").isin(*landers))
        .join(orders_by_session(orders).select(SID, "n_orders"), SID, "left")
    )
    agg = joined.groupBy(F.col(f"landing.{URL}").alias("landing_url")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("pageviews") == 1, F.lit(1))).alias("bounced_sessions"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("orders"),
    )
    return agg.select(
        "landing_url", "sessions", "bounced_sessions",
        pct(F.col("bounced_sessions"), F.col("sessions")).alias("bounce_rate_pct"),
        "orders",
        pct(F.col("orders"), F.col("sessions")).alias("conv_rate_pct"),
    )


def billing_page_test(
    pageviews: DataFrame,
    window: TimeRange = TimeRange.half_open("2012-09-10", "2012-11-10"),
    versions: Sequence[str] = ("/billing", "/billing-2"),
    thank_you: str = "/thank-you-for-your-order",
) -> DataFrame:
    """Sessions seeing each billing page version and the share that then ordered."""
    first = (
        pageviews.filter(F.col(URL).isin(*versions) & window.contains("created_at"))
        .groupBy(SID)
        .agg(F.min(F.struct(F.col(PID), F.col(URL))).alias("first_billing"))
    )
    first_ids = first.select(F.col(f"first_billing.{PID}").alias("first_id"))
    last_thanks = (
        after_first_anchor(pageviews, first_ids, "first_id")
        .filter(F.col(URL) == thank_you)
        .groupBy(SID)
        .agg(F.max(PID).alias("last_thanks"))
    )
    joined = first.join(last_thanks, SID, "left")
    agg = joined.groupBy(F.col(f"first_billing.{URL}").alias("billing_version")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(
            F.when(F.col("last_thanks") > F.col(f"first_billing.{PID}"), F.lit(1))
        ).alias("orders"),
    )
    return agg.select(
        "billing_version", "sessions", "orders",
        pct(F.col("orders"), F.col("sessions")).alias("billing_to_order_pct"),
    )


def session_depth_by_channel(sessions: DataFrame, pageviews: DataFrame, rules=None) -> DataFrame:
    """Average distinct pageviews and seconds on site per session for each channel group."""
    per = distinct_pageviews(pageviews).groupBy(SID).agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.timestamp_diff("MICROSECOND", F.min("created_at"), F.max("created_at")).alias("micros"),
    )
    label = channel_group() if rules is None else channel_group(rules)
    joined = sessions.select(SID, label.alias("channel_group")).join(per, SID, "inner")
    agg = joined.groupBy("channel_group").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("pageviews").alias("pv_total"),
        F.sum("micros").alias("micros_total"),
    )
    return agg.select(
        "channel_group",
        "sessions",
        mean_of(F.col("pv_total"), F.col("sessions"), 4).alias("avg_pageviews"),
        mean_of(F.col("micros_total"), F.col("sessions") * F.lit(1_000_000), 4).alias("avg_duration_seconds"),
    )


def session_fact_table(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One wide row per session with its pageview and order measures."""
    pv = session_pageview_stats(pageviews)
    od = orders.groupBy(SID).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("items_purchased").cast("bigint").alias("items"),
        F.sum("price_usd").cast("decimal(22,2)").alias("revenue_usd"),
        F.sum("cogs_usd").cast("decimal(22,2)").alias("cogs_usd"),
    )
    joined = sessions.join(pv, SID, "left").join(od, SID, "left")
    return joined.select(
        *sessions.columns,
        F.coalesce(F.col("pageviews"), F.lit(0)).cast("bigint").alias("pageviews"),
        F.col(f"landing.{URL}").alias("landing_url"),
        F.col(f"exit.{URL}").alias("exit_url"),
        "first_pageview_at",
        "last_pageview_at",
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint").alias("orders"),
        "items",
        "revenue_usd",
        "cogs_usd",
    )


def user_lifetime_value(sessions: DataFrame, orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per visitor: sessions, first and last visit, orders, revenue, refunds and net revenue."""
    visits = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("created_at").alias("first_session_at"),
        F.max("created_at").alias("last_session_at"),
    )
    refunded = refunds.groupBy("order_id").agg(F.sum("refund_amount_usd").alias("order_refunds"))
    bought = (
        orders.select("order_id", "user_id", "price_usd")
        .join(refunded, "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("price_usd").alias("revenue"),
            F.sum("order_refunds").alias("refunds"),
        )
    )
    zero = F.lit(0).cast("decimal(22,2)")
    joined = visits.join(bought, "user_id", "full")
    revenue = F.coalesce(F.col("revenue").cast("decimal(22,2)"), zero)
    refunds_usd = F.coalesce(F.col("refunds").cast("decimal(22,2)"), zero)
    return joined.select(
        "user_id",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        "first_session_at",
        "last_session_at",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        revenue.alias("revenue_usd"),
        refunds_usd.alias("refunds_usd"),
        (revenue - refunds_usd).alias("net_revenue_usd"),
    )


# Funnel steps of the landing-page funnel, in site order: output name and the exact urls that count.
LANDING_FUNNEL_STEPS = (
    ("to_products", ("/products",)),
    ("to_cart", ("/cart",)),
    ("to_shipping", ("/shipping",)),
    ("to_billing", ("/billing", "/billing-2")),
    ("to_thankyou", ("/thank-you-for-your-order",)),
)


def landing_page_funnel(
    pageviews: DataFrame, products: DataFrame, steps: Sequence = LANDING_FUNNEL_STEPS
) -> DataFrame:
    """Whole-history funnel per landing page: sessions, and how many ever reached each step.

    The landing page is the url of the session's least pageview id. A step
    counts when the session has any pageview of one of its urls; a product
    page is any catalogue ``page_url``. ``conv_rate_pct`` is the share of
    sessions that reached the order confirmation page.

    One grouped aggregate per session (least (id, url) and per-step maxima,
    all unaffected by replayed copies, so no de-duplication shuffle), then one
    per landing page. The catalogue joins by its page url; Spark broadcasts it
    only when its measured size is under the broadcast threshold.
    """
    pages = products.select(F.col("page_url").alias(URL), F.lit(True).alias("is_product_page"))
    pv = pageviews.select(SID, PID, URL).join(pages, URL, "left")
    step_names = [name for name, _ in steps]
    per = pv.groupBy(SID).agg(
        F.min(F.struct(F.col(PID), F.col(URL))).alias("landing"),
        F.max(F.coalesce(F.col("is_product_page"), F.lit(False))).alias("to_product_page"),
        *[F.max(F.col(URL).isin(*urls)).alias(name) for name, urls in steps],
    )
    flags = [step_names[0], "to_product_page", *step_names[1:]]
    agg = per.groupBy(F.col(f"landing.{URL}").alias("landing_url")).agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count(F.when(F.col(f), F.lit(1))).alias(f) for f in flags],
    )
    return agg.select(
        "landing_url", "sessions", *flags,
        pct(F.col(step_names[-1]), F.col("sessions")).alias("conv_rate_pct"),
    )


def page_exit_rates(pageviews: DataFrame) -> DataFrame:
    """Per page url over the whole history: distinct views, sessions that left from it, and the exit rate.

    A session leaves from the url of its greatest pageview id. Views are
    counted after one shuffle on the pageview id and url, which drops
    replayed copies and spreads a hot page's rows; both counts are then grouped by url with map-side partial
    aggregation, so a page viewed by a third of all rows is reduced before
    its shuffle. A NULL url is a page of its own.
    """
    # Copies are equal in every column, so distinct (id, url) rows are the
    # distinct pageviews, found by a hash aggregate.
    views = pageviews.select(PID, URL).distinct().groupBy(URL).agg(F.count(F.lit(1)).alias("views"))
    exits = (
        pageviews.groupBy(SID)
        .agg(F.max(F.struct(F.col(PID), F.col(URL))).alias("exit"))
        .groupBy(F.col(f"exit.{URL}").alias("exit_url"))
        .agg(F.count(F.lit(1)).alias("exits"))
    )
    joined = views.join(exits, views[URL].eqNullSafe(exits["exit_url"]), "left")
    return joined.select(
        URL, "views",
        F.coalesce(F.col("exits"), F.lit(0)).alias("exits"),
        pct(F.coalesce(F.col("exits"), F.lit(0)), F.col("views")).alias("exit_rate_pct"),
    )
