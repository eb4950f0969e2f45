"""The ways visitors take through the whole site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions import pct
from storefront.operators.conversion import SID, orders_by_session


def page_of(url: str) -> Column:
    """The page behind a url: lower case, without query, fragment, outer spaces and closing slashes."""
    path = F.trim(F.regexp_extract(F.lower(F.col(url)), "^[^?#]*", 0))
    page = F.rtrim(path, F.lit("/"))
    return F.when(page == "", F.lit("/")).otherwise(page)


def session_routes(pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders and revenue per route: a session's pages in order of their first view.

    A route names each page once, so reloads, returns and replayed copies don't change it.
    Views without a url are left out. Pageviews are first reduced to one row per session
    and page; only those rows of a session come together, however many views it has.
    ``revenue_usd`` is NULL where nobody ordered.
    """
    first_views = (
        pageviews.filter(F.col("pageview_url").isNotNull())
        .groupBy(SID, page_of("pageview_url").alias("page"))
        .agg(F.min("website_pageview_id").alias("first_id"))
    )
    pages = F.sort_array(F.collect_list(F.struct("first_id", "page")))
    routes = first_views.groupBy(SID).agg(F.array_join(pages["page"], " > ").alias("route"))
    totals = (
        routes.join(orders_by_session(orders), SID, "left")
        .groupBy("route")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("n_orders"), F.lit(0)).alias("orders"),
            F.sum("order_revenue").cast("decimal(22,2)").alias("revenue_usd"),
        )
    )
    return totals.select(
        "route", "sessions", "orders", pct(F.col("orders"), F.col("sessions")).alias("conv_rate_pct"), "revenue_usd"
    )
