"""Ready-to-run reports: each reads the exports of one source folder and returns its result.

Every function takes ``(spark, source_dir)`` and applies the report's standard
parameters (windows, segments, cutovers, product ids) as given in its
operator's defaults. In place of a folder, each also takes a ``Clickstream``, such as one
of catalog tables. Results are lazy DataFrames; nothing runs until the
caller collects or writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront.operators import (
    approximate,
    cohorts,
    conversion,
    drivers,
    graphs,
    launches,
    lost_sessions,
    models,
    monitoring,
    paths,
    quality,
    reconciliation,
    refund_delays,
    retention,
    routes,
    sales,
    sessions,
    tags,
    timelines,
    touches,
    traffic,
)
from storefront.plans.storage import output_path, replace_table
from storefront.sources import Clickstream


def _cs(spark: SparkSession, source_dir: str | Clickstream) -> Clickstream:
    return source_dir if isinstance(source_dir, Clickstream) else Clickstream(spark, source_dir)


# Traffic sources
def top_traffic_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.top_traffic_sources(_cs(spark, source_dir).sessions)


def source_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return conversion.source_conversion(c.sessions, c.orders)


def weekly_source_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.weekly_source_trend(_cs(spark, source_dir).sessions)


def device_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return conversion.device_conversion(c.sessions, c.orders)


def weekly_device_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.weekly_device_trend(_cs(spark, source_dir).sessions)


# Seasonality
def monthly_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return conversion.monthly_seasonality(c.sessions, c.orders)


def weekly_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return conversion.weekly_seasonality(c.sessions, c.orders)


def hourly_session_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.hourly_session_counts(_cs(spark, source_dir).sessions)


def hour_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.hour_weekday_profile(_cs(spark, source_dir).sessions)


# Products
def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.monthly_sales(_cs(spark, source_dir).orders)


def product_launch_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return conversion.product_launch_trend(c.sessions, c.orders)


def next_pageview_url(spark: SparkSession, source_dir: str) -> DataFrame:
    return paths.next_pageview_url(_cs(spark, source_dir).pageviews)


def product_pathing(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return paths.product_pathing(c.pageviews, c.products)


def product_view_followups(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return paths.product_view_followups(c.pageviews, c.products)


def session_funnel_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return paths.session_funnel_flags(c.pageviews, c.products)


def funnel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return paths.funnel_counts(c.pageviews, c.products)


def funnel_click_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return paths.funnel_click_rates(c.pageviews, c.products)


def cross_sell_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return paths.cross_sell_detail(c.pageviews, c.orders)


def cross_sell_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return paths.cross_sell_summary(c.pageviews, c.orders)


def portfolio_expansion(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return conversion.portfolio_expansion(c.sessions, c.orders)


def refund_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return sales.refund_rates(c.items, c.refunds)


# Users
def session_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.session_channel(_cs(spark, source_dir).sessions)


def repeat_session_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.repeat_session_pairs(_cs(spark, source_dir).sessions)


def user_repeat_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.user_repeat_counts(_cs(spark, source_dir).sessions)


def repeat_visit_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.repeat_visit_histogram(_cs(spark, source_dir).sessions)


def days_to_second_session(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.days_to_second_session(_cs(spark, source_dir).sessions)


def time_to_repeat(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.time_to_repeat(_cs(spark, source_dir).sessions)


def new_vs_repeat_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.new_vs_repeat_by_source(_cs(spark, source_dir).sessions)


def new_vs_repeat_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.new_vs_repeat_by_channel(_cs(spark, source_dir).sessions)


def new_vs_repeat_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return conversion.new_vs_repeat_conversion(c.sessions, c.orders)


# Whole-history analyses
def channel_monthly_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return conversion.channel_monthly_conversion(c.sessions, c.orders)


def device_channel_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return conversion.device_channel_conversion(c.sessions, c.orders)


def weekday_hour_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return conversion.weekday_hour_conversion(c.sessions, c.orders)


def product_monthly_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return sales.product_monthly_margin(c.items, c.refunds)


def cross_sell_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.cross_sell_matrix(_cs(spark, source_dir).items)


def landing_page_bounce_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions.landing_page_bounce_rates(_cs(spark, source_dir).pageviews)


def lander_test(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return sessions.lander_test(c.sessions, c.pageviews, c.orders)


def billing_page_test(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions.billing_page_test(_cs(spark, source_dir).pageviews)


def session_depth_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return sessions.session_depth_by_channel(c.sessions, c.pageviews)


def user_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return sessions.user_lifetime_value(c.sessions, c.orders, c.refunds)


def session_fact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the session fact table, write it under the shared folder and return it."""
    c = _cs(spark, source_dir)
    facts = sessions.session_fact_table(c.sessions, c.pageviews, c.orders)
    return replace_table(facts, output_path(spark, "session_fact_table"))


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return quality.data_quality_report(c.sessions, c.pageviews, c.orders, c.items, c.refunds)


# Markov models of page moves and journeys
def page_transition_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    return graphs.page_transition_pagerank(_cs(spark, source_dir).pageviews)


def absorbing_checkout_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    return graphs.absorbing_checkout_probability(_cs(spark, source_dir).pageviews)


def markov_channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return graphs.markov_channel_attribution(c.sessions, c.orders)


# Approximate summaries and samples
def approx_daily_unique_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_daily_unique_visitors(_cs(spark, source_dir).sessions)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_order_value_quantiles(_cs(spark, source_dir).orders)


def approx_top_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_top_pages(_cs(spark, source_dir).pageviews)


def stratified_session_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.stratified_session_sample(_cs(spark, source_dir).sessions)


# Models
def session_start_conversion_model(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return models.session_start_conversion_model(c.sessions, c.pageviews, c.orders)


def checkout_completion_model(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return models.checkout_completion_model(c.sessions, c.pageviews, c.orders)


def weekly_sessions_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.weekly_sessions_forecast(_cs(spark, source_dir).sessions)


def visitor_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return models.visitor_segments(c.sessions, c.orders)


# Building blocks of the path, cross-sell and cohort reports
def anchor_pageviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return paths.anchor_pageviews(_cs(spark, source_dir).pageviews)


def next_pageview_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return paths.next_pageview_id(_cs(spark, source_dir).pageviews)


def product_page_views(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return paths.product_page_views(c.pageviews, c.products)


def cart_pageviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return paths.cart_pageviews(_cs(spark, source_dir).pageviews)


def cart_clickthroughs(spark: SparkSession, source_dir: str) -> DataFrame:
    return paths.cart_clickthroughs(_cs(spark, source_dir).pageviews)


def cart_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return paths.cart_orders(c.pageviews, c.orders)


def new_session_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.new_session_cohort(_cs(spark, source_dir).sessions)


# Further analyses
def ad_content_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return conversion.ad_content_conversion(c.sessions, c.orders)


def channel_portfolio_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.channel_portfolio_trend(_cs(spark, source_dir).sessions)


def refund_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return sales.refund_breakdown(c.items, c.refunds)


def free_channel_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.free_channel_share(_cs(spark, source_dir).sessions)


def landing_page_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return sessions.landing_page_funnel(c.pageviews, c.products)


def product_sales_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.product_sales_mix(_cs(spark, source_dir).orders)


def page_exit_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions.page_exit_rates(_cs(spark, source_dir).pageviews)


def bid_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return conversion.bid_change_impact(c.sessions, c.orders)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return reconciliation.revenue_reconciliation(c.orders, c.items, c.refunds)


def visitor_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return cohorts.visitor_cohort_retention(c.sessions, c.orders)


def normalized_session_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    return tags.normalized_session_tags(_cs(spark, source_dir).sessions)


def pageview_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return timelines.pageview_timeline(_cs(spark, source_dir).pageviews)


def inactivity_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return timelines.inactivity_visits(_cs(spark, source_dir).pageviews)


def order_touch_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return touches.order_touch_attribution(c.sessions, c.orders)


def launch_revenue_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return launches.launch_revenue_lift(c.sessions, c.orders, c.products)


def session_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return routes.session_routes(c.pageviews, c.orders)


def daily_traffic_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.daily_traffic_monitor(_cs(spark, source_dir).sessions)


def refund_delay_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return refund_delays.refund_delay_curve(c.items, c.refunds)


def conversion_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cs(spark, source_dir)
    return drivers.conversion_change_drivers(c.sessions, c.orders)


def recover_lost_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the lost sessions, write them and the completed session table, and return the former."""
    c = _cs(spark, source_dir)
    lost = replace_table(
        lost_sessions.lost_sessions(c.sessions, c.pageviews, c.orders), output_path(spark, "lost_sessions")
    )
    replace_table(lost_sessions.completed_sessions(c.sessions, lost), output_path(spark, "completed_sessions"))
    return lost
