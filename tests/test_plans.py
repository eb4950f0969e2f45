"""Physical plans: no cartesian products, nested loops or Python evaluation; filters reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from pyspark.sql import functions as F

from storefront.operators import paths
from storefront.plans import reports
from storefront.sources import Clickstream
from testdata import data_dir

LAZY_REPORTS = [
    "top_traffic_sources", "source_conversion", "weekly_source_trend", "device_conversion",
    "weekly_device_trend", "monthly_seasonality", "weekly_seasonality", "hourly_session_counts",
    "hour_weekday_profile", "session_channel", "monthly_sales", "product_launch_trend",
    "next_pageview_url", "product_pathing", "session_funnel_flags", "funnel_counts",
    "funnel_click_rates", "product_view_followups", "cross_sell_detail", "cross_sell_summary",
    "portfolio_expansion", "refund_rates", "repeat_session_pairs", "user_repeat_counts",
    "repeat_visit_histogram", "days_to_second_session", "time_to_repeat", "new_vs_repeat_by_source",
    "new_vs_repeat_by_channel", "new_vs_repeat_conversion", "channel_monthly_conversion",
    "device_channel_conversion", "weekday_hour_conversion", "product_monthly_margin",
    "cross_sell_matrix", "landing_page_bounce_rates", "lander_test", "billing_page_test",
    "session_depth_by_channel", "user_lifetime_value", "data_quality_report",
    "approx_daily_unique_visitors", "approx_order_value_quantiles", "approx_top_pages",
    "stratified_session_sample", "free_channel_share", "landing_page_funnel", "page_exit_rates",
    "product_sales_mix", "bid_change_impact",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

# Reports whose only time window is on sessions, with the bound that must be pushed.
PUSHED = {
    "top_traffic_sources": "LessThan(created_at,2012-04-12",
    "device_conversion": "EqualTo(utm_source,findit)",
    "monthly_sales": "GreaterThanOrEqual(created_at,2012-01-01",
    "new_vs_repeat_conversion": "GreaterThanOrEqual(created_at,2014-01-01",
    "hourly_session_counts": "LessThanOrEqual(created_at,2012-11-15",
}


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it, with scan details in full."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    out = io.StringIO()
    try:
        with contextlib.redirect_stdout(out):
            df.explain()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_plan_has_no_forbidden_operators(spark, name):
    plan = _plan(getattr(reports, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


@pytest.mark.parametrize("name", sorted(PUSHED))
def test_window_reaches_parquet_scan(spark, name):
    plan = _plan(getattr(reports, name)(spark, data_dir("sf0.001")))
    assert "PushedFilters" in plan and PUSHED[name] in plan.replace(" ", ""), plan


def test_top_pages_shuffle_only_sketches(spark):
    """Urls are counted before the shuffle, which has one row per month and task."""
    plan = _plan(reports.approx_top_pages(spark, data_dir("sf0.001")))
    assert "partial_approx_top_k" in plan
    assert plan.count("Exchange") == plan.count("hashpartitioning(_groupingexpression")


# Small thresholds let a few thousand rows count as a skewed partition.
SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.shuffle.partitions": "32",
}


def _last_join(df) -> str:
    """The join that makes the rows of ``df``, from the plan that ran."""
    run = df._jdf.queryExecution()
    run.toRdd().count()
    plan = run.executedPlan().toString()
    return next(line for line in plan.splitlines() if "Join" in line)


@pytest.fixture()
def small_skew(spark):
    before = {key: spark.conf.get(key, None) for key in SKEW}
    for key, value in SKEW.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def _with_hot_session(exports):
    """The pageviews with a tenth of them given to one session, made up for the test."""
    hot = F.when(F.pmod(F.xxhash64("website_pageview_id"), F.lit(10)) == 0, F.lit(1).cast("bigint"))
    return exports.pageviews.withColumn("website_session_id", F.coalesce(hot, "website_session_id")).repartition(16)


def test_carts_of_a_hot_session_are_split(spark, small_skew):
    exports = Clickstream(spark, data_dir("sf0.1"))
    assert "skew=true" in _last_join(paths.cross_sell_detail(_with_hot_session(exports), exports.orders))


def test_followups_of_a_hot_session_are_spread(spark, small_skew):
    exports = Clickstream(spark, data_dir("sf0.1"))
    pairs = paths.product_view_followups(_with_hot_session(exports), exports.products).filter("website_session_id = 1")
    tasks = sorted(r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect())
    assert len(tasks) > 8 and tasks[-1] < sum(tasks) / 5
