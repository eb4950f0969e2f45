"""Loading jobs: checked exports, idempotent incremental loads and order merges."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from testdata import data_dir
from storefront.operators import conversion, reference_sql
from storefront.plans import loading
from storefront.sources import TABLE_SCHEMAS, Clickstream, SchemaMismatch, read_table


def test_load_clickstream_counts_and_outputs(spark, scratch_dir):
    folder = data_dir("odd")
    stats = loading.load_clickstream(spark, folder, scratch_dir)
    assert_same(stats, reference_sql("load_clickstream"), "odd")
    clean_pv = spark.read.parquet(f"{scratch_dir}/clean/website_pageviews")
    assert clean_pv.filter(F.col("pageview_url").isNull()).count() == 0
    sessions = spark.read.parquet(f"{scratch_dir}/clean/website_sessions")
    assert clean_pv.join(sessions, "website_session_id", "left_anti").count() == 0
    quarantined = spark.read.parquet(f"{scratch_dir}/quarantine/website_pageviews")
    assert set(r.reason for r in quarantined.select("reason").distinct().collect()) <= {
        "null_url", "orphan_session"
    }
    first_rows = sorted(stats.collect())
    again = loading.load_clickstream(spark, folder, scratch_dir)
    assert sorted(again.collect()) == first_rows


def test_schema_mismatch_fails(spark, scratch_dir):
    bad = os.path.join(scratch_dir, "bad")
    df = read_table(spark, data_dir("sf0.001"), "products")
    df.withColumn("product_id", F.col("product_id").cast("string")).write.parquet(
        f"{bad}/products.parquet"
    )
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, "products")


def test_incremental_load_stop_restart_and_reload(spark, scratch_dir):
    folder = data_dir("odd")
    pageviews = read_table(spark, folder, "website_pageviews")
    months = list(loading.pageview_months(pageviews))
    first = loading.incremental_pageview_load(spark, pageviews, scratch_dir, max_batches=len(months) // 2)
    assert first == months[: len(months) // 2]
    rest = loading.incremental_pageview_load(spark, pageviews, scratch_dir)
    assert rest == months[len(months) // 2 :]
    loading.load_pageview_month(spark, pageviews, scratch_dir, months[0])
    # Only the months that may still get late rows are visited again.
    assert set(loading.incremental_pageview_load(spark, pageviews, scratch_dir)) <= set(months[-2:])
    target = loading.pageview_target(spark, scratch_dir)
    assert_same(target, reference_sql("incremental_pageview_load"), "odd")


def test_order_refund_upsert_is_idempotent(spark, scratch_dir):
    folder = data_dir("odd")
    orders = read_table(spark, folder, "web_orders")
    refunds = read_table(spark, folder, "order_item_refunds")
    first = loading.order_refund_upsert(spark, orders, refunds, scratch_dir, max_days=4)
    assert len(first) == 4
    loading.order_refund_upsert(spark, orders, refunds, scratch_dir, days_per_merge=500)
    loading.merge_order_days(spark, orders, refunds, scratch_dir, first[:2])
    assert_same(loading.order_table(spark, scratch_dir), reference_sql("order_refund_upsert"), "odd")


def test_month_range_covers_exactly_its_month(spark):
    month_range = loading.month_range
    assert (month_range("2012-12").lo, month_range("2012-12").hi) == ("2012-12-01", "2013-01-01")
    assert (month_range("2014-02").lo, month_range("2014-02").hi) == ("2014-02-01", "2014-03-01")
    pv = spark.read.parquet(data_dir("sf0.01") + "/website_pageviews.parquet")
    plan = pv.filter(month_range("2013-05").contains("created_at"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan


def test_refunds_are_broadcast_only_within_the_bound(spark):
    refunds = read_table(spark, data_dir("sf0.01"), "order_item_refunds")
    orders = read_table(spark, data_dir("sf0.01"), "web_orders").select("order_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = loading._broadcast_if_few(refunds, 10**6).join(orders, "order_id")
        many = loading._broadcast_if_few(refunds, 10).join(orders, "order_id")
        assert "BroadcastHashJoin" in few._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in many._jdf.queryExecution().executedPlan().toString()
        assert few.count() == many.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_running_month_is_loaded_again(spark, scratch_dir):
    def views(*rows):
        return spark.createDataFrame([(i, t, 1, "/home") for i, t in rows], TABLE_SCHEMAS["website_pageviews"])

    first = [(1, dt.datetime(2014, 3, 30)), (2, dt.datetime(2014, 4, 2))]
    late = [(3, dt.datetime(2014, 3, 31)), (4, dt.datetime(2014, 4, 20))]
    assert loading.incremental_pageview_load(spark, views(*first), scratch_dir) == ["2014-03", "2014-04"]
    assert loading.incremental_pageview_load(spark, views(*first, *late), scratch_dir) == ["2014-03", "2014-04"]
    assert loading.incremental_pageview_load(spark, views(*first, *late), scratch_dir) == ["2014-04"]
    assert sorted(r.website_pageview_id for r in loading.pageview_target(spark, scratch_dir).collect()) == [1, 2, 3, 4]


def test_a_refund_dated_before_its_order_is_counted_once(spark, scratch_dir):
    day = [dt.datetime(2014, 1, 31, 9), dt.datetime(2014, 2, 1, 9)]
    orders = spark.createDataFrame(
        [(1, day[0], 1, 1, 1, 1, Decimal(50), Decimal(20)), (2, day[1], 2, 2, 1, 1, Decimal(50), Decimal(20))],
        TABLE_SCHEMAS["web_orders"],
    )
    refunds = spark.createDataFrame([(9, day[0], 5, 2, Decimal(10))], TABLE_SCHEMAS["order_item_refunds"])
    merged = loading.order_refund_upsert(spark, orders, refunds, scratch_dir)
    for again in (merged[:1], merged[1:], merged):
        got = {r.order_id: (r.refunds, r.refunded_usd) for r in loading.order_table(spark, scratch_dir).collect()}
        assert got == {1: (0, Decimal(0)), 2: (1, Decimal(10))}
        loading.merge_order_days(spark, orders, refunds, scratch_dir, again)


def test_catalog_tables_give_the_same_report(spark, scratch_dir):
    folder = data_dir("sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS shop_exports")
    for name in ("website_sessions", "web_orders"):
        read_table(spark, folder, name).write.mode("overwrite").saveAsTable(f"shop_exports.{name}")
    reports = [
        conversion.device_conversion(c.sessions, c.orders)
        for c in (Clickstream(spark, folder), Clickstream.from_catalog(spark, "shop_exports"))
    ]
    assert sorted(reports[0].collect()) == sorted(reports[1].collect())
    spark.table("shop_exports.web_orders").drop("price_usd").write.mode("overwrite").saveAsTable("shop_exports.products")
    with pytest.raises(SchemaMismatch):
        Clickstream.from_catalog(spark, "shop_exports").products
