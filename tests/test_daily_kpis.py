"""The daily figures equal those of the whole exports, however these arrive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from storefront.operators import reference_sql
from storefront.plans import loading
from storefront.sources import TABLE_SCHEMAS, read_table
from testdata import data_dir

EXPORTS = ("website_sessions", "website_pageviews", "web_orders", "order_item_refunds")


def batches(spark, folder, parts):
    """Rows dealt out by a hash of their id, so that every batch has rows of all dates; copies come apart."""
    tables = {name: read_table(spark, folder, name) for name in EXPORTS}
    dealt = {name: df.withColumn("_part", F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), F.lit(parts))) for name, df in tables.items()}
    copies = tables["website_pageviews"].limit(20)
    result = [{name: df.filter(F.col("_part") == i).drop("_part") for name, df in dealt.items()} for i in range(parts)]
    result[-1]["website_pageviews"] = result[-1]["website_pageviews"].union(copies)
    return result


@pytest.mark.parametrize("parts", [1, 3])
def test_batches_stops_and_reruns_change_nothing(spark, scratch_dir, parts):
    own = batches(spark, data_dir("odd"), parts)
    assert loading.take_in_batches(spark, own, scratch_dir, max_batches=1) == [0]
    loading.refresh_daily_kpis(spark, own[0], scratch_dir, 0)
    assert loading.take_in_batches(spark, own, scratch_dir) == list(range(1, parts))
    loading.refresh_daily_kpis(spark, own[0], scratch_dir, 0)
    assert loading.take_in_batches(spark, own, scratch_dir) == []
    assert_same(loading.daily_kpis(spark, scratch_dir), reference_sql("daily_kpi_refresh"), "odd")


def test_rows_are_dealt_out_before_they_are_grouped(spark):
    """The task that reads a file holds no group per id of it."""
    ledger = spark.range(10).selectExpr(
        "date'2014-01-01' AS kpi_date", "'web_orders' AS export", "id", "cast(1 AS decimal(12,2)) AS amount"
    )
    plan = loading._daily_figures(ledger)._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" in plan[plan.rindex("HashAggregate"):]


def test_a_batch_computes_only_the_dates_it_touches(spark, scratch_dir):
    tables = {name: read_table(spark, data_dir("odd"), name) for name in EXPORTS}
    loading.refresh_daily_kpis(spark, tables, scratch_dir, 0)
    none = {name: spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in EXPORTS}
    late = none | {"web_orders": tables["web_orders"].limit(1)}
    loading.refresh_daily_kpis(spark, late, scratch_dir, 1)
    log = spark.read.parquet(f"{scratch_dir}/daily")
    assert log.filter("batch_id = 1").count() == 1
    loading.refresh_daily_kpis(spark, none, scratch_dir, 2)
    assert loading.daily_kpis(spark, scratch_dir).count() == log.filter("batch_id = 0").count()
