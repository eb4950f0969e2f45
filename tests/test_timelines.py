"""Sessions in time order: the same result however the rows are cut, and no task with a whole large session."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import assert_same
from storefront.operators import reference_sql, timelines, touches
from storefront.sources import read_table
from testdata import data_dir


def test_cuts_do_not_show(spark):
    """With 200 stretches, most sessions are cut, and the largest runs over dozens of them."""
    pageviews = read_table(spark, data_dir("odd"), "website_pageviews")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert_same(timelines.pageview_timeline(pageviews), reference_sql("pageview_timeline"), "odd")
        assert_same(timelines.inactivity_visits(pageviews), reference_sql("inactivity_visits"), "odd")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_the_timeline_is_sorted_as_a_whole(spark):
    pageviews = read_table(spark, data_dir("odd"), "website_pageviews")
    places = [(r[0], r[1]) for r in timelines.pageview_timeline(pageviews).select("website_session_id", "view_number").collect()]
    assert places == sorted(places) and len(places) == pageviews.select("website_pageview_id").distinct().count()


def test_a_session_with_a_tenth_of_all_rows_is_cut(spark):
    views = timelines.ordered_pageviews(read_table(spark, data_dir("sf0.01"), "website_pageviews"))
    sizes = views.groupBy("_stretch").count()
    least, greatest = sizes.agg(F.min("count"), F.max("count")).first()
    assert greatest < 2 * least
    hot = views.groupBy("website_session_id").count().orderBy(F.desc("count")).first()["website_session_id"]
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        cut = timelines.ordered_pageviews(read_table(spark, data_dir("sf0.01"), "website_pageviews"))
        assert cut.filter(F.col("website_session_id") == hot).select("_stretch").distinct().count() > 3
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_more_rows_give_more_stretches(spark):
    """Two million rows don't share the one task that the session's setting would give them."""
    rows = spark.range(2_000_000).select(
        F.col("id").alias("website_pageview_id"), F.lit(dt.datetime(2014, 1, 1)).cast("timestamp_ntz").alias("created_at"),
        F.lit(1).cast("bigint").alias("website_session_id"), F.lit("/home").alias("pageview_url"),
    )
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        sizes = [r["count"] for r in timelines.ordered_pageviews(rows).groupBy("_stretch").count().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sum(sizes) == 2_000_000 and max(sizes) < 600_000


def test_more_rows_are_sorted_in_more_tasks(spark, monkeypatch):
    """The last sort follows the number of rows, not the session's setting."""
    monkeypatch.setattr(timelines, "parts_for", lambda rows: 12)
    pageviews = read_table(spark, data_dir("odd"), "website_pageviews")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        sizes = [r["count"] for r in timelines.pageview_timeline(pageviews).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(sizes) == 12 and max(sizes) < sum(sizes) / 4


def test_a_pause_of_exactly_half_an_hour_goes_on(spark):
    start = dt.datetime(2014, 3, 30, 1, 45)
    half = dt.timedelta(minutes=30)
    times = [start, start + half, start + 2 * half + dt.timedelta(microseconds=1)]
    rows = [(i, at, 1, None if i == 3 else f"/{i}") for i, at in enumerate(times, 1)]
    schema = read_table(spark, data_dir("odd"), "website_pageviews").schema
    got = sorted(tuple(r)[1:] for r in timelines.inactivity_visits(spark.createDataFrame(rows, schema)).collect())
    assert got == [(1, times[0], times[1], 2, "/1", "/2"), (2, times[2], times[2], 1, None, None)]
    assert timelines.inactivity_visits(spark.createDataFrame([], schema)).count() == 0


def test_touches_are_the_same_for_any_slices(spark):
    """Slices of 16 ids cut every visitor with more than a few sessions."""
    sessions, orders = (read_table(spark, data_dir("odd"), t) for t in ("website_sessions", "web_orders"))
    got = touches.order_touch_attribution(sessions, orders, slice_bits=4)
    assert_same(got, reference_sql("order_touch_attribution"), "odd")
    total = got.agg(*[F.sum(c).cast("double") for c in got.columns[1:]]).first()
    assert total[0] == total[2] and abs(total[4] - total[0]) < 1e-6
    assert total[1] == total[3] and abs(total[5] - total[1]) < 1e-6
