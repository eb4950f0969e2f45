"""Approximate summaries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from storefront.functions import channel_group
from storefront.operators import approximate
from storefront.sources import Clickstream
from testdata import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(spark, request):
    return Clickstream(spark, data_dir(request.param))


def test_daily_unique_visitors_within_five_percent(data):
    exact = {
        r.d: (r.n, r.u)
        for r in data.sessions.groupBy(F.to_date("created_at").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("u"))
        .collect()
    }
    got = approximate.approx_daily_unique_visitors(data.sessions).collect()
    assert {r.session_date for r in got} == set(exact)
    for r in got:
        n, u = exact[r.session_date]
        assert r.sessions == n
        assert r.approx_visitors <= n
        assert abs(r.approx_visitors - u) <= max(1, 0.05 * u)


def test_order_value_quantiles_rank_within_one_percent(data):
    prices = {}
    for r in data.orders.select(F.year("created_at").alias("y"), F.month("created_at").alias("m"), "price_usd").collect():
        prices.setdefault((r.y, r.m), []).append(r.price_usd)
    got = approximate.approx_order_value_quantiles(data.orders).collect()
    assert {(r.year, r.month) for r in got} == set(prices)
    for r in got:
        values = prices[(r.year, r.month)]
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50_usd), (0.9, r.p90_usd), (0.99, r.p99_usd)):
            assert v in values
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n


def test_top_pages_per_month(data):
    pv = data.pageviews.filter(F.col("pageview_url").isNotNull())
    exact = {}
    for r in pv.groupBy(F.year("created_at").alias("y"), F.month("created_at").alias("m"), "pageview_url").count().collect():
        exact.setdefault((r.y, r.m), {})[r.pageview_url] = r["count"]
    totals = {
        (r.y, r.m): r["count"]
        for r in data.pageviews.groupBy(F.year("created_at").alias("y"), F.month("created_at").alias("m")).count().collect()
    }
    got = {}
    for r in approximate.approx_top_pages(data.pageviews).collect():
        got.setdefault((r.year, r.month), {})[r.pageview_url] = r.approx_views
    assert set(got) == set(exact)
    for key, counts in exact.items():
        n = totals[key]
        listed = got[key]
        assert len(listed) == min(10, len(counts))
        for url, v in listed.items():
            assert abs(v - counts[url]) <= 0.01 * n
        tenth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
        for url, c in counts.items():
            if c > tenth + 0.02 * n:
                assert url in listed


def test_stratified_sample_rates_and_reproducibility(spark):
    sessions = Clickstream(spark, data_dir("sf0.1")).sessions
    sample = approximate.stratified_session_sample(sessions, 0.01, seed=11)
    strata = {r.channel_group: r["count"] for r in sessions.groupBy(channel_group().alias("channel_group")).count().collect()}
    kept = {r.channel_group: r["count"] for r in sample.groupBy("channel_group").count().collect()}
    for g, n in strata.items():
        k = kept.get(g, 0)
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert sample.columns == sessions.columns + ["channel_group"]
    again = approximate.stratified_session_sample(sessions.repartition(3), 0.01, seed=11)
    ids = sorted(r[0] for r in sample.select("website_session_id").collect())
    assert ids == sorted(r[0] for r in again.select("website_session_id").collect())
    assert len(ids) == len(set(ids))
