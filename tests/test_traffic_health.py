"""Lost sessions, traffic alarms, conversion drivers, refund delays and routes on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from storefront.operators.drivers import conversion_change_drivers
from storefront.operators.lost_sessions import completed_sessions, lost_sessions
from storefront.operators.monitoring import daily_traffic_monitor
from storefront.operators.refund_delays import refund_delay_curve
from storefront.operators.routes import session_routes
from storefront.plans import reports
from storefront.sources import TABLE_SCHEMAS, Clickstream
from testdata import data_dir

DAY = dt.datetime(2014, 1, 1, 9)
PRICE = Decimal("10.00")


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def session(key, at, user=1, campaign="nonbrand", device="desktop"):
    return (key, at, user, 0, "findit", campaign, None, device, None)


def order(key, session_id, user=1, at=DAY):
    return (key, at, session_id, user, 1, 1, PRICE, PRICE)


def test_lost_sessions_are_rebuilt_and_marked(spark):
    sessions = table(spark, "website_sessions", [session(5, DAY, user=7)])
    views = [(1, DAY, 5, "/home"), (3, DAY, 9, None), (4, DAY - dt.timedelta(hours=1), 9, "/cart"), (4, DAY - dt.timedelta(hours=1), 9, "/cart")]
    orders = [order(1, 6, user=7), order(2, 3, user=7), order(3, 5, user=7), order(4, 6, user=8)]
    lost = lost_sessions(sessions, table(spark, "website_pageviews", views), table(spark, "web_orders", orders))
    got = {r.website_session_id: tuple(r)[1:] for r in lost.collect()}
    assert got == {
        9: (DAY - dt.timedelta(hours=1), None, None, None, 2, 0, None),
        6: (DAY, 7, 1, None, 0, 2, Decimal("20.00")),
        3: (DAY, 7, 0, None, 0, 1, PRICE),
    }
    completed = completed_sessions(sessions, lost)
    assert completed.columns == [*sessions.columns, "recovered"]
    assert {(r.website_session_id, r.recovered) for r in completed.collect()} == {(5, False), (9, True), (6, True), (3, True)}
    assert completed.filter("NOT recovered").drop("recovered").exceptAll(sessions).isEmpty()


def test_a_day_without_traffic_stands_out(spark):
    days = [d for d in range(60) if d != 58]
    rows = [(d, campaign) for d in days for campaign in ["nonbrand"] * 4 + ["odd tag"]] + [(59, "nonbrand")] * 5
    sessions = [session(i, DAY + dt.timedelta(days=d), campaign=c) for i, (d, c) in enumerate(rows)]
    got = {
        ((r.session_date - DAY.date()).days, r.channel_group): (r.sessions, r.expected_sessions, r.surprise)
        for r in daily_traffic_monitor(table(spark, "website_sessions", sessions)).collect()
    }
    assert got == {
        (56, "paid_nonbrand"): (4, 4.0, 0.0), (57, "paid_nonbrand"): (4, 4.0, 0.0),
        (58, "paid_nonbrand"): (0, 4.0, -2.0), (59, "paid_nonbrand"): (9, 4.0, 2.5),
        (56, None): (1, 1.0, 0.0), (57, None): (1, 1.0, 0.0), (58, None): (0, 1.0, -1.0), (59, None): (1, 1.0, 0.0),
    }
    short = table(spark, "website_sessions", [s for s in sessions if s[1] < DAY + dt.timedelta(days=56)])
    assert daily_traffic_monitor(short).isEmpty() and daily_traffic_monitor(short.limit(0)).isEmpty()


def test_effects_add_up_to_the_change(spark):
    exports = Clickstream(spark, data_dir("sf0.01"))
    totals, change = {}, {}
    ordered = exports.orders.groupBy("website_session_id").count()
    for r in exports.sessions.join(ordered, "website_session_id", "left").select("created_at", "count").collect():
        month = r.created_at.date().replace(day=1)
        n, k = totals.get(month, (0, 0))
        totals[month] = n + 1, k + (r["count"] or 0)
    for r in conversion_change_drivers(exports.sessions, exports.orders).collect():
        change[r.month] = change.get(r.month, 0) + r.mix_effect_pp + r.rate_effect_pp
    months = sorted(totals)
    assert set(change) == set(months[1:])
    for before, month in zip(months, months[1:]):
        (n0, k0), (n1, k1) = totals[before], totals[month]
        assert change[month] == pytest.approx(100 * (k1 / n1 - k0 / n0), abs=2e-5)


def test_recent_items_count_only_while_they_were_watched(spark):
    def item(key, day):
        return (key, DAY + dt.timedelta(days=day), key, 1, 1, PRICE, PRICE)

    def refund(key, item_id, day):
        return (key, DAY + dt.timedelta(days=day), item_id, item_id, PRICE)

    # The data end on day 10. Item 4 was watched for two days only; item 1 was refunded twice.
    items = table(spark, "order_items", [item(1, 0), item(2, 0), item(3, 5), item(4, 8), item(5, 9)])
    refunds = table(spark, "order_item_refunds", [refund(1, 1, 3), refund(2, 1, 9), refund(3, 3, 10), refund(4, 99, 1), refund(5, 5, 7)])
    got = [tuple(r) for r in refund_delay_curve(items, refunds).orderBy("days").collect()]
    assert [r[:4] for r in got] == [(1, 0, 1, 5), (1, 3, 1, 3), (1, 5, 1, 2)]
    assert [r[4] for r in got] == pytest.approx([20, 100 * (1 - 0.8 * 2 / 3), 100 * (1 - 0.8 / 3)])
    assert refund_delay_curve(items, refunds.limit(0)).isEmpty()


def test_routes_name_each_page_once(spark):
    urls = {1: ["/Home?gclid=1", "/cart/", "/home", None, " /Cart "], 2: ["/home#top", "/cart"], 3: ["/", "?a=/b"], 4: [None]}
    views = [(10 * s + i, DAY, s, url) for s, visited in urls.items() for i, url in enumerate(visited)]
    orders = table(spark, "web_orders", [order(1, 2), order(2, 2), order(3, 4)])
    got = {tuple(r) for r in session_routes(table(spark, "website_pageviews", views + views[:3]), orders).collect()}
    assert got == {("/home > /cart", 2, 2, 100.0, Decimal("20.00")), ("/", 1, 0, 0.0, None)}


def test_completed_table_is_written(spark):
    lost = reports.recover_lost_sessions(spark, data_dir("odd"))
    written = spark.read.parquet(lost.inputFiles()[0].rsplit("/", 2)[0] + "/completed_sessions")
    assert written.filter("recovered").count() == lost.count() > 0
    assert written.count() == lost.count() + Clickstream(spark, data_dir("odd")).sessions.count()
