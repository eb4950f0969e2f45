"""Hand-built cases for the semantics that are easy to get wrong.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from storefront.functions import TimeRange
from storefront.operators import conversion, paths, reconciliation, retention, sales, sessions, tags, traffic
from storefront.sources import TABLE_SCHEMAS

T = dt.datetime
PRODUCTS = [
    (1, T(2012, 3, 1), "Otter", "/p-one", Decimal("47.50"), Decimal("18.20")),
    (2, T(2013, 1, 6), "Panda", "/p-two", Decimal("57.00"), Decimal("21.75")),
]


def frame(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def session(sid, at, user=1, repeat=0, source="findit", campaign="nonbrand", device="desktop", referer=None):
    return (sid, at, user, repeat, source, campaign, None, device, referer)


def order(oid, sid, price, items=1, product=1, at=T(2013, 1, 1)):
    return (oid, at, sid, 1, product, items, Decimal(price), Decimal("10.00"))


def pv(pid, sid, url, at=T(2013, 2, 1)):
    return (pid, at, sid, url)


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_closed_range_keeps_only_the_closing_midnight(spark):
    s = frame(spark, "website_sessions", [session(1, T(2012, 11, 15)), session(2, T(2012, 11, 15, 0, 0, 1))])
    got = rows(traffic.hourly_session_counts(s))
    assert [(r["date"], r["sessions"]) for r in got] == [(dt.date(2012, 11, 15), 1)]


def test_open_range_drops_the_opening_midnight(spark):
    s = frame(spark, "website_sessions", [session(1, T(2012, 4, 15)), session(2, T(2012, 4, 15, 0, 0, 1))])
    got = rows(traffic.weekly_device_trend(s))
    assert got == [{"week_start_date": dt.date(2012, 4, 15), "mob_sessions": 0, "desk_sessions": 1,
                    "total_sessions": 1}]


def test_sunday_weeks_split_at_new_year(spark):
    s = frame(spark, "website_sessions", [
        session(1, T(2012, 12, 31)), session(2, T(2013, 1, 1)), session(3, T(2013, 1, 6)),
    ])
    got = sorted((r["year"], r["week"], r["start_of_week_date"]) for r in rows(
        traffic.weekly_source_trend(s, TimeRange.before("2014-01-01"))))
    assert got == [(2012, 53, dt.date(2012, 12, 31)), (2013, 0, dt.date(2013, 1, 1)),
                   (2013, 1, dt.date(2013, 1, 6))]


def test_joined_rows_versus_distinct_counts(spark):
    s = frame(spark, "website_sessions", [session(1, T(2012, 5, 1)), session(2, T(2012, 5, 2))])
    o = frame(spark, "web_orders", [order(10, 1, "50.00"), order(11, 1, "30.00")])
    w = TimeRange.before("2012-06-01")
    assert rows(conversion.source_conversion(s, o, w)) == [{"sessions": 3, "orders": 2, "conv_rate": 66.6667}]
    m = rows(conversion.monthly_seasonality(s, o, w))
    assert [(r["sessions"], r["orders"]) for r in m] == [(2, 2)]
    t = rows(conversion.product_launch_trend(s, o, TimeRange.open("2012-04-01", "2012-06-01")))
    assert (t[0]["sessions"], t[0]["orders"], t[0]["revenue_per_session"]) == (3, 2, 40.0)
    assert t[0]["total_revenue"] == Decimal("80.00")


def test_cross_sell_rows_multiply_and_dedupe_counts_once(spark):
    p = frame(spark, "website_pageviews", [
        pv(1, 7, "/cart", T(2013, 9, 1)), pv(2, 7, "/cart", T(2013, 9, 1, 0, 1)), pv(3, 7, "/shipping", T(2013, 9, 1, 0, 2)),
    ])
    o = frame(spark, "web_orders", [order(20, 7, "50.00")])
    assert paths.cross_sell_detail(p, o).count() == 4
    s = rows(paths.cross_sell_summary(p, o))[0]
    assert (s["cart_sessions"], s["clickthroughs"], s["cart_ctr_pct"], s["orders_placed"]) == (1, 4, 400.0, 4)
    assert (s["revenue"], s["aov"]) == (Decimal("200.00"), 50.0)
    d = rows(paths.cross_sell_summary(p, o, dedupe=True))[0]
    assert (d["cart_ctr_pct"], d["orders_placed"], d["revenue"]) == (100.0, 1, Decimal("50.00"))


def test_zero_divisors_and_empty_tables(spark):
    products = frame(spark, "products", PRODUCTS)
    p = frame(spark, "website_pageviews", [pv(1, 5, "/p-one")])
    r = rows(paths.funnel_click_rates(p, products))[0]
    assert r["product_page_click_rate"] == 0.0
    assert r["cart_click_rate"] is None and r["shipping_click_rate"] is None and r["billing_click_rate"] is None
    no_s = frame(spark, "website_sessions", [])
    no_o = frame(spark, "web_orders", [])
    assert rows(conversion.source_conversion(no_s, no_o)) == [{"sessions": 0, "orders": 0, "conv_rate": None}]
    assert rows(retention.time_to_repeat(no_s)) == [
        {"avg_days_first_to_second": None, "min_days_first_to_second": None, "max_days_first_to_second": None}
    ]
    assert conversion.device_conversion(no_s, no_o).count() == 0


def test_group_without_orders_keeps_null_revenue(spark):
    s = frame(spark, "website_sessions", [session(1, T(2013, 11, 20))])
    r = rows(conversion.portfolio_expansion(s, frame(spark, "web_orders", [])))[0]
    assert (r["orders"], r["conv_rate_pct"]) == (0, 0.0)
    assert r["total_revenue"] is None and r["average_order_value"] is None and r["revenue_per_session"] is None


def test_hourly_means_skip_empty_hours(spark):
    mondays = [T(2012, 9, 17), T(2012, 9, 24), T(2012, 10, 1), T(2012, 10, 8)]
    sess = [session(i, d.replace(hour=9)) for i, d in enumerate(mondays[:3], 1)]
    sess += [session(10, mondays[3].replace(hour=9)), session(11, mondays[3].replace(hour=9, minute=5))]
    got = rows(traffic.hour_weekday_profile(frame(spark, "website_sessions", sess)))
    assert len(got) == 1 and got[0]["hr"] == 9
    assert got[0]["avg_mon_sessions"] == 1.3
    assert all(got[0][f"avg_{d}_sessions"] is None for d in ("tue", "wed", "thu", "fri", "sat", "sun"))


def test_funnel_steps_are_independent(spark):
    products = frame(spark, "products", PRODUCTS)
    p = frame(spark, "website_pageviews", [
        pv(1, 1, "/p-one"), pv(2, 1, "/shipping"), pv(3, 1, "/cart"),
        pv(4, 2, "/p-one"), pv(5, 2, "/shipping"),
        pv(6, 3, "/p-one"), pv(7, 3, "/cart"), pv(8, 3, "/p-two"), pv(9, 3, "/billing"),
    ])
    c = {r["product_seen"]: r for r in rows(paths.funnel_counts(p, products))}
    assert (c["product_1"]["sessions"], c["product_1"]["to_cart"], c["product_1"]["to_shipping"]) == (3, 2, 2)
    flags = {(r["website_session_id"], r["product_seen"]): r for r in rows(paths.session_funnel_flags(p, products))}
    assert flags[(3, "product_1")]["cart_made_it"] == 1 and flags[(3, "product_1")]["billing_made_it"] == 0
    assert flags[(3, "product_2")]["cart_made_it"] == 0
    rates = {r["product_seen"]: r for r in rows(paths.funnel_click_rates(p, products))}
    assert rates["product_1"]["cart_click_rate"] == 100.0


def test_next_page_after_first_listing_view(spark):
    products = frame(spark, "products", PRODUCTS)
    p = frame(spark, "website_pageviews", [
        pv(1, 1, "/products", T(2012, 11, 1)), pv(1, 1, "/products", T(2012, 11, 1)),
        pv(2, 1, "/products", T(2012, 11, 1, 0, 1)), pv(3, 1, "/p-one", T(2012, 11, 1, 0, 2)),
        pv(10, 2, "/products", T(2013, 4, 5, 23, 59)), pv(11, 2, "/p-one", T(2013, 4, 6, 0, 1)),
        pv(20, 3, "/products", T(2013, 1, 5, 23, 59)), pv(21, 3, "/products", T(2013, 1, 6)),
    ])
    nxt = {(r["time_period"], r["website_session_id"]): r["next_pageview_url"] for r in rows(paths.next_pageview_url(p))}
    pre, post = paths.PATHING_PERIODS
    assert nxt[(pre, 1)] == "/products"
    assert nxt[(post, 2)] == "/p-one"
    assert nxt[(pre, 3)] == "/products" and nxt[(post, 3)] is None
    by = {r["time_period"]: r for r in rows(paths.product_pathing(p, products))}
    assert (by[pre]["sessions"], by[pre]["sessions_to_next_pg"], by[pre]["sessions_to_product_1"]) == (2, 2, 0)
    assert (by[post]["sessions"], by[post]["sessions_to_next_pg"], by[post]["sessions_to_product_1"]) == (2, 1, 1)


def test_repeat_refunds_count_once(spark):
    items = frame(spark, "order_items", [
        (1, T(2013, 3, 1), 100, 1, 1, Decimal("47.50"), Decimal("18.20")),
        (2, T(2013, 3, 2), 101, 1, 1, Decimal("47.50"), Decimal("18.20")),
    ])
    refunds = frame(spark, "order_item_refunds", [
        (9, T(2013, 3, 10), 1, 100, Decimal("47.50")), (10, T(2013, 4, 10), 1, 100, Decimal("10.00")),
    ])
    r = rows(sales.refund_rates(items, refunds))[0]
    assert (r["p1_orders"], r["p1_refund_rt"], r["p2_orders"], r["p2_refund_rt"]) == (2, 50.0, 0, None)
    m = rows(sales.product_monthly_margin(items, refunds))[0]
    assert (m["refunded_items"], m["refunds_usd"]) == (1, Decimal("57.50"))


def test_repeats_must_be_in_window_and_later_by_id(spark):
    s = frame(spark, "website_sessions", [
        session(1, T(2014, 1, 1, 23, 59), user=1), session(2, T(2014, 1, 2, 0, 1), user=1, repeat=1),
        session(3, T(2014, 2, 1), user=2),
        session(4, T(2013, 12, 1), user=3), session(5, T(2014, 2, 1), user=3, repeat=1),
    ])
    hist = sorted((r["repeat_sessions"], r["users"]) for r in rows(retention.repeat_visit_histogram(s)))
    assert hist == [(0, 1), (1, 1)]
    assert rows(retention.time_to_repeat(s)) == [
        {"avg_days_first_to_second": 1.0, "min_days_first_to_second": 1, "max_days_first_to_second": 1}
    ]


def test_least_repeat_time_not_least_repeat_id(spark):
    s = frame(spark, "website_sessions", [
        session(1, T(2014, 3, 1)), session(2, T(2014, 3, 10), repeat=1), session(3, T(2014, 3, 4), repeat=1),
    ])
    got = rows(retention.days_to_second_session(s))
    assert got == [{"user_id": 1, "new_session_id": 1, "days_first_to_second_session": 3}]


def test_two_new_sessions_of_one_visitor(spark):
    s = frame(spark, "website_sessions", [
        session(1, T(2014, 3, 1)), session(2, T(2014, 3, 3)), session(3, T(2014, 3, 6), repeat=1),
    ])
    assert rows(retention.user_repeat_counts(s)) == [{"user_id": 1, "new_sessions": 2, "repeat_sessions": 1}]
    assert rows(retention.time_to_repeat(s)) == [
        {"avg_days_first_to_second": 4.0, "min_days_first_to_second": 3, "max_days_first_to_second": 5}
    ]
    pairs = retention.repeat_session_pairs(s)
    assert sorted((r["new_session_id"], r["repeat_session_id"]) for r in pairs.collect()) == [(1, 3), (2, 3)]


def test_channel_rules_first_match_wins(spark):
    s = frame(spark, "website_sessions", [
        session(1, T(2014, 1, 1), source="chatterbox", campaign="brand"),
        session(2, T(2014, 1, 1), source=None, campaign=None, referer="https://blog.example"),
        session(3, T(2014, 1, 1), source=None, campaign=None, referer="https://www.findit.example"),
        session(4, T(2014, 1, 1), source="chatterbox", campaign="pilot"),
        session(5, T(2014, 1, 1), source="Findit", campaign="Nonbrand "),
    ])
    got = {r["website_session_id"]: r["channel_group"] for r in rows(traffic.session_channel(s))}
    assert got == {1: "paid_brand", 2: None, 3: "organic_search", 4: "paid_social", 5: None}


def test_tags_compare_byte_for_byte_unless_collated(spark):
    s = frame(spark, "website_sessions", [
        session(1, T(2012, 3, 2), source="findit"), session(2, T(2012, 3, 2), source="Findit"),
    ])
    assert traffic.top_traffic_sources(s).count() == 2
    assert traffic.top_traffic_sources(s, collation="UTF8_LCASE").count() == 1


def test_output_names_carry_no_percent_sign(spark):
    s = frame(spark, "website_sessions", [session(1, T(2013, 11, 20))])
    o = frame(spark, "web_orders", [])
    p = frame(spark, "website_pageviews", [pv(1, 1, "/cart", T(2013, 9, 1))])
    for df in (conversion.portfolio_expansion(s, o), conversion.new_vs_repeat_conversion(s, o),
               paths.cross_sell_summary(p, o)):
        assert not any("%" in c for c in df.columns)


@pytest.mark.parametrize("n", [1, 3, 8])
def test_repartitioning_changes_nothing(spark, n):
    from testdata import data_dir
    from storefront.sources import Clickstream

    c = Clickstream(spark, data_dir("sf0.001"))
    base = sorted(map(tuple, paths.funnel_counts(c.pageviews, c.products).collect()))
    again = sorted(map(tuple, paths.funnel_counts(c.pageviews.repartition(n), c.products).collect()))
    assert base == again


def test_summary_equals_aggregated_detail_rows(spark):
    from pyspark.sql import functions as F
    from testdata import data_dir
    from storefront.sources import Clickstream

    for folder in ("sf0.01", "odd"):
        c = Clickstream(spark, data_dir(folder))
        detail = paths.cross_sell_detail(c.pageviews, c.orders)
        brute = {
            r.time_period: r
            for r in detail.groupBy("time_period").agg(
                F.countDistinct("cart_session_id").alias("cs"),
                F.sum("clicked_to_another_page").alias("ct"),
                F.sum("placed_order").alias("op"),
                F.sum("items_purchased").alias("pp"),
                F.sum("price_usd").alias("rev"),
            ).collect()
        }
        got = {r.time_period: r for r in paths.cross_sell_summary(c.pageviews, c.orders).collect()}
        assert set(got) == set(brute)
        for p, b in brute.items():
            g = got[p]
            assert (g.cart_sessions, g.clickthroughs, g.orders_placed, g.products_purchased) == (b.cs, b.ct, b.op, b.pp)
            assert g.revenue == b.rev


def test_report_totals_agree(spark):
    from pyspark.sql import functions as F
    from testdata import data_dir
    from storefront.sources import Clickstream

    c = Clickstream(spark, data_dir("odd"))
    w = TimeRange.before("2012-05-11")
    one = conversion.source_conversion(c.sessions, c.orders, w).first()
    per_device = conversion.device_conversion(c.sessions, c.orders, w).agg(F.sum("sessions"), F.sum("orders")).first()
    assert (one.sessions, one.orders) == tuple(per_device)
    by_source = traffic.new_vs_repeat_by_source(c.sessions).agg(F.sum("new_sessions"), F.sum("repeat_sessions")).first()
    by_channel = traffic.new_vs_repeat_by_channel(c.sessions).agg(F.sum("new_sessions"), F.sum("repeat_sessions")).first()
    assert tuple(by_source) == tuple(by_channel)
    users = retention.new_session_cohort(c.sessions).select("user_id").distinct().count()
    assert retention.repeat_visit_histogram(c.sessions).agg(F.sum("users")).first()[0] == users
    top = traffic.top_traffic_sources(c.sessions).agg(F.sum("sessions")).first()[0]
    assert top == c.sessions.filter(F.col("created_at") < F.lit("2012-04-12").cast("timestamp_ntz")).count()


def test_wall_clock_hours_ignore_the_session_time_zone(spark):
    from storefront.functions import hour_start, month_key

    # Made-up times inside the hour that clocks skip in some zones (2014-03-09 02:xx).
    rows_ = [(T(2014, 3, 9, 2, 30, 15, 123456),), (T(2014, 3, 30, 2, 5),), (T(2014, 12, 31, 23, 59, 59),)]
    df = spark.createDataFrame(rows_, "created_at TIMESTAMP_NTZ")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Europe/Berlin", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [(r[0], r[1]) for r in df.select(hour_start("created_at"), month_key("created_at")).collect()]
            assert got == [
                (T(2014, 3, 9, 2), "2014-03"), (T(2014, 3, 30, 2), "2014-03"), (T(2014, 12, 31, 23), "2014-12")
            ], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_landing_funnel_counts_sessions_once_per_step(spark):
    # Session 1 lands on /home, reloads the cart and pays on the old billing page; its replayed
    # copy of the landing row and a NULL url change nothing. Session 2 lands on a url with a
    # query string, which is a landing page of its own, and reaches a product page only.
    p = frame(spark, "website_pageviews", [
        pv(1, 1, "/home"), pv(1, 1, "/home"), pv(2, 1, "/products"), pv(3, 1, "/p-one"),
        pv(4, 1, "/cart"), pv(5, 1, "/cart"), pv(6, 1, None), pv(7, 1, "/billing"),
        pv(8, 1, "/thank-you-for-your-order"),
        pv(9, 2, "/home?gclid=x"), pv(10, 2, "/p-two"), pv(11, 2, "/Cart"),
        pv(12, 3, None), pv(13, 3, "/billing-2"),
    ])
    got = {r["landing_url"]: r for r in rows(sessions.landing_page_funnel(p, frame(spark, "products", PRODUCTS)))}
    assert set(got) == {"/home", "/home?gclid=x", None}
    home = got["/home"]
    assert (home["sessions"], home["to_products"], home["to_product_page"], home["to_cart"],
            home["to_shipping"], home["to_billing"], home["to_thankyou"], home["conv_rate_pct"]) == (
        1, 1, 1, 1, 0, 1, 1, 100.0)
    tagged = got["/home?gclid=x"]
    assert (tagged["to_product_page"], tagged["to_cart"], tagged["conv_rate_pct"]) == (1, 0, 0.0)
    assert (got[None]["sessions"], got[None]["to_billing"]) == (1, 1)


def test_free_channel_share_without_nonbrand_is_null(spark):
    s = frame(spark, "website_sessions", [
        session(1, T(2012, 5, 1)), session(2, T(2012, 5, 2), campaign="brand"),
        session(3, T(2012, 5, 3), source=None, campaign=None),
        session(4, T(2012, 5, 4), source=None, campaign=None, referer="https://www.findit.example"),
        session(5, T(2012, 5, 5), campaign="Nonbrand "),
        session(6, T(2012, 6, 1), campaign="brand"),
    ])
    got = {(r["year"], r["month"]): r for r in rows(traffic.free_channel_share(s))}
    may = got[(2012, 5)]
    assert (may["nonbrand_sessions"], may["brand_sessions"], may["brand_pct_of_nonbrand"],
            may["direct_sessions"], may["organic_sessions"], may["organic_pct_of_nonbrand"]) == (
        1, 1, 100.0, 1, 1, 100.0)
    june = got[(2012, 6)]
    assert (june["nonbrand_sessions"], june["brand_sessions"], june["brand_pct_of_nonbrand"]) == (0, 1, None)


def test_exit_rates_use_the_greatest_id_and_distinct_views(spark):
    # Session 1 leaves from /cart (its greatest id, although logged earlier); the replayed copy
    # of its /home view counts once. Session 2 leaves from a NULL url, a page of its own.
    p = frame(spark, "website_pageviews", [
        pv(1, 1, "/home", T(2013, 2, 1, 10)), pv(1, 1, "/home", T(2013, 2, 1, 10)),
        pv(3, 1, "/cart", T(2013, 2, 1, 9)), pv(2, 1, "/products", T(2013, 2, 1, 11)),
        pv(4, 2, "/home"), pv(5, 2, None),
    ])
    got = {r["pageview_url"]: (r["views"], r["exits"], r["exit_rate_pct"]) for r in rows(sessions.page_exit_rates(p))}
    assert got == {"/home": (2, 0, 0.0), "/products": (1, 0, 0.0), "/cart": (1, 1, 100.0), None: (1, 1, 100.0)}


def test_sales_mix_shares_sum_to_the_month(spark):
    o = frame(spark, "web_orders", [
        order(1, 1, "50.00", product=1, at=T(2013, 2, 1)), order(2, 2, "30.00", product=1, at=T(2013, 2, 2)),
        order(3, 3, "60.00", product=2, at=T(2013, 2, 3)), order(4, 4, "45.00", product=2, at=T(2013, 3, 1)),
    ])
    got = {(r["month"], r["primary_product_id"]): (r["orders"], r["revenue"], r["margin"], r["order_share_pct"])
           for r in rows(sales.product_sales_mix(o))}
    assert got == {
        (2, 1): (2, Decimal("80.00"), Decimal("60.00"), 66.6667),
        (2, 2): (1, Decimal("60.00"), Decimal("50.00"), 33.3333),
        (3, 2): (1, Decimal("45.00"), Decimal("35.00"), 100.0),
    }


def test_bid_change_splits_at_the_cutover_and_counts_each_order(spark):
    # Session 2 starts at the cutover instant, so it is after the change; it ordered twice.
    # Session 4's source differs in case and session 5 is another campaign: neither counts.
    s = frame(spark, "website_sessions", [
        session(1, T(2012, 5, 19, 23, 59, 59)), session(2, T(2012, 5, 20)),
        session(3, T(2012, 5, 21), device="mobile"), session(4, T(2012, 5, 22), source="Findit"),
        session(5, T(2012, 5, 23), campaign="brand"),
    ])
    o = frame(spark, "web_orders", [order(10, 2, "50.00"), order(11, 2, "30.00"), order(12, 4, "20.00")])
    got = {(r["time_period"], r["device_type"]): (r["sessions"], r["orders"], r["revenue"], r["revenue_per_session"])
           for r in rows(conversion.bid_change_impact(s, o))}
    assert got == {
        ("A. Pre_Bid_Change", "desktop"): (1, 0, None, None),
        ("B. Post_Bid_Change", "desktop"): (1, 2, Decimal("80.00"), 80.0),
        ("B. Post_Bid_Change", "mobile"): (1, 0, None, None),
    }


def test_means_are_rounded_once(spark):
    from storefront.functions import mean_of
    from pyspark.sql import functions as F

    # 5 / 100001 lies just below half of the last place; 1 / 8 and -1 / 8 are ties at two places.
    cases = [(5, 100001, 0.0), (1, 20000, 0.0001), (-1, 20000, -0.0001), (7, 3, 2.3333), (4, 0, None), (None, 3, None)]
    df = spark.createDataFrame([(t, n) for t, n, _ in cases], "t BIGINT, n BIGINT").coalesce(1)
    assert [r[0] for r in df.select(mean_of(F.col("t"), F.col("n"), 4)).collect()] == [want for *_, want in cases]
    assert spark.range(1).select(mean_of(F.lit(-1), F.lit(8), 2)).first()[0] == -0.13


def test_portfolio_trend_has_no_end(spark):
    s = frame(spark, "website_sessions", [session(1, T(2016, 5, 2)), session(2, T(2016, 5, 3), device=None)])
    got = {(r["year"], r["week_start"], r["device_type"]): r["sessions"] for r in rows(traffic.channel_portfolio_trend(s))}
    assert got == {(2016, dt.date(2016, 5, 2), "desktop"): 1, (2016, dt.date(2016, 5, 3), None): 1}


def test_product_views_pair_with_every_later_row(spark):
    products = frame(spark, "products", PRODUCTS)
    p = frame(spark, "website_pageviews", [
        pv(1, 1, "/cart"), pv(2, 1, "/p-one"), pv(2, 1, "/p-one"), pv(3, 1, "/cart", T(2014, 1, 1)), pv(4, 1, "/billing"),
        pv(5, 2, "/p-two"), pv(6, 3, "/p-one", T(2013, 1, 6)), pv(7, 3, "/cart"),
    ])
    got = sorted(tuple(r) for r in paths.product_view_followups(p, products).collect())
    # The two copies of view 2 each meet ids 3 and 4; view 5 has no follower; view 6 is on the open bound.
    assert got == sorted([(1, "/p-one", 1, 0, 0, 0), (1, "/p-one", 0, 0, 0, 0)] * 2 + [(2, "/p-two", 0, 0, 0, 0)])


def test_next_id_follows_the_first_listing_view_of_each_period(spark):
    p = frame(spark, "website_pageviews", [
        pv(1, 1, "/products", T(2012, 11, 1)), pv(1, 1, "/products", T(2012, 11, 1)), pv(9, 1, "/cart", T(2012, 10, 1)),
        pv(5, 1, "/products", T(2013, 1, 6)), pv(2**21, 2, None, T(2013, 5, 1)), pv(4, 2, "/products", T(2013, 2, 1)),
        pv(8, 3, "/products", T(2013, 2, 1)), pv(7, 3, "/cart"),
    ])
    got = {(r["time_period"], r["website_session_id"]): r["min_next_pageview_id"] for r in rows(paths.next_pageview_id(p))}
    pre, post = paths.PATHING_PERIODS
    assert got == {(pre, 1): 5, (post, 1): 9, (post, 2): 2**21, (post, 3): None}


def test_cart_views_clicks_and_orders(spark):
    before, after = T(2013, 9, 1), T(2013, 9, 25)
    p = frame(spark, "website_pageviews", [
        pv(1, 7, "/cart", before), pv(2, 7, "/cart", after), pv(3, 8, "/cart", after), pv(4, 9, "/Cart", after),
        pv(5, 9, "/shipping", after), pv(6, 5, "/cart", before), pv(2**22, 5, "/billing", T(2014, 1, 1)),
    ])
    o = frame(spark, "web_orders", [order(20, 8, "50.00", items=2, at=T(2012, 6, 1))])
    pre, post = paths.CROSS_SELL_PERIODS
    # Session 7 goes on from its first cart view only, session 8 from none; "/Cart" is another page.
    assert sorted(map(tuple, paths.cart_clickthroughs(p).collect())) == [(pre, 5, 2**22), (pre, 7, 2)]
    assert list(map(tuple, paths.cart_orders(p, o).collect())) == [(post, 8, 20, 2, Decimal("50.00"))]
    detail = [tuple(r) for r in paths.cross_sell_detail(p, o).collect()]
    assert detail == [
        (pre, 5, 1, 0, None, None), (pre, 7, 1, 0, None, None), (post, 7, 1, 0, None, None),
        (post, 8, 0, 1, 2, Decimal("50.00")),
    ]


def test_new_and_repeat_sessions_by_source_and_channel(spark):
    day = T(2014, 2, 1)
    s = frame(spark, "website_sessions", [
        session(1, day), session(2, day, repeat=1, source=None, campaign=None), session(3, day, repeat=1),
        session(4, day, repeat=1, source=None, campaign=None), session(5, T(2013, 12, 31)), session(6, T(2014, 11, 5)),
    ])
    by_source = [(r["utm_source"], r["new_sessions"], r["repeat_sessions"]) for r in rows(traffic.new_vs_repeat_by_source(s))]
    assert by_source == [(None, 0, 2), ("findit", 1, 1)]
    by_channel = [tuple(r) for r in traffic.new_vs_repeat_by_channel(s).collect()]
    assert by_channel == [("direct_type_in", 0, 2), ("paid_nonbrand", 1, 1)]


def test_cohort_sessions_without_repeats_keep_a_row(spark):
    s = frame(spark, "website_sessions", [
        session(5, T(2014, 3, 1)), session(4, T(2014, 3, 2), repeat=1), session(6, T(2014, 11, 3), repeat=1),
    ])
    assert [tuple(r) for r in retention.repeat_session_pairs(s).collect()] == [(1, 5, T(2014, 3, 1), None, None)]
    assert [tuple(r) for r in retention.user_repeat_counts(s).collect()] == [(1, 1, 0)]


def test_weekly_devices_start_at_the_first_date_with_data(spark):
    s = frame(spark, "website_sessions", [
        session(1, T(2012, 4, 17), device="mobile"), session(2, T(2012, 4, 21)), session(3, T(2012, 4, 22), device="tablet"),
        session(4, T(2012, 4, 23), source="Findit"),
    ])
    got = sorted(tuple(r) for r in traffic.weekly_device_trend(s).collect())
    assert got == [(dt.date(2012, 4, 17), 1, 1, 2), (dt.date(2012, 4, 22), 0, 0, 1)]


def test_reconciliation_lists_only_orders_that_disagree(spark):
    at = T(2013, 1, 1)
    orders = frame(spark, "web_orders", [order(1, 1, "50.00"), order(2, 1, "50.00"), order(3, 1, "50.00", items=2)])
    items = frame(spark, "order_items", [
        (i, at, oid, 1, 1, Decimal("50.00"), Decimal("10.00")) for i, oid in ((11, 1), (12, 2), (13, 3), (14, 4))
    ])
    # Order 1 is refunded in full; order 2 twice in part and beyond its price; order 5 is known from a refund only.
    refunds = frame(spark, "order_item_refunds", [
        (21, at, 11, 1, Decimal("50.00")), (22, at, 12, 2, Decimal("30.00")),
        (23, at, 12, 2, Decimal("30.00")), (24, at, 99, 5, Decimal("7.00")),
    ])
    got = {
        r["order_id"]: (r["order_missing"], r["items_differ"], r["over_refunded_usd"])
        for r in rows(reconciliation.revenue_reconciliation(orders, items, refunds))
    }
    none = Decimal("0.00")
    assert got == {
        2: (False, False, Decimal("10.00")), 3: (False, True, none), 4: (True, False, none),
        5: (True, False, Decimal("7.00")),
    }


def test_tag_spelling_does_not_change_the_channel(spark):
    s = frame(spark, "website_sessions", [
        session(1, T(2013, 1, 1), source=" ChatterBox ", campaign="Pilot"),
        session(2, T(2013, 1, 1), source=" ", campaign=None, referer="HTTPS://WWW.Findit.example:443/?q=a"),
        session(3, T(2013, 1, 1), source=None, campaign="", referer="  "),
    ])
    got = [(r["channel_group"], r["referer_host"]) for r in rows(tags.normalized_session_tags(s))]
    assert got == [("paid_social", None), ("organic_search", "www.findit.example"), ("direct_type_in", None)]


def test_anchor_and_cart_views_keep_copies_and_match_urls_whole(spark):
    views = [pv(1, 1, "/products", T(2013, 1, 5, 23, 59)), pv(2, 1, "/products", T(2013, 1, 6)), pv(2, 1, "/products", T(2013, 1, 6)),
             pv(3, 1, "/products?gclid=x", T(2013, 1, 7)), pv(4, 1, "/products", T(2012, 10, 6)), pv(5, 1, None, T(2013, 1, 7)),
             pv(6, 2, "/cart", T(2013, 8, 25)), pv(7, 2, "/cart", T(2013, 9, 25)), pv(7, 2, "/cart", T(2013, 9, 25)),
             pv(8, 2, "/Cart", T(2013, 9, 26)), pv(9, 2, "/cart", T(2013, 10, 25, 0, 0, 1))]
    p = frame(spark, "website_pageviews", views)
    anchors = sorted((r["website_pageview_id"], r["time_period"]) for r in rows(paths.anchor_pageviews(p)))
    assert [i for i, _ in anchors] == [1, 2, 2] and anchors[0][1] != anchors[1][1] == anchors[2][1]
    carts = sorted((r["cart_pageview_id"], r["time_period"]) for r in rows(paths.cart_pageviews(p)))
    assert [i for i, _ in carts] == [6, 7, 7] and carts[0][1] != carts[1][1] == carts[2][1]


def test_portfolio_counts_orders_once_per_session_row(spark):
    s = frame(spark, "website_sessions", [
        session(1, T(2013, 12, 1)), session(2, T(2013, 12, 2)), session(3, T(2013, 12, 12)), session(4, T(2014, 1, 12)),
        session(5, T(2014, 1, 12, 0, 0, 1)),
    ])
    o = frame(spark, "web_orders", [order(1, 1, "60.00", items=2), order(2, 3, "50.00"), order(3, 5, "99.00")])
    before, after = sorted(rows(conversion.portfolio_expansion(s, o)), key=lambda r: r["time_period"])
    assert (before["sessions"], before["orders"], before["conv_rate_pct"]) == (2, 1, 50.0)
    assert (before["total_revenue"], before["total_products_sold"], before["products_per_order"]) == (Decimal("60.00"), 2, 2.0)
    assert (before["average_order_value"], before["revenue_per_session"]) == (60.0, 30.0)
    assert (after["sessions"], after["orders"], after["total_revenue"], after["revenue_per_session"]) == (2, 1, Decimal("50.00"), 25.0)
