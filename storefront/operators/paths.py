"""Page paths, product funnels and cross-sell around the cart.

Sequence within a session is by pageview id, not time. The time window and
the period label apply to the anchor row only (the listing page, a product
page, the cart); follow-up pageviews and orders count whenever they happen.

One session may hold a large share of all pageviews (a monitoring visitor),
so no operator here sorts a session's pageviews in one task:

* "Is there a step after the anchor" is answered by per-session aggregates
  (greatest id of each step page), which Spark combines map-side before the
  shuffle, so a hot session arrives as one row.
* "The first pageview after the anchor" needs a per-anchor threshold, so anchors
  meet the pageviews of their own id slice of the session, and one row for each
  later slice (``sequences.aggregate_following``). Anchors without a follow-up are
  restored by a left join against that result, which has one row per anchor group.

Follow-ups are read from the whole history, but only pageviews with an id
above the least anchor id can follow an anchor. That bound is one scalar,
and since ids rise with the time a row was logged, the pushed-down filter
lets Parquet skip the row groups logged before the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions import TimeRange, count_ratio, money_ratio, pct, period_label
from storefront.operators.conversion import orders_by_session
from storefront.operators.sequences import aggregate_following, slice_bits_for

SID = "website_session_id"
PID = "website_pageview_id"
URL = "pageview_url"

PATHING_PERIODS = ("A. pre_product_2_launch", "B. post_product_2_launch")
CROSS_SELL_PERIODS = ("A. Pre_Cross_Sell", "B. Post_Cross_Sell")
# Checkout steps of the funnel, in site order: output name and exact url.
FUNNEL_STEPS = (
    ("cart", "/cart"),
    ("shipping", "/shipping"),
    ("billing", "/billing-2"),
    ("thankyou", "/thank-you-for-your-order"),
)


def product_pages(products: DataFrame, product_ids: Sequence[int]) -> DataFrame:
    """``product_seen`` label ('product_N') and page url of the chosen products.

    ``product_id`` is the catalogue key, so this has at most
    ``len(product_ids)`` rows and is safe to broadcast.
    """
    return F.broadcast(
        products.filter(F.col("product_id").isin(*product_ids)).select(
            F.concat(F.lit("product_"), F.col("product_id").cast("string")).alias("product_seen"),
            F.col("page_url"),
        )
    )


def after_first_anchor(pageviews: DataFrame, anchor_ids: DataFrame, column: str) -> DataFrame:
    """Pageviews with an id above the least value of ``anchor_ids[column]``; all if there is none."""
    least = anchor_ids.agg(F.min(column)).first()[0]
    return pageviews if least is None else pageviews.filter(F.col(PID) > F.lit(least))


def _first_after(anchors: DataFrame, keys: Sequence[str], pageviews: DataFrame, agg: Column,
                 name: str) -> DataFrame:
    """For each anchor group, the minimum ``agg`` over the session's pageviews with a greater id.

    ``anchors`` has the group ``keys`` (including the session id) and
    ``anchor_id``. Groups without a later pageview get NULL.
    """
    later = after_first_anchor(pageviews, anchors, "anchor_id").select(
        SID, F.col(PID).alias("later_id"), F.col(URL).alias("later_url")
    )
    found = aggregate_following(anchors, "anchor_id", later, SID, "later_id", agg, F.min, name)
    return anchors.join(found.drop("anchor_id"), list(keys), "left")


def anchor_pageviews(
    pageviews: DataFrame,
    window: TimeRange = TimeRange.open("2012-10-06", "2013-04-06"),
    url: str = "/products",
    cutover: str = "2013-01-06",
    labels: tuple[str, str] = PATHING_PERIODS,
) -> DataFrame:
    """Every view of the anchor page in the window, labelled with its period."""
    return pageviews.filter((F.col(URL) == url) & window.contains("created_at")).select(
        SID, PID, URL, "created_at", period_label("created_at", cutover, *labels).alias("time_period")
    )


def next_pageview_id(pageviews: DataFrame, **anchor_args) -> DataFrame:
    """Per period and session, the least pageview id after the session's first anchor view."""
    anchors = (
        anchor_pageviews(pageviews, **anchor_args)
        .groupBy("time_period", SID)
        .agg(F.min(PID).alias("anchor_id"))
    )
    out = _first_after(anchors, ("time_period", SID), pageviews, F.min("later_id"), "min_next_pageview_id")
    return out.select("time_period", SID, "min_next_pageview_id")


def next_pageview_url(pageviews: DataFrame, **anchor_args) -> DataFrame:
    """Per period and session, the url of the pageview that follows its first anchor view."""
    anchors = (
        anchor_pageviews(pageviews, **anchor_args)
        .groupBy("time_period", SID)
        .agg(F.min(PID).alias("anchor_id"))
    )
    # The least (id, url) pair is the next pageview; copies share the id and url.
    nxt = F.min(F.struct(F.col("later_id"), F.col("later_url")))
    out = _first_after(anchors, ("time_period", SID), pageviews, nxt, "next")
    return out.select("time_period", SID, F.col("next.later_url").alias("next_pageview_url"))


def product_pathing(
    pageviews: DataFrame,
    products: DataFrame,
    product_ids: Sequence[int] = (1, 2),
    **anchor_args,
) -> DataFrame:
    """Per period: sessions on the listing page, and how many went next to any page or a product."""
    nxt = next_pageview_url(pageviews, **anchor_args).join(
        product_pages(products, product_ids), F.col("next_pageview_url") == F.col("page_url"), "left"
    )
    aggs = [
        F.count(F.lit(1)).alias("sessions"),
        F.count("next_pageview_url").alias("sessions_to_next_pg"),
    ]
    aggs += [
        F.count(F.when(F.col("product_seen") == f"product_{p}", F.lit(1))).alias(f"sessions_to_product_{p}")
        for p in product_ids
    ]
    agg = nxt.groupBy("time_period").agg(*aggs)
    cols = ["time_period", "sessions"]
    for name in ["next_pg"] + [f"product_{p}" for p in product_ids]:
        cols += [
            F.col(f"sessions_to_{name}"),
            pct(F.col(f"sessions_to_{name}"), F.col("sessions")).alias(f"pct_sessions_to_{name}"),
        ]
    return agg.select(*cols)


def product_page_views(
    pageviews: DataFrame,
    products: DataFrame,
    window: TimeRange = TimeRange.open("2013-01-06", "2013-04-10"),
    product_ids: Sequence[int] = (1, 2),
) -> DataFrame:
    """Views of the chosen product pages in the window; copies are separate views."""
    return (
        pageviews.filter(window.contains("created_at"))
        .join(product_pages(products, product_ids), F.col(URL) == F.col("page_url"), "inner")
        .select(PID, SID, F.col(URL).alias("product_page_seen"), "product_seen")
    )


def session_funnel_flags(
    pageviews: DataFrame,
    products: DataFrame,
    window: TimeRange = TimeRange.open("2013-01-06", "2013-04-10"),
    product_ids: Sequence[int] = (1, 2),
    steps: Sequence[tuple[str, str]] = FUNNEL_STEPS,
) -> DataFrame:
    """Per session and product seen: whether each step page came after the first view of it.

    A step counts when the session's greatest id on that step page exceeds
    its least id on the product page; the flags are independent.
    """
    firsts = (
        product_page_views(pageviews, products, window, product_ids)
        .groupBy(SID, "product_seen")
        .agg(F.min(PID).alias("anchor_id"))
    )
    step_urls = [u for _, u in steps]
    last_step = (
        after_first_anchor(pageviews, firsts, "anchor_id")
        .filter(F.col(URL).isin(*step_urls))
        .groupBy(SID)
        .agg(*[F.max(F.when(F.col(URL) == u, F.col(PID))).alias(f"last_{n}") for n, u in steps])
    )
    joined = firsts.join(last_step, SID, "left")
    flags = [
        F.coalesce((F.col(f"last_{n}") > F.col("anchor_id")).cast("int"), F.lit(0)).alias(f"{n}_made_it")
        for n, _ in steps
    ]
    return joined.select(SID, "product_seen", *flags)


def funnel_counts(pageviews: DataFrame, products: DataFrame, **funnel_args) -> DataFrame:
    """Per product seen: sessions, and sessions reaching each step after the product view."""
    steps = funnel_args.get("steps", FUNNEL_STEPS)
    flags = session_funnel_flags(pageviews, products, **funnel_args)
    return flags.groupBy("product_seen").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(f"{n}_made_it").cast("bigint").alias(f"to_{n}") for n, _ in steps],
    )


def funnel_click_rates(pageviews: DataFrame, products: DataFrame, **funnel_args) -> DataFrame:
    """Click-through between adjacent funnel steps, each rate named for the page left."""
    c = funnel_counts(pageviews, products, **funnel_args)
    return c.select(
        "product_seen",
        "sessions",
        pct(F.col("to_cart"), F.col("sessions")).alias("product_page_click_rate"),
        pct(F.col("to_shipping"), F.col("to_cart")).alias("cart_click_rate"),
        pct(F.col("to_billing"), F.col("to_shipping")).alias("shipping_click_rate"),
        pct(F.col("to_thankyou"), F.col("to_billing")).alias("billing_click_rate"),
    )


def product_view_followups(
    pageviews: DataFrame,
    products: DataFrame,
    window: TimeRange = TimeRange.open("2013-01-06", "2013-04-10"),
    product_ids: Sequence[int] = (1, 2),
    steps: Sequence[tuple[str, str]] = FUNNEL_STEPS,
) -> DataFrame:
    """Each product view paired with every later pageview of its session, flagging step pages.

    A view with no later pageview gives one all-zero row. The result is a
    multiset whose size is the number of (view, later pageview) pairs.
    """
    views = product_page_views(pageviews, products, window, product_ids).select(
        SID, F.col(PID).alias("view_id"), "product_page_seen"
    )
    later = after_first_anchor(pageviews, views, "view_id").select(
        SID, F.col(PID).alias("later_id"), F.col(URL).alias("later_url")
    )
    flag_names = ["cart_page", "shipping_page", "billing_page", "thank_you_page"]
    # A view meets the later rows slice by slice of their ids, so that a session with very many rows is spread.
    bits = slice_bits_for(later, "later_id")
    sliced = later.withColumn("_slice", F.shiftright("later_id", bits))
    spread = views.join(sliced.select(SID, "_slice").distinct(), SID).filter(
        F.col("_slice") >= F.shiftright("view_id", bits)
    )
    pairs = (
        spread.join(sliced, [SID, "_slice"])
        .filter(F.col("later_id") > F.col("view_id"))
        .select(
            SID,
            "product_page_seen",
            *[
                F.when(F.col("later_url") == u, F.lit(1)).otherwise(F.lit(0)).alias(n)
                for n, (_, u) in zip(flag_names, steps)
            ],
        )
    )
    session_last = pageviews.groupBy(SID).agg(F.max(PID).alias("last_id"))
    lone = (
        views.join(session_last.withColumnRenamed("last_id", "view_id"), [SID, "view_id"])
        .select(SID, "product_page_seen", *[F.lit(0).alias(n) for n in flag_names])
    )
    return pairs.unionByName(lone)


def cart_pageviews(
    pageviews: DataFrame,
    window: TimeRange = TimeRange.closed("2013-08-25", "2013-10-25"),
    url: str = "/cart",
    cutover: str = "2013-09-25",
    labels: tuple[str, str] = CROSS_SELL_PERIODS,
) -> DataFrame:
    """One row per cart view in the window (copies included), with its period."""
    return pageviews.filter((F.col(URL) == url) & window.contains("created_at")).select(
        period_label("created_at", cutover, *labels).alias("time_period"),
        F.col(SID).alias("cart_session_id"),
        F.col(PID).alias("cart_pageview_id"),
    )


def cart_clickthroughs(pageviews: DataFrame, **cart_args) -> DataFrame:
    """Period and session pairs with a pageview after a cart view, and the first such id."""
    anchors = (
        cart_pageviews(pageviews, **cart_args)
        .groupBy("time_period", F.col("cart_session_id").alias(SID))
        .agg(F.min("cart_pageview_id").alias("anchor_id"))
    )
    later = after_first_anchor(pageviews, anchors, "anchor_id").select(SID, F.col(PID).alias("later_id"))
    found = aggregate_following(
        anchors, "anchor_id", later, SID, "later_id", F.min("later_id"), F.min, "pageview_id_after_cart"
    )
    return found.select("time_period", F.col(SID).alias("cart_session_id"), "pageview_id_after_cart")


def cart_orders(pageviews: DataFrame, orders: DataFrame, **cart_args) -> DataFrame:
    """Each cart view paired with each order of its session, whenever placed."""
    carts = cart_pageviews(pageviews, **cart_args)
    return carts.join(orders, F.col("cart_session_id") == F.col(SID), "inner").select(
        "time_period", "cart_session_id", "order_id", "items_purchased", "price_usd"
    )


def cross_sell_detail(pageviews: DataFrame, orders: DataFrame, **cart_args) -> DataFrame:
    """Cart views with continued and ordered flags, multiplied as the session-level joins do.

    Each cart view is joined on its session alone to the session's
    click-through periods and to every (cart view, order) pair of the
    session, so a view yields max(1, |periods|) * max(1, views * orders) rows.
    This row multiplication is the report's definition.
    """
    carts = cart_pageviews(pageviews, **cart_args)
    clicks = cart_clickthroughs(pageviews, **cart_args).select(
        F.col("cart_session_id").alias("click_session_id"), F.lit(1).alias("clicked")
    )
    paired = cart_orders(pageviews, orders, **cart_args).select(
        F.col("cart_session_id").alias("order_session_id"),
        "order_id",
        "items_purchased",
        "price_usd",
    )
    clicked = carts.join(clicks, F.col("cart_session_id") == F.col("click_session_id"), "left")
    # The second key follows from the first. With it both sides are exchanged for this join itself, and only
    # then can Spark split a session with very many rows, here and in the joins before.
    half = [F.pmod(F.xxhash64(key), F.lit(2)) for key in ("cart_session_id", "order_session_id")]
    rows = clicked.join(
        paired, (F.col("cart_session_id") == F.col("order_session_id")) & (half[0] == half[1]), "left"
    )
    # The pageview id splits the sort range of a session with very many rows.
    return rows.orderBy("cart_session_id", "cart_pageview_id").select(
        "time_period",
        "cart_session_id",
        F.coalesce(F.col("clicked"), F.lit(0)).alias("clicked_to_another_page"),
        F.col("order_id").isNotNull().cast("int").alias("placed_order"),
        "items_purchased",
        "price_usd",
    )


def cross_sell_summary(
    pageviews: DataFrame, orders: DataFrame, dedupe: bool = False, **cart_args
) -> DataFrame:
    """Per period: the totals of ``cross_sell_detail``, computed without building its rows.

    For a session with m cart views (m_p of them in period p), c click-through
    periods and k orders carrying i items and r revenue, the detail has
    m_p * max(1, c) * max(1, m * k) rows in period p, of which
    m_p * c * max(1, m * k) are click-throughs and m_p * max(1, c) * m * k carry
    an order, with m_p * max(1, c) * m * i items and m_p * max(1, c) * m * r
    revenue. Summing these per period gives the same totals as the row-level
    joins in time linear in the input.

    With ``dedupe`` each cart session counts once instead: in the period of
    its first cart view, clicked through if it had a pageview after a cart
    view, with its orders, items and revenue counted once.
    """
    if dedupe:
        return _cross_sell_summary_per_session(pageviews, orders, **cart_args)
    per_period = (
        cart_pageviews(pageviews, **cart_args)
        .groupBy("time_period", F.col("cart_session_id").alias(SID))
        .agg(F.count(F.lit(1)).alias("m_p"))
    )
    per_session = per_period.groupBy(SID).agg(F.sum("m_p").alias("m"))
    clicks = (
        cart_clickthroughs(pageviews, **cart_args)
        .groupBy(F.col("cart_session_id").alias(SID))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    sess_orders = orders_by_session(orders).select(
        SID, F.col("n_orders").alias("k"), F.col("order_items").alias("i"),
        F.col("order_revenue").alias("r"),
    )
    s = (
        per_period.join(per_session, SID)
        .join(clicks, SID, "left")
        .join(sess_orders, SID, "left")
        .select(
            "time_period",
            "m_p",
            "m",
            F.coalesce(F.col("c"), F.lit(0)).alias("c"),
            F.coalesce(F.col("k"), F.lit(0)).alias("k"),
            "i",
            "r",
        )
    )
    views_factor = F.col("m_p") * F.greatest(F.col("c"), F.lit(1))
    pair_rows = F.col("m") * F.col("k")
    agg = s.groupBy("time_period").agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.sum(F.col("m_p") * F.col("c") * F.greatest(pair_rows, F.lit(1))).cast("bigint").alias("clickthroughs"),
        F.sum(views_factor * pair_rows).cast("bigint").alias("orders_placed"),
        F.sum(F.when(F.col("k") > 0, views_factor * F.col("m") * F.col("i"))).cast("bigint").alias(
            "products_purchased"
        ),
        F.sum(F.when(F.col("k") > 0, (views_factor * F.col("m")).cast("decimal(20,0)") * F.col("r")))
        .cast("decimal(22,2)")
        .alias("revenue"),
    )
    return agg.select(
        "time_period",
        "cart_sessions",
        "clickthroughs",
        pct(F.col("clickthroughs"), F.col("cart_sessions")).alias("cart_ctr_pct"),
        "orders_placed",
        "products_purchased",
        count_ratio(F.col("products_purchased"), F.col("orders_placed")).alias("products_per_order"),
        "revenue",
        money_ratio(F.col("revenue"), F.col("orders_placed")).alias("aov"),
        money_ratio(F.col("revenue"), F.col("cart_sessions")).alias("rev_per_cart_session"),
    )


def _cross_sell_summary_per_session(pageviews: DataFrame, orders: DataFrame, **cart_args) -> DataFrame:
    first_view = (
        cart_pageviews(pageviews, **cart_args)
        .groupBy(F.col("cart_session_id").alias(SID))
        .agg(F.min(F.struct("cart_pageview_id", "time_period")).alias("first"))
        .select(SID, F.col("first.time_period").alias("time_period"))
    )
    clicked = (
        cart_clickthroughs(pageviews, **cart_args)
        .select(F.col("cart_session_id").alias(SID))
        .distinct()
        .withColumn("clicked", F.lit(1))
    )
    sess_orders = orders_by_session(orders).select(
        SID, F.col("n_orders").alias("k"), F.col("order_items").alias("i"), F.col("order_revenue").alias("r")
    )
    s = first_view.join(clicked, SID, "left").join(sess_orders, SID, "left")
    agg = s.groupBy("time_period").agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.count("clicked").alias("clickthroughs"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("orders_placed"),
        F.sum("i").cast("bigint").alias("products_purchased"),
        F.sum("r").cast("decimal(22,2)").alias("revenue"),
    )
    return agg.select(
        "time_period",
        "cart_sessions",
        "clickthroughs",
        pct(F.col("clickthroughs"), F.col("cart_sessions")).alias("cart_ctr_pct"),
        "orders_placed",
        "products_purchased",
        count_ratio(F.col("products_purchased"), F.col("orders_placed")).alias("products_per_order"),
        "revenue",
        money_ratio(F.col("revenue"), F.col("orders_placed")).alias("aov"),
        money_ratio(F.col("revenue"), F.col("cart_sessions")).alias("rev_per_cart_session"),
    )
