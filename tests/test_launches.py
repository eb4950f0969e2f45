"""The launch estimate finds a lift that was planted, and none where none was."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from storefront.operators.launches import launch_revenue_lift
from storefront.sources import TABLE_SCHEMAS

LAUNCH = dt.datetime(2014, 1, 8)


def shop(spark, lift, seed):
    """Made-up traffic that doubles within a year, a slowly rising conversion, and ``lift`` more per session from the launch on."""
    rng = random.Random(seed)
    sessions, orders = [], []
    for day in range(-200, 70):
        at = LAUNCH + dt.timedelta(days=day, hours=5)
        for _ in range(round(20 * 2 ** (day / 365)) + rng.randint(-3, 3)):
            sessions.append((len(sessions) + 1, at, 1, 0, None, None, None, None, None))
            price = 3 + 0.004 * day + rng.gauss(0, 0.5) + (lift if day >= 0 else 0)
            orders.append((len(orders) + 1, at, len(sessions), 1, 1, 1, Decimal(f"{price:.2f}"), Decimal("1.00")))
    products = [(1, LAUNCH - dt.timedelta(days=400), "Otter", "/a", Decimal("50.00"), Decimal("20.00")),
                (2, LAUNCH, "Panda", "/b", Decimal("50.00"), Decimal("20.00"))]
    tables = zip(("website_sessions", "web_orders", "products"), (sessions, orders, products))
    return [spark.createDataFrame(rows, TABLE_SCHEMAS[name]) for name, rows in tables]


@pytest.mark.parametrize("lift", [0.0, 1.0, -0.5])
def test_planted_lifts_are_recovered(spark, lift):
    sessions, orders, products = shop(spark, lift, 3)
    (row,) = launch_revenue_lift(sessions, orders, products).collect()
    n = sessions.filter(sessions.created_at >= LAUNCH).filter(sessions.created_at < LAUNCH + dt.timedelta(weeks=8)).count()
    assert (row.product_id, row.base_weeks, row.weeks) == (2, 26, 8)
    assert row.low_usd <= lift * n <= row.high_usd and row.high_usd - row.low_usd < 0.3 * n
    assert (row.low_usd > 0) == (lift > 0) and (row.high_usd < 0) == (lift < 0)


def test_without_history_nothing_is_estimated(spark):
    sessions, orders, products = shop(spark, 0, 1)
    assert launch_revenue_lift(sessions.filter(sessions.created_at >= LAUNCH), orders, products).count() == 0
    assert launch_revenue_lift(sessions.limit(0), orders, products).count() == 0
