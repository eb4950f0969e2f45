"""Cheap summaries for daily use: sketches, approximate quantiles, top pages and samples.

All run as one aggregation pass with map-side partial sketches, so their
cost grows linearly with the data and a hot key is merged before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions import DEFAULT_CHANNEL_RULES, channel_group

SID = "website_session_id"
URL = "pageview_url"


def approx_daily_unique_visitors(sessions: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per session date: exact session count and a HyperLogLog++ estimate of distinct visitors."""
    agg = sessions.groupBy(F.to_date("created_at").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("user_id", relative_error).alias("estimate"),
    )
    return agg.select(
        "session_date",
        "sessions",
        F.least(F.greatest(F.col("estimate"), F.lit(1)), F.col("sessions")).cast("bigint").alias(
            "approx_visitors"
        ),
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per order month: order count and approximate 50th, 90th and 99th percentile price.

    ``percentile_approx`` returns values of the column, with rank error at
    most ``1 / accuracy`` of the month's orders.
    """
    q = F.percentile_approx("price_usd", [0.5, 0.9, 0.99], accuracy)
    agg = orders.groupBy(
        F.year("created_at").alias("year"), F.month("created_at").alias("month")
    ).agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return agg.select(
        "year",
        "month",
        "orders",
        *[F.col("q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(["p50_usd", "p90_usd", "p99_usd"])],
    )


def approx_top_pages(pageviews: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """Per month: the ``k`` most viewed urls and their estimated view counts (copies count as views).

    Each task keeps a sketch of at most ``tracked`` urls per month, and only the
    sketches are shuffled, however many urls query strings make. A count is off by at
    most about ``3.5 / tracked`` of the month's views, and exact for a month with fewer urls
    than three quarters of ``tracked``.
    """
    top = F.expr(f"approx_top_k({URL}, {int(k)}, {int(tracked)})")
    seen = pageviews.filter(F.col(URL).isNotNull())
    months = seen.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"))
    return months.agg(top.alias("top")).select("year", "month", F.inline("top").alias(URL, "approx_views"))


def _uniform(seed: int, col: str):
    """A pseudo-random number in [0, 1) fixed by the seed and the row's key."""
    h = F.xxhash64(F.lit(seed), F.col(col))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_session_sample(
    sessions: DataFrame, fraction: float = 0.01, seed: int = 2024, rules=DEFAULT_CHANNEL_RULES
) -> DataFrame:
    """Each session kept with probability ``fraction`` within every channel stratum.

    The draw is a hash of the seed and the session id, so it is independent
    of the session's other values, needs no shuffle, and the same seed keeps
    the same sessions however the input is partitioned.
    """
    labelled = sessions.withColumn("channel_group", channel_group(rules))
    return labelled.filter(_uniform(seed, SID) < F.lit(fraction))
