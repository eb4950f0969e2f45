"""Sessions that never reached the sessions table, rebuilt from what they left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.operators.conversion import SID
from storefront.operators.sequences import first_by_key


def lost_sessions(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per session known only from its pageviews or orders.

    Its visitor is known only if it ordered. Whether it was a repeat visit is then told by
    a smaller session id of that visitor, stored or lost. Pageviews meet the session ids before
    they are grouped, so that Spark can split a session with very many views, and
    only the few rows without a session are grouped.
    """
    known = sessions.select(SID)
    viewed = (
        pageviews.join(known, SID, "left_anti")
        .groupBy(SID)
        .agg(
            F.min("created_at").alias("viewed_at"),
            F.min(F.struct("website_pageview_id", "pageview_url"))["pageview_url"].alias("landing_url"),
            F.countDistinct("website_pageview_id").alias("pageviews"),
        )
    )
    ordered = (
        orders.join(known, SID, "left_anti")
        .groupBy(SID)
        .agg(
            F.min("created_at").alias("ordered_at"),
            F.min(F.struct("order_id", "user_id"))["user_id"].alias("user_id"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("price_usd").cast("decimal(22,2)").alias("revenue_usd"),
        )
    )
    lost = viewed.join(ordered, SID, "full")
    visits = sessions.select("user_id", SID).unionByName(ordered.select("user_id", SID))
    first_visit = first_by_key(visits, "user_id", SID, "first_session_id")
    return lost.join(first_visit, "user_id", "left").select(
        SID,
        F.least("viewed_at", "ordered_at").alias("created_at"),
        "user_id",
        (F.col("first_session_id") < F.col(SID)).cast("int").alias("is_repeat_session"),
        "landing_url",
        F.coalesce("pageviews", F.lit(0)).alias("pageviews"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        "revenue_usd",
    )


def completed_sessions(sessions: DataFrame, lost: DataFrame) -> DataFrame:
    """All stored sessions and the lost ones; ``recovered`` marks the latter.

    A recovered session has no tags, device or referrer. Without the mark it would pass for
    one whose address was typed in.
    """
    rebuilt = lost.select(SID, "created_at", "user_id", "is_repeat_session", F.lit(True).alias("recovered"))
    return sessions.withColumn("recovered", F.lit(False)).unionByName(rebuilt, allowMissingColumns=True)
