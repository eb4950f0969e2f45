"""Counts of the exports' known defects, one row per table and check.

Checks of one table share a scan: its rows are first counted per key (or per
whole row, where copies matter), and each check then adds up the counts of the
keys that fail it. Anti-joins become left joins with a match flag. The results
are unioned, so all checks run as one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.operators.sequences import known_keys, slice_bits_for, with_next

SID = "website_session_id"
PID = "website_pageview_id"


def _checks(table: str, counted: DataFrame, **failing) -> DataFrame:
    """One result row per check; ``failing`` gives how many of a row's ``n`` copies fail it."""
    total = F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows")
    sums = counted.agg(total, *[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in failing.items()])
    rows = [
        F.struct(
            F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
            F.col(name).cast("bigint").alias("failing_rows"), F.col("total_rows").cast("bigint").alias("total_rows"),
        )
        for name in failing
    ]
    return sums.select(F.inline(F.array(*rows)))


def _count_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _with_parent(counted: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Add ``_known``, which is null where ``parent`` lacks the key."""
    return counted.join(known_keys(parent, key), key, "left")


def _n_if(failing):
    return F.when(failing, F.col("n")).otherwise(0)


def _not_normal(c: str):
    return F.col(c).isNotNull() & (F.col(c) != F.lower(F.trim(F.col(c))))


def late_pageviews(pageviews: DataFrame) -> DataFrame:
    """Distinct pageviews logged earlier than the session's previous pageview id.

    Each (pageview, next pageview of the session) pair whose successor is
    earlier marks that successor as late; the pairs come from the skew-safe
    successor operator, so a session holding many rows is split.
    """
    pv = pageviews.dropDuplicates([PID]).select(SID, PID, "created_at")
    pairs = with_next(pv, SID, PID, ["created_at"], slice_bits=slice_bits_for(pageviews, PID))
    return pairs.filter(F.col("next_created_at") < F.col("created_at"))


def data_quality_report(
    sessions: DataFrame,
    pageviews: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    refunds: DataFrame,
) -> DataFrame:
    """Eleven defect counts with the row count of the table they apply to."""
    orphan, repeats = _n_if(F.col("_known").isNull()), F.col("n") - 1
    late = late_pageviews(pageviews).select(F.lit(1).alias("late"), F.lit(0).alias("n")).unionByName(
        pageviews.select(F.lit(0).alias("late"), F.lit(1).alias("n"))
    )
    return (
        _checks(
            "website_sessions",
            sessions.withColumn("n", F.lit(1)),
            null_device_type=_n_if(F.col("device_type").isNull()),
            tag_not_normal=_n_if(_not_normal("utm_source") | _not_normal("utm_campaign")),
        )
        .unionByName(_checks(
            "website_pageviews",
            _with_parent(_count_by(pageviews, *pageviews.columns), sessions, SID),
            duplicate_rows=repeats,
            null_url=_n_if(F.col("pageview_url").isNull()),
            orphan_session=orphan,
        ))
        .unionByName(_checks("website_pageviews", late, late_rows=F.col("late")))
        .unionByName(_checks(
            "web_orders",
            _with_parent(_count_by(orders, SID), sessions, SID),
            orphan_session=orphan,
            extra_session_orders=repeats,
        ))
        .unionByName(_checks("order_items", _with_parent(_count_by(items, "order_id"), orders, "order_id"), orphan_order=orphan))
        .unionByName(_checks(
            "order_item_refunds",
            _with_parent(_count_by(refunds, "order_item_id"), items, "order_item_id"),
            orphan_item=orphan,
            repeat_refunds=repeats,
        ))
    )
