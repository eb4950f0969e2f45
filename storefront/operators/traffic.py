"""Traffic-source, seasonality-profile and channel reports over sessions.

These read the sessions table alone. Each is a filter that Parquet can evaluate
during the scan, then one grouped aggregate with a map-side partial phase, so
a hot source or channel is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions import (
    DEFAULT_CHANNEL_RULES,
    TimeRange,
    channel_group,
    mean_of,
    pct,
    sunday_week,
    weekday_monday0,
)

SID = "website_session_id"
TAGS = ("utm_source", "utm_campaign", "http_referer")
WEEKDAY_NAMES = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def top_traffic_sources(
    sessions: DataFrame,
    window: TimeRange = TimeRange.before("2012-04-12"),
    collation: str | None = None,
) -> DataFrame:
    """Sessions per source, campaign and referrer, busiest first; NULLs form groups.

    Tags compare byte for byte unless a ``collation`` such as ``"UTF8_LCASE"``
    is given, in which case tags equal under it form one group.
    """
    kept = sessions.filter(window.contains("created_at"))
    if collation is not None:
        kept = kept.select(SID, *[F.collate(F.col(t), collation).alias(t) for t in TAGS])
    return (
        kept
        .groupBy(*TAGS)
        .agg(F.count(SID).alias("sessions"))
        .orderBy(F.desc("sessions"))
    )


def _segment(sessions: DataFrame, window: TimeRange, source: str, campaign: str) -> DataFrame:
    return sessions.filter(
        window.contains("created_at")
        & (F.col("utm_source") == F.lit(source))
        & (F.col("utm_campaign") == F.lit(campaign))
    )


def weekly_source_trend(
    sessions: DataFrame,
    window: TimeRange = TimeRange.before("2012-05-10"),
    source: str = "findit",
    campaign: str = "nonbrand",
) -> DataFrame:
    """Sessions of one paid segment per Sunday-first week, labelled by its first date with data."""
    kept = _segment(sessions, window, source, campaign)
    return kept.groupBy(
        F.year("created_at").alias("year"), sunday_week("created_at").alias("week")
    ).agg(
        F.min(F.to_date("created_at")).alias("start_of_week_date"),
        F.count(SID).alias("sessions"),
    )


def weekly_device_trend(
    sessions: DataFrame,
    window: TimeRange = TimeRange.open("2012-04-15", "2012-06-09"),
    source: str = "findit",
    campaign: str = "nonbrand",
    devices: tuple[str, str] = ("mobile", "desktop"),
) -> DataFrame:
    """Weekly mobile, desktop and total sessions of one paid segment."""
    kept = _segment(sessions, window, source, campaign)
    mobile, desktop = devices
    agg = kept.groupBy(F.year("created_at").alias("y"), sunday_week("created_at").alias("w")).agg(
        F.min(F.to_date("created_at")).alias("week_start_date"),
        F.count(F.when(F.col("device_type") == mobile, F.lit(1))).alias("mob_sessions"),
        F.count(F.when(F.col("device_type") == desktop, F.lit(1))).alias("desk_sessions"),
        F.count(SID).alias("total_sessions"),
    )
    return agg.drop("y", "w")


def hourly_session_counts(
    sessions: DataFrame, window: TimeRange = TimeRange.closed("2012-09-15", "2012-11-15")
) -> DataFrame:
    """Distinct sessions per date and hour, with the weekday (Monday 0)."""
    kept = sessions.filter(window.contains("created_at"))
    return kept.groupBy(
        F.to_date("created_at").alias("date"),
        weekday_monday0("created_at").alias("wkday"),
        F.hour("created_at").alias("hr"),
    ).agg(F.count(SID).alias("sessions"))


def hour_weekday_profile(
    sessions: DataFrame, window: TimeRange = TimeRange.closed("2012-09-15", "2012-11-15")
) -> DataFrame:
    """Mean sessions per hour of day for each weekday, over the date-hours that had sessions."""
    counts = hourly_session_counts(sessions, window)
    aggs = []
    for i, name in enumerate(WEEKDAY_NAMES):
        on_day = F.col("wkday") == i
        aggs.append(
            mean_of(
                F.sum(F.when(on_day, F.col("sessions"))), F.count(F.when(on_day, F.lit(1))), 1
            ).alias(f"avg_{name}_sessions")
        )
    return counts.groupBy("hr").agg(*aggs).orderBy("hr")


def session_channel(sessions: DataFrame, rules=DEFAULT_CHANNEL_RULES) -> DataFrame:
    """Every session with its marketing channel group."""
    return sessions.select(SID, channel_group(rules).alias("channel_group"))


def _new_repeat_counts(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.when(F.col("is_repeat_session") == 0, F.col(SID))).alias("new_sessions"),
        F.count(F.when(F.col("is_repeat_session") == 1, F.col(SID))).alias("repeat_sessions"),
    )


def new_vs_repeat_by_source(
    sessions: DataFrame, window: TimeRange = TimeRange.half_open("2014-01-01", "2014-11-05")
) -> DataFrame:
    """New and repeat sessions per source, campaign and referrer, most repeats first."""
    kept = sessions.filter(window.contains("created_at"))
    return _new_repeat_counts(kept.groupBy(*TAGS)).orderBy(F.desc("repeat_sessions"))


def new_vs_repeat_by_channel(
    sessions: DataFrame,
    window: TimeRange = TimeRange.half_open("2014-01-01", "2014-11-05"),
    rules: Sequence = DEFAULT_CHANNEL_RULES,
) -> DataFrame:
    """New and repeat sessions per channel group, most repeats first."""
    kept = sessions.filter(window.contains("created_at"))
    return _new_repeat_counts(kept.groupBy(channel_group(rules).alias("channel_group"))).orderBy(
        F.desc("repeat_sessions")
    )


def channel_portfolio_trend(sessions: DataFrame, window: TimeRange = TimeRange()) -> DataFrame:
    """Sessions per Sunday-first week, source and device type, to watch the channel mix shift.

    All sessions count unless a ``window`` is given.
    Each week is labelled by its first date with data; NULL source (unpaid)
    and NULL device are groups of their own.
    """
    kept = sessions.filter(window.contains("created_at"))
    return kept.groupBy(
        F.year("created_at").alias("year"),
        sunday_week("created_at").alias("week"),
        "utm_source",
        "device_type",
    ).agg(
        F.min(F.to_date("created_at")).alias("week_start"),
        F.count(SID).alias("sessions"),
    ).select("year", "week", "week_start", "utm_source", "device_type", "sessions")


# Channels compared with paid nonbrand search: output prefix and channel group label.
FREE_CHANNELS = (
    ("brand", "paid_brand"),
    ("direct", "direct_type_in"),
    ("organic", "organic_search"),
)


def free_channel_share(sessions: DataFrame, rules: Sequence = DEFAULT_CHANNEL_RULES) -> DataFrame:
    """Monthly sessions of paid nonbrand search and of the channels that cost little or nothing.

    Paid brand, direct type-in and organic search sessions are each given as
    a percentage of the month's paid nonbrand sessions (NULL in a month
    without nonbrand traffic). A rising share means the shop depends less on
    bought nonbrand clicks. One grouped aggregate of conditional counts.
    """
    labelled = sessions.select("created_at", channel_group(rules).alias("channel_group"))

    def sessions_of(label: str):
        return F.count(F.when(F.col("channel_group") == F.lit(label), F.lit(1)))

    agg = labelled.groupBy(
        F.year("created_at").alias("year"), F.month("created_at").alias("month")
    ).agg(
        sessions_of("paid_nonbrand").alias("nonbrand_sessions"),
        *[sessions_of(label).alias(f"{name}_sessions") for name, label in FREE_CHANNELS],
    )
    shares = []
    for name, _ in FREE_CHANNELS:
        shares += [
            F.col(f"{name}_sessions"),
            pct(F.col(f"{name}_sessions"), F.col("nonbrand_sessions")).alias(f"{name}_pct_of_nonbrand"),
        ]
    return agg.select("year", "month", "nonbrand_sessions", *shares)
