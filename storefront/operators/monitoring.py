"""Daily traffic against its usual level, to notice outages, stopped campaigns and surges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions import DEFAULT_CHANNEL_RULES, channel_group

WEEKS = 8


def daily_traffic_monitor(sessions: DataFrame, weeks: int = WEEKS, rules=DEFAULT_CHANNEL_RULES) -> DataFrame:
    """Each channel's sessions per day beside the median of the same weekday in the ``weeks`` weeks before.

    Every date between the first and last session has a row per channel, also where nothing
    was logged, from the first date with a full history on. ``surprise`` is the distance from
    the median in units of its square root, the spread of a count of that size. Sessions
    are counted per channel and date first; all later steps see at most one row for each.
    """
    daily = sessions.groupBy(channel_group(rules).alias("channel_group"), F.to_date("created_at").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    span = daily.agg(F.sequence(F.min("session_date"), F.max("session_date"))).scalar()
    # Adding a zero to every date of the calendar keeps the NULL group, which a join would lose.
    calendar = daily.select("channel_group").distinct().select(
        "channel_group", F.explode(span).alias("session_date"), F.lit(0).cast("bigint").alias("sessions")
    )
    complete = daily.unionByName(calendar).groupBy("channel_group", "session_date").agg(F.sum("sessions").alias("sessions"))
    by_date = Window.partitionBy("channel_group").orderBy("session_date")
    history = F.sort_array(F.array(*[F.lag("sessions", 7 * week).over(by_date) for week in range(1, weeks + 1)]))
    median = (history[(weeks - 1) // 2] + history[weeks // 2]) / F.lit(2.0)
    return (
        complete.withColumn("expected_sessions", median)
        .withColumn("day", F.row_number().over(by_date))
        .filter(F.col("day") > 7 * weeks)
        .select(
            "session_date", "channel_group", "sessions", "expected_sessions",
            ((F.col("sessions") - F.col("expected_sessions")) / F.sqrt(F.greatest("expected_sessions", F.lit(1.0)))).alias(
                "surprise"
            ),
        )
    )
