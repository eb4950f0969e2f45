"""Repeat-visitor analysis: cohorts of new sessions and their later repeat sessions.

A cohort session is a new session (``is_repeat_session = 0``) inside the
window. Its repeats are the same visitor's repeat sessions inside the same
window with a greater session id; time order is not checked.

One visitor may own a large share of all sessions. Only ``repeat_session_pairs``
materialises pairs, because they are its output: an inner join on the visitor,
which adaptive execution can split. Cohort sessions without any repeat are found
from a per-visitor aggregate, the greatest repeat id, which Spark combines
map-side. The per-visitor counts and the days to the first repeat are aggregates
over following rows, taken slice by slice, so neither emits pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions import TimeRange, mean_of
from storefront.operators.sequences import aggregate_following, with_following_min

SID = "website_session_id"


def new_session_cohort(
    sessions: DataFrame, window: TimeRange = TimeRange.half_open("2014-01-01", "2014-11-01")
) -> DataFrame:
    """New sessions inside the window."""
    return sessions.filter(window.contains("created_at") & (F.col("is_repeat_session") == 0)).select(
        "user_id", F.col(SID).alias("new_session_id"), F.col("created_at").alias("new_session_created_at")
    )


def _repeats(sessions: DataFrame, window: TimeRange) -> DataFrame:
    return sessions.filter(window.contains("created_at") & (F.col("is_repeat_session") == 1)).select(
        "user_id",
        F.col(SID).alias("repeat_session_id"),
        F.col("created_at").alias("repeat_session_created_at"),
    )


def _matched_pairs(cohort: DataFrame, repeats: DataFrame) -> DataFrame:
    return cohort.join(repeats, "user_id", "inner").filter(
        F.col("repeat_session_id") > F.col("new_session_id")
    )


def repeat_session_pairs(
    sessions: DataFrame, window: TimeRange = TimeRange.half_open("2014-01-01", "2014-11-03")
) -> DataFrame:
    """Each cohort session with each later in-window repeat of its visitor; NULLs if none."""
    cohort = new_session_cohort(sessions, window)
    repeats = _repeats(sessions, window)
    pairs = _matched_pairs(cohort, repeats)
    last_repeat = repeats.groupBy("user_id").agg(F.max("repeat_session_id").alias("last_repeat_id"))
    lone = (
        cohort.join(last_repeat, "user_id", "left")
        .filter(
            F.col("last_repeat_id").isNull() | (F.col("last_repeat_id") <= F.col("new_session_id"))
        )
        .select(
            "user_id",
            "new_session_id",
            "new_session_created_at",
            F.lit(None).cast("bigint").alias("repeat_session_id"),
            F.lit(None).cast("timestamp_ntz").alias("repeat_session_created_at"),
        )
    )
    cols = ["user_id", "new_session_id", "new_session_created_at", "repeat_session_id",
            "repeat_session_created_at"]
    return pairs.select(*cols).unionByName(lone.select(*cols))


def user_repeat_counts(
    sessions: DataFrame, window: TimeRange = TimeRange.half_open("2014-01-01", "2014-11-01")
) -> DataFrame:
    """Per cohort visitor: distinct new sessions and distinct repeats paired with any of them.

    A repeat pairs with some cohort session exactly when its id exceeds the
    visitor's least cohort id, so each repeat is tested once.
    """
    cohort = new_session_cohort(sessions, window)
    users = cohort.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("new_sessions"), F.min("new_session_id").alias("first_new_id")
    )
    repeats = _repeats(sessions, window).select("user_id", "repeat_session_id")
    counted = aggregate_following(
        users.select("user_id", "first_new_id"), "first_new_id", repeats, "user_id", "repeat_session_id",
        F.count(F.lit(1)), F.sum, "repeat_sessions",
    )
    return users.join(counted.drop("first_new_id"), "user_id", "left").select(
        "user_id",
        "new_sessions",
        F.coalesce(F.col("repeat_sessions"), F.lit(0)).cast("bigint").alias("repeat_sessions"),
    )


def repeat_visit_histogram(
    sessions: DataFrame, window: TimeRange = TimeRange.half_open("2014-01-01", "2014-11-01")
) -> DataFrame:
    """Cohort visitors by how many repeat sessions they had, zero included."""
    return (
        user_repeat_counts(sessions, window)
        .groupBy("repeat_sessions")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def days_to_second_session(
    sessions: DataFrame, window: TimeRange = TimeRange.half_open("2014-01-01", "2014-11-03")
) -> DataFrame:
    """Per cohort session with a repeat: calendar days to the earliest repeat time.

    The earliest time among the visitor's in-window repeats with a greater
    session id is a minimum over the rows that follow in id order, found
    without pairing sessions and without sorting a visitor in one task.
    """
    cohort = new_session_cohort(sessions, window)
    repeats = _repeats(sessions, window)
    rows = cohort.select(
        "user_id",
        F.col("new_session_id").alias(SID),
        "new_session_created_at",
        F.lit(None).cast("timestamp_ntz").alias("repeat_session_created_at"),
    ).unionByName(
        repeats.select(
            "user_id",
            F.col("repeat_session_id").alias(SID),
            F.lit(None).cast("timestamp_ntz").alias("new_session_created_at"),
            "repeat_session_created_at",
        )
    )
    first = with_following_min(
        rows, "user_id", SID, "repeat_session_created_at", "second_session_created_at"
    ).filter(F.col("new_session_created_at").isNotNull() & F.col("second_session_created_at").isNotNull())
    return first.select(
        "user_id",
        F.col(SID).alias("new_session_id"),
        F.datediff(
            F.to_date("second_session_created_at"), F.to_date("new_session_created_at")
        ).alias("days_first_to_second_session"),
    )


def time_to_repeat(
    sessions: DataFrame, window: TimeRange = TimeRange.half_open("2014-01-01", "2014-11-03")
) -> DataFrame:
    """One row: mean, least and greatest days from a new session to its first repeat."""
    gaps = days_to_second_session(sessions, window)
    d = F.col("days_first_to_second_session")
    return gaps.agg(
        mean_of(F.sum(d), F.count(d), 4).alias("avg_days_first_to_second"),
        F.min(d).alias("min_days_first_to_second"),
        F.max(d).alias("max_days_first_to_second"),
    )
