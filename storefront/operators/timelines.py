"""Pageviews in the time order of their session, without putting a session in one task.

Rows logged late make time order differ from id order, so sessions can't be cut by ids
here. Instead all rows are dealt out in stretches of the order (session, time, id), about
equally long whatever a session's share of them. A session that runs over several
stretches carries its position, count or last time from one to the next. Each stretch has
at most one session that began before it and one that goes on after it, so what is
carried is never more than two rows per stretch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from storefront.operators.sequences import parts_for
from storefront.plans.storage import shared_dir

SID = "website_session_id"
PID = "website_pageview_id"
_STRETCH = "_stretch"


def _along() -> WindowSpec:
    """A session's stretches, one behind the other."""
    return Window.partitionBy(SID).orderBy(_STRETCH)


def _before() -> WindowSpec:
    return _along().rowsBetween(Window.unboundedPreceding, -1)


def _inside() -> WindowSpec:
    """A session's pageviews within one stretch, in order."""
    return Window.partitionBy(_STRETCH, SID).orderBy("created_at", PID)


def ordered_pageviews(pageviews: DataFrame) -> DataFrame:
    """Each pageview once, with the number of its stretch.

    The stretches are kept in the checkpoint folder: drawn anew, they could differ.
    """
    shared_dir(pageviews.sparkSession)
    parts = parts_for(pageviews)
    dealt = pageviews.repartitionByRange(parts, SID, "created_at", PID).withColumn(_STRETCH, F.spark_partition_id())
    # Copies are equal in every column, so they share a stretch.
    return dealt.checkpoint().repartition(parts, _STRETCH, SID).distinct()


def _carried(views: DataFrame, summary: Mapping[str, Column], columns: Mapping[str, Column]) -> DataFrame:
    """Add ``columns``, computed per session over the ``summary`` rows of its stretches; NULL in most sessions."""
    ends = views.groupBy(_STRETCH).agg(F.array(F.min(SID), F.max(SID)).alias("_ends"))
    ends = ends.select(_STRETCH, F.explode(F.array_distinct("_ends")).alias(SID))
    stretches = (
        views.join(F.broadcast(ends), [_STRETCH, SID])
        .groupBy(_STRETCH, SID).agg(*[value.alias(name) for name, value in summary.items()])
        .select(_STRETCH, SID, *[value.alias(name) for name, value in columns.items()])
    )
    return views.join(F.broadcast(stretches), [_STRETCH, SID], "left")


def _seconds(later: Column, earlier: Column) -> Column:
    """Seconds between two wall-clock times, with fractions."""
    return (later - earlier).cast("interval second").cast("decimal(20,6)").cast("double")


def pageview_timeline(pageviews: DataFrame) -> DataFrame:
    """Every pageview with its place in its session and the seconds until the session's next one.

    Sorted by session and place over the whole result. Equal times are ordered by id.
    """
    views = _carried(
        ordered_pageviews(pageviews),
        {"_rows": F.count(F.lit(1)), "_first_at": F.min("created_at")},
        {"_rows_before": F.sum("_rows").over(_before()), "_first_after": F.lead("_first_at").over(_along())},
    )
    next_at = F.coalesce(F.lead("created_at").over(_inside()), F.col("_first_after"))
    place = F.row_number().over(_inside()) + F.coalesce("_rows_before", F.lit(0))
    timeline = views.withColumn("view_number", place.cast("bigint")).withColumn("_next_at", next_at).select(
        SID, "view_number", PID, "created_at", "pageview_url",
        _seconds(F.col("_next_at"), F.col("created_at")).alias("seconds_to_next"),
    )
    # As orderBy does, but into partitions whose number grows with the rows.
    return timeline.repartitionByRange(parts_for(pageviews), SID, "view_number").sortWithinPartitions(SID, "view_number")


def inactivity_visits(pageviews: DataFrame, pause_seconds: int = 30 * 60) -> DataFrame:
    """Sessions cut into visits wherever more than ``pause_seconds`` pass between two pageviews.

    One row per visit, numbered in time order within its session, with its first and last
    time and url and its distinct pageviews.
    """
    views = _carried(
        ordered_pageviews(pageviews),
        {"_last_at": F.max("created_at")},
        {"_last_before": F.lag("_last_at").over(_along())},
    )
    previous = F.coalesce(F.lag("created_at").over(_inside()), F.col("_last_before"))
    starts = previous.isNull() | (_seconds(F.col("created_at"), previous) > pause_seconds)
    views = _carried(
        views.withColumn("_starts", starts.cast("int")).drop("_last_before"),
        {"_visits": F.sum("_starts")},
        {"_visits_before": F.sum("_visits").over(_before())},
    )
    number = F.sum("_starts").over(_inside()) + F.coalesce("_visits_before", F.lit(0))
    view = F.struct("created_at", PID, "pageview_url")
    return (
        views.withColumn("visit_number", number.cast("bigint"))
        .groupBy(SID, "visit_number")
        .agg(F.min(view).alias("first"), F.max(view).alias("last"), F.count(F.lit(1)).alias("pageviews"))
        .select(
            SID, "visit_number", F.col("first.created_at").alias("started_at"),
            F.col("last.created_at").alias("ended_at"), "pageviews",
            F.col("first.pageview_url").alias("landing_url"), F.col("last.pageview_url").alias("exit_url"),
        )
    )
