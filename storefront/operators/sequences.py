"""What follows a row within its group, without putting a group in one task.

A window ``partitionBy(group).orderBy(order)`` or a join on the group sends all
rows of a group to a single task, so one session or visitor holding a large share
of the rows would stall the job. Here ``order`` is a rising id, and each group is
cut into slices of ``2 ** slice_bits`` ids. Rows are compared inside their slice
only; the group's other slices count through one summary row each. Ids may have wide gaps
(ids made from the clock do), so the slices' length is taken from the ids themselves: too
short ones would hold one row each, and the summary would be as long as the group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices in the range of ids that holds the middle half of the rows.
_MIDDLE_SLICES = 512
_SLICE = "_slice"
# Bits in which anchored groups are marked. However many groups there are, the marks take half a million rows at most.
_MARK_BITS = 25


def slice_bits_for(rows: DataFrame, order: str) -> int:
    """Bits of a slice with which ``rows`` fall into one or two thousand slices, whatever gaps their ids have.

    Half of the rows set the length, so a few stray ids don't matter. Reads one column.
    """
    quarters = rows.agg(F.percentile_approx(order, [0.25, 0.75], 100)).first()[0]
    return max((quarters[1] - quarters[0]) // _MIDDLE_SLICES, 1).bit_length() - 1 if quarters else 0


def _sliced(df: DataFrame, order: str, slice_bits: int | None) -> DataFrame:
    if slice_bits is None:
        slice_bits = slice_bits_for(df, order)
    return df.withColumn(_SLICE, F.shiftright(F.col(order).cast("bigint"), slice_bits))


def parts_for(rows: DataFrame) -> int:
    """Into how many partitions to deal ``rows`` so that none holds more than some 262,144 of them.

    At least as many as the session's shuffles have.
    """
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() >> 18)


def known_keys(parent: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``key``, with ``_known``, to be joined to rows of which many may share one.

    Spark can split such a key's rows only where both sides are exchanged for the join itself.
    Grouping by a second key, which changes no group, makes it exchange this side anew.
    """
    half = F.pmod(F.xxhash64(key), F.lit(2)).alias("_half")
    return parent.groupBy(key, half).agg(F.max(F.lit(True)).alias("_known")).select(key, "_known")


def first_by_key(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """The least ``value`` of each ``key`` as ``name``, to be joined as ``known_keys`` is."""
    half = F.pmod(F.xxhash64(key), F.lit(2)).alias("_half")
    return df.groupBy(key, half).agg(F.min(value).alias(name)).select(key, name)


def of_marked_groups(rows: DataFrame, marked: DataFrame, group: str) -> DataFrame:
    """``rows`` without most of those whose ``group`` is not in ``marked``, dropped where they are read.

    Every group of ``marked`` sets one bit, found by its hash, so no row of these groups is lost and
    a few others stay. The bits are small enough to be sent to every task; the groups may not be.
    """
    place = F.pmod(F.xxhash64(group), F.lit(1 << _MARK_BITS))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    marks = marked.groupBy(word.alias("_word")).agg(F.bit_or(one).alias("_marks"))
    near = rows.withColumn("_word", word).join(F.broadcast(marks), "_word")
    return near.filter(F.bit_get("_marks", bit) == 1).select(*rows.columns)


def with_next(
    df: DataFrame,
    group: str,
    order: str,
    values: Sequence[str],
    prefix: str = "next_",
    slice_bits: int | None = None,
) -> DataFrame:
    """Add ``next_<v>`` for ``order`` and each of ``values``: the group's next row, NULL if last.

    ``group`` and ``order`` must be non-NULL and ``(group, order)`` unique. Where ``df`` is costly
    to compute, take ``slice_bits`` from its source by ``slice_bits_for``.
    """
    carried = [order, *[v for v in values if v != order]]
    row = F.struct(*[F.col(c).alias(c) for c in carried])
    sliced = _sliced(df, order, slice_bits)
    inside = Window.partitionBy(group, _SLICE).orderBy(order)
    slices = Window.partitionBy(group).orderBy(_SLICE)
    # Most groups lie in one slice; only the others have slices that continue.
    after = (
        sliced.groupBy(group, _SLICE)
        .agg(F.min(row).alias("_first"))
        .select(group, _SLICE, F.lead("_first").over(slices).alias("_after"))
        .filter("_after IS NOT NULL")
    )
    found = sliced.withColumn("_inside", F.lead(row).over(inside)).join(after, [group, _SLICE], "left")
    following = F.coalesce("_inside", "_after")
    return found.select(*df.columns, *[following[c].alias(f"{prefix}{c}") for c in carried])


def with_following_min(
    df: DataFrame, group: str, order: str, value: str, name: str, slice_bits: int | None = None
) -> DataFrame:
    """Add ``name``: the least ``value`` among the group's rows with a greater ``order``.

    NULL values are ignored, and the result is NULL when no later row has a value.
    """
    sliced = _sliced(df, order, slice_bits)
    later_rows = Window.partitionBy(group, _SLICE).orderBy(order).rowsBetween(1, Window.unboundedFollowing)
    later_slices = Window.partitionBy(group).orderBy(_SLICE).rowsBetween(1, Window.unboundedFollowing)
    after = (
        sliced.groupBy(group, _SLICE)
        .agg(F.min(value).alias("_least"))
        .select(group, _SLICE, F.min("_least").over(later_slices).alias("_after"))
        .filter("_after IS NOT NULL")
    )
    found = sliced.withColumn("_inside", F.min(value).over(later_rows)).join(after, [group, _SLICE], "left")
    return found.select(*df.columns, F.least("_inside", "_after").alias(name))


def aggregate_following(
    anchors: DataFrame,
    anchor: str,
    rows: DataFrame,
    group: str,
    order: str,
    value: Column,
    merge: Callable[[str], Column],
    name: str,
    slice_bits: int | None = None,
) -> DataFrame:
    """For each row of ``anchors``, aggregate the group's ``rows`` whose ``order`` exceeds ``anchor``.

    ``anchors`` has distinct rows of ``group``, ``anchor`` and further keys. ``value`` is an
    aggregate over ``rows`` and ``merge`` combines its partial results: ``F.min`` for a
    minimum, ``F.sum`` for a count. Anchors that nothing follows are left out.
    """
    keys = anchors.columns
    if slice_bits is None:
        slice_bits = slice_bits_for(rows, order)
    starts = _sliced(anchors, anchor, slice_bits)
    parts = parts_for(rows)
    # Both uses below share this exchange, so its partitions bound what a task sorts.
    sliced = _sliced(of_marked_groups(rows, anchors, group), order, slice_bits).repartition(parts, group, _SLICE)
    inside = (
        starts.join(sliced, [group, _SLICE])
        .filter(F.col(order) > F.col(anchor))
        .groupBy(*keys, _SLICE)
        .agg(value.alias(name))
    )
    whole = sliced.groupBy(group, _SLICE).agg(value.alias(name)).withColumnRenamed(_SLICE, "_later")
    # A row for each group and slice: they grow with the input, so they need as many partitions.
    whole = whole.repartition(parts, group)
    beyond = starts.join(whole, group).filter(F.col("_later") > F.col(_SLICE))
    both = inside.select(*keys, name).unionByName(beyond.select(*keys, name))
    return both.groupBy(*keys).agg(merge(name).alias(name))
