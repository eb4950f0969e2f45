"""Page-move models against dense brute-force solutions, and the successor operator."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storefront.functions import channel_group
from storefront.operators import sequences
from storefront.sources import Clickstream
from testdata import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return Clickstream(spark, data_dir("odd"))


def _sessions_in_order(pageviews):
    rows = (
        pageviews.filter(F.col("pageview_url").isNotNull())
        .dropDuplicates(["website_pageview_id"])
        .select("website_session_id", "website_pageview_id", "pageview_url")
        .collect()
    )
    by_session = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        by_session[r[0]].append(r[2])
    return by_session


def test_with_next_equals_window_lead(spark, odd):
    pv = odd.pageviews.dropDuplicates(["website_pageview_id"])
    got = sequences.with_next(pv, "website_session_id", "website_pageview_id", ["pageview_url"], slice_bits=5)
    w = Window.partitionBy("website_session_id").orderBy("website_pageview_id")
    want = pv.select(
        "*",
        F.lead("website_pageview_id").over(w).alias("next_website_pageview_id"),
        F.lead("pageview_url").over(w).alias("next_pageview_url"),
    )
    cols = want.columns
    assert Counter(map(tuple, got.select(*cols).collect())) == Counter(map(tuple, want.collect()))


@pytest.mark.parametrize("slice_bits", [0, 2, 7, 20])
def test_with_next_any_slice_length(spark, odd, slice_bits):
    pv = odd.pageviews.dropDuplicates(["website_pageview_id"]).select(
        "website_session_id", "website_pageview_id", "created_at"
    )
    got = sequences.with_next(pv, "website_session_id", "website_pageview_id", ["created_at"],
                              slice_bits=slice_bits)
    w = Window.partitionBy("website_session_id").orderBy("website_pageview_id")
    want = pv.select("*", F.lead("website_pageview_id").over(w).alias("next_website_pageview_id"),
                     F.lead("created_at").over(w).alias("next_created_at"))
    cols = want.columns
    assert Counter(map(tuple, got.select(*cols).collect())) == Counter(map(tuple, want.collect()))


def test_with_next_splits_a_hot_group_correctly(spark):
    # Made-up rows: group 0 holds most of them, as a monitoring visitor would.
    rows = [(0, i * 3, f"v{i}") for i in range(3000)] + [(g, i, f"w{g}{i}") for g in range(1, 40) for i in range(5)]
    df = spark.createDataFrame(rows, "g BIGINT, o BIGINT, v STRING")
    got = sequences.with_next(df, "g", "o", ["v"], slice_bits=8)
    w = Window.partitionBy("g").orderBy("o")
    want = df.select("*", F.lead("o").over(w).alias("next_o"), F.lead("v").over(w).alias("next_v"))
    assert Counter(map(tuple, got.select(*want.columns).collect())) == Counter(map(tuple, want.collect()))


@pytest.mark.parametrize("slice_bits", [0, 4, 20])
def test_following_min_equals_brute_force(spark, slice_bits):
    # Made-up rows: group 0 is hot; values are sometimes NULL.
    rows = [(0, i, None if i % 7 == 0 else (i * 37) % 101) for i in range(2000)]
    rows += [(g, i, None if (g + i) % 3 == 0 else (g * 13 + i * 5) % 17) for g in range(1, 30) for i in range(6)]
    df = spark.createDataFrame(rows, "g BIGINT, o BIGINT, v BIGINT")
    got = {(r.g, r.o): r.m for r in sequences.with_following_min(df, "g", "o", "v", "m", slice_bits).collect()}
    by_group = {}
    for g, o, v in rows:
        by_group.setdefault(g, []).append((o, v))
    for g, items in by_group.items():
        items.sort()
        for i, (o, _) in enumerate(items):
            later = [v for _, v in items[i + 1:] if v is not None]
            assert got[(g, o)] == (min(later) if later else None)


@pytest.mark.parametrize("slice_bits", [3, 20])
def test_following_rows_of_a_hot_group_meet_slice_by_slice(spark, slice_bits):
    # Made-up rows: one session holds most of them.
    rows = [(0, i) for i in range(4000)] + [(g, 4000 + g * 3 + i) for g in range(1, 30) for i in range(3)]
    anchors = [(0, 0), (0, 1777), (0, 3999), *[(g, 4000 + g * 3) for g in range(1, 20)], (99, 1)]
    df = spark.createDataFrame(rows, "g BIGINT, o BIGINT").repartition(8)
    starts = spark.createDataFrame(anchors, "g BIGINT, a BIGINT")

    def following(value, merge):
        got = sequences.aggregate_following(starts, "a", df, "g", "o", value, merge, "found", slice_bits)
        return {(r.g, r.a): r.found for r in got.collect()}

    later = {(g, a): [o for h, o in rows if h == g and o > a] for g, a in anchors}
    assert following(F.count(F.lit(1)), F.sum) == {k: len(v) for k, v in later.items() if v}
    assert following(F.min("o"), F.min) == {k: min(v) for k, v in later.items() if v}
    tasks = sequences._sliced(df, "o", slice_bits).repartition(16, "g", "_slice").filter("g = 0")
    spread = tasks.select(F.spark_partition_id()).distinct().count()
    assert spread > 8 if slice_bits == 3 else spread == 1


def test_summaries_of_slices_are_dealt_by_the_number_of_rows(spark, monkeypatch):
    """Nearly every group has one, so the session's setting would put ever more of them into a task."""
    monkeypatch.setattr(sequences, "parts_for", lambda rows: 41)
    df = spark.range(1000).selectExpr("id % 100 AS g", "id AS o")
    starts = df.filter("o < 100").withColumnRenamed("o", "a")
    found = sequences.aggregate_following(starts, "a", df, "g", "o", F.min("o"), F.min, "found", 4)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(g#\d+L, 41\), REPARTITION_BY_NUM", plan), plan
    assert found.filter("found = a + 100").count() == 100


def test_rows_of_other_groups_are_dropped_where_they_are_read(spark):
    """All rows of the marked groups stay, and hardly any others."""
    df = spark.range(200_000).selectExpr("id % 50000 - 100 AS g", "id AS o")
    marked = df.filter("g % 25 = 0").select("g")
    kept = sequences.of_marked_groups(df, marked, "g")
    assert kept.columns == df.columns
    assert kept.filter("g % 25 = 0").count() == 8_000 and kept.count() < 9_000
    assert sequences.of_marked_groups(df, marked.limit(0), "g").isEmpty()


def test_slices_fit_ids_with_wide_gaps(spark):
    """Ids made from the clock: a hot group has few slices, not one for each row, and its next rows are right."""
    df = spark.range(20_000).selectExpr("0L AS g", "id * 1000000007 AS o").repartition(8)
    slices = sequences._sliced(df, "o", None).groupBy("_slice").count()
    assert 500 < slices.count() < 2500 and slices.agg(F.max("count")).first()[0] < 100
    got = sequences.with_next(df, "g", "o", [])
    assert got.filter("next_o = o + 1000000007").count() == 19_999
    assert sequences.slice_bits_for(df.limit(0), "o") == 0
