"""Predictive jobs: conversion models, a weekly session forecast and visitor segments.

Features are built with DataFrame aggregates (per session or per visitor)
and the models are Spark ML estimators, so training and scoring are
distributed. Tags and paths are normalised (lower case, blanks and query
strings removed) so that the dirty variants of one page or campaign share a
feature; unseen values fall into an extra category.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions import channel_group, ts_literal, weekday_monday0
from storefront.operators.sequences import aggregate_following, slice_bits_for
from storefront.operators.sessions import distinct_pageviews

SID = "website_session_id"
PID = "website_pageview_id"
URL = "pageview_url"
BILLING_PAGES = ("/billing", "/billing-2")


def normalised_tag(col: str) -> Column:
    return F.coalesce(F.lower(F.trim(F.col(col))), F.lit("(none)"))


def normalised_path(col: str) -> Column:
    """A url path without query string, trailing slash, blanks or capitals."""
    path = F.lower(F.trim(F.regexp_replace(F.col(col), r"\?.*$", "")))
    path = F.regexp_replace(path, r"(.)/+$", "$1")
    return F.coalesce(path, F.lit("(none)"))


def _ordered_sessions(orders: DataFrame) -> DataFrame:
    return orders.select(SID).distinct().withColumn("label", F.lit(1.0))


def _categorical_pipeline(categorical: Sequence[str], numeric: Sequence[str], extra: Sequence[str] = ()):
    indexed, encoded = [f"{c}_ix" for c in categorical], [f"{c}_oh" for c in categorical]
    stages = [
        StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
    ]
    stages.append(VectorAssembler(inputCols=[*encoded, *numeric, *extra], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100))
    return stages


def _split_and_score(data: DataFrame, stages, cutoff: str, train_days: int | None) -> DataFrame:
    cut = ts_literal(cutoff)
    train = data.filter(F.col("created_at") < cut)
    if train_days is not None:
        start = (dt.date.fromisoformat(cutoff[:10]) - dt.timedelta(days=train_days)).isoformat()
        train = train.filter(F.col("created_at") >= ts_literal(start))
    # Every stage reads the training rows, whose features take several joins.
    train = train.persist()
    model = Pipeline(stages=stages).fit(train)
    train.unpersist()
    scored = model.transform(data.filter(F.col("created_at") >= cut))
    return scored.select(SID, vector_to_array("probability")[1].alias("p_order"))


def session_start_conversion_model(
    sessions: DataFrame,
    pageviews: DataFrame,
    orders: DataFrame,
    cutoff: str = "2014-06-01",
    train_days: int | None = 365,
) -> DataFrame:
    """Probability that a session orders, from what is known when it starts.

    Trained on the ``train_days`` before ``cutoff``, the most representative
    recent history; every session from ``cutoff`` on is scored.
    """
    landing = distinct_pageviews(pageviews).groupBy(SID).agg(
        F.min(F.struct(F.col(PID), F.col(URL))).alias("landing")
    )
    data = (
        sessions.join(landing, SID, "left")
        .join(_ordered_sessions(orders), SID, "left")
        .select(
            SID,
            "created_at",
            F.coalesce(F.col("label"), F.lit(0.0)).alias("label"),
            normalised_tag("device_type").alias("device"),
            normalised_tag("utm_source").alias("source"),
            normalised_tag("utm_campaign").alias("campaign"),
            normalised_path("http_referer").alias("referer"),
            F.col("is_repeat_session").cast("string").alias("repeat"),
            F.hour("created_at").cast("string").alias("hour"),
            weekday_monday0("created_at").cast("string").alias("weekday"),
            normalised_path(f"landing.{URL}").alias("landing_url"),
        )
    )
    stages = _categorical_pipeline(
        ["device", "source", "campaign", "referer", "repeat", "hour", "weekday", "landing_url"], []
    )
    return _split_and_score(data, stages, cutoff, train_days)


def checkout_completion_model(
    sessions: DataFrame,
    pageviews: DataFrame,
    orders: DataFrame,
    cutoff: str = "2014-06-01",
    train_days: int | None = None,
) -> DataFrame:
    """Probability that a session orders, from its pages before it first reaches billing.

    Only pageviews with an id below the session's first billing view count
    (all of them if it has none); billing and confirmation pages are never
    features. Sessions without pageviews are not scored.
    """
    pv = distinct_pageviews(pageviews).select(SID, PID, URL)
    first_billing = (
        pv.filter(F.col(URL).isin(*BILLING_PAGES)).groupBy(SID).agg(F.min(PID).alias("billing_id"))
    )
    # A path was seen before billing if its first view was, so one row per session and path is enough.
    path_views = (
        pv.groupBy(SID, normalised_path(URL).alias("path"))
        .agg(F.min(PID).alias("first_id"), F.count(F.lit(1)).alias("views"))
    )
    # Going backwards through the ids, the pages before billing follow it.
    pages_before = aggregate_following(
        first_billing.select(SID, (-F.col("billing_id")).alias("back_from")), "back_from",
        pv.select(SID, (-F.col(PID)).alias("back_id")), SID, "back_id", F.count(F.lit(1)), F.sum, "pages_before",
        slice_bits_for(pageviews, PID),
    )
    before = (
        path_views.join(first_billing, SID, "left")
        .join(pages_before.drop("back_from"), SID, "left")
        .filter(F.col("billing_id").isNull() | (F.col("first_id") < F.col("billing_id")))
    )
    per_session = before.groupBy(SID).agg(
        F.coalesce(F.max("pages_before"), F.sum("views")).alias("pages_before_billing"),
        # Distinct normalised paths of one session: bounded by the site's pages.
        F.collect_set(
            F.when(~F.col("path").startswith("/billing") & ~F.col("path").startswith("/thank-you"), F.col("path"))
        ).alias("paths"),
        F.min(F.struct(F.col("first_id"), F.col("path"))).alias("landing"),
    )
    # A session whose first pageview is a billing page has no earlier pages:
    # it is still scored, with zero pages and no path flags.
    with_pageviews = pv.select(SID).distinct()
    data = (
        sessions.join(with_pageviews, SID, "left_semi")
        .join(per_session, SID, "left")
        .join(_ordered_sessions(orders), SID, "left")
        .select(
            SID,
            "created_at",
            F.coalesce(F.col("label"), F.lit(0.0)).alias("label"),
            normalised_tag("device_type").alias("device"),
            normalised_tag("utm_source").alias("source"),
            normalised_tag("utm_campaign").alias("campaign"),
            F.col("is_repeat_session").cast("string").alias("repeat"),
            F.coalesce(F.col("landing.path"), F.lit("(none)")).alias("landing_url"),
            F.log1p(F.coalesce(F.col("pages_before_billing"), F.lit(0)).cast("double")).alias("log_pages"),
            F.coalesce(F.col("paths"), F.array().cast("array<string>")).alias("paths"),
        )
    )
    stages = [CountVectorizer(inputCol="paths", outputCol="path_flags", binary=True, minDF=1.0, vocabSize=2**31 - 1)]
    stages += _categorical_pipeline(
        ["device", "source", "campaign", "repeat", "landing_url"], ["log_pages"], ["path_flags"]
    )
    return _split_and_score(data, stages, cutoff, train_days)


def weekly_sessions_forecast(
    sessions: DataFrame, first_week: str = "2014-09-07", weeks: int = 8, base_weeks: int = 8
) -> DataFrame:
    """Sessions forecast for ``weeks`` Sunday-to-Saturday weeks from ``first_week``.

    Seasonal naive with growth: each week's forecast is the same week a year
    (52 weeks) earlier, scaled by the ratio of the last ``base_weeks`` weeks
    of history to the same weeks a year before them. Weeks without a
    year-earlier count fall back to the recent weekly mean. Only sessions
    before ``first_week`` are read.
    """
    spark = sessions.sparkSession
    start = dt.date.fromisoformat(first_week)
    history = sessions.filter(F.col("created_at") < ts_literal(first_week))
    day = F.to_date("created_at")
    weekly = history.groupBy(F.date_sub(day, F.dayofweek(day) - 1).alias("week_start")).agg(
        F.count(F.lit(1)).cast("double").alias("n")
    )
    base_lo = start - dt.timedelta(weeks=base_weeks)

    def window_total(lo: dt.date, hi: dt.date) -> Column:
        inside = (F.col("week_start") >= F.lit(lo)) & (F.col("week_start") < F.lit(hi))
        return F.sum(F.when(inside, F.col("n")))

    year = dt.timedelta(weeks=52)
    recent, year_before = weekly.agg(
        window_total(base_lo, start), window_total(base_lo - year, start - year)
    ).first()
    recent_mean = (recent or 0.0) / base_weeks
    growth = recent / year_before if recent and year_before else 1.0
    targets = spark.range(weeks).select(
        F.date_add(F.lit(start), (F.col("id") * 7).cast("int")).alias("week_start")
    )
    last_year = weekly.select(
        F.date_add(F.col("week_start"), 364).alias("week_start"), F.col("n").alias("last_year")
    )
    out = targets.join(last_year, "week_start", "left")
    forecast = F.coalesce(F.col("last_year") * F.lit(growth), F.lit(recent_mean))
    return out.select("week_start", F.greatest(forecast, F.lit(0.0)).alias("forecast_sessions"))


def visitor_features(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per visitor: visits, channel and device mix, orders and spend."""
    visits = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct(F.coalesce(channel_group(), F.lit("unknown"))).alias("channels"),
        F.avg((F.col("device_type") == "mobile").cast("double")).alias("mobile_share"),
        F.avg(F.col("utm_source").isNotNull().cast("double")).alias("paid_share"),
    )
    spend = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price_usd").cast("double").alias("spend_usd")
    )
    return visits.join(spend, "user_id", "left").select(
        "user_id",
        "sessions",
        "channels",
        F.coalesce(F.col("mobile_share"), F.lit(0.0)).alias("mobile_share"),
        "paid_share",
        F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.col("spend_usd"), F.lit(0.0)).alias("spend_usd"),
    )


def visitor_segments(sessions: DataFrame, orders: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Visitors clustered by k-means on scaled log visits, channel mix, device mix, orders and spend."""
    feats = visitor_features(sessions, orders)
    logged = feats.select(
        "*",
        F.log1p(F.col("sessions").cast("double")).alias("log_sessions"),
        F.log1p(F.col("orders").cast("double")).alias("log_orders"),
        F.log1p("spend_usd").alias("log_spend"),
        F.col("channels").cast("double").alias("n_channels"),
    )
    cols = ["log_sessions", "n_channels", "mobile_share", "paid_share", "log_orders", "log_spend"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(logged)
    return model.transform(logged).select(
        "user_id", F.col("segment").cast("int").alias("segment"), "sessions", "channels",
        "mobile_share", "paid_share", "orders", "spend_usd",
    )
