"""Models scored on held-out sessions and weeks; segments cover every visitor once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from storefront.operators import models
from storefront.sources import Clickstream
from testdata import data_dir

CUTOFF = "2014-06-01"


@pytest.fixture(scope="module")
def big(spark):
    return Clickstream(spark, data_dir("sf0.1"))


def _labelled(scores, data):
    ordered = data.orders.select("website_session_id").distinct().withColumn("label", F.lit(1.0))
    return scores.join(ordered, "website_session_id", "left").fillna(0.0, ["label"])


def _auc(df):
    return BinaryClassificationEvaluator(rawPredictionCol="p_order", labelCol="label").evaluate(df)


def test_session_start_model_on_later_sessions(big):
    scores = models.session_start_conversion_model(big.sessions, big.pageviews, big.orders, CUTOFF)
    later = big.sessions.filter(F.col("created_at") >= F.lit(CUTOFF).cast("timestamp_ntz"))
    assert scores.count() == later.count()
    df = _labelled(scores, big).cache()
    positives = df.filter("label = 1").count()
    assert positives >= 200
    assert df.filter((F.col("p_order") < 0) | (F.col("p_order") > 1)).count() == 0
    assert _auc(df) >= 0.55
    mean_p, rate = df.agg(F.avg("p_order"), F.avg("label")).first()
    assert abs(mean_p - rate) <= 0.3 * rate


def test_checkout_model_on_later_sessions(big):
    scores = models.checkout_completion_model(big.sessions, big.pageviews, big.orders, CUTOFF)
    with_pv = big.sessions.filter(F.col("created_at") >= F.lit(CUTOFF).cast("timestamp_ntz")).join(
        big.pageviews.select("website_session_id").distinct(), "website_session_id", "left_semi"
    )
    assert scores.count() == with_pv.count()
    df = _labelled(scores, big).cache()
    assert df.filter("label = 1").count() >= 200
    assert _auc(df) >= 0.85


def test_weekly_forecast_error(big):
    forecast = {r.week_start: r.forecast_sessions for r in models.weekly_sessions_forecast(big.sessions).collect()}
    weeks = [dt.date(2014, 9, 7) + dt.timedelta(weeks=i) for i in range(8)]
    assert sorted(forecast) == weeks
    day = F.to_date("created_at")
    actual = {
        r.w: r["count"]
        for r in big.sessions.groupBy(F.date_sub(day, F.dayofweek(day) - 1).alias("w")).count().collect()
    }
    errors = [abs(forecast[w] - actual[w]) / actual[w] for w in weeks]
    assert all(actual[w] >= 500 for w in weeks)
    assert sum(errors) / len(errors) <= 0.15
    assert all(v >= 0 for v in forecast.values())


def test_forecast_ignores_sessions_after_history(big):
    history = big.sessions.filter(F.col("created_at") < F.lit("2014-09-07").cast("timestamp_ntz"))
    a = sorted(models.weekly_sessions_forecast(big.sessions).collect())
    b = sorted(models.weekly_sessions_forecast(history).collect())
    assert a == b


def test_visitor_segments_cover_each_visitor_once(spark):
    data = Clickstream(spark, data_dir("odd"))
    seg = models.visitor_segments(data.sessions, data.orders, k=4)
    users = data.sessions.select("user_id").distinct().count()
    assert seg.count() == users
    assert seg.select("user_id").distinct().count() == users
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(4))
