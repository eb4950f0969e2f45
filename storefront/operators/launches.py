"""What product launches added to weekly revenue.

What the shop would have earned without a launch is estimated from the weeks before it:
revenue per session follows a straight line there, and the line is carried on over the
weeks after the launch, times the sessions that these weeks had. So neither growing
traffic nor a conversion that was rising anyway counts as lift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Two-sided 95% points of Student's t distribution for 1 to 30 degrees of freedom; 1.96 from then on.
T_95 = (
    12.71, 4.303, 3.182, 2.776, 2.571, 2.447, 2.365, 2.306, 2.262, 2.228, 2.201, 2.179, 2.160, 2.145, 2.131,
    2.120, 2.110, 2.101, 2.093, 2.086, 2.080, 2.074, 2.069, 2.064, 2.060, 2.056, 2.052, 2.048, 2.045, 2.042,
)


def launch_revenue_lift(
    sessions: DataFrame, orders: DataFrame, products: DataFrame, weeks_before: int = 26, weeks_after: int = 8
) -> DataFrame:
    """Per product launched after the first session: revenue in the weeks after it, with and without the launch.

    Weeks are counted from the launch's date. The line is fitted to the ``weeks_before`` weeks before
    it, or to those since the launch before, and carried on for ``weeks_after`` weeks, or up to the
    next launch. ``low_usd`` and ``high_usd`` bound the lift with 95% confidence, from the scatter
    of the weeks before and the uncertainty of the line. Weeks without sessions and weeks that
    the data do not cover whole are left out. With fewer than three weeks before the launch nothing is estimated.
    """
    day = F.to_date("created_at").alias("day")
    daily = (
        sessions.groupBy(day).agg(F.count(F.lit(1)).alias("sessions"))
        .join(orders.groupBy(day).agg(F.sum("price_usd").cast("double").alias("revenue")), "day", "left")
    )
    span = sessions.agg(F.min(F.to_date("created_at")).alias("first_day"), F.max(F.to_date("created_at")).alias("last_day"))
    first_day, last_day = span.first()
    launches = products.groupBy(F.to_date("created_at").alias("launched_on")).agg(
        F.min("product_id").alias("product_id"), F.array_join(F.sort_array(F.collect_list("product_name")), ", ").alias("product_name")
    )
    in_turn = Window.orderBy("launched_on")  # as many rows as there are launch dates
    weeks = F.sequence(F.lit(-weeks_before), F.lit(weeks_after - 1))
    planned = (
        launches.withColumn("_since", F.lag("launched_on").over(in_turn))
        .withColumn("_until", F.lead("launched_on").over(in_turn))
        .filter(F.col("launched_on") > F.lit(first_day))
        .withColumn("week", F.explode(weeks))
        .withColumn("_from", F.expr("date_add(launched_on, week * 7)"))
        .filter((F.col("_from") >= F.coalesce(F.greatest("_since", F.lit(first_day)), F.lit(first_day))))
        .filter(F.date_add("_from", 6) < F.coalesce("_until", F.date_add(F.lit(last_day), 1)))
    )
    weekly = (
        planned.withColumn("day", F.explode(F.sequence("_from", F.date_add("_from", 6))))
        .join(daily, "day")
        .groupBy("product_id", "product_name", "launched_on", F.col("week").cast("double").alias("week"))
        .agg(F.sum("sessions").cast("double").alias("n"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
        .withColumn("rate", F.col("revenue") / F.col("n"))
    )
    before = F.col("week") < 0
    x, y = F.when(before, F.col("week")), F.when(before, F.col("rate"))

    def after(value):
        return F.coalesce(F.sum(F.when(~before, value)), F.lit(0.0))

    fitted = weekly.groupBy("product_id", "product_name", "launched_on").agg(
        F.count(x).alias("base_weeks"), F.count(F.when(~before, F.lit(1))).alias("weeks"),
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("start"), F.avg(x).alias("mean_x"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
        after(F.col("n")).alias("sessions"), after(F.col("revenue")).alias("revenue"),
        after(F.col("n") * F.col("week")).alias("n_week"), after(F.col("n") * F.col("n")).alias("n_squared"),
    ).filter((F.col("base_weeks") > 2) & (F.col("weeks") > 0))
    expected = F.col("start") * F.col("sessions") + F.col("slope") * F.col("n_week")
    scatter = F.greatest(F.col("syy") - F.col("sxy") * F.col("slope"), F.lit(0.0)) / (F.col("base_weeks") - 2)
    # Scatter of the weeks themselves, and errors of the line's height and slope, which all weeks share.
    from_line = F.col("sessions") ** 2 / F.col("base_weeks") + (F.col("n_week") - F.col("mean_x") * F.col("sessions")) ** 2 / F.col("sxx")
    points = F.coalesce(F.get(F.array(*map(F.lit, T_95)), (F.col("base_weeks") - 3).cast("int")), F.lit(1.96))
    return (
        fitted.withColumn("expected", expected)
        .withColumn("lift", F.col("revenue") - F.col("expected"))
        .withColumn("reach", points * F.sqrt(scatter * (F.col("n_squared") + from_line)))
        .select(
            "product_id", "product_name", "launched_on", "base_weeks", "weeks",
            F.round("revenue", 2).alias("revenue_usd"), F.round("expected", 2).alias("expected_usd"),
            F.round("lift", 2).alias("lift_usd"), F.round(F.col("lift") - F.col("reach"), 2).alias("low_usd"),
            F.round(F.col("lift") + F.col("reach"), 2).alias("high_usd"),
        )
    )
