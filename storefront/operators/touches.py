"""Orders credited to the channels of the visitor's sessions that led up to them.

Orders are not paired with sessions. Each order sees running counts of its visitor's
sessions per channel, so the work grows with sessions plus orders, not their product.
As in ``sequences``, a visitor's rows are cut into slices of ids, and earlier slices count
through one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions import channel_group
from storefront.functions.channels import DEFAULT_CHANNEL_RULES
from storefront.operators.sequences import slice_bits_for

SID = "website_session_id"


def order_touch_attribution(
    sessions: DataFrame, orders: DataFrame, rules=DEFAULT_CHANNEL_RULES, slice_bits: int | None = None
) -> DataFrame:
    """Orders and revenue per channel group by first touch, last touch and all touches alike.

    An order's touches are its visitor's sessions up to the order's own, by id. With n touches,
    each earns 1/n of the order in the linear columns. Orders without touches are left out.
    """
    labels = [*dict.fromkeys(rule.label for rule in rules), None]
    names = [f"_n{i}" for i in range(len(labels))]
    if slice_bits is None:
        slice_bits = slice_bits_for(sessions, SID)
    slice_of = F.shiftright(SID, slice_bits).alias("_slice")
    touch = F.struct(SID, channel_group(rules).alias("channel_group"))
    touches = sessions.select("user_id", SID, slice_of, touch.alias("touch"), F.lit(None).cast("decimal(12,2)").alias("price_usd"))
    sold = orders.select("user_id", SID, slice_of, F.lit(None).cast(touches.schema["touch"].dataType).alias("touch"), "price_usd")

    def in_channel(label):
        same = F.col("touch.channel_group").eqNullSafe(F.lit(label)) & F.col("touch").isNotNull()
        return F.sum(same.cast("long"))

    summary = {name: in_channel(label) for name, label in zip(names, labels)}
    summary |= {"_first": F.min("touch"), "_last": F.max("touch")}
    before = Window.partitionBy("user_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    merge = {name: F.sum(name) for name in names} | {"_first": F.min("_first"), "_last": F.max("_last")}
    earlier = (
        touches.groupBy("user_id", "_slice").agg(*[value.alias(name) for name, value in summary.items()])
        .unionByName(sold.select("user_id", "_slice").distinct(), allowMissingColumns=True)
        .groupBy("user_id", "_slice").agg(*[value.alias(name) for name, value in merge.items()])
        .select("user_id", "_slice", *[value.over(before).alias(f"{name}_before") for name, value in merge.items()])
        .filter("_first_before IS NOT NULL")
    )
    # The range frame takes in the session of the order itself.
    up_to = Window.partitionBy("user_id", "_slice").orderBy(SID).rangeBetween(Window.unboundedPreceding, 0)
    seen = (
        touches.unionByName(sold).select("*", *[value.over(up_to).alias(name) for name, value in summary.items()])
        .filter("price_usd IS NOT NULL").join(earlier, ["user_id", "_slice"], "left")
    )
    counts = [F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col(f"{name}_before"), F.lit(0)) for name in names]
    shares = F.array(*[F.struct(F.lit(label).cast("string").alias("channel_group"), n.alias("n")) for label, n in zip(labels, counts)])
    credited = (
        seen.select(
            "price_usd", F.coalesce("_first_before", "_first").alias("first"), F.coalesce("_last", "_last_before").alias("last"),
            sum(counts).alias("touches"), F.explode(shares).alias("share"),
        )
        .filter("share.n > 0")
        .select("*", "share.channel_group", (F.col("share.n") / F.col("touches")).alias("part"))
    )

    def orders_and_money(touch: str) -> list:
        own = F.col(f"{touch}.channel_group").eqNullSafe(F.col("channel_group"))
        money = F.sum(F.when(own, F.col("price_usd")).otherwise(F.lit(0).cast("decimal(12,2)")))
        return [F.sum(own.cast("long")).alias(f"{touch}_touch_orders"), money.cast("decimal(22,2)").alias(f"{touch}_touch_usd")]

    return credited.groupBy("channel_group").agg(
        *orders_and_money("first"), *orders_and_money("last"),
        F.sum("part").alias("linear_orders"), F.sum(F.col("part") * F.col("price_usd").cast("double")).alias("linear_usd"),
    )
