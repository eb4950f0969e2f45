"""Column expressions shared by the reports."""

from storefront.functions.channels import DEFAULT_CHANNEL_RULES, ChannelRule, channel_group
from storefront.functions.numbers import count_ratio, mean_of, money_ratio, pct
from storefront.functions.timeparts import (
    TimeRange,
    hour_start,
    month_key,
    period_label,
    sunday_week,
    ts_literal,
    weekday_monday0,
)

__all__ = [
    "DEFAULT_CHANNEL_RULES",
    "ChannelRule",
    "TimeRange",
    "channel_group",
    "hour_start",
    "month_key",
    "count_ratio",
    "mean_of",
    "money_ratio",
    "pct",
    "period_label",
    "sunday_week",
    "ts_literal",
    "weekday_monday0",
]
