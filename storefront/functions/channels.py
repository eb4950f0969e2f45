"""Marketing channel groups from a session's source, campaign and referrer.

Rules are tried in order and the first match wins; a session that matches no
rule has a NULL channel group. Strings compare byte for byte, so tags that
differ in case or carry blanks match nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChannelRule:
    label: str
    matches: Callable[[], Column]


# The shop's organic search referrers and its paid social source.
SEARCH_REFERERS = ("https://www.findit.example", "https://www.searchly.example")
SOCIAL_SOURCE = "chatterbox"

DEFAULT_CHANNEL_RULES: tuple[ChannelRule, ...] = (
    ChannelRule(
        "organic_search",
        lambda: F.col("utm_source").isNull() & F.col("http_referer").isin(*SEARCH_REFERERS),
    ),
    ChannelRule("paid_nonbrand", lambda: F.col("utm_campaign") == F.lit("nonbrand")),
    ChannelRule("paid_brand", lambda: F.col("utm_campaign") == F.lit("brand")),
    ChannelRule(
        "direct_type_in",
        lambda: F.col("utm_source").isNull() & F.col("http_referer").isNull(),
    ),
    ChannelRule("paid_social", lambda: F.col("utm_source") == F.lit(SOCIAL_SOURCE)),
)


def channel_group(rules: Sequence[ChannelRule] = DEFAULT_CHANNEL_RULES) -> Column:
    """The label of the first rule a row matches, else NULL."""
    expr = None
    for rule in rules:
        cond = rule.matches()
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    return expr if expr is not None else F.lit(None).cast("string")
