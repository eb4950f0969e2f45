"""Marketing tags in one normal form, and the channel that follows from it.

The plain channel rules compare byte for byte, so a tag with a capital or an outer
blank escapes them. Here tags are brought into normal form first and referrers are
compared by host, so neither spelling nor a query string changes a session's channel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions import channel_group
from storefront.functions.channels import SEARCH_REFERERS, SOCIAL_SOURCE, ChannelRule

SEARCH_HOSTS = tuple(referer.split("://")[1] for referer in SEARCH_REFERERS)

NORMAL_TAG_RULES = (
    ChannelRule("organic_search", lambda: F.col("utm_source").isNull() & F.col("referer_host").isin(*SEARCH_HOSTS)),
    ChannelRule("paid_nonbrand", lambda: F.col("utm_campaign") == "nonbrand"),
    ChannelRule("paid_brand", lambda: F.col("utm_campaign") == "brand"),
    ChannelRule("direct_type_in", lambda: F.col("utm_source").isNull() & F.col("http_referer").isNull()),
    ChannelRule("paid_social", lambda: F.col("utm_source") == SOCIAL_SOURCE),
)


def normal_tag(tag: str) -> Column:
    """A tag in lower case without outer spaces; NULL if nothing is left."""
    return F.nullif(F.trim(F.lower(F.col(tag))), F.lit(""))


def normalized_session_tags(sessions: DataFrame, rules=NORMAL_TAG_RULES) -> DataFrame:
    """Every session's source, campaign and referring host in normal form, with its channel group.

    The host is what follows ``://`` in the referrer, up to a port, path, query or
    fragment; NULL if there is none. One pass over the sessions, without a shuffle.
    """
    tags = sessions.select(
        "website_session_id", *[normal_tag(tag).alias(tag) for tag in ("utm_source", "utm_campaign", "http_referer")]
    )
    host = F.nullif(F.regexp_extract("http_referer", "://([^/?#:]*)", 1), F.lit(""))
    return tags.withColumn("referer_host", host).select(
        "website_session_id", "utm_source", "utm_campaign", "referer_host", channel_group(rules).alias("channel_group")
    )
