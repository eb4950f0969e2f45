"""Storefront clickstream analytics on Spark.

Reports over an online shop's sessions, pageviews, orders, order items and
refunds: traffic sources, conversion, seasonality, sales, page paths, funnels,
cross-sell, refunds and repeat visitors, plus loading, streaming and modelling
jobs. Every report is a function from DataFrames to a DataFrame built from
Spark's own operators, so Catalyst plans and distributes all of the work.
"""

__version__ = "0.1.0"
