"""Test-data folders and the local Spark session used by the tests.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and the odd
copy comes from the environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

TABLES = (
    "website_sessions",
    "website_pageviews",
    "web_orders",
    "order_items",
    "order_item_refunds",
    "products",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_session() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="storefront-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("storefront-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    return session
