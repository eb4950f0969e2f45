"""Declared schemas of the six storefront exports and a loader for them.

Each export is one Parquet dataset named after its table. Reading checks the
file's columns and types against the declared schema, so a changed export
fails loudly instead of producing plausible but wrong numbers.
"""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LONG, _INT, _STR = T.LongType(), T.IntegerType(), T.StringType()
_TS, _MONEY = T.TimestampNTZType(), T.DecimalType(12, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Column names and Spark types of the six exports, in file order.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "website_sessions": _schema(
        ("website_session_id", _LONG), ("created_at", _TS), ("user_id", _LONG),
        ("is_repeat_session", _INT), ("utm_source", _STR), ("utm_campaign", _STR),
        ("utm_content", _STR), ("device_type", _STR), ("http_referer", _STR),
    ),
    "website_pageviews": _schema(
        ("website_pageview_id", _LONG), ("created_at", _TS),
        ("website_session_id", _LONG), ("pageview_url", _STR),
    ),
    "web_orders": _schema(
        ("order_id", _LONG), ("created_at", _TS), ("website_session_id", _LONG),
        ("user_id", _LONG), ("primary_product_id", _INT), ("items_purchased", _INT),
        ("price_usd", _MONEY), ("cogs_usd", _MONEY),
    ),
    "order_items": _schema(
        ("order_item_id", _LONG), ("created_at", _TS), ("order_id", _LONG),
        ("product_id", _INT), ("is_primary_item", _INT), ("price_usd", _MONEY),
        ("cogs_usd", _MONEY),
    ),
    "order_item_refunds": _schema(
        ("order_item_refund_id", _LONG), ("created_at", _TS), ("order_item_id", _LONG),
        ("order_id", _LONG), ("refund_amount_usd", _MONEY),
    ),
    "products": _schema(
        ("product_id", _INT), ("created_at", _TS), ("product_name", _STR),
        ("page_url", _STR), ("price_usd", _MONEY), ("cogs_usd", _MONEY),
    ),
}


class SchemaMismatch(ValueError):
    """An export's columns or types differ from its declared schema."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` unchanged if its columns and types match table ``name``."""
    want = [(f.name, f.dataType) for f in TABLE_SCHEMAS[name].fields]
    got = [(f.name, f.dataType) for f in df.schema.fields]
    if want != got:
        raise SchemaMismatch(
            f"{name}: expected {[(n, t.simpleString()) for n, t in want]}, "
            f"found {[(n, t.simpleString()) for n, t in got]}"
        )
    return df


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read export ``name`` from ``source_dir`` and verify its schema."""
    return check_schema(spark.read.parquet(table_path(source_dir, name)), name)


def read_catalog_table(spark: SparkSession, schema: str, name: str) -> DataFrame:
    """Read export ``name`` from a schema of Spark's catalog and verify its columns and types."""
    return check_schema(spark.table(f"{schema}.{name}"), name)


def lower_case(df: DataFrame) -> DataFrame:
    """``df`` with the text of its string columns in lower case."""
    return df.select(*[F.lower(f.name).alias(f.name) if f.dataType == _STR else f.name for f in df.schema])


class Clickstream:
    """The six exports of one source folder, each read on first use.

    ``Clickstream.from_catalog(spark, schema)`` reads catalog tables of the same names instead.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.table = partial(read_table, spark, source_dir)

    @classmethod
    def from_catalog(cls, spark: SparkSession, schema: str) -> Clickstream:
        exports = cls(spark, "")
        exports.table = partial(read_catalog_table, spark, schema)
        return exports

    def ignoring_case(self) -> Clickstream:
        """The same exports with all text in lower case, so that 'Findit' equals 'findit' in every report."""
        exports = Clickstream.__new__(Clickstream)
        exports.table = lambda name: lower_case(self.table(name))
        return exports

    @cached_property
    def sessions(self) -> DataFrame:
        return self.table("website_sessions")

    @cached_property
    def pageviews(self) -> DataFrame:
        return self.table("website_pageviews")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("web_orders")

    @cached_property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def refunds(self) -> DataFrame:
        return self.table("order_item_refunds")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")
