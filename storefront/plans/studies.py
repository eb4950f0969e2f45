"""End-to-end studies: run a family of reports, write each as a table, then a manifest.

A study writes each report's rows as a Parquet table named after the report
under ``output_dir``, replacing any earlier run. The manifest (report name and
rows written) is emptied first and written last, so every table that it lists is
complete. Row counts are read from the written tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.plans import reports
from storefront.plans.loading import publish_catalog_tables
from storefront.plans.storage import output_path, replace_catalog_table, replace_table
from storefront.sources import Clickstream, lower_case

Report = Callable[[SparkSession, str], DataFrame]

TRAFFIC_REPORTS: dict[str, Report] = {
    "top_traffic_sources": reports.top_traffic_sources,
    "source_conversion": reports.source_conversion,
    "weekly_source_trend": reports.weekly_source_trend,
    "device_conversion": reports.device_conversion,
    "weekly_device_trend": reports.weekly_device_trend,
}
SEASONALITY_REPORTS: dict[str, Report] = {
    "monthly_seasonality": reports.monthly_seasonality,
    "weekly_seasonality": reports.weekly_seasonality,
    "hour_weekday_profile": reports.hour_weekday_profile,
}
PRODUCT_REPORTS: dict[str, Report] = {
    "monthly_sales": reports.monthly_sales,
    "product_launch_trend": reports.product_launch_trend,
    "product_pathing": reports.product_pathing,
    "funnel_counts": reports.funnel_counts,
    "funnel_click_rates": reports.funnel_click_rates,
    "cross_sell_detail": reports.cross_sell_detail,
    "cross_sell_summary": reports.cross_sell_summary,
    "portfolio_expansion": reports.portfolio_expansion,
    "refund_rates": reports.refund_rates,
}
USER_REPORTS: dict[str, Report] = {
    "repeat_visit_histogram": reports.repeat_visit_histogram,
    "time_to_repeat": reports.time_to_repeat,
    "new_vs_repeat_by_source": reports.new_vs_repeat_by_source,
    "new_vs_repeat_by_channel": reports.new_vs_repeat_by_channel,
    "new_vs_repeat_conversion": reports.new_vs_repeat_conversion,
}

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("report", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def run_study(
    spark: SparkSession, source_dir: str, output_dir: str, study: dict[str, Report]
) -> DataFrame:
    """Write every report of ``study`` under ``output_dir``, then the manifest; return the manifest."""
    # An earlier manifest must not vouch for tables that are being replaced.
    replace_table(spark.createDataFrame([], MANIFEST_SCHEMA), f"{output_dir}/_manifest")
    counts = []
    for name, report in study.items():
        written = replace_table(report(spark, source_dir), f"{output_dir}/{name}")
        counts.append((name, written.count()))
    manifest = spark.createDataFrame(counts, MANIFEST_SCHEMA).coalesce(1)
    return replace_table(manifest, f"{output_dir}/_manifest")


def traffic_source_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five traffic-source reports, written under the shared folder."""
    return run_study(spark, source_dir, output_path(spark, "traffic_source_analysis"), TRAFFIC_REPORTS)


def seasonality_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three seasonality reports, written under the shared folder."""
    return run_study(spark, source_dir, output_path(spark, "seasonality_analysis"), SEASONALITY_REPORTS)


def product_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine product reports, written under the shared folder."""
    return run_study(spark, source_dir, output_path(spark, "product_analysis"), PRODUCT_REPORTS)


def user_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five repeat-visitor reports, written under the shared folder."""
    return run_study(spark, source_dir, output_path(spark, "user_analysis"), USER_REPORTS)


CASE_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("case_matters", T.BooleanType()),
    ]
)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often, in any order."""
    sides = a.withColumn("_side", F.lit(1)).union(b.withColumn("_side", F.lit(-1)))
    return sides.groupBy(*a.columns).agg(F.sum("_side").alias("_more")).filter("_more <> 0").isEmpty()


def catalog_studies(spark: SparkSession, source_dir: str, database: str = "storefront") -> DataFrame:
    """All reports of the four studies from catalog tables, written to the same database with letter case ignored.

    The exports are published first. Each report then reads them by name with their text in
    lower case, as a database that ignores case would compare it, and becomes a table
    named after it; a rerun replaces the tables. ``case_matters`` tells whether the report would
    give other rows if case counted, apart from the case of the rows' own text.
    """
    publish_catalog_tables(spark, source_dir, database)
    exports = Clickstream.from_catalog(spark, database)
    any_case = exports.ignoring_case()
    rows = []
    for name, report in (TRAFFIC_REPORTS | SEASONALITY_REPORTS | PRODUCT_REPORTS | USER_REPORTS).items():
        written = replace_catalog_table(report(spark, any_case), database, name)
        strict = lower_case(report(spark, exports))
        rows.append((name, written.count(), not same_rows(lower_case(written), strict)))
    return spark.createDataFrame(rows, CASE_SCHEMA)
