"""Exports published as catalog tables: same rows, same reports, replaced when published again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storefront.operators import conversion
from storefront.plans import reports
from storefront.plans.loading import publish_catalog_tables
from storefront.plans.studies import catalog_studies, same_rows
from storefront.sources import TABLE_SCHEMAS, Clickstream, SchemaMismatch
from testdata import data_dir


def test_published_tables_hold_the_exports(spark):
    folder = data_dir("odd")
    for _ in range(2):
        got = {r.table_name: r for r in publish_catalog_tables(spark, folder, "shop_test").collect()}
    assert set(got) == set(TABLE_SCHEMAS)
    files, tables = Clickstream(spark, folder), Clickstream.from_catalog(spark, "shop_test")
    for name, schema in TABLE_SCHEMAS.items():
        a, b = files.table(name), tables.table(name)
        assert got[name].row_count == a.count() and got[name].column_count == len(schema)
        assert tuple(got[name])[3:] == tuple(a.agg(F.min("created_at"), F.max("created_at")).first())
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    reports = [set(conversion.device_conversion(c.sessions, c.orders).collect()) for c in (files, tables)]
    assert reports[0] == reports[1]


def test_a_changed_export_publishes_nothing(spark, scratch_dir):
    for name, schema in TABLE_SCHEMAS.items():
        df = spark.createDataFrame([], schema)
        (df.drop("created_at") if name == "products" else df).write.parquet(f"{scratch_dir}/{name}.parquet")
    with pytest.raises(SchemaMismatch):
        publish_catalog_tables(spark, scratch_dir, "shop_changed")
    assert not spark.catalog.databaseExists("shop_changed")


def test_studies_from_the_catalog_ignore_case(spark, scratch_dir):
    # Made-up spelling: the same exports with the letters of all text in capitals.
    plain = data_dir("odd")
    for name in TABLE_SCHEMAS:
        df = Clickstream(spark, plain).table(name)
        shouted = [F.upper(c).alias(c) if t == "string" else c for c, t in df.dtypes]
        df.select(*shouted).write.parquet(f"{scratch_dir}/{name}.parquet")
    first = {r.report: r for r in catalog_studies(spark, plain, "studies_plain").collect()}
    second = {r.report: r for r in catalog_studies(spark, scratch_dir, "studies_shouted").collect()}
    assert len(first) == len(second) == 22
    for name, row in first.items():
        tables = [spark.table(f"{database}.{name}") for database in ("studies_plain", "studies_shouted")]
        assert row.row_count == second[name].row_count == tables[0].count()
        assert same_rows(*tables), name
    # No filter on text matches capitals; money and sessions per time don't depend on text at all.
    assert second["source_conversion"].case_matters and second["product_pathing"].case_matters
    assert not any(rows[name].case_matters for rows in (first, second) for name in ("monthly_sales", "refund_rates"))
    # Groups that differ only in case fall together, so the plain report has more rows.
    tags = reports.top_traffic_sources(spark, plain)
    assert first["top_traffic_sources"].case_matters == (tags.count() > first["top_traffic_sources"].row_count)


def test_same_rows_counts_repeats(spark):
    one, two = (spark.createDataFrame([(1, None)] * n, "a int, b string") for n in (1, 2))
    assert same_rows(two, two) and not same_rows(one, two) and not same_rows(one.limit(0), one)
