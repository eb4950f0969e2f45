"""Studies write one table per report and a manifest; a rerun replaces, never appends."""

from __future__ import annotations

from collections import Counter

from storefront.plans import studies
from testdata import data_dir


def test_study_rerun_replaces_tables(spark, scratch_dir):
    folder = data_dir("sf0.001")
    first = sorted(tuple(r) for r in studies.run_study(spark, folder, scratch_dir, studies.TRAFFIC_REPORTS).collect())
    again = sorted(tuple(r) for r in studies.run_study(spark, folder, scratch_dir, studies.TRAFFIC_REPORTS).collect())
    assert first == again
    assert [r[0] for r in first] == sorted(studies.TRAFFIC_REPORTS)
    for name, rows in first:
        written = spark.read.parquet(f"{scratch_dir}/{name}")
        assert written.count() == rows
        expected = studies.TRAFFIC_REPORTS[name](spark, folder)
        assert written.columns == expected.columns
        assert Counter(map(tuple, written.collect())) == Counter(map(tuple, expected.collect()))
    assert dict(first)["source_conversion"] == 1


def test_every_study_writes_its_reports(spark, scratch_dir):
    folder = data_dir("sf0.001")
    for study, size in ((studies.SEASONALITY_REPORTS, 3), (studies.PRODUCT_REPORTS, 9), (studies.USER_REPORTS, 5)):
        manifest = studies.run_study(spark, folder, f"{scratch_dir}/{size}", study).collect()
        assert len(manifest) == size
        assert {r.report for r in manifest} == set(study)
        for name, rows in manifest:
            written = spark.read.parquet(f"{scratch_dir}/{size}/{name}")
            assert written.count() == rows
            assert Counter(map(tuple, written.collect())) == Counter(map(tuple, study[name](spark, folder).collect()))
