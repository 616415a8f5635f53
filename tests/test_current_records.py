"""Current records and the dashboard of daily arrivals: small batches, stops on the way, any order."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from starlane import jobs
from starlane.operators.versions import VersionedTable
from starlane.plans import corrections, dashboard
from starlane.plans.arrivals import OVERSTAY_REPORT_SQL
from starlane.sources.tables import read_table
from tests.duckdb_compare import assert_matches_sql, normalized


def _rows(df) -> list[tuple]:
    return normalized([tuple(r) for r in df.collect()])


def test_small_batch_leaves_most_files(spark, small_dir, tmp_path):
    arrivals = read_table(spark, small_dir, "arrivals")
    table = corrections.current_arrivals_table(spark, str(tmp_path / "records"), rows_per_bucket=50)
    table.merge(arrivals)
    before = table.version()
    assert len(before.parts) >= 16
    # A made-up correction: the record is filed again with a later date.
    record = table.current().where("cicid is not null").orderBy("cicid").limit(1)
    table.merge(record.withColumn("dtadfile", F.lit("20991231")))
    after = table.version()
    assert sum(after.parts[part] != before.parts[part] for part in after.parts) == 1
    assert table.current().where("dtadfile = '20991231'").count() == 1 and after.rows == before.rows


def test_stop_during_a_write_loses_nothing(spark, small_dir, tmp_path, monkeypatch):
    arrivals = read_table(spark, small_dir, "arrivals")
    table = corrections.current_arrivals_table(spark, str(tmp_path / "records"), rows_per_bucket=200)
    table.merge(arrivals.where("i94mon <= 6"))
    before = _rows(table.current())

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped before the manifest was switched")

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", stopped)
        with pytest.raises(RuntimeError):
            table.merge(arrivals)
    assert _rows(table.current()) == before
    table.merge(arrivals)
    assert_matches_sql(table.current(), corrections.MERGE_ARRIVAL_CORRECTIONS_SQL, small_dir)


@pytest.mark.parametrize("months", [[(1, 4), (5, 8), (9, 12)], [(9, 12), (1, 12), (9, 12), (2, 3)]])
def test_dashboard_does_not_depend_on_batches(spark, odd_dir, tmp_path, months):
    arrivals = read_table(spark, odd_dir, "arrivals")
    records = corrections.current_arrivals_table(spark, str(tmp_path / "records"), rows_per_bucket=300)
    shown = dashboard.dashboard_table(spark, str(tmp_path / "dashboard"))
    for i, (first, last) in enumerate(months):
        records.merge(arrivals.where(F.col("i94mon").between(first, last)))
        # Some refreshes are left out, as if the job had stopped between its two steps.
        if i % 2 == 0 or i == len(months) - 1:
            dashboard.refresh_dashboard(shown, records)
    result = dashboard.refresh_dashboard(shown, records)
    assert_matches_sql(result, dashboard.DAILY_DASHBOARD_SQL, odd_dir)


def test_dashboard_rewrites_only_touched_days(spark, small_dir, tmp_path):
    arrivals = read_table(spark, small_dir, "arrivals")
    records = corrections.current_arrivals_table(spark, str(tmp_path / "records"))
    shown = dashboard.dashboard_table(spark, str(tmp_path / "dashboard"))
    records.merge(arrivals)
    dashboard.refresh_dashboard(shown, records)
    before = shown.version()
    # A made-up correction moves one traveller's departure by a day.
    record = records.current().where("depdate > arrdate").orderBy("cicid").limit(1)
    records.merge(record.withColumn("depdate", F.col("depdate") + 1).withColumn("dtadfile", F.lit("20991231")))
    dashboard.refresh_dashboard(shown, records)
    after = shown.version()
    assert sum(after.parts[day] != before.parts[day] for day in after.parts) == 1


def test_versioned_table_before_its_first_write(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "none"), dashboard.DASHBOARD_SCHEMA)
    assert table.version().number == 0 and table.read(table.version()).count() == 0


def test_overstays_count_travellers_without_address(spark, small_dir):
    report = jobs.overstay_report(spark, small_dir)
    assert_matches_sql(report, OVERSTAY_REPORT_SQL, small_dir)
    with_address = read_table(spark, small_dir, "arrivals").where("i94addr is not null")
    assert report.agg(F.sum("admitted")).first()[0] > with_address.where("dtaddto rlike '^[0-9]{8}$'").count()


def test_sample_is_the_same_in_a_copied_folder(spark, small_dir, tmp_path):
    shutil.copy(f"{small_dir}/arrivals.parquet", tmp_path / "arrivals.parquet")
    sample = _rows(jobs.sample_arrivals_by_visa(spark, small_dir))
    assert sample and sample == _rows(jobs.sample_arrivals_by_visa(spark, str(tmp_path)))
