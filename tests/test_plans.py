"""Physical plans: native expressions only, pruned scans, pushed filters and
broadcast lookups."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from starlane import jobs
from starlane.functions.dates import file_date
from starlane.plans import corrections, tables
from starlane.plans.history import RecordHistory
from starlane.sources.tables import RawTables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_builders_and_reports_stay_in_the_jvm(spark, small_dir):
    for name in ("dim_time", "dim_airport", "dim_population", "arrival_summary", "star_join",
                 "decode_codes", "validate_arrivals", "extract_labels", "value_counts",
                 "stay_length_stats", "temperature_gap_fill", "duplicate_record_report"):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_cleaning_pushes_the_address_filter_and_prunes(spark, small_dir):
    clean = tables.clean_immigration(RawTables(spark, small_dir).arrivals)
    plan = _plan(tables.dim_time(clean))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("IsNotNull(i94addr)" in line for line in pushed)
    assert "ReadSchema: struct<arrdate:double,i94addr:string>" in plan


def test_lookups_are_broadcast_and_fact_is_aggregated_first(spark, small_dir):
    plan = _plan(jobs.arrival_summary(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
    star = _plan(jobs.star_join(spark, small_dir))
    assert "BroadcastHashJoin" in star


def test_reports_combine_on_the_map_side(spark, small_dir):
    for name in ("arrival_summary", "top_ports_by_country", "airline_share_by_port",
                 "arrival_cube", "value_counts", "approx_distinct_countries_per_port",
                 "duplicate_record_report", "stay_length_stats"):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "partial_" in plan, name


def test_history_and_current_records_shuffle_every_row_once(spark, small_dir, tmp_path):
    arrivals = RawTables(spark, small_dir).arrivals
    plan = _plan(corrections.current_versions(arrivals))
    assert plan.count("REPARTITION_BY_NUM") == 1 and "ENSURE_REQUIREMENTS" not in plan
    records = RecordHistory(spark, str(tmp_path / "history"))
    rows = arrivals.withColumn("valid_from", file_date("dtadfile")).withColumn("_bucket", F.lit(0) + F.hash("cicid") % 4)
    plan = _plan(records.settle(rows.repartitionById(4, F.col("_bucket")), "_bucket"))
    assert plan.count("REPARTITION_BY_NUM") == 1 and "ENSURE_REQUIREMENTS" not in plan
