"""Yearly statistics, the public extract, record history, departures, drift and the port crosswalk."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlane import jobs
from starlane.plans import corrections, crosswalk, drift, publications, visitors
from starlane.plans.history import ARRIVAL_VERSION_HISTORY_SQL, RecordHistory
from starlane.schemas import ARRIVAL_SCHEMA
from starlane.sources.tables import read_table
from tests.duckdb_compare import assert_matches_sql, normalized

CASES = [
    ("reconstruct_departures", visitors.RECONSTRUCT_DEPARTURES_SQL),
    ("annual_visitor_report", publications.ANNUAL_VISITOR_REPORT_SQL),
    ("public_arrivals_extract", publications.PUBLIC_ARRIVALS_EXTRACT_SQL),
    ("delivery_drift_report", drift.DELIVERY_DRIFT_REPORT_SQL),
    ("port_airport_crosswalk", crosswalk.PORT_AIRPORT_CROSSWALK_SQL),
]


def _rows(df) -> list[tuple]:
    return normalized([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, name, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("months", [[(1, 12)], [(7, 12), (1, 6), (5, 9)]])
def test_history_does_not_depend_on_batches(spark, odd_dir, tmp_path, months):
    arrivals = read_table(spark, odd_dir, "arrivals")
    history = RecordHistory(spark, str(tmp_path / "history"), rows_per_bucket=300)
    for first, last in months:
        history.file(arrivals.where(F.col("i94mon").between(first, last)))
    assert_matches_sql(history.current(), ARRIVAL_VERSION_HISTORY_SQL, odd_dir)


def test_history_gives_the_records_of_a_past_day(spark, odd_dir, tmp_path):
    arrivals = read_table(spark, odd_dir, "arrivals")
    history = RecordHistory(spark, str(tmp_path / "history"))
    history.file(arrivals)
    for day in (dt.date(2016, 5, 20), dt.date(2030, 1, 1)):
        filed = corrections.file_date("dtadfile")
        known = arrivals.where(filed.isNull() | (filed <= F.lit(day)))
        assert _rows(history.as_of(day)) == _rows(corrections.current_versions(known))


def test_extract_names_no_small_group(spark):
    states = spark.createDataFrame([("NY", "NEW YORK")], "code string, label string")

    def records(first: int, travellers: int, **traits):
        """Made-up arrivals of different travellers who are alike in all traits."""
        fixed = {"arrdate": 20454, "i94visa": 2, "i94bir": 30, "gender": "F"} | traits
        ids = spark.range(first, first + travellers)
        return ids.select(*[(F.col("id") if f.name in ("cicid", "admnum") else F.lit(fixed.get(f.name)))
                            .cast(f.dataType).alias(f.name) for f in ARRIVAL_SCHEMA])

    # One traveller who comes a hundred times is still one.
    frequent = records(1000, 100, i94res=5, gender="M").withColumn("admnum", F.lit(1.0))
    table = (records(0, 10, i94res=1, i94addr="NY").union(records(20, 9, i94res=2, i94addr="NY"))
             .union(records(40, 1, i94res=2)).union(records(60, 9, i94res=3)).union(records(80, 1, i94res=4))
             .union(frequent))
    extract = publications.public_arrivals_extract(table, states)
    found = {(r["level"], r["i94res"], r["state_code"], r["gender"]): r["records"] for r in extract.collect()}
    assert found == {(0, 1, "NY", "F"): 10, (1, 2, None, "F"): 10, (2, None, None, "F"): 10, (3, None, None, None): 100}


def test_drift_of_empty_and_odd_values(spark):
    # Made-up rows: numbers of different types, NaN, both zeros, and text that differs in case and blanks.
    before = spark.createDataFrame([(1, "a"), (2, ""), (0, None), (0, "a ")], "n bigint, t string")
    now = spark.createDataFrame([(1.0, "a"), (float("nan"), "A"), (-0.0, ""), (None, "a")], "n double, t string")
    report = {r[0]: tuple(r)[1:] for r in drift.delivery_drift(before, now).collect()}
    assert report == {"n": (0.0, 0.5, 3, 2, 0, 0.0, 1, 0.5), "t": (0.25, 0.0, 3, 3, 1, 0.25, 1, 0.5)}
    empty = {r[0]: tuple(r)[1:] for r in drift.delivery_drift(before.limit(0), now).collect()}
    assert empty["t"] == (None, 0.0, 0, 3, 3, 1.0, 0, None)
    nothing = drift.delivery_drift(before.limit(0), now.limit(0)).collect()
    assert [tuple(r)[1:] for r in nothing] == [(None, None, 0, 0, 0, None, 0, None)] * 2


def test_places_in_port_labels(spark):
    labels = ["ASPEN, CO #ARPT", "LA PLATA - DURANGO, CO", "NO COMMA", "A, B, NY", "OPEN,"]
    places = crosswalk.port_places(spark.createDataFrame(enumerate(labels), "code int, label string")).collect()
    assert {tuple(p) for p in places} == {
        (0, "US-CO", "aspen"), (1, "US-CO", "la plata - durango"), (1, "US-CO", "la plata"), (1, "US-CO", "durango"),
        (3, "US-NY", "a, b")}
