"""Profiling, checks and load validation on small rows built here."""

from __future__ import annotations

import pytest

from starlane import jobs, schemas
from starlane.operators.profile import profile_completeness, repeat_histogram
from starlane.session import OPEN_FILES_KEY, lean_writes


def test_completeness_counts_nan_and_null_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), ""), (None, None)], "x double, t string")
    got = {r["column_name"]: (r["present"], r["total"]) for r in profile_completeness(df).collect()}
    assert got == {"x": (1, 3), "t": (2, 3)}


def test_repeat_histogram_ignores_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "city string")
    got = sorted(tuple(r) for r in repeat_histogram(df, "city").collect())
    assert got == [(1, 2), (2, 1)]


def test_airport_rows_refused_with_reasons(spark):
    cols = ", ".join(f"{n} {t}" for n, t in schemas.AIRPORT.columns)
    rows = [("ABC", "Fine Field", "small_airport", 10.0, "US", "US-NY", "Town", None, None,
             "-70.1, 40.2"),
            ("ABCDEFG", "Long Code", "small_airport", None, "US", "US-NY", None, None, None,
             "-70.1, 40.2"),
            ("XYZ", "N" * 256, "large_airport", None, "US", "US-CA", "City", None, None, None)]
    wh = jobs.new_warehouse(spark)
    result = wh.load_dimension(schemas.AIRPORT, spark.createDataFrame(rows, cols))
    refused = {r["iata_code"]: r["reasons"] for r in result.refused.collect()}
    assert refused == {"ABCDEFG": ["length:iata_code", "null:municipality"],
                       "XYZ": ["length:name", "null:coordinates"]}
    assert [r["iata_code"] for r in wh.table(schemas.AIRPORT).collect()] == ["ABC"]


def test_overlapping_writes_leave_the_settings_as_they_were(spark):
    before = spark.conf.get(OPEN_FILES_KEY)
    first, second = lean_writes(spark), lean_writes(spark)
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(OPEN_FILES_KEY) != before
    second.__exit__(None, None, None)
    assert spark.conf.get(OPEN_FILES_KEY) == before
