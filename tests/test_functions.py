"""Date encodings, code parsing and cleaning rules on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from starlane.functions.dates import (admitted_until, epoch_to_date, epoch_to_timestamp,
                                      file_date, iso_weekday, sas_day_to_date, sas_day_to_epoch)
from starlane.functions.text import as_int_code, strip
from starlane.plans import tables
from starlane.schemas import ARRIVAL_SCHEMA

# SAS day, date, start_time, day, ISO week, month, year, ISO weekday.
GOLDEN = [
    (20566, dt.date(2016, 4, 22), 1461283200, 22, 16, 4, 2016, 5),
    (20567, dt.date(2016, 4, 23), 1461369600, 23, 16, 4, 2016, 6),
    (20551, dt.date(2016, 4, 7), 1459987200, 7, 14, 4, 2016, 4),
    (20568, dt.date(2016, 4, 24), 1461456000, 24, 16, 4, 2016, 7),
    (20454, dt.date(2016, 1, 1), 1451606400, 1, 53, 1, 2016, 5),
    (20513, dt.date(2016, 2, 29), 1456704000, 29, 9, 2, 2016, 1),
    (0, dt.date(1960, 1, 1), -315619200, 1, 53, 1, 1960, 5),
    (3653, dt.date(1970, 1, 1), 0, 1, 1, 1, 1970, 4),
    (28509, dt.date(2038, 1, 20), 2147558400, 20, 3, 1, 2038, 3),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_golden_dates_in_any_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(float(g[0]),) for g in GOLDEN], "arrdate double")
        clean_days = df.select(sas_day_to_date("arrdate").alias("d"),
                               sas_day_to_epoch("arrdate").alias("start_time"))
        cal = tables.dim_time(clean_days.select("start_time"))
        got = {r["start_time"]: tuple(r) for r in cal.collect()}
        days = {r["start_time"]: r["d"] for r in clean_days.collect()}
        for sas, date, start, day, week, month, year, weekday in GOLDEN:
            assert days[start] == date
            assert got[start] == (start, day, week, month, year, weekday)
        back = spark.createDataFrame([(g[2],) for g in GOLDEN], "s long") \
            .select(epoch_to_date("s").alias("d"), iso_weekday(epoch_to_date("s")).alias("w"))
        assert [r["d"] for r in back.collect()] == [g[1] for g in GOLDEN]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_compact_dates_are_strict(spark):
    rows = [("20160422", "07202016"), ("2016042", "D/S"), ("00000000", "D/S "),
            ("20160230", "02302016"), (None, "13012016"), ("2016-04-2", "00000000")]
    df = spark.createDataFrame(rows, "f string, u string")
    got = df.select(file_date("f"), admitted_until("u")).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2016, 4, 22), dt.date(2016, 7, 20)), (None, None), (None, None),
        (None, None), (None, None), (None, None)]


def test_code_parsing_and_trimming(spark):
    df = spark.createDataFrame([(" 104",), ("119 ",), ("060",), ("ID",), ("",), (None,)],
                               "c string")
    got = [tuple(r) for r in df.select(as_int_code("c"), strip("c")).collect()]
    assert got == [(104, "104"), (119, "119"), (60, "060"), (None, "ID"), (None, ""),
                   (None, None)]


def _arrival(**values):
    row = {f.name: None for f in ARRIVAL_SCHEMA.fields}
    row.update(values)
    return tuple(row[f.name] for f in ARRIVAL_SCHEMA.fields)


def test_clean_immigration_types_and_rules(spark):
    rows = [
        _arrival(cicid=4084316.0, i94yr=2016.0, i94mon=4.0, arrdate=20566.0, i94addr="HI",
                 biryear=1955.0, admnum=56582674633.0, fltno="00782", count=1.0,
                 occup="STU", entdepu="U", insnum="123"),
        _arrival(cicid=2.0, arrdate=20567.0, i94addr=None),
        _arrival(cicid=3.0, arrdate=None, i94addr=" zz", i94bir=-1.0),
    ]
    df = spark.createDataFrame(rows, ARRIVAL_SCHEMA)
    out = tables.clean_immigration(df).orderBy("cicid").collect()
    assert len(out) == 2
    second, first = out
    assert first["cicid"] == 4084316 and first["biryear"] == 1955
    assert first["admnum"] == 56582674633 and first["fltno"] == "00782"
    assert first["start_time"] == 1461283200
    assert "occup" not in first.asDict() and "insnum" not in first.asDict()
    assert second["i94addr"] == " zz" and second["start_time"] is None
    assert second["i94bir"] == -1


def test_population_dedup_then_fill(spark):
    cols = ("city string, state string, median_age double, male_population bigint, "
            "female_population bigint, total_population bigint, number_of_veterans bigint, "
            "foreign_born bigint, average_household_size double, state_code string, "
            "race string, count bigint")
    rows = [("A", "S", 30.5, 10, 11, 21, None, 5, 2.5, "SS", "r1", 1),
            ("A", "S", 30.5, 10, 11, 21, 0, 5, 2.5, "SS", "r2", 2),
            ("A", "S", 30.5, 10, 11, 21, 0, 5, 2.5, "SS", "r3", 3),
            ("B", "S", 40.0, None, None, 5, 1, 1, 1.0, "SS", "r1", 4),
            ("C", "S", 40.0, None, 7, 5, None, None, None, "SS", "r1", 4)]
    df = spark.createDataFrame(rows, cols)
    out = sorted(tuple(r) for r in tables.dim_population(df).collect())
    assert out == [("SS", "A", "S", 30.5, 10, 11, 21, 0, 5, 2.5),
                   ("SS", "A", "S", 30.5, 10, 11, 21, 0, 5, 2.5),
                   ("SS", "C", "S", 40.0, None, 7, 5, 0, 0, 0.0)]
    assert tables.city_race_counts(df).count() == 5


def test_epoch_seconds_to_timestamps(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        df = spark.createDataFrame([(1461283200,), (None,)], "s long")
        got = [r[0] for r in df.select(epoch_to_timestamp("s")).collect()]
        assert got == [dt.datetime(2016, 4, 22, 0, 0), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
