"""Visitors present, repeat travellers and the nearest climate, against SQL and plain versions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starlane import jobs
from starlane.operators.nearest import nearest
from starlane.plans import climate, visitors
from starlane.schemas import ARRIVAL_SCHEMA
from tests.duckdb_compare import assert_matches_sql

CASES = [
    ("visitors_present_daily", visitors.VISITORS_PRESENT_DAILY_SQL),
    ("repeat_visitor_profile", visitors.REPEAT_VISITOR_PROFILE_SQL),
    ("airport_nearest_climate", climate.AIRPORT_NEAREST_CLIMATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, name, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), sql, data_dir)


def _km(a: tuple, b: tuple) -> float:
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_at_poles_and_date_line(spark):
    # Made-up places: around both poles, on either side of the 180th meridian, two at one spot, two equally near.
    places = [("pole", 89.9, 10.0), ("far", -60.0, 100.0), ("west", 0.0, 179.95), ("east", 0.0, -179.0),
              ("twin b", 40.0, 20.0), ("twin a", 40.0, 20.0), ("left", 10.0, 49.0), ("right", 10.0, 51.0)]
    points = [(90.0, 0.0), (89.8, -170.0), (-90.0, 77.0), (0.0, -180.0), (0.01, 180.0), (41.0, 20.0), (10.0, 50.0),
              (-35.0, -70.0), *[(lat, lon) for lat in range(-80, 90, 40) for lon in range(-180, 181, 45)]]
    found = nearest(spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(points)],
                                          "id int, lat double, lon double"),
                    spark.createDataFrame(places, "name string, lat double, lon double"), "id", ["name"]).collect()
    expected = {i: min((round(_km(p, (lat, lon)), 6), name) for name, lat, lon in places) for i, p in enumerate(points)}
    assert {r["id"]: r["name"] for r in found} == {i: name for i, (_, name) in expected.items()}
    assert all(abs(r["distance_km"] - expected[r["id"]][0]) < 1e-5 for r in found)


def test_nearest_without_places(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0)], "id int, lat double, lon double")
    assert nearest(points, spark.createDataFrame([], "name string, lat double, lon double"), "id", ["name"]).count() == 0


def test_stays_over_the_new_year_and_open_ones(spark):
    def record(cicid: int, came: int, left: int | None) -> dict:
        return {"cicid": float(cicid), "arrdate": float(came), "depdate": None if left is None else float(left)}

    # Made-up stays; 20454 is the first of January 2016.
    rows = [record(1, 20450, 20456), record(2, 20400, None), record(3, 20454, 20454), record(4, 20819, 20900),
            record(5, 20440, 20454), record(1, 20450, 20456)]
    records = spark.createDataFrame([{f.name: None for f in ARRIVAL_SCHEMA} | r for r in rows], ARRIVAL_SCHEMA)
    states = spark.createDataFrame([("NY", "NEW YORK")], "code string, label string")
    found = {(str(r["day"]), r["state_code"]): (r["present"], r["no_departure"])
             for r in visitors.visitors_present_daily(records, states).collect()}
    assert len(found) == 2 * 366 and found["2016-01-02", "99"] == (1, 1) and found["2016-01-03", "99"] == (0, 1)
    assert found["2016-12-31", "99"] == (1, 1) and found["2016-06-01", "NY"] == (0, 0)


def test_very_frequent_traveller_is_counted_in_parts(spark):
    records = spark.range(5000).select(*[
        (F.col("id") if f.name == "cicid" else F.lit(7) if f.name in ("admnum", "i94res") else F.lit(None))
        .cast(f.dataType).alias(f.name) for f in ARRIVAL_SCHEMA])
    profile = visitors.repeat_visitor_profile(records)
    assert [tuple(r) for r in profile.collect()] == [(7, 1, 1, 5000, 5000, 5000, 1.0)]
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan and "partial_count" in plan
