"""Table builders and star-schema queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from starlane import jobs
from starlane.plans import star, tables
from tests.duckdb_compare import assert_matches_sql

CASES = [
    ("dim_time", tables.DIM_TIME_SQL),
    ("dim_country", tables.DIM_COUNTRY_SQL),
    ("dim_visa", tables.DIM_VISA_SQL),
    ("dim_airport", tables.DIM_AIRPORT_SQL),
    ("dim_population", tables.DIM_POPULATION_SQL),
    ("lookup_ports", tables.LOOKUP_PORTS_SQL),
    ("city_race_counts", tables.CITY_RACE_COUNTS_SQL),
    ("us_city_locations", tables.US_CITY_LOCATIONS_SQL),
    ("state_population_rollup", tables.STATE_POPULATION_ROLLUP_SQL),
    ("arrival_summary", star.ARRIVAL_SUMMARY_SQL),
    ("decode_codes", star.DECODE_CODES_SQL),
    ("normalize_state", star.NORMALIZE_STATE_SQL),
    ("classify_codes", star.CLASSIFY_CODES_SQL),
    ("star_join", star.STAR_JOIN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, name, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), sql, data_dir)


def test_clean_immigration_round_trip(spark, small_dir):
    df = jobs.clean_immigration(spark, small_dir)
    assert_matches_sql(df, tables.CLEAN_IMMIGRATION_SQL, small_dir)
