"""Arrival reports, profiles and quality reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from starlane import jobs
from starlane.plans import arrivals as reports
from starlane.plans import profiling, quality
from tests.duckdb_compare import assert_matches_sql

CASES = [
    ("age_group_distribution", reports.AGE_GROUP_DISTRIBUTION_SQL),
    ("airline_share_by_port", reports.AIRLINE_SHARE_BY_PORT_SQL),
    ("gender_mix_by_country", reports.GENDER_MIX_BY_COUNTRY_SQL),
    ("travel_mode_mix", reports.TRAVEL_MODE_MIX_SQL),
    ("weekday_pattern", reports.WEEKDAY_PATTERN_SQL),
    ("top_ports_by_country", reports.TOP_PORTS_BY_COUNTRY_SQL),
    ("visa_post_ranking", reports.VISA_POST_RANKING_SQL),
    ("arrivals_by_port_month", reports.ARRIVALS_BY_PORT_MONTH_SQL),
    ("monthly_growth_by_country", reports.MONTHLY_GROWTH_BY_COUNTRY_SQL),
    ("cumulative_arrivals_by_country", reports.CUMULATIVE_ARRIVALS_BY_COUNTRY_SQL),
    ("daily_port_calendar", reports.DAILY_PORT_CALENDAR_SQL),
    ("arrival_cube", reports.ARRIVAL_CUBE_SQL),
    ("stay_length_stats", reports.STAY_LENGTH_STATS_SQL),
    ("overstay_report", reports.OVERSTAY_REPORT_SQL),
    ("late_arrival_report", reports.LATE_ARRIVAL_REPORT_SQL),
    ("duplicate_record_report", reports.DUPLICATE_RECORD_REPORT_SQL),
    ("in_state_arrivals", reports.IN_STATE_ARRIVALS_SQL),
    ("arrivals_per_capita_by_state", reports.ARRIVALS_PER_CAPITA_BY_STATE_SQL),
    ("arrivals_by_airport_type", reports.ARRIVALS_BY_AIRPORT_TYPE_SQL),
    ("destination_climate", reports.DESTINATION_CLIMATE_SQL),
    ("decode_dates", reports.DECODE_DATES_SQL),
    ("visa_class_mix", reports.VISA_CLASS_MIX_SQL),
    ("port_state_inflow", reports.PORT_STATE_INFLOW_SQL),
    ("stay_length_by_country", reports.STAY_LENGTH_BY_COUNTRY_SQL),
    ("port_airline_monthly_trend", reports.PORT_AIRLINE_MONTHLY_TREND_SQL),
    ("age_mix_by_port", reports.AGE_MIX_BY_PORT_SQL),
    ("arrivals_by_destination_state", reports.ARRIVALS_BY_DESTINATION_STATE_SQL),
    ("profile_completeness", profiling.PROFILE_COMPLETENESS_SQL),
    ("value_counts", profiling.VALUE_COUNTS_SQL),
    ("repeat_histogram", profiling.REPEAT_HISTOGRAM_SQL),
    ("preview", profiling.PREVIEW_SQL),
    ("check_unique_key", quality.CHECK_UNIQUE_KEY_SQL),
    ("referential_integrity_report", quality.REFERENTIAL_INTEGRITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, name, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), sql, data_dir)
