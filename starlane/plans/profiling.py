"""Profiles of the raw inputs: completeness, value frequencies, repeated city
names and a repeatable preview of the cleaned arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starlane.operators import profile
from starlane.plans import tables
from starlane.schemas import ARRIVAL_COLUMNS, STAGING_COLUMNS

# Arrival columns whose value frequencies the profile reports.
VALUE_COUNT_COLUMNS = ["i94port", "i94addr", "visatype", "gender", "airline"]


def profile_completeness(arrivals: DataFrame) -> DataFrame:
    """How many values of every raw arrival column are present."""
    return profile.profile_completeness(arrivals)


def value_counts(arrivals: DataFrame) -> DataFrame:
    """Frequencies of the values of the profiled arrival columns."""
    return profile.value_counts(arrivals, VALUE_COUNT_COLUMNS)


def repeat_histogram(population: DataFrame) -> DataFrame:
    """How many city names occur once, twice and so on among the population rows."""
    return profile.repeat_histogram(population, "city")


def preview(clean: DataFrame, n: int = 5) -> DataFrame:
    """The first cleaned arrivals in key order (cicid, then every other column)."""
    return profile.preview(clean, n)


# DuckDB statements of the same profiles over the raw tables.
PROFILE_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {name} IS NOT NULL"
    + (f" AND NOT isnan({name})" if kind == "double" else "")
    + ") AS present, count(*) AS total, "
    + f"count(*) FILTER (WHERE {name} IS NOT NULL"
    + (f" AND NOT isnan({name})" if kind == "double" else "")
    + ") / count(*) AS share FROM arrivals"
    for name, kind in ARRIVAL_COLUMNS)

VALUE_COUNTS_SQL = """
WITH v AS (
  SELECT column_name, value, count(*) AS n FROM (
    UNPIVOT (SELECT i94port, i94addr, visatype, gender, airline FROM arrivals)
    ON i94port, i94addr, visatype, gender, airline INTO NAME column_name VALUE value)
  WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS INTEGER)
         AS rank
FROM v
"""

REPEAT_HISTOGRAM_SQL = f"""
WITH c AS (SELECT city, count(*) AS occurrences FROM ({tables.DIM_POPULATION_SQL})
           WHERE city IS NOT NULL GROUP BY city)
SELECT occurrences, count(*) AS names FROM c GROUP BY occurrences
"""

PREVIEW_SQL = f"""
WITH clean AS ({tables.CLEAN_IMMIGRATION_SQL})
SELECT CAST(row_number() OVER (ORDER BY {', '.join(f'{c} NULLS FIRST' for c, _ in STAGING_COLUMNS)})
            AS INTEGER) AS position, *
FROM clean
ORDER BY {', '.join(f'{c} NULLS FIRST' for c, _ in STAGING_COLUMNS)}
LIMIT 5
"""
