"""Table builders: raw inputs to the cleaned rows each warehouse table loads.

Every builder is a narrow DataFrame plan. Only the de-duplicating builders
shuffle, and they collapse repeats in a map-side partial aggregate first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.functions.dates import (epoch_to_date, iso_weekday,
                                      sas_day_to_epoch, truncate_int)
from starlane.functions.text import as_int_code, strip
from starlane.operators.keys import assign_ids
from starlane.schemas import STAGING_COLUMNS

# Airport types the airport dimension keeps.
AIRPORT_TYPES = ("small_airport", "medium_airport", "large_airport")

# Travel modes of the i94model list: code and label.
TRAVEL_MODES = [(1, "Air"), (2, "Sea"), (3, "Land"), (9, "Not reported")]


def clean_immigration(arrivals: DataFrame) -> DataFrame:
    """Raw arrivals to the 26 staging columns.

    Keeps rows that name an address state (any text), drops occupation,
    update flag and insurance number, truncates the SAS numerics to integers
    (record and admission numbers to longs) and adds ``start_time``, the UTC
    epoch second of the arrival day. Repeated rows stay.
    """
    kept = arrivals.where(F.col("i94addr").isNotNull())
    out = []
    for name, kind in STAGING_COLUMNS:
        if name == "start_time":
            out.append(sas_day_to_epoch("arrdate").alias(name))
        elif kind in ("int", "bigint"):
            out.append(truncate_int(name, kind).alias(name))
        else:
            out.append(F.col(name))
    return kept.select(*out)


def dim_time(clean: DataFrame) -> DataFrame:
    """One row per distinct arrival ``start_time`` with its calendar fields.

    De-duplicates the key first and derives the fields afterwards, so the
    shuffle carries one long per distinct day.
    """
    days = (clean.select("start_time").where(F.col("start_time").isNotNull())
            .distinct()
            .withColumn("_d", epoch_to_date("start_time")))
    return days.select(
        "start_time",
        F.dayofmonth("_d").alias("day"),
        F.weekofyear("_d").alias("week"),
        F.month("_d").alias("month"),
        F.year("_d").alias("year"),
        iso_weekday("_d").alias("weekday"),
    )


def parse_country_codes(country_codes: DataFrame) -> DataFrame:
    """(code, country) of every country-list row whose trimmed code is an integer.

    This is the lookup the queries join to; the country dimension adds ids.
    """
    return country_codes.select(as_int_code("code").alias("code"),
                                strip("label").alias("country")) \
        .where(F.col("code").isNotNull())


def parse_visa_codes(visa_codes: DataFrame) -> DataFrame:
    """(code, description) of every visa-list row whose trimmed code is an integer."""
    return visa_codes.select(as_int_code("code").alias("code"),
                             strip("label").alias("description")) \
        .where(F.col("code").isNotNull())


# Code lists have a fixed size (a few hundred rows), so their ids are numbered
# in a single range partition instead of one per shuffle partition.
CODE_LIST_PARTITIONS = 1


def dim_country(country_codes: DataFrame) -> DataFrame:
    """Every country code that reads as an integer, with a repeatable 0-based id."""
    return assign_ids(parse_country_codes(country_codes), ["code", "country"],
                      partitions=CODE_LIST_PARTITIONS) \
        .select(F.col("id").cast("int"), "code", "country")


def dim_visa(visa_codes: DataFrame) -> DataFrame:
    """Every visa category code with its description and a repeatable 0-based id."""
    return assign_ids(parse_visa_codes(visa_codes), ["code", "description"],
                      partitions=CODE_LIST_PARTITIONS) \
        .select(F.col("id").cast("int"), "code", "description")


def refused_codes(codes: DataFrame) -> DataFrame:
    """Code-list rows whose trimmed code is not an integer."""
    return codes.where(as_int_code("code").isNull())


def us_airports(airport_codes: DataFrame) -> DataFrame:
    """Open small, medium and large US airports that have an IATA code, with all columns."""
    return airport_codes.where(
        F.col("type").isin(*AIRPORT_TYPES)
        & (F.col("iso_country") == "US")
        & F.col("iata_code").isNotNull())


def dim_airport(airport_codes: DataFrame) -> DataFrame:
    """Rows of the airport dimension.

    No de-duplication: an IATA code may occur on several airfields.
    """
    return us_airports(airport_codes).select("iata_code", "name", "type", "elevation_ft", "iso_country",
                       "iso_region", "municipality", "gps_code", "local_code",
                       "coordinates")


def dim_population(city_demographics: DataFrame) -> DataFrame:
    """City rows of the population dimension.

    Keeps cities with a male or female count, drops the group columns,
    removes repeated rows and only then fills veterans, foreign-born and
    household size with zero, so rows that differed only by null against 0
    both survive.
    """
    kept = city_demographics.where(F.col("male_population").isNotNull()
                                   | F.col("female_population").isNotNull())
    distinct = kept.select(
        F.col("state_code").alias("statecode"), "city", "state",
        F.col("median_age").alias("medianage"),
        F.col("male_population").alias("malepopulation"),
        F.col("female_population").alias("femalepopulation"),
        F.col("total_population").alias("totalpopulation"),
        F.col("number_of_veterans").alias("numberofveterans"),
        F.col("foreign_born").alias("foreignborn"),
        F.col("average_household_size").alias("averagehouseholdsize"),
    ).distinct()
    return distinct.fillna({"numberofveterans": 0, "foreignborn": 0,
                            "averagehouseholdsize": 0.0})


def lookup_ports(port_codes: DataFrame) -> DataFrame:
    """Port list with trimmed codes and labels, repeated rows removed."""
    return port_codes.select(strip("code").alias("code"),
                             strip("label").alias("label")).distinct()


def port_labels(ports: DataFrame) -> DataFrame:
    """One label per port code: the smallest when a code has several."""
    return ports.groupBy("code").agg(F.min("label").alias("label"))


def city_race_counts(city_demographics: DataFrame) -> DataFrame:
    """Distinct (city, state, state code, race, count), with no null filter."""
    return city_demographics.select("city", "state", "state_code", "race", "count").distinct()


def us_city_locations(city_temperatures: DataFrame) -> DataFrame:
    """Distinct United States places of the temperature input."""
    return (city_temperatures.where(F.col("Country") == "United States")
            .select("City", "Country", "Latitude", "Longitude").distinct())


def state_population_rollup(population: DataFrame) -> DataFrame:
    """Population figures summed per state over the distinct city rows."""
    rows = population.distinct()
    return rows.groupBy("statecode").agg(
        F.count_distinct("city", "state").alias("cities"),
        F.sum("totalpopulation").alias("total"),
        F.sum("malepopulation").alias("male"),
        F.sum("femalepopulation").alias("female"),
        F.sum("numberofveterans").alias("veterans"),
        F.sum("foreignborn").alias("foreign_born"),
    )


def travel_modes(spark) -> DataFrame:
    """The travel-mode code list as a DataFrame (four fixed rows)."""
    return spark.createDataFrame(TRAVEL_MODES, "code int, label string")


# DuckDB statements of the same builders over the raw tables (views named as
# the tables). Tests compare each builder with its statement.
CLEAN_IMMIGRATION_SQL = """
SELECT CAST(trunc(cicid) AS BIGINT) AS cicid, CAST(trunc(i94yr) AS INTEGER) AS i94yr,
       CAST(trunc(i94mon) AS INTEGER) AS i94mon, CAST(trunc(i94cit) AS INTEGER) AS i94cit,
       CAST(trunc(i94res) AS INTEGER) AS i94res, i94port,
       CAST(trunc(arrdate) AS INTEGER) AS arrdate, CAST(trunc(i94mode) AS INTEGER) AS i94mode,
       i94addr, CAST(trunc(depdate) AS INTEGER) AS depdate,
       CAST(trunc(i94bir) AS INTEGER) AS i94bir, CAST(trunc(i94visa) AS INTEGER) AS i94visa,
       CAST(trunc(count) AS INTEGER) AS count, dtadfile, visapost, entdepa, entdepd, matflag,
       CAST(trunc(biryear) AS INTEGER) AS biryear, dtaddto, gender, airline,
       CAST(trunc(admnum) AS BIGINT) AS admnum, fltno, visatype,
       (CAST(trunc(arrdate) AS BIGINT) - 3653) * 86400 AS start_time
FROM arrivals WHERE i94addr IS NOT NULL
"""

DIM_TIME_SQL = f"""
WITH clean AS ({CLEAN_IMMIGRATION_SQL}),
days AS (SELECT DISTINCT start_time,
                DATE '1970-01-01' + CAST(floor(start_time / 86400) AS INTEGER) AS d
         FROM clean WHERE start_time IS NOT NULL)
SELECT start_time, CAST(day(d) AS INTEGER) AS day, CAST(week(d) AS INTEGER) AS week,
       CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
       CAST(isodow(d) AS INTEGER) AS weekday
FROM days
"""

DIM_COUNTRY_SQL = """
WITH parsed AS (
  SELECT CAST(trim(code) AS INTEGER) AS code, trim(label) AS country
  FROM country_codes WHERE regexp_full_match(trim(code), '[+-]?[0-9]+'))
SELECT CAST(row_number() OVER (ORDER BY code, country) - 1 AS INTEGER) AS id, code, country
FROM parsed
"""

DIM_VISA_SQL = """
WITH parsed AS (
  SELECT CAST(trim(code) AS INTEGER) AS code, trim(label) AS description
  FROM visa_codes WHERE regexp_full_match(trim(code), '[+-]?[0-9]+'))
SELECT CAST(row_number() OVER (ORDER BY code, description) - 1 AS INTEGER) AS id,
       code, description
FROM parsed
"""

DIM_AIRPORT_SQL = """
SELECT iata_code, name, type, elevation_ft, iso_country, iso_region, municipality,
       gps_code, local_code, coordinates
FROM airport_codes
WHERE type IN ('small_airport', 'medium_airport', 'large_airport')
  AND iso_country = 'US' AND iata_code IS NOT NULL
"""

DIM_POPULATION_SQL = """
WITH d AS (
  SELECT DISTINCT state_code AS statecode, city, state, median_age AS medianage,
         male_population AS malepopulation, female_population AS femalepopulation,
         total_population AS totalpopulation, number_of_veterans AS numberofveterans,
         foreign_born AS foreignborn, average_household_size AS averagehouseholdsize
  FROM city_demographics
  WHERE male_population IS NOT NULL OR female_population IS NOT NULL)
SELECT statecode, city, state, medianage, malepopulation, femalepopulation, totalpopulation,
       coalesce(numberofveterans, 0) AS numberofveterans, coalesce(foreignborn, 0) AS foreignborn,
       coalesce(averagehouseholdsize, 0.0) AS averagehouseholdsize
FROM d
"""

LOOKUP_PORTS_SQL = """
SELECT DISTINCT trim(code) AS code, trim(label) AS label FROM port_codes
"""

CITY_RACE_COUNTS_SQL = """
SELECT DISTINCT city, state, state_code, race, count FROM city_demographics
"""

US_CITY_LOCATIONS_SQL = """
SELECT DISTINCT City, Country, Latitude, Longitude FROM city_temperatures
WHERE Country = 'United States'
"""

STATE_POPULATION_ROLLUP_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM ({DIM_POPULATION_SQL}))
SELECT statecode, count(DISTINCT (city, state)) AS cities,
       CAST(sum(totalpopulation) AS BIGINT) AS total, CAST(sum(malepopulation) AS BIGINT) AS male,
       CAST(sum(femalepopulation) AS BIGINT) AS female,
       CAST(sum(numberofveterans) AS BIGINT) AS veterans,
       CAST(sum(foreignborn) AS BIGINT) AS foreign_born
FROM p GROUP BY statecode
"""
