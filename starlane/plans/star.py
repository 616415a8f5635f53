"""Queries over the star schema: decoding codes, conforming states, the star
join and the flagship arrival summary.

Fact-side work is aggregated before any join wherever the question allows it,
so the joins meet one row per group instead of one per arrival. Code lists are
fixed-size files that Catalyst's size estimate broadcasts (the in-memory
travel-mode list carries no estimate and is broadcast explicitly); growing
dimensions are left to Catalyst and AQE, which fall back to a shuffle join
when they are too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.functions.dates import epoch_to_date, iso_weekday
from starlane.functions.text import strip
from starlane.plans import tables
from starlane.plans.tables import port_labels


def country_names(country: DataFrame) -> DataFrame:
    """One country name per code of the country dimension (smallest if several)."""
    return country.groupBy("code").agg(F.min("country").alias("country"))


def visa_names(visa: DataFrame) -> DataFrame:
    """One description per code of the visa dimension (smallest if several)."""
    return visa.groupBy("code").agg(F.min("description").alias("description"))


def arrival_summary(clean: DataFrame, country: DataFrame, visa: DataFrame) -> DataFrame:
    """Arrivals per arrival month, country of residence and visa category.

    Late records count in the month they arrived, not their file month. Null
    codes form their own groups; names are null when a code is unlisted.
    """
    day = epoch_to_date("start_time")
    groups = (clean.groupBy(F.year(day).alias("year"), F.month(day).alias("month"),
                            "i94res", "i94visa")
              .agg(F.sum("count").cast("bigint").alias("arrivals")))
    countries = country_names(country).withColumnRenamed("code", "i94res")
    visas = visa_names(visa).select(F.col("code").alias("i94visa"),
                                    F.col("description").alias("visa"))
    return (groups.join(countries, "i94res", "left")
            .join(visas, "i94visa", "left")
            .select("year", "month", "i94res", "country", "i94visa", "visa", "arrivals"))


def decode_codes(clean: DataFrame, country: DataFrame, ports: DataFrame,
                 visa: DataFrame, modes: DataFrame) -> DataFrame:
    """Attach labels to each arrival's citizenship, residence, port, visa and mode."""
    names = country_names(country)
    cit = names.select(F.col("code").alias("i94cit"), F.col("country").alias("cit_country"))
    res = names.select(F.col("code").alias("i94res"), F.col("country").alias("res_country"))
    port = port_labels(ports).select(F.col("code").alias("i94port"),
                                     F.col("label").alias("port_label"))
    vis = visa_names(visa).select(F.col("code").alias("i94visa"),
                                  F.col("description").alias("visa_label"))
    # The travel-mode list has four fixed rows; an in-memory list carries no size
    # estimate, so it is broadcast explicitly.
    mode = F.broadcast(modes.select(F.col("code").alias("i94mode"),
                                    F.col("label").alias("mode_label")))
    return (clean.select("cicid", "i94cit", "i94res", "i94port", "i94visa", "i94mode")
            .join(cit, "i94cit", "left").join(res, "i94res", "left")
            .join(port, "i94port", "left").join(vis, "i94visa", "left")
            .join(mode, "i94mode", "left")
            .select("cicid", "i94cit", "cit_country", "i94res", "res_country",
                    "i94port", "port_label", "i94visa", "visa_label", "i94mode",
                    "mode_label"))


def normalize_state(clean: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Map each address state to a listed code, anything else to the catch-all 99."""
    states = state_codes.select(strip("code").alias("code"), strip("label").alias("label"))
    labels = states.groupBy("code").agg(F.min("label").alias("state_label"))
    listed = labels.select(F.col("code").alias("i94addr"), F.lit(True).alias("_listed"))
    mapped = (clean.select("cicid", "i94addr").join(listed, "i94addr", "left")
              .withColumn("state_code",
                          F.when(F.col("_listed"), F.col("i94addr")).otherwise(F.lit("99"))))
    return (mapped.join(labels.withColumnRenamed("code", "state_code"), "state_code", "left")
            .select("cicid", "i94addr", "state_code", "state_label"))


def classify_label(label) -> F.Column:
    """Tag a code list label: invalid, collapsed, unassigned or valid."""
    return (F.when(label.startswith("INVALID"), "invalid")
            .when(label.startswith("Collapsed"), "collapsed")
            .when(label.startswith("No Country Code") | label.startswith("No PORT Code"),
                  "unassigned")
            .otherwise("valid"))


def classify_codes(country_codes: DataFrame, ports: DataFrame) -> DataFrame:
    """Tag each country and port code from its label."""
    countries = (country_codes.select(F.lit("country").alias("list_name"),
                                      strip("code").alias("code"),
                                      strip("label").alias("label")).distinct())
    port_rows = ports.select(F.lit("port").alias("list_name"), "code", "label")
    both = countries.unionByName(port_rows)
    return both.withColumn("class", classify_label(F.col("label")))


def first_airport_per_code(airports: DataFrame) -> DataFrame:
    """One airport per IATA code: the first in order of its remaining columns.

    The dimension grows with the data, so the pick is a per-key aggregate
    (``min_by`` over a struct of the ordering columns) rather than a window
    that would have to sort every airport of a hot code in one task.
    """
    order = ["name", "type", "elevation_ft", "iso_region", "municipality",
             "gps_code", "local_code", "coordinates"]
    # Nulls sort first: a struct of (is-not-null flag, value) per column.
    sort_key = F.struct(*[F.struct(F.col(c).isNotNull(), F.col(c)) for c in order])
    picked = airports.groupBy("iata_code").agg(
        F.min_by(F.struct(*[F.col(c) for c in order]), sort_key).alias("_a"))
    return picked.select("iata_code", *[F.col(f"_a.{c}").alias(c) for c in order])


def star_join(clean: DataFrame, country: DataFrame, visa: DataFrame,
              airports: DataFrame, population: DataFrame) -> DataFrame:
    """Attach all five dimensions to every arrival, one output row per fact row.

    Each dimension is first reduced to one row per join key (population is
    summed per state over its distinct rows), so no join can multiply rows.
    The calendar dimension is a pure function of ``start_time``
    (``tables.dim_time``), so its year, month and weekday are computed on the
    fact rows directly: a join with a dimension derived from the fact itself
    would be planned as a shuffle of the whole fact.
    """
    names = country_names(country)
    res = names.select(F.col("code").alias("i94res"), F.col("country").alias("res_country"))
    cit = names.select(F.col("code").alias("i94cit"), F.col("country").alias("cit_country"))
    vis = visa_names(visa).select(F.col("code").alias("i94visa"),
                                  F.col("description").alias("visa"))
    air = first_airport_per_code(airports).select(
        F.col("iata_code").alias("i94port"), F.col("name").alias("airport_name"),
        F.col("type").alias("airport_type"))
    pop = (population.distinct().groupBy(F.col("statecode").alias("i94addr"))
           .agg(F.sum("totalpopulation").alias("state_population"),
                F.sum("foreignborn").alias("state_foreign_born")))
    day = epoch_to_date("start_time")
    return (clean.select("cicid", "start_time", "i94res", "i94cit", "i94visa",
                         "i94port", "i94addr", F.year(day).alias("year"),
                         F.month(day).alias("month"), iso_weekday(day).alias("weekday"))
            .join(res, "i94res", "left").join(cit, "i94cit", "left")
            .join(vis, "i94visa", "left")
            .join(air, "i94port", "left")
            .join(pop, "i94addr", "left")
            .select("cicid", "start_time", "year", "month", "weekday", "res_country",
                    "cit_country", "visa", "i94port", "airport_name", "airport_type",
                    "i94addr", "state_population", "state_foreign_born"))


# DuckDB statements of the same queries over the raw tables (views named as
# the tables). Tests compare each query with its statement.
ARRIVAL_SUMMARY_SQL = f"""
WITH clean AS ({tables.CLEAN_IMMIGRATION_SQL}),
country AS (SELECT code, min(country) AS country FROM ({tables.DIM_COUNTRY_SQL}) GROUP BY code),
visa AS (SELECT code, min(description) AS visa FROM ({tables.DIM_VISA_SQL}) GROUP BY code),
g AS (
  SELECT CAST(year(DATE '1970-01-01' + CAST(floor(start_time / 86400) AS INTEGER)) AS INTEGER) AS year,
         CAST(month(DATE '1970-01-01' + CAST(floor(start_time / 86400) AS INTEGER)) AS INTEGER) AS month,
         i94res, i94visa, CAST(sum(count) AS BIGINT) AS arrivals
  FROM clean GROUP BY ALL)
SELECT g.year, g.month, g.i94res, country.country, g.i94visa, visa.visa, g.arrivals
FROM g LEFT JOIN country ON g.i94res = country.code LEFT JOIN visa ON g.i94visa = visa.code
"""

DECODE_CODES_SQL = f"""
WITH clean AS ({tables.CLEAN_IMMIGRATION_SQL}),
country AS (SELECT code, min(country) AS country FROM ({tables.DIM_COUNTRY_SQL}) GROUP BY code),
visa AS (SELECT code, min(description) AS visa FROM ({tables.DIM_VISA_SQL}) GROUP BY code),
port AS (SELECT code, min(label) AS label FROM ({tables.LOOKUP_PORTS_SQL}) GROUP BY code),
mode AS (SELECT * FROM (VALUES (1, 'Air'), (2, 'Sea'), (3, 'Land'), (9, 'Not reported')) m(code, label))
SELECT c.cicid, c.i94cit, cc.country AS cit_country, c.i94res, rc.country AS res_country,
       c.i94port, p.label AS port_label, c.i94visa, v.visa AS visa_label, c.i94mode,
       m.label AS mode_label
FROM clean c
LEFT JOIN country cc ON c.i94cit = cc.code LEFT JOIN country rc ON c.i94res = rc.code
LEFT JOIN port p ON c.i94port = p.code LEFT JOIN visa v ON c.i94visa = v.code
LEFT JOIN mode m ON c.i94mode = m.code
"""

NORMALIZE_STATE_SQL = f"""
WITH clean AS ({tables.CLEAN_IMMIGRATION_SQL}),
s AS (SELECT trim(code) AS code, min(trim(label)) AS label FROM state_codes GROUP BY 1)
SELECT c.cicid, c.i94addr, coalesce(s.code, '99') AS state_code,
       (SELECT label FROM s s2 WHERE s2.code = coalesce(s.code, '99')) AS state_label
FROM clean c LEFT JOIN s ON c.i94addr = s.code
"""

CLASSIFY_CODES_SQL = f"""
WITH lists AS (
  SELECT DISTINCT 'country' AS list_name, trim(code) AS code, trim(label) AS label FROM country_codes
  UNION ALL
  SELECT 'port', code, label FROM ({tables.LOOKUP_PORTS_SQL}))
SELECT list_name, code, label,
       CASE WHEN starts_with(label, 'INVALID') THEN 'invalid'
            WHEN starts_with(label, 'Collapsed') THEN 'collapsed'
            WHEN starts_with(label, 'No Country Code') OR starts_with(label, 'No PORT Code')
              THEN 'unassigned'
            ELSE 'valid' END AS class
FROM lists
"""

STAR_JOIN_SQL = f"""
WITH clean AS ({tables.CLEAN_IMMIGRATION_SQL}),
t AS ({tables.DIM_TIME_SQL}),
country AS (SELECT code, min(country) AS country FROM ({tables.DIM_COUNTRY_SQL}) GROUP BY code),
visa AS (SELECT code, min(description) AS visa FROM ({tables.DIM_VISA_SQL}) GROUP BY code),
air AS (
  SELECT iata_code, name, type FROM (
    SELECT *, row_number() OVER (PARTITION BY iata_code ORDER BY name NULLS FIRST,
      type NULLS FIRST, elevation_ft NULLS FIRST, iso_region NULLS FIRST,
      municipality NULLS FIRST, gps_code NULLS FIRST, local_code NULLS FIRST,
      coordinates NULLS FIRST) AS rn
    FROM ({tables.DIM_AIRPORT_SQL})) WHERE rn = 1),
pop AS (
  SELECT statecode, CAST(sum(totalpopulation) AS BIGINT) AS state_population,
         CAST(sum(foreignborn) AS BIGINT) AS state_foreign_born
  FROM (SELECT DISTINCT * FROM ({tables.DIM_POPULATION_SQL})) GROUP BY statecode)
SELECT c.cicid, c.start_time, t.year, t.month, t.weekday, rc.country AS res_country,
       cc.country AS cit_country, v.visa, c.i94port, air.name AS airport_name,
       air.type AS airport_type, c.i94addr, pop.state_population, pop.state_foreign_born
FROM clean c
LEFT JOIN t ON c.start_time = t.start_time
LEFT JOIN country rc ON c.i94res = rc.code LEFT JOIN country cc ON c.i94cit = cc.code
LEFT JOIN visa v ON c.i94visa = v.code
LEFT JOIN air ON c.i94port = air.iata_code
LEFT JOIN pop ON c.i94addr = pop.statecode
"""
