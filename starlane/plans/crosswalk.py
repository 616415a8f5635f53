"""Which airports serve a port of entry, by its code and by the city in its label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.functions.text import strip
from starlane.plans.tables import DIM_AIRPORT_SQL, LOOKUP_PORTS_SQL, us_airports

AIRPORT = ["ident", "iata_code", "name"]


def port_places(ports: DataFrame) -> DataFrame:
    """(code, region, city): the places that port labels such as ``LA PLATA - DURANGO, CO #ARPT`` name.

    The state is the first word after the last comma. Where a dash divides
    the city, the whole and each part count. Cities are trimmed, in lower case.
    """
    city = F.regexp_extract("label", r"(?s)^(.*),", 1)
    state = F.regexp_extract("label", r",\s*([^\s,]+)[^,]*$", 1)
    named = ports.where(state != "").select(
        "code", F.concat(F.lit("US-"), state).alias("region"),
        F.explode(F.array_append(F.split(city, " - "), city)).alias("city"))
    return named.select("code", "region", F.lower(strip("city")).alias("city")).distinct()


def port_airport_crosswalk(ports: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Each port code with the airports of its code or city; a code without any keeps one row."""
    airports = us_airports(airport_codes)
    by_code = ports.select("code").distinct().join(
        airports.select(F.col("iata_code").alias("code"), *AIRPORT), "code").select(
        "code", *AIRPORT, F.lit(True).alias("by_code"), F.lit(False).alias("by_city"))
    by_city = port_places(ports).join(
        airports.select(F.col("iso_region").alias("region"), F.lower(strip("municipality")).alias("city"), *AIRPORT),
        ["region", "city"]).select("code", *AIRPORT, F.lit(False).alias("by_code"), F.lit(True).alias("by_city"))
    found = by_code.unionByName(by_city).groupBy("code", *AIRPORT).agg(
        F.bool_or("by_code").alias("by_code"), F.bool_or("by_city").alias("by_city"))
    return ports.select("code").distinct().join(found, "code", "left").fillna(False, ["by_code", "by_city"])


# DuckDB statement of the same crosswalk, comparing every port label with every airport.
PORT_AIRPORT_CROSSWALK_SQL = f"""
WITH p AS ({LOOKUP_PORTS_SQL}),
a AS (SELECT ident, {DIM_AIRPORT_SQL.strip().removeprefix('SELECT')}),
l AS (SELECT code, regexp_extract(split_part(label, ',', -1), '\\S+') AS state,
             left(label, length(label) - length(split_part(label, ',', -1)) - 1) AS city
      FROM p WHERE contains(label, ',')),
m AS (SELECT p.code, a.ident, a.iata_code, a.name, a.iata_code = p.code AS by_code, false AS by_city
      FROM p JOIN a ON a.iata_code = p.code
      UNION ALL
      SELECT l.code, a.ident, a.iata_code, a.name, false, true FROM l JOIN a ON a.iso_region = 'US-' || l.state
       AND list_contains(list_transform(list_append(string_split(l.city, ' - '), l.city), lambda c: lower(trim(c))),
                         lower(trim(a.municipality))))
SELECT c.code, m.ident, m.iata_code, m.name, coalesce(bool_or(m.by_code), false) AS by_code,
       coalesce(bool_or(m.by_city), false) AS by_city
FROM (SELECT DISTINCT code FROM p) c LEFT JOIN m ON m.code = c.code GROUP BY ALL
"""
