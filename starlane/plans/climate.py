"""Temperature analyses of the places in the temperature input.

A place is (City, Country, Latitude, Longitude), text exact. Per-place series
are small (one row per month of record), so windows partitioned by place or
by (place, calendar month) keep every task bounded however many places there
are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.operators.nearest import nearest
from starlane.plans import tables

PLACE = ["City", "Country", "Latitude", "Longitude"]


def temperature_monthly_normals(temps: DataFrame) -> DataFrame:
    """Long-run mean temperature of every place for each calendar month it has rows for."""
    return temps.groupBy(*PLACE, F.month("dt").alias("month")).agg(
        F.avg("AverageTemperature").alias("normal"),
        F.count("AverageTemperature").alias("years"))


def _airfield_degrees(part: int) -> Column:
    """One half of an airfield's ``longitude, latitude`` text; null unless both are numbers."""
    number = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return F.when(F.col("coordinates").rlike(rf"^\s*{number}\s*,\s*{number}\s*$"),
                  F.trim(F.split("coordinates", ",")[part]).try_cast("double"))


def _place_degrees(column: str, positive: str, negative: str) -> Column:
    """Degrees of a text such as ``40.99N``."""
    number = F.regexp_extract(column, rf"^\s*([0-9]+\.?[0-9]*)\s*[{positive}{negative}]\s*$", 1).try_cast("double")
    return F.when(F.col(column).rlike(rf"{negative}\s*$"), -number).otherwise(number)


def airport_nearest_climate(airports: DataFrame, temps: DataFrame) -> DataFrame:
    """Every airfield with the nearest place of the temperature input and its mean temperature.

    Places equally near are taken in byte order of their columns. Airfields
    whose coordinates can't be read get nulls.
    """
    on_earth = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    means = temps.groupBy(*PLACE).agg(F.avg("AverageTemperature").alias("mean_temperature"))
    places = means.select(*PLACE, _place_degrees("Latitude", "N", "S").alias("lat"),
                          _place_degrees("Longitude", "E", "W").alias("lon")).where(on_earth)
    points = airports.select("ident", _airfield_degrees(1).alias("lat"), _airfield_degrees(0).alias("lon")).where(on_earth)
    found = nearest(points, places, "ident", PLACE).join(means, PLACE)
    return airports.select("ident").join(found, "ident", "left").select(
        "ident", *PLACE, "distance_km", "mean_temperature")


def temperature_anomalies(temps: DataFrame) -> DataFrame:
    """Each measured monthly temperature minus its place's normal for that calendar month.

    The normal is a window average over (place, calendar month), so the data
    is shuffled once and never joined back to itself.
    """
    measured = temps.where(F.col("AverageTemperature").isNotNull())
    normal = F.avg("AverageTemperature").over(Window.partitionBy(*PLACE, F.month("dt")))
    return measured.select(*PLACE, "dt", F.col("AverageTemperature").alias("temperature"),
                           (F.col("AverageTemperature") - normal).alias("anomaly"))


def temperature_gap_fill(temps: DataFrame) -> DataFrame:
    """Fill missing monthly temperatures by linear interpolation between the
    nearest measured months of the same place (weighted by months between).

    A month that a place reports several times counts with the mean of its
    measured values, and never fills a gap in itself.
    """
    month = F.year("dt") * 12 + F.month("dt")
    same = Window.partitionBy(*PLACE, "_m")
    by_month = Window.partitionBy(*PLACE).orderBy("_m")
    before = by_month.rangeBetween(Window.unboundedPreceding, -1)
    after = by_month.rangeBetween(1, Window.unboundedFollowing)
    rows = temps.select(*PLACE, "dt", F.col("AverageTemperature").alias("_t"), month.alias("_m")) \
        .withColumn("_mean", F.avg("_t").over(same)) \
        .withColumn("_measured", F.when(F.col("_mean").isNotNull(), F.struct("_m", "_mean"))) \
        .withColumn("_p", F.last("_measured", ignorenulls=True).over(before)) \
        .withColumn("_n", F.first("_measured", ignorenulls=True).over(after))
    share = (F.col("_m") - F.col("_p._m")) / (F.col("_n._m") - F.col("_p._m"))
    interpolated = F.col("_p._mean") + (F.col("_n._mean") - F.col("_p._mean")) * share
    can_fill = F.col("_t").isNull() & F.col("_p").isNotNull() & F.col("_n").isNotNull()
    return rows.select(*PLACE, "dt", F.when(can_fill, interpolated).otherwise(F.col("_t")).alias("temperature"),
                       can_fill.alias("filled"))


def warming_trend_by_country(temps: DataFrame) -> DataFrame:
    """Least-squares temperature trend per country, in degrees per decade.

    The slope is covariance over variance of the decimal year, computed with
    Spark's numerically stable streaming moments in one aggregation.
    """
    x = F.year("dt") + (F.month("dt") - F.lit(1)) / F.lit(12.0)
    rows = temps.where(F.col("AverageTemperature").isNotNull()) \
        .select("Country", "dt", x.alias("x"), F.col("AverageTemperature").alias("y"))
    g = rows.groupBy("Country").agg(
        F.count(F.lit(1)).alias("n"), F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"), F.min("x").alias("_xmin"), F.max("x").alias("_xmax"),
        F.covar_pop("x", "y").alias("_cov"), F.var_pop("x").alias("_var"))
    slope = F.when(F.col("_xmax") > F.col("_xmin"), F.col("_cov") / F.col("_var") * 10.0)
    return g.select("Country", "n", "first_dt", "last_dt", slope.alias("slope_per_decade"))


def race_shares_by_state(city_demographics: DataFrame) -> DataFrame:
    """Population-group shares per state from the distinct city-group counts."""
    counts = tables.city_race_counts(city_demographics)
    g = counts.groupBy("state_code", "race").agg(F.sum("count").alias("people"))
    total = F.sum("people").over(Window.partitionBy("state_code"))
    return g.select("state_code", "race", "people",
                    F.try_divide(F.col("people").cast("double"), total.cast("double"))
                    .alias("share"))


# DuckDB statements of the same analyses over the raw tables.
TEMPERATURE_MONTHLY_NORMALS_SQL = """
SELECT City, Country, Latitude, Longitude, CAST(month(dt) AS INTEGER) AS month,
       avg(AverageTemperature) AS normal, count(AverageTemperature) AS years
FROM city_temperatures GROUP BY ALL
"""

TEMPERATURE_ANOMALIES_SQL = """
SELECT City, Country, Latitude, Longitude, dt, AverageTemperature AS temperature,
       AverageTemperature - avg(AverageTemperature) OVER (
         PARTITION BY City, Country, Latitude, Longitude, month(dt)) AS anomaly
FROM city_temperatures WHERE AverageTemperature IS NOT NULL
"""

TEMPERATURE_GAP_FILL_SQL = """
WITH m AS (
  SELECT City, Country, Latitude, Longitude, year(dt) * 12 + month(dt) AS m, avg(AverageTemperature) AS t
  FROM city_temperatures WHERE AverageTemperature IS NOT NULL GROUP BY ALL),
r AS (
  SELECT c.City, c.Country, c.Latitude, c.Longitude, c.dt, c.AverageTemperature AS t,
    year(c.dt) * 12 + month(c.dt) AS at,
    year(c.dt) * 12 + month(c.dt) - 1 AS latest, year(c.dt) * 12 + month(c.dt) + 1 AS earliest
  FROM city_temperatures c)
SELECT r.City, r.Country, r.Latitude, r.Longitude, r.dt,
  CASE WHEN r.t IS NOT NULL THEN r.t
       ELSE p.t + (n.t - p.t) * (r.at - p.m) / (n.m - p.m) END AS temperature,
  r.t IS NULL AND p.t IS NOT NULL AND n.t IS NOT NULL AS filled
FROM r
ASOF LEFT JOIN m p ON r.City = p.City AND r.Country = p.Country AND r.Latitude = p.Latitude
  AND r.Longitude = p.Longitude AND r.latest >= p.m
ASOF LEFT JOIN m n ON r.City = n.City AND r.Country = n.Country AND r.Latitude = n.Latitude
  AND r.Longitude = n.Longitude AND r.earliest <= n.m
"""

WARMING_TREND_BY_COUNTRY_SQL = """
WITH r AS (SELECT Country, dt, year(dt) + (month(dt) - 1) / 12.0 AS x, AverageTemperature AS y
           FROM city_temperatures WHERE AverageTemperature IS NOT NULL)
SELECT Country, count(*) AS n, min(dt) AS first_dt, max(dt) AS last_dt,
       CASE WHEN max(x) > min(x) THEN regr_slope(y, x) * 10 END AS slope_per_decade
FROM r GROUP BY Country
"""

RACE_SHARES_BY_STATE_SQL = f"""
WITH g AS (SELECT state_code, race, CAST(sum(count) AS BIGINT) AS people
           FROM ({tables.CITY_RACE_COUNTS_SQL}) GROUP BY ALL)
SELECT state_code, race, people, people / sum(people) OVER (PARTITION BY state_code) AS share
FROM g
"""

# DuckDB statement that compares every airfield with every place.
AIRPORT_NEAREST_CLIMATE_SQL = """
WITH a AS (SELECT ident, try_cast(trim(split_part(coordinates, ',', 1)) AS DOUBLE) AS lon,
                  try_cast(trim(split_part(coordinates, ',', 2)) AS DOUBLE) AS lat FROM airport_codes),
p AS (SELECT City, Country, Latitude, Longitude, avg(AverageTemperature) AS mean_temperature,
             CAST(regexp_extract(Latitude, '^[0-9.]+') AS DOUBLE) * if(Latitude LIKE '%S', -1, 1) AS plat,
             CAST(regexp_extract(Longitude, '^[0-9.]+') AS DOUBLE) * if(Longitude LIKE '%W', -1, 1) AS plon
      FROM city_temperatures GROUP BY ALL),
d AS (SELECT *, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(plat - lat) / 2), 2)
             + cos(radians(lat)) * cos(radians(plat)) * pow(sin(radians(plon - lon) / 2), 2)))) AS distance_km
      FROM a CROSS JOIN p WHERE abs(lon) <= 180 AND abs(lat) <= 90),
b AS (SELECT *, row_number() OVER (PARTITION BY ident ORDER BY round(distance_km, 6), City, Country, Latitude, Longitude)
             AS n FROM d)
SELECT ident, City, Country, Latitude, Longitude, distance_km, mean_temperature
FROM a LEFT JOIN (SELECT * FROM b WHERE n = 1) USING (ident)
"""
