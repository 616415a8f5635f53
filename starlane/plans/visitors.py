"""Visitors over two years of arrivals: who is staying each night, and who comes again."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlane.functions.dates import sas_day_to_date
from starlane.functions.text import strip
from starlane.plans.corrections import MERGE_ARRIVAL_CORRECTIONS_SQL, current_versions
from starlane.schemas import ARRIVAL_COLUMNS

UNLISTED_STATE = "99"


def all_arrivals(arrivals: DataFrame, earlier: DataFrame) -> DataFrame:
    """Both years' records with the types of the raw record layout."""
    earlier = earlier.select(*[F.col(name).cast(kind).alias(name) for name, kind in ARRIVAL_COLUMNS])
    return arrivals.unionByName(earlier)


def visitors_present_daily(records: DataFrame, state_codes: DataFrame, year: int = 2016) -> DataFrame:
    """Visitors staying in each state on every night of a year, and those without a departure date.

    Every record adds one on its first day of the year and takes one away on
    its departure day; running sums over the days then count those present. So
    a long stay costs no more than a short one.
    """
    first, last = F.lit(_dt.date(year, 1, 1)), F.lit(_dt.date(year, 12, 31))
    states = (state_codes.select(strip("code").alias("state_code"))
              .unionByName(state_codes.sparkSession.createDataFrame([(UNLISTED_STATE,)], "state_code string")).distinct())
    current = current_versions(records).select(
        "i94addr", sas_day_to_date("arrdate").alias("came"), sas_day_to_date("depdate").alias("left"))
    stays = current.where((F.col("came") <= last) & (F.col("left").isNull() | (
        (F.col("left") > F.col("came")) & (F.col("left") > first))))
    starts = F.greatest("came", first)

    def event(day, present: int, unknown: int):
        return F.struct(day.alias("day"), F.lit(present).alias("present"), F.lit(unknown).alias("no_departure"))

    events = F.when(F.col("left").isNull(), F.array(event(starts, 0, 1))).otherwise(
        F.array(event(starts, 1, 0), event(F.col("left"), -1, 0)))
    moves = stays.select("i94addr", F.explode(events).alias("e")).groupBy("i94addr", "e.day").agg(
        F.sum("e.present").alias("present"), F.sum("e.no_departure").alias("no_departure"))
    listed = states.select(F.col("state_code").alias("i94addr"), "state_code")
    by_state = moves.join(listed, "i94addr", "left").groupBy(
        F.coalesce("state_code", F.lit(UNLISTED_STATE)).alias("state_code"), "day").agg(
        F.sum("present").alias("present"), F.sum("no_departure").alias("no_departure"))
    calendar = states.select(F.explode(F.sequence(first, last)).alias("day"), "state_code")
    so_far = Window.partitionBy("state_code").orderBy("day")
    return calendar.join(by_state, ["day", "state_code"], "left").select("day", "state_code", *[
        F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in ("present", "no_departure")])


def repeat_visitor_profile(records: DataFrame) -> DataFrame:
    """Travellers, repeat travellers and their visits per country of residence.

    Rows are reduced to visits first and visits to travellers then, both partly
    before the shuffle, so a very frequent traveller is never gathered in one
    task.
    """
    country = F.col("i94res").try_cast("int")
    # The latest arrival is the greatest; among equals the smallest country, null only if there is no other.
    latest = F.struct(F.col("arrdate").alias("arrdate"), (-country).alias("country"))
    visits = records.where(F.col("admnum").isNotNull()).groupBy(
        F.col("admnum").try_cast("bigint").alias("traveller"), F.col("cicid").try_cast("bigint").alias("visit")).agg(
        F.max(latest).alias("latest"))
    travellers = visits.groupBy("traveller").agg(
        F.count("visit").alias("visits"), F.max("latest").alias("latest")).select(
        (-F.col("latest.country")).alias("i94res"), "visits", (F.col("visits") >= 2).alias("repeat"))
    return travellers.groupBy("i94res").agg(
        F.count(F.lit(1)).alias("travellers"), F.count_if("repeat").alias("repeat_travellers"),
        F.sum("visits").alias("visits"),
        F.sum(F.when(F.col("repeat"), F.col("visits")).otherwise(0)).alias("repeat_visits"),
        F.max("visits").alias("most_visits")).withColumn(
        "repeat_share", F.col("repeat_travellers") / F.col("travellers"))


def reconstruct_departures(records: DataFrame) -> DataFrame:
    """By when each traveller must have left: on the recorded day, else before the next arrival.

    A departure before the arrival or after the traveller's next arrival
    counts as a conflict. The next arrival is looked up among a traveller's
    distinct arrival days, so the window never holds more rows than the
    calendar has days, however often one admission number occurs.
    """
    stays = current_versions(records).select(
        F.col("cicid").try_cast("bigint").alias("cicid"), F.col("admnum").try_cast("bigint").alias("admnum"),
        sas_day_to_date("arrdate").alias("arrival_date"), sas_day_to_date("depdate").alias("departure_date"))
    by_traveller = Window.partitionBy("admnum").orderBy("arrival_date")
    following = (stays.where("admnum is not null and arrival_date is not null")
                 .select("admnum", "arrival_date").distinct()
                 .withColumn("next_arrival", F.lead("arrival_date").over(by_traveller)))
    left, following_day = F.col("departure_date"), F.col("next_arrival")
    plausible = (left >= F.col("arrival_date")) & (following_day.isNull() | (left <= following_day))
    status = (F.when(plausible, "recorded").when(left.isNotNull(), "conflict")
              .when(following_day.isNotNull(), "inferred").otherwise("open"))
    return (stays.join(following, ["admnum", "arrival_date"], "left").withColumn("status", status)
            .select("cicid", "admnum", "arrival_date", "departure_date", "next_arrival", "status",
                    F.when(F.col("status") == "recorded", left).otherwise(following_day).alias("left_by")))


_NAMES = ", ".join(name for name, _ in ARRIVAL_COLUMNS)
_BOTH = f"(SELECT {_NAMES} FROM arrivals UNION ALL SELECT {_NAMES} FROM earlier_arrivals)"

# DuckDB statement of the current version of every record of both years.
CURRENT_OF_BOTH_SQL = MERGE_ARRIVAL_CORRECTIONS_SQL.replace("FROM arrivals)", f"FROM {_BOTH})")

# DuckDB statement of the visitors present: every stay is joined to every day it covers.
VISITORS_PRESENT_DAILY_SQL = f"""
WITH r AS ({CURRENT_OF_BOTH_SQL}),
s AS (SELECT DISTINCT trim(code) AS code FROM state_codes UNION SELECT '99'),
v AS (SELECT coalesce(s.code, '99') AS state_code, DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS came,
             DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS gone
      FROM r LEFT JOIN s ON r.i94addr = s.code),
d AS (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2016-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT d.day, s.code AS state_code, count(v.came) FILTER (WHERE v.gone > d.day) AS present,
       count(v.came) FILTER (WHERE v.gone IS NULL) AS no_departure
FROM d CROSS JOIN s LEFT JOIN v ON v.state_code = s.code AND v.came <= d.day GROUP BY ALL
"""

REPEAT_VISITOR_PROFILE_SQL = f"""
WITH r AS (SELECT CAST(trunc(admnum) AS BIGINT) AS traveller, cicid, arrdate, CAST(trunc(i94res) AS INTEGER) AS i94res
           FROM {_BOTH} WHERE admnum IS NOT NULL),
t AS (SELECT traveller, count(DISTINCT cicid) AS visits, max(arrdate) AS latest FROM r GROUP BY traveller),
c AS (SELECT traveller, any_value(visits) AS visits, min(i94res) AS i94res
      FROM t JOIN r USING (traveller) WHERE arrdate = latest GROUP BY traveller)
SELECT i94res, count(*) AS travellers, count(*) FILTER (WHERE visits >= 2) AS repeat_travellers,
       CAST(sum(visits) AS BIGINT) AS visits,
       CAST(coalesce(sum(visits) FILTER (WHERE visits >= 2), 0) AS BIGINT) AS repeat_visits,
       max(visits) AS most_visits, count(*) FILTER (WHERE visits >= 2) / count(*) AS repeat_share
FROM c GROUP BY i94res
"""

RECONSTRUCT_DEPARTURES_SQL = f"""
WITH r AS (SELECT CAST(trunc(cicid) AS BIGINT) AS cicid, CAST(trunc(admnum) AS BIGINT) AS admnum,
                  DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
                  DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS departure_date
           FROM ({CURRENT_OF_BOTH_SQL})),
n AS (SELECT r.*, (SELECT min(o.arrival_date) FROM r o
                   WHERE o.admnum = r.admnum AND o.arrival_date > r.arrival_date) AS next_arrival FROM r),
s AS (SELECT *, CASE WHEN departure_date BETWEEN arrival_date AND coalesce(next_arrival, departure_date) THEN 'recorded'
                     WHEN departure_date IS NOT NULL THEN 'conflict'
                     WHEN next_arrival IS NOT NULL THEN 'inferred' ELSE 'open' END AS status FROM n)
SELECT *, CASE WHEN status = 'recorded' THEN departure_date ELSE next_arrival END AS left_by FROM s
"""
