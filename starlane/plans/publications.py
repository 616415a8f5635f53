"""Figures for readers outside the warehouse: the yearly statistics and an anonymous extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.functions.dates import sas_day_to_date, truncate_int
from starlane.functions.text import strip
from starlane.plans.arrivals import age_group
from starlane.plans.corrections import current_versions
from starlane.plans.visitors import CURRENT_OF_BOTH_SQL, UNLISTED_STATE
from starlane.session import stored

ALL_MARKETS = "all"
# What the extract tells of a record, and what it gives up first when too few travellers are alike.
TRAITS = ["month_start", "i94res", "state_code", "i94visa", "age_group", "gender"]
GIVEN_UP = ["state_code", "i94res"]


def _with_state(records: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Add ``state_code``: the first address's state where it is listed, else the catch-all 99."""
    listed = state_codes.select(strip("code").alias("i94addr")).distinct().withColumn("_listed", F.lit(True))
    return records.join(listed, "i94addr", "left").withColumn(
        "state_code", F.when(F.col("_listed"), F.col("i94addr")).otherwise(UNLISTED_STATE)).drop("_listed")


def annual_visitor_report(records: DataFrame, state_codes: DataFrame, year: int = 2016, top: int = 20) -> DataFrame:
    """Visitors of a year beside the year before, by five traits, for all markets and the largest ones.

    A market is a country of residence; countries that tie with the last of
    the ``top`` stay. Records are counted once per country and value; totals,
    ranks and the figures of all markets come from these counts.
    """
    def section(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("section"), value.cast("string").alias("value"))

    arrival_year = F.year(sas_day_to_date("arrdate"))
    sections = F.array(
        section("visatype", F.col("visatype")), section("mode", truncate_int("i94mode")),
        section("age_group", age_group(truncate_int("i94bir"))), section("state", F.col("state_code")),
        section("port", F.col("i94port")))
    visits = _with_state(current_versions(records).where(arrival_year.isin(year, year - 1)), state_codes)
    counts = stored(
        visits.select(truncate_int("i94res").alias("i94res"), (arrival_year == year).alias("now"), F.inline(sections))
        .groupBy("i94res", "section", "value")
        .agg(F.count_if("now").alias("arrivals"), F.count_if(~F.col("now")).alias("previous")), "visitor-counts")
    # Every record has one value in each section, so any of them gives a country's total.
    totals = counts.where("section = 'mode' and i94res is not null").groupBy("i94res").agg(
        F.sum("arrivals").alias("total")).where("total > 0")
    least = totals.orderBy(F.desc("total")).limit(top).agg(F.min("total")).scalar()
    markets = totals.where(F.col("total") >= least).select("i94res", F.col("i94res").cast("string").alias("market"))
    figures = [F.sum(c).alias(c) for c in ("arrivals", "previous")]
    by_market = counts.join(markets, "i94res").groupBy("market", "section", "value").agg(*figures).unionByName(
        counts.groupBy(F.lit(ALL_MARKETS).alias("market"), "section", "value").agg(*figures))
    sizes = by_market.where("section = 'mode'").groupBy("market").agg(F.sum("arrivals").alias("total"))
    return by_market.join(sizes, "market").select(
        "market", "section", "value", "arrivals", "previous", F.try_divide("arrivals", "total").alias("share"),
        F.try_divide(F.col("arrivals") - F.col("previous"), F.col("previous")).alias("growth"))


def public_arrivals_extract(records: DataFrame, state_codes: DataFrame, least: int = 10) -> DataFrame:
    """Counts of records alike in six coarse traits, none of fewer than ``least`` travellers.

    Records in smaller groups give up the state, then the country as well, and
    are grouped anew among themselves; what is still left forms one row
    without traits. Travellers are counted by admission number. After the
    first step the data holds one row per group and traveller, and whatever
    goes on belongs to groups of fewer than ``least`` travellers.
    """
    current = _with_state(current_versions(records), state_codes)
    left = current.groupBy(
        F.trunc(sas_day_to_date("arrdate"), "month").alias("month_start"), truncate_int("i94res").alias("i94res"),
        "state_code", truncate_int("i94visa").alias("i94visa"),
        age_group(truncate_int("i94bir")).alias("age_group"), "gender",
        truncate_int("admnum", "bigint").alias("traveller")).agg(F.count(F.lit(1)).alias("records"))
    # Structs are equal where both lack the same trait, so they can be joined on.
    alike = F.struct(*TRAITS).alias("alike")
    released = []
    for level in range(len(GIVEN_UP) + 1):
        if level:
            lost = GIVEN_UP[level - 1]
            left = (left.withColumn(lost, F.lit(None).cast(left.schema[lost].dataType))
                    .groupBy(*TRAITS, "traveller").agg(F.sum("records").alias("records")))
        left = stored(left, "extract-travellers")
        groups = stored(left.groupBy(alike).agg(F.count("traveller").alias("travellers"),
                                                F.sum("records").alias("records")), "extract-groups")
        released.append(groups.where(F.col("travellers") >= least)
                        .select(F.lit(level).alias("level"), "alike.*", "records"))
        small = groups.where(F.col("travellers") < least).select("alike")
        left = left.withColumn("alike", alike).join(small, "alike", "left_semi").drop("alike")
    rest = left.agg(F.sum("records").alias("records")).where("records is not null")
    result = rest.select(F.lit(len(released)).alias("level"), *[
        F.lit(None).cast(left.schema[name].dataType).alias(name) for name in TRAITS], "records")
    for part in released:
        result = result.unionByName(part)
    return result


_AGE = """CASE WHEN trunc(i94bir) IS NULL OR trunc(i94bir) < 0 THEN 'unknown' WHEN trunc(i94bir) <= 17 THEN '0-17'
     WHEN trunc(i94bir) <= 24 THEN '18-24' WHEN trunc(i94bir) <= 34 THEN '25-34' WHEN trunc(i94bir) <= 44 THEN '35-44'
     WHEN trunc(i94bir) <= 54 THEN '45-54' WHEN trunc(i94bir) <= 64 THEN '55-64' ELSE '65+' END"""
_RECORDS = f"""
WITH r AS (SELECT CAST(trunc(i94res) AS INTEGER) AS i94res, DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS came,
                  coalesce(s.code, '99') AS state_code, CAST(trunc(i94visa) AS INTEGER) AS i94visa, {_AGE} AS age_group,
                  gender, CAST(trunc(admnum) AS BIGINT) AS admnum, visatype, i94port,
                  CAST(CAST(trunc(i94mode) AS INTEGER) AS VARCHAR) AS mode
           FROM ({CURRENT_OF_BOTH_SQL}) LEFT JOIN (SELECT DISTINCT trim(code) AS code FROM state_codes) s
             ON i94addr = s.code)"""

ANNUAL_VISITOR_REPORT_SQL = f"""{_RECORDS},
y AS (SELECT *, year(came) = 2016 AS now FROM r WHERE year(came) IN (2015, 2016)),
c AS (SELECT i94res, count(*) AS n FROM y WHERE now AND i94res IS NOT NULL GROUP BY i94res),
m AS (SELECT 'all' AS market, y.* FROM y
      UNION ALL SELECT CAST(i94res AS VARCHAR), y.* FROM y
      WHERE i94res IN (SELECT i94res FROM c WHERE (SELECT count(*) FROM c o WHERE o.n > c.n) < 20)),
v AS ({' UNION ALL '.join(f"SELECT market, now, '{name}' AS section, {value} AS value FROM m" for name, value in (
    ('visatype', 'visatype'), ('mode', 'mode'), ('age_group', 'age_group'), ('state', 'state_code'),
    ('port', 'i94port')))}),
g AS (SELECT market, section, value, count(*) FILTER (WHERE now) AS arrivals,
             count(*) FILTER (WHERE NOT now) AS previous FROM v GROUP BY ALL)
SELECT *, arrivals / nullif(sum(arrivals) OVER (PARTITION BY market, section), 0) AS share,
       (arrivals - previous) / nullif(previous, 0) AS growth FROM g
"""

_GROUP = "PARTITION BY month_start, i94res, state_code, i94visa, age_group, gender"
PUBLIC_ARRIVALS_EXTRACT_SQL = f"""{_RECORDS},
l0 AS (SELECT *, count(DISTINCT admnum) OVER ({_GROUP}) AS n
       FROM (SELECT * REPLACE (CAST(date_trunc('month', came) AS DATE) AS came) FROM r) t(
         i94res, month_start, state_code, i94visa, age_group, gender, admnum, visatype, i94port, mode)),
l1 AS (SELECT * EXCLUDE n, count(DISTINCT admnum) OVER ({_GROUP}) AS n
       FROM (SELECT * REPLACE (CAST(NULL AS VARCHAR) AS state_code) FROM l0 WHERE n < 10)),
l2 AS (SELECT * EXCLUDE n, count(DISTINCT admnum) OVER ({_GROUP}) AS n
       FROM (SELECT * REPLACE (CAST(NULL AS INTEGER) AS i94res) FROM l1 WHERE n < 10)),
a AS (SELECT 0 AS level, * FROM l0 WHERE n >= 10 UNION ALL SELECT 1, * FROM l1 WHERE n >= 10
      UNION ALL SELECT 2, * FROM l2 WHERE n >= 10)
SELECT level, month_start, i94res, state_code, i94visa, age_group, gender, count(*) AS records FROM a GROUP BY ALL
UNION ALL SELECT 3, NULL, NULL, NULL, NULL, NULL, NULL, count(*) FROM l2 WHERE n < 10 HAVING count(*) > 0
"""
