"""Analytical reports over the cleaned arrivals.

Every report aggregates the fact first (partial aggregation on the map side,
so a hot port or country collapses before the shuffle) and only then ranks,
shares or joins the small aggregated result. Windows are always partitioned
by a key of the aggregated rows, never over the raw fact.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.functions.dates import (admitted_until, epoch_to_date, file_date,
                                      iso_weekday, sas_day_to_date)
from starlane.plans import tables
from starlane.plans.star import country_names, first_airport_per_code
from starlane.plans.tables import port_labels
from starlane.sources.tables import PLACE

# Age groups: label, lowest and highest age (inclusive; None = open).
AGE_GROUPS = [("0-17", 0, 17), ("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44),
              ("45-54", 45, 54), ("55-64", 55, 64), ("65+", 65, None)]

# Travel mode codes: air, sea, land, not reported.
MODE_COLUMNS = [("air", 1), ("sea", 2), ("land", 3), ("not_reported", 9)]

# Date before which an admitted traveller without a departure counts as past due.
OVERSTAY_AS_OF = _dt.date(2017, 6, 30)


def _arrivals() -> Column:
    return F.sum("count").cast("bigint").alias("arrivals")


def _share(value: str, partition: list[str]) -> Column:
    """value / total of value within the partition (null when the total is 0)."""
    total = F.sum(value).over(Window.partitionBy(*partition))
    return F.try_divide(F.col(value).cast("double"), total)


def _rank(partition: list[str], value: str) -> Column:
    """1 + number of rows of the partition with a larger value; ties share a rank."""
    return F.rank().over(Window.partitionBy(*partition).orderBy(F.col(value).desc()))


def age_group(age: Column) -> Column:
    expr = F.when(age.isNull() | (age < 0), F.lit("unknown"))
    for label, low, high in AGE_GROUPS:
        cond = age >= low if high is None else (age >= low) & (age <= high)
        expr = expr.when(cond, F.lit(label))
    return expr


def age_group_distribution(clean: DataFrame) -> DataFrame:
    """Arrivals by visa category and age group, with each group's share of its category."""
    g = clean.groupBy("i94visa", age_group(F.col("i94bir")).alias("age_group")).agg(_arrivals())
    return g.select("i94visa", "age_group", "arrivals",
                    _share("arrivals", ["i94visa"]).alias("share"))


def age_mix_by_port(clean: DataFrame) -> DataFrame:
    """Age-group mix of arrivals per port of entry, with each group's share of the port.

    Uses the same age groups as ``age_group_distribution``; null or negative
    ages are 'unknown'.
    """
    g = clean.where(F.col("i94port").isNotNull()) \
        .groupBy("i94port", age_group(F.col("i94bir")).alias("age_group")).agg(_arrivals())
    return g.select("i94port", "age_group", "arrivals",
                    _share("arrivals", ["i94port"]).alias("share"))


def airline_share_by_port(clean: DataFrame) -> DataFrame:
    """Each carrier's arrivals and share of arrivals at each port of entry."""
    g = clean.groupBy("i94port", "airline").agg(_arrivals())
    return g.select("i94port", "airline", "arrivals",
                    _share("arrivals", ["i94port"]).alias("share"))


def gender_mix_by_country(clean: DataFrame) -> DataFrame:
    """Female, male, other and missing gender counts per country of citizenship."""
    gender = F.col("gender")

    def rows(cond):
        return F.count(F.when(cond, 1))

    g = clean.groupBy("i94cit").agg(
        rows(gender == "F").alias("female"), rows(gender == "M").alias("male"),
        rows(gender.isNotNull() & ~gender.isin("F", "M")).alias("other"),
        rows(gender.isNull()).alias("missing"))
    return g.withColumn("female_share", F.try_divide(
        F.col("female").cast("double"), (F.col("female") + F.col("male")).cast("double")))


def travel_mode_mix(clean: DataFrame) -> DataFrame:
    """Arrivals by travel mode for each country of residence."""
    mode = F.col("i94mode")
    aggs = [F.count(F.when(mode == code, 1)).alias(name) for name, code in MODE_COLUMNS]
    aggs.append(F.count(F.when(mode.isNull() | ~mode.isin(*[c for _, c in MODE_COLUMNS]), 1))
                .alias("missing"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return clean.groupBy("i94res").agg(*aggs)


def weekday_pattern(clean: DataFrame) -> DataFrame:
    """Arrivals by ISO day of the week for each visa category.

    The weekday is derived from ``start_time`` exactly as the calendar
    dimension derives it, so no join with the dimension is needed; rows
    without a ``start_time`` have no calendar row and are left out.
    """
    dated = clean.where(F.col("start_time").isNotNull())
    g = dated.groupBy("i94visa", iso_weekday(epoch_to_date("start_time")).alias("weekday")) \
        .agg(_arrivals())
    return g.select("i94visa", "weekday", "arrivals",
                    _share("arrivals", ["i94visa"]).alias("share"))


def top_ports_by_country(clean: DataFrame, country: DataFrame, top: int = 5) -> DataFrame:
    """For each country of residence, the ports with the most arrivals (ties kept)."""
    g = (clean.where(F.col("i94res").isNotNull())
         .groupBy("i94res", "i94port").agg(_arrivals())
         .withColumn("rank", _rank(["i94res"], "arrivals"))
         .where(F.col("rank") <= top))
    names = country_names(country).withColumnRenamed("code", "i94res")
    return g.join(names, "i94res", "left").select("i94res", "country", "i94port", "arrivals",
                                                  F.col("rank").cast("int"))


def visa_post_ranking(clean: DataFrame, top: int = 10) -> DataFrame:
    """For each visa category, the issuing posts with the most arrivals (ties kept)."""
    g = (clean.where(F.col("visapost").isNotNull() & F.col("i94visa").isNotNull())
         .groupBy("i94visa", "visapost").agg(_arrivals())
         .withColumn("rank", _rank(["i94visa"], "arrivals"))
         .where(F.col("rank") <= top))
    return g.select("i94visa", "visapost", "arrivals", F.col("rank").cast("int"))


def arrivals_by_port_month(clean: DataFrame, ports: DataFrame) -> DataFrame:
    """Monthly arrivals per port with the port's name and rank within the month."""
    day = epoch_to_date("start_time")
    g = (clean.groupBy(F.year(day).alias("year"), F.month(day).alias("month"), "i94port")
         .agg(_arrivals())
         .withColumn("rank", _rank(["year", "month"], "arrivals")))
    labels = port_labels(ports).select(F.col("code").alias("i94port"),
                                       F.col("label").alias("port_label"))
    return g.join(labels, "i94port", "left").select(
        "year", "month", "i94port", "port_label", "arrivals", F.col("rank").cast("int"))


def monthly_growth_by_country(clean: DataFrame) -> DataFrame:
    """Arrivals per country of residence and month with the change from the month before."""
    month_start = F.trunc(epoch_to_date("start_time"), "month")
    g = (clean.where(F.col("i94res").isNotNull())
         .groupBy("i94res", month_start.alias("month_start")).agg(_arrivals()))
    w = Window.partitionBy("i94res").orderBy("month_start")
    prev_month = F.lag("month_start").over(w)
    prev = F.when(prev_month == F.add_months("month_start", -1), F.lag("arrivals").over(w))
    out = g.withColumn("prev_arrivals", prev)
    return out.select(
        "i94res", "month_start", "arrivals", "prev_arrivals",
        (F.col("arrivals") - F.col("prev_arrivals")).alias("change"),
        F.try_divide((F.col("arrivals") - F.col("prev_arrivals")).cast("double"),
                     F.col("prev_arrivals").cast("double")).alias("growth"))


def port_airline_monthly_trend(clean: DataFrame) -> DataFrame:
    """Arrivals per port, carrier and arrival month with the change from the month before.

    Follows carriers entering or leaving a port: ``prev_arrivals`` is null
    when the carrier had no arrivals at the port in the preceding month.
    The window runs over the aggregated months of one (port, carrier).
    """
    month_start = F.trunc(epoch_to_date("start_time"), "month")
    g = (clean.where(F.col("i94port").isNotNull() & F.col("airline").isNotNull())
         .groupBy("i94port", "airline", month_start.alias("month_start")).agg(_arrivals()))
    w = Window.partitionBy("i94port", "airline").orderBy("month_start")
    prev = F.when(F.lag("month_start").over(w) == F.add_months("month_start", -1),
                  F.lag("arrivals").over(w))
    return g.withColumn("prev_arrivals", prev).select(
        "i94port", "airline", "month_start", "arrivals", "prev_arrivals",
        (F.col("arrivals") - F.col("prev_arrivals")).alias("change"))


def cumulative_arrivals_by_country(clean: DataFrame) -> DataFrame:
    """Daily arrivals per country of residence with the running total."""
    g = (clean.where(F.col("i94res").isNotNull())
         .groupBy("i94res", epoch_to_date("start_time").alias("arrival_day")).agg(_arrivals()))
    w = (Window.partitionBy("i94res").orderBy("arrival_day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return g.withColumn("running_total", F.sum("arrivals").over(w))


def daily_port_calendar(clean: DataFrame, year: int = 2016) -> DataFrame:
    """Dense daily arrivals per port for every day of one year, zero on quiet days.

    Each port's calendar is generated from the port row itself (``sequence``
    + ``explode``), then the daily counts are joined on (port, day); no cross
    product is formed.
    """
    first, last = _dt.date(year, 1, 1), _dt.date(year, 12, 31)
    daily = (clean.where(F.col("i94port").isNotNull())
             .withColumn("day", epoch_to_date("start_time"))
             .where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last)))
             .groupBy("i94port", "day").agg(_arrivals()))
    ports = daily.select("i94port").distinct()
    calendar = ports.select("i94port", F.explode(
        F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day"))
    return (calendar.join(daily, ["i94port", "day"], "left")
            .select("i94port", "day", F.coalesce("arrivals", F.lit(0)).cast("bigint")
                    .alias("arrivals")))


def arrival_cube(clean: DataFrame) -> DataFrame:
    """Arrivals for every combination of month, visa category and mode, with all subtotals.

    ``level`` is Spark's grouping id over (month, i94visa, i94mode): bit 2 set
    when month is rolled up, bit 1 for the visa category, bit 0 for the mode.
    """
    month = F.month(epoch_to_date("start_time")).alias("month")
    g = clean.cube(month, "i94visa", "i94mode").agg(F.grouping_id().alias("level"), _arrivals())
    return g.select(F.col("level").cast("int"), "month", "i94visa", "i94mode", "arrivals")


def _nights(clean: DataFrame) -> DataFrame:
    stays = clean.where(F.col("arrdate").isNotNull() & F.col("depdate").isNotNull()
                        & (F.col("depdate") >= F.col("arrdate")))
    return stays.withColumn("nights", F.col("depdate") - F.col("arrdate"))


def _percentile_disc(q: float, col: str) -> Column:
    """Smallest value v with at least a fraction q of the group's values <= v."""
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {col})")


def stay_length_stats(clean: DataFrame) -> DataFrame:
    """Nights stayed per visa class: count, mean, median, 90th percentile and maximum.

    The exact percentiles keep one counter per distinct nights value, so a
    hot visa class costs memory bounded by the range of stay lengths.
    """
    return _nights(clean).groupBy("visatype").agg(
        F.count(F.lit(1)).alias("n"), F.avg("nights").alias("mean_nights"),
        _percentile_disc(0.5, "nights").cast("int").alias("median_nights"),
        _percentile_disc(0.9, "nights").cast("int").alias("p90_nights"),
        F.max("nights").cast("int").alias("max_nights"))


def stay_length_by_country(clean: DataFrame) -> DataFrame:
    """Nights stayed per country of residence and visa category: count, mean, median, p90.

    Shows which markets stay longest; percentiles are exact (one counter per
    distinct nights value, so memory stays bounded for a hot country).
    """
    return _nights(clean).groupBy("i94res", "i94visa").agg(
        F.count(F.lit(1)).alias("n"), F.avg("nights").alias("mean_nights"),
        _percentile_disc(0.5, "nights").cast("int").alias("median_nights"),
        _percentile_disc(0.9, "nights").cast("int").alias("p90_nights"))


def approx_stay_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of nights per visa class."""
    q = F.percentile_approx("nights", [0.5, 0.9, 0.99], accuracy)
    g = _nights(clean).groupBy("visatype").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("visatype", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99"))


def overstay_report(arrivals: DataFrame, as_of: _dt.date = OVERSTAY_AS_OF) -> DataFrame:
    """Per visa class, admitted travellers who left late or are past due without departure."""
    dated = arrivals.select("visatype", admitted_until("dtaddto").alias("until_date"),
                         sas_day_to_date("depdate").alias("departure_date")) \
        .where(F.col("until_date").isNotNull())
    g = dated.groupBy("visatype").agg(
        F.count(F.lit(1)).alias("admitted"),
        F.count(F.when(F.col("departure_date") > F.col("until_date"), 1)).alias("left_late"),
        F.count(F.when(F.col("departure_date").isNull()
                       & (F.col("until_date") < F.lit(as_of)), 1)).alias("no_departure_past_due"))
    return g.withColumn("overstay_share", F.try_divide(
        (F.col("left_late") + F.col("no_departure_past_due")).cast("double"),
        F.col("admitted").cast("double")))


def late_arrival_report(arrivals: DataFrame) -> DataFrame:
    """Per monthly file, records that arrived before or after the file's month."""
    yr, mon = F.col("i94yr").try_cast("int"), F.col("i94mon").try_cast("int")
    rows = arrivals.select(yr.alias("i94yr"), mon.alias("i94mon"),
                           sas_day_to_date("arrdate").alias("arrival"))
    valid = F.col("i94mon").between(1, 12) & F.col("i94yr").between(1, 9999)
    rows = rows.withColumn("month_start",
                           F.when(valid, F.make_date("i94yr", "i94mon", F.lit(1))))
    late = F.col("arrival") < F.col("month_start")
    return rows.groupBy("i94yr", "i94mon").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max(F.when(late, F.datediff("month_start", "arrival"))).cast("int").alias("max_lag_days"),
        F.count(F.when(F.col("arrival") > F.last_day("month_start"), 1)).alias("after_rows"))


def duplicate_record_report(arrivals: DataFrame) -> DataFrame:
    """Record numbers filed more than once, telling exact copies from conflicting versions.

    Versions are told apart by a 96-bit fingerprint of the whole row (two
    independent hashes over every value and whether it is null), and
    identical rows collapse in a first, map-side aggregation. The shuffle
    therefore carries a record number, a fingerprint and a date per row
    instead of all 28 columns.
    """
    # Hash functions skip nulls, so a value moved to another column would go unnoticed without the flags.
    values = [v for c in arrivals.columns for v in (F.col(c).isNull(), F.col(c))]
    fingerprint = F.struct(F.xxhash64(*values), F.hash(*values))
    versions = arrivals.groupBy(F.col("cicid"), fingerprint.alias("_row")).agg(
        F.count(F.lit(1)).alias("_copies"), F.max(file_date("dtadfile")).alias("_filed"))
    g = versions.groupBy(F.col("cicid").try_cast("bigint").alias("cicid")).agg(
        F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions"),
        F.max("_filed").alias("latest_file_date"))
    return g.where(F.col("copies") > 1).select(
        "cicid", "copies", "versions", (F.col("versions") == 1).alias("exact_only"),
        "latest_file_date")


def port_states(ports: DataFrame) -> DataFrame:
    """(i94port, port_state): the text after the last comma of the port's label, trimmed;
    null when the label has no comma. The smallest label counts when a code has several."""
    return port_labels(ports).select(
        F.col("code").alias("i94port"),
        F.when(F.col("label").contains(","),
               F.regexp_replace(F.regexp_extract("label", r",([^,]*)$", 1), r"^\s+|\s+$", ""))
        .alias("port_state"))


def in_state_arrivals(clean: DataFrame, ports: DataFrame) -> DataFrame:
    """Per port, the share of arrivals whose first address is in the port's own state."""
    labels = port_states(ports)
    by_state = (clean.where(F.col("i94port").isNotNull())
                .groupBy("i94port", "i94addr").agg(_arrivals()))
    joined = by_state.join(labels, "i94port", "left")
    g = joined.groupBy("i94port", "port_state").agg(
        F.sum("arrivals").alias("arrivals"),
        F.coalesce(F.sum(F.when(F.col("i94addr") == F.col("port_state"), F.col("arrivals"))),
                   F.lit(0)).cast("bigint").alias("in_state"))
    return g.select("i94port", "port_state", F.col("arrivals").cast("bigint"), "in_state",
                    F.try_divide(F.col("in_state").cast("double"),
                                 F.col("arrivals").cast("double")).alias("share"))


def arrivals_per_capita_by_state(clean: DataFrame, population: DataFrame) -> DataFrame:
    """Arrivals per thousand residents of the large cities of each destination state."""
    residents = (population.select("statecode", "city", "state", "totalpopulation").distinct()
                 .groupBy("statecode").agg(F.sum("totalpopulation").alias("residents")))
    counts = (clean.groupBy(F.col("i94addr").alias("statecode"))
              .agg(F.count(F.lit(1)).alias("arrivals")))
    out = residents.join(counts, "statecode", "left") \
        .withColumn("arrivals", F.coalesce("arrivals", F.lit(0)).cast("bigint"))
    per = F.when(F.col("arrivals") == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("arrivals") * F.lit(1000.0), F.col("residents").cast("double")))
    return out.select("statecode", "arrivals", F.col("residents").cast("bigint"),
                      per.alias("per_1000"))


def arrivals_by_airport_type(clean: DataFrame, airports: DataFrame) -> DataFrame:
    """Arrivals through US airports by airport type and region; unmatched ports apart."""
    per_port = clean.groupBy("i94port").agg(_arrivals())
    air = first_airport_per_code(airports).select(F.col("iata_code").alias("i94port"),
                                                  "type", "iso_region")
    joined = per_port.join(air, "i94port", "left")
    return joined.groupBy("type", "iso_region").agg(
        F.sum("arrivals").cast("bigint").alias("arrivals"),
        F.count_distinct("i94port").alias("ports"))


def destination_climate(clean: DataFrame, population: DataFrame,
                        temperatures: DataFrame) -> DataFrame:
    """Arrivals per destination state and calendar month beside its cities' mean temperature.

    Temperatures are summed per (city, month) before they meet the
    state-to-city map, so the join carries one row per city and month.
    """
    city_states = population.select("statecode", "city").distinct()
    temps = (temperatures.where((F.col("Country") == "United States")
                                & F.col("AverageTemperature").isNotNull())
             .groupBy(F.col("City").alias("city"), F.month("dt").alias("month"))
             .agg(F.sum("AverageTemperature").alias("_sum"),
                  F.count("AverageTemperature").alias("_n")))
    state_temps = (temps.join(city_states, "city")
                   .groupBy("statecode", "month")
                   .agg((F.sum("_sum") / F.sum("_n")).alias("mean_temperature")))
    arrivals = (clean.groupBy(F.col("i94addr").alias("statecode"),
                              F.month(epoch_to_date("start_time")).alias("month"))
                .agg(_arrivals()))
    grid = (population.select("statecode").distinct()
            .select("statecode", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")))
    return (grid.join(arrivals, ["statecode", "month"], "left")
            .join(state_temps, ["statecode", "month"], "left")
            .select("statecode", F.col("month").cast("int"),
                    F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"),
                    "mean_temperature"))


def approx_distinct_countries_per_port(arrivals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct countries of residence per port."""
    return (arrivals.where(F.col("i94port").isNotNull())
            .groupBy("i94port")
            .agg(F.approx_count_distinct("i94res", rsd).cast("bigint").alias("countries")))


def approx_top_airlines(arrivals: DataFrame, support: float = 0.02) -> DataFrame:
    """Carriers with at least ``support`` of the arrivals that name a carrier.

    Counts come from a partial (map-side) hash aggregation, so each task
    ships one counter per carrier it saw; the counts are therefore exact,
    well within the tolerance of a heavy-hitters sketch. The total is a
    scalar subquery, evaluated once, so no step gathers the carriers into
    one partition.
    """
    per = (arrivals.where(F.col("airline").isNotNull())
           .groupBy("airline").agg(F.count(F.lit(1)).alias("est_arrivals")))
    total = per.agg(F.sum("est_arrivals")).scalar()
    return per.where(F.col("est_arrivals") >= F.lit(support) * total) \
        .select("airline", "est_arrivals")


def sample_arrivals_by_visa(arrivals: DataFrame, seed: int = 42,
                            fractions: dict[int, float] | None = None) -> DataFrame:
    """Stratified Bernoulli sample: each row kept independently with its category's rate.

    The draw is a hash of the seed and the row's place in its file (column
    ``_place``), so the same seed and files give the same rows on any cluster.
    """
    fractions = fractions or {1: 0.1, 2: 0.01, 3: 0.1}
    rate = F.lit(0.0)
    for code, p in sorted(fractions.items(), reverse=True):
        rate = F.when(F.col("i94visa") == float(code), F.lit(p)).otherwise(rate)
    draw = F.pmod(F.xxhash64(F.lit(seed), PLACE), F.lit(1 << 52)) / float(1 << 52)
    return arrivals.where(draw < rate).drop(PLACE)


def decode_dates(arrivals: DataFrame) -> DataFrame:
    """An arrival record's four encoded dates as calendar dates."""
    return arrivals.select(
        F.col("cicid").try_cast("bigint").alias("cicid"),
        sas_day_to_date("arrdate").alias("arrival_date"),
        sas_day_to_date("depdate").alias("departure_date"),
        file_date("dtadfile").alias("file_date"),
        admitted_until("dtaddto").alias("until_date"))


# DuckDB statements of the same reports over the raw tables (views named as the
# tables). Tests compare each report with its statement.
_CLEAN = f"WITH clean AS ({tables.CLEAN_IMMIGRATION_SQL})"
_DAY = "(DATE '1970-01-01' + CAST(floor(start_time / 86400) AS INTEGER))"
_SAS_DAY = "(DATE '1960-01-01' + CAST(trunc({0}) AS INTEGER))"
_YMD = ("CASE WHEN regexp_full_match({0}, '[0-9]{{8}}') "
        "THEN CAST(try_strptime({0}, '%Y%m%d') AS DATE) END")
_MDY = ("CASE WHEN regexp_full_match({0}, '[0-9]{{8}}') "
        "THEN CAST(try_strptime({0}, '%m%d%Y') AS DATE) END")
_COUNTRY = f"SELECT code, min(country) AS country FROM ({tables.DIM_COUNTRY_SQL}) GROUP BY code"
_PORT = f"SELECT code, min(label) AS label FROM ({tables.LOOKUP_PORTS_SQL}) GROUP BY code"

AGE_GROUP_DISTRIBUTION_SQL = f"""{_CLEAN},
g AS (SELECT i94visa,
        CASE WHEN i94bir IS NULL OR i94bir < 0 THEN 'unknown' WHEN i94bir <= 17 THEN '0-17'
             WHEN i94bir <= 24 THEN '18-24' WHEN i94bir <= 34 THEN '25-34'
             WHEN i94bir <= 44 THEN '35-44' WHEN i94bir <= 54 THEN '45-54'
             WHEN i94bir <= 64 THEN '55-64' ELSE '65+' END AS age_group,
        CAST(sum(count) AS BIGINT) AS arrivals
      FROM clean GROUP BY ALL)
SELECT i94visa, age_group, arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY i94visa) AS share FROM g
"""

AIRLINE_SHARE_BY_PORT_SQL = f"""{_CLEAN},
g AS (SELECT i94port, airline, CAST(sum(count) AS BIGINT) AS arrivals FROM clean GROUP BY ALL)
SELECT i94port, airline, arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY i94port) AS share FROM g
"""

GENDER_MIX_BY_COUNTRY_SQL = f"""{_CLEAN},
g AS (SELECT i94cit, count(*) FILTER (WHERE gender = 'F') AS female,
             count(*) FILTER (WHERE gender = 'M') AS male,
             count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('F', 'M')) AS other,
             count(*) FILTER (WHERE gender IS NULL) AS missing
      FROM clean GROUP BY i94cit)
SELECT *, CASE WHEN female + male = 0 THEN NULL ELSE female / (female + male) END
          AS female_share FROM g
"""

TRAVEL_MODE_MIX_SQL = f"""{_CLEAN}
SELECT i94res, count(*) FILTER (WHERE i94mode = 1) AS air,
       count(*) FILTER (WHERE i94mode = 2) AS sea, count(*) FILTER (WHERE i94mode = 3) AS land,
       count(*) FILTER (WHERE i94mode = 9) AS not_reported,
       count(*) FILTER (WHERE i94mode IS NULL OR i94mode NOT IN (1, 2, 3, 9)) AS missing,
       count(*) AS total
FROM clean GROUP BY i94res
"""

WEEKDAY_PATTERN_SQL = f"""{_CLEAN},
g AS (SELECT i94visa, CAST(isodow({_DAY}) AS INTEGER) AS weekday,
             CAST(sum(count) AS BIGINT) AS arrivals
      FROM clean WHERE start_time IS NOT NULL GROUP BY ALL)
SELECT i94visa, weekday, arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY i94visa) AS share FROM g
"""

TOP_PORTS_BY_COUNTRY_SQL = f"""{_CLEAN},
g AS (SELECT i94res, i94port, CAST(sum(count) AS BIGINT) AS arrivals
      FROM clean WHERE i94res IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY i94res ORDER BY arrivals DESC) AS INTEGER)
                AS rank FROM g)
SELECT r.i94res, c.country, r.i94port, r.arrivals, r.rank
FROM r LEFT JOIN ({_COUNTRY}) c ON r.i94res = c.code WHERE r.rank <= 5
"""

VISA_POST_RANKING_SQL = f"""{_CLEAN},
g AS (SELECT i94visa, visapost, CAST(sum(count) AS BIGINT) AS arrivals FROM clean
      WHERE visapost IS NOT NULL AND i94visa IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY i94visa ORDER BY arrivals DESC) AS INTEGER)
                AS rank FROM g)
SELECT * FROM r WHERE rank <= 10
"""

ARRIVALS_BY_PORT_MONTH_SQL = f"""{_CLEAN},
g AS (SELECT CAST(year({_DAY}) AS INTEGER) AS year, CAST(month({_DAY}) AS INTEGER) AS month,
             i94port, CAST(sum(count) AS BIGINT) AS arrivals FROM clean GROUP BY ALL)
SELECT g.year, g.month, g.i94port, p.label AS port_label, g.arrivals,
       CAST(rank() OVER (PARTITION BY g.year, g.month ORDER BY g.arrivals DESC) AS INTEGER)
         AS rank
FROM g LEFT JOIN ({_PORT}) p ON g.i94port = p.code
"""

MONTHLY_GROWTH_BY_COUNTRY_SQL = f"""{_CLEAN},
g AS (SELECT i94res, CAST(date_trunc('month', {_DAY}) AS DATE) AS month_start,
             CAST(sum(count) AS BIGINT) AS arrivals
      FROM clean WHERE i94res IS NOT NULL GROUP BY ALL)
SELECT g.i94res, g.month_start, g.arrivals, p.arrivals AS prev_arrivals,
       g.arrivals - p.arrivals AS change,
       (g.arrivals - p.arrivals) / p.arrivals AS growth
FROM g LEFT JOIN g p ON g.i94res = p.i94res
  AND p.month_start = CAST(g.month_start - INTERVAL 1 MONTH AS DATE)
"""

CUMULATIVE_ARRIVALS_BY_COUNTRY_SQL = f"""{_CLEAN},
g AS (SELECT i94res, {_DAY} AS arrival_day, CAST(sum(count) AS BIGINT) AS arrivals
      FROM clean WHERE i94res IS NOT NULL GROUP BY ALL)
SELECT *, CAST(sum(arrivals) OVER (PARTITION BY i94res ORDER BY arrival_day
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM g
"""

DAILY_PORT_CALENDAR_SQL = f"""{_CLEAN},
d AS (SELECT i94port, {_DAY} AS day, count FROM clean WHERE i94port IS NOT NULL),
y AS (SELECT * FROM d WHERE day BETWEEN DATE '2016-01-01' AND DATE '2016-12-31'),
ports AS (SELECT DISTINCT i94port FROM y),
days AS (SELECT CAST(generate_series AS DATE) AS day
         FROM generate_series(DATE '2016-01-01', DATE '2016-12-31', INTERVAL 1 DAY)),
g AS (SELECT i94port, day, sum(count) AS arrivals FROM y GROUP BY ALL)
SELECT p.i94port, days.day, CAST(coalesce(g.arrivals, 0) AS BIGINT) AS arrivals
FROM ports p CROSS JOIN days LEFT JOIN g ON g.i94port = p.i94port AND g.day = days.day
"""

ARRIVAL_CUBE_SQL = f"""{_CLEAN},
d AS (SELECT CAST(month({_DAY}) AS INTEGER) AS month, i94visa, i94mode, count FROM clean)
SELECT CAST(GROUPING(month, i94visa, i94mode) AS INTEGER) AS level, month, i94visa, i94mode,
       CAST(sum(count) AS BIGINT) AS arrivals
FROM d GROUP BY CUBE (month, i94visa, i94mode)
"""

_STAYS = f"""{_CLEAN},
s AS (SELECT visatype, depdate - arrdate AS nights FROM clean
      WHERE arrdate IS NOT NULL AND depdate IS NOT NULL AND depdate >= arrdate),
c AS (SELECT *, cume_dist() OVER (PARTITION BY visatype ORDER BY nights) AS cd FROM s)"""

STAY_LENGTH_STATS_SQL = f"""{_STAYS}
SELECT visatype, count(*) AS n, avg(nights) AS mean_nights,
       CAST(min(nights) FILTER (WHERE cd >= 0.5) AS INTEGER) AS median_nights,
       CAST(min(nights) FILTER (WHERE cd >= 0.9) AS INTEGER) AS p90_nights,
       CAST(max(nights) AS INTEGER) AS max_nights
FROM c GROUP BY visatype
"""

OVERSTAY_REPORT_SQL = f"""
WITH d AS (SELECT visatype, {_MDY.format('dtaddto')} AS until_date,
             {_SAS_DAY.format('depdate')} AS departure_date FROM arrivals),
g AS (SELECT visatype, count(*) AS admitted,
             count(*) FILTER (WHERE departure_date > until_date) AS left_late,
             count(*) FILTER (WHERE departure_date IS NULL AND until_date < DATE '2017-06-30')
               AS no_departure_past_due
      FROM d WHERE until_date IS NOT NULL GROUP BY visatype)
SELECT *, (left_late + no_departure_past_due) / admitted AS overstay_share FROM g
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH d AS (SELECT CAST(trunc(i94yr) AS INTEGER) AS i94yr, CAST(trunc(i94mon) AS INTEGER) AS i94mon,
                  {_SAS_DAY.format('arrdate')} AS arrival FROM arrivals),
m AS (SELECT *, make_date(i94yr, i94mon, 1) AS month_start FROM d)
SELECT i94yr, i94mon, count(*) AS rows,
       count(*) FILTER (WHERE arrival < month_start) AS late_rows,
       CAST(max(date_diff('day', arrival, month_start)) FILTER (WHERE arrival < month_start)
            AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE arrival > last_day(month_start)) AS after_rows
FROM m GROUP BY i94yr, i94mon
"""

DUPLICATE_RECORD_REPORT_SQL = f"""
WITH v AS (SELECT *, count(*) AS copies FROM arrivals GROUP BY ALL),
g AS (SELECT CAST(trunc(cicid) AS BIGINT) AS cicid, CAST(sum(copies) AS BIGINT) AS copies,
             count(*) AS versions, max({_YMD.format('dtadfile')}) AS latest_file_date
      FROM v GROUP BY 1)
SELECT cicid, copies, versions, versions = 1 AS exact_only, latest_file_date
FROM g WHERE copies > 1
"""

IN_STATE_ARRIVALS_SQL = f"""{_CLEAN},
p AS (SELECT code, CASE WHEN contains(label, ',')
                        THEN trim(regexp_extract(label, ',([^,]*)$', 1)) END AS port_state
      FROM ({_PORT}))
SELECT c.i94port, p.port_state, CAST(sum(count) AS BIGINT) AS arrivals,
       CAST(coalesce(sum(count) FILTER (WHERE c.i94addr = p.port_state), 0) AS BIGINT) AS in_state,
       coalesce(sum(count) FILTER (WHERE c.i94addr = p.port_state), 0) / sum(count) AS share
FROM clean c LEFT JOIN p ON c.i94port = p.code
WHERE c.i94port IS NOT NULL GROUP BY c.i94port, p.port_state
"""

ARRIVALS_PER_CAPITA_BY_STATE_SQL = f"""{_CLEAN},
r AS (SELECT statecode, sum(totalpopulation) AS residents FROM (
        SELECT DISTINCT statecode, city, state, totalpopulation
        FROM ({tables.DIM_POPULATION_SQL})) GROUP BY statecode),
a AS (SELECT i94addr AS statecode, count(*) AS arrivals FROM clean GROUP BY 1)
SELECT r.statecode, CAST(coalesce(a.arrivals, 0) AS BIGINT) AS arrivals,
       CAST(r.residents AS BIGINT) AS residents,
       CASE WHEN coalesce(a.arrivals, 0) = 0 THEN 0.0
            ELSE a.arrivals * 1000.0 / r.residents END AS per_1000
FROM r LEFT JOIN a ON r.statecode = a.statecode
"""

_FIRST_AIRPORT = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY iata_code ORDER BY name NULLS FIRST,
    type NULLS FIRST, elevation_ft NULLS FIRST, iso_region NULLS FIRST,
    municipality NULLS FIRST, gps_code NULLS FIRST, local_code NULLS FIRST,
    coordinates NULLS FIRST) AS rn
  FROM ({tables.DIM_AIRPORT_SQL})) WHERE rn = 1"""

ARRIVALS_BY_AIRPORT_TYPE_SQL = f"""{_CLEAN}
SELECT a.type, a.iso_region, CAST(sum(c.count) AS BIGINT) AS arrivals,
       count(DISTINCT c.i94port) AS ports
FROM clean c LEFT JOIN ({_FIRST_AIRPORT}) a ON c.i94port = a.iata_code
GROUP BY a.type, a.iso_region
"""

DESTINATION_CLIMATE_SQL = f"""{_CLEAN},
pop AS ({tables.DIM_POPULATION_SQL}),
cs AS (SELECT DISTINCT statecode, city FROM pop),
t AS (SELECT cs.statecode, CAST(month(t.dt) AS INTEGER) AS month,
             avg(t.AverageTemperature) AS mean_temperature
      FROM city_temperatures t JOIN cs ON t.City = cs.city
      WHERE t.Country = 'United States' AND t.AverageTemperature IS NOT NULL GROUP BY 1, 2),
a AS (SELECT i94addr AS statecode, CAST(month({_DAY}) AS INTEGER) AS month,
             sum(count) AS arrivals FROM clean GROUP BY 1, 2),
grid AS (SELECT s.statecode, CAST(m.month AS INTEGER) AS month
         FROM (SELECT DISTINCT statecode FROM pop) s CROSS JOIN range(1, 13) m(month))
SELECT grid.statecode, grid.month, CAST(coalesce(a.arrivals, 0) AS BIGINT) AS arrivals,
       t.mean_temperature
FROM grid LEFT JOIN a ON grid.statecode = a.statecode AND grid.month = a.month
LEFT JOIN t ON grid.statecode = t.statecode AND grid.month = t.month
"""

DECODE_DATES_SQL = f"""
SELECT CAST(trunc(cicid) AS BIGINT) AS cicid, {_SAS_DAY.format('arrdate')} AS arrival_date,
       {_SAS_DAY.format('depdate')} AS departure_date, {_YMD.format('dtadfile')} AS file_date,
       {_MDY.format('dtaddto')} AS until_date
FROM arrivals
"""


def visa_class_mix(clean: DataFrame) -> DataFrame:
    """Arrivals per arrival month and visa class, with the class's share of its category.

    The category view (business, pleasure, student) hides which classes
    (B1, B2, F1, WT, ...) drive it; this report keeps both levels.
    """
    day = epoch_to_date("start_time")
    g = clean.groupBy(F.year(day).alias("year"), F.month(day).alias("month"), "i94visa",
                      "visatype").agg(_arrivals())
    return g.select("year", "month", "i94visa", "visatype", "arrivals",
                    _share("arrivals", ["year", "month", "i94visa"]).alias("share"))


def arrivals_by_destination_state(normalized: DataFrame) -> DataFrame:
    """Arrivals per listed destination state (others under the catch-all), with shares.

    Takes the rows of ``star.normalize_state``: one per arrival with its
    conformed state code and label.
    """
    g = normalized.groupBy("state_code", "state_label").agg(F.count(F.lit(1)).alias("arrivals"))
    total = F.sum("arrivals").over(Window.partitionBy())
    return g.select("state_code", "state_label", "arrivals",
                    F.try_divide(F.col("arrivals").cast("double"), total.cast("double"))
                    .alias("share"))


def port_state_inflow(clean: DataFrame, ports: DataFrame) -> DataFrame:
    """Arrivals per state of the port of entry and arrival month, with the ports used.

    Set beside the destination-state view, it shows where travellers enter
    against where they go. Unlisted ports fall under a null state.
    """
    day = epoch_to_date("start_time")
    per_port = clean.groupBy(F.year(day).alias("year"), F.month(day).alias("month"),
                             "i94port").agg(_arrivals())
    joined = per_port.join(port_states(ports), "i94port", "left")
    return joined.groupBy("year", "month", "port_state").agg(
        F.sum("arrivals").cast("bigint").alias("arrivals"),
        F.count_distinct("i94port").alias("ports"))


PORT_STATE_INFLOW_SQL = f"""{_CLEAN},
p AS (SELECT code, CASE WHEN contains(label, ',')
                        THEN trim(regexp_extract(label, ',([^,]*)$', 1)) END AS port_state
      FROM ({_PORT}))
SELECT CAST(year({_DAY}) AS INTEGER) AS year, CAST(month({_DAY}) AS INTEGER) AS month,
       p.port_state, CAST(sum(count) AS BIGINT) AS arrivals, count(DISTINCT c.i94port) AS ports
FROM clean c LEFT JOIN p ON c.i94port = p.code
GROUP BY ALL
"""

STAY_LENGTH_BY_COUNTRY_SQL = f"""{_CLEAN},
s AS (SELECT i94res, i94visa, depdate - arrdate AS nights FROM clean
      WHERE arrdate IS NOT NULL AND depdate IS NOT NULL AND depdate >= arrdate),
c AS (SELECT *, cume_dist() OVER (PARTITION BY i94res, i94visa ORDER BY nights) AS cd FROM s)
SELECT i94res, i94visa, count(*) AS n, avg(nights) AS mean_nights,
       CAST(min(nights) FILTER (WHERE cd >= 0.5) AS INTEGER) AS median_nights,
       CAST(min(nights) FILTER (WHERE cd >= 0.9) AS INTEGER) AS p90_nights
FROM c GROUP BY i94res, i94visa
"""

PORT_AIRLINE_MONTHLY_TREND_SQL = f"""{_CLEAN},
g AS (SELECT i94port, airline, CAST(date_trunc('month', {_DAY}) AS DATE) AS month_start,
             CAST(sum(count) AS BIGINT) AS arrivals
      FROM clean WHERE i94port IS NOT NULL AND airline IS NOT NULL GROUP BY ALL)
SELECT g.i94port, g.airline, g.month_start, g.arrivals, p.arrivals AS prev_arrivals,
       g.arrivals - p.arrivals AS change
FROM g LEFT JOIN g p ON g.i94port = p.i94port AND g.airline = p.airline
  AND p.month_start = CAST(g.month_start - INTERVAL 1 MONTH AS DATE)
"""

AGE_MIX_BY_PORT_SQL = f"""{_CLEAN},
g AS (SELECT i94port,
        CASE WHEN i94bir IS NULL OR i94bir < 0 THEN 'unknown' WHEN i94bir <= 17 THEN '0-17'
             WHEN i94bir <= 24 THEN '18-24' WHEN i94bir <= 34 THEN '25-34'
             WHEN i94bir <= 44 THEN '35-44' WHEN i94bir <= 54 THEN '45-54'
             WHEN i94bir <= 64 THEN '55-64' ELSE '65+' END AS age_group,
        CAST(sum(count) AS BIGINT) AS arrivals
      FROM clean WHERE i94port IS NOT NULL GROUP BY ALL)
SELECT i94port, age_group, arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY i94port) AS share FROM g
"""

VISA_CLASS_MIX_SQL = f"""{_CLEAN},
g AS (SELECT CAST(year({_DAY}) AS INTEGER) AS year, CAST(month({_DAY}) AS INTEGER) AS month,
             i94visa, visatype, CAST(sum(count) AS BIGINT) AS arrivals FROM clean GROUP BY ALL)
SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY year, month, i94visa) AS share FROM g
"""

ARRIVALS_BY_DESTINATION_STATE_SQL = f"""{_CLEAN},
s AS (SELECT trim(code) AS code, min(trim(label)) AS label FROM state_codes GROUP BY 1),
n AS (SELECT coalesce(s.code, '99') AS state_code FROM clean c LEFT JOIN s ON c.i94addr = s.code),
g AS (SELECT n.state_code, s.label AS state_label, count(*) AS arrivals
      FROM n LEFT JOIN s ON n.state_code = s.code GROUP BY ALL)
SELECT *, arrivals / sum(arrivals) OVER () AS share FROM g
"""
