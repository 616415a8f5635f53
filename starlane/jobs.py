"""Runnable jobs: each takes a session and the folder holding the raw input
tables (``<data_dir>/<table>.parquet``) and returns the job's result as a
DataFrame. Jobs that publish data write under the session's shared scratch
folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane import schemas

from starlane.operators import components
from starlane.operators.quality import enforce
from starlane.operators.split import write_split
from starlane.plans import arrivals as reports
from starlane.plans import (climate, corrections, crosswalk, drift, models, profiling, publications, quality,
                            star, tables, visitors, warehouse)
from starlane.sources import files, labels
from starlane.session import run_folder
from starlane.sources.tables import RawTables, read_placed, table_path


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.clean_immigration(RawTables(spark, data_dir).arrivals)


def _publish(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    target = run_folder(spark, label)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Cleaning and dimensions -------------------------------------------------

def clean_immigration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw arrivals, publish them as Parquet and return them read back."""
    return _publish(spark, _clean(spark, data_dir), "clean_immigration")


def _load_dimension(spark: SparkSession, spec: schemas.TableSpec, rows: DataFrame) -> DataFrame:
    """Replace one dimension table of a new warehouse and return the table."""
    wh = new_warehouse(spark)
    wh.replace(spec, rows)
    return wh.table(spec)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar of the cleaned arrivals' start times, loaded into the time table."""
    return _load_dimension(spark, schemas.TIME, tables.dim_time(_clean(spark, data_dir)))


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country list with repeatable ids, loaded into the country table."""
    return _load_dimension(spark, schemas.COUNTRY,
                           tables.dim_country(RawTables(spark, data_dir).country_codes))


def dim_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visa categories with repeatable ids, loaded into the visa table."""
    return _load_dimension(spark, schemas.VISA,
                           tables.dim_visa(RawTables(spark, data_dir).visa_codes))


def dim_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open small, medium and large US airports that have an IATA code (repeats kept)."""
    return tables.dim_airport(RawTables(spark, data_dir).airport_codes)


def dim_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """City population rows with a sex count, de-duplicated, then three measures zero-filled."""
    return tables.dim_population(RawTables(spark, data_dir).city_demographics)


def lookup_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The port list with trimmed codes and labels, repeated rows removed."""
    return tables.lookup_ports(RawTables(spark, data_dir).port_codes)


def city_race_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct city and population-group counts, with no null filter."""
    return tables.city_race_counts(RawTables(spark, data_dir).city_demographics)


def us_city_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct United States places of the temperature input."""
    return tables.us_city_locations(RawTables(spark, data_dir).city_temperatures)


def state_population_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population figures summed per state over the distinct city rows."""
    return tables.state_population_rollup(dim_population(spark, data_dir))


# Star schema -------------------------------------------------------------

def arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: arrivals per arrival month, country of residence and visa category."""
    raw = RawTables(spark, data_dir)
    return star.arrival_summary(tables.clean_immigration(raw.arrivals),
                                tables.parse_country_codes(raw.country_codes),
                                tables.parse_visa_codes(raw.visa_codes))


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned arrival with labels for its countries, port, visa category and travel mode."""
    raw = RawTables(spark, data_dir)
    return star.decode_codes(tables.clean_immigration(raw.arrivals),
                             tables.parse_country_codes(raw.country_codes),
                             tables.lookup_ports(raw.port_codes),
                             tables.parse_visa_codes(raw.visa_codes),
                             tables.travel_modes(spark))


def normalize_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned arrival's address state conformed to a listed code, else the catch-all 99."""
    raw = RawTables(spark, data_dir)
    return star.normalize_state(tables.clean_immigration(raw.arrivals), raw.state_codes)


def classify_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and port codes tagged valid, invalid, collapsed or unassigned from their labels."""
    raw = RawTables(spark, data_dir)
    return star.classify_codes(raw.country_codes, tables.lookup_ports(raw.port_codes))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned arrival with all five dimensions attached, one row per fact row."""
    raw = RawTables(spark, data_dir)
    return star.star_join(tables.clean_immigration(raw.arrivals),
                          tables.parse_country_codes(raw.country_codes),
                          tables.parse_visa_codes(raw.visa_codes),
                          tables.dim_airport(raw.airport_codes),
                          tables.dim_population(raw.city_demographics))


# Arrival reports ---------------------------------------------------------

def age_group_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals by visa category and age group, with shares within the category."""
    return reports.age_group_distribution(_clean(spark, data_dir))


def airline_share_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's arrivals and share at each port of entry."""
    return reports.airline_share_by_port(_clean(spark, data_dir))


def gender_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female, male, other and missing gender counts per country of citizenship."""
    return reports.gender_mix_by_country(_clean(spark, data_dir))


def travel_mode_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals by travel mode for each country of residence."""
    return reports.travel_mode_mix(_clean(spark, data_dir))


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals by ISO weekday for each visa category, with shares."""
    return reports.weekday_pattern(_clean(spark, data_dir))


def top_ports_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest ports of entry per country of residence (ties kept)."""
    raw = RawTables(spark, data_dir)
    return reports.top_ports_by_country(tables.clean_immigration(raw.arrivals),
                                        tables.parse_country_codes(raw.country_codes))


def visa_post_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest visa-issuing posts per visa category (ties kept)."""
    return reports.visa_post_ranking(_clean(spark, data_dir))


def arrivals_by_port_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly arrivals per port with its name and rank within the month."""
    raw = RawTables(spark, data_dir)
    return reports.arrivals_by_port_month(tables.clean_immigration(raw.arrivals),
                                          tables.lookup_ports(raw.port_codes))


def monthly_growth_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly arrivals per country of residence with the change from the month before."""
    return reports.monthly_growth_by_country(_clean(spark, data_dir))


def cumulative_arrivals_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily arrivals per country of residence with the running total."""
    return reports.cumulative_arrivals_by_country(_clean(spark, data_dir))


def daily_port_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense daily arrivals per port for every day of 2016, zero on quiet days."""
    return reports.daily_port_calendar(_clean(spark, data_dir))


def arrival_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals for every combination of arrival month, visa category and mode, with subtotals."""
    return reports.arrival_cube(_clean(spark, data_dir))


def stay_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nights stayed per visa class: count, mean, median, 90th percentile, maximum."""
    return reports.stay_length_stats(_clean(spark, data_dir))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of nights per visa class."""
    return reports.approx_stay_quantiles(_clean(spark, data_dir))


def overstay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visa class, admitted travellers who left late or are past due without departure."""
    return reports.overstay_report(RawTables(spark, data_dir).arrivals)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file, records that arrived before or after the file's month."""
    return reports.late_arrival_report(RawTables(spark, data_dir).arrivals)


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record numbers filed more than once, exact copies told from conflicting versions."""
    return reports.duplicate_record_report(RawTables(spark, data_dir).arrivals)


def in_state_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per port, the share of arrivals whose first address is in the port's own state."""
    raw = RawTables(spark, data_dir)
    return reports.in_state_arrivals(tables.clean_immigration(raw.arrivals),
                                     tables.lookup_ports(raw.port_codes))


def arrivals_per_capita_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per thousand residents of each destination state's large cities."""
    raw = RawTables(spark, data_dir)
    return reports.arrivals_per_capita_by_state(tables.clean_immigration(raw.arrivals),
                                                tables.dim_population(raw.city_demographics))


def arrivals_by_airport_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals through US airports by airport type and region; unmatched ports apart."""
    raw = RawTables(spark, data_dir)
    return reports.arrivals_by_airport_type(tables.clean_immigration(raw.arrivals),
                                            tables.dim_airport(raw.airport_codes))


def destination_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per destination state and month beside its cities' mean temperature."""
    raw = RawTables(spark, data_dir)
    return reports.destination_climate(tables.clean_immigration(raw.arrivals),
                                       tables.dim_population(raw.city_demographics),
                                       raw.city_temperatures)


def approx_distinct_countries_per_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct countries of residence per port."""
    return reports.approx_distinct_countries_per_port(RawTables(spark, data_dir).arrivals)


def approx_top_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers with at least 2% of the arrivals that name a carrier."""
    return reports.approx_top_airlines(RawTables(spark, data_dir).arrivals)


def sample_arrivals_by_visa(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Stratified random sample: 1 in 10 business and student, 1 in 100 pleasure arrivals."""
    return reports.sample_arrivals_by_visa(read_placed(spark, data_dir, "arrivals"), seed)


def decode_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """An arrival record's four encoded dates as calendar dates (unreadable text is null)."""
    return reports.decode_dates(RawTables(spark, data_dir).arrivals)


# Profiles and quality ----------------------------------------------------

def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present values of every raw arrival column."""
    return profiling.profile_completeness(RawTables(spark, data_dir).arrivals)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of the values of the profiled arrival columns, most frequent first."""
    return profiling.value_counts(RawTables(spark, data_dir).arrivals)


def repeat_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many city names occur once, twice and so on among the population rows."""
    return profiling.repeat_histogram(dim_population(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five cleaned arrivals in key order."""
    return profiling.preview(_clean(spark, data_dir))


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row where the warehouse expects a unique key."""
    raw = RawTables(spark, data_dir)
    return quality.check_unique_key(tables.dim_airport(raw.airport_codes),
                                    tables.clean_immigration(raw.arrivals))


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes in the cleaned arrivals that no dimension or code list knows."""
    raw = RawTables(spark, data_dir)
    known = quality.known_codes(tables.parse_country_codes(raw.country_codes),
                                tables.lookup_ports(raw.port_codes),
                                tables.parse_visa_codes(raw.visa_codes), raw.state_codes)
    return quality.referential_integrity_report(tables.clean_immigration(raw.arrivals), known)


def validate_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw arrivals; write accepted rows and the quarantine, return both read back."""
    raw = RawTables(spark, data_dir)
    checked = quality.validate_arrivals(raw.arrivals, tables.parse_country_codes(raw.country_codes),
                                        tables.lookup_ports(raw.port_codes), raw.state_codes)
    accepted, refused = write_split(checked, run_folder(spark, "validate_arrivals"))
    return accepted.unionByName(refused)


# Temperatures and demographics ------------------------------------------

def temperature_monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run mean temperature of every place for each calendar month."""
    return climate.temperature_monthly_normals(RawTables(spark, data_dir).city_temperatures)


def airport_nearest_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The climate of the nearest place with temperature records for every airfield."""
    raw = RawTables(spark, data_dir)
    return climate.airport_nearest_climate(raw.airport_codes, raw.city_temperatures)


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measured monthly temperature minus its place's normal for the month."""
    return climate.temperature_anomalies(RawTables(spark, data_dir).city_temperatures)


def temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing monthly temperatures filled by linear interpolation within each place."""
    return climate.temperature_gap_fill(RawTables(spark, data_dir).city_temperatures)


def warming_trend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares temperature trend per country, in degrees per decade."""
    return climate.warming_trend_by_country(RawTables(spark, data_dir).city_temperatures)


def race_shares_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population-group shares per state from the distinct city-group counts."""
    return climate.race_shares_by_state(RawTables(spark, data_dir).city_demographics)


# Code lists, airfields and record versions -------------------------------

def extract_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-label pairs parsed from the label-description files, outside comments."""
    return labels.extract_labels(RawTables(spark, data_dir).label_texts)


def label_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes added, removed or relabelled between the two label-file revisions."""
    return labels.label_revision_diff(labels.extract_labels(RawTables(spark, data_dir).label_texts))


def airport_code_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airfields grouped transitively through shared GPS, IATA or local codes."""
    return components.airport_code_components(RawTables(spark, data_dir).airport_codes)


def merge_arrival_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw arrivals into a new current-version table and return it."""
    table = corrections.current_arrivals_table(spark, run_folder(spark, "current_arrivals"))
    return corrections.merge_arrival_corrections(table, RawTables(spark, data_dir).arrivals)


# Warehouse loads ----------------------------------------------------------

def new_warehouse(spark: SparkSession, label: str = "warehouse") -> warehouse.Warehouse:
    """An empty warehouse in a new scratch folder with its own database name."""
    root = run_folder(spark, label)
    db = "starlane_" + root.rsplit("-", 1)[-1]
    wh = warehouse.Warehouse(spark, root, db)
    wh.create_tables()
    return wh


def write_partitioned_parquet(spark: SparkSession, data_dir: str,
                              codec: str = "snappy") -> DataFrame:
    """Publish the cleaned arrivals partitioned by file year and month; return them read back."""
    return files.publish_partitioned(_clean(spark, data_dir),
                                     run_folder(spark, "published_arrivals"), codec,
                                     sources=[table_path(data_dir, "arrivals")])


def stage_immigration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate cleaned arrivals into staging; every candidate row with its reasons."""
    result = new_warehouse(spark).stage(_clean(spark, data_dir))
    return result.accepted.withColumn("reasons", F.array().cast("array<string>")) \
        .unionByName(result.refused)


def load_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cleaned arrivals and append them to an empty fact table."""
    wh = new_warehouse(spark)
    wh.stage(_clean(spark, data_dir))
    wh.load_fact_append(wh.table(schemas.STAGING))
    return wh.table(schemas.IMMIGRATION)


def load_dimension_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the airport and population dimensions; every candidate row with its verdict."""
    raw = RawTables(spark, data_dir)
    return warehouse.load_dimension_rejects(new_warehouse(spark),
                                            tables.dim_airport(raw.airport_codes),
                                            tables.dim_population(raw.city_demographics))


def _build(spark: SparkSession, data_dir: str) -> tuple[warehouse.Warehouse, DataFrame]:
    raw = RawTables(spark, data_dir)
    wh = new_warehouse(spark)
    report = warehouse.build(wh, raw.arrivals, raw.airport_codes, raw.city_demographics,
                             raw.country_codes, raw.visa_codes,
                             published_clean=f"{wh.root}/_published/arrivals")
    return wh, report


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every warehouse table from the raw inputs; one report row per table."""
    return _build(spark, data_dir)[1]


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty checks of the built warehouse; raises when any check fails."""
    wh, _ = _build(spark, data_dir)
    return enforce(warehouse.check_report(wh))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every warehouse table after a build."""
    wh, _ = _build(spark, data_dir)
    return warehouse.row_counts(wh)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source, cleaned, loaded and refused rows of the validated loads."""
    raw = RawTables(spark, data_dir)
    return warehouse.reconcile(new_warehouse(spark), raw.arrivals, raw.airport_codes, raw.city_demographics)


# Models -------------------------------------------------------------------

def stay_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted nights for held-out arrivals of both years from group-median models."""
    raw = RawTables(spark, data_dir)
    return models.stay_length_model({"arrivals": tables.clean_immigration(raw.arrivals),
                                     "earlier_arrivals": tables.clean_immigration(raw.earlier_arrivals)})


def departure_missing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out arrivals scored by the chance that no departure is recorded."""
    return models.departure_missing_model(_clean(spark, data_dir))


def city_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate type of every place from its twelve monthly normals (k-means)."""
    return models.city_climate_clusters(RawTables(spark, data_dir).city_temperatures)


def arrival_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily arrivals per port forecast for the thirty days after the data ends."""
    return models.arrival_volume_forecast(_clean(spark, data_dir))


# Further arrival reports ---------------------------------------------------

def visa_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per month and visa class with the class's share of its category."""
    return reports.visa_class_mix(_clean(spark, data_dir))


def arrivals_by_destination_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per conformed destination state with names and shares."""
    return reports.arrivals_by_destination_state(normalize_state(spark, data_dir))


def port_state_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per state of the port of entry and month, with the ports used."""
    raw = RawTables(spark, data_dir)
    return reports.port_state_inflow(tables.clean_immigration(raw.arrivals),
                                     tables.lookup_ports(raw.port_codes))


def stay_length_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nights stayed per country of residence and visa category."""
    return reports.stay_length_by_country(_clean(spark, data_dir))


def port_airline_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per port, carrier and month with the change from the month before."""
    return reports.port_airline_monthly_trend(_clean(spark, data_dir))


def age_mix_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-group mix of arrivals per port of entry."""
    return reports.age_mix_by_port(_clean(spark, data_dir))


# Visitors over two years ---------------------------------------------------

def _both_years(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return visitors.all_arrivals(raw.arrivals, raw.earlier_arrivals)


def visitors_present_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors staying in each destination state on every night of 2016."""
    return visitors.visitors_present_daily(_both_years(spark, data_dir), RawTables(spark, data_dir).state_codes)


def repeat_visitor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat travellers and their visits per country of residence."""
    return visitors.repeat_visitor_profile(_both_years(spark, data_dir))


def reconstruct_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """By when each traveller of both years must have left, from departures and next arrivals."""
    return visitors.reconstruct_departures(_both_years(spark, data_dir))


def annual_visitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors of 2016 beside 2015 by visa class, mode, age, state and port, for all and the top 20 countries."""
    return publications.annual_visitor_report(_both_years(spark, data_dir), RawTables(spark, data_dir).state_codes)


def public_arrivals_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish counts of arrivals so coarse that every group holds ten travellers; return them read back."""
    return _publish(spark, publications.public_arrivals_extract(
        _both_years(spark, data_dir), RawTables(spark, data_dir).state_codes), "public_arrivals_extract")


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """This year's arrival files compared with last year's, one row per column."""
    raw = RawTables(spark, data_dir)
    return drift.delivery_drift(raw.earlier_arrivals, raw.arrivals)


def port_airport_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airports that serve each port of entry, by code and by city."""
    raw = RawTables(spark, data_dir)
    return crosswalk.port_airport_crosswalk(tables.lookup_ports(raw.port_codes), raw.airport_codes)
