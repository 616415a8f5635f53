"""The arrivals warehouse: catalog tables, validated loads, checks and the full build.

Tables are Parquet catalog tables under one root folder and one database.
Every load validates first and materialises its accepted and refused rows
(one write, split by an ``accepted`` flag) before the target table is
touched, so a failed validation leaves the previous contents in place. The
fact is stored partitioned by file year and month; reloading a batch
replaces exactly the months it contains (dynamic partition overwrite) and
leaves every other month untouched.

A warehouse outlives the session that made it: ``open_warehouse`` finds all
tables again from their location alone, and ``load_delivery`` adds one
delivery of source files to whatever the warehouse holds.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.operators.keys import assign_ids, unique_ids
from starlane.operators.quality import non_null_counts, reasons, table_rules
from starlane.operators.quality import reconcile as reconcile_columns
from starlane.operators.split import write_split
from starlane.plans import tables
from starlane.schemas import (AIRPORT, ARRIVAL_COLUMNS, COUNTRY, IMMIGRATION, POPULATION, STAGING, TIME,
                              VISA, WAREHOUSE_TABLES, TableSpec, ddl)
from starlane.session import lean_writes
from starlane.sources import csv

def validated(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows with the sorted list of the table's rules they break."""
    return df.withColumn("reasons", reasons(table_rules(spec.required, spec.limits)))


@dataclass
class LoadResult:
    """Accepted rows (as loaded) and refused rows (with reasons) of one load."""

    accepted: DataFrame
    refused: DataFrame


class Warehouse:
    """The seven warehouse tables in ``database``, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    # Schema ----------------------------------------------------------------
    def name(self, spec: TableSpec) -> str:
        return f"`{self.database}`.`{spec.name}`"

    def _files(self, path: str) -> DataFrame | None:
        """What a folder of the warehouse holds, if anything."""
        try:
            return self.spark.read.parquet(f"{self.root}/{path}")
        except AnalysisException:
            return None

    def _staging_slot(self) -> tuple[int, str]:
        """How often staging was switched, and the folder that holds it since."""
        switches = self._files("_staging_switches")
        latest = switches.orderBy(F.desc("number")).first() if switches else None
        return (latest["number"], latest["folder"]) if latest else (0, STAGING.name)

    def create_tables(self) -> None:
        """Create the database and the seven tables if they are absent.

        Tables whose files an earlier session left at the location are found again.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                       f"LOCATION '{self.root}/_database'")
        for spec in WAREHOUSE_TABLES:
            # Partitioned tables overwrite only the partitions a write produces
            # (a table option, so the session's own setting is left alone).
            parts = (f" PARTITIONED BY ({', '.join(spec.partitioned_by)})"
                     f" OPTIONS ('partitionOverwriteMode' = 'dynamic')"
                     if spec.partitioned_by else "")
            folder = self._staging_slot()[1] if spec is STAGING else spec.name
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(spec)} "
                           f"({ddl(spec.stored_columns)}) USING parquet{parts} "
                           f"LOCATION '{self.root}/{folder}'")
            if spec.partitioned_by and self._files(spec.name) is not None:
                self.spark.catalog.recoverPartitions(self.name(spec))

    def drop_tables(self) -> None:
        """Drop the seven tables if they are present (their files stay)."""
        for spec in WAREHOUSE_TABLES:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(spec)}")

    def table(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(self.name(spec)).select(*spec.names)

    # Writes ------------------------------------------------------------------
    def _conform(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        return df.select(*[F.col(n).cast(t).alias(n) for n, t in spec.stored_columns])

    def replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Replace the whole table with ``df`` (which must not read the table)."""
        self._conform(df, spec).write.insertInto(self.name(spec), overwrite=True)

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        with lean_writes(self.spark):
            self._conform(df, spec).write.insertInto(self.name(spec), overwrite=False)

    def replace_partitions(self, spec: TableSpec, df: DataFrame) -> None:
        """Replace only the partitions ``df`` holds rows for.

        Every task writes its own rows, one file for each month among them, so
        a load shuffles nothing.
        """
        with lean_writes(self.spark):
            self._conform(df, spec).write.insertInto(self.name(spec), overwrite=True)

    def quarantine(self, label: str) -> str:
        return f"{self.root}/_quarantine/{label}"

    def validate_and_split(self, df: DataFrame, spec: TableSpec, folder: str | None = None) -> LoadResult:
        """Validate every row once; the quarantine folder then holds exactly the refused ones."""
        accepted, refused = write_split(validated(df, spec), f"{self.root}/{folder or f'_validated/{spec.name}'}")
        refused.write.mode("overwrite").parquet(self.quarantine(spec.name))
        return LoadResult(accepted, self.spark.read.schema(refused.schema).parquet(self.quarantine(spec.name)))

    # Loads -------------------------------------------------------------------
    def stage(self, clean: DataFrame) -> LoadResult:
        """Validate cleaned arrivals, then replace the staging table with the accepted rows.

        Accepted rows are written once, into the one of two folders that the
        table does not use. Then the table is switched to it, so a stop at any
        time leaves the previous rows or the new ones.
        """
        number = self._staging_slot()[0] + 1
        folder = f"_validated/{STAGING.name}_{number % 2}"
        result = self.validate_and_split(clean, STAGING, folder)
        accepted = f"{folder}/accepted=true"
        self.spark.createDataFrame([(number, accepted)], "number int, folder string").coalesce(1) \
            .write.mode("append").parquet(f"{self.root}/_staging_switches")
        self.spark.sql(f"ALTER TABLE {self.name(STAGING)} SET LOCATION '{self.root}/{accepted}'")
        self.spark.catalog.refreshTable(self.name(STAGING))
        return result

    def _next_id(self, spec: TableSpec) -> int:
        """First id of a new load: above every id the table holds (one writer assumed)."""
        top = self.table(spec).agg(F.max(spec.key)).first()[0]
        return spec.id_seed if top is None else max(int(top) + 1, spec.id_seed)

    def _with_ids(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """New fact ids above every existing id, one for each row in a single pass."""
        return unique_ids(rows, start=self._next_id(spec), id_col=spec.key)

    def load_fact_append(self, staged: DataFrame) -> None:
        """Append staged rows to the fact with new ids above every existing id."""
        self.append(IMMIGRATION, self._with_ids(IMMIGRATION, staged))

    def load_fact_replace_months(self, staged: DataFrame) -> None:
        """Replace the fact's rows of every (i94yr, i94mon) in the batch; keep other months."""
        self.replace_partitions(IMMIGRATION, self._with_ids(IMMIGRATION, staged))

    def rebuild_time(self) -> None:
        """Rebuild the calendar from every start_time of the whole fact."""
        fact_days = self.table(IMMIGRATION).select("start_time")
        self.replace(TIME, tables.dim_time(fact_days))

    def load_dimension(self, spec: TableSpec, rows: DataFrame, replace: bool = True) -> LoadResult:
        """Validate dimension rows, then load the accepted ones.

        By default the table is replaced; with ``replace=False`` the rows are
        appended and generated ids continue above the table's largest id.
        """
        result = self.validate_and_split(rows, spec)
        accepted = result.accepted
        if spec.key and spec.key not in accepted.columns:
            start = spec.id_seed if replace else self._next_id(spec)
            accepted = assign_ids(accepted, list(accepted.columns), start=start, id_col=spec.key)
        if replace:
            self.replace(spec, accepted)
        else:
            self.append(spec, accepted)
        return result

    def load_fact_sql(self, select_sql: str) -> None:
        """Append the rows of a SELECT statement (staging columns) to the fact."""
        self.load_fact_append(self.spark.sql(select_sql))


def load_dimension_rejects(warehouse: Warehouse, airports: DataFrame,
                           population: DataFrame) -> DataFrame:
    """Load the airport and population dimensions; one row per candidate with its verdict."""
    air = warehouse.load_dimension(AIRPORT, airports)
    pop = warehouse.load_dimension(POPULATION, population)

    def verdicts(table: str, result: LoadResult, key) -> DataFrame:
        rows = result.accepted.withColumn("reasons", F.array().cast("array<string>")) \
            .unionByName(result.refused)
        return rows.select(F.lit(table).alias("table_name"), key.alias("row_key"),
                           (F.size("reasons") == 0).alias("accepted"), "reasons")

    return verdicts(AIRPORT.name, air, F.col("iata_code")).unionByName(
        verdicts(POPULATION.name, pop, F.concat(F.col("statecode"), F.lit("|"), F.col("city"))))


CHECKS = [(IMMIGRATION, "cicid"), (TIME, "start_time"), (AIRPORT, "iata_code"),
          (POPULATION, "statecode"), (VISA, "code"), (COUNTRY, "code")]


def check_report(warehouse: Warehouse) -> DataFrame:
    """Non-null count of each loaded table's checked column."""
    return non_null_counts([(spec.name, column, warehouse.table(spec))
                            for spec, column in CHECKS])


def row_counts(warehouse: Warehouse) -> DataFrame:
    parts = [warehouse.table(spec).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(spec.name).alias("table_name"), "row_count")
             for spec in WAREHOUSE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build(warehouse: Warehouse, arrivals: DataFrame, airport_codes: DataFrame,
          city_demographics: DataFrame, country_codes: DataFrame, visa_codes: DataFrame,
          published_clean: str) -> DataFrame:
    """Clean every raw input, load staging, fact and five dimensions, and check them.

    Returns one row per table: rows it holds, rows its rules refused and
    whether its checked column holds a value; an empty table shows in the
    report and stops nothing. Rerunning on the same inputs leaves the same
    tables: staging and dimensions are replaced, the fact months of the
    batch are replaced, and the calendar is rebuilt from the whole fact.
    """
    spark = warehouse.spark
    warehouse.create_tables()

    def arrivals_branch() -> LoadResult:
        tables.clean_immigration(arrivals).write.mode("overwrite").parquet(published_clean)
        result = warehouse.stage(spark.read.parquet(published_clean))
        warehouse.load_fact_replace_months(warehouse.table(STAGING))
        warehouse.rebuild_time()
        return result

    def code_lists_branch() -> None:
        warehouse.replace(COUNTRY, tables.dim_country(country_codes))
        warehouse.replace(VISA, tables.dim_visa(visa_codes))

    # The branches touch different tables; submitted from separate threads,
    # their Spark jobs share the cluster instead of queueing behind each other.
    with ThreadPoolExecutor(max_workers=4) as pool:
        fact_load = pool.submit(arrivals_branch)
        lists_load = pool.submit(code_lists_branch)
        air_load = pool.submit(warehouse.load_dimension, AIRPORT,
                               tables.dim_airport(airport_codes))
        pop_load = pool.submit(warehouse.load_dimension, POPULATION,
                               tables.dim_population(city_demographics))
        staged, air, pop = fact_load.result(), air_load.result(), pop_load.result()
        lists_load.result()

    def refused_count(df: DataFrame):
        return df.agg(F.count(F.lit(1)).alias("n"))

    refused = {
        STAGING.name: refused_count(staged.refused),
        AIRPORT.name: refused_count(air.refused),
        POPULATION.name: refused_count(pop.refused),
        COUNTRY.name: refused_count(tables.refused_codes(country_codes)),
        VISA.name: refused_count(tables.refused_codes(visa_codes)),
    }
    checked = {STAGING.name: "cicid", IMMIGRATION.name: "cicid", TIME.name: "start_time",
               VISA.name: "code", COUNTRY.name: "code", AIRPORT.name: "iata_code",
               POPULATION.name: "statecode"}
    parts = []
    for spec in WAREHOUSE_TABLES:
        counts = warehouse.table(spec).agg(
            F.count(F.lit(1)).alias("loaded"),
            F.count(F.col(checked[spec.name])).alias("non_null"))
        row = counts.select(F.lit(spec.name).alias("table_name"), "loaded",
                            (F.col("non_null") >= 1).alias("passed"))
        if spec.name in refused:
            row = row.join(refused[spec.name].withColumn("table_name", F.lit(spec.name)),
                           "table_name").withColumnRenamed("n", "rejected")
        else:
            row = row.withColumn("rejected", F.lit(0).cast("bigint"))
        parts.append(row.select("table_name", "loaded", "rejected", "passed"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    # Seven rows, as they were when the build finished.
    return spark.createDataFrame(report.collect(), report.schema)


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """The warehouse at ``location``, with all that earlier sessions loaded; created if there is none."""
    location = location.rstrip("/")
    found = Warehouse(spark, location, f"starlane_{hashlib.sha256(location.encode()).hexdigest()[:16]}")
    found.create_tables()
    return found


@dataclass(frozen=True)
class Delivery:
    """Paths of one delivery of source files; arrivals come as ``csv`` or ``parquet`` files."""

    arrivals: str
    airports: str
    demographics: str
    countries: str
    visas: str
    arrivals_format: str = "csv"


def read_delivered_arrivals(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """A delivery's arrival files with the types of the raw record layout."""
    if delivery.arrivals_format == "csv":
        return csv.read_arrivals_csv(spark, delivery.arrivals)
    files = spark.read.parquet(delivery.arrivals)
    return files.select(*[F.col(name).cast(kind).alias(name) for name, kind in ARRIVAL_COLUMNS])


def load_delivery(spark: SparkSession, location: str, delivery: Delivery) -> DataFrame:
    """Create or extend the warehouse at ``location`` with one delivery; one report row per table.

    Staging then holds the delivery's arrivals, the fact's delivered months
    are replaced and all others stay as they are, the calendar covers the whole
    fact, and the other dimensions are replaced. Loading a delivery again
    leaves the same rows but for generated ids.
    """
    warehouse = open_warehouse(spark, location)
    return build(warehouse, read_delivered_arrivals(spark, delivery), csv.read_airports_csv(spark, delivery.airports),
                 csv.read_demographics_csv(spark, delivery.demographics),
                 csv.read_code_list_csv(spark, delivery.countries), csv.read_code_list_csv(spark, delivery.visas),
                 published_clean=f"{warehouse.root}/_published/arrivals")


def reconcile(warehouse: Warehouse, arrivals: DataFrame, airport_codes: DataFrame,
              city_demographics: DataFrame) -> DataFrame:
    """Load the validated tables; per table the source and cleaned rows, and how many it holds or refused.

    Loaded rows are counted in the table itself and refused ones in its
    quarantine, so a load that loses rows does not balance.
    """
    cleaned_arrivals = tables.clean_immigration(arrivals)
    cleaned_airports = tables.dim_airport(airport_codes)
    cleaned_cities = tables.dim_population(city_demographics)
    loads = [(STAGING, arrivals, cleaned_arrivals, warehouse.stage(cleaned_arrivals)),
             (AIRPORT, airport_codes, cleaned_airports, warehouse.load_dimension(AIRPORT, cleaned_airports)),
             (POPULATION, city_demographics, cleaned_cities, warehouse.load_dimension(POPULATION, cleaned_cities))]
    parts = []
    for spec, source, cleaned, load in loads:
        row = None
        for column, rows in (("source_rows", source), ("cleaned_rows", cleaned),
                             ("loaded_rows", warehouse.table(spec)), ("rejected_rows", load.refused)):
            counted = rows.agg(F.count(F.lit(1)).alias(column)).withColumn("table_name", F.lit(spec.name))
            row = counted if row is None else row.join(counted, "table_name")
        parts.append(row.select(*reconcile_columns(
            spec.name, F.col("source_rows"), F.col("cleaned_rows"), F.col("loaded_rows"),
            F.col("rejected_rows"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rules_sql(spec: TableSpec) -> str:
    """DuckDB list expression of the reasons a row breaks ``spec``'s rules."""
    items = [f"CASE WHEN {c} IS NULL THEN 'null:{c}' END" for c in spec.required]
    items += [f"CASE WHEN length({c}) > {n} THEN 'length:{c}' END"
              for c, n in spec.limits.items()]
    return f"list_sort(list_filter([{', '.join(items)}], lambda x: x IS NOT NULL))"


# DuckDB statements of the validated loads over the raw tables.
STAGE_IMMIGRATION_SQL = f"""
SELECT *, {_rules_sql(STAGING)} AS reasons FROM ({tables.CLEAN_IMMIGRATION_SQL})
"""

LOAD_DIMENSION_REJECTS_SQL = f"""
WITH a AS (SELECT 'airportus' AS table_name, iata_code AS row_key,
                  {_rules_sql(AIRPORT)} AS reasons FROM ({tables.DIM_AIRPORT_SQL})),
p AS (SELECT 'population', statecode || '|' || city, {_rules_sql(POPULATION)}
      FROM ({tables.DIM_POPULATION_SQL}))
SELECT table_name, row_key, len(reasons) = 0 AS accepted, reasons
FROM (SELECT * FROM a UNION ALL SELECT * FROM p)
"""

RECONCILE_COUNTS_SQL = f"""
SELECT 'staging_immigration' AS table_name, (SELECT count(*) FROM arrivals) AS source_rows,
       count(*) AS cleaned_rows, count(*) FILTER (WHERE len(r) = 0) AS loaded_rows,
       count(*) FILTER (WHERE len(r) > 0) AS rejected_rows, true AS balanced
FROM (SELECT {_rules_sql(STAGING)} AS r FROM ({tables.CLEAN_IMMIGRATION_SQL}))
UNION ALL
SELECT 'airportus', (SELECT count(*) FROM airport_codes), count(*),
       count(*) FILTER (WHERE len(r) = 0), count(*) FILTER (WHERE len(r) > 0), true
FROM (SELECT {_rules_sql(AIRPORT)} AS r FROM ({tables.DIM_AIRPORT_SQL}))
UNION ALL
SELECT 'population', (SELECT count(*) FROM city_demographics), count(*),
       count(*) FILTER (WHERE len(r) = 0), count(*) FILTER (WHERE len(r) > 0), true
FROM (SELECT {_rules_sql(POPULATION)} AS r FROM ({tables.DIM_POPULATION_SQL}))
"""
