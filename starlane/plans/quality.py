"""Data-quality reports over the arrivals and their code lists: duplicate keys,
codes that no list knows, and rule-based validation of raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.functions.dates import admitted_until, file_date
from starlane.functions.text import strip
from starlane.operators.quality import duplicate_keys, reasons
from starlane.plans import tables
from starlane.plans.tables import TRAVEL_MODES

VISA_CATEGORIES = (1, 2, 3)
MODE_CODES = tuple(code for code, _ in TRAVEL_MODES)


def check_unique_key(airports: DataFrame, clean: DataFrame) -> DataFrame:
    """Key values held by more than one row where the warehouse expects a unique key."""
    return duplicate_keys(airports, "airportus", "iata_code").unionByName(
        duplicate_keys(clean, "immigration", "cicid"))


def known_codes(country: DataFrame, ports: DataFrame, visa: DataFrame,
                state_codes: DataFrame) -> DataFrame:
    """(column_name, value) for every code a checked arrival column may hold."""
    country_codes = country.select(F.col("code").cast("string").alias("value"))
    parts = [
        country_codes.select(F.lit("i94cit").alias("column_name"), "value"),
        country_codes.select(F.lit("i94res").alias("column_name"), "value"),
        ports.select(F.lit("i94port").alias("column_name"), F.col("code").alias("value")),
        visa.select(F.lit("i94visa").alias("column_name"),
                    F.col("code").cast("string").alias("value")),
        state_codes.select(F.lit("i94addr").alias("column_name"), strip("code").alias("value")),
        ports.sparkSession.createDataFrame([("i94mode", str(c)) for c in MODE_CODES],
                                           "column_name string, value string"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def referential_integrity_report(clean: DataFrame, known: DataFrame) -> DataFrame:
    """Codes in the cleaned arrivals that no dimension or code list knows.

    Values are counted per column first; only the distinct (column, value)
    pairs meet the code lists in an anti join.
    """
    checked = ["i94cit", "i94res", "i94port", "i94visa", "i94addr", "i94mode"]
    long = clean.select(*[F.col(c).cast("string").alias(c) for c in checked]) \
        .unpivot([], checked, "column_name", "value")
    counts = long.where(F.col("value").isNotNull()) \
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(known, ["column_name", "value"], "left_anti")


def validate_arrivals(arrivals: DataFrame, country: DataFrame, ports: DataFrame,
                      state_codes: DataFrame) -> DataFrame:
    """Raw arrival rows with the sorted list of data-dictionary rules they break.

    Code membership is decided by left joins against the distinct codes of
    each list; the lists are fixed-size, so Catalyst broadcasts them.
    """
    countries = country.select(F.col("code").cast("double").alias("_code")).distinct()
    port_codes = ports.select(F.col("code").alias("_port")).distinct()
    states = state_codes.select(strip("code").alias("_state")).distinct()
    cit = countries.select(F.col("_code").alias("i94cit"), F.lit(True).alias("_cit_ok"))
    res = countries.select(F.col("_code").alias("i94res"), F.lit(True).alias("_res_ok"))
    prt = port_codes.select(F.col("_port").alias("i94port"), F.lit(True).alias("_port_ok"))
    adr = states.select(F.col("_state").alias("i94addr"), F.lit(True).alias("_addr_ok"))
    joined = (arrivals.join(cit, "i94cit", "left").join(res, "i94res", "left")
              .join(prt, "i94port", "left").join(adr, "i94addr", "left"))

    def present_unknown(c: str, ok: str):
        return F.col(c).isNotNull() & F.col(ok).isNull()

    rules = [(f"null:{c}", F.col(c).isNull())
             for c in ("cicid", "i94yr", "i94mon", "i94port", "arrdate", "i94visa")]
    rules += [
        ("code:i94cit", present_unknown("i94cit", "_cit_ok")),
        ("code:i94res", present_unknown("i94res", "_res_ok")),
        ("code:i94port", present_unknown("i94port", "_port_ok")),
        ("code:i94addr", present_unknown("i94addr", "_addr_ok")),
        ("code:i94visa", F.col("i94visa").isNotNull()
         & ~F.col("i94visa").isin(*[float(v) for v in VISA_CATEGORIES])),
        ("code:i94mode", F.col("i94mode").isNotNull()
         & ~F.col("i94mode").isin(*[float(v) for v in MODE_CODES])),
        ("date:dtadfile", F.col("dtadfile").isNotNull() & file_date("dtadfile").isNull()),
        ("date:dtaddto", F.col("dtaddto").isNotNull() & (F.col("dtaddto") != "D/S")
         & admitted_until("dtaddto").isNull()),
        ("order:depdate", F.col("depdate") < F.col("arrdate")),
        ("range:i94bir", (F.col("i94bir") < 0) | (F.col("i94bir") > 120)),
    ]
    return joined.select(*arrivals.columns, reasons(rules).alias("reasons"))


# DuckDB statements of the same reports over the raw tables.
_CLEAN = f"WITH clean AS ({tables.CLEAN_IMMIGRATION_SQL})"

CHECK_UNIQUE_KEY_SQL = f"""{_CLEAN}
SELECT 'airportus' AS table_name, 'iata_code' AS key_column, iata_code AS key_value,
       count(*) AS occurrences
FROM ({tables.DIM_AIRPORT_SQL}) WHERE iata_code IS NOT NULL GROUP BY iata_code
HAVING count(*) > 1
UNION ALL
SELECT 'immigration', 'cicid', CAST(cicid AS VARCHAR), count(*) FROM clean
WHERE cicid IS NOT NULL GROUP BY cicid HAVING count(*) > 1
"""

REFERENTIAL_INTEGRITY_REPORT_SQL = f"""{_CLEAN},
known AS (
  SELECT 'i94cit' AS column_name, CAST(code AS VARCHAR) AS value FROM ({tables.DIM_COUNTRY_SQL})
  UNION SELECT 'i94res', CAST(code AS VARCHAR) FROM ({tables.DIM_COUNTRY_SQL})
  UNION SELECT 'i94port', code FROM ({tables.LOOKUP_PORTS_SQL})
  UNION SELECT 'i94visa', CAST(code AS VARCHAR) FROM ({tables.DIM_VISA_SQL})
  UNION SELECT 'i94addr', trim(code) FROM state_codes
  UNION SELECT 'i94mode', m FROM (VALUES ('1'), ('2'), ('3'), ('9')) v(m)),
long AS (
  SELECT column_name, value FROM (
    UNPIVOT (SELECT CAST(i94cit AS VARCHAR) AS i94cit, CAST(i94res AS VARCHAR) AS i94res,
                    i94port, CAST(i94visa AS VARCHAR) AS i94visa, i94addr,
                    CAST(i94mode AS VARCHAR) AS i94mode FROM clean)
    ON i94cit, i94res, i94port, i94visa, i94addr, i94mode INTO NAME column_name VALUE value)
  WHERE value IS NOT NULL)
SELECT l.column_name, l.value, count(*) AS rows FROM long l
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.column_name = l.column_name
                  AND k.value = l.value)
GROUP BY ALL
"""

_VALIDATE_RULES = [
    *[f"CASE WHEN {c} IS NULL THEN 'null:{c}' END"
      for c in ("cicid", "i94yr", "i94mon", "i94port", "arrdate", "i94visa")],
    "CASE WHEN i94cit IS NOT NULL AND i94cit NOT IN (SELECT code FROM country) "
    "THEN 'code:i94cit' END",
    "CASE WHEN i94res IS NOT NULL AND i94res NOT IN (SELECT code FROM country) "
    "THEN 'code:i94res' END",
    "CASE WHEN i94port IS NOT NULL AND i94port NOT IN (SELECT code FROM port) "
    "THEN 'code:i94port' END",
    "CASE WHEN i94addr IS NOT NULL AND i94addr NOT IN (SELECT trim(code) FROM state_codes) "
    "THEN 'code:i94addr' END",
    "CASE WHEN i94visa IS NOT NULL AND i94visa NOT IN (1, 2, 3) THEN 'code:i94visa' END",
    "CASE WHEN i94mode IS NOT NULL AND i94mode NOT IN (1, 2, 3, 9) THEN 'code:i94mode' END",
    "CASE WHEN dtadfile IS NOT NULL AND NOT coalesce(regexp_full_match(dtadfile, '[0-9]{8}') "
    "AND try_strptime(dtadfile, '%Y%m%d') IS NOT NULL, false) THEN 'date:dtadfile' END",
    "CASE WHEN dtaddto IS NOT NULL AND dtaddto <> 'D/S' AND NOT coalesce("
    "regexp_full_match(dtaddto, '[0-9]{8}') AND try_strptime(dtaddto, '%m%d%Y') IS NOT NULL, "
    "false) THEN 'date:dtaddto' END",
    "CASE WHEN depdate < arrdate THEN 'order:depdate' END",
    "CASE WHEN i94bir < 0 OR i94bir > 120 THEN 'range:i94bir' END",
]

VALIDATE_ARRIVALS_SQL = f"""
WITH country AS (SELECT CAST(code AS DOUBLE) AS code FROM ({tables.DIM_COUNTRY_SQL})),
port AS (SELECT code FROM ({tables.LOOKUP_PORTS_SQL}))
SELECT *, list_sort(list_filter([{', '.join(_VALIDATE_RULES)}], lambda x: x IS NOT NULL)) AS reasons
FROM arrivals
"""
