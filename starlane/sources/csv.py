"""Readers for the delimited source files, always with an explicit schema.

* Airports: comma-separated, header line, ISO-8859-1, double-quoted fields
  with doubled inner quotes; only empty unquoted fields are null, so the
  continent code ``NA`` stays text.
* Demographics: semicolon-separated, ISO-8859-1, header names with spaces and
  hyphens; columns are renamed to snake case after the header is checked.
* Code lists: semicolon-separated with quoting switched off, so quote
  characters are data; blanks around codes and labels are kept.

* Temperatures: comma-separated UTF-8 without quoting, dates as ``yyyy-MM-dd``.
* Arrivals: comma-separated, ISO-8859-1, with or without a leading column of
  line numbers. Quoted text may hold line breaks, so each file is read by one
  task; deliver large months in several files.

The other files stay splittable (no multi-line records), so large inputs are
read in parallel blocks.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.schemas import (AIRPORT_COLUMNS, ARRIVAL_COLUMNS, CODE_LIST_COLUMNS, DEMOGRAPHIC_COLUMNS,
                              DEMOGRAPHIC_HEADERS, TEMPERATURE_COLUMNS, struct)

LATIN_1 = "ISO-8859-1"
LINE_NUMBER = "_line"
# A character that ISO-8859-1 lacks. As the mark of nulls it leaves quoted empty text alone.
_NO_TEXT = "\u2205"


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(struct(AIRPORT_COLUMNS))
            .option("header", "true").option("encoding", LATIN_1)
            .option("quote", '"').option("escape", '"').option("mode", "FAILFAST")
            .csv(path))


def read_demographics_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the demographics file; the header must name the expected columns."""
    source = struct([(h, kind) for h, (_, kind) in zip(DEMOGRAPHIC_HEADERS, DEMOGRAPHIC_COLUMNS)])
    df = (spark.read.schema(source).option("header", "true").option("enforceSchema", "false")
          .option("sep", ";").option("encoding", LATIN_1).option("mode", "FAILFAST")
          .csv(path))
    return df.select(*[F.col(f"`{h}`").alias(name)
                       for h, (name, _) in zip(DEMOGRAPHIC_HEADERS, DEMOGRAPHIC_COLUMNS)])


def read_code_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``ID;LABEL`` code list: codes and labels as text, exactly as written."""
    return (spark.read.schema(struct(CODE_LIST_COLUMNS)).option("header", "true")
            .option("sep", ";").option("quote", "").option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def read_code_lists_csv(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read several code lists into (list_name, code, label)."""
    parts = [read_code_list_csv(spark, p).select(F.lit(name).alias("list_name"), "code", "label")
             for name, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_temperatures_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the temperature file; quote characters are data and coordinates stay text."""
    return (spark.read.schema(struct(TEMPERATURE_COLUMNS)).option("header", "true").option("quote", "")
            .option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST").csv(path))


def _numbers_lines(spark: SparkSession, file: str) -> bool:
    """Whether a file's header begins with an empty name, that of the line numbers."""
    header = spark.read.text(file).head(1)
    return bool(header) and header[0][0].split(",")[0].strip('" ') == ""


def read_arrivals_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read arrival files of either form together into the 28 raw columns.

    The form is told by each file's header line. Only empty fields without
    quotes are null; blanks, leading zeros and line breaks in quotes stay.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path).inputFiles()
    with ThreadPoolExecutor(max_workers=16) as pool:
        numbered = list(pool.map(lambda file: _numbers_lines(spark, file), files))
    result = spark.createDataFrame([], struct(ARRIVAL_COLUMNS))
    for form, columns in ((False, ARRIVAL_COLUMNS), (True, [(LINE_NUMBER, "string"), *ARRIVAL_COLUMNS])):
        chosen = [file for file, has_numbers in zip(files, numbered) if has_numbers == form]
        if chosen:
            result = result.unionByName(
                spark.read.schema(struct(columns)).option("header", "true").option("encoding", LATIN_1)
                .option("quote", '"').option("escape", '"').option("multiLine", "true").option("nullValue", _NO_TEXT)
                .option("mode", "FAILFAST").csv(chosen).drop(LINE_NUMBER))
    return result
