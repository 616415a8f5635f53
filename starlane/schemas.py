"""Schemas of the raw inputs and specifications of the warehouse tables.

Raw schemas are stated explicitly so no reader ever infers types: inference
turns flight ``00782`` into 782 and reads every file twice. Table specs drive
both the DDL and the row validation that decides what a table accepts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw arrival record layout: SAS numerics arrive as doubles.
ARRIVAL_COLUMNS = [
    ("cicid", "double"), ("i94yr", "double"), ("i94mon", "double"),
    ("i94cit", "double"), ("i94res", "double"), ("i94port", "string"),
    ("arrdate", "double"), ("i94mode", "double"), ("i94addr", "string"),
    ("depdate", "double"), ("i94bir", "double"), ("i94visa", "double"),
    ("count", "double"), ("dtadfile", "string"), ("visapost", "string"),
    ("occup", "string"), ("entdepa", "string"), ("entdepd", "string"),
    ("entdepu", "string"), ("matflag", "string"), ("biryear", "double"),
    ("dtaddto", "string"), ("gender", "string"), ("insnum", "string"),
    ("airline", "string"), ("admnum", "double"), ("fltno", "string"),
    ("visatype", "string"),
]

# Columns of the cleaned arrivals, in staging-table order.
STAGING_COLUMNS = [
    ("cicid", "bigint"), ("i94yr", "int"), ("i94mon", "int"), ("i94cit", "int"),
    ("i94res", "int"), ("i94port", "string"), ("arrdate", "int"), ("i94mode", "int"),
    ("i94addr", "string"), ("depdate", "int"), ("i94bir", "int"), ("i94visa", "int"),
    ("count", "int"), ("dtadfile", "string"), ("visapost", "string"),
    ("entdepa", "string"), ("entdepd", "string"), ("matflag", "string"),
    ("biryear", "int"), ("dtaddto", "string"), ("gender", "string"),
    ("airline", "string"), ("admnum", "bigint"), ("fltno", "string"),
    ("visatype", "string"), ("start_time", "bigint"),
]

AIRPORT_COLUMNS = [
    ("ident", "string"), ("type", "string"), ("name", "string"),
    ("elevation_ft", "double"), ("continent", "string"), ("iso_country", "string"),
    ("iso_region", "string"), ("municipality", "string"), ("gps_code", "string"),
    ("iata_code", "string"), ("local_code", "string"), ("coordinates", "string"),
]

DEMOGRAPHIC_COLUMNS = [
    ("city", "string"), ("state", "string"), ("median_age", "double"),
    ("male_population", "bigint"), ("female_population", "bigint"),
    ("total_population", "bigint"), ("number_of_veterans", "bigint"),
    ("foreign_born", "bigint"), ("average_household_size", "double"),
    ("state_code", "string"), ("race", "string"), ("count", "bigint"),
]

# Header names of the demographics source file, in column order.
DEMOGRAPHIC_HEADERS = [
    "City", "State", "Median Age", "Male Population", "Female Population",
    "Total Population", "Number of Veterans", "Foreign-born",
    "Average Household Size", "State Code", "Race", "Count",
]

TEMPERATURE_COLUMNS = [
    ("dt", "date"), ("AverageTemperature", "double"),
    ("AverageTemperatureUncertainty", "double"), ("City", "string"),
    ("Country", "string"), ("Latitude", "string"), ("Longitude", "string"),
]

CODE_LIST_COLUMNS = [("code", "string"), ("label", "string")]
LABEL_TEXT_COLUMNS = [("file_name", "string"), ("text", "string")]

# Earlier years' files hold the same columns, with these two as integers.
EARLIER_ARRIVAL_COLUMNS = [(name, "bigint" if name in ("cicid", "admnum") else kind) for name, kind in ARRIVAL_COLUMNS]

RAW_TABLES = {
    "arrivals": ARRIVAL_COLUMNS,
    "earlier_arrivals": EARLIER_ARRIVAL_COLUMNS,
    "airport_codes": AIRPORT_COLUMNS,
    "city_demographics": DEMOGRAPHIC_COLUMNS,
    "city_temperatures": TEMPERATURE_COLUMNS,
    "country_codes": CODE_LIST_COLUMNS,
    "port_codes": CODE_LIST_COLUMNS,
    "state_codes": CODE_LIST_COLUMNS,
    "visa_codes": CODE_LIST_COLUMNS,
    "label_texts": LABEL_TEXT_COLUMNS,
}


def ddl(columns: list[tuple[str, str]]) -> str:
    """Render ``[(name, type)]`` as a Spark DDL column list."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


_SIMPLE_TYPES = {
    "string": T.StringType(), "double": T.DoubleType(), "int": T.IntegerType(),
    "bigint": T.LongType(), "date": T.DateType(), "boolean": T.BooleanType(),
    "decimal(18,2)": T.DecimalType(18, 2),
}


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    """Build a nullable StructType from ``[(name, type)]`` without a session."""
    return T.StructType([T.StructField(name, _SIMPLE_TYPES[kind], True)
                         for name, kind in columns])


ARRIVAL_SCHEMA = struct(ARRIVAL_COLUMNS)
STAGING_SCHEMA = struct(STAGING_COLUMNS)


@dataclass(frozen=True)
class TableSpec:
    """What a warehouse table holds and which rows it accepts.

    ``required`` columns must be non-null; ``limits`` caps the characters of
    text columns. ``key`` names the generated id column, if any, and
    ``id_seed`` its first value. ``partitioned_by`` lists the storage
    partition columns, which come last in the stored column order.
    """

    name: str
    columns: list[tuple[str, str]]
    required: tuple[str, ...] = ()
    limits: dict[str, int] = field(default_factory=dict)
    key: str | None = None
    id_seed: int = 0
    partitioned_by: tuple[str, ...] = ()
    checked_column: str | None = None

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def stored_columns(self) -> list[tuple[str, str]]:
        """Column order on disk: partition columns last, as ``insertInto`` expects."""
        head = [c for c in self.columns if c[0] not in self.partitioned_by]
        tail = [c for c in self.columns if c[0] in self.partitioned_by]
        return head + tail


STAGING_LIMITS = {
    "i94port": 6, "i94addr": 60, "dtadfile": 20, "visapost": 60, "entdepa": 8,
    "entdepd": 8, "matflag": 8, "dtaddto": 8, "airline": 8, "fltno": 8,
    "gender": 1, "visatype": 4,
}

STAGING = TableSpec(
    name="staging_immigration",
    columns=STAGING_COLUMNS,
    required=("cicid", "i94port", "arrdate", "i94visa", "start_time"),
    limits=STAGING_LIMITS,
    checked_column="cicid",
)

IMMIGRATION = TableSpec(
    name="immigration",
    columns=[("id", "bigint")] + STAGING_COLUMNS,
    required=STAGING.required,
    limits=STAGING_LIMITS,
    key="id",
    id_seed=1,
    partitioned_by=("i94yr", "i94mon"),
    checked_column="cicid",
)

TIME = TableSpec(
    name="time",
    columns=[("start_time", "bigint"), ("day", "int"), ("week", "int"),
             ("month", "int"), ("year", "int"), ("weekday", "int")],
    required=("start_time", "day", "week", "month", "year", "weekday"),
    checked_column="start_time",
)

VISA = TableSpec(
    name="visa",
    columns=[("id", "int"), ("code", "int"), ("description", "string")],
    required=("code", "description"),
    limits={"description": 60},
    key="id",
    checked_column="code",
)

COUNTRY = TableSpec(
    name="country",
    columns=[("id", "int"), ("code", "int"), ("country", "string")],
    required=("code", "country"),
    limits={"country": 255},
    key="id",
    checked_column="code",
)

AIRPORT = TableSpec(
    name="airportus",
    columns=[("iata_code", "string"), ("name", "string"), ("type", "string"),
             ("elevation_ft", "double"), ("iso_country", "string"),
             ("iso_region", "string"), ("municipality", "string"),
             ("gps_code", "string"), ("local_code", "string"),
             ("coordinates", "string")],
    required=("name", "type", "iso_country", "iso_region", "municipality",
              "coordinates"),
    limits={"iata_code": 6, "name": 255, "type": 60, "iso_country": 10,
            "iso_region": 20, "municipality": 120, "gps_code": 60,
            "local_code": 60, "coordinates": 80},
    checked_column="iata_code",
)

POPULATION = TableSpec(
    name="population",
    columns=[("id", "int"), ("statecode", "string"), ("city", "string"),
             ("state", "string"), ("medianage", "decimal(18,2)"),
             ("malepopulation", "bigint"), ("femalepopulation", "bigint"),
             ("totalpopulation", "bigint"), ("numberofveterans", "bigint"),
             ("foreignborn", "bigint"), ("averagehouseholdsize", "decimal(18,2)")],
    required=("statecode", "city", "state", "medianage", "malepopulation",
              "femalepopulation", "totalpopulation"),
    limits={"statecode": 255, "city": 255, "state": 255},
    key="id",
    checked_column="statecode",
)

WAREHOUSE_TABLES = [STAGING, IMMIGRATION, TIME, VISA, COUNTRY, AIRPORT, POPULATION]
