"""Schemas for the raw sources and the ten lake tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()

# Arrival record columns in source order, as (raw name, lake name, data type).
ARRIVAL_COLUMNS = (
    ("cicid", "cic_id", DOUBLE),
    ("i94yr", "year", DOUBLE),
    ("i94mon", "month", DOUBLE),
    ("i94cit", "cit", DOUBLE),
    ("i94res", "res", DOUBLE),
    ("i94port", "port", STRING),
    ("arrdate", "arrival_date", DOUBLE),
    ("i94mode", "mode", DOUBLE),
    ("i94addr", "address", STRING),
    ("depdate", "departure_date", DOUBLE),
    ("i94bir", "age", DOUBLE),
    ("i94visa", "visa", DOUBLE),
    ("count", "count", DOUBLE),
    ("dtadfile", "date_logged", STRING),
    ("visa_office", "dept_visa_issuance", STRING),
    ("occup", "occupation", STRING),
    ("entdepa", "arrival_flag", STRING),
    ("entdepd", "departure_flag", STRING),
    ("entdepu", "update_flag", STRING),
    ("matflag", "match_flag", STRING),
    ("biryear", "birth_year", DOUBLE),
    ("dtaddto", "max_stay_date", STRING),
    ("gender", "gender", STRING),
    ("insnum", "INS_number", STRING),
    ("airline", "airline", STRING),
    ("admnnum", "admission_number", DOUBLE),
    ("fltno", "flight_number", STRING),
    ("visatype", "visatype", STRING),
)
RAW_NAMES = tuple(raw_name for raw_name, _, _ in ARRIVAL_COLUMNS)
LAKE_NAMES = tuple(lake_name for _, lake_name, _ in ARRIVAL_COLUMNS)

# Maps Parquet snapshot column names to CSV header names, where the two differ.
HEADER_NAMES = {
    "demographics_raw": {
        "city": "City",
        "state": "State",
        "state_code": "State Code",
        "median_age": "Median Age",
        "male_population": "Male Population",
        "female_population": "Female Population",
        "foreign_born": "Foreign-born",
        "number_of_veterans": "Number of Veterans",
        "average_household_size": "Average Household Size",
        "race": "Race",
        "race_count": "Count",
    },
    "airports_raw": {},
    "temperature_raw": {"city": "City", "country": "Country"},
}
CSV_SEPARATORS = {"demographics_raw": ";", "airports_raw": ",", "temperature_raw": ","}


def _build_schema(*columns: str | tuple[str, DataType]) -> StructType:
    """Build a schema from names or ``(name, type)`` pairs. The type defaults to string."""
    typed_columns = [
        (column, STRING) if isinstance(column, str) else column for column in columns
    ]
    return StructType(
        [StructField(name, data_type) for name, data_type in typed_columns]
    )


RAW_ARRIVALS_SCHEMA = _build_schema(
    *[(raw_name, data_type) for raw_name, _, data_type in ARRIVAL_COLUMNS]
)
TEMPERATURE_FILE_SCHEMA = _build_schema(
    "obs_date",
    "avg_temp",
    "avg_temp_uncertainty",
    "City",
    "Country",
    "latitude",
    "longitude",
)

# Expected schema of each lake table. Column names, types and order must all match.
LAKE_TABLES = {
    "fact_immigration": _build_schema(
        ("cic_id", DOUBLE),
        ("year", DOUBLE),
        ("month", DOUBLE),
        ("arrival_date", DATE),
        ("departure_date", DATE),
        ("mode", DOUBLE),
        "visatype",
    ),
    "dim_immigrants": _build_schema(
        ("id", BIGINT),
        ("cic_id", DOUBLE),
        ("cit", DOUBLE),
        ("res", DOUBLE),
        ("visa", DOUBLE),
        ("age", DOUBLE),
        "occupation",
        "gender",
        "address",
        "INS_number",
    ),
    "dim_flight_details": _build_schema(
        ("id", BIGINT), ("cic_id", DOUBLE), "flight_number", "airline"
    ),
    "dim_countries": _build_schema(("id", BIGINT), "code", "country"),
    "dim_cities": _build_schema(("id", BIGINT), "code", "city", "state"),
    "city_demography": _build_schema(
        "City",
        "State",
        "State Code",
        "Male Population",
        "Female Population",
        "Foreign-born",
        "Number of Veterans",
        "Race",
    ),
    "city_stats": _build_schema(
        "City", "State Code", "Median Age", "Average Household Size", "Count"
    ),
    "airports_dim": _build_schema(
        "ident",
        "type",
        "name",
        "continent",
        "gps_code",
        "iata_code",
        "local_code",
        "iso_country",
    ),
    "airports_stats": _build_schema("ident", "elevation_ft", "coordinates"),
    "dim_temperature": _build_schema("Country"),
}

# Partition columns for each table that is partitioned on disk.
PARTITION_COLUMNS = {"fact_immigration": ("year", "month")}

# Tables that pass source columns through, so columns beyond the declared schema are allowed.
OPEN_SCHEMA_TABLES = frozenset({"dim_temperature"})


def source_columns(table_name: str) -> list[str]:
    """Return the columns a lake table takes from its source: all except the surrogate key."""
    return [name for name in LAKE_TABLES[table_name].names if name != "id"]
