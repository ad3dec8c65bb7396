"""Check the unique and foreign keys of a stored lake, reading only the key columns."""

from pyspark.sql import DataFrame

from landfall.functions.text import number
from landfall.quality.checks import check_foreign_keys, check_unique_keys
from landfall.sources.lake import Lake
from landfall.sources.scratch import materialize

# Builds and appends guarantee these constraints, so a violation means the lake is corrupt.
PRIMARY_KEYS = {
    "fact_immigration": "cic_id",
    "dim_immigrants": "id",
    "dim_flight_details": "id",
    "dim_countries": "code",
    "dim_cities": "code",
}
FACT_RELATIONS = ("immigrant_fact", "flight_fact")

# Not enforced: the source data itself contains duplicate airports, as well as unlabelled codes.
SOURCE_KEYS = {"airports_dim": "ident", "airports_stats": "ident"}


def get_foreign_key_relations(lake: Lake) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Return the (child, parent) key columns of each foreign key between the stored tables."""
    immigrants = lake.read("dim_immigrants")
    fact_ids = lake.read("fact_immigration").select("cic_id")
    country_codes = lake.read("dim_countries").select(number("code"))
    return {
        "immigrant_fact": (immigrants.select("cic_id"), fact_ids),
        "flight_fact": (lake.read("dim_flight_details").select("cic_id"), fact_ids),
        "residence": (immigrants.select("res"), country_codes),
        "birth_country": (immigrants.select("cit"), country_codes),
    }


def check_lake_keys(lake: Lake) -> DataFrame:
    """Report each constraint's duplicate or orphaned key count and whether it is ``required``."""
    keys = PRIMARY_KEYS | SOURCE_KEYS
    unique_key_report = check_unique_keys(
        {name: lake.read(name).select(key) for name, key in keys.items()}
    )
    foreign_key_report = check_foreign_keys(get_foreign_key_relations(lake))
    report = unique_key_report.selectExpr(
        "'unique key' AS kind",
        "table_name AS name",
        "repeated_keys AS faulty_values",
        "passed",
    ).union(
        foreign_key_report.selectExpr(
            "'foreign key'", "relation", "orphan_values", "passed"
        )
    )
    is_required = report["name"].isin(*PRIMARY_KEYS, *FACT_RELATIONS)
    return materialize(report.withColumn("required", is_required))
