"""Publish datasets for analysts: the enriched arrivals table, the cube, a sample and ISO dates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, month, year

from landfall.functions.dates import (
    iso_text,
    month_first_date,
    month_start,
    year_first_date,
)
from landfall.functions.text import folded
from landfall.operators.joins import join_lookup
from landfall.operators.ranks import StratifiedSampler
from landfall.plans.airports import airports_by_port
from landfall.plans.arrivals import (
    current_arrivals,
    latest_versions,
    with_lake_names,
    convert_sas_dates,
)
from landfall.plans.cities import city_figures
from landfall.plans.climate import port_city_months
from landfall.plans.codes import build_port_lookup, with_country
from landfall.quality.checks import check_keys_exactly_once, raise_on_failures
from landfall.reports.countries import arrivals_cube
from landfall.schemas import LAKE_NAMES
from landfall.session import bounded_tasks
from landfall.sources.extracts import write_extract
from landfall.sources.parquet import stage_table
from landfall.sources.raw import Sources
from landfall.sources.scratch import materialize

PARTITION_COLUMNS = ("arrival_year", "arrival_month")


def enrich_arrivals(sources: Sources) -> DataFrame:
    """Enrich current arrivals with countries and the port's airport, population and temperature.

    Each lookup is reduced to one row per port, or per port city and month, before the join, so no
    join can drop or duplicate an arrival. Only lookups whose size is bounded by the label file are
    broadcast unconditionally.
    """
    labels = sources.label_lines
    ports = build_port_lookup(labels).withColumn("city", folded("port_city"))
    airports = airports_by_port(sources.airports).selectExpr(
        "port", "ident AS airport_ident"
    )
    cities = city_figures(sources.demographics).selectExpr(
        "city", "state_code AS port_state", "population AS city_population"
    )
    port_lookup = ports.join(cities, ["city", "port_state"], "left")

    arrivals = current_arrivals(
        sources.arrivals, "cic_id", "arrival_date", "port", "res", "cit"
    )
    arrivals = with_country(arrivals, labels, "res", "residence")
    arrivals = with_country(arrivals, labels, "cit", "birth_country")
    arrivals = arrivals.join(broadcast(port_lookup), "port", "left")
    arrivals = join_lookup(arrivals, airports, ["port"])
    arrivals_with_month = arrivals.withColumn(
        "month_start", month_start("arrival_date")
    )
    temperatures = port_city_months(sources.temperatures, ports)
    return join_lookup(
        arrivals_with_month, temperatures, ["city", "month_start"]
    ).selectExpr(
        "cic_id",
        "arrival_date",
        "port",
        "residence",
        "birth_country",
        "port_city",
        "port_state",
        "airport_ident",
        "city_population",
        "temperature AS month_temp",
    )


def publish_enriched(sources: Sources, path: str, mode: str = "error") -> DataFrame:
    """Write enriched arrivals partitioned by month; fail unless each id appears exactly once."""
    partition_exprs = dict(
        zip(PARTITION_COLUMNS, (year("arrival_date"), month("arrival_date")))
    )
    enriched = enrich_arrivals(sources).withColumns(partition_exprs)
    stored = stage_table(enriched, path, mode, PARTITION_COLUMNS).drop(
        *PARTITION_COLUMNS
    )
    source_ids = (
        with_lake_names(sources.arrivals).select("cic_id").filter("cic_id IS NOT NULL")
    )
    report = check_keys_exactly_once(source_ids, stored.select("cic_id"))
    raise_on_failures(report, f"{path} does not hold one row per arrival id")
    return stored


def publish_cube(sources: Sources, path: str, mode: str = "error") -> DataFrame:
    """Write pre-aggregated arrival counts for every combination of dashboard dimensions."""
    with bounded_tasks(sources.spark, sources.arrivals):
        return stage_table(
            arrivals_cube(sources.arrivals, sources.label_lines), path, mode
        )


def export_sample(
    arrivals: DataFrame,
    path: str,
    rate: float = 0.01,
    seed: int = 0,
    mode: str = "error",
) -> DataFrame:
    """Write a reproducible sample, stratified by period, as a CSV extract and return it.

    Sampling needs only ids and periods. All 28 columns are shuffled only for a candidate subset,
    which is guaranteed to contain the latest record of every sampled id.
    """
    records = with_lake_names(arrivals)
    ids = materialize(latest_versions(records, ["cic_id", "year", "month"]))
    sampler = StratifiedSampler(ids, ["year", "month"], "cic_id", rate, seed)
    sampled_ids = sampler.sample().select("cic_id", "stratum_size")
    sample = materialize(
        latest_versions(sampler.shortlist(records)).join(sampled_ids, "cic_id")
    )
    write_extract(sample.select(*LAKE_NAMES), path, mode)
    return convert_sas_dates(sample)


def format_iso_dates(arrivals: DataFrame) -> DataFrame:
    """Format each record's four dates as ``yyyy-MM-dd`` strings; invalid dates become null."""
    return convert_sas_dates(with_lake_names(arrivals)).select(
        "cic_id",
        iso_text("arrival_date").alias("arrival_text"),
        iso_text("departure_date").alias("departure_text"),
        iso_text(year_first_date("date_logged")).alias("logged_text"),
        iso_text(month_first_date("max_stay_date")).alias("until_text"),
    )
