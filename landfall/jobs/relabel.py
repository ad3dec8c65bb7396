"""Propagate a new version of the label file to every output that uses country or port names."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.concurrency import run_concurrently
from landfall.jobs import build
from landfall.jobs.publish import publish_enriched
from landfall.operators.rows import union_with_label
from landfall.quality.audit import audit_lake
from landfall.quality.quarantine import quarantine_arrivals
from landfall.reports.countries import visitor_profile
from landfall.session import bounded_tasks
from landfall.sources import filesystem
from landfall.sources.lake import Lake
from landfall.sources.parquet import stage_table
from landfall.sources.raw import Sources


def relabel_lake(
    sources: Sources, lake: Lake, output_dir: str, mode: str = "error"
) -> DataFrame:
    """Rebuild the lake's two lookup tables and its report from the sources' label file and ranges.

    The visitor profile, quarantine and enriched tables are written to ``output_dir`` first, so the
    lake is unchanged if any of those writes fails. The other eight lake tables are not modified.
    Return each output's ``total`` per country, port city or rejection reason, for reconciliation.
    """
    arrivals = sources.arrivals
    labels = sources.label_lines
    output_path = partial(filesystem.child, output_dir)
    steps = [
        partial(
            stage_table,
            visitor_profile(arrivals, labels),
            output_path("visitor_profile"),
            mode,
        ),
        partial(quarantine_arrivals, arrivals, labels, output_path("quarantine"), mode),
        partial(publish_enriched, sources, output_path("arrivals_enriched"), mode),
    ]
    with bounded_tasks(lake.spark, arrivals):
        profile, quarantined, enriched = run_concurrently(lake.spark, steps)
        overwrite_options = build.BuildOptions(mode="overwrite")
        build.save_tables(
            sources, lake, *build.LOOKUP_TABLES, options=overwrite_options
        )
        audit_lake(lake.spark, lake.root)
        report = build.store_report(lake, "overwrite")

    outputs = {
        "arrivals_by_country": report.select("country", "number_of_arrivals"),
        "visitor_profile": profile.select("country", "arrivals"),
        "dim_cities": lake.read("dim_cities").selectExpr("city", "1L"),
        "quarantine": quarantined.rejected.selectExpr("reasons", "1L"),
        "residence": enriched.selectExpr("residence", "1L"),
        "port_city": enriched.selectExpr("port_city", "1L"),
    }
    aligned_outputs = {name: df.toDF("item", "amount") for name, df in outputs.items()}
    combined = union_with_label(aligned_outputs, "output_name")
    return combined.groupBy("output_name", "item").agg(F.sum("amount").alias("total"))
