"""Link records that refer to the same traveller or airport."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit

from landfall.functions.geo import coordinate_position
from landfall.functions.text import empty_to_null, trim_whitespace
from landfall.operators.columns import evaluate_once
from landfall.operators.components import connected_components
from landfall.operators.joins import join_lookup
from landfall.operators.proximity import build_proximity_edges
from landfall.plans.arrivals import HAS_ADMISSION_NUMBER, current_arrivals
from landfall.sources.scratch import materialize


def link_travellers(arrivals: DataFrame) -> DataFrame:
    """Group arrivals into travellers by shared admission and INS numbers.

    Graph nodes are identifiers rather than trips, and a trip with both identifiers is an edge
    between them. An identifier shared by millions of trips is therefore still a single node, and
    most trips have only one identifier and add nothing to the graph.
    """
    visits = current_arrivals(
        arrivals, "cic_id", "arrival_date", "INS_number", "admission_number"
    )
    admission_id = expr(
        f"if({HAS_ADMISSION_NUMBER}, concat('admission ', admission_number), NULL)"
    )
    ins_id = concat(lit("INS "), empty_to_null(trim_whitespace("INS_number")))
    trips = materialize(
        visits.select(
            "cic_id", "arrival_date", admission_id.alias("a"), ins_id.alias("b")
        )
    )
    linked_trips = materialize(
        trips.withColumn("node", expr("coalesce(a, b, concat('trip ', cic_id))"))
        .join(connected_components(trips.select("a", "b")), "node", "left")
        .selectExpr("cic_id", "arrival_date", "coalesce(component, node) AS traveller")
    )
    repeat_travellers = (
        linked_trips.groupBy("traveller")
        .agg(
            F.min("cic_id").alias("first_id"),
            count("*").alias("trips"),
            F.min("arrival_date").alias("first_arrival"),
        )
        .filter("trips > 1")
    )
    return join_lookup(linked_trips, repeat_travellers, ["traveller"]).selectExpr(
        "cic_id",
        "coalesce(first_id, cic_id) AS traveller_id",
        "coalesce(trips, 1) AS trips",
        "coalesce(first_arrival, arrival_date) AS first_arrival",
    )


def airport_duplicate_clusters(
    airports: DataFrame, radius_km: float = 0.5
) -> DataFrame:
    """Find duplicate airport identifiers by single-linkage clustering within ``radius_km``."""
    position = evaluate_once(coordinate_position("coordinates"))
    points = airports.select(col("ident").alias("member"), position.alias("position"))
    members = connected_components(build_proximity_edges(points, radius_km))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_ident"), count("*").alias("cluster_size")
    )
    return join_lookup(members, clusters, ["component"]).selectExpr(
        "node AS ident", "cluster_ident", "cluster_size"
    )
