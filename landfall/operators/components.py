"""Connected components for graphs of any size and topology.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): every node merges into the neighbour with the lowest hash. Each iteration
removes a constant fraction of the nodes on average, so even a long chain converges in a
logarithmic number of iterations, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from landfall.operators.joins import join_lookup
from landfall.sources.scratch import materialize, workspace


def build_token_edges(members: DataFrame) -> DataFrame:
    """Convert ``(member, token)`` rows to edges ``(a, b)`` connecting members that share a token.

    Each member is linked to its token's minimum member, so a token with n members produces n - 1
    edges instead of all pairs.
    """
    hubs = (
        members.groupBy("token")
        .agg(F.min("member").alias("hub"), F.max("member").alias("last"))
        .filter("hub <> last")
        .drop("last")
    )
    return join_lookup(members, hubs, ["token"], "inner").selectExpr(
        "member AS a", "hub AS b"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another by an edge ``(a, b)``.

    The component id is the id of one of its nodes; which one is unspecified.
    """
    with workspace(edges.sparkSession) as checkpoint:
        mappings = []
        edges = checkpoint(_deduplicate_edges(edges))
        while not mappings or not edges.isEmpty():
            # Rank by node id in the first iteration to collapse stars whose hub has the lowest id.
            rank_sql = f"xxhash64({{}}, {len(mappings)})" if mappings else "{}"
            mappings.append(checkpoint(_find_min_neighbours(edges, rank_sql)))
            edges = checkpoint(_deduplicate_edges(_contract_edges(edges, mappings[-1])))

        components = mappings.pop().withColumnRenamed("target", "component")
        for mapping in reversed(mappings):
            joined = mapping.join(
                components.withColumnRenamed("node", "target"), "target", "left"
            )
            components = joined.selectExpr(
                "node", "coalesce(component, target) AS component"
            )
        return materialize(components)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, rank_sql: str) -> DataFrame:
    """Map each node to a ``target``: itself or a neighbour, whichever minimises ``rank_sql``."""
    min_endpoint = f"if({rank_sql.format('a')} <= {rank_sql.format('b')}, a, b)"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", f"{min_endpoint} AS target")
        .groupBy("node")
        .agg(expr(f"min_by(target, {rank_sql.format('target')}) AS target"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)
    return edges
