"""Exact spatial searches that avoid all-pairs comparison at any point density.

Targets are indexed in a hierarchical 3D grid. A sparse cell stores all its targets. A dense cell
stores one sample, its bounding box and its non-empty child cells, which form the next level.
A search starts at the cells within the radius and expands a dense cell only if its bounding box
could still contain a match, so each point is compared with a bounded number of targets per cell.
With no dense cells, the grid has one level and a search is a single join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from landfall.functions.geo import (
    EARTH_RADIUS_KM,
    arc_to_chord_km,
    chord_to_arc_km,
    to_cartesian,
)
from landfall.operators.components import build_token_edges
from landfall.operators.rows import (
    deduplicate_by_key,
    ensure_min_partitions,
    union_by_name,
)
from landfall.sources.scratch import materialize

CELL_CAPACITY = 64
SPLITS_PER_EDGE = 4
AXES = ("x", "y", "z")

# Targets in the same 0.01 mm cell are treated as having the same position.
MIN_CELL_SIZE_KM = 1e-8


def join_nearest_within_radius(
    df: DataFrame,
    targets: DataFrame,
    radius_km: float,
    keys: Sequence[str] = (),
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Join each distinct row to its nearest target, adding the target columns and ``distance_km``.

    Both sides need ``position`` and the ``keys`` columns; matches must have equal keys. The added
    columns are null if no target is within the radius. Ties between targets at the same position
    are broken by their remaining columns in ascending order.
    """
    max_chord = arc_to_chord_km(radius_km)
    cell_size = 2 * max_chord
    target_cols = [name for name in targets.columns if name not in ("position", *keys)]
    points = targets.filter("position IS NOT NULL").select(
        *keys, to_cartesian("position").alias("spot"), *target_cols
    )
    points = deduplicate_by_key(points, [*keys, "spot"]).select(
        *keys, "spot", struct(*target_cols).alias("target")
    )
    *upper_levels, leaf_level = _build_grid_levels(
        materialize(points), keys, cell_size, capacity
    )

    probes = df.select(
        struct("*").alias("row"),
        *keys,
        to_cartesian("position").alias("point"),
        lit(max_chord).alias("reach"),
    )
    frontier = _explode_candidate_cells(probes, max_chord, cell_size)
    matches = [probes.select("row")]
    for level in upper_levels:
        best_distance = least("reach", F.min("chord").over(Window.partitionBy("row")))
        candidates = _probe_level(frontier, level, keys).withColumn(
            "reach", best_distance
        )
        candidates = materialize(candidates.filter("gap <= reach"))
        matches.append(_select_matches(candidates))
        frontier = _expand_dense_cells(candidates, probes.columns)
    matches.append(_select_matches(_probe_level(frontier, leaf_level, keys)))

    nearest = union_by_name(matches).groupBy("row").agg(F.min("match").alias("match"))
    distance = chord_to_arc_km(col("match.chord"))
    return nearest.select("row.*", "match.target.*", distance.alias("distance_km"))


def build_proximity_edges(
    df: DataFrame, radius_km: float, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Build edges ``(a, b)`` that connect nearby ``(member, position)`` rows.

    The connected components are the same as if every pair within the radius had an edge. Cells
    are small enough that all members of a cell are within the radius and need no distance check.
    One pair within the radius is enough to link two cells, so the search between them stops at
    the first level that finds one.
    """
    max_chord = arc_to_chord_km(radius_km)
    cell_size = max_chord / math.sqrt(3)
    valid_df = df.filter("member IS NOT NULL AND position IS NOT NULL")
    members = materialize(
        valid_df.select("member", to_cartesian("position").alias("spot"))
    )
    points = materialize(members.groupBy("spot").agg(F.min("member").alias("target")))
    *upper_levels, leaf_level = _build_grid_levels(points, (), cell_size, capacity)

    probes = ensure_min_partitions(points).select(
        col("target").alias("member"),
        col("spot").alias("point"),
        _cell_index("spot", cell_size).alias("home"),
        lit(max_chord).alias("reach"),
    )
    frontier = (
        _explode_candidate_cells(probes, max_chord, cell_size)
        .filter("cube > home")
        .withColumn("token", col("cube"))
    )
    links = [members.select("member", _cell_index("spot", cell_size).alias("token"))]
    for level in upper_levels:
        candidates = materialize(_probe_level(frontier, level, ()))
        links.append(materialize(_linked_cells(candidates)))
        frontier = _expand_dense_cells(candidates, [*probes.columns, "token"])
        frontier = frontier.join(links[-1], ["home", "token"], "left_anti")
    links.append(materialize(_linked_cells(_probe_level(frontier, leaf_level, ()))))
    return build_token_edges(
        union_by_name(link.select("member", "token") for link in links)
    )


def _build_grid_levels(
    points: DataFrame, keys: Sequence[str], cell_size: float, capacity: int
) -> list[DataFrame]:
    """Index distinct points in successively finer grids until no cell exceeds ``capacity``."""
    levels = []
    cell_keys = [*keys, "cube"]
    while True:
        indexed = points.withColumn("cube", _cell_index("spot", cell_size))
        dense = (
            indexed.groupBy(*cell_keys)
            .count()
            .filter(f"count > {capacity}")
            .select(*cell_keys)
        )
        if dense.isEmpty():
            return [*levels, indexed]
        dense = materialize(dense)
        sparse = indexed.join(dense, cell_keys, "left_anti")
        points = materialize(indexed.join(dense, cell_keys, "left_semi"))
        levels.append(
            materialize(
                union_by_name(
                    [
                        sparse,
                        _summarize_dense_cells(
                            points, cell_keys, cell_size / SPLITS_PER_EDGE
                        ),
                    ]
                )
            )
        )
        if cell_size < MIN_CELL_SIZE_KM:
            return levels
        cell_size /= SPLITS_PER_EDGE


def _summarize_dense_cells(
    points: DataFrame, cell_keys: Sequence[str], child_size: float
) -> DataFrame:
    """Return each dense cell's sample point, bounding box and up to 64 non-empty child cells."""
    return (
        points.groupBy(*cell_keys)
        .agg(
            min_by(struct("spot", "target"), xxhash64("spot")).alias("sample"),
            struct(*[F.min(f"spot.{axis}").alias(axis) for axis in AXES]).alias("low"),
            struct(*[F.max(f"spot.{axis}").alias(axis) for axis in AXES]).alias("high"),
            collect_set(_cell_index("spot", child_size)).alias("sub_cubes"),
        )
        .select(*cell_keys, "sample.*", "low", "high", "sub_cubes")
    )


def _cell_index(point_col: str, cell_size: float) -> Column:
    indexes = ", ".join(
        f"floor({point_col}.{axis} / {cell_size}D) AS {axis}" for axis in AXES
    )
    return expr(f"struct({indexes})")


def _vector_norm_sql(component_sql: str) -> str:
    """Build SQL for a Euclidean norm from a component template with ``{0}`` for the axis."""
    sum_of_squares = " + ".join(
        f"pow({component_sql.format(axis)}, 2)" for axis in AXES
    )
    return f"sqrt({sum_of_squares})"


def _distance_to_box_sql(min_corner: str, max_corner: str) -> str:
    """Build SQL for the distance from ``point`` to a bounding box (0 if inside the box)."""
    return _vector_norm_sql(
        f"greatest({min_corner} - point.{{0}}, point.{{0}} - {max_corner}, 0)"
    )


def _explode_candidate_cells(
    probes: DataFrame, max_chord: float, cell_size: float
) -> DataFrame:
    """Explode each probe into the cells within its radius that intersect the Earth's surface."""
    cells = probes
    for axis in AXES:
        start, end = (
            f"floor((point.{axis} {sign} {max_chord}D) / {cell_size}D)" for sign in "-+"
        )
        cells = cells.withColumn(f"_{axis}", expr(f"explode(sequence({start}, {end}))"))
    altitude = (
        _vector_norm_sql(f"(_{{0}} + 0.5D) * {cell_size}D") + f" - {EARTH_RADIUS_KM}D"
    )
    min_dist = _distance_to_box_sql(
        f"_{{0}} * {cell_size}D", f"(_{{0}} + 1) * {cell_size}D"
    )
    # Every point in a cell is within half a diagonal (0.866 * cell_size) of its centre.
    return cells.filter(
        f"abs({altitude}) <= {0.87 * cell_size}D AND {min_dist} <= reach"
    ).selectExpr(*probes.columns, "struct(_x AS x, _y AS y, _z AS z) AS cube")


def _probe_level(
    frontier: DataFrame, level: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join probes to a grid level by cell and keep the entries within the search radius.

    ``chord`` is the distance to the entry's point, and ``gap`` is a lower bound on the distance
    to any point the entry represents.
    """
    joined = frontier.join(level, [*keys, "cube"])
    joined = joined.withColumn("chord", expr(_vector_norm_sql("point.{0} - spot.{0}")))
    min_dist = "chord"
    if "sub_cubes" in level.columns:
        min_dist = f"if(sub_cubes IS NULL, chord, {_distance_to_box_sql('low.{0}', 'high.{0}')})"
    return (
        joined.withColumn("gap", expr(min_dist))
        .filter("gap <= reach")
        .drop("spot", "low", "high")
    )


def _expand_dense_cells(candidates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the next frontier by exploding each probed dense cell into its child cells."""
    dense = ensure_min_partitions(candidates).filter("sub_cubes IS NOT NULL")
    return dense.select(*columns, explode("sub_cubes").alias("cube"))


def _select_matches(candidates: DataFrame) -> DataFrame:
    return candidates.filter("chord <= reach").selectExpr(
        "row", "struct(chord, target) AS match"
    )


def _linked_cells(candidates: DataFrame) -> DataFrame:
    matches = candidates.filter("chord <= reach")
    return matches.groupBy("home", "token").agg(F.min("member").alias("member"))
