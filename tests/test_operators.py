"""Tests for the generic operators. Complex operators are checked against brute-force results."""

import math
import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, expr, lit

from landfall.operators.columns import rename_positional
from landfall.operators.components import connected_components, build_token_edges
from landfall.operators.joins import (
    join_numeric_code,
    join_within_one_edit,
    left_join_details,
)
from landfall.operators.proximity import (
    build_proximity_edges,
    join_nearest_within_radius,
)
from landfall.operators.ranks import StratifiedSampler
from landfall.operators.rows import distinct_with_ids, deduplicate_by_key
from tests.compare import assert_same_rows
from tests.made_up import NAN, columns


def collect_components(node_labels):
    nodes_by_label = {}
    for node, label in node_labels:
        nodes_by_label.setdefault(label, set()).add(node)
    return {frozenset(nodes) for nodes in nodes_by_label.values()}


def brute_force_components(edges):
    components = set()
    for a, b in edges:
        to_merge = {
            component for component in components if a in component or b in component
        }
        components = components - to_merge | {frozenset({a, b}).union(*to_merge)}
    return {component for component in components if len(component) > 1}


def haversine_km(origin, destination):
    (lon1, lat1), (lon2, lat2) = (
        map(math.radians, position.values()) for position in (origin, destination)
    )
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))


def generate_clustered_coordinates(seed, count, spread_degrees):
    """Generate clusters of varying density at mid-latitudes, the antimeridian and the North Pole."""
    rng = random.Random(seed)
    positions = []
    for _ in range(count):
        x, y = (rng.gauss(0, spread_degrees * rng.choice([0.1, 1])) for _ in range(2))
        x, y = rng.choice(
            [(x, 45 + y), (180 + x, y), (rng.uniform(0, 360), 90 - abs(y))]
        )
        positions.append({"longitude": (x + 180) % 360 - 180, "latitude": y})
    return positions


def test_rename_positional_rejects_column_count_mismatch(spark):
    with pytest.raises(ValueError, match="expected 1 columns, found 2"):
        rename_positional(columns(spark, a=[1], b=[2]), ["c"])


def test_deduplication_prefers_numbers_then_nan_then_null(spark):
    df = columns(spark, key=[1, 1, 1, None, None], value=[None, NAN, 9.0, None, NAN])
    assert_same_rows(deduplicate_by_key(df, ["key"]), [(1, 9.0), (None, NAN)])
    assert_same_rows(deduplicate_by_key(df.select("key"), ["key"]), [(1,), (None,)])


def test_ids_are_unique_and_independent_of_duplicates_and_partitioning(spark):
    # Spark's hash skips nulls, so the first two rows collide.
    df = columns(
        spark,
        a=["x", None, None, None, "", "", "y", "y"],
        b=[None, "x", None, None, "", "", "y", "y"],
        c=[None, None, None, None, 0.0, -0.0, NAN, -NAN],
    )
    rows_with_ids = distinct_with_ids(df, first_id=7).collect()
    assert len(rows_with_ids) == len({row.id for row in rows_with_ids}) == 5
    assert min(row.id for row in rows_with_ids) >= 7
    assert_same_rows(
        distinct_with_ids(df.union(df).repartition(7), first_id=7), rows_with_ids
    )


def test_non_numeric_lookup_code_matches_nothing(spark):
    lookup_df = columns(spark, code=["101", "XX"], country=["A", "B"])
    joined_df = join_numeric_code(
        columns(spark, res=[101.0, 999.0, None]), "res", lookup_df, "country"
    )
    assert_same_rows(joined_df, [(101.0, "A"), (999.0, None), (None, None)])


def test_left_join_details_matches_standard_left_join(spark):
    parents_df = columns(spark, key=[1, 2, None], name=["a", "b", "c"])
    details_df = columns(spark, key=[1, 1, 3, None], value=[10, 10, 30, 40])
    expected_df = parents_df.join(details_df, "key", "left")
    assert_same_rows(left_join_details(parents_df, details_df, "key"), expected_df)


def test_join_within_one_edit_matches_brute_force(spark):
    alphabet = "ab😀"
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    expected = {
        (text, text[:index] + char + text[index + num_deleted :])
        for text in texts
        for index, num_deleted, char in product(
            range(len(text) + 1), (0, 1), ("", *alphabet)
        )
    }
    joined_df = join_within_one_edit(
        columns(spark, a=[*texts, None]), columns(spark, b=texts * 2)
    )
    assert_same_rows(joined_df, [pair for pair in expected if len(pair[1]) < 5])


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(spark):
    stratum_sizes = {"large": 6000, "hundred": 100, "over": 101, None: 1}
    strata = [name for name, size in stratum_sizes.items() for _ in range(size)]
    df = columns(spark, stratum=strata, key=list(range(len(strata))))

    def draw_sample(source_df, seed):
        return (
            StratifiedSampler(source_df, ["stratum"], "key", 0.07, seed)
            .sample()
            .collect()
        )

    sample = draw_sample(df, 1)
    sample_counts = Counter((row.stratum, row.stratum_size) for row in sample)
    assert sample_counts == dict(zip(stratum_sizes.items(), [420, 7, 8, 1]))
    assert sum(row.key < 3000 for row in sample) / 420 == pytest.approx(0.5, abs=0.1)
    assert (
        set(draw_sample(df.repartition(5), 1)) == set(sample) != set(draw_sample(df, 2))
    )
    with pytest.raises(ValueError, match="sampling rate"):
        StratifiedSampler(df, ["stratum"], "key", 1.5, 1)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path_edges = [(node, node + 1) for node in range(200)]
    star_edges = [(1000, node) for node in range(1000, 1100)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = path_edges + star_edges + random_edges + star_edges + [(5000, 5000)]
    a, b = map(list, zip(*edges, (6000, None)))
    node_labels = connected_components(columns(spark, a=a, b=b)).collect()
    assert len(node_labels) == len(dict(node_labels))
    assert collect_components(node_labels) == brute_force_components(edges)


def test_frequent_token_yields_at_most_one_edge_per_member(spark):
    members_df = spark.range(500).select(
        col("id").alias("member"), lit("hot").alias("token")
    )
    assert build_token_edges(members_df).count() <= 500


@pytest.mark.parametrize("capacity", [6, 1000])
def test_nearest_neighbour_join_matches_brute_force(spark, capacity):
    probes = generate_clustered_coordinates(1, 200, 2.5)
    targets = generate_clustered_coordinates(2, 300, 0.5)
    nearest_df = join_nearest_within_radius(
        columns(spark, probe=list(range(200)), position=probes),
        columns(spark, target=list(range(300)), position=targets),
        radius_km=100,
        capacity=capacity,
    )
    expected = []
    for probe_id, probe in enumerate(probes):
        distance, target_id = min(
            (haversine_km(probe, target), i) for i, target in enumerate(targets)
        )
        expected.append(
            (probe_id, target_id, distance)
            if distance <= 100
            else (probe_id, None, None)
        )
    assert 0 < sum(target_id is None for _, target_id, _ in expected) < 150
    assert_same_rows(nearest_df.drop("position"), expected)


def test_nearest_neighbour_join_breaks_ties_by_smallest_target_within_key(spark):
    east, west = ({"longitude": sign * 180.0, "latitude": 0.0} for sign in (1, -1))
    targets_df = columns(spark, key=["k", "k", "k", "j"], name=[None, "b", "c", "a"])
    targets_df = targets_df.withColumn(
        "position",
        expr("named_struct('longitude', if(name = 'b', -180D, 180D), 'latitude', 0D)"),
    )
    probes_df = columns(spark, key=["k", "other"], position=[east, west])
    nearest_df = join_nearest_within_radius(
        probes_df, targets_df, 1, keys=["key"]
    ).drop("position")
    assert_same_rows(nearest_df, [("k", "b", 0.0), ("other", None, None)])


@pytest.mark.parametrize("capacity", [3, 1000])
def test_proximity_edges_yield_same_components_as_brute_force(spark, capacity):
    positions = generate_clustered_coordinates(4, 400, 0.015)
    members = [i % 390 for i in range(400)]
    brute_force_edges = [
        (a, b)
        for (a, position_a), (b, position_b) in combinations(zip(members, positions), 2)
        if haversine_km(position_a, position_b) <= 0.5
    ]
    positions_df = columns(spark, member=members, position=positions)
    edges = build_proximity_edges(positions_df, 0.5, capacity).collect()
    assert len(brute_force_components(brute_force_edges)) > 10
    assert brute_force_components(edges) == brute_force_components(brute_force_edges)
    assert len(edges) < len(brute_force_edges) / 2
