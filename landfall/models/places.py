"""Conformed place dimension for port labels, demographic cities, temperature sites and airports.

The four sources share no join key. Cities and ports have a state but no coordinates, sites and
airports have coordinates but no state, and spellings vary. A place is a normalized name within a
country and, in the US, a state. Each record is matched to a place by the first applicable rule:

=============== =================================================================================
``spelling``    a port, to the place in its state or country with the smallest edit distance
``port_code``   an airport, to the place of the port with the same code, if the names are similar
``state``       a US site or airport, to an exact or fuzzy name match in its inferred state
``near_site``   an airport, to the place of a nearby temperature site with the same name
``own_name``    any other record, to a place derived from its own name
=============== =================================================================================
"""

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    levenshtein,
    lit,
    regexp_replace,
    sqrt,
    struct,
    to_json,
    translate,
    trim,
    upper,
    var_pop,
    when,
)

from landfall.functions.geo import coordinate_position, to_cartesian
from landfall.functions.text import ColumnOrName, empty_to_null, folded, trim_whitespace
from landfall.operators.joins import join_lookup, join_within_one_edit
from landfall.operators.proximity import AXES, join_nearest_within_radius
from landfall.operators.rows import asc_nulls_last, first_per_key, union_by_name
from landfall.plans.cities import MAX_EDITS, city_figures, match_closest_cities
from landfall.plans.climate import SITE_KEY, is_domestic, distinct_sites
from landfall.plans.codes import build_port_lookup
from landfall.sources.raw import Sources
from landfall.sources.scratch import materialize

RECORD_KEY = ("source", "source_key")
STATE_CODE_PATTERN = r"\A[A-Z]{2}\z"
SAME_PLACE_RADIUS_KM = 150.0

# A state's radius is three times its places' RMS distance from the centroid, with this minimum.
MIN_STATE_RADIUS_KM = 300.0
STATE_SPREAD_MULTIPLIER = 3

# A fuzzy match is accepted only if the name has at least this many characters per edit.
LETTERS_PER_EDIT = 4

ABBREVIATIONS = {"st": "saint", "ft": "fort", "mt": "mount"}

# Stop words in airport names that describe the facility type rather than its location.
FACILITY_WORDS = (
    "aerodrome airfield airpark airport airstrip base field heliport international landing "
    "municipal ranch regional seaplane strip"
).split()

# Accented Latin letters and their ASCII equivalents.
ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if unicodedata.normalize("NFD", letter)[0].isascii()
)
UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in ACCENTED)


def normalize_place_name(col: ColumnOrName) -> Column:
    """Fold case, strip accents, punctuation and trailing qualifiers, and expand abbreviations."""
    name = regexp_replace(
        translate(folded(col), ACCENTED, UNACCENTED), r"(?s)[;,/(].*", ""
    )
    name = regexp_replace(name, r"[^\p{L}\p{N}]+", " ")
    for abbreviation, expansion in ABBREVIATIONS.items():
        name = regexp_replace(name, rf"\b{abbreviation}\b", expansion)
    return empty_to_null(trim(name))


def conform_places(sources: Sources) -> DataFrame:
    """Return one row per port, city, site and airport, with its resolved place and match rule.

    Records without a usable name, such as closed ports, have a null place.
    """
    cities = _city_records(sources.demographics)
    geocoded = union_by_name(
        [_site_records(sources.temperatures), _airport_records(sources.airports)]
    )
    records = materialize(
        union_by_name([cities, geocoded, _port_records(sources.label_lines)])
    )
    cities, sites, airports, ports = (
        records.filter(F.col("source") == source)
        for source in ("city", "site", "airport", "port")
    )

    reference_places = union_by_name(
        [cities, sites.filter("own.country <> 'US'")]
    ).select("own.*")
    ports = materialize(
        _resolve_places(ports, [_match_by_spelling(ports, reference_places)])
    )
    us_places = union_by_name([cities.select("own.*"), ports.select("place.*")])
    state_matches = materialize(
        _match_by_state(union_by_name([sites, airports]), us_places)
    )
    sites = _resolve_places(sites, [state_matches])
    airports = _resolve_places(
        airports,
        [
            _match_by_port_code(airports, ports),
            state_matches,
            _match_by_nearest_site(airports, sites),
        ],
    )

    id_parts = "coalesce(place.country, ''), coalesce(place.state_code, ''), place.name"
    return union_by_name(
        [_resolve_places(cities, []), ports, sites, airports]
    ).selectExpr(
        f"if(place.name IS NULL, NULL, concat_ws('/', {id_parts})) AS place_id",
        "place.name AS place_name",
        "place.state_code",
        "place.country",
        *RECORD_KEY,
        "source_name",
        "matched_by",
    )


def build_place_dimension(conformed: DataFrame) -> DataFrame:
    """Aggregate ``conform_places`` output to one row per place, with record counts by source."""
    aliases = {
        "port": "ports",
        "city": "cities",
        "site": "sites",
        "airport": "airports",
    }
    return (
        conformed.filter("place_id IS NOT NULL")
        .groupBy("place_id", "place_name", "state_code", "country")
        .agg(
            *[
                expr(f"count_if(source = '{src}') AS {alias}")
                for src, alias in aliases.items()
            ]
        )
    )


def _record_columns(
    source: str, key: Column, name_col: str, place: Column, *extra_cols: str
) -> list[Column | str]:
    """Build the columns common to all sources; ``own`` is the place as named by the source."""
    key_cols = lit(source).alias("source"), key.alias("source_key")
    return [
        *key_cols,
        F.col(name_col).alias("source_name"),
        place.alias("own"),
        *extra_cols,
    ]


def _place_struct(name: Column, state_code: Column | None, country: Column) -> Column:
    state_code = lit(None).cast("string") if state_code is None else state_code
    return struct(
        name.alias("name"), state_code.alias("state_code"), country.alias("country")
    )


def _normalize_country(col: str) -> Column:
    return when(is_domestic(col), "US").otherwise(upper(trim_whitespace(col)))


def _city_records(demographics: DataFrame) -> DataFrame:
    place = _place_struct(
        normalize_place_name("city"), upper(trim_whitespace("state_code")), lit("US")
    )
    key = to_json(array("city", "state_code"))
    return city_figures(demographics).select(
        _record_columns("city", key, "city", place)
    )


def _port_records(label_lines: DataFrame) -> DataFrame:
    in_us = F.col("port_state").rlike(STATE_CODE_PATTERN)
    place = _place_struct(
        when(isnotnull("port_state"), normalize_place_name("port_city")),
        when(in_us, F.col("port_state")),
        when(in_us, "US").otherwise(_normalize_country("port_state")),
    )
    # In a label such as "TOWN, NORTH BRIDGE, ST" the state is the last field, not the second.
    cleaned = label_lines.withColumn("line", regexp_replace("line", ",.*,", ","))
    return build_port_lookup(cleaned).select(
        _record_columns("port", F.col("port"), "port_city", place)
    )


def _site_records(temperatures: DataFrame) -> DataFrame:
    place = _place_struct(
        normalize_place_name("city"), None, _normalize_country("country")
    )
    key = to_json(array(*SITE_KEY))
    return distinct_sites(temperatures).select(
        _record_columns("site", key, "city", place, "position")
    )


def _airport_records(airports: DataFrame) -> DataFrame:
    valid_airports = airports.filter("ident IS NOT NULL").withColumn(
        "position", coordinate_position("coordinates")
    )
    order_by = [
        isnull("position"),
        *asc_nulls_last(["name", "iso_country", "iata_code", "coordinates"]),
    ]
    facility = "|".join(FACILITY_WORDS)
    name = regexp_replace(
        normalize_place_name("name"), rf"\A(({facility}) )+|( ({facility}))+\z", ""
    )
    place = _place_struct(name, None, _normalize_country("iso_country"))
    return first_per_key(valid_airports, ["ident"], order_by).select(
        _record_columns(
            "airport", F.col("ident"), "name", place, "position", "iata_code"
        )
    )


def _resolve_places(records: DataFrame, match_dfs: list[DataFrame]) -> DataFrame:
    """Assign each record its first match in ``match_dfs``, falling back to its source place."""
    for rank, match_df in enumerate(match_dfs):
        records = records.join(
            match_df.toDF(*RECORD_KEY, f"tie_{rank}"), list(RECORD_KEY), "left"
        )
    fallback = (
        "if(own.name IS NULL, NULL, struct(own AS place, 'own_name' AS matched_by))"
    )
    match = coalesce(*[f"tie_{rank}" for rank in range(len(match_dfs))], expr(fallback))
    return records.withColumn("tie", match).select(
        *RECORD_KEY, "source_name", "position", "tie.*"
    )


def _to_match_candidates(matches: DataFrame, rule: str) -> DataFrame:
    return matches.selectExpr(
        *RECORD_KEY, f"struct(place, '{rule}' AS matched_by) AS tie"
    )


def _match_by_spelling(ports: DataFrame, places: DataFrame) -> DataFrame:
    labels = ports.selectExpr(
        *RECORD_KEY,
        "source_key AS port",
        "own.name AS port_city",
        "coalesce(own.state_code, own.country) AS port_state",
    )
    candidates = places.selectExpr(
        "struct(*) AS place",
        "name AS city",
        "coalesce(state_code, country) AS state_code",
    )
    closest = match_closest_cities(labels, candidates)
    return _to_match_candidates(
        closest.filter(f"edits * {LETTERS_PER_EDIT} <= length(city)"), "spelling"
    )


def _match_by_port_code(airports: DataFrame, ports: DataFrame) -> DataFrame:
    port_places = broadcast(ports.selectExpr("source_key AS iata_code", "place"))
    names_match = levenshtein("own.name", "place.name", MAX_EDITS) >= 0
    return _to_match_candidates(
        airports.join(port_places, "iata_code").filter(names_match), "port_code"
    )


def _match_by_nearest_site(airports: DataFrame, sites: DataFrame) -> DataFrame:
    geocoded = airports.filter("position IS NOT NULL").select(
        *RECORD_KEY, "own.name", "position"
    )
    targets = sites.select("place.name", "position", "place")
    nearest = join_nearest_within_radius(
        geocoded, targets, SAME_PLACE_RADIUS_KM, keys=["name"]
    )
    return _to_match_candidates(nearest.filter("place IS NOT NULL"), "near_site")


def _candidates(names: DataFrame, places: DataFrame) -> DataFrame:
    """Return candidate US places per ``name``: exact matches, or else those at edit distance 1.

    A name has at most one exact match per two-letter state code.
    """
    us_places = (
        places.filter(F.col("state_code").rlike(STATE_CODE_PATTERN))
        .distinct()
        .select("name", "state_code", struct("*").alias("place"))
    )
    unmatched = names.filter(length("name") >= LETTERS_PER_EDIT).distinct()
    unmatched = unmatched.join(us_places, "name", "left_anti").toDF("misspelt")
    fuzzy_matches = join_within_one_edit(unmatched, us_places.select("name")).join(
        us_places, "name"
    )
    return union_by_name(
        [
            us_places.withColumn(
                "is_unique", count("*").over(Window.partitionBy("name")) == 1
            ),
            fuzzy_matches.selectExpr(
                "misspelt AS name", "state_code", "place", "false AS is_unique"
            ),
        ]
    )


def _match_by_state(geocoded: DataFrame, places: DataFrame) -> DataFrame:
    """Disambiguate candidates by distance to state centroids estimated from unique place names."""
    records = geocoded.filter("own.country = 'US'").select(
        *RECORD_KEY, "own.name", to_cartesian("position").alias("point")
    )
    name_lookup = _candidates(records.select("name"), places)
    candidates = join_lookup(records, name_lookup, ["name"], "inner")
    state_centroids = (
        candidates.filter("is_unique")
        .groupBy("state_code")
        .agg(
            *[avg(f"point.{axis}").alias(axis) for axis in AXES],
            sqrt(sum(var_pop(f"point.{axis}") for axis in AXES)).alias("spread"),
        )
    )
    distance = sqrt(sum(expr(f"pow(point.{axis} - {axis}, 2)") for axis in AXES))
    radius = f"greatest({MIN_STATE_RADIUS_KM}, {STATE_SPREAD_MULTIPLIER} * spread)"
    eligible = (
        join_lookup(candidates, state_centroids, ["state_code"])
        .withColumn("distance", distance)
        .filter(f"coalesce(distance <= {radius}, is_unique)")
    )
    nearest = first_per_key(
        eligible, RECORD_KEY, asc_nulls_last(["distance", "state_code"])
    )
    return _to_match_candidates(nearest, "state")
