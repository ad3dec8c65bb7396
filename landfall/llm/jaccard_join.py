"""Jaccard similarity self-join of documents on word shingles, using a MinHash LSH forest.

Identical shingle sets are deduplicated into one forest member, so exact duplicates are never
expanded into pairs. The search starts with members that share a full label in some tree, then
shortens the matched prefix one digit at a time until even a pair exactly at the threshold is found
with the target recall. The probability of finding a pair is thus independent of the rest of the
corpus.

Candidate pairs are never materialised either. Trie nodes with the same minimum member form a
neighbourhood, and each of their members is shuffled to it once. Large neighbourhoods are split into
blocks. Each pair of blocks is a tile, which one task verifies, returning one row per linked member.
"""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from landfall.llm.batches import map_text_batches
from landfall.llm.documents import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    select_with_doc_key,
    join_doc_results,
    unpack_row,
    pack_row,
)
from landfall.llm.lsh_forest import DIGIT_BYTES, LINKS_SCHEMA, Forest
from landfall.operators.components import connected_components
from landfall.operators.joins import broadcast_if_small
from landfall.operators.rows import first_per_key, union_by_name
from landfall.sources.scratch import Store, materialize, workspace

log = logging.getLogger(__name__)

# Approximate limits on shingles and members per block; whichever is reached first applies.
BLOCK_SHINGLES, BLOCK_MEMBERS = 1 << 20, 256


def join_similar_documents(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Link documents whose Jaccard similarity meets the forest's threshold. Adds these columns:

    - ``class_id``: the smallest ``doc_id`` in the document's cluster (connected component);
    - ``n_links``: the number of other documents directly linked to it, including exact duplicates;
    - ``is_duplicate``: whether its cluster contains an earlier document.

    Every link is verified, and long texts are not truncated. A text with fewer words than the
    shingle size forms one shingle. Null or blank texts are never linked. Null ids sort last, and a
    cluster with only null ids has a null ``class_id``. Rows with the same id and text are treated
    as one document.
    """
    # With nullif, Spark would carry the text column through the join even if the caller drops it.
    min_doc_id = "coalesce(leader.doc, doc)"
    result_columns = {
        "class_id": f"if({min_doc_id} = {NULL_ID_SENTINEL}, NULL, {min_doc_id})",
        "n_links": "coalesce(links, 0)",
        "is_duplicate": "coalesce(leader <> struct(doc, variant), false)",
    }
    return unpack_row(
        join_doc_results(docs, _cluster_documents(docs, forest)), result_columns
    )


def drop_near_duplicates(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Keep one row per ``join_similar_documents`` cluster, taken from its earliest document."""
    duplicates = _cluster_documents(docs, forest).filter(
        "leader <> struct(doc, variant)"
    )
    tie_break = to_json(col("row").dropFields("text"))
    unique_docs = first_per_key(
        select_with_doc_key(docs, pack_row()), DOC_KEY_COLUMNS, [tie_break]
    )
    return unpack_row(unique_docs.join(duplicates, DOC_KEY_COLUMNS, "left_anti"), {})


def _cluster_documents(docs: DataFrame, forest: Forest) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS``, cluster ``leader`` and ``links`` count per linked document."""
    with workspace(docs.sparkSession) as store:
        sketch = map_text_batches(
            forest.sketch, "digest binary, size bigint, signature binary"
        )
        sketches = select_with_doc_key(docs, sketch.alias("sketch")).select(
            *DOC_KEY_COLUMNS, "sketch.*"
        )
        sketches = store(sketches.filter("size > 0").distinct())
        members = store(
            sketches.groupBy("digest", "size", "signature")
            .agg(
                F.min(struct(*DOC_KEY_COLUMNS)).alias("first"),
                count("*").alias("copies"),
            )
            .withColumn("member", monotonically_increasing_id())
        )
        leaves = store(_build_sorted_leaves(members, forest, store))
        shingle_sets = store(_build_shingle_sets(docs, members, leaves, forest, store))
        links = _search_forest(leaves, shingle_sets, forest, store)

        components = connected_components(links.selectExpr("member AS a", "root AS b"))
        link_counts = links.groupBy("member").agg(F.sum("links").alias("links"))
        linked_members = store(
            members.join(components.toDF("member", "component"), "member", "left")
            .join(link_counts, "member", "left")
            .selectExpr(
                "digest",
                "first",
                "coalesce(component, member) AS component",
                "coalesce(links, 0) + copies - 1 AS links",
            )
            .filter("links > 0")
        )
        leaders = store(
            linked_members.groupBy("component").agg(F.min("first").alias("leader"))
        )
        clusters = linked_members.join(leaders, "component")
        return materialize(
            sketches.join(clusters, "digest").select(
                *DOC_KEY_COLUMNS, "leader", "links"
            )
        )


def _build_sorted_leaves(members: DataFrame, forest: Forest, store: Store) -> DataFrame:
    """Return the leaves that collide at the shortest prefix, sorted so trie nodes are contiguous."""
    width = forest.depth * DIGIT_BYTES
    leaves = (
        members.withColumn("tree", explode(sequence(lit(0), lit(forest.trees - 1))))
        .withColumn("label", expr(f"substring(signature, tree * {width} + 1, {width})"))
        .selectExpr(
            "tree", "label", "member", "size", _node_hash_sql(forest.shortest_prefix())
        )
    )
    shared_nodes = store(
        leaves.groupBy("node").count().filter("count > 1").select("node")
    )
    candidate_leaves = leaves.join(
        broadcast_if_small(shared_nodes), "node", "left_semi"
    )
    return candidate_leaves.drop("node").sortWithinPartitions("tree", "label")


def _node_hash_sql(depth: int) -> str:
    return f"xxhash64(tree, substring(label, 1, {depth * DIGIT_BYTES})) AS node"


def _build_shingle_sets(
    docs: DataFrame, members: DataFrame, leaves: DataFrame, forest: Forest, store: Store
) -> DataFrame:
    """Return the shingles, signature and copy count needed to verify each member in ``leaves``."""
    with_leaves = members.join(leaves.select("member").distinct(), "member")
    candidates = store(with_leaves.select("first.*", "member", "copies", "signature"))
    texts = (
        select_with_doc_key(docs, "text")
        .join(candidates, DOC_KEY_COLUMNS)
        .dropDuplicates(["member"])
    )
    shingles = map_text_batches(forest.shingle_sets, "shingles binary")["shingles"]
    return texts.select("member", "copies", "signature", shingles.alias("shingles"))


def _search_forest(
    leaves: DataFrame, shingle_sets: DataFrame, forest: Forest, store: Store
) -> DataFrame:
    """Search progressively shorter prefixes until each individual link meets the target recall.

    The overall recall estimate is only logged, as one large near-duplicate cluster can dominate it.
    """
    min_depth = forest.shortest_prefix()
    depths = range(forest.depth, min_depth - 1, -1)
    links = union_by_name(
        [
            store(_verify_pairs_at_depth(leaves, shingle_sets, forest, depth, store))
            for depth in depths
        ]
    )
    if log.isEnabledFor(logging.INFO):
        histogram = (
            links.groupBy(floor(col("weakest") * 1000) / 1000).sum("pairs").collect()
        )
        log.info(
            "estimated recall of the links: %.6f",
            forest.estimated_recall(histogram, min_depth),
        )
    return links


def _verify_pairs_at_depth(
    leaves: DataFrame, shingle_sets: DataFrame, forest: Forest, depth: int, store: Store
) -> DataFrame:
    """Verify the pairs whose longest common prefix in any tree has exactly ``depth`` digits."""
    node_members = leaves.selectExpr("tree", "member", "size", _node_hash_sql(depth))
    nodes = node_members.groupBy("node").agg(
        F.min("member").alias("anchor"), count("*").alias("n")
    )
    assignments = store(
        node_members.join(store(nodes.filter("n > 1").drop("n")), "node")
        .groupBy("anchor", "member", "size")
        .agg(expr("bit_or(shiftleft(1L, tree)) AS trees"))
    )
    load = (
        F.sum(greatest("size", lit(BLOCK_SHINGLES // BLOCK_MEMBERS))) / BLOCK_SHINGLES
    )
    blocks = (
        assignments.groupBy("anchor")
        .agg(ceil(load).alias("blocks"))
        .filter("blocks > 1")
    )
    tiles = (
        shingle_sets.join(broadcast_if_small(assignments.drop("size")), "member")
        .join(store(blocks), "anchor", "left")
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("member"), "blocks"))
        .withColumn("other", explode(expr("sequence(0, blocks - 1)")))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )

    def verify(tile: pa.Table) -> pa.Table:
        return forest.verify_tile(tile, depth)

    return tiles.groupBy("anchor", "low", "high").applyInArrow(verify, LINKS_SCHEMA)
