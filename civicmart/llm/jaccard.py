"""Exact n-gram Jaccard self-join, using prefix filtering under multiple global orderings.

Text is split on ASCII whitespace, with A to Z lowercased. Each text is represented by the set of
its word shingles, as 64-bit hashes; a text shorter than one shingle uses all its words as a single
shingle. A null or blank text has an empty set, which matches nothing, not even another empty set.
Matching is based on text, so ids may be null or duplicated. Other columns are ignored.

No step enumerates all pairs within a group:

1. Identical sets are deduplicated into one node, and sets with too many unshared shingles are
   pruned.
2. Each set is assigned a *hub*, the most central set it shares a prefix shingle with. Sets that
   match the same hub are connected, so near duplicates cost one comparison each, however many
   there are.
3. Each hub's sets are partitioned into *cells* of bounded size. Two cells that share a prefix
   shingle and are not known to be connected form a *tile*, which one task filters and verifies.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.llm.documents import pack_row_struct, row_key, unpack_row_struct
from civicmart.llm.shingle_sets import (
    SimilarityConfig,
    find_similar_pairs_in_tile,
    build_shingle_profiles,
)
from civicmart.operators.components import connected_components
from civicmart.operators.skew import lookup_join, salted_join
from civicmart.session import checkpoint, stored

# Approximate limits on the number of shingles and sets per cell.
CELL_SHINGLES = 2**17
CELL_SETS = 512


def find_similarity_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per input row.

    Each connected component of the similarity graph is identified by its smallest ``doc_id``.
    """
    return _assign_components(docs, similarity).select(
        "doc_id",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("members", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, preserving all columns.

    Null ids sort last. Ties are broken by row content, and exact duplicates are kept once.
    """
    duplicates = _assign_components(docs, similarity).filter("members > 1")
    key_stats = duplicates.groupBy("row_key").agg(
        F.bool_or(F.expr("row_key = first.row_key")).alias("stays"),
        F.count("*").alias("repeats"),
    )
    duplicate_keys = checkpoint(
        key_stats.filter("not stays or repeats > 1").drop("repeats")
    )
    rows = pack_row_struct(docs, row_key=row_key())
    deduped = lookup_join(rows, duplicate_keys, ["row_key"], "left_anti").select("row")
    tied_keys = duplicate_keys.filter("stays")
    if not tied_keys.isEmpty():
        tied_rows = lookup_join(rows, tied_keys, ["row_key"]).groupBy("row_key")
        deduped = deduped.union(
            tied_rows.agg(F.min_by("row", F.to_json("row"))).drop("row_key")
        )
    return unpack_row_struct(deduped)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from rows to sets.

    Each pair appears once as (``set_key``, ``other_key``, ``jaccard``); the mapping is (``doc_id``,
    ``n_shingles``, ``set_key``). The pair count is quadratic in the number of near duplicates, so
    prefer ``find_similarity_components`` when only the components are needed.
    """
    profiles, sets = _deduplicate_sets(docs, similarity)
    postings = _build_postings(sets, similarity)
    members = _assign_hubs(postings).withColumn("settled", F.lit(False))
    edges = _find_tile_links(
        sets, postings, checkpoint(members), similarity, spanning=False
    )
    for node_col, key_col in (("source", "set_key"), ("target", "other_key")):
        edges = edges.join(
            sets.select("node", "set_key").toDF(node_col, key_col), node_col
        )
    return (
        edges.select("set_key", "other_key", "jaccard"),
        profiles.select("doc_id", "n_shingles", "set_key"),
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return row profiles with their component's representative (``first``) and size (``members``).

    Both columns are null for singletons.
    """
    profiles, sets = _deduplicate_sets(docs, similarity)
    postings = _build_postings(sets, similarity)
    members = checkpoint(_compare_with_hubs(_assign_hubs(postings), sets, similarity))
    hub_edges = members.filter("settled").selectExpr("node source", "hub target")
    tile_edges = _find_tile_links(sets, postings, members, similarity, spanning=True)
    components = connected_components(hub_edges.union(tile_edges.drop("jaccard")))

    rows = profiles.select("doc_id", "row_key", "n_shingles", "set_key")
    set_components = (
        sets.select("node", "set_key").join(components, "node").drop("node")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    set_stats = (
        rows.filter("set_key is not null")
        .groupBy("set_key")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("members"))
    )
    duplicate_sets = checkpoint(
        set_stats.join(set_components, "set_key", "left").filter(
            "members > 1 or component is not null"
        )
    )
    linked_sets = duplicate_sets.filter("component is not null")
    component_stats = linked_sets.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("members").alias("members")
    )
    linked_stats = lookup_join(
        linked_sets.select("set_key", "component"),
        checkpoint(component_stats),
        ["component"],
    )
    assignments = linked_stats.unionByName(
        duplicate_sets.filter("component is null")
    ).drop("component")
    return lookup_join(rows, checkpoint(assignments), ["set_key"], "left")


def _deduplicate_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the row profiles, and the distinct sets that may have a match, with ``node`` ids."""
    keyed_docs = docs.select("doc_id", row_key().alias("row_key"), "text")
    profiles = stored(build_shingle_profiles(keyed_docs, similarity))
    sets = profiles.filter("reach is not null").selectExpr(
        "set_key", "n_shingles size", "rarity", "shingles", "prefixes", "reach"
    )
    return profiles, stored(
        sets.distinct().withColumn("node", F.monotonically_increasing_id())
    )


def _meets_threshold(
    overlap: Column, size_sum: Column, similarity: SimilarityConfig
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return overlap * (100 + similarity.percent) >= size_sum * similarity.percent


def _build_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the inverted prefix index for the first ordering, pruned by a positional filter.

    At two sets' first shared shingle, the remaining length of either set bounds their overlap.
    """
    entries = F.arrays_zip(F.col("prefixes")[0].alias("shingle"), "reach")
    postings = sets.select(
        "node", "size", "rarity", F.inline(entries).alias("shingle", "reach")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("crowd"),
        F.min("size").alias("smallest"),
        F.min_by("node", "rarity").alias("hub"),
    )
    shared_postings = salted_join(
        postings, shingle_stats.filter("crowd > 1"), ["shingle"]
    )
    can_match = _meets_threshold(
        F.col("reach"), F.col("size") + F.col("smallest"), similarity
    )
    return stored(shared_postings.filter(can_match).drop("smallest", "rarity"))


def _assign_hubs(postings: DataFrame) -> DataFrame:
    """Assign each set the hub of its longest posting list. The choice does not affect results."""
    return postings.groupBy("node", "size").agg(F.max_by("hub", "crowd").alias("hub"))


def _compare_with_hubs(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``settled``: whether a set and its hub pass all prefix filters and meet the threshold."""
    set_data = sets.select("node", "size", "prefixes", "shingles")
    hubs = set_data.toDF("hub", "hub_size", "hub_prefixes", "hub_shingles")
    spokes = members.filter("node != hub").join(set_data.drop("size"), "node")
    pairs = salted_join(spokes, hubs, ["hub"])
    filters = F.zip_with(
        "prefixes", "hub_prefixes", lambda spoke, hub: F.arrays_overlap(spoke, hub)
    )
    passes_filters = F.forall(filters, lambda passed: passed)
    overlap = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
    is_similar = _meets_threshold(
        overlap, F.col("size") + F.col("hub_size"), similarity
    )
    compared = pairs.select(
        *members.columns, (passes_filters & is_similar).alias("settled")
    )
    return compared.union(
        members.filter("node = hub").withColumn("settled", F.lit(True))
    )


def _tiles(
    postings: DataFrame, cells: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cell pairs (``cell``, ``other``) that may contain similar sets not yet connected.

    Each cell is joined to a shingle's groups before being expanded to their cells, so pairs within
    a settled group are never generated, even as intermediate rows.
    """
    entries = lookup_join(
        postings.select("node", "size", "shingle", "reach"), cells, ["node"]
    )
    entries = stored(
        entries.groupBy("shingle", "cell", "group", "settled").agg(
            F.count("*").alias("sets"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
    )
    groups = entries.selectExpr("shingle", "group AS other_group").distinct()
    candidates = entries.join(groups, "shingle").filter(
        "group != other_group OR NOT settled"
    )
    other_cells = entries.select("shingle", "group", "cell", "size", "reach")
    other_cells = other_cells.toDF(
        "shingle", "other_group", "other", "other_size", "other_reach"
    )
    return (
        candidates.join(other_cells, ["shingle", "other_group"])
        .filter("cell < other OR cell = other AND sets > 1")
        .filter(
            _meets_threshold(
                F.least("reach", "other_reach"), F.expr("size + other_size"), similarity
            )
        )
        .select("cell", "other")
        .distinct()
    )


def _assign_cells(members: DataFrame) -> DataFrame:
    """Assign each node a ``cell`` and ``group``. Each hub has a settled and an unsettled group."""
    load = F.greatest(F.col("size") / CELL_SHINGLES, F.lit(1 / CELL_SETS))
    cell_counts = members.groupBy("hub", "settled").agg(
        F.ceil(F.sum(load)).alias("cells")
    )
    group = F.xxhash64("hub", "settled")
    cell = F.xxhash64(group, F.pmod(F.xxhash64("node"), F.col("cells")))
    return lookup_join(members, checkpoint(cell_counts), ["hub", "settled"]).select(
        "node", "settled", group.alias("group"), cell.alias("cell")
    )


def _find_tile_links(
    sets: DataFrame,
    postings: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool,
) -> DataFrame:
    """Return each tile's edges or, if ``spanning``, a forest with the same connectivity."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                source, target, jaccard = find_similar_pairs_in_tile(
                    left.values, right.values, similarity
                )
                if spanning:
                    source, target = _spanning_edges(source, target)
                    jaccard = pa.nulls(len(source), pa.float64())
                if len(source):
                    yield pa.record_batch(
                        {"source": source, "target": target, "jaccard": jaccard}
                    )

    cells = checkpoint(_assign_cells(members))
    tiles = checkpoint(_tiles(postings, cells, similarity))
    active_cells = tiles.select(
        F.explode(F.array("cell", "other")).alias("cell")
    ).distinct()
    active_nodes = checkpoint(cells.join(active_cells, "cell").select("node", "cell"))
    set_list = F.collect_list(F.struct("node", "size", "prefixes", "shingles"))
    cell_data = checkpoint(
        lookup_join(sets, active_nodes, ["node"]).groupBy("cell").agg(set_list)
    )
    tile_data = tiles.join(cell_data.toDF("cell", "left"), "cell")
    tile_data = tile_data.join(cell_data.toDF("other", "right"), "other").select(
        "left", "right"
    )
    return tile_data.mapInArrow(
        verify_tiles, "source long, target long, jaccard double"
    )


def _spanning_edges(
    source: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([source, target]), return_inverse=True)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints.reshape(2, -1)])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    non_root = nodes != nodes[parent]
    return nodes[non_root], nodes[parent[non_root]]
