"""Near-duplicate detection with a MinHash LSH forest, verified on full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. The forest generates candidate pairs, and the verified pairs form connected components.
   This resolves nearly every region (LSH bucket) at a cost linear in its size.
3. Regions that still contain several components are resolved exactly. Members whose similarity
   upper bound rules out a match in another component are pruned; the rest are compared in tiles.

As a result, any two similar documents that share a region in any tree end up in one component.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.arrays import bind
from dwelltrace.llm.copies import (
    filter_representatives,
    with_components,
    with_representatives,
)
from dwelltrace.llm.forest import (
    generate_candidate_pairs,
    build_lsh_forest,
    with_density,
)
from dwelltrace.llm.overlaps import compute_intersection_sizes
from dwelltrace.llm.shingles import compute_shingle_sets, compute_minhash_signatures
from dwelltrace.plans.components import connected_components, find_local_component_roots
from dwelltrace.plans.scratch import Materializer, bucketed, materialize, workspace
from dwelltrace.plans.skew import Lookup, salted_join, with_salted_totals
from dwelltrace.plans.tiles import Tile, assign_tiles, map_tiles

_LEADER_CHALLENGER_KEY = ["leader", "challenger"]
_PAIRS_PER_SALT = 64
_MAX_SALTS = 16_384


@dataclass(frozen=True)
class ForestSettings:
    """Similarity threshold and LSH forest parameters for near-duplicate detection.

    `leaf_size`, `neighbours`, `chunk_documents` and `chunk_shingles` do not affect recall.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity, in percent, for two documents to be linked.
        trees: Number of trees. A pair with similarity s shares no region with probability
            (1 - s ** 4) ** trees, which is 5 in a million at 0.75 with 32 trees.
        leaf_size: Branches with more documents than this are split further.
        neighbours: Number of longest-prefix neighbours per document to try first.
        chunk_documents: Number of documents that fill half a tile in the exact comparison.
        chunk_shingles: Number of shingles that fill half a tile in the exact comparison.
        seed: Seed for the hash functions.
    """

    shingle_words: int = 5
    min_percent: int = 75
    trees: int = 32
    leaf_size: int = 4
    neighbours: int = 2
    chunk_documents: int = 256
    chunk_shingles: int = 500_000
    seed: int = 0

    def is_similar(self, intersection_size, left_size, right_size):
        """Return whether the Jaccard similarity meets the threshold. Accepts columns or arrays."""
        return 100 * intersection_size >= self.min_percent * (
            left_size + right_size - intersection_size
        )


def find_near_duplicate_documents(
    docs: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Cluster documents whose word shingle sets are similar, directly or transitively.

    Texts are lower-cased (A to Z only) and split on ASCII whitespace. A text with fewer words than
    a shingle forms a single shingle. Null, empty and blank texts have no shingles and never match.
    Rows with a null id never match either, and get a null component. Texts are never truncated.
    Duplicate rows each produce an output row; different texts with the same id may merge their
    clusters. Other columns are ignored, and empty input returns no rows.

    Returns:
        One row per input row, with `doc_id`, `n_shingles`, `component_id` (the minimum id in its
        connected component) and `kept` (whether `doc_id` equals `component_id`).
    """
    with workspace() as materializer:
        signatures = materializer(
            compute_minhash_signatures(
                docs, settings.shingle_words, settings.trees, settings.seed
            )
        )
        rows = materializer(with_representatives(signatures, "doc_id"))
        forest = build_lsh_forest(
            filter_representatives(rows, "doc_id"), settings.leaf_size
        )
        forest = materializer(with_density(forest))

        with bucketed(
            _get_candidate_shingle_sets(docs, forest, settings.shingle_words), "doc_id"
        ) as shingle_sets:
            pairs = materializer(generate_candidate_pairs(forest, settings.neighbours))
            edges = _verify_pairs(
                _join_other_shingle_sets(pairs, shingle_sets, materializer),
                shingle_sets,
                settings,
            )
            components = materializer(connected_components(edges, "doc_id", "other"))
            cross_edges = materializer(
                _find_cross_component_links(
                    forest, shingle_sets, components, settings, materializer
                )
            )
        if cross_edges.count():
            components = connected_components(
                components.union(cross_edges), "node", "component"
            )

        members = rows.select("doc_id", "n_shingles", "representative")
        result = with_components(members, "doc_id", components)
        result = result.select("doc_id", "n_shingles", "component_id", "kept")
        return materialize(result, columnar=True)


def drop_near_duplicates(
    docs: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Keep one row, with all its columns, per `find_near_duplicate_documents` cluster.

    If several rows share a kept id, the one whose text sorts first is retained. Rows with a null
    id are always retained.
    """
    duplicate_ids = (
        find_near_duplicate_documents(docs, settings)
        .where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .where(~F.col("kept") | (F.col("rows") > 1))
    )
    duplicate_lookup = Lookup(duplicate_ids, "doc_id", repeated=F.count_if("kept"))
    unique_docs = duplicate_lookup.attach(docs, "left_anti", has_hot_keys=False).to(
        docs.schema
    )
    if not duplicate_lookup.totals["repeated"]:
        return unique_docs
    repeated_docs = duplicate_lookup.select(where="kept").attach(
        docs, "left_semi", has_hot_keys=False
    )
    deduplicated = repeated_docs.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), F.array("text")).alias("row")
    )
    return unique_docs.unionByName(deduplicated.select("row.*"))


def _get_candidate_shingle_sets(
    docs: DataFrame, forest: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute `shingles` and `size` only for documents that share a region in some tree."""
    candidate_ids = Lookup(forest.select("doc_id").distinct(), "doc_id")
    texts = candidate_ids.attach(
        docs.select("doc_id", "text"), "left_semi", has_hot_keys=False
    )
    return compute_shingle_sets(texts, shingle_words).withColumn(
        "size", F.size("shingles").cast("long")
    )


def _join_other_shingle_sets(
    pairs: DataFrame, shingle_sets: DataFrame, materializer: Materializer
) -> DataFrame:
    """Join the shingle set of `other`. Sets are wide, so keys are salted at a low pair count."""
    other_sets = shingle_sets.toDF("other", "other_shingles", "other_size")
    num_salts = F.least(F.ceil(F.count("*") / _PAIRS_PER_SALT), F.lit(_MAX_SALTS))
    pairs_with_salt_counts = materializer(
        with_salted_totals(pairs, ["other"], "doc_id", salts=num_salts)
    )
    salted = pairs_with_salt_counts.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), "salts")
    )
    regular_pairs = salted.where(F.col("salts") == 1)
    skewed_pairs = salted.where(F.col("salts") > 1)
    replicated_sets = (
        skewed_pairs.select("other", "salt").distinct().join(other_sets, "other")
    )
    return regular_pairs.join(other_sets, "other").unionByName(
        skewed_pairs.join(replicated_sets, ["other", "salt"])
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Filter the pairs from `_join_other_shingle_sets` by exact Jaccard similarity."""
    intersection_size = F.size(F.array_intersect("shingles", "other_shingles")).cast(
        "long"
    )
    is_match = bind(
        intersection_size,
        lambda n: settings.is_similar(n, F.col("size"), F.col("other_size")),
    )
    return pairs.join(shingle_sets, "doc_id").where(is_match).select("doc_id", "other")


def _find_cross_component_links(
    forest: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    settings: ForestSettings,
    materializer: Materializer,
) -> DataFrame:
    """Find edges between components that have similar members in the same region."""
    members = materializer(_find_multi_component_regions(forest, components))
    with_overlap = materializer(
        members.join(
            _find_cross_component_shingles(members, shingle_sets, materializer),
            "doc_id",
        )
    )

    # Upper bound: a match shares at most `reach` shingles and has at least max(reach, smallest).
    with_min_size = with_salted_totals(
        with_overlap, ["region"], "doc_id", smallest=F.min("size")
    )
    may_match = settings.is_similar(
        F.col("reach"), F.col("size"), F.greatest("reach", "smallest")
    )
    candidates = materializer(with_min_size.where(F.col("settled") | may_match))

    # The same comparison recurs in many trees, so merge regions with the same `leader` and
    # `challenger` (the minimum id outside the leader component).
    challenger = F.min(F.when(~F.col("settled"), F.col("doc_id")))
    comparison_groups = materializer(
        with_salted_totals(candidates, ["region"], "doc_id", challenger=challenger)
        .dropna(subset="challenger")
        .select(*_LEADER_CHALLENGER_KEY, "doc_id", "component", "settled", "size")
        .distinct()
    )
    load = F.greatest(
        F.lit(1 / settings.chunk_documents), F.col("size") / settings.chunk_shingles
    )
    tiled = assign_tiles(
        comparison_groups,
        _LEADER_CHALLENGER_KEY,
        "doc_id",
        F.least(load, F.lit(1.0)),
        F.col("settled"),
    )
    tiled = tiled.drop("size").join(shingle_sets, "doc_id")
    return map_tiles(
        tiled,
        _LEADER_CHALLENGER_KEY,
        partial(_find_tile_links, settings),
        ["node", "component"],
    )


def _find_multi_component_regions(
    forest: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of regions that contain more than one component.

    `leader` is the component of the member with the highest `crowding`, and `settled` flags the
    members of that component.
    """
    members = (
        forest.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
        .select("region", "doc_id", "crowding", "component")
    )
    regions = with_salted_totals(
        members,
        ["region"],
        "doc_id",
        is_contested=F.min("component") != F.max("component"),
        leader=F.max(F.struct("crowding", "component"))["component"],
    )
    is_in_leader = (F.col("component") == F.col("leader")).alias("settled")
    return regions.where("is_contested").select(
        "region", "leader", "doc_id", "component", is_in_leader
    )


def _find_cross_component_shingles(
    members: DataFrame, shingle_sets: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return each document's `size` and `reach`, its count of shingles found in other components.

    Documents that only share a passage can fill a region, but their `reach` is limited to that
    passage. It is not computed for documents that are `settled` in all their regions.
    """
    docs = members.groupBy("doc_id").agg(
        F.min("component").alias("component"), F.bool_and("settled").alias("settled")
    )
    docs = materializer(docs).join(shingle_sets, "doc_id")
    shingles = docs.withColumn("shingle", F.explode("shingles"))
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("component") != F.max("component")).alias("is_widespread"))
        .where("is_widespread")
        .select("shingle")
    )
    probe_shingles = shingles.where(~F.col("settled")).select("shingle", "doc_id")
    matched = salted_join(
        probe_shingles, materializer(shared_shingles), ["shingle"], "left_semi"
    )
    return (
        matched.unionByName(docs.select("doc_id", "size"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.count("shingle").alias("reach"), F.min("size").alias("size"))
    )


def _find_tile_links(
    settings: ForestSettings, tile: Tile
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal set of edges between components that connects a tile's similar members."""
    sizes = tile.members["size"]
    intersection_sizes = compute_intersection_sizes(
        tile.members["shingles"], tile.left, tile.right
    )
    src, dst = tile.pairs(
        settings.is_similar(
            intersection_sizes, sizes[tile.left, None], sizes[tile.right]
        )
    )
    components, component_idx = np.unique(
        tile.members["component"], return_inverse=True
    )
    roots = components[
        find_local_component_roots(
            component_idx[src], component_idx[dst], len(components)
        )
    ]
    return components[roots != components], roots[roots != components]
