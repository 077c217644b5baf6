"""Near-duplicate session detection, used to identify automated traffic.

A session's signature is its set of triples of consecutive activities (3-shingles). Sessions with
identical signatures are deduplicated into one *script* before comparison. MinHash LSH banding
(Broder, 1997) generates candidate pairs of scripts. Common triples cause chance collisions that
grow quadratically with the number of scripts, so a pair is emitted as a row only if it passes a
bitmap filter (Sandes et al., 2020). Its exact Jaccard similarity is then computed. Signatures are
stored as rows or bounded-size pages, never as a single value, so sessions can be of any length.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwelltrace.operators.segments import linked_segments, is_segment_start
from dwelltrace.plans.components import connected_components
from dwelltrace.plans.ordered import OrderedGroups, group_count, group_sum, row_number
from dwelltrace.plans.ranges import explode_range
from dwelltrace.plans.scratch import materialize
from dwelltrace.plans.skew import Lookup, salted_join, with_salted_totals
from dwelltrace.plans.tiles import Tile, assign_tiles, map_tiles
from dwelltrace.session import get_parallel_task_count

_TRIPLE_COLUMNS = ("previous_activity", "activity_type", "next_activity")
_HASHES_PER_BAND = 8
_TRIPLES_PER_WORD = 16
_MIN_BITMAP_WORDS = 4
_MAX_BITMAP_WORDS = 256
_WORDS_PER_CHUNK = 8_192


class ScriptSimilarityIndex:
    """MinHash LSH index for finding sessions with similar scripts. Scans the events once.

    Sessions with identical signatures are always matched, and there are no false positives.

    Args:
        events: Input events.
        min_similarity: Minimum Jaccard similarity for two signatures to match.
        min_triples: Minimum number of distinct triples; shorter sessions are excluded.
        miss_rate: False negative rate at `min_similarity`; it is lower for more similar pairs.
        page_size: Approximate number of triples per signature compared in one row.
    """

    def __init__(
        self,
        events: DataFrame,
        min_similarity: float = 0.8,
        min_triples: int = 20,
        miss_rate: float = 0.002,
        page_size: int = 4_096,
    ) -> None:
        triples = materialize(
            _collect_distinct_triples(events, min_triples, page_size), columnar=True
        )
        self._members = materialize(_assign_sessions_to_scripts(triples, min_triples))
        self._scripts = self._members.where(F.col("member_no") == 1)
        representatives = Lookup(
            self._scripts.select("session_id", "script", "size"), "session_id"
        )
        self._signatures = materialize(
            _paginate_triples(representatives.attach(triples), page_size), columnar=True
        )
        self._buckets = _shared_buckets(self._signatures, min_similarity, miss_rate)
        self._bitmaps = Lookup(_bitmaps(self._signatures), "script")
        self._min_similarity = min_similarity
        self._page_size = page_size

    def similar_pairs(self) -> DataFrame:
        """Return every pair of similar sessions, spreading pair expansion evenly across tasks.

        A script shared by n sessions yields about n * n / 2 rows; `families` stays linear.
        """
        identical_pairs = self._scripts.where(F.col("members") > 1).selectExpr(
            "script AS script_a",
            "script AS script_b",
            "size AS shared_triples",
            "1D AS similarity",
        )
        member_counts = Lookup(self._scripts.select("script", "members"), "script")

        def expand_to_sessions(
            pairs: DataFrame, side: str, first_member_no: Column
        ) -> DataFrame:
            with_counts = member_counts.attach(
                pairs.withColumn("script", F.col(f"script_{side}"))
            )
            session_ids = self._members.selectExpr(
                "script", "member_no", f"session_id AS id_{side}"
            )
            exploded = explode_range(
                with_counts, "member_no", first_member_no, F.col("members")
            )
            return exploded.drop("members").join(session_ids, ["script", "member_no"])

        script_pairs = materialize(self._alike(self._buckets))
        pairs = expand_to_sessions(
            script_pairs.unionByName(identical_pairs), "a", F.lit(1)
        )
        pairs = expand_to_sessions(
            pairs, "b", F.expr("if(script_a = script_b, member_no + 1, 1)")
        )
        return pairs.select(
            F.least("id_a", "id_b").alias("session_a"),
            F.greatest("id_a", "id_b").alias("session_b"),
            "shared_triples",
            "similarity",
        )

    def families(self) -> DataFrame:
        """Return one row per matched session with its family (connected component of matches).

        `family_id` is the family's minimum session ID, `family_size` its number of sessions and
        `script_count` its number of distinct signatures.

        The first pass compares each script only with the representative of each of its buckets,
        which connects a family at a cost linear in its size. The second pass compares only those
        scripts in a bucket that still belong to different families.
        """
        is_not_representative = F.col("script") != F.col("typical")
        components = _compute_families(
            self._alike(
                _with_representative_scripts(self._buckets), is_not_representative
            )
        )
        in_largest_family = F.col("family") == F.col("largest")
        cross_family_pairs = self._alike(
            _with_families(self._buckets, components), in_largest_family, apart="family"
        )
        components = _compute_families(
            cross_family_pairs.select("script_a", "script_b").union(components)
        )
        scripts = materialize(
            self._scripts.join(components, "script", "left").withColumn(
                "family", F.coalesce("family", "script")
            )
        )
        family_stats = scripts.groupBy("family").agg(
            F.min("session_id").alias("family_id"),
            F.sum("members").alias("family_size"),
            F.count("*").alias("script_count"),
        )
        family_lookup = Lookup(family_stats.where(F.col("family_size") > 1), "family")
        script_families = family_lookup.attach(scripts.select("script", "family"))
        return salted_join(self._members, script_families, ["script"]).select(
            "session_id", "family_id", "family_size", "script_count"
        )

    def _alike(
        self,
        buckets: DataFrame,
        is_resolved: Column | None = None,
        apart: str = "script",
    ) -> DataFrame:
        """Return pairs of similar scripts that share a bucket and differ in the `apart` column.

        Pairs in which both scripts satisfy `is_resolved` are skipped.
        """
        assignments = assign_tiles(
            buckets,
            ["bucket"],
            "script",
            _bitmap_word_count() / _WORDS_PER_CHUNK,
            is_resolved,
        )
        tiles = self._bitmaps.attach(
            assignments.withColumn("kin", F.xxhash64(apart)), has_hot_keys=False
        )
        candidates = _generate_candidate_pairs(tiles, self._min_similarity)
        scored_pairs = _compare(candidates, self._signatures, self._page_size)
        return scored_pairs.where(F.col("similarity") >= self._min_similarity)


def _collect_distinct_triples(
    events: DataFrame, min_triples: int, page_size: int
) -> DataFrame:
    """Return the distinct hashed triples of each sufficiently long session.

    Triples stay co-located by page, so downstream shuffles carry only one row per page.
    """
    page = F.pmod("triple", F.ceil(F.col("session_segments") / page_size))
    return (
        linked_segments(events, session_segments=group_count(is_segment_start()))
        .where(F.col("session_segments") >= min_triples + 2)
        .dropna(subset=list(_TRIPLE_COLUMNS))
        .withColumn("triple", F.xxhash64(*_TRIPLE_COLUMNS))
        .groupBy("session_id", page)
        .agg(F.collect_set("triple").alias("triples"))
        .select("session_id", F.explode("triples").alias("triple"))
    )


def _assign_sessions_to_scripts(triples: DataFrame, min_triples: int) -> DataFrame:
    """Assign each session a `script` (128-bit signature digest) and a row number within it."""
    digest = F.concat_ws(":", F.bit_xor("triple"), F.bit_xor(F.xxhash64("triple")))
    sessions = materialize(
        triples.groupBy("session_id")
        .agg(digest.alias("script"), F.count("*").alias("size"))
        .where(F.col("size") >= min_triples)
    )
    return (
        OrderedGroups.of(sessions, ["script"], ["session_id"])
        .add(member_no=row_number(), members=group_sum(F.lit(1)))
        .rows
    )


def _paginate_triples(triples: DataFrame, page_size: int) -> DataFrame:
    """Hash-partition each script's `triples` into arrays of up to roughly `page_size` elements."""
    page = F.pmod("triple", F.ceil(F.col("size") / page_size)).alias("page")
    pages = triples.groupBy("script", "size", page).agg(
        F.collect_list("triple").alias("triples")
    )
    return pages.drop("page")


def _compute_lsh_buckets(signatures: DataFrame, num_bands: int) -> DataFrame:
    """Compute each script's LSH `bucket` per band. Only multi-page scripts need an aggregation."""

    def min_hash(seed: int) -> Column:
        hashes = F.transform(
            "triples", lambda triple: F.xxhash64(triple, "band", F.lit(seed))
        )
        return F.array_min(hashes)

    min_hashes = [min_hash(seed) for seed in range(_HASHES_PER_BAND)]
    banded = signatures.repartition(
        get_parallel_task_count(signatures.sparkSession)
    ).withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
    is_single_page = F.size("triples") == F.col("size")
    single_page = banded.where(is_single_page).select(
        "script", "size", F.xxhash64(*min_hashes).alias("bucket")
    )
    multi_page = banded.where(~is_single_page).groupBy("script", "size", "band")
    return single_page.union(
        multi_page.agg(F.xxhash64(*map(F.min, min_hashes))).drop("band")
    )


def _shared_buckets(
    signatures: DataFrame, min_similarity: float, miss_rate: float
) -> DataFrame:
    """Return a row per `script` and non-singleton LSH `bucket`, with the bucket size as `count`."""
    collision_probability = min(min_similarity**_HASHES_PER_BAND, 1 - miss_rate)
    num_bands = math.ceil(math.log(miss_rate) / math.log1p(-collision_probability))
    buckets = materialize(_compute_lsh_buckets(signatures, num_bands), columnar=True)
    bucket_sizes = Lookup(
        buckets.groupBy("bucket").count().where(F.col("count") > 1), "bucket"
    )
    return materialize(bucket_sizes.attach_to_few(buckets), columnar=True)


def _bitmap_word_count() -> Column:
    """Return a script's bitmap length in 64-bit words, a power of two that grows with `size`."""
    target_words = F.pow(F.lit(2), F.ceil(F.log2(F.col("size") / _TRIPLES_PER_WORD)))
    return F.least(
        F.greatest(target_words, F.lit(_MIN_BITMAP_WORDS)), F.lit(_MAX_BITMAP_WORDS)
    ).cast("long")


def _bitmaps(signatures: DataFrame) -> DataFrame:
    """Build each script's `bitmap` by XOR-ing in one bit per triple."""
    word_index = F.pmod(F.shiftright("triple", 6), _bitmap_word_count()).alias("word")
    bitmap = F.transform(
        F.sequence(F.lit(0), _bitmap_word_count() - 1),
        lambda index: F.coalesce(F.try_element_at("words", index), F.lit(0)),
    )
    return (
        signatures.select("script", "size", F.explode("triples").alias("triple"))
        .groupBy("script", "size", word_index)
        .agg(F.expr("bit_xor(shiftleft(1L, int(triple & 63))) AS bits"))
        .groupBy("script", "size")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")
        )
        .select("script", bitmap.alias("bitmap"))
    )


def _compute_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the `left` and `right` bitmaps.

    Each distance is a lower bound on the size of the two signatures' symmetric difference. If the
    bitmaps differ in length, the longer one is XOR-folded to the length of the shorter.
    """

    def to_sign_vectors(bitmaps: np.ndarray, num_words: int) -> np.ndarray:
        folded = np.bitwise_xor.reduce(
            np.concatenate(bitmaps).reshape(len(bitmaps), -1, num_words), 1
        )
        return 1 - 2 * np.unpackbits(folded.view(np.uint8), axis=1).astype(np.float32)

    def group_by_length(bitmaps: np.ndarray) -> list[tuple[int, np.ndarray]]:
        lengths = np.fromiter(map(len, bitmaps), int)
        return [
            (num_words, np.flatnonzero(lengths == num_words))
            for num_words in set(lengths.tolist())
        ]

    distances = np.empty((len(left), len(right)), np.int32)
    for (left_words, rows), (right_words, columns) in product(
        group_by_length(left), group_by_length(right)
    ):
        num_words = min(left_words, right_words)
        dot_products = (
            to_sign_vectors(left[rows], num_words)
            @ to_sign_vectors(right[columns], num_words).T
        )
        distances[rows[:, None], columns] = (64 * num_words - dot_products) / 2
    return distances


def _generate_candidate_pairs(tiles: DataFrame, min_similarity: float) -> DataFrame:
    """Return script pairs in each tile that differ in `kin` and pass the size and bitmap filters."""
    fields = ("size", "high", "low")

    def filter_pairs(tile: Tile) -> list[np.ndarray]:
        size, group_key, bitmap = (
            tile.members[name] for name in ("size", "kin", "bitmap")
        )
        left, right = tile.left, tile.right
        total_size = size[left, None] + size[right]
        min_distance = _compute_hamming_distances(bitmap[left], bitmap[right])
        min_distance = np.maximum(min_distance, np.abs(size[left, None] - size[right]))
        is_candidate = (total_size - min_distance) / (
            total_size + min_distance
        ) >= min_similarity
        pair_indices = tile.pairs(
            is_candidate & (group_key[left, None] != group_key[right])
        )
        return [
            tile.members[field][indices] for indices in pair_indices for field in fields
        ]

    def script_struct(side: str) -> Column:
        script_id = F.concat_ws(":", f"{side}_high", f"{side}_low")
        return F.struct(F.col(f"{side}_size").alias("size"), script_id.alias("script"))

    digest = F.split("script", ":").cast("array<long>")
    tiles = tiles.withColumns({"high": digest[0], "low": digest[1]})
    tiles = tiles.select("bucket", "tile", "side", "kin", "bitmap", *fields)
    output_cols = [f"{side}_{field}" for side in ("one", "other") for field in fields]
    pair_structs = (script_struct("one"), script_struct("other"))
    return (
        map_tiles(tiles, ["bucket"], filter_pairs, output_cols)
        .select(F.least(*pair_structs).alias("a"), F.greatest(*pair_structs).alias("b"))
        .select("a.*", "b.*")
        .toDF("size_a", "script_a", "size_b", "script_b")
        .distinct()
    )


def _with_representative_scripts(buckets: DataFrame) -> DataFrame:
    """Add each bucket's representative (`typical`): the script with the most LSH collisions."""
    total_bucket_size = F.sum("count").over(Window.partitionBy("script"))
    members = materialize(
        buckets.withColumn("company", total_bucket_size), columnar=True
    )
    representative = F.max(F.struct("company", "size", "script"))["script"]
    members = with_salted_totals(members, ["bucket"], "script", typical=representative)
    return materialize(members, columnar=True)


def _with_families(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Add each script's `family` and the `largest` family in its bucket."""
    members = buckets.join(components, "script", "left")
    members = members.withColumn("family", F.coalesce("family", "script"))
    members = materialize(members, columnar=True)
    family_sizes = members.groupBy("bucket", "family").count()
    largest_family = F.max(F.struct("count", "family"))["family"].alias("largest")
    largest_by_bucket = Lookup(
        family_sizes.groupBy("bucket").agg(largest_family), "bucket"
    )
    return materialize(largest_by_bucket.attach(members), columnar=True)


def _compute_families(edges: DataFrame) -> DataFrame:
    return connected_components(edges, "script_a", "script_b").toDF("script", "family")


def _compare(candidates: DataFrame, signatures: DataFrame, page_size: int) -> DataFrame:
    """Compute exact `shared_triples` and Jaccard `similarity` per candidate pair, page by page."""
    pairs = materialize(
        candidates.withColumn("pages", F.ceil(F.col("size_b") / page_size))
    )
    page_counts = pairs.select(
        F.explode(F.array("script_a", "script_b")).alias("script"), "pages"
    )
    page_lookup = Lookup(
        salted_join(signatures, page_counts.distinct(), ["script"])
        .withColumn("triple", F.explode("triples"))
        .groupBy("script", "pages", F.pmod("triple", "pages").alias("page"))
        .agg(F.collect_list("triple").alias("triples")),
        "script",
        "pages",
        "page",
    )
    paged_pairs = pairs.withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.col("pages") - 1))
    )
    for side in "ab":
        paged_pairs = page_lookup.attach(
            paged_pairs.withColumn("script", F.col(f"script_{side}"))
        )
        paged_pairs = paged_pairs.withColumnRenamed("triples", f"triples_{side}")

    intersection_size = F.sum(F.size(F.array_intersect("triples_a", "triples_b")))
    union_size = F.max(F.col("size_a") + F.col("size_b")) - intersection_size
    return paged_pairs.groupBy("script_a", "script_b").agg(
        intersection_size.alias("shared_triples"),
        (intersection_size / union_size).alias("similarity"),
    )
