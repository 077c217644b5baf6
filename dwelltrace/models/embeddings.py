"""Activity name embeddings, learned from adjacent activities in session timelines.

Names that occur in similar contexts get similar vectors, which groups related features and
misspellings. Each vector holds the name's positive pointwise mutual information (PPMI) with each
context (Levy, Goldberg and Dagan, 2015), reduced to a fixed dimension by signed feature hashing
(Weinberger et al., 2009). This needs only aggregations, so it scales to any vocabulary size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.models.training import SCORE_DIGITS
from dwelltrace.operators.segments import linked_segments
from dwelltrace.plans.scratch import materialize
from dwelltrace.plans.skew import Lookup, salted_join, with_salted_totals
from dwelltrace.plans.tiles import Tile, assign_tiles, map_tiles

# Context distribution smoothing keeps rare contexts from dominating a vector.
_CONTEXT_SMOOTHING = 0.75
# A typo's correction must meet the frequency ratio and either the similarity or length threshold.
_TYPO_FREQUENCY_RATIO = 2
_TYPO_SIMILARITY = 0.35
_TYPO_LENGTH = 12
# Number of LSH buckets each name is assigned to, and the target bucket size.
_VECTOR_BUCKETS = 24
_NAMES_PER_BUCKET = 512
_NON_ALPHANUMERIC = r"[^\p{L}\p{N}]"


def embed_activities(events: DataFrame, dimensions: int = 128) -> DataFrame:
    """Return each activity's `segment_count` and L2-normalized `embedding` (zero if undefined)."""
    neighbours = F.posexplode(F.array("previous_activity", "next_activity"))
    cooccurrences = materialize(
        linked_segments(events)
        .select("activity_type", neighbours.alias("side", "neighbour"))
        .groupBy("activity_type", F.xxhash64("side", "neighbour").alias("context"))
        .count()
    )
    activity_totals = cooccurrences.groupBy("activity_type").agg(
        F.sum("count").alias("of_name")
    )
    context_weights = cooccurrences.groupBy("context").agg(
        (F.sum("count") ** _CONTEXT_SMOOTHING).alias("weight")
    )
    context_lookup = Lookup(context_weights, "context")
    context_probability = (
        F.col("weight") / context_lookup.rows.agg(F.sum("weight")).scalar()
    )
    ppmi = F.greatest(
        F.log(F.col("count") / F.col("of_name") / context_probability), F.lit(0.0)
    )
    entries = F.map_from_entries(F.collect_list(F.struct("axis", "value")))
    sparse_vectors = (
        context_lookup.attach(
            Lookup(activity_totals, "activity_type").attach(cooccurrences)
        )
        .withColumn("value", ppmi * F.signum("context"))
        .groupBy(
            "activity_type",
            "of_name",
            F.pmod("context", F.lit(dimensions)).alias("axis"),
        )
        .agg(F.sum("value").alias("value"))
        .groupBy("activity_type", "of_name")
        .agg(
            entries.alias("entries"), F.sqrt(F.sum(F.col("value") ** 2)).alias("length")
        )
    )

    def normalized_component(index: Column) -> Column:
        normalized = F.try_divide(F.try_element_at("entries", index), "length")
        return F.round(F.coalesce(normalized, F.lit(0.0)), SCORE_DIGITS)

    return sparse_vectors.select(
        "activity_type",
        (F.col("of_name") / 2).cast("long").alias("segment_count"),
        F.transform(
            F.sequence(F.lit(0), F.lit(dimensions - 1)), normalized_component
        ).alias("embedding"),
    )


def with_related_activity(embeddings: DataFrame) -> DataFrame:
    """Match each name against candidates that share an LSH bucket or a spelling key with it.

    Any name can be a match, however rare. Adds `related_activity` (the candidate with the most
    similar embedding), its cosine `similarity` and `edit_distance`, and `misspelling_of` (the
    correct name, if this one is a misspelling).
    """
    activities = materialize(
        embeddings.withColumn("name_id", F.xxhash64("activity_type"))
    )
    pairs = materialize(
        _find_nearest_neighbours(activities)
        .union(_find_most_common_spellings(activities))
        .distinct()
    )
    candidates = activities.select(
        F.col("name_id").alias("other_id"), F.struct(*embeddings.columns).alias("other")
    )
    products = F.zip_with("embedding", "other.embedding", lambda x, y: x * y)
    cosine = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    by_cosine = F.struct("cosine", "other.activity_type")
    by_frequency = F.struct("other.segment_count", "other.activity_type")
    matches = (
        salted_join(pairs, candidates, ["other_id"])
        .join(activities, "name_id")
        .withColumn("cosine", F.round(cosine, SCORE_DIGITS))
        .groupBy("name_id")
        .agg(
            F.max(by_cosine).alias("best"),
            F.max(F.when(_is_spelling_variant(), by_frequency)).alias("meant"),
        )
    )
    return activities.join(matches, "name_id", "left").select(
        *embeddings.columns,
        F.col("best.activity_type").alias("related_activity"),
        F.col("best.cosine").alias("similarity"),
        F.levenshtein("activity_type", "best.activity_type")
        .cast("long")
        .alias("edit_distance"),
        F.col("meant.activity_type").alias("misspelling_of"),
    )


def correct_activity_typos(events: DataFrame) -> DataFrame:
    """Correct misspelt `activity_type` values, keeping each event's original in `typed_as`."""
    typos = with_related_activity(embed_activities(events)).dropna(
        subset="misspelling_of"
    )
    typos = Lookup(typos.select("activity_type", "misspelling_of"), "activity_type")
    corrected = F.coalesce("misspelling_of", "activity_type")
    return (
        typos.attach(events, "left")
        .withColumns({"typed_as": F.col("activity_type"), "activity_type": corrected})
        .select(*events.columns, "typed_as")
    )


def _find_nearest_neighbours(activities: DataFrame) -> DataFrame:
    """Pair each name with its nearest neighbour in each of its random-hyperplane LSH buckets."""
    num_activities, dimensions = activities.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    num_bits = math.ceil(math.log2(max(num_activities / _NAMES_PER_BUCKET, 2)))
    hyperplanes = np.random.default_rng(0).standard_normal(
        (dimensions or 1, _VECTOR_BUCKETS, num_bits)
    )

    @F.arrow_udf("array<long>")
    def hash_to_buckets(embedding: pa.Array) -> pa.Array:
        vectors = embedding.flatten().to_numpy().reshape(len(embedding), -1)
        return pa.array(
            list((np.tensordot(vectors, hyperplanes, 1) > 0) @ 2 ** np.arange(num_bits))
        )

    bucket = F.posexplode(hash_to_buckets("embedding")).alias("division", "bucket")
    members = materialize(activities.select("name_id", bucket))
    tiles = assign_tiles(
        members, ["division", "bucket"], "name_id", F.lit(0.5 / _NAMES_PER_BUCKET)
    )
    tiles = tiles.join(activities.select("name_id", "embedding"), "name_id")
    return map_tiles(
        tiles, ["division", "bucket"], _find_nearest_in_tile, ["name_id", "other_id"]
    )


def _find_nearest_in_tile(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(tile.members["name_id"])
    ids = tile.members["name_id"][order]
    vectors = np.stack(tile.members["embedding"][order])
    similarities = np.round(vectors @ vectors.T, SCORE_DIGITS)
    np.fill_diagonal(similarities, -np.inf)
    nearest_ids = ids[similarities.argmax(axis=1)]
    return ids[ids != nearest_ids], nearest_ids[ids != nearest_ids]


def _find_most_common_spellings(activities: DataFrame) -> DataFrame:
    """Pair each name with the most frequent name in each of its groups of similar spellings.

    Names share a group if they are equal after normalization, or if their lowercased alphanumeric
    characters are equal after deleting at most one character from each (symmetric delete).
    """
    letters = F.col("letters")

    def deletion_hash(position: Column) -> Column:
        return F.xxhash64(
            F.concat(F.left(letters, position), F.substr(letters, position + 2))
        )

    deletion_hashes = F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.length(letters)), deletion_hash)
    )
    activities = activities.withColumn(
        "letters", F.regexp_replace(F.lower("activity_type"), _NON_ALPHANUMERIC, "")
    )
    most_frequent_id = F.max(F.struct("segment_count", "name_id"))["name_id"]
    normalized_matches, deletion_matches = (
        with_salted_totals(
            activities.select(
                "name_id", "segment_count", spelling_key.alias("spelling")
            ),
            ["spelling"],
            "name_id",
            other_id=most_frequent_id,
        ).select("name_id", "other_id")
        for spelling_key in (_word(F.col("activity_type")), F.explode(deletion_hashes))
    )
    return normalized_matches.union(deletion_matches).where(
        F.col("name_id") != F.col("other_id")
    )


def _word(name: Column) -> Column:
    """Normalize a name so comparisons ignore case, accents, width and surrounding spaces."""
    return F.collate(F.trim(name), "UNICODE_CI_AI")


def _is_spelling_variant() -> Column:
    """Check whether this name is a normalized match or a typo of the more frequent `other` name.

    A typo is a single insertion, deletion, substitution or transposition. Digits must match, since
    numbered names are distinct activities. Short names are often one edit apart by chance, so they
    must also have similar embeddings.
    """
    names = (F.col("activity_type"), F.col("other.activity_type"))
    normalized, other_normalized = map(_word, names)
    digits, other_digits = (F.regexp_replace(name, "[^0-9]", "") for name in names)
    sorted_chars, other_sorted_chars = (
        F.sort_array(F.split(name, "")) for name in names
    )
    edit_distance = F.levenshtein(*names, threshold=2)
    is_typo = (
        ((F.col("cosine") >= _TYPO_SIMILARITY) | (F.length(names[1]) >= _TYPO_LENGTH))
        & (
            (edit_distance == 1)
            | ((edit_distance == 2) & (sorted_chars == other_sorted_chars))
        )
        & (digits == other_digits)
    )
    is_more_frequent = F.col("other.segment_count") >= _TYPO_FREQUENCY_RATIO * F.col(
        "segment_count"
    )
    return is_more_frequent & ((normalized == other_normalized) | is_typo)
