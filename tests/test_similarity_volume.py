"""Tests that the session similarity search shuffles little data beyond the input events."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwelltrace.mining import similarity
from dwelltrace.plans.skew import Lookup
from tests.support import create_event_df, rows_of, events_from_paths


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_unmatched_rows_skip_shuffle_in_large_lookup_join(
    spark, shuffled_for_lookups, how
):
    df = spark.range(6_000).selectExpr("id", "int(nullif(id, 40)) AS key")
    labels_df = spark.range(0, 6_000, 20).selectExpr("id AS key", "string(id) AS label")
    joined_df = Lookup(labels_df, "key").attach_to_few(df, how)
    expected_df = df.join(labels_df, "key", how)
    assert (joined_df.dtypes, rows_of(joined_df)) == (
        expected_df.dtypes,
        rows_of(expected_df),
    )
    assert 299 <= sum(shuffled_for_lookups) < 450


def test_lsh_buckets_from_pages_match_buckets_from_individual_triples(spark):
    triples_df = spark.range(35).selectExpr(
        "string(id < 5) AS script",
        "if(id < 5, 5, 30) AS size",
        "xxhash64(id) AS triple",
    )
    pages_df = similarity._paginate_triples(triples_df, page_size=10)
    assert pages_df.count() == 4
    min_hashes = [F.min(F.xxhash64("triple", "band", F.lit(n))) for n in range(8)]
    banded_df = triples_df.withColumn("band", F.explode(F.lit([1, 2, 3])))
    expected_df = (
        banded_df.groupBy("script", "size", "band")
        .agg(F.xxhash64(*min_hashes))
        .drop("band")
    )
    assert rows_of(similarity._compute_lsh_buckets(pages_df, 3)) == rows_of(expected_df)


def test_candidate_generation_uses_one_row_per_short_script(spark, monkeypatch):
    original_shared_buckets = similarity._shared_buckets
    signature_counts = []

    def shared_buckets_spy(signatures_df, *args):
        signature_counts.append(signatures_df.count())
        return original_shared_buckets(signatures_df, *args)

    monkeypatch.setattr(similarity, "_shared_buckets", shared_buckets_spy)
    path = [f"step{n}" for n in range(52)]
    events_df = create_event_df(
        spark, events_from_paths({"a": path, "b": path[:47], "c": path[::-1]})
    )
    assert rows_of(similarity.ScriptSimilarityIndex(events_df).similar_pairs()) == [
        ("a", "b", 45, 0.9)
    ]
    assert signature_counts == [3]


@pytest.mark.parametrize(
    ("result", "expected"),
    [
        (similarity.ScriptSimilarityIndex.similar_pairs, [("near", "s0", 39, 39 / 40)]),
        (
            similarity.ScriptSimilarityIndex.families,
            [("near", "near", 2, 2), ("s0", "near", 2, 2)],
        ),
    ],
)
def test_scripts_sharing_only_a_common_prefix_are_not_paired(
    spark, monkeypatch, result, expected
):
    original_compare = similarity._compare
    candidate_counts = []

    def compare_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(similarity, "_compare", compare_spy)
    prefix = [f"step{n}" for n in range(30)]
    paths = {
        f"s{n}": [*prefix, *(f"own{n}.{k}" for k in range(12))] for n in range(200)
    }
    events_df = create_event_df(
        spark, events_from_paths(paths | {"near": paths["s0"][:-1]})
    )
    assert rows_of(result(similarity.ScriptSimilarityIndex(events_df))) == expected
    assert sum(candidate_counts) == 1


def test_hamming_distance_is_lower_bound_on_symmetric_difference_for_any_bitmap_length(
    spark,
):
    rng = random.Random(3)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(5_000)]
    triple_sets = [
        set(hashes[n % 3 : n]) for n in (20, 64, 65, 70, 128, 135, 1_000, 4_500, 5_000)
    ]
    rows = [
        (str(n), len(triples), triple)
        for n, triples in enumerate(triple_sets)
        for triple in triples
    ]
    triples_df = spark.createDataFrame(rows, "script string, size long, triple long")
    bitmaps = similarity._bitmaps(
        similarity._paginate_triples(triples_df, page_size=50)
    ).orderBy("script")
    bitmaps = bitmaps.toArrow()["bitmap"].to_numpy()
    lower_bounds = similarity._compute_hamming_distances(bitmaps, bitmaps).ravel()
    exact_distances = np.array(
        [
            len(left ^ right)
            for left, right in itertools.product(triple_sets, triple_sets)
        ]
    )
    assert (lower_bounds <= exact_distances).all()
    assert (lower_bounds >= np.minimum(exact_distances, 100) / 2).all()
