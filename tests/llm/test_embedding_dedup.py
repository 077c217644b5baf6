"""Test spherical cap filters and embedding deduplication against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from dwelltrace.llm.cap_filters import CapFilters
from dwelltrace.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.support import create_df, reference_components, with_conflicting_columns
from tests.support import rows_of, settings

_SCHEMA = "vec_id long, embedding array<double>"


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rotate_to_cosine(unit_vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = _normalize(
        orthogonal
        - unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_matches_exhaustive_search():
    filters = CapFilters(dimension=50, blocks=3, height=0.25, codes=1, words=12)
    unit_vectors = _normalize(np.random.default_rng(1).standard_normal((200, 50)))
    first, second, third = filters.products(unit_vectors, code=0)
    dot_products = (
        first[:, :, None, None] + second[:, None, :, None] + third[:, None, None, :]
    )
    expected = set(zip(*np.nonzero(dot_products.reshape(200, -1) >= 0.25)))
    assert len(expected) > 1_000
    assert set(zip(*filters.decode(unit_vectors, code=0))) == expected


@pytest.mark.parametrize(
    ("dimension", "count"), [(3, 100), (64, 10**5), (64, 10**9), (768, 10**7)]
)
def test_filter_recall_is_high_at_similarity_threshold(dimension, count):
    rng = np.random.default_rng(2)
    filters = CapFilters.design(dimension, count, cosine=0.95, miss_rate=1e-4)
    base = _normalize(rng.standard_normal((1_000, dimension)) ** 3)
    matches = [
        filters.passed_by(vectors)
        for vectors in (base, _rotate_to_cosine(base, 0.95, rng))
    ]
    filter_id_lists = [
        np.split(filter_ids, offsets[1:-1]) for filter_ids, offsets in matches
    ]
    assert (
        np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(*filter_id_lists)])
        >= 0.997
    )


def test_degrees_and_components_match_brute_force(spark, as_if_huge):
    rng = np.random.default_rng(3)
    base = _normalize(rng.standard_normal((120, 24)))
    chain = [base[:1]]
    for _ in range(12):
        chain.append(_rotate_to_cosine(chain[-1], 0.96, rng))
    cluster = _rotate_to_cosine(np.repeat(base[1:2], 150, axis=0), 0.975, rng)
    near = _rotate_to_cosine(base[:50], 0.9501, rng)
    far = _rotate_to_cosine(base[50:], 0.9499, rng)
    vectors = np.vstack(
        [base, near * 7, far, cluster, np.repeat(cluster[:2], 40, axis=0), *chain]
    )
    vectors = rng.permutation(vectors)

    adjacency = _normalize(vectors) @ _normalize(vectors).T >= 0.95
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = create_df(spark, enumerate(vectors.tolist()), _SCHEMA)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual = rows_of(find_near_duplicate_vectors(df, chunk_vectors=16))
    assert actual == [
        (i, adjacency[i].sum() - 1, components[i], components[i] == i)
        for i in sorted(components)
    ]


def test_invalid_vectors_are_unmatched_and_extreme_magnitudes_match_by_direction(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [*enumerate(invalid_vectors), (None, [1.0, 2.0]), (20, [1.0, 2.0, 0.0])]
    rows += [
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
        (23, [1.0, 2.0]),
        (23, [1.0, 2.0]),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(create_df(spark, rows, _SCHEMA))
    )
    assert rows_of(result_df) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in [*range(12), 20]),
        (21, 3, 21, True),
        *((vec_id, 3, 21, False) for vec_id in (22, 23, 23)),
    ]
