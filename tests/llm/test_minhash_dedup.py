"""Test LSH forest deduplication against all-pairs comparison, including on dense clusters."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from dataclasses import replace

import pytest

from dwelltrace.llm.forest import (
    generate_candidate_pairs,
    build_lsh_forest,
    with_density,
)
from dwelltrace.llm.minhash_dedup import (
    ForestSettings,
    drop_near_duplicates,
    find_near_duplicate_documents,
)
from dwelltrace.llm.shingles import compute_minhash_signatures
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    reference_components,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows_of, settings


def _shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def _brute_force_dedup(texts: list[str]) -> list[tuple]:
    shingle_sets = list(map(_shingles, texts))
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 4 * len(a & b) >= 3 * len(a | b)
    ]
    components = reference_components(range(len(texts)), edges)
    return [
        (i, len(shingles), components[i], components[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def _apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def _generate_near_duplicate_corpus() -> list[str]:
    rng = random.Random(1)
    prefix, original, omitted_original, long_text = (
        generate_text(rng, length) for length in (64, 150, 150, 400)
    )
    texts = [f"{prefix} {generate_text(rng, rng.randint(4, 40))}" for _ in range(120)]
    texts += [original] * 30 + [
        _apply_random_edits(rng, original, 4) for _ in range(80)
    ]
    texts += [_apply_random_edits(rng, omitted_original, 3) for _ in range(80)]
    texts += [" ".join(long_text.split()[8 * step :][:100]) for step in range(25)]
    for _ in range(15):
        words = generate_text(rng, 45).split()
        texts += [" ".join(words[:34]), " ".join(words[: rng.choice([44, 45])])]
    texts += [
        "One two",
        "one\tTWO ",
        "one two three",
        "É a",
        "é a",
        "a b c d e " * 9,
        "",
        "",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "layout", [{}, {"neighbours": 0, "chunk_documents": 8, "leaf_size": 1}]
)
def test_components_match_brute_force_across_forest_settings(spark, layout):
    texts = _generate_near_duplicate_corpus()
    docs_df = documents(spark, enumerate(texts))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "90"}):
        result_df = find_near_duplicate_documents(
            docs_df, replace(ForestSettings(), **layout)
        )
    assert rows_of(result_df) == _brute_force_dedup(texts)


def test_candidate_pairs_are_bounded_and_link_near_duplicates_to_original(spark):
    rng = random.Random(2)
    original = generate_text(rng, 200)
    texts = [*(_apply_random_edits(rng, original, 5) for _ in range(300)), original]
    signatures_df = compute_minhash_signatures(
        documents(spark, enumerate(texts)), width=5, keys=32, seed=0
    )
    pairs = rows_of(
        generate_candidate_pairs(
            with_density(build_lsh_forest(signatures_df, 4)), neighbours=2
        )
    )
    assert len(pairs) <= 3 * len(texts)
    assert sum(300 in pair for pair in pairs) == 300


def test_handles_edge_case_rows_and_long_near_duplicate(spark, as_if_huge):
    near_duplicate = f"start {LONG_TEXT}"
    truncated = LONG_TEXT[: len(LONG_TEXT) * 2 // 3]
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (7, near_duplicate), (8, truncated)])
    )
    assert rows_of(find_near_duplicate_documents(docs_df)) == [
        (None, 0, None, True),
        (None, 1, None, True),
        (-(2**63), 1, -(2**63), True),
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)),
        *[(4, 1, 4, True)] * 2,
        (7, len(_shingles(near_duplicate)), 7, True),
        (8, len(_shingles(truncated)), 8, True),
        (2**63 - 1, len(_shingles(LONG_TEXT)), 7, False),
    ]


def test_drop_near_duplicates_keeps_one_row_per_component_with_all_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS[:7], (5, "Twice  told")])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_df = docs_df.where("doc_id IS DISTINCT FROM 5").distinct()
    assert Counter(deduped_df.collect()) == Counter(expected_df.collect())
