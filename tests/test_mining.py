"""Compare Markov chain, pattern, journey and similarity results with brute-force references."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from dwelltrace.analytics.journeys import get_top_journeys
from dwelltrace.mining import similarity
from dwelltrace.mining.markov import ActivityChain
from dwelltrace.mining.patterns import mine_frequent_sequences
from dwelltrace.mining.queries import similar_sessions
from dwelltrace.mining.similarity import ScriptSimilarityIndex
from tests.support import (
    create_event_df,
    paths_from_events,
    rows_of,
    read_stored_events,
    events_from_paths,
)

_NUM_ITERATIONS = 3_000


class DenseMarkovChain:
    """Dense-matrix reference implementation of ActivityChain, solved by fixed-point iteration."""

    def __init__(self, paths: list[list[str]]) -> None:
        self.names = sorted({activity for path in paths for activity in path})
        transition_counts = Counter(
            pair for path in paths for pair in itertools.pairwise(path)
        )
        self.moves = np.array(
            [[transition_counts[a, b] for b in self.names] for a in self.names]
        )
        self.segments = np.array(
            [sum(path.count(a) for path in paths) for a in self.names]
        )
        self.starts = np.array(
            [np.mean([path[0] == a for path in paths]) for a in self.names]
        )
        self.shares = self.moves / self.segments[:, None]

    def chances(self, removed_activity: str | None = None) -> np.ndarray:
        is_goal, is_removed = (
            [a == name for a in self.names] for name in ("purchase", removed_activity)
        )
        probabilities = np.zeros(len(self.names))
        for _ in range(_NUM_ITERATIONS):
            probabilities = np.where(
                is_goal, 1, np.where(is_removed, 0, self.shares @ probabilities)
            )
        return probabilities


@pytest.fixture(scope="module")
def chains(spark, awkward_dir) -> tuple[ActivityChain, DenseMarkovChain]:
    edge_case_paths = {
        "loop": ["p", "q", "p", "q"],
        "alone": ["nul\0a"],
        "dead end": ["view", "nul\0b"],
    }
    events = read_stored_events(awkward_dir) + events_from_paths(edge_case_paths)
    return ActivityChain(create_event_df(spark, events)), DenseMarkovChain(
        list(paths_from_events(events).values())
    )


def _approx(values):
    return pytest.approx(values, rel=1e-9, abs=0)


def test_page_rank(chains):
    chain, reference = chains
    num_states = len(reference.names)
    out_degree = reference.moves.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree,
        0.85 * reference.moves / out_degree.clip(1) + 0.15 / num_states,
        1 / num_states,
    )
    names, scores, incoming, outgoing = map(list, zip(*rows_of(chain.page_rank())))
    assert names == reference.names
    assert scores == _approx(
        np.linalg.matrix_power(transition_matrix, _NUM_ITERATIONS)[0]
    )
    assert (incoming, outgoing) == (
        reference.moves.sum(axis=0).tolist(),
        out_degree.ravel().tolist(),
    )


def test_purchase_probability_and_remaining_steps(chains):
    chain, reference = chains
    expected_steps = np.zeros(len(reference.names))
    for _ in range(_NUM_ITERATIONS):
        expected_steps = reference.shares @ (1 + expected_steps)
    _, segment_counts, probabilities, steps = map(list, zip(*rows_of(chain.outlook())))
    assert segment_counts == reference.segments.tolist()
    assert probabilities == _approx(reference.chances())
    assert steps == _approx(expected_steps)
    assert probabilities.count(0) == 4 and steps.count(0) == 2


def test_removal_effects(chains):
    chain, reference = chains
    by_frequency = sorted(zip(-reference.segments, reference.names))
    names, _, baselines, probabilities = map(
        list, zip(*rows_of(chain.removal_effects(count=6)))
    )
    assert names == sorted([name for _, name in by_frequency if name != "purchase"][:6])
    assert baselines == _approx([reference.starts @ reference.chances()] * 6)
    assert probabilities == _approx(
        [reference.starts @ reference.chances(name) for name in names]
    )


def test_pruning_long_sessions_preserves_frequent_sequences(spark):
    rng = random.Random(8)
    weights = (40, 40, 3, 2, 1)
    paths = {
        f"s{n}": rng.choices("abcde", weights, k=rng.randint(1, 40)) for n in range(50)
    }
    events = events_from_paths(paths)
    support = Counter(
        pattern
        for path in paths_from_events(events).values()
        for length in (2, 3, 4)
        for pattern in set(itertools.combinations(path, length))
    )
    patterns_df = mine_frequent_sequences(
        create_event_df(spark, events), min_support=0.14, long_session=3
    )
    actual = {
        tuple(row[: row.pattern_length]): row.session_count
        for row in patterns_df.collect()
    }
    assert actual == {
        pattern: session_count
        for pattern, session_count in support.items()
        if session_count >= 7
    }


def test_top_journeys_ranks_long_and_short_paths_and_groups_by_text(spark):
    long_path = list("abcdefg")
    ambiguous_path = ["a > b", *"cdefg"]
    paths = [
        "x",
        "x",
        "y",
        "y",
        "z",
        long_path,
        long_path,
        ambiguous_path,
        "gfedcba",
        "ab" * 30,
    ]
    events_df = create_event_df(
        spark, events_from_paths({f"s{n}": path for n, path in enumerate(paths)})
    )
    journeys_df = get_top_journeys(events_df, count=2, long_text=10)
    assert rows_of(
        journeys_df, "rank_no", "journey", "session_count", "session_share"
    ) == [
        (1, " > ".join(long_path), 3, 0.3),
        (2, "x", 2, 0.2),
    ]


def _brute_force_similar_pairs(events) -> set[tuple]:
    trigrams_by_session = {
        key: set(zip(p, p[1:], p[2:]))
        for key, p in sorted(paths_from_events(events).items())
    }
    eligible_sessions = [
        (key, trigrams)
        for key, trigrams in trigrams_by_session.items()
        if len(trigrams) >= 20
    ]
    return {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(eligible_sessions, 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    }


def _assert_expected_pairs_found(actual: list[tuple], expected: set[tuple]) -> None:
    assert expected
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected)
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected


def test_similar_pairs_finds_exact_and_near_duplicates(spark, as_if_huge):
    rng = random.Random(9)
    base_path = rng.choices(["", "a", "A", "ab", "b", "c", "d", "e"], k=60)
    paths = {f"copy{n}": base_path[:45] for n in range(70)}
    paths |= {
        f"variant{n}": base_path[rng.randrange(9) : rng.randrange(40, 60)]
        for n in range(40)
    }
    paths |= {
        "": base_path[:45] * 2,
        "short": base_path[:9],
        "short too": base_path[:9],
    }
    events = events_from_paths(paths)
    actual = rows_of(
        ScriptSimilarityIndex(
            create_event_df(spark, events), page_size=14
        ).similar_pairs()
    )
    _assert_expected_pairs_found(actual, _brute_force_similar_pairs(events))


def test_families_group_transitively_similar_sessions(spark):
    base_path = [f"step{n}" for n in range(200)]
    paths = {f"drift{n}": base_path[2 * n : 2 * n + 42] for n in range(8)}
    paths |= {
        "again": base_path[:42],
        "twin": base_path[100:130],
        "": base_path[100:130],
        "lone": base_path[150:],
    }
    events = events_from_paths(paths)
    assert ("drift0", "drift7") not in {
        pair[:2] for pair in _brute_force_similar_pairs(events)
    }
    assert rows_of(
        ScriptSimilarityIndex(create_event_df(spark, events)).families()
    ) == [
        ("", "", 2, 1),
        ("again", "again", 9, 8),
        *((f"drift{n}", "again", 9, 8) for n in range(8)),
        ("twin", "", 2, 1),
    ]


def test_similar_sessions_in_the_sample_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    actual = rows_of(similar_sessions(spark, data_dir))
    _assert_expected_pairs_found(
        actual, _brute_force_similar_pairs(read_stored_events(data_dir))
    )


def test_comparison_count_scales_linearly_with_near_duplicates(spark, monkeypatch):
    original_compare = similarity._compare
    comparison_counts = Counter()

    def compare_spy(candidates, *args):
        comparison_counts[num_duplicates] += candidates.count()
        return original_compare(candidates, *args)

    monkeypatch.setattr(similarity, "_compare", compare_spy)
    base_path = [f"step{n}" for n in range(60)]
    for num_duplicates in (200, 400):
        events = events_from_paths(
            {f"s{n}": [*base_path, f"own{n}"] for n in range(num_duplicates)}
        )
        families_df = ScriptSimilarityIndex(create_event_df(spark, events)).families()
        assert set(rows_of(families_df, "family_size")) == {(num_duplicates,)}
    assert comparison_counts[400] <= 2.5 * comparison_counts[200] <= 10 * 200


def test_long_paths_with_more_states_than_block_size_match_dense_solution(spark):
    rng = random.Random(12)
    names = sorted(["purchase", *(f"a{n}" for n in range(1_499))])
    events = events_from_paths({f"s{n}": rng.choices(names, k=200) for n in range(200)})
    state_index = {name: n for n, name in enumerate(names)}
    transition_counts = np.zeros((1_500, 1_501))
    for path in paths_from_events(events).values():
        steps = [state_index[name] for name in path]
        np.add.at(transition_counts, (steps, [*steps[1:], 1_500]), 1)
    transition_matrix = (
        transition_counts / transition_counts.sum(axis=1, keepdims=True)
    )[:, :-1]
    is_goal = np.eye(1_500)[state_index["purchase"]]

    _, _, probabilities, steps = zip(
        *rows_of(ActivityChain(create_event_df(spark, events)).outlook())
    )
    absorption_system = np.eye(1_500) - transition_matrix * (1 - is_goal[:, None])
    assert list(probabilities) == _approx(np.linalg.solve(absorption_system, is_goal))
    assert list(steps) == _approx(
        np.linalg.solve(
            np.eye(1_500) - transition_matrix, transition_matrix.sum(axis=1)
        )
    )
