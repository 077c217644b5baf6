"""A pair of interpolated Kneser-Ney models, one per class, that share their backoff counts.

Independently fitted models differ on every rare n-gram due to sampling noise, which masks the few
informative n-grams. A class therefore uses its own count only if the n-gram or its lower-order
suffix is *distinctive*: significantly more frequent in one class. Other counts are pooled and split
in proportion to class size. The same applies to the counts of rare n-grams and to all discounts,
which together form the backoff mass for the next lower order. For class c, with pool share s:

    P(word | context) = (count(context, word) + s * backoff(context) * P(word | shorter context))
                        / (sum of the class's counts in the context + s * backoff(context))

Every count is a continuation count, the number of distinct tokens seen before the n-gram. This
includes the highest order, so a passage that is duplicated many times counts once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from dwelltrace.llm.batches import hash_rows

_DISCOUNT = 0.75
# An n-gram is distinctive if a likelihood-ratio test (alpha = 0.001) rejects any lower odds ratio.
_MIN_ODDS_RATIO = 3.0
_CRITICAL_VALUE = 10.83


@dataclass(frozen=True)
class NgramCounts:
    """Counts for the n-grams of one order, excluding rare n-grams.

    Attributes:
        tokens: One array of token hashes per position in the n-gram.
        by_class: Each n-gram's count in class 0 and in class 1.
        context_total: The pooled count of all n-grams with the same context, including rare ones.
    """

    tokens: Sequence[np.ndarray]
    by_class: np.ndarray
    context_total: np.ndarray


@dataclass(frozen=True)
class _OrderTables:
    """Per-class discounted n-gram probabilities and context backoff weights for one order.

    The last row of each table is the default for unseen keys, selected by index -1.
    """

    ngrams: pd.Index
    chances: np.ndarray
    contexts: pd.Index
    weights: np.ndarray


@dataclass(frozen=True)
class KneserNeyPair:
    """Lookup tables for both class models, in ascending n-gram order."""

    orders: tuple[_OrderTables, ...]
    vocabulary: int

    @classmethod
    def estimate(cls, counts: Sequence[NgramCounts], vocab_size: int) -> KneserNeyPair:
        """Fit both models from counts of orders 1, 2, ...; `vocab_size` includes one OOV token."""
        class_sizes = counts[0].by_class.sum(axis=0) + 1.0
        class_shares = class_sizes / class_sizes.sum()
        orders = []
        distinctive_ngrams = np.zeros(0, np.uint64)
        for level in counts:
            ngrams, contexts, suffixes = (
                hash_rows(tokens, len(level.by_class))
                for tokens in (level.tokens, level.tokens[:-1], level.tokens[1:])
            )
            use_class_counts = _is_distinctive(level.by_class, class_shares) | np.isin(
                suffixes, distinctive_ngrams
            )
            pooled = (
                np.maximum(level.by_class.sum(axis=1, keepdims=True) - _DISCOUNT, 0)
                * class_shares
            )
            discounted = np.where(
                use_class_counts[:, None],
                np.maximum(level.by_class - _DISCOUNT, 0),
                pooled,
            )
            orders.append(
                _build_order_tables(
                    ngrams, contexts, discounted, level.context_total, class_shares
                )
            )
            distinctive_ngrams = ngrams[use_class_counts]
        return cls(tuple(orders), vocab_size)

    def chances(self, tokens: Sequence[np.ndarray]) -> np.ndarray:
        """Return P(last token | preceding tokens) for each row and class."""
        num_rows = len(tokens[-1])
        probs = np.full((num_rows, 2), 1 / self.vocabulary)
        for order, tables in enumerate(self.orders, 1):
            ngram_idx = tables.ngrams.get_indexer(hash_rows(tokens[-order:], num_rows))
            context_idx = tables.contexts.get_indexer(
                hash_rows(tokens[-order:-1], num_rows)
            )
            probs *= tables.weights.take(context_idx, axis=0)
            probs += tables.chances.take(ngram_idx, axis=0)
        return probs


def _is_distinctive(class_counts: np.ndarray, class_shares: np.ndarray) -> np.ndarray:
    total = np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
    null_prob = (
        _MIN_ODDS_RATIO
        * class_shares
        / (_MIN_ODDS_RATIO * class_shares + 1 - class_shares)
    )

    def g_test_term(count: np.ndarray, expected_prob: np.ndarray) -> np.ndarray:
        return count * np.log(np.maximum(count, 1) / (total * expected_prob))

    g_statistic = 2 * (
        g_test_term(class_counts, null_prob)
        + g_test_term(class_counts[:, ::-1], 1 - null_prob)
    )
    return ((class_counts > total * null_prob) & (g_statistic >= _CRITICAL_VALUE)).any(
        axis=1
    )


def _build_order_tables(
    ngrams: np.ndarray,
    contexts: np.ndarray,
    discounted: np.ndarray,
    totals: np.ndarray,
    class_shares: np.ndarray,
) -> _OrderTables:
    is_seen = discounted.any(axis=1)
    ngrams, contexts, discounted, totals = (
        ngrams[is_seen],
        contexts[is_seen],
        discounted[is_seen],
        totals[is_seen],
    )
    unique_contexts, first_idx, context_idx = np.unique(
        contexts, return_index=True, return_inverse=True
    )
    class_totals = np.column_stack(
        [
            np.bincount(context_idx, column, len(unique_contexts))
            for column in discounted.T
        ]
    )
    backoff = (totals[first_idx] - class_totals.sum(axis=1))[:, None] * class_shares
    return _OrderTables(
        ngrams=pd.Index(ngrams),
        chances=np.vstack(
            [discounted / (class_totals + backoff)[context_idx], [0, 0]]
        ).astype(np.float32),
        contexts=pd.Index(unique_contexts),
        weights=np.vstack([backoff / (class_totals + backoff), [1, 1]]).astype(
            np.float32
        ),
    )
