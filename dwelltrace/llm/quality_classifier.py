"""Regularised quadratic discriminant analysis (Friedman, 1989) on document-level features.

Good and bad documents are each modelled by a Gaussian with its own covariance. Good documents
cluster tightly while bad ones vary widely, so the decision boundary encloses the good class, which
a linear classifier cannot do.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from dwelltrace.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    hash_windows,
    apply_text_udf,
    slice_text_batches,
    to_utf8_buffer,
)
from dwelltrace.llm.columns import select_id_and_text, pack_columns, unpack_columns
from dwelltrace.llm.sampling import clean_binary_labels
from dwelltrace.plans.skew import Lookup

_CHAR_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&|<>{}[]\\^~",
    "line_breaks": "\n",
}
_WORD_RATIO_FEATURES = (
    "short_words",
    "repeated_words",
    "doubled_words",
    "repeated_triples",
)
FEATURES = ("words", "word_length", *_CHAR_CLASSES, *_WORD_RATIO_FEATURES)

_SHORT_WORD_BYTES = 3
# Smooth ratios with a pseudocount of plain words, which stabilises them for short texts.
_PRIOR_WORDS = 20
_PRIOR_WORD_BYTES = 5
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: mean, lower Cholesky factor of the covariance, and log prior."""

    mean: np.ndarray
    factor: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Compute log(prior * density), up to a constant, using forward substitution."""
        whitened = (features - self.mean).T.copy()
        for i, factor_row in enumerate(self.factor):
            whitened[i] = (whitened[i] - factor_row[:i] @ whitened[:i]) / factor_row[i]
        mahalanobis_sq = np.einsum("ij,ij->j", whitened, whitened)
        return self.log_prior - np.log(np.diag(self.factor)).sum() - mahalanobis_sq / 2


@dataclass(frozen=True)
class QualityModel:
    """One Gaussian per class, with covariances factorised once at fit time."""

    bad: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        pooling: float = 0.05,
        shrinkage: float = 0.1,
    ) -> QualityModel:
        """Fit on all `docs` whose `doc_id` has a `quality` of 0 or 1 in `labels`.

        Tasks emit only sufficient statistics. Null and conflicting labels are dropped. If either
        class has no documents, every score equals the smoothed prior of the good class.

        Args:
            docs: Rows with `doc_id` and `text`.
            labels: Rows with `doc_id` and `quality`.
            pooling: Weight of the pooled covariance when blended with each class covariance.
            shrinkage: Subsequent shrinkage towards the diagonal of the overall covariance. Must be
                greater than 0.
        """
        label_lookup = Lookup(clean_binary_labels(labels, "quality"), "doc_id")
        sums = _compute_sufficient_stats(
            label_lookup.attach(select_id_and_text(docs), has_hot_keys=False)
        )
        counts = sums[:, 0, 0]
        log_priors = np.log((counts + 1) / (counts.sum() + 2))
        if not counts.all():
            mean = np.zeros(len(FEATURES))
            factor = np.eye(len(FEATURES))
            return cls(*(Gaussian(mean, factor, log_prior) for log_prior in log_priors))

        means, covariances = zip(*map(_compute_mean_and_covariance, sums))
        pooled_cov = np.average(covariances, axis=0, weights=counts)
        diagonal_cov = np.diag(
            np.diag(_compute_mean_and_covariance(sums.sum(axis=0))[1]) + _MIN_VARIANCE
        )

        def factorise(class_cov: np.ndarray) -> np.ndarray:
            blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
            return np.linalg.cholesky(
                (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov
            )

        return cls(*map(Gaussian, means, map(factorise, covariances), log_priors))

    def chance_of_good(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior P(good) for each row of `extract_document_features`."""
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` from 0 to 1: the probability that the full, untruncated `text` is good.

    Null text is scored as empty text, and identical texts get identical scores. Duplicate rows each
    produce an output row, and empty input returns no rows. All input columns are preserved,
    including nulls, except that an existing `score` column is replaced.
    """
    return unpack_columns(pack_columns(docs, score=_score_column(model)), "score")


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows, with all columns, whose `score_quality` score is at least `min_score`."""
    return docs.where(_score_column(model) >= min_score)


def extract_document_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text: log sizes and arcsine-square-root ratios."""
    data, byte_offsets = to_utf8_buffer(texts)
    histograms = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(byte_offsets)
        ]
    )
    char_counts = [
        histograms[:, list(chars.encode())].sum(axis=1)
        for chars in _CHAR_CLASSES.values()
    ]

    words = EncodedWords.of(texts)
    word_lengths = pc.binary_length(words.distinct).to_numpy()[words.codes]
    trigrams = hash_windows(words.codes, 3)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[words.bounds])

    def count_repeats(start: int, end: int) -> list[int]:
        codes = words.codes[start:end]
        text_trigrams = trigrams[start : max(end - 2, start)]
        sequences = (np.sort(codes), codes, np.sort(text_trigrams))
        return [np.count_nonzero(values[1:] == values[:-1]) for values in sequences]

    repeat_counts = np.array(
        [count_repeats(*span) for span in pairwise(words.bounds)]
    ).T
    word_count = np.diff(words.bounds) + _PRIOR_WORDS
    word_bytes = sum_per_text(word_lengths) + _PRIOR_WORDS * _PRIOR_WORD_BYTES
    ratios = np.vstack(
        [
            np.array(char_counts)
            / (np.diff(byte_offsets) + _PRIOR_WORDS * _PRIOR_WORD_BYTES),
            np.array([sum_per_text(word_lengths <= _SHORT_WORD_BYTES), *repeat_counts])
            / word_count,
        ]
    )
    return np.vstack(
        [np.log([word_count, word_bytes / word_count]), np.arcsin(np.sqrt(ratios))]
    ).T


def _score_column(model: QualityModel) -> Column:
    return apply_text_udf(
        lambda texts: model.chance_of_good(extract_document_features(texts)), "double"
    )


def _compute_sufficient_stats(labelled_docs: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, features) per class, giving count, sums and second moments."""
    dim = len(FEATURES) + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, dim, dim))
        for batch in slice_text_batches(batches):
            design_matrix = np.column_stack(
                [np.ones(len(batch)), extract_document_features(batch["text"])]
            )
            for label in (0, 1):
                class_rows = design_matrix[batch["label"].to_numpy() == label]
                sums[label] += class_rows.T @ class_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    sums = np.zeros(2 * dim * dim)
    partial_sums = labelled_docs.mapInArrow(
        aggregate_partition, "cell long, value double"
    )
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        sums[cell] = value
    return sums.reshape(2, dim, dim)


def _compute_mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = sums[0, 1:] / sums[0, 0]
    return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)
