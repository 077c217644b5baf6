"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product is at least `height`.
After a random rotation, the directions of a code are all concatenations of one codeword per block
of coordinates. There are too many to enumerate, but the inner product is a sum over blocks, so the
filters that a vector passes can be list-decoded from its inner products with the codewords alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from dwelltrace.llm.batches import lengths_to_offsets

# Using few blocks with many codewords makes a vector's filters less correlated, so fewer are needed.
_MIN_WORDS, _MAX_WORDS = 256, 4_096
_MAX_BLOCKS = 4
_MIN_BLOCK_WIDTH = 16
_FILTERS_PER_CODE = 3
# With this many directions per vector, unrelated vectors rarely collide in a filter.
_DIRECTIONS_PER_VECTOR = 128
_NUM_CALIBRATION_PAIRS = 2_000
_ROTATION_STEPS = 3


@dataclass(frozen=True)
class CapFilters:
    """A set of independent product codes for vectors of a given dimension."""

    dimension: int
    blocks: int
    words: int
    height: float
    codes: int
    seed: int = 0

    @classmethod
    def design(
        cls,
        dimension: int,
        num_vectors: int,
        cosine: float,
        miss_rate: float,
        seed: int = 0,
    ) -> CapFilters:
        """Calibrate filters to miss pairs at exactly `cosine` with probability about `miss_rate`.

        After a random rotation only the angle of a pair matters, so random calibration pairs
        estimate the recall of a single code. A larger `num_vectors` yields more and finer codes
        at the same overall recall.
        """
        num_directions = num_vectors * _DIRECTIONS_PER_VECTOR
        num_blocks = min(
            max(math.ceil(math.log(num_directions, _MAX_WORDS)), 2), _MAX_BLOCKS
        )
        num_codewords = max(math.ceil(num_directions ** (1 / num_blocks)), _MIN_WORDS)
        single_code = cls(
            dimension, num_blocks, num_codewords, height=1.0, codes=1, seed=seed
        )
        left, right = _sample_calibration_pairs(single_code.width, cosine, seed)
        single_code = replace(
            single_code,
            height=_calibrate_cap_height(single_code.products(left, code=0)),
        )
        matches = (
            set(zip(*single_code.decode(vectors, code=0))) for vectors in (left, right)
        )
        colliding_rows = {row for row, _ in set.intersection(*matches)}
        miss_rate_per_code = 1 - (len(colliding_rows) + 1) / (
            _NUM_CALIBRATION_PAIRS + 2
        )
        return replace(
            single_code, codes=math.ceil(math.log(miss_rate, miss_rate_per_code))
        )

    @property
    def width(self) -> int:
        """The dimension after zero-padding to equal-sized blocks."""
        return self.blocks * max(
            math.ceil(self.dimension / self.blocks), _MIN_BLOCK_WIDTH
        )

    def passed_by(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs of the filters each vector passes, as a flat array and per-vector offsets."""
        matches_per_code = [
            self.decode(unit_vectors, code) for code in range(self.codes)
        ]
        rows, filter_ids = map(np.concatenate, zip(*matches_per_code))
        lengths = np.bincount(rows, minlength=len(unit_vectors))
        return filter_ids[np.argsort(rows, kind="stable")], lengths_to_offsets(lengths)

    def products(self, unit_vectors: np.ndarray, code: int) -> np.ndarray:
        """Return each codeword's partial inner product, indexed by block, vector and codeword."""
        rng = np.random.default_rng([self.seed, code])
        rotated = np.pad(
            unit_vectors, [(0, 0), (0, self.width - unit_vectors.shape[1])]
        ).astype(np.float32)
        for _ in range(_ROTATION_STEPS):
            # Random sign flips and a Hartley transform preserve angles without a rotation matrix.
            signs = rng.choice(np.float32([-1, 1]), self.width)
            spectrum = np.fft.fft(rotated * signs, norm="ortho")
            rotated = spectrum.real - spectrum.imag
        shape = (self.blocks, self.width // self.blocks, self.words)
        codewords = rng.standard_normal(shape, np.float32)
        codewords /= np.linalg.norm(codewords, axis=1, keepdims=True) * math.sqrt(
            self.blocks
        )
        return (
            rotated.reshape(len(unit_vectors), *shape[:2]).transpose(1, 0, 2)
            @ codewords
        )

    def decode(
        self, unit_vectors: np.ndarray, code: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, filter) pairs of one code whose inner product is at least `height`.

        Candidates are extended block by block and pruned once even the best codewords of the
        remaining blocks cannot reach `height`, so the cost scales with the size of the output.
        """
        products = self.products(unit_vectors, code)
        max_products = products.max(axis=2)
        margin = max_products.sum(axis=0) - self.height
        rows, slack = np.arange(len(unit_vectors)), margin
        filter_ids = np.full(len(unit_vectors), code, np.int64)
        for block, block_max in zip(products, max_products):
            is_candidate = block >= (block_max - margin)[:, None]
            candidate_rows, candidate_words = np.divmod(
                np.flatnonzero(is_candidate), self.words
            )
            start, end = np.searchsorted(candidate_rows, [rows, rows + 1])
            parent = np.repeat(np.arange(len(rows)), end - start)
            word = candidate_words[
                np.arange(len(parent))
                + (start - lengths_to_offsets(end - start)[:-1])[parent]
            ]
            slack = slack[parent] - (
                block_max[rows[parent]] - block[rows[parent], word]
            )
            parent = parent[slack >= 0]
            word = word[slack >= 0]
            slack = slack[slack >= 0]
            rows = rows[parent]
            filter_ids = filter_ids[parent] * self.words + word
        return rows, filter_ids


def _sample_calibration_pairs(
    width: int, cosine: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample uniformly random pairs of unit vectors with the given cosine similarity."""
    base, orthogonal = np.random.default_rng(seed).standard_normal(
        (2, _NUM_CALIBRATION_PAIRS, width)
    )
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def _calibrate_cap_height(products: np.ndarray, top_k: int = 32) -> float:
    """Find the height at which calibration vectors pass `_FILTERS_PER_CODE` filters on average."""
    sums = np.zeros((products.shape[1], 1), np.float32)
    for block in np.sort(products)[:, :, -top_k:]:
        sums = (sums[:, :, None] + block[:, None, :]).reshape(len(sums), -1)
        sums = np.sort(sums)[:, -top_k:]
    return float(np.quantile(sums, 1 - _FILTERS_PER_CODE / top_k))
