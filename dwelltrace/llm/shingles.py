"""Compute word shingles of full texts as 64-bit hash sets and MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from dwelltrace.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    hash_strings,
    hash_windows,
    to_list_array,
    slice_text_batches,
)
from dwelltrace.llm.columns import select_id_and_text

LABEL_BITS = 16
LABELS_PER_KEY = 64 // LABEL_BITS

_SHINGLE_BATCH_SIZE = 2_048


def compute_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return `doc_id` and `shingles`, the sorted distinct hashes of its `width`-word shingles."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = list(_iter_shingle_sets(batch["text"], width))
            shingle_array = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                lengths_to_offsets([len(s) for s in shingle_sets]),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": shingle_array}
            )

    return select_id_and_text(docs).mapInArrow(
        shingle_batches, "doc_id long, shingles array<long>"
    )


def compute_minhash_signatures(
    docs: DataFrame, width: int, keys: int, seed: int
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, and each shingle set's `fingerprint` and MinHash `signature`.

    Uses b-bit MinHash: each hash function selects its minimum shingle, which is hashed to a 16-bit
    label. The signature consists of `keys` longs with four labels packed into each. The fingerprint
    is null if the shingle set is empty or `doc_id` is null.
    """
    rng = np.random.default_rng(seed)
    hash_multipliers = (
        rng.integers(2**32, size=(keys * LABELS_PER_KEY, 1), dtype=np.uint32) | 1
    )
    label_multipliers = (
        rng.integers(2**64, size=keys * LABELS_PER_KEY, dtype=np.uint64) | 1
    )

    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = list(_iter_shingle_sets(batch["text"], width))
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            min_shingles = np.stack(
                [
                    _select_minhash_shingles(shingles, hash_multipliers)
                    for shingles in shingle_sets
                ]
            )
            labels = (
                min_shingles * label_multipliers >> np.uint64(64 - LABEL_BITS)
            ).astype(np.uint16)
            packed_labels = labels.view(np.int64).ravel()
            null_mask = (sizes == 0) | batch["doc_id"].is_null().to_numpy(
                zero_copy_only=False
            )
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "fingerprint": pa.array(digests, pa.binary(), mask=null_mask),
                    "signature": to_list_array(
                        packed_labels, lengths_to_offsets([keys] * len(shingle_sets))
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, fingerprint binary, signature array<long>"
    return select_id_and_text(docs).mapInArrow(minhash_batches, schema)


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words = EncodedWords.of(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.distinct)[words.codes]
    shingle_hashes = hash_windows(word_hashes, width)
    for start, end in pairwise(words.bounds):
        if end - start < width:
            yield hash_windows(word_hashes[start:end], max(end - start, 1))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]


def _select_minhash_shingles(
    shingles: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return the shingle with the smallest multiplicative hash for each odd multiplier."""
    if not len(shingles):
        return np.zeros(len(multipliers), np.uint64)
    chunk_size = max(_SHINGLE_BATCH_SIZE, 4 * len(multipliers))
    if len(shingles) > chunk_size:
        chunks = (
            shingles[start : start + chunk_size]
            for start in range(0, len(shingles), chunk_size)
        )
        return _select_minhash_shingles(
            np.concatenate(
                [_select_minhash_shingles(chunk, multipliers) for chunk in chunks]
            ),
            multipliers,
        )
    return shingles[(multipliers * (shingles.astype(np.uint32) | 1)).argmin(axis=1)]
