"""Array utilities for operators that process Arrow batches of text on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# The 64-bit golden ratio constant, an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose `text` exceeds `max_bytes` by at most one document.

    Python workers are reused across tasks, so unused Arrow memory is released after each batch.
    """
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        slice_starts = np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], np.ndarray | pa.Array],
    data_type: str,
    max_bytes: int = 2**20,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, batched by `slice_text_batches`."""

    @F.arrow_udf(data_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in slice_text_batches(
            (pa.record_batch({"text": t}) for t in batches), max_bytes
        ):
            yield pa.array(func(chunk["text"]))

    return apply(F.make_valid_utf8("text"))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data` and `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from `values` and `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. The words of text i are `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and encode the words. Null texts have no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.dictionary_encode()
        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_rows(columns: Sequence[np.ndarray], num_rows: int) -> np.ndarray:
    """Combine hash columns into one unsigned 64-bit hash per row, or 0 if there are no columns."""
    result = np.zeros(num_rows, np.uint64)
    for column in columns:
        result += column.astype(np.uint64, copy=False)
        result *= _HASH_MULTIPLIER
        result ^= result >> np.uint64(32)
    return result


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    return hash_rows(
        [hashes[k : k + num_windows] for k in range(window_size)], num_windows
    )
