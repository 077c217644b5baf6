"""Find all occurrences of many short patterns in a text by binary search over its suffix array."""

from __future__ import annotations

import sys

import numpy as np

from dwelltrace.llm.batches import lengths_to_offsets

# Two ranks and a position must fit in a 64-bit sort key, which limits text length per suffix array.
_KEY_BITS = 63
_POSITION_BITS = 21
_WINDOW = 2**20


def to_code_points(text: str) -> np.ndarray:
    """Convert text to Unicode code points offset by 1, reserving 0 for padding."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4") + 1


class PatternBounds:
    """Lexicographic lower and upper bounds on the fixed-width strings prefixed by each pattern."""

    def __init__(self, patterns: list[str]) -> None:
        self.lengths = np.array([len(pattern) for pattern in patterns], np.int32)
        self._width = int(self.lengths.max())
        char_mask = np.arange(self._width) < self.lengths[:, None]
        lower_bounds = np.zeros(char_mask.shape, "<u4")
        lower_bounds[char_mask] = to_code_points("".join(patterns))
        upper_bounds = np.where(char_mask, lower_bounds, np.uint32(sys.maxunicode + 1))
        self._least = lower_bounds.view(f"<U{self._width}").ravel()
        self._greatest = upper_bounds.view(f"<U{self._width}").ravel()

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of each match in `to_code_points` output."""
        matches = [
            self._find_in_window(text, offset)
            for offset in range(0, len(text), _WINDOW)
        ]
        starts, pattern_ids = zip(*matches)
        return np.concatenate(starts), np.concatenate(pattern_ids)

    def _find_in_window(
        self, text: np.ndarray, offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        window = text[offset : offset + _WINDOW + self._width]
        suffix_array = build_suffix_array(window, self._width)
        padded = np.pad(window, (0, self._width))
        suffixes = np.ndarray(
            len(window), self._least.dtype, padded, strides=padded.strides
        )
        low = np.searchsorted(suffixes, self._least, "left", suffix_array)
        counts = np.searchsorted(suffixes, self._greatest, "right", suffix_array) - low

        pattern_ids = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        starts = suffix_array[
            np.arange(len(pattern_ids))
            + (low - lengths_to_offsets(counts)[:-1])[pattern_ids]
        ]
        return (offset + starts[starts < _WINDOW]).astype(np.int32), pattern_ids[
            starts < _WINDOW
        ]


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first `depth` characters.

    Uses prefix doubling. For speed, each key packs the position and as many ranks as fit into one
    integer, so each pass is a plain integer sort.
    """
    length = len(text)
    ranks = np.cumsum(np.bincount(text) > 0)[text]
    prefix_len = 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = min(
            (_KEY_BITS - _POSITION_BITS) // rank_bits, -(-depth // prefix_len)
        )
        padded = np.pad(ranks, (0, ranks_per_key * prefix_len))
        keys = np.zeros(length, np.int64)
        for offset in range(0, ranks_per_key * prefix_len, prefix_len):
            keys <<= rank_bits
            keys |= padded[offset : offset + length]
        keys = np.sort(keys << _POSITION_BITS | np.arange(length))
        suffix_array = keys & (2**_POSITION_BITS - 1)
        prefix_len = prefix_len * ranks_per_key
        if prefix_len >= depth:
            return suffix_array
        ranks[suffix_array] = np.cumsum(np.diff(keys >> _POSITION_BITS, prepend=0) != 0)
