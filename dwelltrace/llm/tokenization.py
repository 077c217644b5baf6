"""SentencePiece encoding by suffix-array matching, and decoding.

Each task processes a few megabytes of text at a time and concatenates the distinct words. Looking
up every piece in the suffix array of that text yields the lattice *edges*: the candidate piece
occurrences. Edges are relaxed in position order, keeping at each position the one edge that can
follow the edge selected at its start. The ids match the SentencePiece library's, with no shuffle.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    apply_text_udf,
    slice_text_batches,
    to_utf8_buffer,
)
from dwelltrace.llm.columns import pack_columns, unpack_columns
from dwelltrace.llm.piece_model import NO_PIECE, SPACE_MARK, PieceModel
from dwelltrace.llm.suffix_array import PatternBounds, to_code_points

_SPACE = ord(" ")
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_TEXT_BATCH_BYTES = 2 * 2**20
_INDEX_BATCH_BYTES = 2**18
_DECODE_BATCH_ROWS = 1_024
# Relaxation is vectorized across spans for this many leading positions; few spans are longer.
_PARALLEL_STEPS = 64


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        pieces = sorted(model.ids)
        self._patterns = PatternBounds(pieces)
        self._pattern_ids = np.array([model.ids[piece] for piece in pieces], np.int32)
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._has_mark = np.zeros(len(model.surfaces), bool)
        self._has_mark[self._pattern_ids] = [piece.startswith(" ") for piece in pieces]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, or null for a null text."""
        normalized = pc.replace_substring(texts, SPACE_MARK, " ")
        data, text_offsets = to_utf8_buffer(normalized)
        if self._model.adds_space:
            is_nonempty = np.diff(text_offsets) > 0
            data = np.insert(data, text_offsets[:-1][is_nonempty], _SPACE)
            text_offsets = text_offsets + lengths_to_offsets(is_nonempty)

        is_boundary = np.zeros(len(data) + 1, bool)
        if self._model.splits_words:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()

        batches = slice_text_batches(
            [pa.record_batch({"text": words.dictionary})], _INDEX_BATCH_BYTES
        )
        encoded = pa.chunked_array(
            [self._encode_words(batch["text"]) for batch in batches], _TOKEN_IDS_TYPE
        )
        ids_per_word = encoded.combine_chunks().take(words.indices)
        id_offsets = ids_per_word.offsets.take(
            np.searchsorted(word_offsets, text_offsets)
        )
        return pa.ListArray.from_arrays(
            id_offsets, ids_per_word.values, mask=texts.is_null()
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Return the text of each id list, or null if the list is null or has an invalid id."""
        ids = encoded.flatten().fill_null(-1).to_numpy()
        id_offsets = lengths_to_offsets(
            pc.list_value_length(encoded).fill_null(0).to_numpy()
        )
        is_invalid = (ids < 0) | (ids >= len(self._surfaces))
        null_mask = (
            np.diff(lengths_to_offsets(is_invalid)[id_offsets]) > 0
        ) | np.array(encoded.is_null())
        ids = np.where(is_invalid, 0, ids)

        data, piece_offsets = to_utf8_buffer(self._surfaces.take(ids))
        starts = piece_offsets[id_offsets[:-1]]
        ends = piece_offsets[id_offsets[1:]]
        if self._model.adds_space:
            first_nonempty = (
                np.searchsorted(piece_offsets, starts[starts < ends], "right") - 1
            )
            starts[starts < ends] += self._has_mark[ids[first_nonempty]]
        texts = [
            str(data[start:end], "utf-8", "replace") for start, end in zip(starts, ends)
        ]
        return pa.array(texts, pa.string(), mask=null_mask)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, byte_offsets = to_utf8_buffer(words)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        word_offsets = np.searchsorted(char_offsets, byte_offsets)
        starts, ends, piece_ids = self._edges(
            to_code_points(data.tobytes().decode()), word_offsets
        )

        splits = _find_split_positions(starts, ends, word_offsets[-1])
        last_piece, backpointers = self._relax(starts, ends, piece_ids, splits)
        path = _backtrack(backpointers, splits)

        ids = last_piece[path]
        byte_starts = char_offsets[path - 1]
        id_counts = np.where(ids == NO_PIECE, char_offsets[path] - byte_starts, 1)
        id_offsets = lengths_to_offsets(id_counts)
        ids = np.repeat(ids, id_counts)
        fallback_indices = np.flatnonzero(ids == NO_PIECE)
        byte_indices = (
            fallback_indices
            + np.repeat(byte_starts - id_offsets[:-1], id_counts)[fallback_indices]
        )
        ids[fallback_indices] = self._model.byte_ids[data[byte_indices]]
        return to_list_array(
            ids, id_offsets[np.searchsorted(path, word_offsets, "right")]
        )

    def _edges(
        self, code_points: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every occurrence of a piece within a word."""
        starts, pattern_indices = self._patterns.find(code_points)
        ends = starts + self._patterns.lengths[pattern_indices]
        in_word = (
            ends
            <= np.repeat(word_offsets[1:].astype(np.int32), np.diff(word_offsets))[
                starts
            ]
        )
        return (
            starts[in_word],
            ends[in_word],
            self._pattern_ids[pattern_indices[in_word]],
        )

    def _relax(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        piece_ids: np.ndarray,
        splits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per position, the id and start of the last piece encoding its span up to there.

        A position that no edge reaches is the end of an out-of-vocabulary character.
        """
        length = splits[-1]
        last_piece = np.full(length + 1, NO_PIECE, np.int32)
        backpointers = np.arange(-1, length)
        depth = np.arange(length) - np.repeat(splits[:-1], np.diff(splits))
        depth = np.minimum(depth, _PARALLEL_STEPS).astype(np.uint8)
        steps = depth[ends - 1]
        order = np.argsort(steps, kind="stable")
        step_offsets = lengths_to_offsets(
            np.bincount(steps, minlength=_PARALLEL_STEPS + 1)
        )

        for first, end in pairwise(np.unique(step_offsets[:-1])):
            edges = order[first:end]
            start, piece_id = starts[edges], piece_ids[edges]
            is_valid = depth[start] == 0
            interior = np.flatnonzero(~is_valid)
            is_valid[interior] = self._model.may_follow(
                last_piece[start[interior]], piece_id[interior]
            )
            valid_ends = ends[edges[is_valid]]
            last_piece[valid_ends], backpointers[valid_ends] = (
                piece_id[is_valid],
                start[is_valid],
            )

        is_valid_pair = lru_cache(2**16)(self._model.stay_apart)
        remaining = order[step_offsets[-2] :]
        remaining = remaining[np.argsort(ends[remaining], kind="stable")]
        for start, end, piece_id in zip(
            starts[remaining], ends[remaining], piece_ids[remaining]
        ):
            if last_piece[end] == NO_PIECE and (
                depth[start] == 0 or is_valid_pair(last_piece[start], piece_id)
            ):
                last_piece[end], backpointers[end] = piece_id, start
        return last_piece, backpointers


def encode_documents(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Tokenize each `text` without truncation, adding its token `ids` and their count `n_tokens`.

    With `verify`, the ids are decoded in the same pass, and `round_trip` flags whether the result
    equals the input. It does unless the text contains U+2581, which the model treats as a space.

    A null text yields null ids and 0 tokens; an empty text yields an empty list. Duplicate rows are
    preserved, and empty input yields no rows. All input columns pass through, nulls included,
    unless an output column of the same name replaces them.
    """
    codec = PieceCodec(model)

    def encode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        round_trip = (
            pc.equal(codec.decode(ids), texts)
            if verify
            else pa.nulls(len(texts), pa.bool_())
        )
        return pa.StructArray.from_arrays(
            [ids, round_trip.fill_null(True)], ["ids", "round_trip"]
        )

    schema = "struct<ids: array<int>, round_trip: boolean>"
    packed = pack_columns(
        docs, encoded=apply_text_udf(encode, schema, _TEXT_BATCH_BYTES)
    )
    n_tokens = F.coalesce(F.array_size("encoded.ids"), F.lit(0)).cast("long")
    packed = packed.select("row", "encoded.*", n_tokens.alias("n_tokens"))
    return unpack_columns(packed, "ids", "n_tokens", *["round_trip"] * verify)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each list of `ids` into `text`, replacing any existing column of that name.

    Control pieces produce no output, and invalid UTF-8 bytes become U+FFFD. The text is null if the
    list is null or has a null or out-of-vocabulary id; an empty list yields an empty text. Long
    lists, duplicate rows, other columns and empty input are handled as in `encode_documents`.
    """
    codec = PieceCodec(model)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        batch_starts = range(0, len(ids), _DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [codec.decode(ids.slice(i, _DECODE_BATCH_ROWS)) for i in batch_starts]
        )

    return unpack_columns(pack_columns(encoded, text=decode("ids")), "text")


def _find_split_positions(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return the positions no edge crosses. The *spans* between them encode independently."""
    max_ends = np.zeros(length + 1, np.int32)
    np.maximum.at(max_ends, starts + 1, ends)
    return np.flatnonzero(np.maximum.accumulate(max_ends) <= np.arange(length + 1))


def _backtrack(backpointers: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return the end position of each piece, backtracking from the ends of all spans at once."""
    is_end = np.zeros(len(backpointers), bool)
    is_end[splits] = True
    positions = splits[1:]
    while len(positions):
        positions = backpointers[positions]
        positions = positions[~is_end[positions]]
        is_end[positions] = True
    return np.flatnonzero(is_end)[1:]
