"""The vocabulary of a SentencePiece BPE model, and compatibility checks for adjacent pieces.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
encoding of its own text (Berglund and van der Merwe, 2023). This reduces BPE merging to a path
search over the positions where pieces match.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import sentencepiece

SPACE_MARK = "▁"
# Sentinel for an out-of-vocabulary character, and for the start of a text.
NO_PIECE = -1

# Protobuf field numbers and enum values in the SentencePiece model file.
_TRAINER, _NORMALIZER = 2, 3
_MODEL_TYPE, _SUFFIX_SPACES, _BYTE_FALLBACK = 3, 24, 35
_USER_SYMBOLS = 31
_CHARACTER_MAP, _DUMMY_PREFIX, _TRIM_SPACES = 2, 3, 4
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A lossless BPE model. Arrays are indexed by piece id.

    Attributes:
        ids: Maps text (with plain spaces) to id for each piece that encoding can produce.
        ranks: Merge rank of each piece, lowest merged first; -1 for a single character.
        halves: The left and right pieces that each piece is merged from.
        joinable: All pairs of pieces whose concatenation is a piece, as `left * size + right`.
        joined_ranks: Merge rank of each `joinable` pair, followed by a sentinel rank above all
            others for any other pair.
        byte_ids: Byte fallback id for each byte of an out-of-vocabulary character.
        surfaces: The bytes that each id decodes to.
        adds_space: Whether a space is prepended to each text.
        splits_words: Whether no piece spans a word and the spaces after it.
    """

    ids: Mapping[str, int]
    ranks: np.ndarray
    halves: np.ndarray
    joinable: pd.Index
    joined_ranks: np.ndarray
    byte_ids: np.ndarray
    surfaces: tuple[bytes, ...]
    adds_space: bool
    splits_words: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a local `.model` file. SentencePiece is used only to read the vocabulary."""
        model_proto = Path(path).read_bytes()
        adds_space = _validate_model_settings(model_proto)
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        vocab_size = processor.get_piece_size()
        ids, byte_ids, surfaces = _read_pieces(processor)

        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(vocab_size)]
        )
        ranks = np.unique(-scores, return_inverse=True)[1]
        halves = np.repeat(np.arange(vocab_size)[:, None], 2, axis=1)
        for text, piece_id in list(ids.items()):
            if len(text) == 1:
                ranks[piece_id] = -1
            elif len(parts := _apply_bpe_merges(text, ids, ranks, down_to=2)) > 2:
                del ids[text]
            elif all(part in ids for part in parts):
                halves[piece_id] = [ids[part] for part in parts]
            else:
                raise ValueError(
                    f"a character of the piece {text!r} is no piece itself"
                )
        if (ranks[halves] > ranks[:, None]).any():
            raise ValueError("a piece of this model is merged before its own parts")

        pair_ranks = {
            ids[text[:split]] * vocab_size + ids[text[split:]]: ranks[piece_id]
            for text, piece_id in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        return cls(
            ids=ids,
            ranks=ranks,
            halves=halves,
            joinable=pd.Index(list(pair_ranks), np.int64),
            joined_ranks=np.array([*pair_ranks.values(), vocab_size]),
            byte_ids=byte_ids,
            surfaces=surfaces,
            adds_space=adds_space,
            splits_words=not any(re.search("[^ ] ", text) for text in ids),
        )

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each pair of pieces, whether their concatenated text encodes to that pair.

        Merges adjacent to the boundary are undone in reverse order. A pair is invalid if a merge
        across the boundary would precede the one just undone. Ties go to the leftmost merge.
        """
        vocab_size = len(self.ranks)
        pair_idx, unique_pairs = pd.factorize(
            left.astype(np.int64) * vocab_size + right
        )
        left, right = np.divmod(unique_pairs, vocab_size)
        is_valid = np.ones(len(unique_pairs), bool)
        pending = np.arange(len(unique_pairs))
        rank_limit = vocab_size
        while len(pending):
            crosses_boundary = (
                self.joined_ranks[self.joinable.get_indexer(left * vocab_size + right)]
                < rank_limit
            )
            is_valid[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self.ranks[left], self.ranks[right]) >= 0
            )
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
            left_merged_last = self.ranks[left] > self.ranks[right]
            rank_limit = np.where(
                left_merged_last, self.ranks[left], self.ranks[right] + 1
            )
            left = np.where(left_merged_last, self.halves[left, 1], left)
            right = np.where(left_merged_last, right, self.halves[right, 0])
        return is_valid[pair_idx]

    def stay_apart(self, left: int, right: int) -> bool:
        """Scalar version of `may_follow` for a single pair."""
        parts = [self.surfaces[left].decode(), self.surfaces[right].decode()]
        return _apply_bpe_merges("".join(parts), self.ids, self.ranks) == parts


def _apply_bpe_merges(
    text: str, ids: Mapping[str, int], ranks: np.ndarray, down_to: int = 1
) -> list[str]:
    """Merge the characters of one or two pieces in rank order.

    Stops when no merge applies or only `down_to` parts remain.
    """
    parts = list(text)
    while len(parts) > down_to:
        merged_ids = (ids.get(left + right) for left, right in pairwise(parts))
        candidates = [
            (ranks[piece_id], pos)
            for pos, piece_id in enumerate(merged_ids)
            if piece_id is not None
        ]
        if not candidates:
            break
        _, pos = min(candidates)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


def _read_pieces(
    processor: sentencepiece.SentencePieceProcessor,
) -> tuple[dict[str, int], np.ndarray, tuple[bytes, ...]]:
    ids = {}
    byte_ids = np.zeros(256, np.int32)
    surfaces = []
    for piece_id in range(processor.get_piece_size()):
        text = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
        if processor.is_byte(piece_id):
            byte_value = int(text[1:-1], 16)
            byte_ids[byte_value] = piece_id
            surfaces.append(bytes([byte_value]))
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(processor.decode([piece_id]).encode())
        elif processor.is_unused(piece_id):
            raise ValueError("models with unused pieces are not supported")
        else:
            ids[text] = piece_id
            surfaces.append(text.encode())
    return ids, byte_ids, tuple(surfaces)


def _validate_model_settings(model_proto: bytes) -> bool:
    """Reject settings that would yield incorrect ids; return whether a leading space is added."""
    model = _fields(model_proto)
    trainer = _fields(model[_TRAINER])
    normalizer = _fields(model[_NORMALIZER])
    if trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE or not trainer.get(_BYTE_FALLBACK):
        raise ValueError("only BPE models with byte fallback are supported")
    if trainer.get(_SUFFIX_SPACES) or trainer.get(_USER_SYMBOLS):
        raise ValueError(
            "models with trailing space marks or user symbols are not supported"
        )
    if normalizer.get(_CHARACTER_MAP) or normalizer.get(_TRIM_SPACES, 1):
        raise ValueError("models that normalise their input are not supported")
    return bool(normalizer.get(_DUMMY_PREFIX, 1))


def _fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message into a mapping from field number to the field's last value."""
    fields, pos = {}, 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number] = read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number], pos = message[pos : pos + length], pos + length
    return fields
