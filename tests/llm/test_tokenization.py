"""Test that token IDs match the SentencePiece library and decode back to the original text."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from dwelltrace.llm import corpus, suffix_array
from dwelltrace.llm.piece_model import PieceModel
from dwelltrace.llm.queries import document_tokens
from dwelltrace.llm.tokenization import PieceCodec, decode_documents, encode_documents
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import rows_of


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], corpus.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def model(model_file) -> PieceModel:
    return PieceModel.load(str(model_file))


@pytest.fixture(scope="module")
def codec(model) -> PieceCodec:
    return PieceCodec(model)


def test_suffix_array_finds_all_matches_across_window_boundaries(monkeypatch):
    monkeypatch.setattr(suffix_array, "_WINDOW", 64)
    text = "".join(random.Random(11).choices("aab\0\U0010ffff", k=500)) + "a" * 40
    patterns = ["a", "ab", "b\0", "\0", "aab", "\U0010ffffa", "a" * 30, "z"]
    matches = suffix_array.PatternBounds(patterns).find(
        suffix_array.to_code_points(text)
    )
    assert sorted(zip(*matches)) == [
        (start, pattern_index)
        for start in range(len(text))
        for pattern_index, pattern in enumerate(patterns)
        if text.startswith(pattern, start)
    ]


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("ab ▁\n\0é<s>="), min_size=1, max_size=20))
def test_encode_matches_sentencepiece_on_arbitrary_text(codec, library, texts):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == library.encode(texts)
    assert codec.decode(encoded).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_encode_matches_sentencepiece_on_full_vocabulary_and_long_runs(
    codec, library, model
):
    rng, pieces = random.Random(12), list(model.ids)
    texts = ["".join([piece, *rng.choices(pieces, k=3)]) for piece in pieces]
    texts += [f"x{char * n}y" for char in " a=-" for n in range(1, 140)]
    texts += ["ab" * 5_000, "".join(rng.choices("etaoin", k=20_000)), "".join(pieces)]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decode_matches_sentencepiece_and_handles_invalid_ids(codec, library):
    rng = random.Random(13)
    token_ids = [0, 1, 2, 35, 259, 28_705, *rng.sample(range(260, 32_000), 9)]
    sequences = [rng.choices(token_ids, k=rng.randrange(5)) for _ in range(500)]
    decoded = codec.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in sequences]
    invalid_sequences = pa.array(
        [None, [None], [-1], [32_000], [258]], pa.list_(pa.int32())
    )
    assert codec.decode(invalid_sequences).to_pylist() == [
        None,
        None,
        None,
        None,
        "\ufffd",
    ]


def test_edge_case_rows_round_trip_through_encode_and_decode(spark, model):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    encoded_df = encode_documents(docs_df, model).drop("text")
    assert rows_of(encoded_df.where("doc_id IN (1, 2)"), "ids", "n_tokens") == [
        (None, 0),
        ([], 0),
    ]
    columns = ("doc_id", "text", "row")
    assert rows_of(decode_documents(encoded_df, model), *columns) == rows_of(
        docs_df, *columns
    )


def test_document_tokens_match_sentencepiece_on_sample_corpus(
    spark, data_root, library
):
    docs = (
        pq.read_table(data_root / "sf0.01" / "documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    expected = zip(docs["doc_id"], library.encode(docs["text"]))
    actual = rows_of(document_tokens(spark, str(data_root / "sf0.01")))
    assert actual == [(doc_id, ids, len(ids), True) for doc_id, ids in expected]


def test_load_rejects_non_bpe_model(model_file, tmp_path):
    type_and_size = b"\x18\x02 \x80\xfa\x01"
    non_bpe_model = model_file.read_bytes().replace(
        type_and_size, b"\x18\x01" + type_and_size[2:]
    )
    (tmp_path / "other.model").write_bytes(non_bpe_model)
    with pytest.raises(ValueError, match="only BPE"):
        PieceModel.load(str(tmp_path / "other.model"))
