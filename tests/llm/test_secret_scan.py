"""Test pattern-based secret spans against Python's ``re``, and model-based secret detection.

All credentials in this file are fake test values.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from dwelltrace.llm import corpus
from dwelltrace.llm.character_model import CharacterModel
from dwelltrace.llm.queries import secret_spans
from dwelltrace.llm.secret_scan import (
    BASE_KINDS,
    SecretScanner,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_df,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows_of

_SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_SECRET_PATTERNS = [
    (_SECRET_ASSIGNMENT_PATTERN, 2, 8),
    ("AKIA[A-Z0-9]+", 0, 16),
    ("[0-9a-f]+", 0, 32),
]


def _base_spans(text: str | None) -> list[tuple]:
    matches = sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in enumerate(_SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(start, end, BASE_KINDS[kind]) for start, kind, end in matches]


def _spans(spark, texts: list[str], scanner: SecretScanner) -> list[list[tuple]]:
    scanned_df = scan_secrets(documents(spark, enumerate(texts)), scanner)
    return [
        list(map(tuple, spans)) for _, spans in rows_of(scanned_df, "doc_id", "spans")
    ]


@pytest.fixture(scope="module")
def scanner(spark, data_root) -> SecretScanner:
    return corpus.fit_secret_scanner(
        corpus.read(spark, str(data_root / "sf0.001"), "documents")
    )


def test_spans_match_python_regex_with_untrained_model(spark):
    rng = random.Random(5)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " : ",
        "'",
        '"',
        " ",
        "\n",
        "AKIA",
    ]
    parts += [
        "\U0001f600é",
        "QRSTUV",
        "0123456789",
        "abcdef0123456789",
        "token=",
        "apikey=",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)]
    texts.append(LONG_TEXT + "é token=12345678" * 20_000)
    untrained_model = CharacterModel.fit(
        create_df(spark, [], "sample string, is_random boolean")
    )
    expected = list(map(_base_spans, texts))
    assert {kind for spans in expected for _, _, kind in spans} == set(BASE_KINDS)
    assert _spans(spark, texts, SecretScanner(untrained_model)) == expected


def test_model_detects_unseen_keys_and_ignores_identifiers(spark, scanner):
    rng = random.Random(6)
    encoders = [
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    ]
    keys = [rng.choice(encoders)(rng.randbytes(20)).decode() for _ in range(200)]
    actual = _spans(spark, [f"é {key}." for key in keys], scanner)
    assert (
        sum(spans == [(2, 2 + len(key), "random")] for key, spans in zip(keys, actual))
        >= 190
    )

    benign_text = """getUserAccountBalance MAX_CONNECTION_RETRIES internationalization
        /usr/local/share/documentation AbstractSingletonFactory read_configuration_file
        state-of-the-art-methods 2025/03/31/quarterly-report -------------------- zzzzzzzzzzzzzzzzzz
        Donaudampfschifffahrtsgesellschaft 1743379344721000"""
    assert _spans(spark, [benign_text], scanner) == [[]]


def test_redaction_masks_each_secret_once_and_preserves_other_text(spark, scanner):
    secret_text = (
        f'\U0001f600 token = "{"3f9a" * 10}" and kq8Zx2Lw9VbT4mJc7RyH, passwd:abcdefgh'
    )
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (9, secret_text)])
    )
    redacted_df = redact_secrets(docs_df, scanner, mask="*")
    expected_df = documents(
        spark, [*EDGE_CASE_ROWS, (9, '\U0001f600 token = "*" and *, passwd:*')]
    )
    assert redacted_df.columns == docs_df.columns
    assert rows_of(redacted_df, "doc_id", "text") == rows_of(expected_df)


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, scanner):
    texts = ["é password = 1234567", "é password = 12345678", f"token:{'3f9a' * 8}"]
    expected = [[], [(2, 21, "assign")], [(0, 38, "assign"), (6, 38, "hex")]]
    assert _spans(spark, texts, scanner) == expected


def test_edge_case_rows_have_no_spans(spark, scanner):
    scanned_df = scan_secrets(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), scanner
    )
    assert rows_of(scanned_df, "row", "spans") == [("mine", [])] * len(EDGE_CASE_ROWS)


def test_query_counts_and_hashes_base_spans_without_python_udfs_or_shuffle(
    spark, data_root
):
    result_df = secret_spans(spark, str(data_root / "sf0.01"))
    assert not re.search("Python|Arrow|Exchange", physical_plan(result_df))
    expected = []
    for row in pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist():
        spans = _base_spans(row["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = (serialized.count(kind) for kind in BASE_KINDS)
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert rows_of(result_df.drop("spans")) == sorted(expected)
