"""Test document metrics against a Python reference, and the per-stratum false rejection bound."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dwelltrace.llm import corpus
from dwelltrace.llm.quality_rules import (
    RiskPolicy,
    Rule,
    apply_quality_rules,
    binomial_cdf,
    calibrate_cutoffs,
    compute_document_metrics,
)
from dwelltrace.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    create_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import physical_plan, rows_of

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def _counted(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_metrics_match_reference_without_python_udfs_or_shuffle(spark):
    rng = random.Random(7)
    parts = [
        "a ",
        "A ",
        "b\n",
        "é\u00a0",
        "\U0001f600",
        "|",
        "#\t",
        "\r\n",
        "\x0b",
        "\x1c",
        " ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(400)]
    texts += [
        "a a a",
        "a a a a",
        "a b c x a b c",
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    metrics_df = compute_document_metrics(
        documents(spark, enumerate(texts)), F.lit(0), RiskPolicy()
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(metrics_df))
    expected = [(doc_id, *_counted(text)) for doc_id, text in enumerate(texts)]
    assert rows_of(metrics_df, "doc_id", *_COUNT_COLUMNS) == expected


def test_binomial_cdf_is_accurate_even_when_leading_terms_underflow(spark):
    cases = [(0, 59), (3, 200), (900, 20_000)]
    cdf_df = create_df(spark, cases, "hits long, trials long").withColumn(
        "tail", binomial_cdf(F.col("hits"), F.col("trials"), 0.05)
    )
    for hits, n, actual in rows_of(cdf_df):
        expected = sum(math.comb(n, k) * 19 ** (n - k) for k in range(hits + 1)) / 20**n
        assert actual == pytest.approx(expected, rel=1e-9)


def test_cutoffs_bound_false_rejection_rate_in_every_stratum(spark):
    # The metric is exponentially distributed for good documents, so a cutoff c has a false
    # rejection rate of exp(-c / scale). Stricter cutoffs would catch more bad documents, so the
    # bound is the limiting constraint.
    df = spark.range(80_060).selectExpr(
        "id AS doc_id",
        "xxhash64(id) AS text_hash",
        "false AS base_failed",
        "if(id < 80000, 1 + id div 2 % 20, 99) AS scale",
        "string(scale) AS stratum",
        "int(id % 2) AS quality",
        "scale * if(quality = 1, 1, 8) * -ln(1 - pmod(xxhash64(id, 1), 1e9) / 1e9) AS noise",
    )
    policy = RiskPolicy(
        max_false_rejection=0.03, rules=[Rule("noise", lambda: F.col("noise"), 0)]
    )
    cutoffs = rows_of(calibrate_cutoffs(df, df, policy), "stratum", "cutoffs")
    false_rejection_rates = {
        int(scale): math.exp(-cutoff / int(scale)) for scale, (cutoff,) in cutoffs
    }
    assert sorted(false_rejection_rates) == list(range(1, 21))
    assert 0.01 < max(false_rejection_rates.values()) <= 0.03


def test_rejects_low_quality_and_keeps_high_quality_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = corpus.read(spark, data_dir, "labels")
    result_df = quality_verdicts(spark, data_dir).join(labels_df, "doc_id")
    confusion = Counter(
        rows_of(result_df.where("certified AND NOT base_failed"), "quality", "kept")
    )
    assert confusion[1, False] <= 0.05 * confusion[1, True]
    assert confusion[0, False] > 9 * confusion[0, True]


def test_edge_case_rows_fall_back_to_base_rules_without_usable_labels(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "lang", F.lit(None)
    )
    labels = [(None, 1), (1, None), (2**63 - 1, 0), (2**63 - 1, 1)]
    result_df = apply_quality_rules(
        docs_df, create_df(spark, labels, "doc_id long, quality int")
    )
    assert rows_of(result_df, "doc_id") == rows_of(docs_df, "doc_id")
    assert rows_of(result_df.where("kept OR certified"), "doc_id", "certified") == [
        (2**63 - 1, False)
    ]
