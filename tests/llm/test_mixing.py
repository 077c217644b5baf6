"""Test that the mixing exponent meets its target and sampling fills each token budget evenly."""

from __future__ import annotations

import math

import numpy as np
import pytest

from dwelltrace.llm.mixing import MixTarget, choose_exponent, mix_sources
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import rows_of

_SIZES = np.array([10.0, 1_000.0, 100_000.0])
_SOURCES = np.array([1.0, 3.0, 1.0])


def _weights(target: MixTarget) -> np.ndarray:
    raw_weights = np.repeat(_SIZES, _SOURCES.astype(int)) ** choose_exponent(
        _SIZES, _SOURCES, target
    )
    return raw_weights / raw_weights.sum()


def test_exponent_flattens_weights_only_to_target_entropy():
    weights = _weights(MixTarget(entropy=0.8, max_epochs=math.inf))
    assert -weights @ np.log(weights) == pytest.approx(0.8 * math.log(5))
    assert choose_exponent(_SIZES, _SOURCES, MixTarget(entropy=0.01)) == pytest.approx(
        1
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    min_weight = _weights(MixTarget(entropy=1, max_epochs=4, tokens=50_000))[0]
    assert min_weight * 50_000 / 10 == pytest.approx(4)
    with pytest.raises(ValueError, match="passes"):
        _weights(MixTarget(max_epochs=2, tokens=10**6))


def test_sampling_fills_token_budgets_and_permutes_blocks_each_epoch(spark, as_if_huge):
    docs_df = spark.range(3_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 8 THEN 'hot' WHEN id % 50 = 9 THEN NULL ELSE '' END AS source",
        "1 + id % 19 AS length",
    )
    target = MixTarget(entropy=1, max_epochs=3.5, block_tokens=100)
    mixed_df = mix_sources(docs_df, target, tokens="length")
    samples = mixed_df.toPandas().fillna({"source": "none"}).sort_values("token_offset")
    sizes = (
        docs_df.toPandas()
        .fillna({"source": "none"})
        .groupby("source")
        .length.agg(["sum", "size"])
    )

    assert samples.groupby("source").weight.first().sum() == pytest.approx(1)
    for source, group in samples.groupby("source"):
        assert (
            abs(group.n_tokens.sum() - group.weight.iloc[0] * sizes["sum"].sum()) <= 10
        )
        assert (
            group.token_offset.tolist()
            == (group.n_tokens.cumsum() - group.n_tokens).tolist()
        )
        assert not group.duplicated(["doc_id", "epoch"]).any()
        assert set(group.groupby("epoch").size().iloc[:-1]) <= {sizes["size"][source]}
    block_orders = (
        samples[samples.source == "none"]
        .groupby("epoch")
        .block.agg(lambda b: tuple(b.unique()))
    )
    assert len(set(block_orders)) == 4
    assert rows_of(
        mix_sources(docs_df.repartition(7), target, tokens="length")
    ) == rows_of(mixed_df)


def test_single_source_samples_each_edge_case_row_once(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS).selectExpr("*", "string(NULL) AS source")
    mixed_df = mix_sources(with_conflicting_columns(docs_df))
    assert rows_of(mixed_df, *docs_df.columns) == rows_of(docs_df)
    assert [n for n, _ in rows_of(mixed_df, "n_tokens", "row")] == [
        1,
        1,
        1,
        1,
        3,
        3,
        3,
        4,
        200_001,
    ]
