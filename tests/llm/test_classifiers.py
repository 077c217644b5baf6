"""Test classifier accuracy on held-out documents and check components against reference formulas."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dwelltrace.llm import corpus, queries
from dwelltrace.llm.quality_classifier import (
    QualityModel,
    extract_document_features,
    score_quality,
)
from dwelltrace.llm.sampling import bounded_sample
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of

_QUERIES = [(queries.quality_scores, "quality")]
_MODELS = [(QualityModel, score_quality)]
_LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize(("query", "label"), _QUERIES)
def test_held_out_recall_is_high_for_both_classes(spark, data_root, query, label):
    data_dir = str(data_root / "sf0.1")
    scored_df = query(spark, data_dir).where("held_out")
    scored_df = scored_df.join(corpus.read(spark, data_dir, "labels"), "doc_id")
    confusion = Counter(rows_of(scored_df, label, "predicted"))
    majority = int(label == "quality")
    assert confusion[majority, majority] >= 99 * confusion[majority, 1 - majority]
    assert confusion[1 - majority, 1 - majority] > 9 * confusion[1 - majority, majority]


@pytest.mark.parametrize(("query", "label"), _QUERIES)
def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, data_root, tmp_path, query, label
):
    data_dir = str(data_root / "sf0.001")
    docs_table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    flipped_label = F.when(corpus.is_held_out(), 1 - F.col(label)).otherwise(
        F.col(label)
    )
    labels_df = corpus.read(spark, data_dir, "labels").withColumn(label, flipped_label)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    expected = dict(rows_of(query(spark, data_dir), "doc_id", "score"))
    actual = dict(rows_of(query(spark, str(tmp_path)), "doc_id", "score"))
    assert actual == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(("model", "score"), _MODELS)
@pytest.mark.parametrize(
    "labels",
    [[(4, 1, 1)], [(1, 0, 0), (4, 1, 1), (4, 1, 1), (None, 1, 1), (2, None, None)]],
)
def test_scores_edge_case_rows_with_degenerate_labels(spark, model, score, labels):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    scored_df = score(
        docs_df, model.fit(docs_df, create_df(spark, labels, _LABELS_SCHEMA))
    )
    actual = rows_of(scored_df, "doc_id", "score", "row")
    assert [(doc_id,) for doc_id, _, _ in actual] == rows_of(docs_df, "doc_id")
    assert all(
        0 <= prob <= 1 and passthrough == "mine" for _, prob, passthrough in actual
    )
    assert len({prob for doc_id, prob, _ in actual if doc_id in (1, 2)}) == 1


def test_scores_match_regularized_discriminant_formula(spark):
    rng = random.Random(8)
    texts = [
        generate_text(rng, rng.randint(20, 90)) + " #" * rng.randrange(2 + i % 3)
        for i in range(90)
    ]
    is_good = np.arange(90) % 3 < 2
    docs_df = documents(spark, enumerate(texts)).repartition(4)
    labels_df = create_df(
        spark, [(i, int(good), 0) for i, good in enumerate(is_good)], _LABELS_SCHEMA
    )
    model = QualityModel.fit(docs_df, labels_df, pooling=0.2, shrinkage=0.3)

    features = extract_document_features(pa.array(texts))
    features_by_class = [features[~is_good], features[is_good]]
    pooled_cov = sum(
        np.cov(samples.T, bias=True) * len(samples) / 90
        for samples in features_by_class
    )
    densities = []
    for samples in features_by_class:
        covariance = 0.7 * (0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_cov)
        covariance += 0.3 * np.diag(features.var(axis=0) + 1e-3)
        centered = features - samples.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.linalg.det(covariance) ** 0.5
        )
    scores = [
        score for _, score in rows_of(score_quality(docs_df, model), "doc_id", "score")
    ]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-6)


def test_features_are_independent_of_batch_composition():
    texts = ["a a a", "a", None, "a a a a b", "", LONG_TEXT]
    unbatched = np.vstack(
        [extract_document_features(pa.array([text], pa.string())) for text in texts]
    )
    assert np.array_equal(
        extract_document_features(pa.array(["x", *texts]).slice(1)), unbatched
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    df = spark.range(5_000)
    sample = rows_of(bounded_sample(df, "id", 30))
    assert sample == rows_of(
        df.orderBy(F.xxhash64("id").bitwiseAND(2**53 - 1)).limit(30)
    )
    assert sample == rows_of(bounded_sample(df.repartition(7), "id", 30))
