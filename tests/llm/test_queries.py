"""Test the queries against their SQL definitions and run the corpus pipeline end to end."""

from __future__ import annotations

import inspect
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dwelltrace.definitions import has_definition
from dwelltrace.llm import corpus, queries
from dwelltrace.llm.tokenization import PieceCodec
from dwelltrace.plans.scratch import write_and_read
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_matches_definition, rows_of

_QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


@pytest.mark.parametrize("name", list(filter(has_definition, _QUERIES)))
def test_query_matches_sql_definition(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert_matches_definition(_QUERIES[name](spark, data_dir), name, data_dir)


def test_pipeline_applies_every_stage_and_handles_edge_case_rows(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    labels = dict(rows_of(corpus.read(spark, data_dir, "labels"), "doc_id", "quality"))
    input_df = corpus.read(spark, data_dir, "documents")
    original_id, text = max(
        (row for row in rows_of(input_df, "doc_id", "text") if labels.get(row[0])),
        key=lambda row: len(row[1]),
    )
    secret_row = (-5, f"{text} password=made-up-for-the-test")
    edge_rows = [
        (doc_id and (doc_id + 1_000 if 0 < doc_id < 9 else doc_id), t)
        for doc_id, t in EDGE_CASE_ROWS
    ]
    docs_df = with_conflicting_columns(
        input_df.withColumn(
            "source", F.when(F.col("doc_id") % 6 > 0, "large")
        ).unionByName(
            documents(spark, [secret_row, secret_row, *edge_rows]),
            allowMissingColumns=True,
        )
    )

    columns, stage_outputs = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = write_and_read(stage(spark, docs_df, data_dir), str(tmp_path / name))
        stage_outputs.append(docs_df.toArrow().to_pydict())
    filtered, deduped, redacted, mixed, encoded = stage_outputs

    label_counts = Counter(
        labels[doc_id] for doc_id in filtered["doc_id"] if doc_id in labels
    )
    assert label_counts[1] == sum(labels.values()) and label_counts[0] <= 2
    assert deduped["doc_id"].count(-5) == 1 and original_id not in deduped["doc_id"]
    assert Counter(redacted["doc_id"]) == Counter(deduped["doc_id"])
    assert redacted["text"][redacted["doc_id"].index(-5)].endswith(
        " password=[REDACTED]"
    )
    assert set(mixed["text"]) < set(redacted["text"])
    assert max(Counter(mixed["doc_id"]).values()) > 1
    decoded = PieceCodec(corpus.load_piece_model()).decode(pa.array(encoded["ids"]))
    assert Counter(decoded.to_pylist()) == Counter(mixed["text"])
