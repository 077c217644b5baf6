"""Preprocess raw documents into token ids: filter, deduplicate, redact, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the dataset directory. Its
output is written as Parquet to shared storage, so executor loss never recomputes an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltrace.llm import corpus
from dwelltrace.llm.columns import pack_columns
from dwelltrace.llm.minhash_dedup import drop_near_duplicates
from dwelltrace.llm.mixing import mix_sources, count_word_tokens
from dwelltrace.llm.quality_classifier import filter_by_quality
from dwelltrace.llm.secret_scan import redact_secrets
from dwelltrace.llm.tokenization import encode_documents
from dwelltrace.plans.scratch import materialize, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty."""
    return filter_by_quality(
        docs, corpus.fit_quality_model(docs, sf_dir), corpus.MIN_QUALITY_SCORE
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest id. Rows with no words or id are kept."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No rows are dropped, and null text stays null."""
    redacted = redact_secrets(docs, corpus.fit_secret_scanner(docs))
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting one row per sample.

    A null source is treated as a separate source.
    """
    packed = pack_columns(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=count_word_tokens()
    )
    return mix_sources(packed, tokens="size").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with token `ids`, verified by decoding. Null text yields null ids."""
    return encode_documents(docs, corpus.load_piece_model(), verify=True).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's `documents` table and return the tokenized mixture.

    Every stage processes text without truncation, passes extra columns through, and returns an
    empty result for empty input.
    """
    docs = corpus.read(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with workspace() as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), columnar=True)
