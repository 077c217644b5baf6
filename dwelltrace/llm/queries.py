"""Queries that run the corpus operators on a dataset directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltrace.llm import corpus
from dwelltrace.llm.columns import null_to_empty
from dwelltrace.llm.embedding_dedup import find_near_duplicate_vectors
from dwelltrace.llm.minhash_dedup import find_near_duplicate_documents
from dwelltrace.llm.mixing import mix_sources, count_word_tokens
from dwelltrace.llm.quality_classifier import score_quality
from dwelltrace.llm.quality_rules import apply_quality_rules
from dwelltrace.llm.secret_scan import BASE_KINDS, scan_secrets
from dwelltrace.llm.sharding import HashRing, assign_shards
from dwelltrace.llm.tokenization import encode_documents
from dwelltrace.llm.url_filter import apply_url_rules, create_rules_df
from dwelltrace.plans.scratch import materialize


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity of at least 0.95 and keep one per cluster."""
    return find_near_duplicate_vectors(corpus.read(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with balanced row counts, co-locating identical texts."""
    metadata_df = corpus.read(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(null_to_empty("text")).cast("long") + 1).alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.xxhash64("text").alias("text_hash"),
    )
    sharded_df = assign_shards(
        metadata_df, HashRing(corpus.NUM_SHARDS), key="text_hash"
    )
    return sharded_df.drop("text_hash").withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a SHA-256 digest for `BASE_KINDS`."""
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return scan_secrets(docs, corpus.fit_secret_scanner(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus at its original size to rebalance sources, with one row per draw."""
    docs = corpus.read(spark, data_dir, "documents")
    token_counts_df = docs.select(
        "doc_id", "source", count_word_tokens().alias("n_tokens")
    )
    return mix_sources(materialize(token_counts_df, columnar=True), tokens="n_tokens")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 75% of their five-word shingles and keep one per cluster."""
    return find_near_duplicate_documents(corpus.read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a model trained without the holdout set."""
    docs = corpus.read(spark, data_dir, "documents")
    scored_df = score_quality(docs, corpus.fit_quality_model(docs, data_dir))
    return _select_predictions(scored_df, corpus.MIN_QUALITY_SCORE)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules calibrated to bound the false rejection rate for each language."""
    docs, labels = (
        corpus.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdict_cols = ("base_failed", "kept", "failed_rules", "certified")
    return apply_quality_rules(docs, labels).select(
        "doc_id", *count_cols, *verdict_cols
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    pages = corpus.read(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rules_df(spark, corpus.URL_RULES)).drop("url")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs and verify the round trip."""
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, corpus.load_piece_model(), verify=True).drop("text")


def _select_predictions(scored_df: DataFrame, min_score: float) -> DataFrame:
    predicted = (F.col("score") >= min_score).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "score", predicted
    )
