"""Corpus table readers and the settings shared by the corpus queries and pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltrace.llm.character_model import CharacterModel
from dwelltrace.llm.piece_model import PieceModel
from dwelltrace.llm.quality_classifier import QualityModel
from dwelltrace.llm.secret_scan import SecretScanner, build_training_samples
from dwelltrace.llm.url_filter import ALLOW, BLOCK
from dwelltrace.sources.dataset import table_path

NUM_SHARDS = 16
MIN_QUALITY_SCORE = 0.3
MIN_TOXIC_SCORE = 0.5
PIECE_MODEL_FILE = "piece_bpe_32k.model"
# URL filter rules for the crawl, as (action, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

_NUM_FOLDS = 5


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `embeddings` or `pages`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set, whose labels must not be trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return read(spark, data_dir, "labels").where(~is_held_out())


def fit_quality_model(docs_df: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the documents that have a training label."""
    return QualityModel.fit(
        docs_df, load_training_labels(docs_df.sparkSession, data_dir)
    )


def fit_secret_scanner(docs_df: DataFrame) -> SecretScanner:
    """Fit a secret scanner, using the documents as examples of ordinary words."""
    return SecretScanner(CharacterModel.fit(build_training_samples(docs_df)))


def load_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the tokenizer from `model_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    model_dir = model_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}"
        )
    return PieceModel.load(os.path.join(model_dir, PIECE_MODEL_FILE))
