"""Deterministic, hash-based sampling at the session level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_HASH_BUCKETS = 1_000_000


def sample_whole_sessions(
    df: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all rows for a pseudorandom `fraction` of the sessions, without a shuffle.

    Selection depends only on the seed and the session id string, so it is consistent across runs
    and across tables with a `session_id`, and a larger sample is a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, got {fraction}")
    bucket = F.pmod(F.xxhash64(F.lit(seed), "session_id"), F.lit(_NUM_HASH_BUCKETS))
    return df.where(bucket < fraction * _NUM_HASH_BUCKETS)
