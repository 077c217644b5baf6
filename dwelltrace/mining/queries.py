"""Entry points for the mining jobs. Each reads its input from a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwelltrace.mining.markov import ActivityChain
from dwelltrace.mining.patterns import mine_association_rules, mine_frequent_sequences
from dwelltrace.mining.similarity import ScriptSimilarityIndex
from dwelltrace.sources import dataset


def activity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank activities by PageRank over the activity transition graph."""
    return ActivityChain(dataset.events(spark, data_dir)).page_rank()


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each activity's probability of reaching a purchase and expected remaining segments."""
    return ActivityChain(dataset.events(spark, data_dir)).outlook()


def activity_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase probability with each of the 20 most common activities removed."""
    return ActivityChain(dataset.events(spark, data_dir)).removal_effects()


def frequent_activity_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential activity patterns that occur in at least 2% of sessions."""
    return mine_frequent_sequences(dataset.events(spark, data_dir))


def activity_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between activities that co-occur in a session, in any order."""
    return mine_association_rules(dataset.events(spark, data_dir))


def similar_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of long sessions with near-duplicate activity sequences."""
    return ScriptSimilarityIndex(dataset.events(spark, data_dir)).similar_pairs()


def script_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster long, near-duplicate sessions into families, one per likely bot."""
    return ScriptSimilarityIndex(dataset.events(spark, data_dir)).families()
