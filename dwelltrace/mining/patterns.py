"""Frequent pattern mining over sessions: sequential patterns and association rules."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.operators.segments import linked_segments, is_segment_start
from dwelltrace.plans.ordered import group_count
from dwelltrace.plans.scratch import materialize
from dwelltrace.plans.skew import Lookup, salted_join
from dwelltrace.session import get_parallel_task_count

_MAX_PATTERN_LENGTH = 4


def mine_frequent_sequences(
    events: DataFrame, min_support: float = 0.02, long_session: int = 1_000
) -> DataFrame:
    """Mine frequent sequential patterns of two to four activities, not necessarily adjacent.

    No session is sampled or truncated. Sessions with over `long_session` segments are first pruned
    losslessly to a size that depends on the number of frequent activities, not on session length.
    """
    steps = materialize(
        linked_segments(
            events, session_segments=group_count(is_segment_start())
        ).select(
            "session_id",
            "segment_no",
            "activity_type",
            (F.col("session_segments") > long_session).alias("is_long"),
        ),
        columnar=True,
    )
    total_sessions = steps.where(F.col("segment_no") == 1).count()
    min_sessions = _min_support_count(total_sessions, min_support)
    frequent_items = _find_frequent_activities(steps, min_sessions)
    steps = _encode_as_items(steps, frequent_items)

    sorted_steps = F.sort_array(F.collect_list(F.struct("segment_no", "item")))
    sequences = (
        steps.where(~F.col("is_long"))
        .drop("is_long")
        .unionByName(_prune_redundant_steps(steps.where("is_long")))
        .groupBy("session_id")
        .agg(sorted_steps["item"].alias("items"))
    )
    patterns = _mine_frequent_subsequences(
        sequences, frequent_items, min_sessions, _MAX_PATTERN_LENGTH
    )
    return patterns.where(F.size("pattern") > 1).select(
        *(
            F.get("pattern", index).alias(f"step_{index + 1}")
            for index in range(_MAX_PATTERN_LENGTH)
        ),
        F.size("pattern").cast("long").alias("pattern_length"),
        "session_count",
        (F.col("session_count") / total_sessions).alias("support"),
    )


def _prune_redundant_steps(steps: DataFrame) -> DataFrame:
    """Drop redundant steps from each session, preserving every pattern of up to four steps.

    Any subsequence a, b, c, d can be matched using the first a, the first b after it, the last d
    and the last c before it. The first and last occurrences of a session's n activities
    (`landmarks`) split it into fewer than 2n intervals. Each of those four steps is either a
    landmark or the first or last occurrence of its activity within an interval.
    """
    bound_aggs = [F.min("segment_no").alias("first"), F.max("segment_no").alias("last")]
    landmarks = (
        steps.groupBy("session_id", "item")
        .agg(*bound_aggs)
        .groupBy("session_id")
        .agg(F.flatten(F.collect_list(F.array("first", "last"))).alias("landmarks"))
    )
    interval_index = F.size(
        F.filter("landmarks", lambda landmark: landmark < F.col("segment_no"))
    )
    return (
        salted_join(steps, landmarks, ["session_id"])
        .groupBy(
            "session_id",
            "item",
            interval_index,
            F.array_contains("landmarks", F.col("segment_no")),
        )
        .agg(*bound_aggs)
        .select(
            "session_id",
            "item",
            F.explode(F.array_distinct(F.array("first", "last"))).alias("segment_no"),
        )
    )


def mine_association_rules(
    events: DataFrame, min_support: float = 0.01, min_confidence: float = 0.5
) -> DataFrame:
    """Mine association rules with one or two antecedents, treating each session as a basket."""
    session_activities = materialize(
        events.select("session_id", "activity_type").distinct(), columnar=True
    )
    total_sessions = session_activities.select("session_id").distinct().count()
    min_sessions = _min_support_count(total_sessions, min_support)
    frequent_items = _find_frequent_activities(session_activities, min_sessions)
    baskets = (
        _encode_as_items(session_activities, frequent_items)
        .groupBy("session_id")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    # Baskets are sorted, so their frequent subsequences are exactly the frequent itemsets.
    itemsets = _mine_frequent_subsequences(
        baskets, frequent_items, min_sessions, max_length=3
    ).withColumn("pattern", F.sort_array("pattern"))

    consequent_counts = itemsets.where(F.size("pattern") == 1).select(
        F.get("pattern", 0).alias("consequent"),
        F.col("session_count").alias("with_consequent"),
    )
    confidence = F.col("session_count") / F.col("with_antecedents")
    return (
        itemsets.withColumn("consequent", F.explode("pattern"))
        .withColumn("antecedents", F.array_remove("pattern", F.col("consequent")))
        .join(itemsets.toDF("antecedents", "with_antecedents"), "antecedents")
        .where(confidence >= min_confidence)
        .join(consequent_counts, "consequent")
        .select(
            F.get("antecedents", 0).alias("antecedent_1"),
            F.get("antecedents", 1).alias("antecedent_2"),
            "consequent",
            "session_count",
            confidence.alias("confidence"),
            (confidence * total_sessions / F.col("with_consequent")).alias("lift"),
        )
    )


def _min_support_count(total_sessions: int, min_support: float) -> int:
    """Convert `min_support` to a minimum session count, avoiding floating-point error."""
    return max(1, math.ceil(Fraction(str(min_support)) * total_sessions))


def _find_frequent_activities(steps: DataFrame, min_sessions: int) -> DataFrame:
    """Return activities found in at least `min_sessions` sessions, each with a unique `item` ID."""
    return materialize(
        steps.groupBy("activity_type")
        .agg(F.count_distinct("session_id").alias("session_count"))
        .where(F.col("session_count") >= min_sessions)
        .withColumn("item", F.monotonically_increasing_id())
    )


def _encode_as_items(steps: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Keep steps with a frequent activity and replace `activity_type` with its `item` ID."""
    item_lookup = Lookup(
        frequent_items.select("activity_type", "item"), "activity_type"
    )
    return item_lookup.attach(steps).drop("activity_type")


def _mine_frequent_subsequences(
    sequences: DataFrame, frequent_items: DataFrame, min_sessions: int, max_length: int
) -> DataFrame:
    """Return each frequent subsequence of `items` as an activity `pattern` with its session count.

    Patterns grow one item at a time, as in PrefixSpan (Pei et al., 2001): each sequence is
    projected to the suffix after its earliest match of a frequent prefix. Identical sequences are
    deduplicated first, and each iteration shuffles only one partial count per task and pattern.
    """
    projected = materialize(
        sequences.groupBy(F.col("items").alias("rest"))
        .agg(F.count("*").alias("sessions"))
        .repartition(get_parallel_task_count(sequences.sparkSession))
    )
    counts_by_length, step_cols = [], []
    for length in range(1, max_length + 1):
        step_col = f"step_{length}"
        step_cols.append(step_col)
        projected = projected.withColumn(step_col, F.explode(F.array_distinct("rest")))
        if length == 1:
            counts = frequent_items.withColumnRenamed("item", step_col)
        else:
            counts = projected.groupBy(*step_cols).agg(
                F.sum("sessions").alias("session_count")
            )
            pattern_lookup = Lookup(
                counts.where(F.col("session_count") >= min_sessions), *step_cols
            )
            counts = pattern_lookup.rows
            if length < max_length:
                projected = pattern_lookup.attach(projected, "left_semi")
        suffix_start = F.array_position("rest", F.col(step_col)).cast("int") + 1
        projected = projected.withColumn(
            "rest", F.slice("rest", suffix_start, F.size("rest"))
        )
        counts_by_length.append(
            counts.select(F.array(*step_cols).alias("items"), "session_count")
        )

    item_names = frequent_items.select("item", "activity_type")
    sorted_steps = F.sort_array(F.collect_list(F.struct("index", "activity_type")))
    return materialize(
        reduce(DataFrame.union, counts_by_length)
        .select("*", F.posexplode("items").alias("index", "item"))
        .join(item_names, "item")
        .groupBy("items", "session_count")
        .agg(sorted_steps["activity_type"].alias("pattern"))
        .select("pattern", "session_count")
    )
