"""Session classifiers for purchase prediction and bot detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.models.training import most_common_activities, with_probability
from dwelltrace.operators.segments import group_events_by_session, with_previous_event
from dwelltrace.plans.ordered import row_number
from dwelltrace.plans.scratch import materialize
from dwelltrace.rules import DEFAULT_RULES

# Common activities get a dedicated feature slot; all others are hashed into the remaining slots.
_NUM_DEDICATED_SLOTS = 20
_NUM_FEATURE_SLOTS = 32


def predict_purchase_scores(
    events: DataFrame,
    train_until_ms: int,
    prefix_length: int = 5,
    goal: str = "purchase",
) -> DataFrame:
    """Predict the probability that a session reaches `goal` from its first `prefix_length` events.

    Sessions that are shorter than the prefix or reach the goal within it are excluded. Those that
    start before `train_until_ms` form the training set; the rest are returned with `purchased`
    and `score`.
    """
    in_prefix = F.col("place") <= prefix_length
    is_goal = F.col("activity_type") == goal
    event = F.struct(
        "place", "activity_type", "ts_ms", F.col("user_id").isNull().alias("no_user")
    )
    sessions = materialize(
        group_events_by_session(events)
        .add(place=row_number())
        .rows.where(in_prefix | is_goal)
        .groupBy("session_id")
        .agg(
            F.sort_array(F.collect_list(F.when(in_prefix, event))).alias("opening"),
            F.bool_or(is_goal).alias("purchased"),
            (F.min("ts_ms") < train_until_ms).alias("is_training"),
        )
        .where(
            (F.size("opening") == prefix_length)
            & ~F.array_contains("opening.activity_type", goal)
        )
        .selectExpr(
            "* EXCEPT (opening)",
            "opening.activity_type AS activities",
            "opening.ts_ms AS times",
            "opening.no_user",
        )
    )

    activities = F.col("activities")
    timestamps = F.col("times")
    features = [
        F.log1p(timestamps[index] - timestamps[index - 1])
        for index in range(1, prefix_length)
    ]
    features += [F.array_min("no_user"), F.array_max("no_user")]
    train_activities = sessions.where("is_training").select(
        F.explode(activities).alias("activity_type")
    )
    top_activities = most_common_activities(train_activities, _NUM_DEDICATED_SLOTS)
    slots = F.col("slots")
    sessions = sessions.withColumn(
        "slots", F.transform(activities, lambda a: _feature_index(a, top_activities))
    )
    for slot in range(_NUM_FEATURE_SLOTS):
        features += [
            F.array_contains(slots, slot),
            prefix_length - F.size(F.array_remove(slots, slot)),
            slots[prefix_length - 1] == slot,
        ]
    label = F.when(F.col("is_training"), F.col("purchased"))
    scored = with_probability(sessions, "score", features, label)
    return scored.where(~F.col("is_training")).select(
        "session_id", "purchased", "score"
    )


def predict_bot_scores(
    events: DataFrame, labels: DataFrame, train_until_ms: int
) -> DataFrame:
    """Predict each session's bot probability from its event timing and activity distribution.

    Only labelled sessions that start before `train_until_ms` are used for training. `data_split`
    marks each session as 'train', 'test' or 'unlabelled'.
    """
    slot = _feature_index(
        F.col("activity_type"), most_common_activities(events, _NUM_DEDICATED_SLOTS)
    )
    feature_aggs = _behaviour_feature_aggs()
    data_split = (
        F.when(F.col("is_bot").isNull(), "unlabelled")
        .when(F.col("start_ms") < train_until_ms, "train")
        .otherwise("test")
    )
    sessions = materialize(
        with_previous_event(events)
        .rows.withColumn("slot", slot)
        .groupBy("session_id")
        .agg(F.min("ts_ms").alias("start_ms"), F.array(*feature_aggs).alias("traits"))
        .join(labels, "session_id", "left")
        .withColumn("data_split", data_split)
    )
    features = [F.col("traits")[index] for index in range(len(feature_aggs))]
    label = F.when(F.col("data_split") == "train", F.col("is_bot"))
    return with_probability(sessions, "bot_score", features, label).select(
        "session_id",
        "is_bot",
        "data_split",
        "bot_score",
        (F.col("bot_score") >= 0.5).alias("predicted_bot"),
    )


def _feature_index(activity: Column, top_activities: list[str]) -> Column:
    dedicated_slot = (
        F.array_position(F.lit(top_activities).cast("array<string>"), activity) - 1
    )
    hashed_slot = len(top_activities) + F.pmod(
        F.xxhash64(activity), F.lit(_NUM_FEATURE_SLOTS - len(top_activities))
    )
    return (
        F.when(dedicated_slot >= 0, dedicated_slot).otherwise(hashed_slot).cast("int")
    )


def _behaviour_feature_aggs() -> list[Column]:
    """Return per-session feature aggregates. Bots have more regular event timing than humans."""
    gap_ms = F.col("ts_ms") - F.col("previous_ms")
    exceeds_timeout = gap_ms > DEFAULT_RULES.timeout_ms
    log_gap = F.when((gap_ms > 0) & ~exceeds_timeout, F.log(gap_ms))
    log_gap_stddev = F.stddev_samp(log_gap)
    has_enough_gaps = F.count(log_gap) >= 3

    def event_fraction(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    return [
        F.log(F.count("*")),
        (F.count(log_gap) > 0).cast("double"),
        F.avg(log_gap),
        has_enough_gaps.cast("double"),
        F.when(has_enough_gaps, log_gap_stddev),
        F.when(has_enough_gaps, F.log(log_gap_stddev + 0.05)),
        F.when(has_enough_gaps, log_gap_stddev * F.log(F.count(log_gap))),
        event_fraction(exceeds_timeout),
        event_fraction(gap_ms == 0),
        event_fraction(F.col("activity_type") == F.col("previous_activity")),
        *(event_fraction(F.col("slot") == slot) for slot in range(_NUM_FEATURE_SLOTS)),
    ]
