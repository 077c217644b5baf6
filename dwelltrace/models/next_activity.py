"""Next-activity prediction with a smoothed second-order Markov model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.operators.segments import linked_segments
from dwelltrace.plans.ordered import running_min
from dwelltrace.plans.scratch import materialize
from dwelltrace.plans.skew import Lookup, salted_join, with_group_totals
from dwelltrace.rules import DEFAULT_RULES

# Pseudo-count given to the first-order model when it smooths the second-order counts.
_PRIOR_WEIGHT = 50
# Predictions for an activity with no outgoing transition in the training data. The second is
# used when the current activity equals the first.
_FALLBACK_PREDICTIONS = (DEFAULT_RULES.end_activity, "view")
_CONTEXT_COLUMNS = ("is_first", "activity_before", "activity_type")


def predict_next_activities(events: DataFrame, train_until_ms: int) -> DataFrame:
    """Train on sessions that start before `train_until_ms` and predict on the remaining sessions.

    Returns each held-out segment that has a successor, with `actual_next`, `predicted_next` and
    the model's `probability` for its prediction.
    """
    transitions = materialize(
        linked_segments(events, session_start_ms=running_min("ts_ms"))
        .dropna(subset="next_activity")
        .select(
            "session_id",
            "segment_no",
            F.col("previous_activity").isNull().alias("is_first"),
            F.coalesce("previous_activity", F.lit("")).alias("activity_before"),
            "activity_type",
            "next_activity",
            (F.col("session_start_ms") < train_until_ms).alias("is_training"),
        ),
        columnar=True,
    )
    by_activity, by_context = _fit_transition_model(transitions.where("is_training"))
    holdout = transitions.where(~F.col("is_training"))
    holdout = by_activity.attach(by_context.attach(holdout, "left"), "left")

    primary, secondary = _FALLBACK_PREDICTIONS
    fallback = F.when(F.col("activity_type") == primary, secondary).otherwise(primary)
    return holdout.select(
        "session_id",
        "segment_no",
        "activity_type",
        F.col("next_activity").alias("actual_next"),
        F.coalesce("context_guess", "usual_guess", fallback).alias("predicted_next"),
        F.coalesce("context_chance", "usual_chance", F.lit(0.0)).alias("probability"),
    )


def _fit_transition_model(transitions: DataFrame) -> tuple[Lookup, Lookup]:
    """Return lookups of the most likely next activity, by activity and by two-step context.

    A context is included only if its best smoothed count is at least the pseudo-count of the
    first-order prediction.
    """
    counts = materialize(
        transitions.groupBy(*_CONTEXT_COLUMNS, "next_activity").count()
    )
    pairs = counts.groupBy("activity_type", "next_activity").agg(
        F.sum("count").alias("moves")
    )
    priors = with_group_totals(pairs, ["activity_type"], total=F.sum("moves")).select(
        "activity_type",
        "next_activity",
        (F.col("moves") / F.col("total")).alias("share"),
    )
    best = F.min(F.struct((-F.col("share")).alias("rank"), "next_activity"))
    activity_predictions = priors.groupBy("activity_type").agg(
        best["next_activity"].alias("usual_guess"), F.max("share").alias("usual_chance")
    )
    by_activity = Lookup(activity_predictions, "activity_type")

    smoothed_count = F.col("count") + _PRIOR_WEIGHT * F.col("share")
    best = F.min(F.struct((-smoothed_count).alias("rank"), "next_activity"))
    context_predictions = (
        salted_join(counts, priors, ["activity_type", "next_activity"])
        .groupBy(*_CONTEXT_COLUMNS)
        .agg(
            best["next_activity"].alias("context_guess"),
            F.max(smoothed_count).alias("evidence"),
            (F.max(smoothed_count) / (F.sum("count") + _PRIOR_WEIGHT)).alias(
                "context_chance"
            ),
        )
    )
    supported_contexts = by_activity.attach(context_predictions).where(
        F.col("evidence") >= _PRIOR_WEIGHT * F.col("usual_chance")
    )
    by_context = supported_contexts.select(
        *_CONTEXT_COLUMNS, "context_guess", "context_chance"
    )
    return by_activity, Lookup(by_context, *_CONTEXT_COLUMNS)
