"""Journey reports: top paths, conversion funnels and conversion attribution."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.operators.segments import EVENT_ORDER, linked_segments, is_segment_start
from dwelltrace.plans.ordered import group_sum, running_count
from dwelltrace.plans.ranking import exact_percentiles, select_top_n
from dwelltrace.plans.scratch import materialize
from dwelltrace.plans.skew import Lookup, salted_join, with_group_totals

_SEPARATOR = " > "


def get_top_journeys(
    events: DataFrame, count: int = 100, long_text: int = 100_000
) -> DataFrame:
    """Return the `count` most common journeys (a session's activities joined into one string).

    A journey longer than `long_text` characters is built only if enough sessions share its exact
    length for it to rank in the top `count`. This keeps the result exact without building strings
    for very large sessions only to discard them.
    """
    text_length = group_sum(
        F.when(is_segment_start(), F.length("activity_type") + len(_SEPARATOR))
    )
    is_short = F.col("text_length") <= long_text
    sessions = materialize(
        linked_segments(events, text_length=text_length)
        .groupBy("session_id", "text_length")
        .agg(*_journey_and_duration_aggs(is_short))
    )
    top_journeys = materialize(_aggregate_top_journeys(sessions.where(is_short), count))
    journey_count, min_session_count = top_journeys.agg(
        F.count("*"), F.min("session_count")
    ).first()

    long_sessions = sessions.where(~is_short).select("session_id", "text_length")
    if not long_sessions.isEmpty():
        candidates = with_group_totals(
            long_sessions, ["text_length"], equals=F.count("*")
        ).where(F.col("equals") >= (min_session_count if journey_count == count else 1))
        candidate_events = Lookup(candidates.select("session_id"), "session_id").attach(
            events
        )
        long_journeys = (
            linked_segments(candidate_events)
            .groupBy("session_id")
            .agg(*_journey_and_duration_aggs(F.lit(True)))
        )
        top_journeys = top_journeys.unionByName(
            _aggregate_top_journeys(long_journeys, count)
        )

    return select_top_n(
        top_journeys, count, [-F.col("session_count"), "journey"]
    ).select(
        "rank_no",
        "journey",
        "session_count",
        (F.col("session_count") / sessions.agg(F.count("*")).scalar()).alias(
            "session_share"
        ),
        "mean_duration_ms",
    )


def _journey_and_duration_aggs(should_collect: Column) -> tuple[Column, Column]:
    steps = F.sort_array(
        F.collect_list(F.when(should_collect, F.struct("segment_no", "activity_type")))
    )
    journey = F.array_join(steps["activity_type"], _SEPARATOR)
    return journey.alias("journey"), F.sum("length_ms").alias("duration_ms")


def _aggregate_top_journeys(sessions: DataFrame, count: int) -> DataFrame:
    return (
        sessions.groupBy("journey")
        .agg(
            F.count("*").alias("session_count"),
            F.avg("duration_ms").alias("mean_duration_ms"),
        )
        .orderBy(F.desc("session_count"), "journey")
        .limit(count)
    )


def compute_funnel(
    events: DataFrame,
    steps: Sequence[str] = ("view", "add_to_cart", "checkout", "purchase"),
) -> DataFrame:
    """Compute the session count, conversion rate and median time to convert per funnel step.

    A session reaches a step at its first matching event after the previous step; other events may
    occur in between. Each step joins only that activity's events to one row per remaining session.
    """
    sort_key = F.struct(*EVENT_ORDER)
    events = events.select("session_id", "activity_type", *EVENT_ORDER)
    later_step_events = materialize(
        events.where(F.col("activity_type").isin(list(steps[1:])))
    )
    step_dfs: list[DataFrame] = []
    for step_no, activity in enumerate(steps, start=1):
        candidates = (later_step_events if step_dfs else events).where(
            F.col("activity_type") == activity
        )
        step_ms = F.lit(None).cast("long")
        if step_dfs:
            previous_step = step_dfs[-1].select(
                "session_id", F.col("at").alias("before")
            )
            candidates = salted_join(candidates, previous_step, ["session_id"]).where(
                sort_key > F.col("before")
            )
            step_ms = F.min(F.col("ts_ms") - F.col("before.ts_ms"))
        first_matches = candidates.groupBy("session_id").agg(
            F.min(sort_key).alias("at"), step_ms.alias("step_ms")
        )
        step_dfs.append(
            materialize(first_matches).withColumn(
                "step_no", F.lit(step_no).cast("long")
            )
        )

    completed_steps = reduce(DataFrame.unionByName, step_dfs)
    step_counts = [
        F.count_if(F.col("step_no") == step_no) for step_no in range(len(steps) + 1)
    ]
    step_structs = [
        F.struct(
            F.lit(step_no).cast("long").alias("step_no"),
            F.lit(activity).alias("activity_type"),
            step_counts[step_no].alias("session_count"),
            F.try_divide(step_counts[step_no], step_counts[step_no - 1]).alias(
                "step_rate"
            ),
        )
        for step_no, activity in enumerate(steps, start=1)
    ]
    medians = exact_percentiles(completed_steps, ["step_no"], "step_ms", p50_step_ms=50)
    totals = completed_steps.agg(F.array(*step_structs).alias("rows")).select(
        F.inline("rows")
    )
    return totals.join(medians, "step_no", "left")


def attribute_conversions(events: DataFrame, goal: str = "purchase") -> DataFrame:
    """Attribute each `goal` segment to the segments since the previous goal, summed by activity.

    `first_touch` and `last_touch` assign all credit to one segment; `time_credit` splits it in
    proportion to time spent, or equally if the path has zero duration.
    """
    is_goal = F.col("activity_type") == goal
    is_first_touch = F.coalesce("previous_activity", F.lit(goal)) == goal
    touchpoints = (
        linked_segments(events, goals_before=running_count(is_goal))
        .where(~is_goal)
        .groupBy("session_id", "goals_before", "activity_type")
        .agg(
            F.count("*").alias("touches"),
            F.sum("length_ms").alias("spent_ms"),
            F.count_if(is_first_touch).alias("first"),
            F.count_if(F.col("next_activity") == goal).alias("last"),
        )
    )
    paths = with_group_totals(
        touchpoints,
        ["session_id", "goals_before"],
        path_touches=F.sum("touches"),
        path_ms=F.sum("spent_ms"),
        converts=F.sum("last") > 0,
    )
    credit = F.coalesce(
        F.try_divide("spent_ms", "path_ms"), F.try_divide("touches", "path_touches")
    )
    return (
        paths.where("converts")
        .groupBy("activity_type")
        .agg(
            F.sum("touches").alias("touch_count"),
            F.sum("first").alias("first_touch"),
            F.sum("last").alias("last_touch"),
            F.sum(credit).alias("time_credit"),
        )
    )
