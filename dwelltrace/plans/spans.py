"""Interval operations on spans: gaps-and-islands grouping, overlap counts and overlap joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import saturating_add
from dwelltrace.plans.ordered import (
    OrderedGroups,
    earlier_max,
    running_count,
    running_sum,
)
from dwelltrace.plans.ranges import explode_range
from dwelltrace.plans.scratch import materialize


def chain_spans(
    spans: DataFrame,
    key: str,
    gap_ms: int,
    tiebreakers: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add `chain_no`, which groups a key's consecutive spans that are at most `gap_ms` apart.

    `tiebreakers` are the columns that order a key's spans with the same start. `largest_group` is
    an upper bound on the number of spans per key, if known.
    """
    is_within_gap = saturating_add("start_ms", -gap_ms) <= F.col("_reach_ms")
    return (
        OrderedGroups.of(
            spans, [key], ["start_ms", *tiebreakers], largest_group=largest_group
        )
        .add(_reach_ms=earlier_max("end_ms"))
        .add(chain_no=running_count(~is_within_gap.eqNullSafe(True)))
        .rows.drop("_reach_ms")
    )


def find_overlapping_spans(
    spans: DataFrame,
    key: str,
    span_id: str,
    start: str = "start_ms",
    end: str = "end_ms",
) -> DataFrame:
    """Return each pair of a key's spans with a positive overlap, as `earlier` and `later`.

    Once a key's spans are numbered by start, the later spans that overlap a given span form a
    contiguous range: those that start before it ends. Only overlapping pairs are generated, so
    the cost scales with the output size rather than quadratically with the group size.
    """
    span = F.struct(span_id, start, end)
    numbered = materialize(count_overlaps(spans, key, span_id, start, end))
    earlier = explode_range(
        numbered, "partner", F.col("number") + 1, F.col("last_partner")
    )
    later = numbered.select(key, F.col("number").alias("partner"), span.alias("later"))
    return earlier.join(later, [key, "partner"]).select(
        key, span.alias("earlier"), "later"
    )


def count_overlaps(
    spans: DataFrame,
    key: str,
    span_id: str,
    start: str = "start_ms",
    end: str = "end_ms",
) -> DataFrame:
    """Return the spans that overlap others with the same key, with the count in `partners`.

    A single sweep-line pass over the endpoints counts the spans that start before each span ends,
    minus those that end before it starts. It also adds `number`, the span's rank by start, and
    `last_partner`, the rank of the last span that starts before it ends.
    """
    endpoint_cols = F.posexplode(F.array(end, start)).alias("_is_start", "_at")
    endpoints = spans.where(F.col(end) > F.col(start)).select(
        key, span_id, start, end, endpoint_cols
    )
    return (
        OrderedGroups.of(endpoints, [key], ["_at", "_is_start", span_id])
        .add(
            started=running_sum("_is_start"), ended=running_sum(1 - F.col("_is_start"))
        )
        .rows.groupBy(key, span_id, start, end)
        .agg(
            F.min("started").alias("number"),
            F.max("started").alias("last_partner"),
            (F.max("started") - F.min("ended") - 1).alias("partners"),
        )
        .where(F.col("partners") > 0)
    )
