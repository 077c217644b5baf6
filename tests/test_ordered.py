"""Compare window functions over chunked groups with a Python loop over each full group."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from dwelltrace.plans import ordered, skew
from dwelltrace.plans.ordered import OrderedGroups
from tests.support import physical_plan, rows_of, settings


def _rows() -> list[tuple]:
    """Generate small groups and two hot keys, one with a constant timestamp and long null runs."""
    rng = random.Random(3)
    rows = []
    for seq in rng.sample(range(-600, 600), 900):
        key = rng.choice(["hot", "stuck", f"cold{rng.randrange(40)}"])
        note = f"n{seq}" if rng.random() < (0.01 if key == "stuck" else 0.5) else None
        timestamp = 0 if key == "stuck" else rng.randrange(50)
        rows.append((key, timestamp, seq, rng.randint(-9, 9), note))
    return rows


def _frame(spark):
    return spark.createDataFrame(
        _rows(), "key STRING, at INT, seq LONG, value LONG, note STRING"
    )


def _compute_expected_rows(group_key, sort_key) -> list[tuple]:
    expected = []
    sorted_rows = sorted(_rows(), key=lambda row: (group_key(row), sort_key(row)))
    for _, group in itertools.groupby(sorted_rows, group_key):
        _, _, seqs, values, notes = zip(*group)
        for i, seq in enumerate(seqs):
            prefix = values[: i + 1]
            prev_note = next(filter(None, reversed(notes[:i])), None)
            next_note = next(filter(None, notes[i + 1 :]), None)
            running_aggs = (
                i + 1,
                sum(prefix),
                min(prefix),
                max(prefix),
                max(values[:i], default=None),
            )
            expected.append(
                (seq, prev_note, next_note, *running_aggs, sum(values), max(values))
            )
    return sorted(expected)


def _compute_spark_rows(groups: OrderedGroups) -> list[tuple]:
    measures = {
        "before": ordered.lag_non_null("note"),
        "after": ordered.lead_non_null("note"),
        "place": ordered.row_number(),
        "sum": ordered.running_sum("value"),
        "min": ordered.running_min("value"),
        "max": ordered.running_max("value"),
        "earlier_max": ordered.earlier_max("value"),
        "group_sum": ordered.group_sum("value"),
        "group_max": ordered.group_max("value"),
    }
    return rows_of(groups.add(**measures).rows, "seq", *measures)


def test_unchunked_groups(spark):
    groups = OrderedGroups.of(_frame(spark), ["key"], ["at", "seq"])
    assert _compute_spark_rows(groups) == _compute_expected_rows(
        lambda row: row[0], lambda row: row[1:3]
    )


def test_groups_chunked_at_sampled_boundaries(spark, as_if_huge):
    groups = OrderedGroups.of(_frame(spark), ["key"], ["at", "seq"])
    assert _compute_spark_rows(groups) == _compute_expected_rows(
        lambda row: row[0], lambda row: row[1:3]
    )


@pytest.mark.parametrize("largest_group", [None, 3, 900])
def test_lag_and_next_row_number_cross_chunk_boundaries(
    spark, as_if_huge, largest_group
):
    expected = []
    for _, group in itertools.groupby(sorted(_rows()), lambda row: row[0]):
        _, _, seqs, values, notes = zip(*group)
        non_null_row_numbers = [
            row_number for row_number, note in enumerate(notes, start=1) if note
        ]
        for row_number, (seq, prev_value) in enumerate(
            zip(seqs, (None, *values)), start=1
        ):
            expected.append(
                (
                    seq,
                    prev_value,
                    next((n for n in non_null_row_numbers if n > row_number), None),
                )
            )

    groups = OrderedGroups.of(
        _frame(spark),
        ["key"],
        ["at", "seq"],
        lags={"before": "value"},
        largest_group=largest_group,
    ).add(next_noted=ordered.next_row_number(F.col("note").isNotNull()))
    assert rows_of(groups.rows, "seq", "before", "next_noted") == sorted(expected)
    assert ("_chunk" in physical_plan(groups.rows)) == (largest_group != 3)


@pytest.mark.parametrize("by", [["key"], []])
def test_groups_chunked_by_range(spark, by):
    groups = OrderedGroups.of_distinct(_frame(spark), by, "seq", width=37)
    assert _compute_spark_rows(groups) == _compute_expected_rows(
        lambda row: row[: len(by)], lambda row: row[2]
    )


def test_measures_added_after_filter_use_only_remaining_rows(spark, as_if_huge):
    filtered_groups = (
        OrderedGroups.of(_frame(spark), ["key"], ["at", "seq"])
        .add(place=ordered.row_number())
        .where(F.col("place") % 100 == 1)
        .add(kept_no=ordered.row_number(), next_place=ordered.lead_non_null("place"))
    )
    first_rows_df = filtered_groups.rows.where("key = 'stuck' AND place < 200")
    assert rows_of(first_rows_df, "kept_no", "place", "next_place") == [
        (1, 1, 101),
        (2, 101, 201),
    ]


def test_hot_key_with_constant_timestamp_is_balanced_across_partitions(spark):
    key_expr = "if(id % 3 = 0, -1, id div 10) AS key"
    df = spark.range(60_000).selectExpr(key_expr, "id % 1 AS at", "id")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        skew.MIN_CHUNK_ROWS_SETTING: "100",
    }
    with settings(spark, shuffle_conf):
        numbered = OrderedGroups.of(df, ["key"], ["at", "id"]).add(
            place=ordered.row_number()
        )
        partition_stats_df = numbered.rows.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("place")
        )
        _, partition_sizes, max_row_numbers = zip(*partition_stats_df.collect())
    assert max(max_row_numbers) == 20_000
    assert max(partition_sizes) < 2 * 60_000 / 24
