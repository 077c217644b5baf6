"""Compare the skew-safe plan utilities with brute-force references."""

from __future__ import annotations

import itertools
import math
import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwelltrace.plans import skew
from dwelltrace.plans.components import connected_components
from dwelltrace.plans.concurrency import run_concurrently
from dwelltrace.plans.linear import solve_fixed_point
from dwelltrace.plans.ranges import explode_range
from dwelltrace.plans.ranking import exact_percentiles, select_top_n
from dwelltrace.plans.scratch import get_shared_folder
from dwelltrace.plans.spans import chain_spans, find_overlapping_spans
from tests.support import physical_plan, rows_of, settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, as_if_huge, how):
    df = spark.range(900).selectExpr("if(id % 4 < 2, id % 4, id) AS key", "id")
    lookup_df = spark.range(0, 900, 2).selectExpr(
        "id AS key", "explode(array('x', 'y')) AS label"
    )
    salted_df = skew.salted_join(df, lookup_df, ["key"], how)
    assert "_salt" in physical_plan(salted_df)
    assert rows_of(salted_df) == rows_of(df.join(lookup_df, "key", how))


def test_lookup_is_broadcast_only_within_the_size_limit(spark):
    df = spark.range(100)
    names_df = spark.range(10).withColumn("name", F.lit("x" * 1_000))
    for max_bytes, is_broadcast in (("20000", True), ("5000", False)):
        conf = {skew.MAX_BROADCAST_BYTES_SETTING: max_bytes}
        with settings(spark, {**conf, "spark.sql.autoBroadcastJoinThreshold": "-1"}):
            joined_df = skew.Lookup(names_df, "id").attach(df)
            assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
            assert joined_df.count() == 10


def test_broadcast_size_limit_counts_only_required_columns(spark):
    df = spark.range(100)
    lookup = skew.Lookup(
        spark.range(10).selectExpr("id", "sequence(1, 100) AS numbers"), "id"
    )
    conf = {skew.MAX_BROADCAST_BYTES_SETTING: "5000"}
    with settings(spark, {**conf, "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in physical_plan(lookup.attach(df))
        assert "Broadcast" in physical_plan(lookup.attach(df, "left_anti"))
        assert "Broadcast" in physical_plan(lookup.select(F.size("numbers")).attach(df))


def test_explode_range_emits_all_values_and_drops_empty_ranges(spark):
    ranges_df = spark.createDataFrame(
        [(-2, 9_000), (5, 5), (7, 6)], "low LONG, high LONG"
    )
    actual = rows_of(
        explode_range(ranges_df, "n", F.col("low"), F.col("high")), "low", "n"
    )
    assert actual == [*((-2, n) for n in range(-2, 9_001)), (5, 5)]


def test_percentiles_use_nearest_rank_method(spark):
    rng = random.Random(5)
    groups = {
        n: sorted(rng.randint(-9, 9) ** 7 for _ in range(n))
        for n in (1, 2, 20, 100, 301)
    }
    rows = [(n, value) for n, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame(rows, "n INT, value LONG")
    assert rows_of(exact_percentiles(df, ["n"], "value", a=7, b=50, c=95, d=100)) == [
        (n, *(values[math.ceil(p * n / 100) - 1] for p in (7, 50, 95, 100)))
        for n, values in groups.items()
    ]


def test_ranking_orders_text_by_code_point(spark):
    rows = [(1, "\U0001f44d"), (1, "ｅ"), (2, "z"), (0, "a")]
    df = spark.createDataFrame(rows, "n INT, t STRING")
    ranked_df = select_top_n(df, 3, [-F.col("n"), "t"])
    assert rows_of(ranked_df) == [(1, 2, "z"), (2, 1, "ｅ"), (3, 1, "\U0001f44d")]


def _spans(spark, rows):
    return spark.createDataFrame(rows, "key INT, id INT, start_ms LONG, end_ms LONG")


def test_overlapping_spans_match_brute_force(spark, as_if_huge):
    rng = random.Random(2)
    starts = [rng.randrange(200) for _ in range(300)]
    rows = [
        (i % 5 // 4, i, start, start + rng.choice([0, 1, 2, 5, 150]))
        for i, start in enumerate(starts)
    ]
    pairs_df = find_overlapping_spans(_spans(spark, rows), "key", "id")
    assert sorted(map(sorted, rows_of(pairs_df, "earlier.id", "later.id"))) == [
        [a[1], b[1]]
        for a, b in itertools.combinations(rows, 2)
        if a[0] == b[0] and min(a[3], b[3]) > max(a[2], b[2])
    ]


def test_chain_spans_measures_gap_from_running_max_end(spark):
    rows = [
        (0, 1, 0, 100),
        (0, 2, 5, 6),
        (0, 3, 110, 110),
        (0, 4, 121, 130),
        (1, 5, 125, 125),
    ]
    chained_df = chain_spans(_spans(spark, rows), "key", gap_ms=10)
    assert rows_of(chained_df, "id", "chain_no") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 1),
    ]


def test_connected_components_of_path_and_star_graphs(spark, as_if_huge):
    path_nodes = random.Random(4).sample([f"c{n}" for n in range(60)], 60)
    leaf_nodes = [f"s{n}" for n in range(150)]
    edges = [
        *itertools.pairwise(path_nodes),
        *(("zhub", leaf) for leaf in leaf_nodes),
        ("alone", "alone"),
    ]
    edges_df = spark.createDataFrame(edges, "a STRING, b STRING")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        components = dict(rows_of(connected_components(edges_df, "a", "b")))
    assert components == dict.fromkeys(path_nodes, "c0") | dict.fromkeys(
        [*leaf_nodes, "zhub"], "s0"
    )


def _system(spark, weights, constants):
    equations = [(0, node, float(value), -node) for node, value in enumerate(constants)]
    edges = [
        (0, int(a), int(b), float(weights[a, b])) for a, b in zip(*weights.nonzero())
    ]
    return (
        spark.createDataFrame(
            equations, "system INT, node INT, constant DOUBLE, traffic INT"
        ),
        spark.createDataFrame(
            edges, "system INT, node INT, neighbour INT, weight DOUBLE"
        ),
    )


@pytest.mark.parametrize("block_size", [100, 8])
def test_fixed_point_matches_direct_solution(spark, block_size):
    rng = np.random.default_rng(0)
    weights = rng.random((20, 20)) * (rng.random((20, 20)) < 0.4) * 0.01
    weights[:8, :8] *= 30
    weights[17:, :17] = 0
    constants = np.r_[1.0, rng.random(9), np.zeros(10)]

    solution_df = solve_fixed_point(*_system(spark, weights, constants), block_size)
    values = [value for _, value in rows_of(solution_df, "node", "value")]
    assert values == pytest.approx(
        np.linalg.solve(np.eye(20) - weights, constants), rel=1e-10
    )
    assert values[17:] == [0.0, 0.0, 0.0]


def test_fixed_point_raises_if_not_converged(spark):
    system = _system(spark, np.array([[0, 0.99], [0.99, 0]]), [1, 1])
    with pytest.raises(ArithmeticError):
        solve_fixed_point(*system, block_size=1, max_passes=1)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
