"""Test consistent-hash sharding: load balance, ring order and stability when adding a shard."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dwelltrace.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import rows_of


def _assert_slots_are_contiguous(assignments: list[tuple[int, int]]) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_shards_stay_balanced_when_hot_key_overflows(spark):
    key_expr = "if(id % 3 = 0, -1, if(id < 300, id div 6, id))"
    df = spark.range(3_001).selectExpr("id AS doc_id", f"{key_expr} AS key")
    ring = HashRing(shards=8, virtual_nodes=16)
    assignments = (
        assign_shards(df, ring, key="key")
        .withColumn("hash", F.xxhash64("key"))
        .collect()
    )

    assert sorted(row.doc_id for row in assignments) == list(range(3_001))
    assert sorted(Counter(row.shard for row in assignments).values()) == [375] * 7 + [
        376
    ]
    _assert_slots_are_contiguous([(row.shard, row.slot) for row in assignments])
    shards_per_key = Counter(
        key for key, _ in {(row.key, row.shard) for row in assignments}
    )
    assert shards_per_key.pop(-1) == 3
    assert sum(count > 1 for count in shards_per_key.values()) <= 2


def test_assigns_rows_to_first_clockwise_shard_with_capacity(spark):
    ring = HashRing(shards=8, virtual_nodes=2, slack=0.1)
    assignments = assign_shards(spark.range(4_000).toDF("doc_id"), ring)
    assignments = rows_of(
        assignments.withColumn("hash", F.xxhash64("doc_id")), "hash", "shard"
    )
    loads = Counter(shard for _, shard in assignments)
    assert max(loads.values()) == 550
    positions, owners = (values.tolist() for values in ring.points())
    for position, shard in assignments:
        start = bisect.bisect_right(positions, position)
        clockwise = owners[start:] + owners[:start]
        assert all(
            loads[skipped] == 550 for skipped in clockwise[: clockwise.index(shard)]
        )


def test_adding_shard_moves_few_rows_and_repartitioning_moves_none(spark):
    df = spark.range(20_000).toDF("doc_id")
    baseline, repartitioned, resharded = (
        rows_of(
            assign_shards(input_df, HashRing(num_shards)), "doc_id", "shard", "slot"
        )
        for input_df, num_shards in ((df, 16), (df.repartition(5), 16), (df, 17))
    )
    assert baseline == repartitioned
    assert (
        sum(old[1] != new[1] for old, new in zip(baseline, resharded)) < 2 * 20_000 / 17
    )


def test_weighted_shard_load_exceeds_mean_by_less_than_one_row(spark, tmp_path):
    df = spark.range(2_000).selectExpr("id AS doc_id", "nullif(id % 50, 7) AS bytes")
    write_shards(
        assign_shards(df, HashRing(4), weight="bytes"), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    loads = Counter()
    for shard, size in rows_of(written_df, "shard", "bytes"):
        loads[shard] += size or 1
    assert max(loads.values()) < loads.total() / 4 + 50
    assert rows_of(written_df, "doc_id") == rows_of(df, "doc_id")


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    sharded_df = assign_shards(docs_df, HashRing(16), key="text")
    assert rows_of(sharded_df.drop("shard", "slot", "a.b")) == rows_of(
        docs_df.drop("shard", "a.b")
    )
    assert len(set(rows_of(sharded_df, "shard"))) == len(EDGE_CASE_ROWS)
    _assert_slots_are_contiguous(rows_of(sharded_df, "shard", "slot"))


def test_hash_ring_rejects_zero_shards():
    with pytest.raises(ValueError):
        HashRing(0)
