"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A row is assigned to the first node clockwise
from its key's hash whose shard has spare capacity. All rows between two adjacent nodes (an *arc*)
share a probe sequence, so probing runs once per arc using its total load. Memory use depends only
on the ring size, and each row then looks up its shard by its offset in ring order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import as_column
from dwelltrace.llm.batches import lengths_to_offsets
from dwelltrace.llm.columns import pack_columns, unpack_columns
from dwelltrace.llm.offsets import with_offsets
from dwelltrace.plans.scratch import stored
from dwelltrace.plans.skew import with_salted_totals
from dwelltrace.session import get_parallel_task_count


@dataclass(frozen=True)
class HashRing:
    """A 64-bit hash ring with shards numbered from 0. Adding a shard does not move existing nodes.

    Attributes:
        shards: Number of shards.
        virtual_nodes: Virtual nodes per shard. Higher values reduce overflow to other shards.
        slack: Extra capacity per shard, as a fraction of the average load. Zero gives the most even
            balance; positive values move fewer rows when rows or shards are added.
        seed: Seed for the virtual node positions and the row order within each shard.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node and no negative slack"
            )

    def points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the virtual node positions in clockwise order and the shard that owns each."""
        node_names = (
            f"{s}/{v}".encode()
            for s in range(self.shards)
            for v in range(self.virtual_nodes)
        )
        hashes = (xxhash.xxh64_intdigest(name, self.seed) for name in node_names)
        positions = np.fromiter(hashes, np.uint64).view(np.int64)
        order = np.argsort(positions, kind="stable")
        return positions[order], order // self.virtual_nodes

    def capacities(self, total_load: int) -> list[int]:
        """Return each shard's capacity for `total_load`. Capacities differ by at most one."""
        base_capacity, remainder = divmod(
            total_load + math.ceil(total_load * self.slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]


def assign_shards(
    df: DataFrame,
    ring: HashRing,
    key: Column | str = "doc_id",
    weight: Column | str | None = None,
    id_col: Column | str = "doc_id",
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based index in pseudorandom order within the shard.

    With no `weight` and no slack, shard row counts differ by at most one. With a weight, a shard
    can exceed its capacity only by less than one row's weight. Multi-row keys are assigned first,
    so their rows stay co-located unless such keys alone fill a shard. A key too large for one shard
    overflows clockwise as usual.

    Null is treated as a regular key, and weights that are null or below 1 count as 1. Ties are
    broken by `id_col`, and duplicate rows get distinct slots. All input columns pass through,
    except that existing `shard` and `slot` columns are replaced. They go through several shuffles,
    so join wide columns back afterwards. Empty input returns no rows.
    """
    load = F.lit(1) if weight is None else F.greatest(as_column(weight), F.lit(1))
    keyed_df = pack_columns(
        df,
        position=F.xxhash64(as_column(key)),
        ticket=F.xxhash64(F.lit(ring.seed), as_column(id_col)),
        load=load.cast("long"),
    )
    with stored(keyed_df) as keyed_df:
        flagged_df = with_salted_totals(
            keyed_df, ["position"], "ticket", is_single=F.count("*") == 1
        )
        offsets_df = with_offsets(
            flagged_df, ["is_single", "position", "ticket", "load"], "load"
        )

    positions, owners = ring.points()
    arcs = offsets_df.groupBy(
        "is_single", _search_sorted(positions, "position").alias("arc")
    )
    arcs = sorted(arcs.sum("load").collect())
    starts, shards = _allocate_shard_ranges(
        arcs, owners.tolist(), ring.capacities(sum(a[2] for a in arcs))
    )

    sharded_df = offsets_df.select(
        "row",
        "ticket",
        "position",
        _search_sorted(starts[1:], "offset", shards).cast("int").alias("shard"),
        F.lit(1).alias("one"),
    )
    indexed_df = with_offsets(sharded_df, ["ticket", "position"], "one", by=["shard"])
    return unpack_columns(
        indexed_df.withColumnRenamed("offset", "slot"), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new Parquet path, partitioned by shard, sorted by slot."""
    partitioned_df = sharded_df.repartitionByRange(
        get_parallel_task_count(sharded_df.sparkSession), "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _allocate_shard_ranges(
    arcs: Sequence[tuple[bool, int, int]],
    owners: list[int],
    remaining_capacity: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Split the cumulative load into ranges and return each range's start offset and shard.

    Arcs fill their primary shards before any overflow is assigned. This minimizes the number of
    rows that move away from the shard plain consistent hashing would choose.
    """
    arc_offsets = lengths_to_offsets([load for _, _, load in arcs]).tolist()
    next_offsets, ranges = arc_offsets[:-1], []
    for is_single_pass, max_probes in [
        (False, 1),
        (False, len(owners)),
        (True, 1),
        (True, len(owners)),
    ]:
        for index, (is_single, arc, _) in enumerate(arcs):
            for node in range(arc, arc + max_probes):
                remaining_load = arc_offsets[index + 1] - next_offsets[index]
                if is_single != is_single_pass or not remaining_load:
                    break
                shard = owners[node % len(owners)]
                if allocated := min(remaining_load, remaining_capacity[shard]):
                    ranges.append((next_offsets[index], shard))
                    next_offsets[index] += allocated
                    remaining_capacity[shard] -= allocated
    starts, shards = np.array(sorted(ranges), np.int64).reshape(-1, 2).T
    return starts, shards


def _search_sorted(
    boundaries: np.ndarray, value_col: str, lookup: np.ndarray | None = None
) -> Column:
    """Return the count of sorted `boundaries` <= `value_col`, or `lookup[count]` if provided."""

    @F.arrow_udf("long")
    def search(values: pa.Array) -> pa.Array:
        indices = np.searchsorted(boundaries, values.to_numpy(), side="right")
        return pa.array(indices if lookup is None else lookup[indices])

    return search(value_col)
