"""Pairwise comparison within groups, partitioned into tiles of bounded size.

Each group is split into chunks, and a *tile* is one chunk or a pair of chunks. Every pair of
members belongs to exactly one tile. Tiles are distributed across tasks, and candidate pairs are
never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.plans.skew import with_salted_totals
from dwelltrace.session import get_parallel_task_count


@dataclass(frozen=True)
class Tile:
    """The members of one tile. Those at the `left` indices are compared with those at `right`."""

    members: dict[str, np.ndarray]
    left: np.ndarray
    right: np.ndarray

    def pairs(self, match_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the member indices of the unique pairs set in a `left` by `right` matrix."""
        rows, columns = np.nonzero(match_matrix)
        left_idx = self.left[rows]
        right_idx = self.right[columns]
        return left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]


def assign_tiles(
    members: DataFrame,
    group_keys: Sequence[str],
    member_key: str,
    load: Column,
    is_resolved: Column | None = None,
) -> DataFrame:
    """Replicate each member to every tile that needs it, dropping groups with nothing to compare.

    Args:
        members: One row per group and member; scanned twice.
        group_keys: The non-null columns that identify a group.
        member_key: The column that identifies a member.
        load: The fraction of a chunk that a member occupies.
        is_resolved: Flags members to compare only with the rest of their group, not each other.
    """
    is_resolved = F.lit(False) if is_resolved is None else is_resolved
    with_counts = with_salted_totals(
        members,
        group_keys,
        member_key,
        _members=F.count("*"),
        _open=F.ceil(F.sum(F.when(is_resolved, 0.0).otherwise(load))),
        _settled=F.ceil(F.sum(F.when(is_resolved, load).otherwise(0.0))),
    ).where((F.col("_members") > 1) & (F.col("_open") > 0))

    num_chunks = F.col("_open") + F.col("_settled")
    chunk_id = F.when(
        is_resolved, F.col("_open") + F.pmod(F.xxhash64(member_key), "_settled")
    ).otherwise(F.pmod(F.xxhash64(member_key), "_open"))
    paired_chunks = F.sequence(
        F.lit(0), F.when(is_resolved, F.col("_open")).otherwise(num_chunks) - 1
    )
    return with_counts.withColumn("_partner", F.explode(paired_chunks)).select(
        *members.columns,
        (
            F.least(chunk_id, "_partner") * num_chunks
            + F.greatest(chunk_id, "_partner")
        ).alias("tile"),
        F.signum(chunk_id - F.col("_partner")).cast("int").alias("side"),
    )


def map_tiles(
    tiled_members: DataFrame,
    group_keys: Sequence[str],
    compare: Callable[[Tile], Sequence[np.ndarray]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply `compare` to every tile and return its results as the integer columns `output_cols`."""
    keys = [*group_keys, "tile"]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches, keys):
            columns = zip(*map(compare, _iter_tiles(batch, keys)))
            yield pa.record_batch(
                [np.concatenate(c).astype(np.int64) for c in columns], output_cols
            )

    return (
        tiled_members.repartition(
            get_parallel_task_count(tiled_members.sparkSession), *keys
        )
        .sortWithinPartitions(*keys, "side")
        .mapInArrow(
            compare_partition, ", ".join(f"{name} long" for name in output_cols)
        )
    )


def _find_tile_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    key_arrays = [batch[key].to_numpy() for key in keys]
    return [
        0,
        *np.flatnonzero(np.any([v[1:] != v[:-1] for v in key_arrays], axis=0)) + 1,
    ]


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no tile is split across batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if last_start := _find_tile_starts(buffer, keys)[-1]:
            yield buffer.slice(0, last_start)
            buffer = buffer.slice(last_start)
    if buffer is not None and len(buffer):
        yield buffer


def _iter_tiles(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterator[Tile]:
    columns = {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names
    }
    for start, end in pairwise([*_find_tile_starts(batch, keys), len(batch)]):
        members = {name: values[start:end] for name, values in columns.items()}
        side = members["side"]
        yield Tile(members, np.flatnonzero(side <= 0), np.flatnonzero(side >= 0))
