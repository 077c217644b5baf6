"""Hot key detection and skew-aware joins.

A *chunk* is the target number of rows of a hot key per task: one eighth of an evenly sized shuffle
partition, but at least `spark.dwelltrace.minChunkRows`. Hot keys are detected from a sample of
bounded size. The sample only affects partitioning; results never depend on it.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltrace.plans.scratch import materialize, materialize_with_totals, stored
from dwelltrace.session import get_parallel_task_count, get_shuffle_partitions

MIN_CHUNK_ROWS_SETTING = "spark.dwelltrace.minChunkRows"
MAX_BROADCAST_BYTES_SETTING = "spark.dwelltrace.maxBroadcastBytes"

CHUNKS_PER_HOT_KEY = 4
SAMPLES_PER_CHUNK = 16
SAMPLES_PER_HOT_KEY = CHUNKS_PER_HOT_KEY * SAMPLES_PER_CHUNK

_MAX_CHUNKS_LIMIT = 262_144
_MAX_COLLECTED_SUMMARY_BYTES = 128 * 1024 * 1024
_DEFAULTS = {
    MIN_CHUNK_ROWS_SETTING: 16_384,
    MAX_BROADCAST_BYTES_SETTING: 64 * 1024 * 1024,
}
_CHUNKS_PER_PARTITION = 8
_CHUNKS_PER_BOUNDED_TASK = 64
_BYTES_PER_FIELD = 16
_NUM_SALTS = 1_024
_KEYS_PER_BLOOM_WORD = 4
_BLOOM_BITS_PER_KEY = 4


def get_max_chunks(spark: SparkSession) -> int:
    """Return the maximum number of chunks an input is split into, regardless of its size."""
    return min(_CHUNKS_PER_PARTITION * get_shuffle_partitions(spark), _MAX_CHUNKS_LIMIT)


def get_min_chunk_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows that justifies a separate task."""
    return _get_int_setting(spark, MIN_CHUNK_ROWS_SETTING)


def get_bounded_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that keeps the rows per task bounded as `row_count` grows."""
    rows_per_task = _CHUNKS_PER_BOUNDED_TASK * get_min_chunk_rows(spark)
    return max(get_parallel_task_count(spark), row_count // rows_per_task + 1)


def may_be_skewed(spark: SparkSession, row_count: int) -> bool:
    """Return whether `row_count` rows would form a hot key if they all had the same key."""
    return row_count >= CHUNKS_PER_HOT_KEY * get_min_chunk_rows(spark)


def materialize_if_skewed(
    rows: DataFrame, largest_group: int
) -> AbstractContextManager[DataFrame]:
    """Provide `rows`, materialized if a key may be hot, since splitting it takes several scans."""
    return (
        stored(rows)
        if may_be_skewed(rows.sparkSession, largest_group)
        else nullcontext(rows)
    )


def can_broadcast(spark: SparkSession, byte_count: int) -> bool:
    """Return whether `byte_count` is within the broadcast threshold."""
    return byte_count <= _get_int_setting(spark, MAX_BROADCAST_BYTES_SETTING)


def chunk_sample(rows: DataFrame) -> DataFrame | None:
    """Sample about `SAMPLES_PER_CHUNK` rows per chunk; return None if too few for a hot key."""
    spark = rows.sparkSession
    row_count = rows.count()
    if not may_be_skewed(spark, row_count):
        return None
    num_chunks = min(row_count // get_min_chunk_rows(spark), get_max_chunks(spark))
    return rows.sample(
        fraction=min(1.0, num_chunks * SAMPLES_PER_CHUNK / row_count), seed=0
    )


def materialize_summary(summary: DataFrame) -> DataFrame | None:
    """Materialize a summary of a chunk sample so that every task and retry sees the same rows.

    Returns None for an empty summary. Sampling bounds the row count but not the row size, so the
    summary is measured: up to `_MAX_COLLECTED_SUMMARY_BYTES` it is broadcast, otherwise shuffled.
    """
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    summary, totals = materialize_with_totals(summary, size=size_bytes)
    if totals["size"] is None:
        return None
    return (
        F.broadcast(summary)
        if totals["size"] <= _MAX_COLLECTED_SUMMARY_BYTES
        else summary
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may contain hot keys, to a `lookup` table with few rows per key.

    Only hot keys are salted, with one salt per chunk, so replicating the lookup side adds a
    bounded number of rows. `how` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    keys = list(keys)
    sample = chunk_sample(rows.select(*keys))
    hot_keys = (
        None
        if sample is None
        else materialize_summary(_salts_per_hot_key(sample, keys))
    )
    if hot_keys is None:
        return rows.join(lookup, keys, how)

    num_salts = F.coalesce("_salts", F.lit(1))
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(_row_hash(rows), num_salts)
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


class Lookup:
    """A lookup table with few rows per key, materialized and sized once for reuse across joins.

    It is broadcast if the columns a join needs fit within `spark.dwelltrace.maxBroadcastBytes`,
    which avoids shuffling the larger DataFrame. Otherwise it falls back to a salted join.

    Attributes:
        rows: The materialized rows. Columns must be scalars or numeric arrays.
        totals: The results of the aggregates passed by keyword, computed along with the size.
        is_empty: Whether the table has no rows.
    """

    def __init__(self, rows: DataFrame, *keys: str, **totals: Column) -> None:
        sizes = [
            F.sum(size).alias(name)
            for name, size in _variable_length_sizes(rows).items()
        ]
        size_stats = F.struct(F.count("*").alias("_rows"), *sizes)
        self.rows, self.totals = materialize_with_totals(
            rows, _measures=size_stats, **totals
        )
        self._keys = list(keys)
        self._bytes = self.totals.pop("_measures").asDict()
        self._count = self._bytes.pop("_rows")
        self.is_empty = self._count == 0

    def select(self, *columns: Column | str, where: Column | str = "true") -> Lookup:
        """Filter, then select the keys and `columns`. Select strings and arrays unchanged."""
        projected = copy.copy(self)
        projected.rows = self.rows.where(where).select(*self._keys, *columns)
        return projected

    def attach(
        self, rows: DataFrame, how: str = "inner", has_hot_keys: bool = True
    ) -> DataFrame:
        """Join `rows`, as the left side, to this lookup table."""
        lookup = self._needed_for(how)
        if self._fits(lookup):
            return rows.join(F.broadcast(lookup), self._keys, how)
        if has_hot_keys:
            return salted_join(rows, lookup, self._keys, how)
        return rows.join(lookup, self._keys, how)

    def attach_to_few(
        self, rows: DataFrame, how: str = "inner", has_hot_keys: bool = True
    ) -> DataFrame:
        """Like `attach`, for materialized `rows` with many non-matches, which skip the shuffle."""
        if self._fits(self._needed_for(how)):
            return self.attach(rows, how)
        joined = self.attach(self._sifted(rows, may_match=True), how, has_hot_keys)
        if how in ("inner", "left_semi"):
            return joined
        return joined.unionByName(
            self._sifted(rows, may_match=False), allowMissingColumns=True
        )

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to those with a match, without a shuffle. May keep false positives."""
        if self._fits(self._needed_for("left_semi")):
            return self.attach(rows, "left_semi")
        return self._sifted(rows, may_match=True)

    def _needed_for(self, how: str) -> DataFrame:
        return (
            self.rows.select(*self._keys)
            if how in ("left_semi", "left_anti")
            else self.rows
        )

    def _fits(self, lookup: DataFrame) -> bool:
        size_bytes = self._count * (len(lookup.columns) + 1) * _BYTES_PER_FIELD
        size_bytes += sum(
            self._bytes[name] or 0
            for name, dtype in lookup.dtypes
            if _is_variable_length(dtype)
        )
        return can_broadcast(lookup.sparkSession, size_bytes)

    def _sifted(self, rows: DataFrame, may_match: bool) -> DataFrame:
        bloom_filter, word_index, bitmask = self._sieve
        might_contain = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        probed = rows.join(
            F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
        )
        return probed.where(might_contain if may_match else ~might_contain).drop(
            *bloom_filter.columns
        )

    @cached_property
    def _sieve(self) -> tuple[DataFrame, Column, Column]:
        """A broadcastable Bloom filter of the keys, plus a key's word index and bitmask."""
        max_bytes = _get_int_setting(
            self.rows.sparkSession, MAX_BROADCAST_BYTES_SETTING
        )
        num_words = max(
            1,
            min(
                self._count // _KEYS_PER_BLOOM_WORD, max_bytes // (3 * _BYTES_PER_FIELD)
            ),
        )
        key_hash = F.xxhash64(
            *(F.col(k).try_cast(self.rows.schema[k].dataType) for k in self._keys)
        )
        word_index = F.pmod(F.shiftright(key_hash, 32), F.lit(num_words))
        one = F.lit(1).cast("long")
        positions = (
            F.shiftright(key_hash, 6 * n).bitwiseAND(63)
            for n in range(_BLOOM_BITS_PER_KEY)
        )
        single_bits = (
            F.call_function("shiftleft", one, pos.cast("int")) for pos in positions
        )
        bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), single_bits)
        bloom_filter = self.rows.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
        return materialize(bloom_filter), word_index, bitmask


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group into one task."""
    rows = materialize(rows)
    group_totals = rows.groupBy(*keys).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return Lookup(group_totals, *keys).attach(rows)


def with_salted_totals(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **totals: Column
) -> DataFrame:
    """Like `with_group_totals`, for high-cardinality keys: uses no sampling or broadcast.

    Every group is salted by the `salt_by` column, and its totals are replicated only to the salts
    it uses. `rows` is scanned twice, and rows with a null key are dropped.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)).cast("int")
    )
    replicated_totals = (
        salted.groupBy(*keys)
        .agg(
            F.collect_set("_salt").alias("_salt"),
            *(t.alias(name) for name, t in totals.items()),
        )
        .withColumn("_salt", F.explode("_salt"))
    )
    return salted.join(replicated_totals, [*keys, "_salt"]).drop("_salt")


def _row_hash(rows: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps, so they are cast to strings first."""
    return F.xxhash64(
        *(F.col(c).cast("string") if "map<" in t else c for c, t in rows.dtypes)
    )


def _salts_per_hot_key(sample: DataFrame, keys: list[str]) -> DataFrame:
    return (
        sample.groupBy(*keys)
        .agg(F.count("*").alias("_samples"))
        .where(F.col("_samples") >= SAMPLES_PER_HOT_KEY)
        .select(*keys, F.ceil(F.col("_samples") / SAMPLES_PER_CHUNK).alias("_salts"))
    )


def _is_variable_length(data_type: str) -> bool:
    return data_type.startswith(("string", "array"))


def _variable_length_sizes(rows: DataFrame) -> dict[str, Column]:
    """Return an expression for the estimated byte size of each string and array column."""
    return {
        name: (
            F.array_size(name) * _BYTES_PER_FIELD
            if "array" in dtype
            else F.octet_length(name)
        )
        for name, dtype in rows.dtypes
        if _is_variable_length(dtype)
    }


def _get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))
