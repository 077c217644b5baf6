"""An external, time-partitioned Parquet table with retry-safe writes."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dwelltrace.plans.concurrency import run_concurrently
from dwelltrace.plans.scratch import COMPRESSION, unique_name
from dwelltrace.plans.skew import Lookup, can_broadcast, get_min_chunk_rows
from dwelltrace.sources.files import SharedPath
from dwelltrace.tables.partitioning import (
    HEAD_PARTITION,
    DailyPartitioning,
    PeriodPartitioning,
)
from dwelltrace.tables.ranges import TimeRanges

Partitions = Collection[int] | Collection[date]

_OVERWRITE_MODE = "partitionOverwriteMode"
_READY_MARKER = "ready.json"
_TASK_COL = "_task_no"
_BYTES_PER_DIGEST = 16
_BYTES_PER_STORED_ROW = 16


class FileLayout(NamedTuple):
    """The write task for each row, the task count and the sort order. Files are named by task."""

    task_no: Column
    tasks: int
    order: Sequence[str]


class Table:
    """A single-writer catalog table at a given location, created if it does not exist.

    Parquet files are immutable, so an update overwrites only the affected partitions. Spark does
    not do this atomically, so the new data is first written to a staging directory. If the
    application crashes during the overwrite, the next one to open the table retries it. Opening
    the table therefore counts as a write; other applications should read the directory or query
    the table by name.

    A job can store rows that are likely to change again in the small `HEAD_PARTITION`, and append
    them to their period's partition once they have settled. That partition is then rewritten only
    if a settled row changes.

    Args:
        spark: The Spark session whose catalog contains the table.
        name: The table name in the catalog.
        location: The table directory. Existing partitions there are added to the table.
        schema: The DDL schema, excluding the partition column.
        key: The columns that uniquely identify a row, and so determine its time. Key comparison
            is null-safe.
        time: The non-null time column used for partitioning and for sorting within files.
        partitioning: How times are mapped to partitions.
        compact_after: The number of appends between compactions of the partitions being written.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: str,
        key: Sequence[str],
        time: str,
        partitioning: PeriodPartitioning | DailyPartitioning,
        compact_after: int,
    ) -> None:
        self.spark = spark
        self.name = name
        self.location = SharedPath(spark, location)
        self.columns = StructType.fromDDL(schema).names
        self.key = list(key)
        self.time = time
        self.partitioning = partitioning
        self._schema = schema
        self._partition = partitioning.of(time)
        self._compact_after = compact_after
        self._appends = 0
        self._last_refresh_id: str | None = None
        self._staging = self.location / "_staging"
        self._may_be_torn = True
        self._create_if_absent()
        self._recover()

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the current rows through the catalog, optionally limited to `partitions`."""
        df = self._relation()
        if partitions is not None:
            df = df.where(
                F.col(self.partitioning.column).isin(self._stored_among(partitions))
            )
        return df.select(*self.columns)

    def read_within(self, time_ranges: TimeRanges) -> DataFrame:
        """The rows at these times, without opening other partitions or other row groups."""
        return self._within(time_ranges).select(*self.columns)

    def read_with_file_names(self) -> DataFrame:
        """Read the current rows, adding each row's source file name as a `file` column."""
        return self._relation().select(
            *self.columns, F.col("_metadata.file_name").alias("file")
        )

    def periods(self) -> list[int]:
        """List the sorted periods of a period-partitioned table, excluding the head partition."""
        return sorted(
            {int(name.split("=")[1]) for name in self.partitions()} - {HEAD_PARTITION}
        )

    def locate(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        within: TimeRanges | None = None,
    ) -> Partitions:
        """Find the partitions with rows that pass `filter_fn`, optionally `within` time ranges."""
        return self._partitions_of(filter_fn(self._within(within)))

    def partitions(self) -> set[str]:
        """Return the table's partitions as `column=value` strings."""
        self._recover()
        return {
            row[0] for row in self._sql("SHOW PARTITIONS IDENTIFIER(:name)").collect()
        }

    def create_view(self, view_name: str, aliases: Mapping[str, str]) -> None:
        """Create or replace a catalog view that exposes the given columns under their `aliases`."""
        columns = ", ".join(f"{column} AS {alias}" for column, alias in aliases.items())
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {columns} FROM {self.name}"
        )

    def append(self, rows: DataFrame, layout: FileLayout | None = None) -> None:
        """Append `rows` without checking for duplicates."""
        self._exchange(set(), self._placed(rows, layout=layout), layout)

    def append_distinct(self, rows: DataFrame) -> None:
        """Deduplicate and append `rows`, reusing the shuffle and sort that lay out the files."""
        sort_cols = [
            self.partitioning.column,
            *dict.fromkeys([self.time, *self.key, *self.columns]),
        ]
        row_number = F.row_number().over(
            Window.partitionBy(*sort_cols).orderBy(F.lit(0))
        )
        output_df = self._placed(rows)
        ranked_df = output_df.repartitionByRange(*sort_cols[:3]).withColumn(
            "_copy_no", row_number
        )
        with self._appending(output_df):
            ranked_df.where("_copy_no = 1").select(*output_df.columns).write.insertInto(
                self.name
            )

    def append_once(self, rows: DataFrame, refresh_id: str) -> None:
        """Idempotently append the rows of a streaming refresh, whose keys occur in no other.

        Only the last refresh can be replayed, so the table is checked for existing rows only at
        the start of a run or when `refresh_id` repeats.
        """
        may_be_stored = (
            self._last_refresh_id in (None, refresh_id) and self.partitions()
        )
        self._last_refresh_id = refresh_id
        if may_be_stored:
            self.insert_missing(rows)
        else:
            self.append(rows)

    def insert_missing(self, rows: DataFrame) -> DataFrame:
        """Idempotently append the distinct rows whose key is not already in the table.

        The scan is limited to the time ranges of `rows` and the min/max of their first key column.
        Returns that part of the table after the insert.
        """
        rows, first_key = rows.select(*self.columns), F.col(self.key[0])
        time_ranges, (min_key, max_key, count) = run_concurrently(
            self.spark,
            lambda: TimeRanges.covering(rows, self.time),
            rows.agg(F.min(first_key), F.max(first_key), F.count("*")).first,
        )
        in_range = first_key.between(min_key, max_key) | first_key.isNull()
        if count and self.partitions():
            self.append(
                self._missing(
                    rows, count, self.read_within(time_ranges).where(in_range)
                )
            )
        elif count:
            self.append(rows.distinct())
        return self.read_within(time_ranges).where(in_range)

    def overwrite(self, partitions: Partitions, *dfs: DataFrame) -> None:
        """Overwrite `partitions` with the union of `dfs`, which may read from this table."""
        if not partitions:
            return
        checked_time = F.when(
            self._partition.isin(sorted(partitions)), F.col(self.time)
        ).otherwise(
            F.raise_error(f"rows would overwrite other partitions of {self.name}")
        )
        self.rewrite(
            partitions, *(df.withColumn(self.time, checked_time) for df in dfs)
        )

    def rewrite(
        self, partitions: Partitions, *dfs: DataFrame, head: Column | None = None
    ) -> None:
        """Truncate `partitions` and insert `dfs`; rows matching `head` go to the head partition."""
        rows = reduce(DataFrame.union, (self._placed(df, head) for df in dfs))
        self._exchange(self._names(partitions) & self.partitions(), rows)

    def replace(
        self,
        keys: Lookup,
        rows: DataFrame,
        head: Column,
        within: TimeRanges | None = None,
    ) -> None:
        """Replace the rows matching `keys` with `rows`. All matches must fall inside `within`."""
        matched_partitions = self.locate(
            lambda df: keys.attach_to_few(df, "left_semi"), within
        )
        partitions = {HEAD_PARTITION, *matched_partitions}
        retained = keys.attach_to_few(self.read(partitions), "left_anti")
        self.rewrite(partitions, retained, rows, head=head)

    def replace_all(self, rows: DataFrame, head: Column | None = None) -> None:
        """Overwrite the entire table with `rows`."""
        self._exchange(self.partitions(), self._placed(rows, head))

    def rearrange(
        self, partitions: Partitions, rows: DataFrame, layout: FileLayout
    ) -> None:
        """Rewrite the `rows` of `partitions` in a new layout, verifying counts and checksums."""

        def compute_checksums(df: DataFrame) -> list:
            row_hash = F.xxhash64(*self.columns).cast("decimal(38)")
            return sorted(
                df.groupBy(self._partition).agg(F.count("*"), F.sum(row_hash)).collect()
            )

        def validate(staged: DataFrame) -> None:
            if compute_checksums(staged) != compute_checksums(self.read(partitions)):
                raise ValueError(
                    f"the rearranged rows differ from those stored in {self.name}"
                )

        self._exchange(
            self._names(partitions), self._placed(rows, layout=layout), layout, validate
        )

    def delete(self, keys: Lookup) -> None:
        """Delete the rows that match `keys`. All other rows stay in their current partitions."""
        if partitions := self.locate(lambda df: keys.attach(df, "left_semi")):
            stored = self._relation().where(
                F.col(self.partitioning.column).isin(partitions)
            )
            self._exchange(self._names(partitions), keys.attach(stored, "left_anti"))

    def _within(self, ranges: TimeRanges | None) -> DataFrame:
        if ranges is None:
            return self._relation()
        return self._relation().where(
            ranges.any(self.partitioning.may_hold) & ranges.hold(self.time)
        )

    def _placed(
        self,
        rows: DataFrame,
        head: Column | None = None,
        layout: FileLayout | None = None,
    ) -> DataFrame:
        """Select the table's columns by name, adding the target partition and any task number."""
        partition = self._partition
        if head is not None:
            partition = F.when(head, HEAD_PARTITION).otherwise(partition)
        task_cols = (
            [] if layout is None else [layout.task_no.cast("int").alias(_TASK_COL)]
        )
        return rows.select(
            *self.columns, partition.alias(self.partitioning.column), *task_cols
        )

    def _missing(self, rows: DataFrame, row_count: int, stored: DataFrame) -> DataFrame:
        """Anti-join the distinct `rows` with `stored`, prefiltering it to reduce the shuffle."""
        if can_broadcast(self.spark, row_count * _BYTES_PER_DIGEST):
            key_hash = F.xxhash64(*self.key)
            incoming_hashes = F.broadcast(rows.select(key_hash.alias("_digest")))
            stored = stored.join(
                incoming_hashes, key_hash == F.col("_digest"), "left_semi"
            )
        stored_keys = stored.select(
            *(F.col(name).alias(f"_stored_{name}") for name in self.key)
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_stored_{name}")) for name in self.key
        ]
        return rows.distinct().join(stored_keys, join_condition, "left_anti")

    def _exchange(
        self,
        replaced: set[str],
        rows: DataFrame,
        layout: FileLayout | None = None,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Truncate the `replaced` partitions and insert the `_placed` rows, all or nothing."""
        layout_args = {"tasks": layout.tasks, "order": layout.order} if layout else {}
        if not replaced:
            with self._appending(rows):
                self._insert(rows, overwrite=False, **layout_args)
            return

        manifest = {
            "replaced": sorted(replaced),
            "kept": sorted(self.partitions() - replaced),
            **layout_args,
        }
        staging_dir = self._staging.new_work_folder(unique_name("overwrite"))
        try:
            rows.write.parquet(str(staging_dir / "rows"), compression=COMPRESSION)
            if validate:
                validate(self._staged(staging_dir))
        except Exception:
            staging_dir.discard()
            raise
        with self._writing():
            (staging_dir / _READY_MARKER).write_text(json.dumps(manifest))
            appended_partitions = self._publish(staging_dir, is_retry=False)
        staging_dir.discard()
        if appended_partitions and self._count_append():
            self._merge_files(appended_partitions)

    def _publish(self, staging_dir: SharedPath, is_retry: bool) -> Partitions:
        """Commit the staged rows and return the existing partitions that were appended to."""
        manifest = json.loads((staging_dir / _READY_MARKER).read_text())
        replaced = manifest.pop("replaced")
        retained = manifest.pop("kept")
        rows = self._staged(staging_dir)
        partition = F.col(self.partitioning.column)
        is_append = partition.cast("string").isin(
            [name.split("=")[1] for name in retained]
        )
        chunk_sizes = self._piece_sizes(rows)
        min_bytes = _BYTES_PER_STORED_ROW * get_min_chunk_rows(self.spark)
        clustered = [value for value, size in chunk_sizes.items() if size >= min_bytes]
        skip_shuffle_args = (
            {"gathered": clustered} if clustered and not manifest else {}
        )
        self._insert(
            rows.where(~is_append), overwrite=True, **manifest, **skip_shuffle_args
        )
        for name in set(replaced) - self._names(chunk_sizes):
            self._clear(name)
        if appended_partitions := [
            value for value in chunk_sizes if self._names([value]) <= set(retained)
        ]:
            append_df = rows.where(is_append)
            if is_retry:
                stored = self.spark.table(self.name).where(
                    partition.isin(appended_partitions)
                )
                append_df = self._missing(append_df, append_df.count(), stored)
            self._insert(append_df, overwrite=False, **skip_shuffle_args)
        (staging_dir / _READY_MARKER).move_to(staging_dir / "published.json")
        return appended_partitions

    def _staged(self, staging_dir: SharedPath) -> DataFrame:
        partition_ddl = f"{self.partitioning.column} {self.partitioning.sql_type}"
        reader = self.spark.read.schema(
            f"{self._schema}, {partition_ddl}, {_TASK_COL} INT"
        )
        return reader.parquet(str(staging_dir / "rows"))

    def _piece_sizes(self, staged: DataFrame) -> dict:
        """Estimate each partition's average bytes per file, over the files containing its rows."""
        column = self.partitioning.column
        chunks = staged.groupBy(
            column, "_metadata.file_name", "_metadata.file_size"
        ).count()
        row_fraction = F.col("count") / F.sum("count").over(
            Window.partitionBy("file_name")
        )
        chunk_sizes = chunks.withColumn("bytes", row_fraction * F.col("file_size"))
        return dict(chunk_sizes.groupBy(column).avg("bytes").collect())

    def _count_append(self) -> bool:
        """Increment the append counter and return whether small-file compaction is due."""
        self._appends += 1
        return self._appends % self._compact_after == 0

    def _merge_files(self, partitions: Partitions) -> None:
        if settled := set(partitions) - {HEAD_PARTITION}:
            rows = self._placed(self.read(settled)).hint(
                "rebalance", self.partitioning.column
            )
            self._exchange(self._names(settled) & self.partitions(), rows)

    def _clear(self, partition: str) -> None:
        spec = "{} = '{}'".format(*partition.split("="))
        nulls = ", ".join(["NULL"] * len(self.columns))
        self._sql(
            f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION ({spec}) SELECT {nulls} LIMIT 0"
        )
        self._sql(f"ALTER TABLE IDENTIFIER(:name) DROP IF EXISTS PARTITION ({spec})")

    def _insert(
        self,
        rows: DataFrame,
        overwrite: bool,
        tasks: int | None = None,
        order: Sequence[str] = (),
        gathered: Partitions = (),
    ) -> None:
        """Write `_placed` rows. Without a layout, large partitions are split and sorted by time.

        The `gathered` partitions are already clustered in large chunks, so they skip the shuffle.
        """
        column = self.partitioning.column
        output_df = (
            rows.repartitionById(tasks, _TASK_COL)
            if tasks
            else rows.hint("rebalance", column)
        )
        if gathered:
            is_clustered = F.col(column).isin(gathered)
            rebalanced_df = rows.where(~is_clustered).hint("rebalance", column)
            output_df = rows.where(is_clustered).union(rebalanced_df)
        (
            output_df.select(*self.columns, column)
            .sortWithinPartitions(column, *(order or [self.time]))
            .write.insertInto(self.name, overwrite=overwrite)
        )

    @contextmanager
    def _appending(self, rows: DataFrame) -> Iterator[None]:
        partitions_to_compact = (
            self._partitions_of(rows) if self._count_append() else ()
        )
        with self._writing():
            yield
        self._merge_files(partitions_to_compact)

    @contextmanager
    def _writing(self) -> Iterator[None]:
        self._recover()
        try:
            yield
        except BaseException:
            self._may_be_torn = True
            raise

    def _recover(self) -> None:
        """Sync partitions and finish pending commits when opening or after a failed write."""
        if not self._may_be_torn:
            return
        if any("=" in name for name in self.location.names()):
            self._sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS")
        # Use a new attempt ID, or Hadoop would commit the files left by a crashed application
        # along with those of the next write.
        if attempts := (self.location / "_temporary").names():
            self._sql(
                "ALTER TABLE IDENTIFIER(:name) SET SERDEPROPERTIES "
                f"('mapreduce.job.application.attempt.id' = '{max(map(int, attempts)) + 1}')"
            )
            self.spark.catalog.refreshTable(self.name)
        for name in self._staging.names():
            if (self._staging / name / _READY_MARKER).exists():
                self._publish(self._staging / name, is_retry=True)
        self._may_be_torn = False

    def _create_if_absent(self) -> None:
        column = self.partitioning.column
        if not self.spark.catalog.tableExists(self.name):
            self.location.make_folder()
            self._sql(
                "CREATE EXTERNAL TABLE IF NOT EXISTS IDENTIFIER(:name) "
                f"({self._schema}, {column} {self.partitioning.sql_type}) USING parquet "
                f"OPTIONS ({_OVERWRITE_MODE} 'dynamic', compression '{COMPRESSION}') "
                f"PARTITIONED BY ({column}) LOCATION :path",
                path=str(self.location),
            )
            return
        metadata = json.loads(
            self._sql("DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON").first()[0]
        )
        if (
            str(SharedPath(self.spark, metadata.get("location", ".")))
            != str(self.location)
            or metadata.get("storage_properties", {}).get(_OVERWRITE_MODE) != "dynamic"
            or metadata.get("partition_columns") != [column]
            or [field["name"] for field in metadata["columns"]]
            != [*self.columns, column]
        ):
            raise ValueError(
                f"table {self.name} exists with another location or definition"
            )

    def _partitions_of(self, rows: DataFrame) -> Partitions:
        return rows.agg(F.collect_set(self.partitioning.column)).first()[0]

    def _names(self, partitions: Partitions) -> set[str]:
        return {f"{self.partitioning.column}={value}" for value in partitions}

    def _stored_among(self, partitions: Partitions) -> list:
        existing = self.partitions()
        return sorted(value for value in partitions if self._names([value]) <= existing)

    def _relation(self) -> DataFrame:
        self._recover()
        return self.spark.table(self.name)

    def _sql(self, statement: str, **params: str) -> DataFrame:
        return self.spark.sql(statement, args={"name": self.name, **params})
