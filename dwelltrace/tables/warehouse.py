"""Storage locations, catalog names and partition granularity for a job's tables."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from dwelltrace.functions.epoch import DAY_MS
from dwelltrace.plans.scratch import get_shared_folder, unique_name
from dwelltrace.sources.files import SharedPath
from dwelltrace.tables.partitioning import DailyPartitioning, PeriodPartitioning
from dwelltrace.tables.table import Table


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables.

    A late event that updates an old row causes that row's partition to be rewritten. Choose
    `period_ms` so that this is cheap, and do not change it once the tables exist.

    Attributes:
        spark: The Spark session whose catalog contains the tables.
        root: The base directory, with one subdirectory named after each table.
        prefix: The prefix for table names in the catalog, such as `analytics.` for a database.
        locations: Path overrides by table name, for tables stored outside `root`.
        period_ms: The time span covered by one partition.
        compact_after: The number of appends to a table between compactions of its newest small
            files.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    locations: Mapping[str, str] = field(default_factory=dict)
    period_ms: int = DAY_MS
    compact_after: int = 200

    def __post_init__(self) -> None:
        if self.period_ms <= 0:
            raise ValueError(f"period_ms must be positive, got {self.period_ms}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared directory, with names unique to this run."""
        name = unique_name("run")
        return cls(spark, f"{get_shared_folder(spark)}/{name}", prefix=f"{name}_")

    @property
    def periods(self) -> PeriodPartitioning:
        """The partitioning scheme shared by all tables except the archives."""
        return PeriodPartitioning(self.period_ms)

    def path(self, name: str) -> str:
        """Return the directory of a table or of other data stored in the warehouse."""
        return self.locations.get(name) or f"{self.root.rstrip('/')}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether the table's directory exists."""
        return SharedPath(self.spark, self.path(name)).exists()

    def look_into(self, name: str, schema: str) -> DataFrame:
        """Read a table without opening it for writing. Returns no rows if it does not exist."""
        if not self.holds(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def table(self, name: str, schema: str, key: Sequence[str], time: str) -> Table:
        """Open a table partitioned by the period of its `time` column."""
        self._pin_layout(name)
        table_args = (self.spark, self.prefix + name, self.path(name))
        return Table(*table_args, schema, key, time, self.periods, self.compact_after)

    def dated_table(
        self, name: str, schema: str, key: Sequence[str], time: str, day: str
    ) -> Table:
        """Open an archive table partitioned by `day`, the UTC date of `time`."""
        table_args = (self.spark, self.prefix + name, self.path(name))
        return Table(
            *table_args, schema, key, time, DailyPartitioning(day), self.compact_after
        )

    def _pin_layout(self, name: str) -> None:
        """Record `period_ms` for a new table, or validate it for an existing one.

        With a different period, reads would look for rows in the wrong partitions.
        """
        layout = {"period_ms": self.period_ms}
        layout_file = SharedPath(self.spark, self.path(name)) / "_layout.json"
        if not layout_file.exists():
            layout_file.write_text(json.dumps(layout))
        elif (stored_layout := json.loads(layout_file.read_text())) != layout:
            raise ValueError(
                f"table {name} exists with another layout: {stored_layout}"
            )
