"""Time-based partitioning schemes for tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import (
    DAY_MS,
    FIRST_MS,
    LAST_MS,
    clamp,
    floor_to,
    to_utc_date,
)

# The partition for rows that are likely to be updated again. It sorts after every period.
HEAD_PARTITION = LAST_MS

# Timestamps before 2000 or after 2099 come from faulty clocks. They are clamped to the first and
# last period, so that a faulty producer cannot create an unbounded number of partitions.
_PLAUSIBLE_RANGE_MS = (946_684_800_000, 4_102_444_800_000)
# The years 1600 to 9999, a date range that every catalog supports.
_VALID_DATE_RANGE_MS = (-11_676_096_000_000, 253_402_300_799_999)


@dataclass(frozen=True)
class PeriodPartitioning:
    """Partitions mutable tables into epoch-aligned periods, keyed by start time."""

    column: ClassVar[str] = "period_ms"
    sql_type: ClassVar[str] = "BIGINT"
    length_ms: int = DAY_MS

    def of(self, time_col: Column | str) -> Column:
        """Return the period for a timestamp column."""
        return floor_to(clamp(time_col, *_PLAUSIBLE_RANGE_MS), self.length_ms)

    def at(self, ts_ms: int) -> int:
        """Return the period for a single timestamp; the scalar equivalent of `of`."""
        return _clamp(ts_ms, *_PLAUSIBLE_RANGE_MS) // self.length_ms * self.length_ms

    def clip(
        self, period: int, low_ms: int = FIRST_MS, high_ms: int = LAST_MS
    ) -> tuple[int, int]:
        """Clip a time range to the part that belongs to `period`."""
        first_ms = low_ms if self.at(low_ms) == period else period
        last_ms = high_ms if self.at(high_ms) == period else period + self.length_ms - 1
        return first_ms, last_ms

    def may_hold(self, low_ms: int, high_ms: int) -> Column:
        """Return a partition pruning filter for a time range. The head partition always matches."""
        period = F.col(self.column)
        return period.between(self.at(low_ms), self.at(high_ms)) | (
            period == HEAD_PARTITION
        )


@dataclass(frozen=True)
class DailyPartitioning:
    """Partitions archive tables by UTC date, stored in the partition column `column`."""

    sql_type: ClassVar[str] = "DATE"
    column: str

    def of(self, time_col: Column | str) -> Column:
        """Return the UTC date for a timestamp column."""
        return to_utc_date(clamp(time_col, *_VALID_DATE_RANGE_MS))

    def may_hold(self, low_ms: int, high_ms: int) -> Column:
        """Return a partition pruning filter for a time range."""
        day_offsets = (
            timedelta(_clamp(ms, *_VALID_DATE_RANGE_MS) // DAY_MS)
            for ms in (low_ms, high_ms)
        )
        return F.col(self.column).between(
            *(date(1970, 1, 1) + offset for offset in day_offsets)
        )


def _clamp(ts_ms: int, low_ms: int, high_ms: int) -> int:
    return min(max(ts_ms, low_ms), high_ms)
