"""Time ranges that limit how much data a refresh has to scan."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import FIRST_MS, HOUR_MS, LAST_MS, as_column
from dwelltrace.tables.partitioning import PeriodPartitioning

_MAX_RANGES = 24


class TimeRanges:
    """Inclusive time ranges that cover at least the given `bounds`.

    Ranges are merged across the smallest gaps until few enough remain for Parquet predicate
    pushdown. This keeps an outlier timestamp from forcing a scan of everything between it and the
    other ranges.
    """

    def __init__(self, bounds: Iterable[tuple[int, int]]) -> None:
        ordered = sorted(
            (max(low, FIRST_MS), min(high, LAST_MS)) for low, high in bounds
        )
        lows = [low for low, _ in ordered]
        max_highs = list(accumulate((h for _, h in ordered), max))
        gaps = sorted(
            ((lows[i] - max_highs[i - 1], i) for i in range(1, len(lows))), reverse=True
        )
        splits = sorted(
            {0, len(lows), *(i for gap, i in gaps[: _MAX_RANGES - 1] if gap > 1)}
        )
        self.bounds = [
            (lows[start], max_highs[end - 1]) for start, end in pairwise(splits)
        ]

    @classmethod
    def covering(
        cls, df: DataFrame, start: Column | str, end: Column | str | None = None
    ) -> TimeRanges:
        """Build ranges that cover each row's `start` time, or its `start` to `end` interval."""
        per_hour = df.groupBy(PeriodPartitioning(HOUR_MS).of(start).alias("hour"))
        bounds = per_hour.agg(F.min(start), F.max(start if end is None else end)).drop(
            "hour"
        )
        return cls(bounds.collect())

    def __bool__(self) -> bool:
        return bool(self.bounds)

    def widened(self, before_ms: int, after_ms: int) -> TimeRanges:
        """Return a copy with each range padded by `before_ms` and `after_ms`."""
        return TimeRanges(
            (low - before_ms, high + after_ms) for low, high in self.bounds
        )

    def hold(self, time: Column | str) -> Column:
        """Return a predicate that is true if `time` falls within any range."""
        return self.any(lambda low, high: as_column(time).between(low, high))

    def any(self, condition: Callable[[int, int], Column]) -> Column:
        """Return a predicate that is true if `condition(low, high)` holds for any range."""
        return reduce(
            operator.or_, (condition(*bounds) for bounds in self.bounds), F.lit(False)
        )
