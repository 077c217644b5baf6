"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in a single task. `OrderedGroups` splits large groups into chunks
of consecutive rows and evaluates the window within each chunk. It then aggregates each chunk into
one summary row, runs a second window over the summaries, and joins back each chunk's carry: what
the other chunks contribute, such as the next value or the running sum. The result matches the
standard window, and when no group is large the plan is just the standard window.

    numbered = (
        OrderedGroups.of(events, by=["session_id"], order=["ts_ms", "seq"])
        .add(row_no=row_number(), next_ms=lead_non_null("ts_ms"))
        .rows
    )
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dwelltrace.functions.barrier import with_column_barrier
from dwelltrace.functions.epoch import as_column, floor_div
from dwelltrace.plans import skew

_CHUNK_COL = "_chunk"
_IS_SPLIT_COL = "_is_split"
_CHUNK_ROW_NUMBER_COL = "_place_in_chunk"

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function decomposed so that it can be evaluated per chunk.

    Attributes:
        within: Evaluates the function over the rows of one chunk.
        summary: Aggregates a chunk into a single value, given the sort key.
        carry: Computes the other chunks' contribution, given the summaries and their window.
        combine: Merges `within` and `carry` into the result; `carry` is null in unsplit groups.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _add_carry(within: Column, carry: Column) -> Column:
    return within + F.coalesce(carry, F.lit(0))


def _cumulative_aggregate(
    agg_func, value: Column | str, frame: tuple[int, int], combine
) -> ChunkedWindowFunction:
    return ChunkedWindowFunction(
        within=lambda window: agg_func(value).over(window.rowsBetween(*frame)),
        summary=lambda _: agg_func(value),
        carry=lambda summary, window: agg_func(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=combine,
    )


def _group_aggregate(agg_func, value: Column | str) -> ChunkedWindowFunction:
    return ChunkedWindowFunction(
        within=lambda window: agg_func(value).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summary=lambda _: agg_func(value),
        carry=lambda summary, window: agg_func(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda within, carry: F.coalesce(carry, within),
    )


def _nearest_non_null(lag_or_lead: str, value: Column, window: WindowSpec) -> Column:
    offset = F.lit(1)
    default = F.lit(None)
    ignore_nulls = F.lit(True)
    return F.call_function(lag_or_lead, value, offset, default, ignore_nulls).over(
        window
    )


def _offset_function(
    lag_or_lead: str, boundary_agg, value: Column
) -> ChunkedWindowFunction:
    return ChunkedWindowFunction(
        within=lambda window: _nearest_non_null(lag_or_lead, value, window),
        summary=lambda sort_key: boundary_agg(
            value, F.when(value.isNotNull(), sort_key)
        ),
        carry=lambda summary, window: _nearest_non_null(lag_or_lead, summary, window),
        combine=F.coalesce,
    )


def lag_non_null(value: Column | str) -> ChunkedWindowFunction:
    """Return the nearest preceding non-null value."""
    return _offset_function("lag", F.max_by, as_column(value))


def lead_non_null(value: Column | str) -> ChunkedWindowFunction:
    """Return the nearest following non-null value."""
    return _offset_function("lead", F.min_by, as_column(value))


def row_number() -> ChunkedWindowFunction:
    """Return the 1-based row number within the group."""
    return replace(running_sum(F.lit(1)), within=lambda _: F.col(_CHUNK_ROW_NUMBER_COL))


def next_row_number(condition: Column) -> ChunkedWindowFunction:
    """Return the row number of the next row that matches `condition`, or null if there is none."""
    match_position = F.when(condition, F.col(_CHUNK_ROW_NUMBER_COL))

    def carry(summary: Column, window: WindowSpec) -> Column:
        offset = F.sum(summary["rows"]).over(window.rowsBetween(*_PRECEDING_FRAME))
        next_chunk_match = _nearest_non_null(
            "lead", _add_carry(summary["first"], offset), window
        )
        return F.struct(offset.alias("offset"), next_chunk_match.alias("beyond"))

    return ChunkedWindowFunction(
        within=lambda window: _nearest_non_null("lead", match_position, window),
        summary=lambda _: F.struct(
            F.count("*").alias("rows"), F.min(match_position).alias("first")
        ),
        carry=carry,
        combine=lambda within, carry: F.coalesce(
            _add_carry(within, carry["offset"]), carry["beyond"]
        ),
    )


def running_sum(value: Column | str) -> ChunkedWindowFunction:
    """Return the sum up to and including the current row. `value` must not be null."""
    return _cumulative_aggregate(F.sum, value, _RUNNING_FRAME, _add_carry)


def running_count(condition: Column) -> ChunkedWindowFunction:
    """Count the rows that match `condition`, up to and including the current row."""
    return running_sum(F.when(condition, 1).otherwise(0))


def running_min(value: Column | str) -> ChunkedWindowFunction:
    """Return the minimum up to and including the current row."""
    return _cumulative_aggregate(F.min, value, _RUNNING_FRAME, F.least)


def running_max(value: Column | str) -> ChunkedWindowFunction:
    """Return the maximum up to and including the current row."""
    return _cumulative_aggregate(F.max, value, _RUNNING_FRAME, F.greatest)


def earlier_max(value: Column | str) -> ChunkedWindowFunction:
    """Return the maximum over the preceding rows, or null for a group's first row."""
    return _cumulative_aggregate(F.max, value, _PRECEDING_FRAME, F.greatest)


def group_sum(value: Column | str) -> ChunkedWindowFunction:
    """Return the sum over the entire group."""
    return _group_aggregate(F.sum, value)


def group_count(condition: Column) -> ChunkedWindowFunction:
    """Count the rows in the entire group that match `condition`."""
    return group_sum(F.when(condition, 1).otherwise(0))


def group_max(value: Column | str) -> ChunkedWindowFunction:
    """Return the maximum over the entire group."""
    return _group_aggregate(F.max, value)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null keys and sorted ascending, with large groups split into chunks.

    Chained calls to `add` and `where` share one shuffle and one sort. Each `add` rereads the split
    groups to compute their chunk summaries.
    """

    _frame: DataFrame
    _by: tuple[str, ...]
    _order: tuple[str, ...]
    _chunk_columns: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        *,
        lags: Mapping[str, str] | None = None,
        sample_from: DataFrame | None = None,
        largest_group: int | None = None,
    ) -> OrderedGroups:
        """Split skewed groups at boundary rows that are sampled eagerly, before the query runs.

        Boundaries use the full sort key, so even many rows with the same timestamp can be split.

        Args:
            df: The input rows. Rows that tie on `order` must be interchangeable.
            by: The grouping columns.
            order: The columns to sort by within each group.
            lags: Maps each output column to the non-null source column to lag by one row. Unlike
                `lag_non_null`, these need no summaries: the row before a chunk is a boundary row.
            sample_from: A cheaper DataFrame to sample when `df` is expensive to compute. Its `by`
                and `order` columns must have a similar distribution.
            largest_group: An upper bound on group size, if known. Sampling is skipped when the
                bound rules out skew.
        """
        lags = lags or {}
        if lags and sample_from is not None:
            raise ValueError("lags need a sample of the rows themselves")

        boundaries = None
        if largest_group is None or skew.may_be_skewed(df.sparkSession, largest_group):
            boundaries = _sample_chunk_boundaries(
                df if sample_from is None else sample_from, by, order, lags
            )
        if boundaries is None:
            return cls(df, tuple(by), tuple(order))._numbered(lags)

        chunked = _assign_chunks(df, boundaries, by, order)
        groups = cls(
            chunked, tuple(by), tuple(order), (_IS_SPLIT_COL, _CHUNK_COL)
        )._numbered(lags)
        return groups._across_cuts(boundaries, lags) if lags else groups

    @classmethod
    def of_distinct(
        cls, df: DataFrame, by: Sequence[str], order: str, width: int = 65_536
    ) -> OrderedGroups:
        """Split every group into ranges of an integer column that is unique within the group.

        No chunk exceeds `width` rows and no sampling is needed. `by` may be empty.
        """
        chunked = df.withColumn(_CHUNK_COL, floor_div(order, width))
        return cls(chunked, tuple(by), (order,), (_CHUNK_COL,))._numbered({})

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns and without the internal chunk columns."""
        return self._frame.drop(_CHUNK_ROW_NUMBER_COL, *self._chunk_columns)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. Window functions added afterwards see only the remaining rows."""
        return replace(self, _frame=self._frame.where(condition))._numbered({})

    def add(self, **window_funcs: ChunkedWindowFunction) -> OrderedGroups:
        """Add or replace one column per window function."""
        window = self._window()
        df = self._frame.withColumns(
            {name: func.within(window) for name, func in window_funcs.items()}
        )
        if self._chunk_columns:
            combined = {
                name: func.combine(F.col(name), F.col(f"_carry_{name}"))
                for name, func in window_funcs.items()
            }
            df = (
                df.join(
                    self._carries(window_funcs),
                    [*self._by, *self._chunk_columns],
                    "left",
                )
                .withColumns(combined)
                .select(*df.columns)
            )
        return replace(self, _frame=df)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._by, *self._chunk_columns).orderBy(*self._order)

    def _numbered(self, lags: Mapping[str, str]) -> OrderedGroups:
        window = self._window()
        new_columns = {
            name: F.lag(column).over(window) for name, column in lags.items()
        }
        new_columns[_CHUNK_ROW_NUMBER_COL] = F.row_number().over(window).cast("long")
        return replace(self, _frame=self._frame.withColumns(new_columns))

    def _across_cuts(
        self, boundaries: DataFrame, lags: Mapping[str, str]
    ) -> OrderedGroups:
        """Fill the lag columns of each chunk's first row from the preceding boundary row."""
        previous_boundary = F.get("_cuts", F.col(_CHUNK_COL) - 1)
        df = (
            self._frame.join(boundaries, list(self._by), "left")
            .withColumns(
                {name: F.coalesce(name, previous_boundary[name]) for name in lags}
            )
            .select(*self._frame.columns)
        )
        return replace(self, _frame=df)

    def _carries(self, window_funcs: dict[str, ChunkedWindowFunction]) -> DataFrame:
        """Return one row per chunk of each split group, with the carries from its other chunks."""
        is_sampled = _IS_SPLIT_COL in self._chunk_columns
        split_rows = self._frame.where(_IS_SPLIT_COL) if is_sampled else self._frame
        sort_key = F.struct(*self._order)
        summary_window = Window.partitionBy(*self._by).orderBy(_CHUNK_COL)
        carry_funcs = {f"_carry_{name}": func for name, func in window_funcs.items()}
        carries = (
            split_rows.groupBy(*self._by, *self._chunk_columns)
            .agg(
                *(
                    func.summary(sort_key).alias(name)
                    for name, func in carry_funcs.items()
                )
            )
            .withColumns(
                {
                    name: func.carry(F.col(name), summary_window)
                    for name, func in carry_funcs.items()
                }
            )
        )
        # The rows are already partitioned by chunk, so each task receives only its own few carries.
        return carries.hint("shuffle_hash")


def _sample_chunk_boundaries(
    df: DataFrame, by: Sequence[str], order: Sequence[str], lags: Mapping[str, str]
) -> DataFrame | None:
    """Return each skewed group's sorted chunk-end rows as `_cuts`, or None if there is no skew."""
    lag_columns = (F.col(column).alias(name) for name, column in lags.items())
    boundary = F.struct(F.struct(*order).alias("_key"), *lag_columns)
    sample = skew.chunk_sample(df.select(*dict.fromkeys([*by, *order, *lags.values()])))
    if sample is None:
        return None
    step = skew.SAMPLES_PER_CHUNK
    return skew.materialize_summary(
        sample.groupBy(*by)
        .agg(F.sort_array(F.collect_list(boundary)).alias("_cuts"))
        .where(F.size("_cuts") >= skew.SAMPLES_PER_HOT_KEY)
        .withColumn(
            "_cuts", F.filter("_cuts", lambda _, index: index % step == step // 2)
        )
    )


def _assign_chunks(
    df: DataFrame, boundaries: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign each row a chunk by binary search of its group's boundaries, unrolled for codegen."""
    chunked = df.join(boundaries, list(by), "left").withColumns(
        {_IS_SPLIT_COL: F.col("_cuts").isNotNull(), _CHUNK_COL: F.lit(0)}
    )
    chunk = F.col(_CHUNK_COL)
    sort_key = F.struct(*order)
    for bit in reversed(range(skew.get_max_chunks(df.sparkSession).bit_length())):
        step = 1 << bit
        is_after_boundary = F.get("_cuts", chunk + (step - 1))["_key"] < sort_key
        chunked = chunked.withColumn(
            _CHUNK_COL, chunk + F.when(is_after_boundary, step).otherwise(0)
        )
    # Stop the optimizer from tracing this join key back to the scan; that cost doubles per step.
    return with_column_barrier(
        chunked.select(*df.columns, _IS_SPLIT_COL, _CHUNK_COL), _CHUNK_COL, chunk
    )
