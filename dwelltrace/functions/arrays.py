"""List expressions that built-in functions leave out."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once per row even where a lambda refers to it."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def at(numbers: Column, index: Column) -> Column:
    """The element at a place counted from 0, or 0 outside the list."""
    return F.coalesce(F.get(numbers, index), F.lit(0))


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, by an operation that 0 does not affect.

    The reach doubles at each step, so n elements cost n log n, where appending would cost n * n.
    """

    def widen(so_far: Column, reach: Column) -> Column:
        return F.transform(so_far, lambda own, i: combine(own, at(so_far, i - reach)))

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1)).cast("int"))
        reaches = F.transform(steps, lambda step: F.pow(2, step).cast("int"))
        return F.aggregate(reaches, array, widen)

    return bind(numbers, scan)
