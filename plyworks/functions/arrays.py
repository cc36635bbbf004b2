"""Helpers for per-row array operations that must avoid quadratic cost in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a select expression so the optimizer won't inline it in later filters or projections."""
    return F.explode(F.array(value))


def indices(start: Column, stop: Column) -> Column:
    """Return the integers in `[start, stop)`, or an empty array if the range is empty."""
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride at each step (Hillis-Steele)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        n_steps = F.length(F.bin(F.size(array)))
        return F.aggregate(indices(F.lit(0), n_steps), array, scan_step)

    return let(values, scan)
