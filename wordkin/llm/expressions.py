"""Helpers for per-row array operations that use native Spark expressions and require no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, expr, inline, size, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def fields(struct: Column) -> Column:
    """Expand an expensive struct into columns so that downstream filters and projections cannot re-evaluate it."""
    return inline(array(struct))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive scan of an array in O(n log n) by stride doubling. ``combine`` must be associative."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    strides = expr(f"array({', '.join(str(1 << power) for power in range(31))})")
    return let(
        values,
        lambda initial: aggregate(
            F.filter(strides, lambda stride: stride < size(initial)), initial, scan_step
        ),
    )
