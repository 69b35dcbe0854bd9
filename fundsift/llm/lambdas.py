"""Helpers for array expressions that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    log2,
    reverse,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def _strides(items: Column) -> Column:
    """Return the power-of-two strides needed to span an array."""
    exponents = sequence(lit(0), log2(size(items) + 1).cast("int"))
    return transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. ``merge`` must have 0 as its identity element.

    The stride doubles on each pass, since appending one element at a time would be quadratic.
    """

    def apply_stride(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda item, index: merge(item, coalesce(get(acc, index - stride), lit(0))),
        )

    return let(values, lambda items: aggregate(_strides(items), items, apply_stride))


def sorted_contains(items: Column, value: Column) -> Column:
    """Like ``array_contains``, but uses binary search. The array must be sorted and non-empty."""

    def advance(index: Column, stride: Column) -> Column:
        return when(get(items, index + stride) <= value, index + stride).otherwise(
            index
        )

    return get(items, aggregate(reverse(_strides(items)), lit(0), advance)) == value
