"""Helpers for building complex expressions over array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it on each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def count_below(sorted_array: Column, limit: Column) -> Column:
    """Count the elements less than `limit` in an ascending array, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.try_element_at(sorted_array, candidate) < limit, candidate
        ).otherwise(count)

    highest_bit = F.log2(F.size(sorted_array) + 1).cast("int")
    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)
