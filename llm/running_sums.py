"""Running sums over an array column, as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 128


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def _appended(numbers: Column, before: Column) -> Column:
    """``before`` and the sums that follow it, one more than there are numbers."""
    return F.aggregate(numbers, F.array(before), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))


def running_sums(numbers: Column) -> Column:
    """The sum up to each number of an array of integers.

    Appending copies an array, so sums grow in blocks that start from the totals of the blocks before.
    """
    def in_blocks(held: Column) -> Column:
        starts = F.when(F.size(held) > 0, F.sequence(F.lit(1), F.size(held), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
        return computed_once(F.transform(starts, lambda at: F.slice(held, at, BLOCK)), joined)

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, n: total + n))
        sums = F.zip_with(blocks, F.slice(_appended(totals, F.lit(0)), F.lit(1), F.size(blocks)),
                          lambda block, before: F.slice(_appended(block, before), F.lit(2), F.size(block)))
        return F.flatten(sums)

    return computed_once(numbers, in_blocks)
