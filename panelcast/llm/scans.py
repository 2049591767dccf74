"""Running totals over arrays, as DataFrame expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is worked out once even if lambdas inside refer to it."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column], start: int) -> Column:
    """Array whose entry i combines ``start`` and the long ``values`` up to and including i.

    Appending to an array copies it, so totals are taken within blocks of BLOCK entries, then
    over the blocks: the work stays in proportion to the length up to millions of entries.
    ``combine`` is associative and ``start`` its neutral element.  An empty array stays empty.
    """
    def totals(items: Column) -> Column:
        def step(state: Column, item: Column) -> Column:
            last = combine(state["last"], item)
            return F.struct(last.alias("last"), F.array_append(state["all"], last).alias("all"))

        none = F.struct(F.lit(start).cast("long").alias("last"), F.array().cast("array<bigint>").alias("all"))
        return F.aggregate(items, none, step)

    def carried(blocks: Column) -> Column:
        before = F.concat(F.array(F.lit(start).cast("long")), totals(F.transform(blocks, lambda b: b["last"]))["all"])
        return bind(before, lambda before: F.flatten(F.transform(blocks, lambda b, i: bind(
            before[i], lambda sofar: F.transform(b["all"], lambda x: combine(sofar, x))))))

    def blocks(values: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int"))
        return F.transform(numbers, lambda b: totals(F.slice(values, b * BLOCK + 1, BLOCK)))

    return bind(values, lambda values: bind(blocks(values), carried))
