"""Places of values among sorted bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bounds_up_to(value: Column, bounds: Column) -> Column:
    """How many of the sorted array ``bounds`` are not above ``value``, by halving; null for null."""
    steps = F.sequence(F.lit(1), F.length(F.bin(F.size(bounds).cast("bigint"))))

    def halve(a: Column, _: Column) -> Column:
        middle = F.shiftright(a["low"] + a["high"], 1)
        done, up = a["low"] >= a["high"], F.get(bounds, middle) <= value
        return F.struct(F.when(done | ~up, a["low"]).otherwise(middle + 1).alias("low"),
                        F.when(done | up, a["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(0).alias("low"), F.size(bounds).alias("high"))
    return F.when(value.isNotNull(), F.aggregate(steps, start, halve, lambda a: a["low"]))
