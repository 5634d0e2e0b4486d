"""Text formats of the session summary line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def kid_text(kid: Column) -> Column:
    """'true', 'false' or 'null' for a three-valued label."""
    return F.when(kid, F.lit("true")).when(~kid, F.lit("false")).otherwise(F.lit("null"))


def consumed_items(played: Column, rated: Column, reviewed: Column) -> Column:
    """Distinct keys of the three maps, ascending by code point."""
    return F.array_sort(F.array_union(F.array_union(F.map_keys(played), F.map_keys(rated)),
                                      F.map_keys(reviewed)))


def summary_line(user: Column, start: Column, end: Column, kid: Column, items: Column) -> Column:
    """``user,start,end<TAB>kid,item,item`` with times zero-padded to 10 digits.

    A null user prints as 'null'; no items leaves the trailing comma.
    """
    return F.format_string("%s,%010d,%010d\t%s,%s", user, start, end, kid_text(kid),
                           F.array_join(items, ","))
