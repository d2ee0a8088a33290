"""Number formats of the text digests.

``format_number`` rounds the binary double half-to-even with ',' grouping,
the same digits Python's ``format(x, ',.2f')`` prints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grouped(x: Column, places: int) -> Column:
    """x with ',' thousands groups and ``places`` decimals."""
    return F.format_number(x, places)


def plain(x: Column, places: int) -> Column:
    """x with ``places`` decimals and no grouping."""
    return F.regexp_replace(F.format_number(x, places), ",", "")


def percent(share: Column, places: int = 1) -> Column:
    """A fraction as a percentage number (share * 100) with ``places`` decimals."""
    return plain(share * F.lit(100.0), places)


def or_none(s: Column) -> Column:
    """A NULL label printed as 'None'."""
    return F.coalesce(s, F.lit("None"))


def ordered_join(items: Column, order: Column, text: Column, sep: str = "\n") -> Column:
    """Aggregate: join ``text`` values by ``order`` with ``sep``; NULL rows are skipped.

    ``items`` is a condition; rows where it is false are left out.
    """
    collected = F.collect_list(F.when(items, F.struct(order.alias("o"), text.alias("t"))))
    return F.array_join(F.transform(F.array_sort(collected), lambda s: s["t"]), sep)
