"""Null-safe comparison and ordering expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(*cols: Column | str) -> Column:
    """Build a sort key that orders by `cols` ascending with nulls last, for use in sorts, `max_by` and `<`."""
    fields = []
    for index, col in enumerate(cols):
        column = F.col(col) if isinstance(col, str) else col
        fields += [
            column.isNull().alias(f"absent_{index}"),
            column.alias(f"value_{index}"),
        ]
    return F.struct(*fields)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def differs(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, like SQL's `IS DISTINCT FROM`."""
    return ~left.eqNullSafe(right)
