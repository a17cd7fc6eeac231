"""Helpers for columns that are expensive to compute, such as parsed JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Catalyst inlines a regular column's expression into every filter on it, which would parse the
    same JSON repeatedly. A single-row generator acts as an optimisation barrier that prevents this.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
