"""Compute each group's share of a grand total."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_share(
    df: DataFrame, count_column: str, share: str, total: str | None = None
) -> DataFrame:
    """Add each group's fraction of the sum of `count_column` as `share`, and the sum itself as `total` if given.

    The sum is a scalar subquery, because an unpartitioned window would move all groups to one task.
    """
    with_total_df = df.withColumn(
        total or "_total", df.agg(F.sum(count_column)).scalar()
    )
    return with_total_df.withColumn(
        share, F.col(count_column) / F.col(total or "_total")
    ).drop("_total")
