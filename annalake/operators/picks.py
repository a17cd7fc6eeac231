"""Select the first or last row per key, using partial aggregation to reduce hot keys before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Column | str, **aggregates: Column
) -> DataFrame:
    """Return the row with the smallest non-null `order` per key, plus `aggregates` over all rows of the key."""
    return _select_per_key(F.min_by, df, key, order, aggregates)


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Column | str, **aggregates: Column
) -> DataFrame:
    """Return the row with the largest non-null `order` per key, plus `aggregates` over all rows of the key."""
    return _select_per_key(F.max_by, df, key, order, aggregates)


def _select_per_key(
    selector: Callable[..., Column],
    df: DataFrame,
    key: Sequence[str],
    order: Column | str,
    aggs: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key]
    aggregated_df = df.groupBy(*key).agg(
        selector(F.struct(*value_columns), order).alias("_picked"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    return aggregated_df.select(
        *(name if name in key else f"_picked.{name}" for name in df.columns), *aggs
    )
