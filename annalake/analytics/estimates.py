"""Approximate aggregates that use fixed-size sketches to avoid shuffling every value."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.plans.reports import event_spans
from annalake.sources.events import all_user_events, user_events
from annalake.sources.tables import read_bronze
from annalake.storage.lake import BRONZE_TABLE, create_lake_from_data_dir

DAILY_SKETCH_TABLE = "changed_user_sketches"

# 2**14 registers: 8 KB per day and a standard error below one percent.
_SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch that tracks n values has an error of at most 3.5 / n of the row count.
_FREQUENCY_ERROR_FACTOR = 3.5


def build_daily_user_sketches(bronze_df: DataFrame) -> DataFrame:
    """Return the exact user event count and a HyperLogLog sketch of user IDs for each `source_ts` date."""
    events_df = user_events(bronze_df.where(F.isnotnull("source_ts")), "source_ts")
    # Hash the key because the sketch ignores empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64("_id"), _SKETCH_PRECISION)
    events_by_day = events_df.groupBy(F.to_date("source_ts").alias("day"))
    return events_by_day.agg(
        F.count("*").alias("row_count"), user_sketch.alias("users")
    )


def estimate_changed_users_between(
    sketches_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the approximate count of distinct `users` who changed in an inclusive date range."""
    in_range_df = sketches_df.where(F.col("day").between(start_date, end_date))
    return in_range_df.agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users")
    )


def estimate_changed_users_by_day(
    sketches_df: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Estimate distinct users for each day that has a sketch and for the trailing window ending on that day."""
    exploded_df = sketches_df.withColumn(
        "days_later", F.explode(F.lit(list(range(trailing_days))))
    )
    is_same_day = F.col("days_later") == 0
    daily_df = exploded_df.groupBy(F.date_add("day", "days_later").alias("day")).agg(
        F.max(F.when(is_same_day, F.col("row_count"))).alias("row_count"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("users"))).alias("users_day"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_week"),
    )
    return daily_df.where(F.isnotnull("row_count"))


def estimate_span_quantiles(
    bronze_df: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of the minutes between each user's first and last event; empty if there are no spans."""
    spans_df = event_spans(all_user_events(bronze_df, "source_ts"), "source_ts")
    probabilities = [percentile / 100 for percentile in percentiles]
    summary_df = spans_df.agg(
        F.lit(list(percentiles)).alias("percent"),
        F.count("*").alias("users"),
        F.percentile_approx("span_minutes", probabilities, _QUANTILE_ACCURACY).alias(
            "span_minutes"
        ),
    )
    quantiles_df = summary_df.select(
        "users", F.inline(F.arrays_zip("percent", "span_minutes"))
    )
    return quantiles_df.select("percent", "users", "span_minutes")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Find, in one pass, all values with a relative frequency of at least `support` and none below `support / 2`."""
    max_items_tracked = math.ceil(_FREQUENCY_ERROR_FACTOR / (support / 4))
    sketches = [
        F.struct(
            F.lit(name).alias("field"),
            F.call_function(
                "approx_top_k",
                F.col(name),
                F.lit(math.ceil(2 / support)),
                F.lit(max_items_tracked),
            ).alias("top"),
        )
        for name in columns
    ]
    summary_df = df.agg(
        F.array(*sketches).alias("sketches"), F.count("*").alias("total_rows")
    )
    candidates_df = summary_df.select(F.inline("sketches"), "total_rows").select(
        "field", F.inline("top").alias("value", "estimated_rows"), "total_rows"
    )
    return candidates_df.where(
        F.isnotnull("value")
        & (F.col("estimated_rows") >= F.col("total_rows") * 0.75 * support)
    )


def approx_changed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct changed users per day and trailing week from stored daily sketches."""
    lake = create_lake_from_data_dir(spark, data_dir)
    sketches_df = lake.gold.publish(
        DAILY_SKETCH_TABLE, build_daily_user_sketches(lake.bronze.read(BRONZE_TABLE))
    )
    return estimate_changed_users_by_day(sketches_df)


def approx_event_span_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate quantiles of the first-to-last event spans that the user report averages."""
    return estimate_span_quantiles(read_bronze(spark, data_dir), percentiles)


def approx_frequent_values(
    spark: SparkSession, data_dir: str, support: float = 0.002
) -> DataFrame:
    """Find the hot user keys and placeholder contact values that skew the history."""
    events_df = all_user_events(read_bronze(spark, data_dir), "email", "phone")
    return find_frequent_values(events_df, events_df.columns, support)
