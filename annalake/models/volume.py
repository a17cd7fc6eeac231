"""Forecast hourly change event volume, for ingestion capacity planning and detecting silent outages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annalake.functions.times import instant, minute_boundaries_between
from annalake.storage.lake import BRONZE_TABLE, Lake, create_lake_from_data_dir
from annalake.storage.layer import Figures
from annalake.storage.scratch import stage

FORECAST_TABLE = "event_volume_forecast"

_HOURS_PER_WEEK = 168
# Weight of each week relative to the next. The last two weeks outweigh all the others; the last one alone does not.
_DECAY_FACTOR = 0.6


def compute_hourly_volume(bronze: DataFrame, cutoff: datetime) -> DataFrame:
    """Count distinct `events` per `week` and `hour` of the week, through week 0, which starts at the cutoff."""
    hour_offset = F.floor(minute_boundaries_between(instant(cutoff), "source_ts") / 60)
    events = bronze.where(
        F.col("source_ts")
        < F.timestamp_add("HOUR", F.lit(_HOURS_PER_WEEK), instant(cutoff))
    )
    return events.groupBy(
        F.floor(hour_offset / _HOURS_PER_WEEK).alias("week"),
        F.pmod(hour_offset, _HOURS_PER_WEEK).alias("hour"),
    ).agg(F.count_distinct("uuid").alias("events"))


def forecast_week(volume: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the actual, predicted and previous-week event counts for each hour of week 0.

    The forecast extrapolates a linear trend from all earlier weekly totals and allocates the result according
    to those weeks' hourly distribution. Slope and level are recency-weighted medians, so the trend is robust
    to a single outlier week but follows a sustained change. `volume` has one row per hour.
    """
    totals = (
        volume.where(F.col("week") < 0)
        .groupBy("week")
        .agg(F.sum("events").alias("total"))
    )
    week_window = Window.orderBy("week")
    weight = F.ceil(1e9 * F.pow(_DECAY_FACTOR, -F.col("week")))
    weekly_change = (F.col("total") - F.lag("total").over(week_window)) / (
        F.col("week") - F.lag("week").over(week_window)
    )
    slope = F.coalesce(
        F.percentile("rise", 0.5, weight).over(Window.partitionBy()), F.lit(0.0)
    )
    extrapolated = totals.withColumn("rise", weekly_change).withColumn(
        "level", F.col("total") - slope * F.col("week")
    )
    expected_total = F.greatest(F.percentile("level", 0.5, weight), F.lit(0.0))
    scale = extrapolated.agg(F.try_divide(expected_total, F.sum("total"))).scalar()

    def sum_events_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("events"))), F.lit(0))

    all_hours = volume.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1).toDF("hour")
    hourly_counts = (
        volume.unionByName(all_hours, allowMissingColumns=True)
        .groupBy("hour")
        .agg(
            sum_events_where(F.col("week") == 0).alias("actual_events"),
            sum_events_where(F.col("week") == -1).alias("week_earlier_events"),
            sum_events_where(F.col("week") < 0).alias("learned_events"),
        )
    )
    return hourly_counts.select(
        F.timestamp_add("HOUR", "hour", instant(cutoff)).alias("hour_start"),
        "actual_events",
        F.coalesce(F.col("learned_events") * scale, F.lit(0.0)).alias(
            "predicted_events"
        ),
        "week_earlier_events",
    )


def publish_forecast(lake: Lake, cutoff: datetime) -> Figures:
    """Write the forecast for the week starting at the cutoff; record its MAE and that of a previous-week baseline."""

    def mean_absolute_error(prediction_column: str) -> Column:
        return F.avg(F.abs(F.col(prediction_column) - F.col("actual_events")))

    with lake.gold.commit() as commit:
        metrics = commit.replace(
            FORECAST_TABLE,
            forecast_week(
                stage(compute_hourly_volume(lake.bronze.read(BRONZE_TABLE), cutoff)),
                cutoff,
            ),
            measures={
                "forecast_error": mean_absolute_error("predicted_events"),
                "week_earlier_error": mean_absolute_error("week_earlier_events"),
            },
            columns=("hour_start", "actual_events", "predicted_events"),
        )
        return commit.record(
            FORECAST_TABLE, rows_inserted=metrics.pop("rows"), **metrics
        )


def event_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 1, 26)
) -> DataFrame:
    """Forecast a week of hourly change volume from earlier weeks and return predicted and actual counts."""
    lake = create_lake_from_data_dir(spark, data_dir)
    publish_forecast(lake, cutoff)
    return lake.gold.read(FORECAST_TABLE)
