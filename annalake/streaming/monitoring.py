"""Streaming metrics and alerts on CDC event volume.

These jobs set no watermark: events can arrive weeks late and must still count in their event-time window.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from annalake.functions.times import start_of_minute
from annalake.operators.repeats import deduplicate_stream
from annalake.sources.events import extract_event_columns, user_events
from annalake.storage.keyed import KeyedTable
from annalake.storage.lake import create_scratch_layer
from annalake.storage.layer import Commit, Layer
from annalake.streaming.replay import replay
from annalake.streaming.runner import start_job

CHANGE_COUNTS = KeyedTable("change_counts", ("event_minute", "object"))
BUSY_USERS = KeyedTable("busy_user_alerts", ("_id", "window_start"))

_COUNTED_CHANGES = {"inserts": "INSERT", "updates": "UPDATE", "deletes": "DELETE"}


def start_change_counts(
    events: DataFrame, layer: Layer, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain row counts per event-time minute, collection and change type."""
    type_counts = {
        name: F.count_if(F.col("change_type") == value)
        for name, value in _COUNTED_CHANGES.items()
    }
    counts = (
        extract_event_columns(events, "source_ts", "object", "change_type")
        .groupBy(start_of_minute("source_ts").alias("event_minute"), "object")
        .agg(
            F.count("*").alias("row_count"),
            *(count.alias(name) for name, count in type_counts.items()),
            (F.count("*") - sum(type_counts.values())).alias("others"),
        )
    )

    def upsert_batch(commit: Commit, batch: DataFrame) -> None:
        commit.record(
            CHANGE_COUNTS.name, rows_written=CHANGE_COUNTS.upsert(commit, batch)["rows"]
        )

    return start_job("change_counts", counts, layer, upsert_batch, every, "update")


def start_busy_user_alerts(
    events: DataFrame,
    layer: Layer,
    min_events: int = 5,
    window: str = "10 minutes",
    slide: str = "5 minutes",
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain one alert for each user and sliding window with at least `min_events` distinct events."""
    timestamped_events = user_events(
        events.where(F.isnotnull("source_ts")), "uuid", "source_ts"
    )
    windowed = timestamped_events.withColumn(
        "span", F.window("source_ts", window, slide)
    ).select(
        "_id",
        F.col("span.start").alias("window_start"),
        F.col("span.end").alias("window_end"),
        "uuid",
    )
    deduplicated = deduplicate_stream(windowed, ["_id", "window_start", "uuid"])
    counts = deduplicated.groupBy("_id", "window_start", "window_end").agg(
        F.count("*").alias("events")
    )

    def upsert_batch(commit: Commit, batch: DataFrame) -> None:
        commit.record(
            BUSY_USERS.name, rows_written=BUSY_USERS.upsert(commit, batch)["rows"]
        )

    return start_job(
        "busy_users",
        counts.where(F.col("events") >= min_events),
        layer,
        upsert_batch,
        every,
        "update",
    )


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CDC events per event-time minute and collection as they arrive, and return the counts."""
    layer = create_scratch_layer(spark)
    events = replay(
        spark, data_dir, "users_cdc", ["source_ts", "object", "source_metadata"]
    )
    start_change_counts(events, layer).awaitTermination()
    return CHANGE_COUNTS.read(layer.snapshot())


def stream_busy_user_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an alert whenever a user's document changes unusually often, and return the alerts."""
    layer = create_scratch_layer(spark)
    events = replay(
        spark, data_dir, "users_cdc", ["uuid", "source_ts", "object", "payload"]
    )
    start_busy_user_alerts(events, layer).awaitTermination()
    return BUSY_USERS.read(layer.snapshot())
