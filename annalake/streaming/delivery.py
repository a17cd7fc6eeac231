"""Streaming deduplication and late-event routing."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from annalake.errors import DataError
from annalake.operators.repeats import deduplicate_stream
from annalake.operators.windows import running_max, with_windows
from annalake.sources.tables import BRONZE_COLUMNS, read_bronze
from annalake.storage.lake import create_scratch_layer
from annalake.storage.layer import Commit, Layer
from annalake.streaming.replay import replay, replay_in_order
from annalake.streaming.runner import start_job

UNIQUE_TABLE = "unique_events"
ON_TIME_TABLE = "on_time_events"
LATE_TABLE = "late_events"
_PROGRESS_TABLE = "stream_progress"
_PROGRESS_COLUMNS = ("stream_name", "read_ts", "source_ts")
# Key of the commit mark for the latest routed `read_ts`, stored as a string that sorts chronologically.
_ROUTED_THROUGH = "late_routing_read_ts"


def start_deduplication(
    events: DataFrame, layer: Layer, every: timedelta | None = None
) -> StreamingQuery:
    """Append the first row per uuid to a table. No watermark is set, so duplicates are dropped however late."""

    def append_batch(commit: Commit, batch: DataFrame) -> None:
        commit.record(
            UNIQUE_TABLE, rows_inserted=commit.append(UNIQUE_TABLE, batch)["rows"]
        )

    return start_job(
        "deduplication",
        deduplicate_stream(events, ["uuid"]),
        layer,
        append_batch,
        every,
    )


def start_late_routing(
    events: DataFrame,
    layer: Layer,
    tolerance: timedelta = timedelta(hours=1),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Route each event to the on-time or late table. Events must arrive in `read_ts` order.

    An event is late if its `source_ts` is more than `tolerance` behind its high-water mark (`high_mark`):
    the maximum `source_ts` that its CDC stream delivered at an earlier `read_ts`. Spark's built-in watermark
    is unsuitable because it is shared by all CDC streams and depends on micro-batch boundaries.
    An out-of-order batch fails the job because its events cannot be classified.
    """

    def route_batch(commit: Commit, batch: DataFrame) -> None:
        commit.create(_PROGRESS_TABLE, batch.select(*_PROGRESS_COLUMNS).schema)
        previous_progress = commit.read(_PROGRESS_TABLE)
        combined = batch.withColumn("is_event", F.lit(True)).unionByName(
            previous_progress, allowMissingColumns=True
        )
        # Break `read_ts` ties by `source_ts`, so rows read at the same time cannot make each other late.
        max_source_ts = running_max(F.col("source_ts"))
        with_high_mark = with_windows(
            combined, ["stream_name"], ["read_ts", "source_ts"], high_mark=max_source_ts
        )
        is_late = F.col("source_ts") < F.col("high_mark") - tolerance
        written, stats = commit.route(
            with_high_mark.where("is_event").select(*BRONZE_COLUMNS, "high_mark"),
            F.when(is_late, LATE_TABLE).otherwise(ON_TIME_TABLE),
            {ON_TIME_TABLE: BRONZE_COLUMNS, LATE_TABLE: (*BRONZE_COLUMNS, "high_mark")},
            measures={
                "first_read": F.min("read_ts").cast("string"),
                "last_read": F.max("read_ts").cast("string"),
            },
        )
        if stats["first_read"]:
            if stats["first_read"] < (
                last_routed_ts := commit.marks.get(_ROUTED_THROUGH, "")
            ):
                raise DataError(
                    f"Events read at {stats['first_read']} came after those read at {last_routed_ts}."
                )
            commit.marks[_ROUTED_THROUGH] = stats["last_read"]
            progress = written.select(*_PROGRESS_COLUMNS).unionByName(previous_progress)
            commit.replace(
                _PROGRESS_TABLE,
                _summarise_progress(
                    progress, F.lit(stats["last_read"]).cast("timestamp_ntz")
                ),
            )
        for table in (ON_TIME_TABLE, LATE_TABLE):
            commit.record(table, rows_inserted=stats[table])

    if LATE_TABLE not in layer.snapshot().tables:
        with layer.commit() as init_commit:
            init_commit.create(
                LATE_TABLE,
                events.select(
                    *BRONZE_COLUMNS, F.col("source_ts").alias("high_mark")
                ).schema,
            )
    return start_job("late_routing", events, layer, route_batch, every)


def _summarise_progress(progress: DataFrame, last_read_ts: Column) -> DataFrame:
    """Return each CDC stream's maximum timestamps in up to two rows: events at `last_read_ts` and events before it.

    The groups stay separate because the next batch may contain more events with the same `read_ts`.
    """
    grouped = progress.groupBy("stream_name", F.col("read_ts") == last_read_ts)
    latest = grouped.agg(
        F.max("read_ts").alias("read_ts"), F.max("source_ts").alias("source_ts")
    )
    return latest.select(*_PROGRESS_COLUMNS)


def stream_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once event stream and return the unique events."""
    layer = create_scratch_layer(spark)
    start_deduplication(replay(spark, data_dir, "users_cdc"), layer).awaitTermination()
    return layer.read(UNIQUE_TABLE)


def stream_late_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route events that lag too far behind their stream's high-water mark to the late table, and return them."""
    layer = create_scratch_layer(spark)
    replay_in_order(
        read_bronze(spark, data_dir),
        "read_ts",
        lambda events: start_late_routing(events, layer),
    )
    return layer.read(LATE_TABLE).select(
        "uuid", "read_ts", "stream_name", "source_ts", "high_mark"
    )
