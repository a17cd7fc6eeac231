"""Streaming sessionization of user edits.

Spark's `session_window` requires a watermark, which would drop late events, and sorts all of a user's events
in one task. Instead, time is divided into slots the length of the session gap. Events in one slot always share
a session, so they are pre-aggregated to one time span per user and slot before merging with stored sessions.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from annalake.functions.times import epoch_minutes
from annalake.operators.joins import salted_lookup
from annalake.sources.events import user_events
from annalake.storage.keyed import KeyedTable
from annalake.storage.lake import create_scratch_layer
from annalake.storage.layer import Commit, Layer
from annalake.storage.scratch import stage
from annalake.streaming.replay import replay
from annalake.streaming.runner import start_job

SESSIONS = KeyedTable("edit_sessions", ("_id", "session_start"), bucket_by=("_id",))
# Bucket by user and period so that a batch can read the edits adjacent to its rows, however late they arrive.
_EDITS = KeyedTable(
    "session_edits",
    ("_id", "period", "source_ts", "uuid", "is_deleted"),
    bucket_by=("_id", "period"),
)
_SLOTS_PER_PERIOD = 48


def start_edit_sessions(
    events: DataFrame,
    layer: Layer,
    gap_minutes: int = 30,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain a table of sessions split by inactivity longer than `gap_minutes`. Late events may merge sessions."""
    timestamped_events = user_events(
        events.where(F.isnotnull("source_ts")), "uuid", "source_ts", "is_deleted"
    )
    edits = _with_period(
        timestamped_events.withColumn("slot", _slot("source_ts", gap_minutes))
    )
    return start_job(
        "edit_sessions",
        edits,
        layer,
        partial(_update_sessions, gap_minutes=gap_minutes),
        every,
    )


def _update_sessions(commit: Commit, batch: DataFrame, gap_minutes: int) -> None:
    _EDITS.upsert(commit, batch.distinct())
    first_slot = _slot("session_start", gap_minutes)
    last_slot = _slot("session_end", gap_minutes)
    spans = stage(_merge_spans(_get_spans_to_merge(commit), gap_minutes))

    slots = spans.select(
        "_id",
        "merged_start",
        F.explode(F.sequence(first_slot, last_slot)).alias("slot"),
    ).distinct()
    sessions = _count_edits(_EDITS.stored_near(commit, _with_period(slots)), slots)
    superseded_sessions = spans.where(
        ~F.col("is_new") & (F.col("session_start") != F.col("merged_start"))
    )
    changes = sessions.unionByName(
        superseded_sessions.select(*SESSIONS.key), allowMissingColumns=True
    )
    commit.record(
        SESSIONS.name,
        rows_written=SESSIONS.upsert(commit, changes, delete=F.isnull("events"))[
            "rows"
        ],
    )


def _slot(timestamp_col: str, gap_minutes: int) -> Column:
    return F.floor(epoch_minutes(timestamp_col) / gap_minutes)


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn("period", F.floor(F.col("slot") / _SLOTS_PER_PERIOD))


def _get_spans_to_merge(commit: Commit) -> DataFrame:
    """Return one span per user and slot for the new edits, unioned with those users' stored sessions."""
    new_spans = stage(
        commit.added(_EDITS.name)
        .groupBy("_id", "slot")
        .agg(
            F.min("source_ts").alias("session_start"),
            F.max("source_ts").alias("session_end"),
        )
        .select("_id", "session_start", "session_end", F.lit(True).alias("is_new"))
    )
    if SESSIONS.name not in commit.tables:
        return new_spans
    stored_sessions = SESSIONS.read_among(
        commit, new_spans.select("_id").distinct()
    ).withColumn("is_new", F.lit(False))
    return new_spans.unionByName(stored_sessions.select(*new_spans.columns))


def _merge_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Label each span with its session's `merged_start`, keeping only sessions that contain a new span."""
    user_window = Window.partitionBy("_id").orderBy("session_start", "is_new")
    max_prev_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = max_prev_end.isNull() | (
        F.col("session_start") > max_prev_end + timedelta(minutes=gap_minutes)
    )
    return (
        spans.withColumn("opening", F.when(is_session_start, F.col("session_start")))
        .withColumn("merged_start", F.max("opening").over(user_window))
        .withColumn(
            "changed",
            F.bool_or("is_new").over(Window.partitionBy("_id", "merged_start")),
        )
        .where("changed")
    )


def _count_edits(edits: DataFrame, slots: DataFrame) -> DataFrame:
    """Recompute the sessions covering `slots` from their edits, because distinct counts are not additive."""
    return (
        salted_lookup(edits, slots, ["_id", "slot"], "_metadata.row_index", "inner")
        .groupBy("_id", F.col("merged_start").alias("session_start"))
        .agg(
            F.max("source_ts").alias("session_end"),
            F.count_distinct("uuid").alias("events"),
            F.bool_or(F.col("is_deleted").eqNullSafe(True)).alias("has_delete"),
        )
    )


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's edits from the CDC stream and return the sessions."""
    layer = create_scratch_layer(spark)
    events = replay(
        spark,
        data_dir,
        "users_cdc",
        ["uuid", "source_ts", "object", "source_metadata", "payload"],
    )
    start_edit_sessions(events, layer).awaitTermination()
    return SESSIONS.read(layer.snapshot())
