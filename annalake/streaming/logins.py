"""Detection of logins to deleted accounts.

A stream-stream join would pair every login of a user with every deletion of that user. Instead, both
are stored in one timeline table. After each batch, a window function over the adjacent days finds the
latest deletion before each login.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from annalake.operators.joins import salted_lookup
from annalake.operators.windows import preceding, with_windows
from annalake.sources.events import user_events
from annalake.storage.keyed import KeyedTable
from annalake.storage.lake import create_scratch_layer
from annalake.storage.layer import Commit, Layer
from annalake.storage.scratch import stage
from annalake.streaming.replay import replay
from annalake.streaming.runner import start_job

MATCHES = KeyedTable("logins_after_delete", ("login_id",))
# Bucket by user and day so that a batch can read the days adjacent to its rows, however late they arrive.
_TIMELINE = KeyedTable(
    "logins_and_deletions",
    ("user_id", "day", "at", "login_id", "is_deleted"),
    bucket_by=("user_id", "day"),
)

_DAY = timedelta(days=1)


def start_logins_after_delete(
    logins: DataFrame, events: DataFrame, layer: Layer, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain a table of logins made within one day after the user's deletion, regardless of arrival order."""
    deletions = user_events(events, "source_ts", "is_deleted").where("is_deleted")
    timeline = (
        logins.select(
            "user_id",
            F.col("login_ts").alias("at"),
            "login_id",
            F.lit(False).alias("is_deleted"),
        )
        .unionByName(
            deletions.toDF("user_id", "at", "is_deleted"), allowMissingColumns=True
        )
        .where(F.isnotnull("user_id") & F.isnotnull("at"))
        .withColumn("day", F.to_date("at"))
    )
    return start_job("logins_after_delete", timeline, layer, _match_batch, every)


def _expand_to_adjacent_days(df: DataFrame, lookback_days: int) -> DataFrame:
    """Explode each row into (user_id, day) pairs from `day - lookback_days` through `day + 1`."""
    days = F.sequence(F.col("day") - lookback_days, F.col("day") + 1)
    return df.select("user_id", F.explode(days).alias("day"))


def _match_batch(commit: Commit, batch: DataFrame) -> None:
    _TIMELINE.upsert(commit, batch.distinct())
    added = commit.added(_TIMELINE.name)
    stored = _TIMELINE.stored_near(commit, _expand_to_adjacent_days(added, 2))

    # Scan whole days so that any match is guaranteed to be the latest deletion before the login.
    affected_days = _expand_to_adjacent_days(added, 1).distinct()
    deletion_days = _expand_to_adjacent_days(stored.where("is_deleted"), 0).distinct()
    candidate_days = stage(
        affected_days.join(deletion_days, ["user_id", "day"], "left_semi")
    )
    events = salted_lookup(
        stored, candidate_days, ["user_id", "day"], "_metadata.row_index", "left_semi"
    ).distinct()
    # A login sorts before a deletion with the same timestamp, so that deletion does not match.
    deleted_at = preceding(F.when(F.col("is_deleted"), F.col("at")))
    with_deleted_at = with_windows(
        events, ["user_id"], ["at", "is_deleted"], deleted_at=deleted_at
    )
    matches = with_deleted_at.where(
        ~F.col("is_deleted") & (F.col("at") <= F.col("deleted_at") + _DAY)
    ).select("login_id", "user_id", F.col("at").alias("login_ts"), "deleted_at")
    commit.record(MATCHES.name, rows_written=MATCHES.upsert(commit, matches)["rows"])


def stream_logins_after_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the login stream against the CDC stream and return logins made within one day after a deletion."""
    layer = create_scratch_layer(spark)
    logins = replay(spark, data_dir, "user_logins", ["login_id", "user_id", "login_ts"])
    events = replay(
        spark,
        data_dir,
        "users_cdc",
        ["source_ts", "object", "source_metadata", "payload"],
    )
    start_logins_after_delete(logins, events, layer).awaitTermination()
    return MATCHES.read(layer.snapshot())
