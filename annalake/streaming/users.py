"""Continuously updated tables of each user's latest state.

"Latest" is defined by change log position, not arrival order. The position of a deleted user's last event
is retained as a tombstone, so a late event can neither overwrite a newer one nor restore a deleted user.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from annalake.analytics.trends import domain_deltas
from annalake.operators.history import is_live
from annalake.operators.picks import last_per_key
from annalake.operators.shares import with_share
from annalake.sources.events import user_events
from annalake.storage.keyed import KeyedTable
from annalake.storage.lake import create_scratch_layer
from annalake.storage.layer import Commit, Layer
from annalake.storage.scratch import stage
from annalake.streaming.replay import replay
from annalake.streaming.runner import start_job

CURRENT_USERS = KeyedTable("current_users", ("_id",))
DOMAIN_COUNTS = KeyedTable("active_users_by_domain", ("email_domain",))
_USER_DOMAINS = KeyedTable("latest_user_domains", ("_id",), bucket_by=("_id",))

_USER_COLUMNS = (
    "firstname",
    "lastname",
    "email",
    "phone",
    "birthday",
    "gender",
    "city",
    "country",
)
_EVENT_COLUMNS = (
    "uuid",
    "read_ts",
    "source_ts",
    "object",
    "sort_keys",
    "source_metadata",
    "payload",
)


def start_current_users(
    events: DataFrame, layer: Layer, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain a table with one row per active user, applying upserts and deletes in each batch."""
    versions = user_events(
        events, "position", "is_deleted", "uuid", "source_ts", *_USER_COLUMNS
    )
    latest = last_per_key(versions, ["_id"], "position").withColumnRenamed(
        "source_ts", "changed_at"
    )

    def upsert_batch(commit: Commit, batch: DataFrame) -> None:
        columns = ("_id", "uuid", "changed_at", *_USER_COLUMNS)
        stats = CURRENT_USERS.upsert(commit, batch, delete=~is_live(), columns=columns)
        commit.record(CURRENT_USERS.name, rows_written=stats["rows"])

    return start_job("current_users", latest, layer, upsert_batch, every, "update")


def start_domain_counts(
    events: DataFrame, layer: Layer, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain active user counts per email domain, adjusting them whenever a user's latest state changes."""
    versions = user_events(events, "position", "is_deleted", "email_domain")
    return start_job("domain_counts", versions, layer, _update_domain_counts, every)


def _update_user_states(commit: Commit, batch: DataFrame) -> DataFrame:
    """Upsert users with a newer state in the batch, and return their new (`state`) and previous (`before`) states."""
    incoming = stage(
        batch.groupBy("_id").agg(
            F.max(F.struct("position", "is_deleted", "email_domain")).alias("state")
        )
    )
    stored = _USER_DOMAINS.matching(commit, incoming).withColumnRenamed(
        "state", "before"
    )
    is_newer = F.isnull("before") | (F.col("before") < F.col("state"))
    updates = stage(incoming.join(stored, "_id", "left").where(is_newer))
    _USER_DOMAINS.upsert(commit, updates.drop("before"))
    return updates


def _update_domain_counts(commit: Commit, batch: DataFrame) -> None:
    total = F.sum("number_of_users").alias("number_of_users")
    deltas = _update_user_states(commit, batch).select(
        domain_deltas().alias("email_domain", "number_of_users")
    )
    net_deltas = stage(
        deltas.groupBy("email_domain").agg(total).where(F.col("number_of_users") != 0)
    )
    counts = (
        net_deltas.unionByName(DOMAIN_COUNTS.matching(commit, net_deltas))
        .groupBy("email_domain")
        .agg(total)
    )
    stats = DOMAIN_COUNTS.upsert(commit, counts, delete=F.col("number_of_users") == 0)
    commit.record(DOMAIN_COUNTS.name, rows_written=stats["rows"])


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table with one row per active user from the CDC stream, and return it."""
    layer = create_scratch_layer(spark)
    start_current_users(
        replay(spark, data_dir, "users_cdc", _EVENT_COLUMNS), layer
    ).awaitTermination()
    return CURRENT_USERS.read(layer.snapshot())


def stream_domain_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users per email domain from the CDC stream, and return each domain's count and share."""
    layer = create_scratch_layer(spark)
    start_domain_counts(
        replay(spark, data_dir, "users_cdc", _EVENT_COLUMNS), layer
    ).awaitTermination()
    return with_share(DOMAIN_COUNTS.read(layer.snapshot()), "number_of_users", "share")
