"""Point-in-time queries over user history.

A user's state as of a timestamp is their last event, in log order, at or before that time. It is derived
from events because validity intervals overlap when log order and event time disagree.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.ordering import differs
from annalake.functions.times import instant
from annalake.operators.history import is_live
from annalake.operators.windows import running_max, with_windows
from annalake.sources.events import USER_FIELDS, active_users, user_events
from annalake.sources.tables import read_bronze, read_table

_COMPARED_FIELDS = ("email", "phone", "country")


def is_at_or_before(as_of: datetime) -> Column:
    """Return whether an event's source timestamp is at or before `as_of`."""
    return F.col("source_ts") <= instant(as_of)


def last_where(condition: Column, value: Column) -> Column:
    """Return an aggregate that takes `value` from the last event, in log order, matching `condition`."""
    return F.max_by(value, F.when(condition, F.col("position")))


def snapshot_at(bronze_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the users active at `as_of`, with the document version valid then and its `valid_from` timestamp."""
    fields = [name for name in USER_FIELDS if name != "_id"]
    users_df = active_users(
        bronze_df.where(is_at_or_before(as_of)), *fields, "source_ts"
    )
    return users_df.withColumnRenamed("source_ts", "valid_from")


def find_restatements(bronze_df: DataFrame, as_of: datetime) -> DataFrame:
    """Find users whose state at `as_of`, as known at the time, has since been corrected by late-arriving events."""
    events_df = user_events(
        bronze_df.where(is_at_or_before(as_of)),
        "position",
        "read_ts",
        "uuid",
        "email",
        "is_deleted",
    )
    state = F.struct("uuid", "email", "is_deleted")
    states_df = events_df.groupBy("_id").agg(
        last_where(F.col("read_ts") <= instant(as_of), state).alias("then"),
        F.max_by(state, "position").alias("now"),
    )
    sides = ("then", "now")
    return states_df.where(differs(F.col("then.uuid"), F.col("now.uuid"))).select(
        "_id",
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in ("uuid", "email")
            for side in sides
        ),
        *(is_live(F.col(side)["is_deleted"]).alias(f"{side}_live") for side in sides),
    )


def diff_snapshots(
    bronze_df: DataFrame, old_ts: datetime, new_ts: datetime
) -> DataFrame:
    """Return users who were added or removed, or whose email, phone or country changed, between two timestamps."""
    events_df = user_events(
        bronze_df.where(is_at_or_before(old_ts) | is_at_or_before(new_ts)),
        "position",
        "source_ts",
        "is_deleted",
        *_COMPARED_FIELDS,
    )
    live_state = F.when(is_live(), F.struct(*_COMPARED_FIELDS))
    states_df = events_df.groupBy("_id").agg(
        last_where(is_at_or_before(old_ts), live_state).alias("old"),
        last_where(is_at_or_before(new_ts), live_state).alias("new"),
    )
    return states_df.where(differs(F.col("old"), F.col("new"))).select(
        "_id",
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
        .alias("difference"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in _COMPARED_FIELDS
            for side in ("old", "new")
        ),
    )


def join_state_as_of(
    facts_df: DataFrame, user_id_col: str, timestamp_col: str, events_df: DataFrame
) -> DataFrame:
    """As-of join facts to user events, adding the matching event as a `state` struct (null if unmatched).

    Facts and events are unioned into one timeline and the latest state is forward-filled, so the
    cost stays linear even when both inputs are skewed towards the same user.
    """
    state_cols = [
        name
        for name in events_df.columns
        if name not in ("_id", "source_ts", "position")
    ]
    tagged_events_df = events_df.where(F.isnotnull("source_ts")).select(
        "_id",
        "source_ts",
        F.struct("position", *state_cols).alias("event"),
        F.lit(False).alias("is_fact"),
    )
    tagged_facts_df = facts_df.select(
        F.col(user_id_col).alias("_id"),
        F.col(timestamp_col).alias("source_ts"),
        F.struct("*").alias("fact"),
        F.lit(True).alias("is_fact"),
    )
    timeline_df = tagged_events_df.unionByName(
        tagged_facts_df, allowMissingColumns=True
    )
    filled_df = with_windows(
        timeline_df,
        ["_id"],
        ["source_ts", "is_fact"],
        state=running_max(F.col("event")),
    )
    return filled_df.where("is_fact").select("fact.*", "state")


def join_logins_to_versions(logins_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Deduplicate logins and join each to the user version valid at login time."""
    events_df = user_events(
        bronze_df,
        "position",
        "source_ts",
        "uuid",
        "is_deleted",
        "email_domain",
        "country",
    )
    status = (
        F.when(F.isnull("state"), "unknown")
        .when(is_live(F.col("state.is_deleted")), "live")
        .otherwise("not_live")
    )
    return join_state_as_of(
        logins_df.distinct(), "user_id", "login_ts", events_df
    ).select(
        *logins_df.columns,
        status.alias("user_status"),
        F.col("state.uuid").alias("version_uuid"),
        "state.email_domain",
        "state.country",
    )


def users_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Reconstruct the users table as of a past timestamp."""
    return snapshot_at(read_bronze(spark, data_dir), as_of)


def users_restated_by_late_events(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 2, 5, 16, 48)
) -> DataFrame:
    """List users whose state in a past snapshot has since been corrected by late-arriving events."""
    return find_restatements(read_bronze(spark, data_dir), as_of)


def users_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old_ts: datetime = datetime(2026, 1, 1),
    new_ts: datetime = datetime(2026, 2, 1),
) -> DataFrame:
    """List users added, removed or changed between two timestamps."""
    return diff_snapshots(read_bronze(spark, data_dir), old_ts, new_ts)


def logins_point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each login to the user version valid at login time, using the history as a dimension table."""
    return join_logins_to_versions(
        read_table(spark, data_dir, "user_logins"), read_bronze(spark, data_dir)
    )
