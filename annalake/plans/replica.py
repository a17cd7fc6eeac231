"""Merge the CDC log with a full export of the source, and reconstruct user state from partial updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.ordering import differs
from annalake.operators.history import is_live
from annalake.operators.picks import last_per_key
from annalake.operators.windows import SlicedRows, following, key_min, row_number
from annalake.sources.events import (
    TEXT_FIELDS,
    deduplicate_user_events,
    user_events,
    with_update_description,
)
from annalake.sources.tables import read_bronze, read_table
from annalake.storage.keyed import KeyedTable
from annalake.storage.lake import BRONZE_TABLE, Lake, create_lake_from_data_dir
from annalake.storage.layer import Figures

REPLICA = KeyedTable("users_replica", ("_id",))
# Snapshot of the replica right after the export was loaded, before any CDC events were applied.
REPLICA_BASE = KeyedTable("users_replica_base", ("_id",))
SEEDED_HISTORY_TABLE = "users_seeded_history"

_REPLICA_FIELDS = tuple(
    name for name in TEXT_FIELDS if name not in ("street", "zipcode")
)
_PATCHED_FIELDS = ("lastname", "email", "phone", "website")


def load_export(lake: Lake, export_df: DataFrame) -> Figures:
    """Reinitialize the replica from a full export."""
    replica_df = export_df.withColumns(
        {"city": F.col("address.city"), "country": F.col("address.country")}
    ).select(
        "_id",
        *_REPLICA_FIELDS,
        F.lit("export").alias("origin"),
        F.col("exported_at").alias("changed_at"),
    )
    with lake.silver.commit() as commit:
        commit.drop(REPLICA.name)
        metrics = REPLICA.upsert(commit, replica_df)
        commit.tables[REPLICA_BASE.name] = commit.table(REPLICA.name)
        return commit.record(REPLICA.name, rows_inserted=metrics["rows"])


def merge_into_replica(lake: Lake) -> Figures:
    """Apply each user's latest event to the replica, unless that user's export record is at least as recent.

    Only rows that differ from the stored ones are written, so the merge is idempotent.
    """
    value_columns = (*_REPLICA_FIELDS, "origin", "changed_at")

    def pack_into_struct(replica_df: DataFrame, alias: str) -> DataFrame:
        return replica_df.select("_id", F.struct(*value_columns).alias(alias))

    with lake.silver.commit() as commit:
        bronze_df = lake.bronze.read(BRONZE_TABLE)
        events_df = user_events(
            bronze_df,
            "position",
            "source_ts",
            "is_deleted",
            *_REPLICA_FIELDS,
            as_text=TEXT_FIELDS,
        )
        export_df = REPLICA_BASE.read(commit)
        users_df = (
            last_per_key(events_df, ["_id"], "position")
            .join(pack_into_struct(export_df, "exported"), "_id", "left")
            .join(pack_into_struct(REPLICA.read(commit), "stored"), "_id", "left")
        )
        should_apply_event = F.isnull("exported") | (
            F.col("source_ts") > F.col("exported.changed_at")
        )
        origin = F.when(F.isnull("exported"), "inserted").otherwise("updated")
        event_state = F.struct(
            *_REPLICA_FIELDS,
            origin.alias("origin"),
            F.col("source_ts").alias("changed_at"),
        )
        desired_state = F.when(
            should_apply_event, F.when(is_live(), event_state)
        ).otherwise(F.col("exported"))
        changes_df = users_df.withColumn("wanted", desired_state).where(
            differs(F.col("wanted"), F.col("stored"))
        )
        metrics = REPLICA.upsert(
            commit,
            changes_df.select(
                "_id",
                "wanted.*",
                F.isnull("stored").alias("is_new"),
                F.isnull("wanted").alias("is_gone"),
            ),
            delete=F.col("is_gone"),
            measures={
                "rows_inserted": F.count_if("is_new"),
                "rows_deleted": F.count_if("is_gone"),
            },
            columns=("_id", *value_columns),
        )
        rows_updated = metrics.pop("rows") - sum(metrics.values())
        return commit.record(REPLICA.name, rows_updated=rows_updated, **metrics)


def build_seeded_history(bronze_df: DataFrame, export_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history where each exported user starts from the export record, followed by later events."""
    seed_df = export_df.select(
        "_id",
        "email",
        "address.country",
        "exported_at",
        F.col("exported_at").alias("source_ts"),
        F.lit(False).alias("is_deleted"),
    )
    events_df = deduplicate_user_events(
        bronze_df, "position", "email", "country", "is_deleted", "source_ts"
    )
    is_seed = F.isnotnull("exported_at")
    # Export rows have a null log position, so they sort before the same user's events.
    versions_df = (
        SlicedRows.sorted_by(
            events_df.unionByName(seed_df, allowMissingColumns=True),
            ["_id", "position"],
        )
        .over(["_id"], seeded_at=key_min(F.col("exported_at")))
        .where(
            is_seed | F.isnull("seeded_at") | (F.col("source_ts") > F.col("seeded_at"))
        )
        .over(
            ["_id"], version_no=row_number(), successor=following(F.struct("source_ts"))
        )
        .rows
    )
    return versions_df.select(
        "_id",
        "version_no",
        F.when(is_seed, "export").otherwise("event").alias("origin"),
        "email",
        "country",
        "is_deleted",
        F.col("source_ts").alias("valid_from"),
        F.col("successor.source_ts").alias("valid_to"),
        (F.isnull("successor.source_ts") & is_live()).alias("is_current"),
    )


def apply_partial_updates(bronze_df: DataFrame) -> DataFrame:
    """Rebuild each active user's contact fields from update descriptions and compare them with the latest payload.

    Each field is last-write-wins, so a single aggregation replaces an ordered replay of the events.
    """
    events_df = with_update_description(
        user_events(
            bronze_df, "position", "is_deleted", "update_description", *_PATCHED_FIELDS
        )
    )
    is_patch = F.isnotnull("updated_fields")
    latest_value_exprs = []
    for field in _PATCHED_FIELDS:
        is_removed = F.array_contains("removed_fields", field)
        writes_field = (
            ~is_patch | is_removed | F.map_contains_key("updated_fields", field)
        )
        value = F.when(~is_patch, F.col(field)).when(
            ~is_removed, F.col("updated_fields")[field]
        )
        latest_value_exprs.append(
            F.max_by(value, F.when(writes_field, F.col("position"))).alias(field)
        )
    users_df = events_df.groupBy("_id").agg(
        *latest_value_exprs,
        F.max_by(
            F.struct("is_deleted", F.struct(*_PATCHED_FIELDS).alias("payload")),
            "position",
        ).alias("last"),
    )
    matches_payload = F.struct(*_PATCHED_FIELDS).eqNullSafe(F.col("last.payload"))
    return users_df.where(is_live(F.col("last.is_deleted"))).select(
        "_id", *_PATCHED_FIELDS, matches_payload.alias("matches_payload")
    )


def users_upsert_into_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CDC log into the full export and return the replica with one row per user."""
    lake = create_lake_from_data_dir(spark, data_dir)
    load_export(lake, read_table(spark, data_dir, "users_export"))
    merge_into_replica(lake)
    return REPLICA.read(lake.silver.snapshot())


def history_seeded_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a history seeded from the export, so that users without events are included."""
    lake = create_lake_from_data_dir(spark, data_dir)
    history_df = build_seeded_history(
        lake.bronze.read(BRONZE_TABLE), read_table(spark, data_dir, "users_export")
    )
    return lake.silver.publish(SEEDED_HISTORY_TABLE, history_df)


def users_from_partial_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild current users from update descriptions and check whether the result matches their payloads."""
    return apply_partial_updates(read_bronze(spark, data_dir))
