"""Erase deleted users' PII while preserving the structure of their history."""

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.defaults import REFERENCE_DATE
from annalake.functions.times import instant
from annalake.operators.columns import with_columns_once
from annalake.operators.joins import salted_lookup
from annalake.operators.picks import last_per_key
from annalake.plans.gold import (
    SOURCE_VERSION_KEY,
    COLLAPSED_TABLE,
    rebuild_collapsed,
    rebuild_gold,
)
from annalake.plans.incremental import (
    GOLD_VERSIONS,
    SILVER_VERSIONS,
    merge_into_gold,
    merge_into_silver,
)
from annalake.plans.refresh import refresh
from annalake.plans.replica import REPLICA, REPLICA_BASE, SEEDED_HISTORY_TABLE
from annalake.plans.silver import (
    DOCUMENT_HISTORY_TABLE,
    rebuild_document_history,
    rebuild_silver,
)
from annalake.privacy.dossiers import DOSSIER_TABLE
from annalake.quality.events import VALIDATED_TABLE, validate_events
from annalake.sources.events import document_id, is_user_event, user_events
from annalake.sources.tables import BRONZE_COLUMNS
from annalake.storage.lake import BRONZE_TABLE, Lake, create_lake_from_data_dir
from annalake.storage.layer import Figures
from annalake.storage.scratch import stage_and_measure

ERASURE_LOG = "erased_users"

# Additional tables derived solely from bronze, mapped to the jobs that refresh them.
_SILVER_REBUILDERS = {
    SILVER_VERSIONS.name: merge_into_silver,
    DOCUMENT_HISTORY_TABLE: rebuild_document_history,
    VALIDATED_TABLE: validate_events,
}
_GOLD_REBUILDERS = {
    GOLD_VERSIONS.name: merge_into_gold,
    COLLAPSED_TABLE: rebuild_collapsed,
}
# Silver tables that also contain export data, mapped to (user ID column, columns to redact).
_REDACTION_TARGETS = {
    SEEDED_HISTORY_TABLE: ("_id", ("email", "country")),
    DOSSIER_TABLE: ("person_id", ("content",)),
}

# Gold commit metadata key: the bronze version of the last erasure propagated to every table.
_ERASED_THROUGH = "erased_through"


def is_erased() -> Column:
    """Return whether a bronze row has been erased. Ingestion always populates `raw_json`."""
    return F.isnull("raw_json")


def erase_in_bronze(lake: Lake) -> Figures | None:
    """Redact all events of users whose latest event is a delete, leaving only `_id` in the payload.

    Return None if there is nothing left to erase.
    """
    with lake.bronze.rewrite() as commit:
        bronze = commit.read(BRONZE_TABLE)
        events = user_events(
            bronze.withColumn("erased", is_erased()), "position", "is_deleted", "erased"
        )
        users = last_per_key(
            events, ["_id"], "position", rows_erased=F.count_if(~F.col("erased"))
        )
        deleted_users, metrics = stage_and_measure(
            users.where(F.col("is_deleted") & (F.col("rows_erased") > 0)).select(
                "_id", "rows_erased"
            ),
            rows_erased=F.sum("rows_erased"),
        )
        if not metrics["rows"]:
            return None

        keyed_events = with_columns_once(
            bronze.withColumn("row_index", F.col("_metadata.row_index")),
            _id=F.when(is_user_event(), document_id()),
        )
        is_retained = F.isnull("rows_erased")
        redacted = salted_lookup(
            keyed_events, deleted_users, ["_id"], "row_index"
        ).withColumns(
            {
                "payload": F.when(is_retained, F.col("payload")).otherwise(
                    F.to_json(F.struct("_id"))
                ),
                "update_description": F.when(is_retained, F.col("update_description")),
                "raw_json": F.when(is_retained, F.col("raw_json")),
            }
        )
        commit.replace(BRONZE_TABLE, redacted, columns=BRONZE_COLUMNS)
        commit.append(
            ERASURE_LOG,
            deleted_users.withColumn("erased_at", instant(datetime.now(timezone.utc))),
        )
        return commit.record(
            BRONZE_TABLE,
            users_erased=metrics["rows"],
            rows_erased=metrics["rows_erased"],
        )


def erase_deleted_users(
    lake: Lake, reference_date: date | None = None
) -> Figures | None:
    """Erase deleted users' PII from bronze and all silver and gold tables, and close each layer's earlier versions.

    An interrupted run is completed by the next one. Closed versions can no longer be read through the lake,
    but their files are only deleted once the folders listed by `Layer.superseded_folders` have been expired.
    """
    with lake.exclusive_run():
        metrics = erase_in_bronze(lake)
        bronze = lake.bronze.snapshot()
        checkpoint = lake.gold.snapshot().marks.get(_ERASED_THROUGH, 0)
        if (
            ERASURE_LOG in bronze.tables
            and (erasure_version := bronze.table(ERASURE_LOG).changed_in) > checkpoint
        ):
            pending_erasures = bronze.read(
                ERASURE_LOG, bronze.appended_since(ERASURE_LOG, checkpoint)
            )
            _propagate_erasure(
                lake,
                pending_erasures.select("_id").distinct(),
                erasure_version,
                reference_date,
            )
        refresh(lake, reference_date)
    return metrics


def _propagate_erasure(
    lake: Lake, gone: DataFrame, erasure_version: int, reference_date: date | None
) -> None:
    _scrub_exported_values(lake, gone)
    for table in _SILVER_REBUILDERS.keys() & lake.silver.snapshot().tables:
        _SILVER_REBUILDERS[table](lake)
    rebuild_silver(lake)
    rebuild_gold(lake, reference_date)
    for table in _GOLD_REBUILDERS.keys() & lake.gold.snapshot().tables:
        _GOLD_REBUILDERS[table](lake, reference_date)

    with lake.bronze.commit() as commit:
        commit.close_versions_before(erasure_version)
    with lake.silver.commit() as commit:
        commit.close_versions_before(lake.gold.snapshot().marks[SOURCE_VERSION_KEY])
    with lake.gold.commit() as commit:
        commit.close_versions_before(commit.base.version)
        commit.marks[_ERASED_THROUGH] = erasure_version


def _scrub_exported_values(lake: Lake, gone: DataFrame) -> None:
    """Delete the users in `gone` from the replica and redact their PII in the other tables that cannot be rebuilt."""
    with lake.silver.commit() as commit:
        for table in (REPLICA, REPLICA_BASE):
            if table.name in commit.tables:
                retained = table.read(commit).join(gone, "_id", "left_anti")
                commit.drop(table.name)
                commit.record(
                    table.name, rows_kept=table.upsert(commit, retained)["rows"]
                )
        for name, (join_key, pii_columns) in _REDACTION_TARGETS.items():
            if name in commit.tables:
                df, erased = commit.read(name), gone.select(
                    F.col("_id").alias(join_key), F.lit(True).alias("erased")
                )
                flagged = salted_lookup(df, erased, [join_key], "_metadata.row_index")
                redacted = flagged.withColumns(
                    {col: F.when(F.isnull("erased"), F.col(col)) for col in pii_columns}
                )
                metrics = commit.replace(
                    name,
                    redacted,
                    measures={"erased": F.count("erased")},
                    columns=df.columns,
                )
                commit.record(name, rows_erased=metrics["erased"])


def deleted_users_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted users' PII from all layers and return bronze with an `erased` flag."""
    lake = create_lake_from_data_dir(spark, data_dir)
    erase_deleted_users(lake, REFERENCE_DATE)
    return lake.bronze.read(BRONZE_TABLE).withColumn("erased", is_erased())
