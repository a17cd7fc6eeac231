"""Update the user history incrementally, without a full rebuild.

Silver's dense surrogate keys shift whenever an event is added, so the incremental history is a separate
table that identifies each version by a stable `version_key`. A merge affects only users with new
events, and only their versions from the position of the earliest new event onwards.
It reads its bronze rows once and scans the stored history once, pruned to those users' buckets.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.ordering import differs
from annalake.functions.times import instant, to_naive_utc
from annalake.operators.history import validity_columns, with_valid_to_as_text
from annalake.operators.joins import (
    hot_keys_from_counts,
    hot_key_threshold,
    salted_lookup,
)
from annalake.operators.windows import (
    SlicedRows,
    StagedRows,
    following,
    key_min,
    row_number,
    with_windows,
)
from annalake.plans.gold import reference_year, without_personal_data
from annalake.plans.silver import ATTRIBUTES, VALIDITY_COLUMNS
from annalake.sources.events import all_user_events, deduplicate_user_events
from annalake.storage.keyed import BUCKET, KeyedTable
from annalake.storage.lake import (
    BRONZE_TABLE,
    GOLD_TABLE,
    Lake,
    create_lake_from_data_dir,
)
from annalake.storage.layer import Commit, Figures, Snapshot
from annalake.storage.scratch import stage

SILVER_VERSIONS = KeyedTable(
    "user_versions", ("_id", "version_key"), bucket_by=("_id",)
)
GOLD_VERSIONS = KeyedTable("user_versions_without_pii", ("_id", "version_key"))
CHANGE_FEED_TABLE = "users_change_feed"

_PLACE_COLUMNS = ("position", "next_position")
_VERSION_COLUMNS = (
    "_id",
    "version_no",
    "version_key",
    "uuid",
    *ATTRIBUTES,
    *VALIDITY_COLUMNS,
    *_PLACE_COLUMNS,
)
_MUTABLE_COLUMNS = ("version_no", "valid_to", "is_current", "next_position")

# Commit metadata key for the ID hash and version count of each user who reaches the hot key threshold.
_HOT_USERS_KEY = "user_versions_long_histories"


@dataclass(frozen=True)
class _MergeProgress:
    """Checkpoint of how much of bronze has been merged into the incremental history."""

    # The silver version in which the history was last restarted from scratch.
    started_in: int = 0
    # The last fully merged bronze version.
    merged: int = 0
    # A later bronze version that is being merged in batches, and the `read_ts` watermark of those batches.
    merging: int | None = None
    read_from: str | None = None

    @classmethod
    def of(cls, silver: Snapshot) -> Self:
        return cls(**silver.marks.get(SILVER_VERSIONS.name, {}))


def merge_events(commit: Commit, bronze_rows: DataFrame) -> Figures:
    """Merge new events, however late they arrive, into the stored history, and upsert only new or changed versions."""
    events_df = all_user_events(
        bronze_rows, "position", "uuid", "source_ts", *ATTRIBUTES
    )
    pos_type = events_df.schema["position"].dataType.simpleString()
    mutable_type = f"struct<version_no: long, valid_to: timestamp_ntz, is_current: boolean, next_position: {pos_type}>"
    null_columns = {
        "version_key": F.lit(None).cast("string"),
        "stored": F.lit(None).cast(mutable_type),
    }
    staged = StagedRows(commit.layer.spark)
    events_df = staged.add(events_df.withColumns(null_columns))
    if SILVER_VERSIONS.name in commit.tables:
        events_df = staged.add(_get_affected_versions(commit, events_df))

    # Stored duplicates of an event sort before new ones, so each keeps its `copy_no` and `version_key`.
    events_df = events_df.withColumns(
        {BUCKET: SILVER_VERSIONS.bucket(), "is_new": F.isnull("stored")}
    )
    ranked_df = (
        SlicedRows.sorted_by(
            events_df,
            [BUCKET, "_id", "position", "is_new", "stored"],
            staged_count=staged.count,
        )
        .over(
            [BUCKET, "_id"],
            place=row_number(),
            first_no=key_min(F.col("stored.version_no")),
            successor=following(F.struct("source_ts", "position")),
        )
        .over([BUCKET, "_id", "position"], copy_no=row_number())
        .rows
    )
    versions_df = ranked_df.withColumns(
        {
            "version_no": F.coalesce("first_no", F.lit(1)) + F.col("place") - 1,
            "version_key": F.coalesce("version_key", _version_key()),
            "next_position": F.col("successor.position"),
            **validity_columns(F.col("successor.source_ts")),
        }
    )
    changed_df = versions_df.where(
        differs(F.col("stored"), F.struct(*_MUTABLE_COLUMNS))
    )
    metrics = SILVER_VERSIONS.upsert(
        commit,
        changed_df,
        measures={"new": F.count_if("is_new")},
        columns=_VERSION_COLUMNS,
    )
    _record_hot_users(commit)
    return commit.record(
        SILVER_VERSIONS.name,
        rows_inserted=metrics["new"],
        rows_updated=metrics["rows"] - metrics["new"],
    )


def merge_batch(lake: Lake, read_before: datetime | None = None) -> Figures | None:
    """Merge pending bronze rows, optionally only those read before `read_before`. Return None if none are pending.

    The checkpoint is committed with the rows, so replaying a batch is idempotent. If bronze rows were deleted or
    updated since the checkpoint, e.g. by an erasure, the history is rebuilt; compaction does not trigger this.
    """
    with lake.silver.commit() as commit:
        progress = _MergeProgress.of(commit)
        bronze = lake.bronze.snapshot(progress.merging)
        table = bronze.table(BRONZE_TABLE)
        start = progress.read_from and datetime.fromisoformat(progress.read_from)
        end = read_before and to_naive_utc(read_before)
        if table.changed_in <= progress.merged or (start and end and end <= start):
            return None
        parts = bronze.appended_since(BRONZE_TABLE, progress.merged)
        if parts is None:
            commit.drop(SILVER_VERSIONS.name)
            commit.marks.pop(_HOT_USERS_KEY, None)
            parts, start, progress = (
                table.parts,
                None,
                _MergeProgress(started_in=commit.version),
            )

        batch_df = bronze.read(BRONZE_TABLE, parts)
        if start:
            batch_df = batch_df.where(
                (F.col("read_ts") >= instant(start)) | F.isnull("read_ts")
            )
        if end:
            batch_df = batch_df.where(F.col("read_ts") < instant(end))
            progress = replace(
                progress, merging=bronze.version, read_from=end.isoformat()
            )
        else:
            progress = _MergeProgress(progress.started_in, merged=bronze.version)
        commit.marks[SILVER_VERSIONS.name] = asdict(progress)
        return merge_events(commit, batch_df)


def merge_into_silver(lake: Lake, cuts: Sequence[datetime] = ()) -> None:
    """Bring the incremental history up to date, optionally in batches split at the `read_ts` cutoffs in `cuts`."""
    for cutoff in sorted(cuts):
        merge_batch(lake, cutoff)
    while merge_batch(lake):
        pass


def merge_into_gold(lake: Lake, reference_date: date | None = None) -> Figures | None:
    """Upsert changed silver versions into gold, without PII. Return None if nothing changed."""
    with lake.gold.commit() as commit:
        silver = lake.silver.snapshot()
        build_params = {
            "year": reference_year(reference_date),
            "started_in": _MergeProgress.of(silver).started_in,
        }
        progress = commit.marks.get(GOLD_VERSIONS.name, {})
        if progress.get("basis") != build_params:
            commit.drop(GOLD_VERSIONS.name)
            progress = {"merged": 0}
        if silver.table(SILVER_VERSIONS.name).changed_in <= progress["merged"]:
            return None
        changed_df = SILVER_VERSIONS.upserted_since(silver, progress["merged"])
        gold_df = without_personal_data(
            changed_df, build_params["year"], "version_key", "version_no"
        )
        commit.marks[GOLD_VERSIONS.name] = {
            "basis": build_params,
            "merged": silver.version,
        }
        return commit.record(
            GOLD_VERSIONS.name,
            rows_written=GOLD_VERSIONS.upsert(commit, gold_df)["rows"],
        )


def read_latest_gold(gold: Snapshot) -> DataFrame:
    """Read the most recently updated gold history: either the fully rebuilt table or the incremental one."""
    changed_in = {name: table.changed_in for name, table in gold.tables.items()}
    is_incremental = changed_in.get(GOLD_VERSIONS.name, 0) > changed_in.get(
        GOLD_TABLE, 0
    )
    return GOLD_VERSIONS.read(gold) if is_incremental else gold.read(GOLD_TABLE)


def build_change_feed(bronze_df: DataFrame, previous_refresh: datetime) -> DataFrame:
    """Return the versions that were inserted or had `valid_to` updated by events read since `previous_refresh`."""
    events_df = deduplicate_user_events(
        bronze_df, "uuid", "position", "source_ts", "read_ts"
    )
    is_existing = F.col("read_ts") < instant(previous_refresh)
    start = F.struct("source_ts")
    versions_df = with_windows(
        events_df,
        ["_id"],
        ["position"],
        new_next=following(start),
        old_next=following(F.when(is_existing, start)),
    )
    old_valid_to = F.when(is_existing, F.col("old_next.source_ts"))
    new_valid_to = F.col("new_next.source_ts")
    return versions_df.where(~is_existing | differs(old_valid_to, new_valid_to)).select(
        "uuid",
        "_id",
        F.when(is_existing, "update").otherwise("insert").alias("operation"),
        F.col("source_ts").alias("valid_from"),
        old_valid_to.alias("old_valid_to"),
        new_valid_to.alias("new_valid_to"),
    )


def _get_affected_versions(commit: Commit, events_df: DataFrame) -> DataFrame:
    """Return the stored versions that new events can renumber or close: all later ones and the preceding one."""
    spark = commit.layer.spark
    hot_keys = hot_keys_from_counts(
        spark, commit.marks[_HOT_USERS_KEY], commit.table(SILVER_VERSIONS.name).rows
    )
    # Staging gives Spark size statistics for the batch's users, so it broadcasts them when they are few enough.
    earliest_df = stage(
        events_df.groupBy("_id").agg(F.min("position").alias("earliest_new"))
    )
    pruned_df = SILVER_VERSIONS.stored_near(commit, earliest_df)
    joined_df = salted_lookup(
        pruned_df, earliest_df, ["_id"], "version_no", "inner", hot_keys
    )
    candidate_df = stage(
        joined_df.where(
            F.isnull("next_position")
            | (F.col("next_position") >= F.col("earliest_new"))
        )
    )

    # A superseded row may pass the filter above because its `next_position` is stale. Version numbers never decrease,
    # so its number is lower than that of the version that actually precedes the new events.
    predecessor_no = F.max(
        F.when(
            F.col("position") < F.col("earliest_new"), F.col("version_no")
        ).otherwise(1)
    )
    lower_bounds_df = candidate_df.groupBy("_id").agg(
        predecessor_no.alias("unsettled_from")
    )
    with_bounds_df = salted_lookup(
        candidate_df, lower_bounds_df, ["_id"], "version_no", "inner", hot_keys
    )
    return SILVER_VERSIONS.current_among(
        with_bounds_df.where("version_no >= unsettled_from")
    ).select(
        *(
            name
            for name in _VERSION_COLUMNS
            if name not in ("valid_from", *_MUTABLE_COLUMNS)
        ),
        F.col("valid_from").alias("source_ts"),
        F.struct(*_MUTABLE_COLUMNS).alias("stored"),
    )


def _record_hot_users(commit: Commit) -> None:
    """Record hot users in the commit metadata for the next merge. A user's max `version_no` is their version count."""
    threshold = hot_key_threshold(
        commit.layer.spark, commit.table(SILVER_VERSIONS.name).rows
    )
    hot_versions_df = commit.added(SILVER_VERSIONS.name).where(
        F.col("version_no") >= threshold
    )
    updated_counts = (
        hot_versions_df.groupBy(F.xxhash64("_id")).agg(F.max("version_no")).collect()
    )
    counts = dict(commit.marks.get(_HOT_USERS_KEY, [])) | dict(updated_counts)
    commit.marks[_HOT_USERS_KEY] = [
        [user_hash, count] for user_hash, count in counts.items() if count >= threshold
    ]


def _version_key() -> Column:
    natural_key = F.struct("_id", "position", "copy_no")
    return F.md5(
        F.to_json(natural_key, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    )


def silver_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (
        datetime(2026, 1, 22),
        datetime(2026, 1, 29),
        datetime(2026, 2, 5),
    ),
) -> DataFrame:
    """Build the history by merging successive batches into a stored table, and return it with stable keys."""
    lake = create_lake_from_data_dir(spark, data_dir)
    merge_into_silver(lake, cuts)
    return with_valid_to_as_text(SILVER_VERSIONS.read(lake.silver.snapshot())).select(
        "_id",
        "version_no",
        "version_key",
        "uuid",
        "email",
        "country",
        "is_deleted",
        *VALIDITY_COLUMNS,
    )


def silver_change_feed(
    spark: SparkSession,
    data_dir: str,
    previous_refresh: datetime = datetime(2026, 2, 1),
) -> DataFrame:
    """Publish and return the change feed of history rows inserted or updated since `previous_refresh`."""
    lake = create_lake_from_data_dir(spark, data_dir)
    return lake.silver.publish(
        CHANGE_FEED_TABLE,
        build_change_feed(lake.bronze.read(BRONZE_TABLE), previous_refresh),
    )
