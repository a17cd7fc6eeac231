"""Ingest event files from the landing zone into bronze.

Each load writes its bronze rows, quarantined lines and ingest log entries in one atomic commit.
A failed attempt therefore leaves no partial data, and the log is always consistent with bronze.
"""

import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annalake.defaults import SCHEDULE_START
from annalake.errors import DataError
from annalake.functions.ordering import nulls_last
from annalake.functions.times import instant, start_of_minute, to_naive_utc
from annalake.operators.picks import first_per_key
from annalake.plans.retries import run_with_retries
from annalake.sources.archive import read_archived_event_lines, restore_landing
from annalake.sources.envelope import is_blank, parse_lines
from annalake.sources.landing import (
    Landing,
    folder_minute,
    matches,
    minute_glob,
    truncate_to_utc_minute,
)
from annalake.sources.tables import BRONZE_COLUMNS, SCHEMAS, read_table, table_path
from annalake.storage.lake import (
    BRONZE_TABLE,
    Lake,
    create_lake_from_data_dir,
    create_scratch_lake,
)
from annalake.storage.layer import Commit, Figures, Snapshot
from annalake.storage.scratch import stage_and_measure

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantined_lines"
QUARANTINE_COLUMNS = ("file_path", "reason", "line_text")
INGEST_LOG = "ingest_runs"
INGEST_LOG_SCHEMA = (
    StructType(list(SCHEMAS["ingest_runs"]))
    .add("dataset", "string")
    .add("glob", "string")
    .add("rows_inserted", "long")
    .add("rows_rejected", "long")
)

# Bronze metadata keys: the version of the last load that inserted rows, and the last glob pattern loaded.
LAST_LOAD = "last_load"
LAST_GLOB = "last_glob"

# A long backfill commits once per day of partitions, so an interruption loses at most one such batch.
MINUTES_PER_COMMIT = 1440

_FULL_HOUR_MASK = (1 << 60) - 1
# An attempt ID holds the commit version in its high bits and its index within that commit in its low bits.
_VERSION_SHIFT = 32


def append_lines(
    commit: Commit, lines: DataFrame, strict: bool = False
) -> tuple[DataFrame, Figures]:
    """Append valid lines to bronze and quarantine invalid ones, in a single pass without a shuffle.

    Blank lines are skipped. Returns the written rows and the `rows_inserted` and `rows_rejected` metrics.
    """
    is_rejected = F.isnotnull("reason")
    parsed_df = parse_lines(lines.where(~is_blank())).withColumn(
        "line_text", F.when(is_rejected, F.col("line_text"))
    )
    target_table = F.when(is_rejected, QUARANTINE_TABLE).otherwise(BRONZE_TABLE)
    written_df, counts = commit.route(
        parsed_df,
        target_table,
        {BRONZE_TABLE: BRONZE_COLUMNS, QUARANTINE_TABLE: QUARANTINE_COLUMNS},
    )
    if strict and counts[QUARANTINE_TABLE]:
        file_path, reason = (
            written_df.where(is_rejected).select("file_path", "reason").first()
        )
        raise DataError(
            f"{counts[QUARANTINE_TABLE]} lines cannot be ingested, such as one in {file_path}: {reason}."
        )
    if counts[BRONZE_TABLE]:
        commit.marks[LAST_LOAD] = commit.version
    return written_df, {
        "rows_inserted": counts[BRONZE_TABLE],
        "rows_rejected": counts[QUARANTINE_TABLE],
    }


def ingest_minute(
    lake: Lake, landing: Landing, moment: datetime | None, strict: bool = False
) -> int:
    """Append the minute partition containing `moment` to bronze, even if already loaded; return the inserted count."""
    minute = truncate_to_utc_minute(moment)

    def load_partition(try_number: int) -> Figures | None:
        with lake.bronze.commit() as commit:
            return _load_minutes(commit, landing, [minute], strict, try_number)

    metrics = run_with_retries(load_partition)
    if metrics is None:
        log.warning("No files match %s; skipping the minute.", minute_glob(minute))
    return metrics["rows_inserted"] if metrics else 0


def ingest_pattern(
    lake: Lake, landing: Landing, pattern: str, strict: bool = False
) -> int:
    """Append the files that match a pattern such as 'replays/*.jsonl', of any depth; return the rows added."""
    lines = landing.read_matching(pattern)
    if lines is None:
        log.warning("No files match %s; skipping the pattern.", pattern)
        return 0

    def load_files(_: int) -> int:
        with lake.bronze.commit() as commit:
            commit.marks[LAST_GLOB] = pattern
            return commit.record(
                BRONZE_TABLE, **append_lines(commit, lines, strict)[1], glob=pattern
            )["rows_inserted"]

    return run_with_retries(load_files)


def backfill(
    lake: Lake,
    landing: Landing,
    start: datetime,
    end: datetime | None = None,
    strict: bool = False,
) -> int:
    """Load each minute from `start` through `end` with no successful run logged; return the inserted row count.

    This is idempotent, so it also resumes interrupted ingestion without data loss or duplicates. Without an
    `end`, the current minute is logged as deferred and stays pending, since its files are still arriving.
    """
    initial_snapshot = lake.bronze.snapshot()
    loaded_bitmaps = _get_loaded_minute_bitmaps(initial_snapshot, start)

    def load_batch(minutes: Sequence[datetime], try_number: int) -> int:
        with lake.bronze.commit() as commit:
            if commit.base.version != initial_snapshot.version:
                minutes = _filter_pending_minutes(
                    minutes, _get_loaded_minute_bitmaps(commit, minutes[0])
                )
            metrics = _load_minutes(commit, landing, minutes, strict, try_number)
        return metrics["rows_inserted"] if metrics else 0

    total_inserted = 0
    for minutes in landing.minutes_by_day(
        start,
        end,
        {hour for hour, bitmap in loaded_bitmaps.items() if bitmap == _FULL_HOUR_MASK},
    ):
        if (
            end is None
            and (current_minute := truncate_to_utc_minute(datetime.now(timezone.utc)))
            in minutes
        ):
            log_deferred_minute(current_minute)
            minutes.remove(current_minute)
        for batch in batched(
            _filter_pending_minutes(minutes, loaded_bitmaps), MINUTES_PER_COMMIT
        ):
            total_inserted += run_with_retries(partial(load_batch, batch))
    with lake.bronze.commit() as commit:
        commit.create(BRONZE_TABLE, SCHEMAS["users_cdc"])
        commit.create(INGEST_LOG, INGEST_LOG_SCHEMA)
    return total_inserted


def log_deferred_minute(minute: datetime) -> None:
    log.info(
        "The minute %s has not ended; it is deferred to a later run.",
        f"{minute:%Y-%m-%d %H:%M}",
    )


def merge_landing(lake: Lake, landing: Landing) -> Figures:
    """Deduplicate landing zone events by uuid and insert those missing from bronze. The merge is idempotent."""
    with lake.bronze.commit() as commit:
        commit.create(BRONZE_TABLE, SCHEMAS["users_cdc"])
        reason = F.coalesce("reason", F.when(F.isnull("uuid"), "missing_uuid"))
        parsed_df = parse_lines(landing.read().where(~is_blank())).withColumns(
            {
                "reason": reason,
                "line_text": F.when(reason.isNotNull(), F.col("line_text")),
            }
        )
        parsed_df, input_metrics = stage_and_measure(
            parsed_df, rejected=F.count("reason")
        )
        rejected_df = parsed_df.where(F.isnotnull("reason")).select(*QUARANTINE_COLUMNS)
        commit.create(QUARANTINE_TABLE, rejected_df.schema)
        commit.append(
            QUARANTINE_TABLE,
            rejected_df.join(
                commit.read(QUARANTINE_TABLE), rejected_df.columns, "left_anti"
            ),
        )

        valid_df = parsed_df.where(F.isnull("reason")).select(*BRONZE_COLUMNS)
        deduplicated_df = first_per_key(
            valid_df, ["uuid"], nulls_last("read_ts", "raw_json"), lines=F.count("*")
        )
        existing_uuids_df = commit.read(BRONZE_TABLE).select("uuid").distinct()
        insert_metrics = commit.append(
            BRONZE_TABLE,
            deduplicated_df.join(existing_uuids_df, "uuid", "left_anti"),
            measures={"lines": F.coalesce(F.sum("lines"), F.lit(0))},
            columns=BRONZE_COLUMNS,
        )
        if insert_metrics["rows"]:
            commit.marks[LAST_LOAD] = commit.version
        return commit.record(
            BRONZE_TABLE,
            rows_inserted=insert_metrics["rows"],
            rows_repeated=insert_metrics["lines"] - insert_metrics["rows"],
            rows_already_known=input_metrics["rows"]
            - input_metrics["rejected"]
            - insert_metrics["lines"],
            rows_rejected=input_metrics["rejected"],
        )


def adopt_ingest_log(lake: Lake, location: str) -> None:
    """Import a previous scheduler's ingest log so that successfully loaded minutes are not reprocessed."""
    with lake.bronze.commit() as commit:
        commit.adopt(INGEST_LOG, location, INGEST_LOG_SCHEMA)


def lineage(lake: Lake) -> DataFrame:
    """Return the dataset, glob pattern, and inserted and rejected row counts for each minute partition load."""
    loads_df = lake.bronze.read(INGEST_LOG).where(F.isnotnull("glob"))
    return loads_df.select(
        "dataset", "logical_minute", "glob", "rows_inserted", "rows_rejected"
    )


def log_entry_version() -> Column:
    """Extract the bronze commit version from an ingest log entry's `attempt_id`."""
    return F.shiftright("attempt_id", _VERSION_SHIFT)


def get_pending_lines(lake: Lake, lines: DataFrame) -> DataFrame:
    """Return the archived lines whose `folder_minute` has no successful run in the ingest log."""
    return lines.join(
        _get_successful_minutes(lake.bronze.snapshot())
        .toDF("folder_minute")
        .distinct(),
        "folder_minute",
        "left_anti",
    )


def _get_successful_minutes(snapshot: Snapshot) -> DataFrame:
    successful_runs_df = snapshot.read(INGEST_LOG).where(
        F.col("run_state") == "success"
    )
    return successful_runs_df.select(start_of_minute("logical_minute").alias("minute"))


def _get_loaded_minute_bitmaps(
    snapshot: Snapshot, start: datetime
) -> dict[datetime, int]:
    """Return a bitmap of loaded minutes for each hour since `start`. Collects under 9,000 rows per year of data."""
    if INGEST_LOG not in snapshot.tables:
        return {}
    loaded_df = _get_successful_minutes(snapshot).where(
        F.col("minute") >= instant(truncate_to_utc_minute(start))
    )
    grouped_by_hour = loaded_df.groupBy(
        F.timestamp_add("MINUTE", -F.minute("minute"), "minute")
    )
    return dict(
        grouped_by_hour.agg(F.expr("bit_or(shiftleft(1L, minute(minute)))")).collect()
    )


def _filter_pending_minutes(
    minutes: Sequence[datetime], loaded_bitmaps: dict[datetime, int]
) -> list[datetime]:
    return [
        minute
        for minute in minutes
        if not loaded_bitmaps.get(minute.replace(minute=0), 0) >> minute.minute & 1
    ]


def _load_minutes(
    commit: Commit,
    landing: Landing,
    minutes: Sequence[datetime],
    strict: bool,
    try_number: int,
) -> Figures | None:
    """Load and log the minute partitions that contain event files; return metrics, or None if there are no files."""
    started_at = to_naive_utc(datetime.now(timezone.utc))
    if not any(map(landing.has_files, minutes)):
        return None
    written_df, metrics = append_lines(commit, landing.read(minutes), strict)
    counts_by_minute = _count_rows_per_minute(written_df)
    if (
        actual_count := sum(
            counts["rows_inserted"] for counts in counts_by_minute.values()
        )
    ) != metrics["rows_inserted"]:
        raise RuntimeError(
            f"Wrote {metrics['rows_inserted']} rows to bronze but found {actual_count}."
        )

    loaded_minutes = [
        minute
        for minute in minutes
        if minute in counts_by_minute or landing.has_files(minute)
    ]
    run_metadata = {
        "try_number": try_number,
        "run_state": "success",
        "started_at": started_at,
    }
    run_metadata |= {
        "ended_at": to_naive_utc(datetime.now(timezone.utc)),
        "dataset": BRONZE_TABLE,
    }
    log_entries = [
        {
            "attempt_id": attempt_id,
            "logical_minute": minute,
            **run_metadata,
            "glob": minute_glob(minute),
        }
        | counts_by_minute.get(minute, {"rows_inserted": 0, "rows_rejected": 0})
        for attempt_id, minute in enumerate(
            loaded_minutes, commit.version << _VERSION_SHIFT
        )
    ]
    log_df = landing.spark.createDataFrame(
        pa.Table.from_pylist(log_entries), INGEST_LOG_SCHEMA
    )
    commit.append(INGEST_LOG, log_df.coalesce(1))
    commit.marks[LAST_GLOB] = last_glob = minute_glob(loaded_minutes[-1])
    return commit.record(
        BRONZE_TABLE,
        **metrics,
        minutes=len(loaded_minutes),
        glob=minute_glob(loaded_minutes[0]),
        last_glob=last_glob,
    )


def _count_rows_per_minute(written_df: DataFrame) -> dict[datetime, Figures]:
    """Count the inserted and rejected rows in the written files for each non-empty minute partition."""
    file_counts_df = written_df.groupBy("file_path").agg(
        F.count("*").alias("lines"), F.count("reason").alias("rejected")
    )
    totals = (
        file_counts_df.groupBy(folder_minute(F.col("file_path")))
        .sum("lines", "rejected")
        .collect()
    )
    return {
        minute: {"rows_inserted": total - rejected, "rows_rejected": rejected}
        for minute, total, rejected in totals
    }


def bronze_ingest_minute(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2026, 2, 5, 18, 17, 42),
) -> DataFrame:
    """Append one minute partition from the landing zone to bronze and return the full table."""
    lake = create_lake_from_data_dir(spark, data_dir)
    ingest_minute(
        lake,
        restore_landing(read_archived_event_lines(spark, data_dir, moment, moment)),
        moment,
    )
    return lake.bronze.read(BRONZE_TABLE)


def bronze_ingest_pattern(
    spark: SparkSession, data_dir: str, pattern: str = "*/*/*/*/*/*/*.jsonl"
) -> DataFrame:
    """Append files matching a glob pattern anywhere in the landing zone and return the full bronze table."""
    lake = create_lake_from_data_dir(spark, data_dir)
    matching_df = read_table(spark, data_dir, "cdc_lines").where(
        matches(F.col("file_path"), pattern)
    )
    ingest_pattern(lake, restore_landing(matching_df), pattern)
    return lake.bronze.read(BRONZE_TABLE)


def bronze_backfill(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SCHEDULE_START,
    end: datetime | None = None,
) -> DataFrame:
    """Backfill a new bronze table with every minute partition from `start` through `end` and return it."""
    lake = create_scratch_lake(spark)
    backfill(
        lake,
        restore_landing(read_archived_event_lines(spark, data_dir, start, end)),
        start,
        end,
    )
    return lake.bronze.read(BRONZE_TABLE)


def bronze_resume_after_stop(
    spark: SparkSession, data_dir: str, start: datetime = SCHEDULE_START
) -> DataFrame:
    """Append only the minutes with no successful run in the ingest log and return the bronze table."""
    lake = create_lake_from_data_dir(spark, data_dir)
    adopt_ingest_log(lake, table_path(data_dir, "ingest_runs"))
    backfill(
        lake,
        restore_landing(
            get_pending_lines(lake, read_archived_event_lines(spark, data_dir, start))
        ),
        start,
    )
    return lake.bronze.read(BRONZE_TABLE)


def bronze_ingest_lineage(
    spark: SparkSession, data_dir: str, start: datetime = SCHEDULE_START
) -> DataFrame:
    """Backfill a new bronze table and return the lineage record for each loaded minute."""
    lake = create_scratch_lake(spark)
    backfill(
        lake, restore_landing(read_archived_event_lines(spark, data_dir, start)), start
    )
    return lineage(lake)


def bronze_merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the entire landing zone into bronze, inserting only new events, and return the table."""
    lake = create_lake_from_data_dir(spark, data_dir)
    merge_landing(lake, restore_landing(read_archived_event_lines(spark, data_dir)))
    return lake.bronze.read(BRONZE_TABLE)
