"""Completeness checks between the landing zone and bronze: missing minutes, rejected lines and missed files."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annalake.defaults import SCHEDULE_START
from annalake.functions.times import instant, minute_boundaries_between, start_of_minute
from annalake.operators.joins import salted_lookup
from annalake.sources.archive import read_archived_event_lines
from annalake.sources.envelope import is_blank, parse_lines
from annalake.sources.landing import (
    folder_minute,
    minute_glob_column,
    truncate_to_utc_minute,
)
from annalake.sources.tables import read_bronze, read_table
from annalake.storage.lake import Lake, create_scratch_lake
from annalake.storage.layer import Figures
from annalake.storage.scratch import observe, stage

CHECKED_QUARANTINE_TABLE = "quarantined_archive_lines"

_MINUTE = timedelta(minutes=1)


def find_missing_minutes(files: DataFrame, start: datetime) -> DataFrame:
    """Return each range of consecutive minutes with no event file, from `start` to the last minute that has one."""
    start_minute = instant(truncate_to_utc_minute(start))
    minutes = (
        files.select("file_path")
        .distinct()
        .select(folder_minute(F.col("file_path")).alias("minute"))
    )
    covered_minutes = minutes.where(F.col("minute") >= start_minute).distinct()
    # This unpartitioned window has one row per minute, so it grows with the time range, not with event volume.
    gap_start = F.coalesce(
        F.lag("minute").over(Window.orderBy("minute")) + _MINUTE, start_minute
    )
    gaps = covered_minutes.withColumn("first_minute", gap_start).where(
        F.col("first_minute") < F.col("minute")
    )
    return gaps.select(
        "first_minute",
        (F.col("minute") - _MINUTE).alias("last_minute"),
        minute_boundaries_between("first_minute", "minute").alias("minutes"),
        minute_glob_column(F.col("first_minute")).alias("first_glob"),
    )


def quarantine_lines(lake: Lake, lines: DataFrame) -> Figures:
    """Quarantine invalid, non-blank archived lines and record the checked, accepted, blank and quarantined counts."""
    with lake.bronze.commit() as commit:
        parsed_lines, observation = observe(
            parse_lines(lines),
            accepted=F.count_if(F.isnull("reason")),
            blank=F.count_if(is_blank()),
        )
        write_metrics = commit.replace(
            CHECKED_QUARANTINE_TABLE,
            parsed_lines.where(F.isnotnull("reason") & ~is_blank()),
            columns=("file_path", "line_no", "reason", "line_text"),
        )
        return commit.record(
            CHECKED_QUARANTINE_TABLE,
            lines_checked=observation.get["rows"],
            lines_accepted=observation.get["accepted"],
            lines_blank=observation.get["blank"],
            lines_quarantined=write_metrics["rows"],
        )


def find_missed_files(
    lines: DataFrame, runs: DataFrame, bronze: DataFrame, start: datetime
) -> DataFrame:
    """Return the files that were due for ingestion but have events missing from bronze, with the likely cause."""
    due_lines = lines.where(
        F.col("folder_minute").between(
            instant(start), runs.agg(F.max("logical_minute")).scalar()
        )
    )
    is_accepted = F.isnull("reason")
    events = stage(
        parse_lines(due_lines)
        .groupBy("file_path", "folder_minute", "uuid")
        .agg(
            F.count_if(is_accepted).alias("lines"),
            F.max("landed_at").alias("landed_at"),
        )
    )
    ingested_uuids = (
        bronze.where(F.isnotnull("uuid"))
        .select("uuid")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    missed_files = (
        salted_lookup(events, ingested_uuids, ["uuid"], "file_path")
        .groupBy("file_path", "folder_minute")
        .agg(
            F.sum(F.when(F.isnull("known"), F.col("lines"))).alias("missing_lines"),
            F.max("landed_at").alias("landed_at"),
        )
        .where(F.col("missing_lines") > 0)
    )
    attempts = runs.groupBy(
        start_of_minute("logical_minute").alias("folder_minute")
    ).agg(
        F.max(F.when(F.col("run_state") == "success", F.col("started_at"))).alias(
            "last_success"
        ),
        F.bool_or(F.col("run_state") == "skipped").alias("was_skipped"),
    )
    cause = (
        F.when(F.isnull("was_skipped"), "never_run")
        .when(F.col("last_success") >= F.col("landed_at"), "unexplained")
        .when(F.isnotnull("last_success"), "landed_late")
        .when(F.col("was_skipped"), "skipped")
        .otherwise("unfinished")
    )
    return missed_files.join(attempts, "folder_minute", "left").select(
        "file_path", "folder_minute", "missing_lines", cause.alias("cause")
    )


def find_invalid_path_files(lines: DataFrame) -> DataFrame:
    """Return the landed files that ingestion ignores, with their line count and the reason their path is invalid."""
    path = F.col("file_path")
    files = lines.groupBy("file_path").agg(
        F.count("*").alias("lines"), F.max("landed_at").alias("landed_at")
    )
    path_with_valid_name = F.regexp_replace(path, r"/[^/]*\z", "/events-.jsonl")
    reason = (
        F.when(~path.startswith("users/"), "other_root")
        .when(folder_minute(path_with_valid_name).isNull(), "bad_folder")
        .otherwise("bad_name")
    )
    return files.where(folder_minute(path).isNull()).withColumn("reason", reason)


def landing_missing_minutes(
    spark: SparkSession, data_dir: str, start: datetime = SCHEDULE_START
) -> DataFrame:
    """Find the ranges of scheduled minutes that have no event file, which ingestion skips."""
    return find_missing_minutes(read_table(spark, data_dir, "cdc_lines"), start)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed event line, then quarantine and return the invalid ones with their rejection reason."""
    lake = create_scratch_lake(spark)
    quarantine_lines(lake, read_archived_event_lines(spark, data_dir))
    return lake.bronze.read(CHECKED_QUARANTINE_TABLE)


def landing_missed_files(
    spark: SparkSession, data_dir: str, start: datetime = SCHEDULE_START
) -> DataFrame:
    """Find landed files that were due for ingestion but whose events never reached bronze, and report the cause."""
    runs = read_table(spark, data_dir, "ingest_runs")
    return find_missed_files(
        read_archived_event_lines(spark, data_dir),
        runs,
        read_bronze(spark, data_dir),
        start,
    )


def landing_stray_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files that will never be ingested because their path is invalid."""
    return find_invalid_path_files(read_table(spark, data_dir, "cdc_lines"))
