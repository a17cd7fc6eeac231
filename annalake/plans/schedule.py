"""Run the per-minute schedule: each tick catches up on completed minutes and records lineage for its writes."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annalake.defaults import REFERENCE_DATE, SCHEDULE_START
from annalake.functions.times import instant, to_naive_utc
from annalake.plans.ingest import (
    INGEST_LOG,
    LAST_LOAD,
    adopt_ingest_log,
    backfill,
    log_entry_version,
    get_pending_lines,
    log_deferred_minute,
)
from annalake.plans.refresh import refresh
from annalake.plans.retries import run_with_retries
from annalake.plans.silver import ParsedEvents
from annalake.sources.archive import read_archived_event_lines, restore_landing
from annalake.sources.landing import Landing, truncate_to_utc_minute
from annalake.sources.tables import table_path
from annalake.storage.lake import (
    BRONZE_TABLE,
    GOLD_TABLE,
    SILVER_TABLE,
    Lake,
    create_lake_from_data_dir,
)
from annalake.storage.scratch import scratch_scope

LINEAGE_TABLE = "lineage"

_STEPS = [BRONZE_TABLE, SILVER_TABLE, GOLD_TABLE]
_MINUTE = timedelta(minutes=1)


def tick(
    lake: Lake,
    landing: Landing,
    start: datetime,
    now: datetime | None = None,
    reference_date: date | None = None,
    dataset_group: str | None = None,
    owner: str | None = None,
    parsed: ParsedEvents | None = None,
) -> dict[str, int]:
    """Load every pending minute from `start` that ended by `now`, then rebuild silver and gold if they are stale.

    Returns the written row count per dataset, empty if nothing was written. The current minute is deferred to a
    later tick. Ticks run serially, and each also catches up on work left by missed or interrupted ticks.
    Ticks in the same application can share the `parsed` cache so that each parses only new events.
    """
    now = to_naive_utc(now or datetime.now(timezone.utc))
    lake = lake.labelled(tick_at=now, dataset_group=dataset_group, owner=owner)
    with lake.exclusive_run():
        rows_inserted = backfill(
            lake, landing, start, truncate_to_utc_minute(now) - _MINUTE
        )
        log_deferred_minute(truncate_to_utc_minute(now))
        row_counts = {BRONZE_TABLE: rows_inserted} if rows_inserted else {}
        if LAST_LOAD in lake.bronze.snapshot().marks:
            row_counts |= refresh(lake, reference_date, parsed)
        run_with_retries(lambda _: _append_lineage(lake))
        return row_counts


def _append_lineage(lake: Lake) -> None:
    """Append lineage for tick commits not yet recorded: one row per loaded minute and per rebuilt table."""
    with lake.lineage.commit() as commit:
        latest_versions = {
            name: layer.snapshot().version for name, layer in lake.layers.items()
        }
        if latest_versions == commit.marks:
            return
        bronze_runs_df, silver_runs_df, gold_runs_df = (
            layer.run_log(
                range(commit.marks.get(name, 0) + 1, latest_versions[name] + 1)
            )
            for name, layer in lake.layers.items()
        )
        ingest_log_df = (
            lake.bronze.read(INGEST_LOG)
            .where(F.isnotnull("glob"))
            .withColumn("version", log_entry_version())
        )
        rebuilds_df = silver_runs_df.union(gold_runs_df).withColumns(
            {
                "glob": F.col("figures.glob"),
                "rows_inserted": F.col("figures.rows_inserted").cast("long"),
            }
        )
        runs_df = bronze_runs_df.join(
            ingest_log_df.select("version", "glob", "rows_inserted"), "version"
        ).unionByName(rebuilds_df)
        tick_at = F.col("figures.tick_at").cast("timestamp_ntz").alias("tick_at")
        lineage_df = runs_df.select(
            tick_at,
            "dataset",
            "glob",
            "rows_inserted",
            "figures.dataset_group",
            "figures.owner",
        )
        commit.append(
            LINEAGE_TABLE, lineage_df.where(F.isnotnull("tick_at")).coalesce(1)
        )
        commit.marks = latest_versions


def lake_catch_up(
    spark: SparkSession,
    data_dir: str,
    ticks: Sequence[datetime] = tuple(
        datetime(2026, 2, 5, *time)
        for time in ((17, 20, 30), (17, 20, 50), (18, 17, 42), (19, 30))
    ),
    dataset_group: str = "user_report",
    owner: str = "lake-team",
) -> DataFrame:
    """Resume a stopped schedule, loading all completed minutes at each of `ticks`, and return the lineage table."""
    lake = create_lake_from_data_dir(spark, data_dir)
    adopt_ingest_log(lake, table_path(data_dir, "ingest_runs"))
    lines_df = read_archived_event_lines(
        spark, data_dir, SCHEDULE_START, max(ticks) - _MINUTE
    )
    landing = restore_landing(get_pending_lines(lake, lines_df))
    with scratch_scope():
        parsed = ParsedEvents(spark)
        for now in ticks:
            tick(
                lake,
                landing,
                SCHEDULE_START,
                now,
                REFERENCE_DATE,
                dataset_group,
                owner,
                parsed,
            )
    return lake.lineage.read(LINEAGE_TABLE)


def lake_refresh_on_ingest(
    spark: SparkSession,
    data_dir: str,
    minutes: Sequence[datetime] = tuple(
        datetime(2026, 2, 5, 18, minute) for minute in (16, 17, 18)
    ),
) -> DataFrame:
    """Run the per-minute schedule, rebuilding silver and gold when rows arrive, and return row counts per step."""
    minutes = [truncate_to_utc_minute(timestamp) for timestamp in minutes]
    lines_df = read_archived_event_lines(spark, data_dir, min(minutes), max(minutes))
    landing = restore_landing(
        lines_df.where(F.col("folder_minute").isin(*map(instant, minutes)))
    )
    lake = create_lake_from_data_dir(spark, data_dir)
    for minute in minutes:
        tick(lake, landing, minute, minute + _MINUTE, REFERENCE_DATE)

    step = F.array_position(F.lit(_STEPS), F.col("dataset")).cast("int")
    rows_appended = F.min_by("rows_inserted", step).over(Window.partitionBy("tick_at"))
    runs_df = (
        lake.lineage.read(LINEAGE_TABLE)
        .withColumn("appended", rows_appended)
        .where(F.col("appended") > 0)
    )
    logical_minute = (F.col("tick_at") - _MINUTE).alias("logical_minute")
    return runs_df.select(
        logical_minute, step.alias("step"), "dataset", "rows_inserted"
    )
