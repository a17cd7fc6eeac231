"""Streaming ingestion from the landing zone, optionally refreshing silver and gold after each micro-batch."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from annalake.defaults import REFERENCE_DATE
from annalake.operators.history import with_valid_to_as_text
from annalake.plans.gold import SHARED_COLUMNS
from annalake.plans.incremental import GOLD_VERSIONS, merge_into_gold, merge_into_silver
from annalake.plans.ingest import append_lines
from annalake.sources.archive import read_archived_event_lines, restore_landing
from annalake.sources.tables import SCHEMAS
from annalake.storage.lake import BRONZE_TABLE, Lake, create_scratch_lake
from annalake.storage.layer import Commit
from annalake.streaming.replay import files_per_batch
from annalake.streaming.runner import start_job


def start_ingest(
    lines: DataFrame,
    lake: Lake,
    every: timedelta | None = None,
    afterwards: Callable[[int], object] | None = None,
) -> StreamingQuery:
    """Append a stream of raw lines, e.g. from `Landing.watch`, to the bronze and quarantine tables."""

    def append_batch(commit: Commit, batch: DataFrame) -> None:
        _, stats = append_lines(commit, batch)
        commit.record(BRONZE_TABLE, **stats)

    with lake.bronze.commit() as init_commit:
        init_commit.create(BRONZE_TABLE, SCHEMAS["users_cdc"])
    return start_job(
        "ingest", lines, lake.bronze, append_batch, every, afterwards=afterwards
    )


def follow_bronze(lake: Lake, reference_date: date | None = None) -> None:
    """Merge new bronze rows into the incremental silver history, then into gold. No-op if there is no new data."""
    merge_into_silver(lake)
    merge_into_gold(lake, reference_date)


def start_lake(
    lines: DataFrame,
    lake: Lake,
    reference_date: date | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Ingest a stream of raw lines and incrementally refresh the silver and gold histories after each batch.

    If the job stops between layers, Spark treats the batch as incomplete and finishes it on restart.
    """

    def refresh_downstream(batch_id: int) -> None:
        follow_bronze(lake.labelled(batch_id=batch_id), reference_date)

    return start_ingest(lines, lake, every, refresh_downstream)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event files as a stream, each exactly once, and return the bronze table."""
    lake = create_scratch_lake(spark)
    landing = restore_landing(read_archived_event_lines(spark, data_dir))
    start_ingest(landing.watch(files_per_batch(landing.files)), lake).awaitTermination()
    return lake.bronze.read(BRONZE_TABLE)


def stream_lake_refresh(
    spark: SparkSession, data_dir: str, reference_date: date = REFERENCE_DATE
) -> DataFrame:
    """Run the full streaming pipeline, updating bronze, silver and gold in each batch, and return the gold table."""
    lake = create_scratch_lake(spark)
    landing = restore_landing(read_archived_event_lines(spark, data_dir))
    start_lake(
        landing.watch(files_per_batch(landing.files)), lake, reference_date
    ).awaitTermination()
    # With no input files no batch runs, so the empty tables still need to be created.
    follow_bronze(lake, reference_date)
    gold = with_valid_to_as_text(GOLD_VERSIONS.read(lake.gold.snapshot()))
    return gold.select(*dict.fromkeys(["_id", "version_no", *SHARED_COLUMNS]))
