"""Refresh the layers in dependency order: bronze, then silver if bronze changed, then gold if silver changed."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from annalake.defaults import PROVIDER, REFERENCE_DATE, SCHEDULE_START
from annalake.plans import gold, silver
from annalake.plans.ingest import backfill
from annalake.plans.reports import DEFAULT_PROVIDER, user_report
from annalake.plans.retries import run_with_retries
from annalake.sources.archive import read_archived_event_lines, restore_landing
from annalake.sources.landing import Landing
from annalake.storage.lake import (
    BRONZE_TABLE,
    GOLD_TABLE,
    SILVER_TABLE,
    Lake,
    create_scratch_lake,
)


def refresh(
    lake: Lake,
    reference_date: date | None = None,
    parsed: silver.ParsedEvents | None = None,
) -> dict[str, int]:
    """Rebuild silver and then gold, each only if stale; return the row count of each rebuilt table.

    Each layer records its source version, so this also resumes a run that was interrupted between layers.
    """
    row_counts = {}
    if lake.bronze.snapshot().table(
        BRONZE_TABLE
    ).changed_in > lake.silver.snapshot().marks.get(silver.BUILT_FROM, 0):
        row_counts[SILVER_TABLE] = run_with_retries(
            lambda _: silver.rebuild_silver(lake, parsed=parsed)
        )["rows_inserted"]
    gold_metadata = lake.gold.snapshot().marks
    is_gold_stale = lake.silver.snapshot().table(
        SILVER_TABLE
    ).changed_in > gold_metadata.get(gold.SOURCE_VERSION_KEY, 0)
    if is_gold_stale or gold_metadata[gold.REFERENCE_YEAR_KEY] != gold.reference_year(
        reference_date
    ):
        row_counts[GOLD_TABLE] = run_with_retries(
            lambda _: gold.rebuild_gold(lake, reference_date)
        )["rows_inserted"]
    return row_counts


def run_lake(
    lake: Lake,
    landing: Landing,
    start: datetime,
    reference_date: date | None = None,
    provider: str = DEFAULT_PROVIDER,
) -> DataFrame:
    """Ingest all pending data, refresh silver and gold, and return the user report.

    Safe to rerun after an interruption in any layer; only the remaining work is done.
    """
    with lake.exclusive_run():
        backfill(lake, landing, start)
        refresh(lake, reference_date)
    return user_report(lake.gold.read(GOLD_TABLE), provider)


def lake_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the landing zone through bronze, silver and gold, and return the full user report."""
    landing = restore_landing(
        read_archived_event_lines(spark, data_dir, SCHEDULE_START)
    )
    return run_lake(
        create_scratch_lake(spark), landing, SCHEDULE_START, REFERENCE_DATE, PROVIDER
    )
