"""Bronze table maintenance: deduplication, small-file compaction and retention.

Each job publishes a new table version atomically, so a failed run leaves the previous version intact.
Ingestion can run concurrently; the rows it appends are preserved unchanged.
"""

from collections import defaultdict
from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.errors import DataError
from annalake.functions.ordering import nulls_last
from annalake.functions.times import instant
from annalake.operators.columns import with_columns_once
from annalake.operators.joins import join_null_safe
from annalake.operators.picks import first_per_key, last_per_key
from annalake.operators.slices import split_evenly
from annalake.sources.events import document_id, is_user_event, text_position
from annalake.sources.tables import BRONZE_COLUMNS
from annalake.storage.lake import BRONZE_TABLE, Lake, create_lake_from_data_dir
from annalake.storage.layer import Commit, Figures, Layer, Part, Snapshot

# Late events add a part to their date on each compaction. At this threshold, all but its first part are merged.
MAX_PARTS_PER_DATE = 8


def deduplicate_events(bronze: DataFrame) -> DataFrame:
    """Return the earliest-read row per uuid, with counts of its `copies` and distinct `deliveries`."""
    # Counting distinct values in the same aggregate would shuffle the wide rows twice.
    delivery_counts = bronze.groupBy("uuid").agg(
        F.count_distinct("read_ts").alias("deliveries")
    )
    return first_per_key(
        bronze, ["uuid"], nulls_last("read_ts"), copies=F.count("*")
    ).join(delivery_counts, "uuid")


def deduplicate(lake: Lake) -> DataFrame:
    """Deduplicate bronze by uuid and return the retained rows with `copies` and `deliveries`.

    Rows with a null uuid cannot be identified as duplicates, so all are retained.
    """
    with lake.bronze.rewrite() as commit:
        bronze = commit.read(BRONZE_TABLE)
        default_count = F.lit(1).cast("long")
        null_uuids = bronze.where(F.isnull("uuid")).withColumns(
            {"copies": default_count, "deliveries": default_count}
        )
        commit.drop(BRONZE_TABLE)
        deduplicated, metrics = commit.route(
            deduplicate_events(bronze).unionByName(null_uuids),
            F.lit(BRONZE_TABLE),
            {BRONZE_TABLE: BRONZE_COLUMNS},
            measures={"removed": F.sum(F.col("copies") - 1)},
        )
        commit.record(
            BRONZE_TABLE,
            rows_kept=metrics["rows"],
            rows_removed=metrics["removed"] or 0,
        )
    return deduplicated


def partition_by_date(lake: Lake) -> Figures | None:
    """Compact newly appended bronze data into one part per event date. Return None if there is no new data.

    The result is published only if the row counts match. Silver and gold checkpoints remain valid.
    """
    with lake.bronze.rewrite() as commit:
        appended_parts = []
        parts_by_date = defaultdict(list)
        for part in commit.table(BRONZE_TABLE).parts:
            (parts_by_date[part.division] if part.compacted else appended_parts).append(
                part
            )
        to_merge = [
            part
            for parts in parts_by_date.values()
            if len(parts) >= MAX_PARTS_PER_DATE
            for part in parts[1:]
        ]
        return (
            _rewrite_by_date(commit, appended_parts + to_merge)
            if appended_parts
            else None
        )


def compact_date(lake: Lake, day: date) -> Figures:
    """Compact one event date partition without rewriting any other partition."""
    with lake.bronze.rewrite() as commit:
        return _rewrite_by_date(commit, commit.division(BRONZE_TABLE, day.isoformat()))


def compact_tables(layer: Layer, *table_names: str) -> None:
    """Compact the parts added to append-only tables, such as the ingest log, since the last compaction."""
    with layer.rewrite() as commit:
        for name in table_names:
            parts = (
                [part for part in commit.table(name).parts if not part.compacted]
                if name in commit.tables
                else []
            )
            if len(parts) > 1:
                commit.compact(name, parts, commit.read(name, parts).hint("rebalance"))
                commit.record(name, parts_replaced=len(parts))


def read_date(bronze: Snapshot, day: date | None) -> DataFrame:
    """Read the rows for one event date, pruning other partitions. Pass None for rows with a null date."""
    # Parts with no partition value hold null-date rows and anything appended since the last partitioning.
    parts = bronze.division(BRONZE_TABLE, None) + (
        bronze.division(BRONZE_TABLE, day.isoformat()) if day else []
    )
    return bronze.read(BRONZE_TABLE, parts).where(
        F.to_date("source_ts").eqNullSafe(F.lit(day))
    )


def summarise_dates(bronze: DataFrame) -> DataFrame:
    """Return row, distinct event and user row counts, the `read_ts` range and raw JSON bytes per event date."""
    return bronze.groupBy(F.to_date("source_ts").alias("event_date")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("uuid").alias("events"),
        F.count_if(is_user_event()).alias("user_rows"),
        F.min("read_ts").alias("first_read_ts"),
        F.max("read_ts").alias("last_read_ts"),
        F.sum(F.octet_length("raw_json")).alias("raw_bytes"),
    )


def compact_log(lake: Lake, cutoff: datetime) -> Figures:
    """Compact each user's events before the cutoff to the latest one in log order. Retain all other rows."""
    with lake.bronze.rewrite() as commit:
        bronze = commit.read(BRONZE_TABLE)
        before_cutoff = is_user_event() & (F.col("source_ts") < instant(cutoff))
        unaffected = bronze.where(F.when(before_cutoff, document_id()).isNull())
        old_events = with_columns_once(
            bronze.where(before_cutoff), _id=document_id(), position=text_position()
        )
        latest = last_per_key(
            old_events.where(F.isnotnull("_id")),
            ["_id"],
            "position",
            superseded=F.count("*") - 1,
        )
        metrics = commit.replace(
            BRONZE_TABLE,
            unaffected.unionByName(
                latest.drop("_id", "position"), allowMissingColumns=True
            ),
            measures={"removed": F.sum("superseded")},
            columns=BRONZE_COLUMNS,
        )
        return commit.record(
            BRONZE_TABLE,
            rows_kept=metrics["rows"],
            rows_removed=metrics["removed"] or 0,
        )


def _rewrite_by_date(commit: Commit, parts: list[Part]) -> Figures:
    bronze = commit.read(BRONZE_TABLE, parts)
    expected = _count_rows_per_date(bronze)
    total = sum(expected.values())
    # Balance skewed dates by splitting cumulative row offsets into equal ranges: small dates share a task
    # and large dates span several. The broadcast table has only one row per date.
    offsets = commit.layer.spark.createDataFrame(
        list(
            zip(expected, expected.values(), accumulate(expected.values(), initial=0))
        ),
        "event_date string, date_rows long, rows_before long",
    )
    salted = bronze.withColumns(
        {
            "event_date": _event_date(),
            "draw": F.xxhash64("_metadata.file_path", "_metadata.row_index"),
        }
    )
    row_offset = F.col("rows_before") + F.pmod("draw", "date_rows")
    balanced = split_evenly(
        join_null_safe(salted, F.broadcast(offsets), ["event_date"], "inner"),
        row_offset,
        total,
    )
    commit.compact(
        BRONZE_TABLE, parts, balanced, divide_by=_event_date(), columns=BRONZE_COLUMNS
    )
    actual = _count_rows_per_date(commit.added(BRONZE_TABLE))
    if actual != expected:
        raise DataError(
            f"The rewritten dates differ from the input: {sum(actual.values())} rows instead of {total}."
        )
    return commit.record(
        BRONZE_TABLE, rows_rewritten=total, dates=len(actual), parts_replaced=len(parts)
    )


def _event_date() -> Column:
    return F.to_date("source_ts").cast("string")


def _count_rows_per_date(bronze: DataFrame) -> dict[str | None, int]:
    return dict(bronze.groupBy(_event_date()).count().collect())


def bronze_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove replays and redeliveries from bronze and return each event with its copy and delivery counts."""
    return deduplicate(create_lake_from_data_dir(spark, data_dir))


def bronze_partitioned_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze into event date partitions and return a summary of each written partition."""
    lake = create_lake_from_data_dir(spark, data_dir)
    partition_by_date(lake)
    return summarise_dates(lake.bronze.read(BRONZE_TABLE))


def bronze_log_compaction(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 1, 15)
) -> DataFrame:
    """Compact each user's events before the cutoff to the latest one and return the bronze table."""
    lake = create_lake_from_data_dir(spark, data_dir)
    compact_log(lake, cutoff)
    return lake.bronze.read(BRONZE_TABLE)
