"""SCD Type 2 histories: each event becomes a version that is valid until the next event for its key.

Events require a change log `position`, a `source_ts` and an `is_deleted` flag. Versions are ordered
by log position rather than timestamp, so `valid_to` may precede `valid_from`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annalake.functions.times import instant, timestamp_text
from annalake.operators.windows import SlicedRows, following, row_number, with_windows

# Sentinel valid_to for open-ended versions.
OPEN_VALID_TO = datetime(9999, 12, 31)


def is_live(is_deleted: Column | None = None) -> Column:
    """Return whether the deletion flag is explicitly false. A null flag yields false, never null."""
    return (F.col("is_deleted") if is_deleted is None else is_deleted).eqNullSafe(False)


def validity_columns(end_ts: Column) -> dict[str, Column]:
    """Build valid_from, valid_to and is_current for a version ending at `end_ts`; null means open-ended."""
    return {
        "valid_from": F.col("source_ts"),
        "valid_to": F.coalesce(end_ts, instant(OPEN_VALID_TO)),
        "is_current": end_ts.isNull() & is_live(),
    }


def history_with_version_numbers(events: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the validity columns and `version_no`, which starts at 1 for each key."""
    versions = with_windows(
        events,
        key,
        ["position"],
        version_no=row_number(),
        _next=following(F.struct("source_ts")),
    )
    return versions.withColumns(validity_columns(F.col("_next.source_ts"))).drop(
        "_next"
    )


def in_table_order(
    events: DataFrame, key: str, staged_count: int | None = None
) -> SlicedRows:
    """Sort events by key (nulls last), then by position. See `SlicedRows.sorted_by`."""
    flagged = events.withColumn("_no_key", F.isnull(key))
    return SlicedRows.sorted_by(
        flagged, ["_no_key", key, "position"], staged_count=staged_count
    )


def history_with_surrogate_keys(events: SlicedRows, key: str) -> DataFrame:
    """Add the validity columns and `surrogate_key`, a 1-based row number over events sorted by `in_table_order`."""
    versions = events.over(
        [], surrogate_key=row_number(), _next=following(F.struct(key, "source_ts"))
    ).rows
    end_ts = F.when(
        F.col("_next")[key].eqNullSafe(F.col(key)), F.col("_next.source_ts")
    )
    return versions.withColumns(validity_columns(end_ts)).drop("_next", "_no_key")


def with_valid_to_as_text(history: DataFrame) -> DataFrame:
    """Format `valid_to` as a string for clients such as pandas, whose timestamps cannot represent `OPEN_VALID_TO`."""
    return history.withColumn("valid_to", timestamp_text("valid_to"))
