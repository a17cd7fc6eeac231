"""Tests for bronze table maintenance: deduplication, partitioning, compaction and retention."""

from datetime import date

import pytest
from annalake.plans import upkeep
from annalake.plans.incremental import SILVER_VERSIONS, merge_batch
from annalake.plans.refresh import refresh
from annalake.plans.upkeep import (
    compact_date,
    compact_log,
    deduplicate,
    partition_by_date,
    read_date,
)
from annalake.storage.lake import BRONZE_TABLE
from tests.builders import (
    append_events,
    at,
    make_bronze_df,
    column,
    event,
    format_iso_timestamp,
)
from tests.compare import assert_same


def test_deduplicate_keeps_first_delivery_and_rows_with_null_uuid(spark, lake):
    original = event("a", 0)
    without_uuid = event("b", 0, envelope={"uuid": None})
    append_events(
        lake,
        original | {"read_timestamp": format_iso_timestamp(at(50))},
        original,
        original,
        without_uuid,
        without_uuid,
    )
    for expected_removed in ("2", "0"):
        deduplicate(lake)
        assert_same(
            lake.bronze.read(BRONZE_TABLE),
            make_bronze_df(spark, original, without_uuid, without_uuid),
        )
        assert lake.bronze.snapshot().records[0]["figures"] == {
            "rows_kept": "3",
            "rows_removed": expected_removed,
        }


def test_date_partition_is_read_and_compacted_without_touching_other_partitions(
    spark, lake
):
    today_event = event("a", 0)
    tomorrow_event = event("a", 1440)
    undated_event = event("a", 2, envelope={"source_timestamp": None})
    append_events(lake, today_event, tomorrow_event, undated_event)
    partition_by_date(lake)
    append_events(lake, late_event := event("b", 5))
    before = lake.bronze.snapshot()
    assert column(read_date(before, date(2026, 2, 5)), "source_ts") == [at(0), at(5)]
    assert column(read_date(before, None), "source_ts") == [None]
    assert not any(
        "2026-02-06" in file
        for file in read_date(before, date(2026, 2, 5)).inputFiles()
    )

    compact_date(lake, date(2026, 2, 5))
    after = lake.bronze.snapshot()
    assert after.division(BRONZE_TABLE, "2026-02-06") == before.division(
        BRONZE_TABLE, "2026-02-06"
    )
    assert after.division(BRONZE_TABLE, "2026-02-05") != before.division(
        BRONZE_TABLE, "2026-02-05"
    )
    assert_same(
        after.read(BRONZE_TABLE),
        make_bronze_df(spark, today_event, tomorrow_event, undated_event, late_event),
    )


def test_compaction_rewrites_only_new_parts_without_downstream_reprocessing(lake):
    append_events(lake, event("a", 0), event("b", 1440))
    merge_batch(lake)
    refresh(lake)
    assert partition_by_date(lake)["rows_rewritten"] == 2
    assert (partition_by_date(lake), merge_batch(lake), refresh(lake)) == (
        None,
        None,
        {},
    )

    for user_id in "cd":
        append_events(lake, event(user_id, 0))
        assert partition_by_date(lake)["rows_rewritten"] == 1
    compact_date(lake, date(2026, 2, 5))
    append_events(lake, event("e", 0))
    assert merge_batch(lake) == {"rows_inserted": 3, "rows_updated": 0}
    assert column(SILVER_VERSIONS.read(lake.silver.snapshot()), "_id") == list("abcde")


def test_late_arrivals_are_compacted_without_rewriting_first_part_of_partition(
    lake, monkeypatch
):
    monkeypatch.setattr(upkeep, "MAX_PARTS_PER_DATE", 3)
    rewritten_counts = []
    for minute in range(4):
        append_events(lake, event("a", minute))
        rewritten_counts.append(partition_by_date(lake)["rows_rewritten"])
    assert (
        rewritten_counts,
        len(lake.bronze.snapshot().table(BRONZE_TABLE).parts),
    ) == ([1, 1, 1, 3], 2)


def test_log_compaction_removes_only_superseded_user_events_before_cutoff(spark, lake):
    delete_event = event("a", 1, deleted=True)
    retained_events = [
        event("a", 10),
        event(None, 0),
        event("a", 0, envelope={"object": "settings"}),
    ]
    append_events(
        lake,
        event("a", 0),
        delete_event,
        delete_event,
        *retained_events,
        *retained_events,
    )
    assert [compact_log(lake, at(10))["rows_removed"] for _ in range(2)] == [2, 0]
    assert_same(
        lake.bronze.read(BRONZE_TABLE),
        make_bronze_df(spark, delete_event, *retained_events, *retained_events),
    )
