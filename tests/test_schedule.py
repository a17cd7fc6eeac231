"""Tests for the per-minute schedule and publishing during concurrent ingestion and reads, using synthetic events."""

import json
import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone

import pytest

from annalake.errors import ConcurrentRunError
from annalake.plans import gold, schedule, silver
from annalake.plans.gold import register_gold_view
from annalake.plans.refresh import refresh
from annalake.plans.schedule import LINEAGE_TABLE, lake_catch_up, tick
from annalake.plans.serving import PublishedSnapshot
from annalake.sources.events import KeyOrder
from annalake.sources.landing import minute_folder, minute_glob
from annalake.storage.lake import BRONZE_TABLE, GOLD_TABLE, SILVER_TABLE, Lake
from annalake.storage.scratch import get_application_folder
from tests.builders import (
    append_events,
    at,
    make_bronze_df,
    bronze_row,
    column,
    event,
    fail_times,
    write_landing_file,
    write_tables,
)
from tests.compare import assert_same, to_sorted_rows

TODAY = date(2026, 2, 5)


def test_tick_defers_current_minute_and_backfills_missed_minutes(
    lake, landing, landing_root, caplog
):
    caplog.set_level(logging.INFO, "annalake")
    write_landing_file(landing_root, at(0), event("a", 0))
    assert tick(lake, landing, at(0), at(0.5), TODAY) == {}
    assert "12:00 has not ended; it is deferred" in caplog.text

    write_landing_file(landing_root, at(0), event("a", 0.9), name="events-1.jsonl")
    for minute in (1, 2, 3):
        write_landing_file(landing_root, at(minute), event("a", minute))
    tick(lake, landing, at(0), at(3.5), TODAY, "accounts", "data-team")
    tick(lake, landing, at(0), at(4), TODAY)

    assert column(lake.bronze.read(BRONZE_TABLE), "source_ts") == [
        at(0),
        at(0.9),
        at(1),
        at(2),
        at(3),
    ]
    backfill_lineage = [
        ("users", minute_glob(at(2)), 4),
        *(
            ("users_cdc", minute_glob(at(minute)), row_count)
            for minute, row_count in enumerate([2, 1, 1])
        ),
        ("users_without_pii", None, 4),
    ]
    on_time_lineage = [
        ("users", minute_glob(at(3)), 5),
        ("users_cdc", minute_glob(at(3)), 1),
        ("users_without_pii", None, 5),
    ]
    assert to_sorted_rows(lake.lineage.read(LINEAGE_TABLE)) == [
        *((at(3.5), *record, "accounts", "data-team") for record in backfill_lineage),
        *((at(4), *record, None, None) for record in on_time_lineage),
    ]


def test_tick_defaults_to_current_time(lake, landing, landing_root):
    now = datetime.now(timezone.utc)
    for year in (now.year - 1, now.year + 1):
        write_landing_file(landing_root, datetime(year, 6, 1), "")
    tick(lake, landing, datetime(2000, 1, 1))
    assert column(lake.lineage.read(LINEAGE_TABLE), "glob") == [
        minute_glob(datetime(now.year - 1, 6, 1))
    ]


def test_tick_rebuilds_only_after_new_rows_and_rejects_concurrent_runs(
    lake, landing, landing_root, short_lease
):
    append_events(lake, event("a", 0))
    write_landing_file(landing_root, at(1), "{a line broken on purpose")
    write_landing_file(landing_root, at(2), event("b", 2))
    results = [
        tick(lake, landing, at(0), at(minute), TODAY) for minute in (1, 2, 3, 3, 4)
    ]
    assert results == [
        {},
        {},
        {"users_cdc": 1, "users": 2, "users_without_pii": 2},
        {},
        {},
    ]
    assert (lake.silver.snapshot().version, lake.gold.snapshot().version) == (1, 1)
    with lake.exclusive_run(), pytest.raises(ConcurrentRunError):
        tick(lake, landing, at(0), at(5))


def test_next_tick_completes_tables_and_lineage_after_failure(
    lake, landing, landing_root, monkeypatch
):
    write_landing_file(landing_root, at(0), event("a", 0))
    monkeypatch.setattr(schedule, "backfill", fail_times(schedule.backfill, 1))
    with pytest.raises(OSError):
        tick(lake, landing, at(0), at(1), TODAY)
    assert tick(lake, landing, at(0), at(2), TODAY) == {
        "users": 1,
        "users_without_pii": 1,
    }
    lineage_rows = to_sorted_rows(
        lake.lineage.read(LINEAGE_TABLE).select("tick_at", "dataset")
    )
    assert lineage_rows == [
        (at(1), "users_cdc"),
        (at(2), "users"),
        (at(2), "users_without_pii"),
    ]


def test_catch_up_parses_each_event_once_and_cleans_up_staged_data(
    spark, tmp_path, monkeypatch
):
    lines = [
        {
            "file_path": f"{minute_folder(at(minute))}/events-0.jsonl",
            "line_no": 1,
            "line_text": json.dumps(cdc_event),
        }
        for minute, cdc_event in [
            (300, event("a", 300)),
            (301, event(None, 301)),
            (302, event("b", -1)),
        ]
    ]
    data_dir = write_tables(
        tmp_path,
        users_cdc=[bronze_row(event(user_id, 0)) for user_id in "abcd"],
        cdc_lines=lines,
    )
    original_parse = silver.all_user_events
    parsed_row_counts = []

    def parse_and_count(bronze_df, *args, **kwargs):
        parsed_row_counts.append(bronze_df.count())
        return original_parse(bronze_df, *args, **kwargs)

    monkeypatch.setattr(silver, "all_user_events", parse_and_count)
    staged_before = get_application_folder(spark).glob("stage*")
    lineage_df = lake_catch_up(spark, data_dir, [at(301), at(302), at(303)])
    assert column(lineage_df.where("dataset = 'users'"), "rows_inserted") == [5, 6, 7]
    assert parsed_row_counts == [5, 1, 1]
    assert get_application_folder(spark).glob("stage*") == staged_before


def assert_matches_full_rebuild(lake, event_cache, **options):
    metrics = silver.rebuild_silver(lake, parsed=event_cache, **options)
    silver_df = lake.silver.read(SILVER_TABLE)
    assert metrics == silver.rebuild_silver(lake, **options)
    assert_same(silver_df, lake.silver.read(SILVER_TABLE))


def test_event_cache_handles_empty_batches_nulls_and_duplicates_and_is_idempotent_on_retry(
    spark, lake, monkeypatch
):
    event_cache = silver.ParsedEvents(spark)
    append_events(lake, event("a", 0, envelope={"object": "settings"}))
    assert_matches_full_rebuild(lake, event_cache)

    null_envelope = dict.fromkeys(
        [
            "uuid",
            "read_timestamp",
            "source_timestamp",
            "sort_keys",
            "source_metadata",
            "payload",
        ]
    )
    edge_cases = [
        event(None, 0),
        event("", 1),
        event("a", 2, birthday="unknown"),
        event("a", 3, envelope=null_envelope),
    ] * 2
    append_events(lake, *edge_cases)
    silver.rebuild_silver(lake, parsed=event_cache)
    append_events(lake, *edge_cases, event("a", -1))
    monkeypatch.setattr(silver, "in_table_order", fail_times(silver.in_table_order, 1))
    with pytest.raises(OSError):
        silver.rebuild_silver(lake, parsed=event_cache)
    assert_matches_full_rebuild(lake, event_cache)
    assert column(lake.silver.read(SILVER_TABLE), "surrogate_key") == list(range(1, 18))


def test_event_cache_reflects_bronze_rewrite_and_key_order_change(spark, lake):
    event_cache = silver.ParsedEvents(spark)
    retained_events = [
        event("a", 0, envelope={"sort_keys": [5, counter]}) for counter in (9, 10)
    ]
    append_events(lake, *retained_events, event("removed", 0))
    silver.rebuild_silver(lake, parsed=event_cache)
    lake.bronze.publish(BRONZE_TABLE, make_bronze_df(spark, *retained_events))
    assert_matches_full_rebuild(lake, event_cache)
    assert_matches_full_rebuild(lake, event_cache, key_order=KeyOrder.NUMERIC)


def test_refresh_allows_concurrent_appends_and_reports(spark, lake, monkeypatch):
    append_events(lake, event("a", 0))
    refresh(lake, TODAY)
    initial_snapshot = PublishedSnapshot.latest(lake)
    summaries = []
    append_events(lake, event("b", 1))

    def ingest_and_report() -> list[tuple]:
        worker_lake = Lake(spark, lake.root)
        append_events(worker_lake, event("c", 2))
        return to_sorted_rows(PublishedSnapshot.latest(worker_lake).summary())

    def with_concurrent_access(write_fn):
        """Wrap a write so another thread ingests and reports after the files are written but before publication."""

        def wrapper(*args):
            result = write_fn(*args)
            with ThreadPoolExecutor(1) as pool:
                summaries.append(pool.submit(ingest_and_report).result())
            return result

        return wrapper

    with monkeypatch.context() as patch:
        patch.setattr(
            silver, "_replace_silver", with_concurrent_access(silver._replace_silver)
        )
        patch.setattr(gold, "_replace_gold", with_concurrent_access(gold._replace_gold))
        assert refresh(lake, TODAY) == {"users": 2, "users_without_pii": 2}
    assert refresh(lake, TODAY) == {"users": 4, "users_without_pii": 4}
    assert [*summaries, to_sorted_rows(initial_snapshot.summary())] == [
        [(1, "users", 1, 1), (1, "users_without_pii", 1, 1)]
    ] * 3


def test_catalog_view_reflects_latest_published_version(spark, lake):
    append_events(lake)
    refresh(lake, TODAY)
    register_gold_view(lake, "default.published_users")
    try:
        assert_same(
            spark.newSession().table("published_users"), lake.gold.read(GOLD_TABLE)
        )
        append_events(lake, event("a", 0))
        refresh(lake, TODAY)
        assert column(spark.newSession().table("published_users"), "_id") == ["a"]
    finally:
        spark.sql("DROP VIEW published_users")
