"""Tests that streaming results match batch results regardless of arrival order, restarts and replayed batches."""

import os
import random
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from annalake.catalog import reference_sql
from annalake.plans.incremental import GOLD_VERSIONS, read_latest_gold
from annalake.plans.ingest import QUARANTINE_TABLE
from annalake.plans.reports import top_domain_transitions
from annalake.plans.upkeep import partition_by_date
from annalake.storage.lake import BRONZE_TABLE
from annalake.streaming import ingest, users
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    append_events,
    at,
    column,
    event,
    fail_times,
    write_landing_file,
    write_tables,
)
from tests.compare import to_sorted_rows, run_sql

TODAY = date(2026, 2, 5)
TABLES = generate_edge_case_tables(seed=3)


@pytest.fixture
def expected(tmp_path):
    return lambda query_name: run_sql(
        write_tables(tmp_path / "tables", **TABLES), reference_sql()[query_name]
    )


def test_files_are_ingested_exactly_once_including_late_arrivals(
    lake, landing, landing_root
):
    def run_ingest() -> list:
        ingest.start_ingest(landing.watch(), lake).awaitTermination()
        return column(lake.bronze.read(BRONZE_TABLE), "source_ts")

    assert run_ingest() == []
    write_landing_file(
        landing_root, at(0), event("a", 0), "{a line broken on purpose", ""
    )
    write_landing_file(landing_root, at(1), event("a", 1))
    write_landing_file(
        landing_root, at(1), event("stray", 9), name="events-0.jsonl.tmp"
    )
    for folder in ("users/2026/02/31/12/00", "users/2026/02/05/12/01/x=1"):
        write_landing_file(landing_root, folder, event("stray", 9))
    assert run_ingest() == run_ingest() == [at(0), at(1)]

    write_landing_file(landing_root, at(0), event("a", 2), name="events-late.jsonl")
    os.utime(next(landing_root.rglob("events-late.jsonl")), (1e9, 1e9))
    assert run_ingest() == [at(0), at(1), at(2)]
    assert lake.bronze.read(QUARANTINE_TABLE).count() == 1
    batch_metrics_df = lake.bronze.run_log().select(
        "figures.batch_id", "figures.rows_inserted"
    )
    assert to_sorted_rows(batch_metrics_df) == [("0", "2"), ("1", "1")]


def test_stream_resumes_after_failure_between_layers_and_skips_empty_batches(
    lake, landing, landing_root, monkeypatch
):
    def run_stream() -> None:
        ingest.start_lake(landing.watch(), lake, TODAY).awaitTermination()

    write_landing_file(landing_root, at(5), event("a", 5, email="a@new.example"))
    run_stream()
    write_landing_file(landing_root, at(6), event("a", 0, email="a@old.example"))
    monkeypatch.setattr(
        ingest, "merge_into_silver", fail_times(ingest.merge_into_silver, 1)
    )
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        run_stream()
    assert GOLD_VERSIONS.read(lake.gold.snapshot()).count() == 1
    run_stream()
    write_landing_file(landing_root, at(7), "")
    run_stream()

    gold_df = read_latest_gold(lake.gold.snapshot())
    assert column(gold_df, "valid_from", "version_no") == [at(0), at(5)]
    assert top_domain_transitions(gold_df).collect() == [
        ("old.example", "new.example", 1)
    ]
    batch_ids_per_layer = [
        column(layer.run_log(), "figures.batch_id") for layer in lake.layers.values()
    ]
    assert batch_ids_per_layer == [["0", "1", "2"], ["0", "1"], ["0", "1"]]


def test_batch_is_retried_after_commit_conflict_with_compaction(
    lake, landing, landing_root, monkeypatch
):
    original_append = ingest.append_lines
    pending_compactions = [lambda: partition_by_date(lake)]

    def compact_then_append(commit, lines):
        while pending_compactions:
            pending_compactions.pop()()
        return original_append(commit, lines)

    monkeypatch.setattr(ingest, "append_lines", compact_then_append)
    append_events(lake, event("a", 0))
    write_landing_file(landing_root, at(1), event("a", 1))
    ingest.start_ingest(landing.watch(), lake).awaitTermination()
    assert column(lake.bronze.read(BRONZE_TABLE), "source_ts") == [at(0), at(1)]


def test_processing_time_trigger_keeps_ingesting_new_files(lake, landing, landing_root):
    query = ingest.start_ingest(
        landing.watch(), lake, every=timedelta(milliseconds=200)
    )
    try:
        for minute in range(2):
            write_landing_file(
                landing_root, at(minute), event("a", minute), name="unfinished"
            )
            temp_file = next(landing_root.rglob("unfinished"))
            temp_file.rename(temp_file.with_name("events-0.jsonl"))
            # Wait twice: the first call may return after a batch that listed the directories just before the rename.
            query.processAllAvailable()
            query.processAllAvailable()
            assert lake.bronze.read(BRONZE_TABLE).count() == minute + 1
    finally:
        query.stop()
