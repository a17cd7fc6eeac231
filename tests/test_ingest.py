"""Tests for ingesting landing files into bronze. All events and malformed lines are synthetic."""

from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import pytest

from annalake.errors import DataError
from annalake.plans import ingest
from annalake.plans.ingest import (
    INGEST_LOG,
    QUARANTINE_TABLE,
    backfill,
    ingest_minute,
    lineage,
    merge_landing,
)
from annalake.sources import archive
from annalake.sources.landing import minute_folder, minute_glob
from annalake.storage.lake import BRONZE_TABLE
from tests.builders import (
    append_events,
    at,
    make_bronze_df,
    column,
    event,
    fail_times,
    format_iso_timestamp,
    write_landing_file,
)
from tests.compare import assert_same, to_sorted_rows


@pytest.mark.parametrize(
    ("moment", "folder"),
    [
        (datetime(2026, 3, 9, 4, 7, 59), "2026/03/09/04/07"),
        (datetime(2025, 11, 30, 23, 0), "2025/11/30/23/00"),
        (
            datetime(2026, 1, 1, 0, 30, tzinfo=timezone(timedelta(hours=2))),
            "2025/12/31/22/30",
        ),
    ],
)
def test_minute_glob_uses_zero_padded_utc_partition_path(moment, folder):
    assert minute_glob(moment) == f"users/{folder}/events-*.jsonl"


def test_ingest_minute_requires_timestamp(lake, landing):
    with pytest.raises(ValueError, match="instant"):
        ingest_minute(lake, landing, None)


def test_ingest_minute_creates_bronze_and_quarantines_malformed_lines(
    spark, lake, landing, landing_root
):
    first_event = event("a", 0)
    second_event = event("b", -9000)
    write_landing_file(landing_root, at(0), first_event, "", "{broken", first_event)
    write_landing_file(landing_root, at(0), second_event, "  ", name="events-1.jsonl")
    write_landing_file(landing_root, at(1), event("c", 1))

    assert ingest_minute(lake, landing, at(0.7)) == 3
    assert_same(
        lake.bronze.read(BRONZE_TABLE),
        make_bronze_df(spark, first_event, first_event, second_event),
    )
    assert to_sorted_rows(lake.bronze.read(QUARANTINE_TABLE)) == [
        ("users/2026/02/05/12/00/events-0.jsonl", "not_json_object", "{broken")
    ]
    assert to_sorted_rows(lineage(lake)) == [
        ("users_cdc", at(0), "users/2026/02/05/12/00/events-*.jsonl", 3, 1)
    ]


def test_ingest_minute_appends_on_every_run(spark, lake, landing, landing_root):
    existing_event = event("a", 0)
    new_event = event("b", 1)
    append_events(lake, existing_event)
    write_landing_file(landing_root, at(1), new_event)
    ingest_minute(lake, landing, at(1))
    ingest_minute(lake, landing, at(1))
    assert_same(
        lake.bronze.read(BRONZE_TABLE),
        make_bronze_df(spark, existing_event, new_event, new_event),
    )


def test_ingest_minute_warns_and_commits_nothing_when_no_files_match(
    lake, landing, landing_root, caplog
):
    write_landing_file(landing_root, at(1), event("a", 0), name="events-0.jsonl.tmp")
    assert [ingest_minute(lake, landing, at(minute)) for minute in (0, 1)] == [0, 0]
    assert caplog.text.count("No files match") == 2
    assert lake.bronze.snapshot().version == 0


def test_strict_mode_appends_nothing_if_any_line_is_invalid(
    lake, landing, landing_root
):
    write_landing_file(
        landing_root,
        at(0),
        event("a", 0),
        event("b", 0, envelope={"source_timestamp": "pending"}),
    )
    with pytest.raises(DataError, match="bad_source_timestamp"):
        ingest_minute(lake, landing, at(0), strict=True)
    assert lake.bronze.snapshot().version == 0


def test_backfill_reads_only_event_files_from_valid_partitions_in_range(
    lake, landing, landing_root
):
    for minute in (-1, 0, 3, 900, 901):
        write_landing_file(landing_root, at(minute), event("a", minute))
    write_landing_file(landing_root, at(4))
    write_landing_file(
        landing_root, at(3), event("stray", 0), name="copy-of-events-0.jsonl"
    )
    write_landing_file(landing_root, "old/2026/02/05/12/03", event("stray", 0))
    for folder in (
        "users/2026/2/5/12/03",
        "users/2026/02/05/12/61",
        "users/2026/02/05/12/03/x=1",
    ):
        write_landing_file(landing_root, folder, event("stray", 0))

    assert backfill(lake, landing, at(0), at(900)) == 3
    assert column(lake.bronze.read(BRONZE_TABLE), "source_ts") == [
        at(0),
        at(3),
        at(900),
    ]
    assert column(lineage(lake), "rows_inserted", "logical_minute") == [1, 1, 0, 1]


def test_backfill_skips_incomplete_current_minute(
    lake, landing, landing_root, monkeypatch
):
    for minute in range(2):
        write_landing_file(landing_root, at(minute), event("a", minute))
    monkeypatch.setattr(ingest, "datetime", SimpleNamespace(now=lambda _: at(1.5)))
    backfill(lake, landing, at(0))
    assert column(lineage(lake), "logical_minute") == [at(0)]


def test_backfill_retries_twice_and_discards_rows_from_failed_attempts(
    lake, landing, landing_root, monkeypatch
):
    write_landing_file(landing_root, at(0), event("a", 0))
    monkeypatch.setattr(ingest, "append_lines", fail_times(ingest.append_lines, 2))
    assert backfill(lake, landing, at(0)) == 1
    assert lake.bronze.read(BRONZE_TABLE).count() == 1
    assert to_sorted_rows(
        lake.bronze.read(INGEST_LOG).select("run_state", "try_number")
    ) == [("success", 3)]


def test_backfill_resumes_after_failure_without_data_loss_or_duplicates(
    lake, landing, landing_root, monkeypatch
):
    for minute in range(5):
        write_landing_file(landing_root, at(minute), event("a", minute))
    original_append = ingest.append_lines
    failing_append = fail_times(original_append, 3)
    monkeypatch.setattr(ingest, "MINUTES_PER_COMMIT", 2)
    monkeypatch.setattr(
        ingest,
        "append_lines",
        lambda commit, *args: (
            failing_append if commit.version == 2 else original_append
        )(commit, *args),
    )

    with pytest.raises(OSError):
        backfill(lake, landing, at(0))
    assert lake.bronze.read(BRONZE_TABLE).count() == 2
    assert [backfill(lake, landing, at(0)) for _ in range(2)] == [3, 0]
    assert column(lake.bronze.read(BRONZE_TABLE), "source_ts") == list(
        map(at, range(5))
    )
    assert len(set(column(lake.bronze.read(INGEST_LOG), "attempt_id"))) == 5


def test_merge_landing_deduplicates_and_inserts_only_new_events(
    spark, lake, landing, landing_root
):
    existing_event = event("a", 0)
    new_event = event("b", 1)
    append_events(lake, existing_event, existing_event)
    write_landing_file(
        landing_root,
        at(0),
        existing_event,
        new_event | {"read_timestamp": None},
        new_event | {"uuid": None},
        "{broken",
        "",
    )
    write_landing_file(
        landing_root,
        at(9),
        new_event | {"read_timestamp": format_iso_timestamp(at(9))},
        new_event,
    )

    assert merge_landing(lake, landing) == {
        "rows_inserted": 1,
        "rows_repeated": 2,
        "rows_already_known": 1,
        "rows_rejected": 2,
    }
    assert merge_landing(lake, landing)["rows_inserted"] == 0
    assert_same(
        lake.bronze.read(BRONZE_TABLE),
        make_bronze_df(spark, existing_event, existing_event, new_event),
    )
    assert column(lake.bronze.read(QUARANTINE_TABLE), "reason") == [
        "missing_uuid",
        "not_json_object",
    ]


def test_ingest_pattern_loads_only_matching_files_at_any_depth(
    spark, lake, landing, landing_root, caplog
):
    root_event = event("a", 0)
    nested_event = event("b", 1)
    write_landing_file(landing_root, "", root_event, name="any name.jsonl")
    write_landing_file(
        landing_root, "x=1/[a+b] 100%", nested_event, "", "{broken", name="é.jsonl"
    )
    write_landing_file(
        landing_root, "x=1/[a+b] 100%", event("other case", 0), name="upper.JSONL"
    )
    write_landing_file(landing_root, "x=1/[a+b] 100%/deeper", event("too deep", 0))
    write_landing_file(
        landing_root, "x=1/a 100%", event("not a class of characters", 0)
    )

    patterns = ["*.jsonl", "*/[a+b] */*.jsonl", "nowhere/*.jsonl"]
    assert [ingest.ingest_pattern(lake, landing, pattern) for pattern in patterns] == [
        1,
        1,
        0,
    ]
    assert_same(
        lake.bronze.read(BRONZE_TABLE), make_bronze_df(spark, root_event, nested_event)
    )
    assert to_sorted_rows(lake.bronze.read(QUARANTINE_TABLE)) == [
        ("x=1/[a+b] 100%/é.jsonl", "not_json_object", "{broken")
    ]
    assert column(lake.bronze.run_log(), "figures.glob", "version") == patterns[:2]
    assert "No files match nowhere/*.jsonl" in caplog.text


def test_restored_lines_are_quarantined_with_original_path_and_text(spark, lake):
    folder = minute_folder(at(0))
    overflow_line_no = archive.LINES_PER_FILE + 1
    lines = [
        (f"{folder}/events-0.jsonl", 1, "{first"),
        (f"{folder}/events-0.jsonl", 2, "{two\nlines\r"),
        (f"{folder}/events-0.jsonl", overflow_line_no, '{"far": "😀 \\u00e9'),
        (f"{folder}/events-a: {'b' * 300}.jsonl", 1, "null"),
        (
            f"{folder}/events-0.stand-in.jsonl",
            1,
            '{"file_path": "forged", "read_timestamp": 1}',
        ),
    ]
    outside_root_line = ("../_hidden/copy.gz", 1, "{stray")
    landing = archive.restore_landing(
        spark.createDataFrame(
            [*lines, outside_root_line], ["file_path", "line_no", "line_text"]
        )
    )
    backfill(lake, landing, at(0))
    ingest.ingest_pattern(lake, landing, "*/*/*.gz")
    quarantined_rows = (
        lake.bronze.read(QUARANTINE_TABLE).select("file_path", "line_text").collect()
    )
    assert sorted(quarantined_rows) == sorted(
        (path, text) for path, _, text in [*lines, outside_root_line]
    )


def test_listing_is_batched_by_day_and_skips_fully_loaded_hours(
    lake, landing, landing_root, monkeypatch
):
    for minute in (*range(61), 1440):
        write_landing_file(landing_root, at(minute))
    assert list(map(len, landing.minutes_by_day(at(0)))) == [61, 1]
    backfill(lake, landing, at(0))

    listed_paths = []
    original_glob = landing.root.glob
    monkeypatch.setattr(
        landing.root,
        "glob",
        lambda pattern: listed_paths.extend(matches := original_glob(pattern))
        or matches,
    )
    backfill(lake, landing, at(0))
    assert [folder for folder in listed_paths if folder.count("/") == 5] == [
        minute_folder(at(60)),
        minute_folder(at(1440)),
    ]
