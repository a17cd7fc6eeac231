"""Tests for builds, schema evolution and refreshes of the silver and gold history tables."""

from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest

from annalake.errors import DataError
from annalake.operators import slices
from annalake.operators.history import OPEN_VALID_TO
from annalake.plans import gold, silver
from annalake.plans.gold import (
    GOLD_COLUMNS,
    check_gold_columns,
    rebuild_gold,
    roll_over_ages,
)
from annalake.plans.refresh import refresh, run_lake
from annalake.plans.silver import (
    SILVER_COLUMNS,
    add_columns,
    read_collection_history,
    rebuild_document_history,
    rebuild_silver,
)
from annalake.sources.events import KeyOrder
from annalake.storage.lake import GOLD_TABLE, SILVER_TABLE
from tests.builders import (
    append_events,
    at,
    column,
    event,
    fail_times,
    write_landing_file,
)
from tests.compare import assert_same, to_sorted_rows

TODAY = date(2026, 2, 5)


def test_scd2_intervals_are_contiguous_and_latest_version_is_current_only_if_active(
    lake,
):
    append_events(
        lake,
        *(event("b", 2), event("b", 1, deleted=True), event("b", 0)),
        *(event("a", 0), event("a", 5, deleted=True)),
        event(None, 3),
        event("c", 4, deleted=None),
        event("a", 9, envelope={"object": "settings"}),
    )
    assert rebuild_silver(lake)["rows_inserted"] == 7
    history_df = lake.silver.read(SILVER_TABLE)
    assert tuple(history_df.columns) == SILVER_COLUMNS
    assert to_sorted_rows(
        history_df.select(
            "surrogate_key", "_id", "valid_from", "valid_to", "is_current"
        )
    ) == [
        (1, "a", at(0), at(5), False),
        (2, "a", at(5), OPEN_VALID_TO, False),
        (3, "b", at(0), at(1), False),
        (4, "b", at(1), at(2), False),
        (5, "b", at(2), OPEN_VALID_TO, True),
        (6, "c", at(4), OPEN_VALID_TO, False),
        (7, None, at(3), OPEN_VALID_TO, True),
    ]


def test_silver_and_gold_are_stored_in_key_order_across_more_files_than_cores(
    spark, lake, monkeypatch
):
    def assert_in_key_order(df) -> None:
        keys_per_file = [
            pq.read_table(file)["surrogate_key"].to_pylist() for file in df.inputFiles()
        ]
        assert len(keys_per_file) >= 3 * spark.sparkContext.defaultParallelism
        assert sum(sorted(keys_per_file), []) == list(range(1, 201))

    monkeypatch.setattr(slices, "shuffle_partitions", lambda _: 16)
    append_events(
        lake,
        *(event(f"user-{i % 7}", i, website="w" * (i * 37 % 500)) for i in range(200)),
    )
    refresh(lake, TODAY)
    assert_in_key_order(lake.silver.read(SILVER_TABLE))
    assert_in_key_order(lake.gold.read(GOLD_TABLE))
    roll_over_ages(lake, 2027)
    assert_in_key_order(lake.gold.read(GOLD_TABLE))


def test_cast_failures_are_counted_and_raise_in_strict_mode(lake):
    append_events(lake, event("a", 0, birthday=None))
    rebuild_silver(lake, strict=True)
    append_events(
        lake,
        event(
            "a",
            1,
            deleted="maybe",
            birthday="unknown",
            address={"latitude": "1,5", "longitude": 2},
        ),
    )

    with pytest.raises(DataError, match="unconvertible_birthday"):
        rebuild_silver(lake, strict=True)
    assert lake.silver.read(SILVER_TABLE).count() == 1
    assert rebuild_silver(lake) == {
        "rows_inserted": 2,
        "unconvertible_birthday": 1,
        "unconvertible_latitude": 1,
        "unconvertible_longitude": 0,
        "unconvertible_is_deleted": 1,
    }


def test_numeric_key_order_reports_reordered_users_and_persists_across_rebuilds(lake):
    def make_event(user_id: str, counter: int) -> dict:
        return event(user_id, 0, envelope={"sort_keys": [5, counter]})

    append_events(
        lake,
        make_event("a", 9),
        make_event("a", 10),
        make_event("b", 1),
        make_event("b", 20),
    )
    rebuild_silver(lake)
    assert column(lake.silver.read(SILVER_TABLE), "sort_key_2", "surrogate_key") == [
        "10",
        "9",
        "1",
        "20",
    ]
    assert rebuild_silver(lake, KeyOrder.NUMERIC)["users_reordered"] == 1
    rebuild_silver(lake)
    assert column(lake.silver.read(SILVER_TABLE), "sort_key_2", "surrogate_key") == [
        9,
        10,
        1,
        20,
    ]


def test_added_columns_preserve_existing_data_survive_rebuilds_and_are_excluded_from_gold(
    lake,
):
    append_events(
        lake,
        event("b", 0, address={"floor": 3}),
        event("b", 1, address="text"),
        event("c", 0, pet="cat"),
    )
    rebuild_silver(lake)
    original_df = lake.silver.read(SILVER_TABLE)
    append_events(lake, event("a", 0, pet="dog"))

    add_columns(lake, {"floor": "address.floor", "pet": "pet"})
    evolved_df = lake.silver.read(SILVER_TABLE)
    assert_same(evolved_df.drop("floor", "pet"), original_df)
    added_columns_df = evolved_df.select("surrogate_key", "floor", "pet")
    assert to_sorted_rows(added_columns_df) == [
        (1, "3", None),
        (2, None, None),
        (3, None, "cat"),
    ]
    with pytest.raises(ValueError, match="taken"):
        add_columns(lake, {"email": "other"})

    refresh(lake, TODAY)
    assert column(lake.silver.read(SILVER_TABLE), "pet", "surrogate_key") == [
        "dog",
        None,
        None,
        "cat",
    ]
    assert tuple(lake.gold.read(GOLD_TABLE).columns) == GOLD_COLUMNS


def test_each_collection_has_separate_history_and_run_record(lake):
    append_events(
        lake,
        event("a", 0),
        event("a", 2),
        event("a", 1, envelope={"object": "settings"}),
    )
    rebuild_document_history(lake)
    assert column(read_collection_history(lake, "users"), "valid_to") == [
        at(2),
        OPEN_VALID_TO,
    ]
    assert column(read_collection_history(lake, "settings"), "valid_to") == [
        OPEN_VALID_TO
    ]
    run_metrics = [record["figures"] for record in lake.silver.snapshot().records]
    assert {
        metrics["collection"]: metrics["rows_inserted"] for metrics in run_metrics
    } == {"users": "2", "settings": "1"}


def test_gold_files_exclude_pii_columns_and_ages_use_current_date_by_default(lake):
    birth_date = f"{datetime.now(timezone.utc).year - 25}-06-15"
    append_events(
        lake,
        event("a", 0, email="ann@postbox.example", birthday=birth_date, lastname="Lee"),
    )
    refresh(lake)
    gold_df = lake.gold.read(GOLD_TABLE)
    assert {tuple(pq.read_schema(file).names) for file in gold_df.inputFiles()} == {
        GOLD_COLUMNS
    }
    assert to_sorted_rows(gold_df.select("email_domain", "age_group")) == [
        ("postbox.example", "[20-30]")
    ]
    with pytest.raises(DataError):
        check_gold_columns(gold_df.withColumn("email", gold_df.email_domain))


def test_age_rollover_matches_full_rebuild_in_new_year(lake):
    append_events(
        lake,
        event("a", 0, birthday="1997-12-31"),
        event("b", 0, birthday="1998-01-01"),
        event("c", 0),
    )
    refresh(lake, TODAY)
    assert to_sorted_rows(roll_over_ages(lake, 2027)) == [
        (1, "a", "[20-30]", "[30-40]")
    ]
    assert lake.gold.snapshot().records[0]["figures"]["rows_updated"] == "1"
    rolled_over_df = lake.gold.read(GOLD_TABLE)
    rebuild_gold(lake, date(2027, 1, 1))
    assert_same(rolled_over_df, lake.gold.read(GOLD_TABLE))


@pytest.mark.parametrize(
    ("module", "step"), [(silver, "in_table_order"), (gold, "without_personal_data")]
)
def test_next_run_resumes_from_failed_layer(
    lake, landing, landing_root, monkeypatch, module, step
):
    write_landing_file(
        landing_root, at(0), event("a", 0, email="a@gmail.com"), event("b", 0)
    )
    monkeypatch.setattr(module, step, fail_times(getattr(module, step), 3))
    with pytest.raises(OSError):
        run_lake(lake, landing, at(0), TODAY)
    assert lake.gold.snapshot().version == 0

    report = to_sorted_rows(run_lake(lake, landing, at(0), TODAY))
    assert ("report_provider_share", "gmail.com", None, 50.0) in report
    assert to_sorted_rows(run_lake(lake, landing, at(0), TODAY)) == report
    assert [layer.snapshot().version for layer in lake.layers.values()] == [1, 1, 1]
