"""Test that incremental merges match a full rebuild and write only the rows they need to."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from annalake.plans import incremental
from annalake.plans.incremental import (
    GOLD_VERSIONS,
    SILVER_VERSIONS,
    merge_batch,
    merge_into_gold,
    merge_into_silver,
)
from annalake.plans.replica import REPLICA, load_export, merge_into_replica
from annalake.plans.silver import SILVER_COLUMNS, rebuild_silver
from annalake.sources.tables import SCHEMAS
from annalake.storage.lake import SILVER_TABLE, create_lake_from_data_dir
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    append_events,
    make_arrow_table,
    at,
    make_bronze_df,
    column,
    event,
    fail_times,
    write_tables,
)
from tests.compare import assert_same, to_sorted_rows

MINUTES_PER_DAY = 1440


def versions(lake):
    return SILVER_VERSIONS.read(lake.silver.snapshot())


def test_history_and_version_keys_are_independent_of_batch_boundaries(spark, tmp_path):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables(seed=2))
    single_batch_lake = create_lake_from_data_dir(spark, data_dir)
    multi_batch_lake = create_lake_from_data_dir(spark, data_dir)
    merge_into_silver(single_batch_lake)
    merge_into_silver(
        multi_batch_lake,
        [at(-35.5 * MINUTES_PER_DAY), at(-10 * MINUTES_PER_DAY), at(0)],
    )
    assert_same(versions(multi_batch_lake), versions(single_batch_lake))

    rebuild_silver(single_batch_lake)
    rebuilt_df = (
        single_batch_lake.silver.read(SILVER_TABLE)
        .orderBy("surrogate_key")
        .drop("surrogate_key")
    )
    merged_df = versions(multi_batch_lake).orderBy(
        versions(multi_batch_lake).columns[:2]
    )
    sorted_rows = [
        df.select(*SILVER_COLUMNS[1:]).toArrow().sort_by("_id").to_pylist()
        for df in (merged_df, rebuilt_df)
    ]
    assert sorted_rows[0] == sorted_rows[1]
    assert len(set(column(merged_df, "version_key"))) == rebuilt_df.count()


def test_late_event_is_inserted_in_order_and_rewrites_only_affected_versions(lake):
    append_events(
        lake,
        *(event(user_id, minute) for user_id in "ab" for minute in (0, 10, 20, 30))
    )
    merge_into_silver(lake)
    before_df = versions(lake)

    append_events(lake, event("a", 25))
    assert merge_batch(lake) == {"rows_inserted": 1, "rows_updated": 2}
    after_df = versions(lake)
    assert column(after_df.where("_id = 'a'"), "valid_to", "version_no")[:4] == [
        at(10),
        at(20),
        at(25),
        at(30),
    ]
    assert column(after_df.where("_id = 'a'"), "version_no") == [1, 2, 3, 4, 5]
    assert set(to_sorted_rows(before_df.select("uuid", "version_key"))) < set(
        to_sorted_rows(after_df.select("uuid", "version_key"))
    )
    assert_same(after_df.where("_id = 'b'"), before_df.where("_id = 'b'"))


def test_duplicates_across_batches_get_unique_version_keys(lake):
    duplicate_event = event(None, 0)
    for _ in range(3):
        append_events(lake, duplicate_event, duplicate_event)
        merge_into_silver(lake)
    assert len(set(column(versions(lake), "version_key"))) == 6
    assert column(versions(lake), "is_current", "version_no") == [*[False] * 5, True]


def test_merge_reads_new_rows_once_and_handles_nulls_duplicates_and_empty_batches(
    spark, lake
):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_read(_):
        read_count.add(1)
        return True

    null_envelope = dict.fromkeys(
        ["source_timestamp", "sort_keys", "source_metadata", "payload"]
    )
    edge_cases = [
        event("a", 5),
        event(None, 0),
        event("", 1),
        event("b", 2, envelope=null_envelope),
    ]
    batches = [
        edge_cases,
        [event("a", 0, envelope={"object": "settings"})],
        [*edge_cases, event("a", -1)],
        [event("new", 0)],
    ]
    for batch in batches:
        append_events(lake, *batch)
        with lake.silver.commit() as commit:
            incremental.merge_events(
                commit,
                make_bronze_df(spark, *batch).where(
                    count_read.asNondeterministic()("uuid")
                ),
            )
    assert read_count.value <= sum(map(len, batches))

    multi_batch_df = versions(lake)
    with lake.silver.commit() as commit:
        commit.drop(SILVER_VERSIONS.name)
    merge_into_silver(lake)
    assert_same(multi_batch_df, versions(lake))
    assert len(set(column(multi_batch_df, "version_key"))) == 10


def test_batch_merge_is_idempotent_and_recovers_from_failure(lake, monkeypatch):
    append_events(lake, *(event("a", minute) for minute in range(6)))
    assert merge_batch(lake, at(3))["rows_inserted"] == 2
    assert merge_batch(lake, at(3)) is None

    monkeypatch.setattr(
        incremental, "merge_events", fail_times(incremental.merge_events, 1)
    )
    with pytest.raises(OSError):
        merge_into_silver(lake, [at(3), at(5)])
    append_events(lake, event("a", -1))
    merge_into_silver(lake, [at(3), at(5)])
    assert column(versions(lake), "valid_from", "version_no") == list(
        map(at, range(-1, 6))
    )
    assert merge_batch(lake) is None


def test_gold_merge_is_incremental_until_year_rollover(lake):
    append_events(lake, event("a", 0, birthday="1997-01-01"), event("b", 0))
    merge_into_silver(lake)
    merge_into_gold(lake, date(2026, 12, 31))
    append_events(lake, event("c", 1))
    merge_into_silver(lake)

    assert [merge_into_gold(lake, date(2026, 12, 31)) for _ in range(2)] == [
        {"rows_written": 1},
        None,
    ]
    assert merge_into_gold(lake, date(2027, 1, 1)) == {"rows_written": 3}
    assert column(GOLD_VERSIONS.read(lake.gold.snapshot()), "age_group", "_id") == [
        "[30-40]",
        None,
        None,
    ]


def test_replica_merge_reports_change_counts_and_is_idempotent(spark, lake):
    export_rows = [
        {"_id": user_id, "email": "old", "exported_at": at(10)}
        for user_id in ("kept", "updated", "deleted")
    ]
    load_export(
        lake,
        spark.createDataFrame(
            make_arrow_table("users_export", export_rows), SCHEMAS["users_export"]
        ),
    )
    append_events(
        lake,
        event("kept", 10, deleted=True),
        event("updated", 11),
        event("deleted", 11, deleted=None),
        event("new", 0, email="new"),
        event("never there", 11, deleted=True),
    )

    assert merge_into_replica(lake) == {
        "rows_inserted": 1,
        "rows_updated": 1,
        "rows_deleted": 1,
    }
    assert merge_into_replica(lake) == {
        "rows_inserted": 0,
        "rows_updated": 0,
        "rows_deleted": 0,
    }
    assert to_sorted_rows(
        REPLICA.read(lake.silver.snapshot()).select("_id", "email", "origin")
    ) == [
        ("kept", "old", "export"),
        ("new", "new", "inserted"),
        ("updated", None, "updated"),
    ]
