"""Tests for audit outputs and metrics, and for the removal of personal data (PII). All PII values are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from annalake.errors import DataError
from annalake.plans import replica
from annalake.plans.gold import rebuild_collapsed, roll_over_ages
from annalake.plans.refresh import refresh
from annalake.plans.silver import add_columns, rebuild_document_history
from annalake.privacy import erasure
from annalake.privacy.dossiers import read_dossier, publish_dossiers
from annalake.privacy.erasure import ERASURE_LOG, erase_deleted_users
from annalake.privacy.release import (
    RELEASED_TABLE,
    audit_gold,
    release_active_users,
    sample_users,
    user_history_sample,
)
from annalake.quality.events import INVALID_TABLE, VALIDATED_TABLE, validate_events
from annalake.quality.landing import quarantine_lines
from annalake.sources.events import user_events
from annalake.sources.tables import SCHEMAS, read_bronze
from annalake.storage.lake import BRONZE_TABLE, GOLD_TABLE
from annalake.streaming.ingest import follow_bronze
from tests.builders import (
    append_events,
    make_arrow_table,
    at,
    make_bronze_df,
    column,
    compact,
    event,
    fail_times,
)
from tests.compare import assert_same, to_sorted_rows

TODAY = date(2026, 2, 5)


def test_quarantine_line_counts_reconcile(spark, lake):
    raw_lines = ["{}", "{}", "", " \t", "{broken on purpose"]
    lines_df = spark.createDataFrame(
        [("f", *line) for line in enumerate(raw_lines)],
        ["file_path", "line_no", "line_text"],
    )
    expected_counts = {
        "lines_checked": 5,
        "lines_accepted": 2,
        "lines_blank": 2,
        "lines_quarantined": 1,
    }
    assert quarantine_lines(lake, lines_df) == expected_counts


def test_validation_routes_full_events_to_validated_or_invalid_table(spark, lake):
    valid_event = event("a", 0, email="a@b", address={"latitude": -90})
    invalid_event = event("", 0, email="a b@c")
    append_events(
        lake,
        valid_event,
        valid_event,
        invalid_event,
        invalid_event,
        event("", 0, envelope={"object": "devices"}),
    )
    metrics = validate_events(lake)
    assert {name for name, count in metrics.items() if count} == {
        "rows_inserted",
        "missing_id",
        "bad_email",
    }
    assert_same(lake.silver.read(VALIDATED_TABLE), make_bronze_df(spark, valid_event))
    assert_same(
        lake.silver.read(INVALID_TABLE).drop("_id", "rules"),
        make_bronze_df(spark, invalid_event),
    )
    assert column(lake.silver.read(INVALID_TABLE), "rules") == [
        ["missing_id", "bad_email"]
    ]


def dump_all_tables(lake) -> str:
    snapshots = [layer.snapshot() for layer in lake.layers.values()]
    return str(
        [
            to_sorted_rows(snapshot.read(name))
            for snapshot in snapshots
            for name in snapshot.tables
        ]
    )


def make_table_df(spark, table_name: str, *rows: dict):
    return spark.createDataFrame(
        make_arrow_table(table_name, list(rows)), SCHEMAS[table_name]
    )


def test_erasure_resumes_after_failure_scrubs_all_tables_and_blocks_old_snapshots(
    spark, lake, monkeypatch
):
    pii_fields = {
        "lastname": "Secret",
        "email": "a@Secret",
        "address": {"country": "Secret"},
    }
    append_events(
        lake,
        event("gone", 0, **pii_fields),
        event("gone", 1, email="Secret"),
        event("kept", 0, lastname="Stays"),
    )
    export_df = make_table_df(
        spark, "users_export", {"_id": "gone", "exported_at": at(-1), **pii_fields}
    )
    replica.load_export(lake, export_df)
    lake.silver.publish(
        replica.SEEDED_HISTORY_TABLE,
        replica.build_seeded_history(lake.bronze.read(BRONZE_TABLE), export_df),
    )
    publish_dossiers(lake, export_df, make_table_df(spark, "user_logins"))
    for job in (replica.merge_into_replica, rebuild_document_history, validate_events):
        job(lake)
    for job in (refresh, follow_bronze, rebuild_collapsed):
        job(lake, TODAY)
    append_events(lake, event("gone", 2, True))
    snapshots_before = [layer.snapshot() for layer in lake.layers.values()]
    assert all(
        "Secret" in str(to_sorted_rows(snapshot.read(name)))
        for snapshot in snapshots_before
        for name in snapshot.tables
    )

    monkeypatch.setattr(
        erasure, "_scrub_exported_values", fail_times(erasure._scrub_exported_values, 1)
    )
    with pytest.raises(OSError):
        erase_deleted_users(lake, TODAY)
    erase_deleted_users(lake, TODAY)
    for snapshot in snapshots_before:
        assert snapshot.tables.keys() <= snapshot.layer.snapshot().tables.keys()
        with pytest.raises(PermissionError, match="closed"):
            snapshot.layer.snapshot(snapshot.version)

    replica.merge_into_replica(lake)
    roll_over_ages(lake, 2027)
    add_columns(lake, {"family_name": "lastname"})
    table_dump = dump_all_tables(lake)
    assert "Secret" not in table_dump and "Stays" in table_dump


def test_dossier_contains_full_user_records_in_order(spark, lake):
    append_events(lake, delete_event := event("a", 5, deleted=True), event("b", 0))
    export_df = make_table_df(
        spark,
        "users_export",
        {"_id": "a", "exported_at": at(0), "address": {"city": "Tasolda"}},
    )
    publish_dossiers(
        lake,
        export_df,
        make_table_df(spark, "user_logins", {"login_id": 1, "user_id": "a"}),
    )
    export_json, delete_json, login_json = (
        row.content for row in read_dossier(lake, "a").collect()
    )
    assert (
        list(json.loads(export_json)),
        json.loads(export_json)["address"]["city"],
    ) == (export_df.columns, "Tasolda")
    assert delete_json == compact(delete_event)
    assert json.loads(login_json) == {
        "login_id": 1,
        "user_id": "a",
        "login_ts": None,
        "channel": None,
    }


@pytest.mark.parametrize(
    "declared", [True, False], ids=["in the table", "only in its files"]
)
def test_leak_audit_fails_on_unexpected_gold_column(lake, declared):
    append_events(lake, event("a", 0))
    refresh(lake, TODAY)
    gold_df = lake.gold.read(GOLD_TABLE)
    with_phone_df = gold_df.withColumn("phone", F.lit("+999 1234"))
    with lake.gold.commit() as commit:
        commit.drop(GOLD_TABLE)
        commit.route(
            with_phone_df,
            F.lit(GOLD_TABLE),
            {GOLD_TABLE: (with_phone_df if declared else gold_df).columns},
        )
    with pytest.raises(DataError, match="phone"):
        audit_gold(lake.gold, lake.bronze.read(BRONZE_TABLE))


def test_erasure_removes_pii_from_all_tables_and_is_idempotent(lake):
    update_envelope = {"update_description": {"updatedFields": {"lastname": "Secret"}}}
    append_events(
        lake,
        event(
            "gone",
            0,
            envelope=update_envelope,
            lastname="Secret",
            email="a@Secret.example",
        ),
        event("gone", 1, deleted=True),
        *(
            event("back", 0, lastname="Returner"),
            event("back", 1, deleted=True),
            event("back", 2),
        ),
    )
    refresh(lake, TODAY)
    follow_bronze(lake, TODAY)
    assert "Secret" in dump_all_tables(lake)

    assert erase_deleted_users(lake, TODAY) == {"users_erased": 1, "rows_erased": 2}
    table_dump = dump_all_tables(lake)
    assert "Secret" not in table_dump and "Returner" in table_dump
    assert to_sorted_rows(
        lake.bronze.read(ERASURE_LOG).select("_id", "rows_erased")
    ) == [("gone", 2)]
    assert all(layer.superseded_folders() for layer in lake.layers.values())

    versions = [layer.snapshot().version for layer in lake.layers.values()]
    assert erase_deleted_users(lake, TODAY) is None
    assert [layer.snapshot().version for layer in lake.layers.values()] == versions


def test_release_drops_user_ids_and_generalises_small_groups(lake):
    def make_user_event(user_id: str, domain: str, country: str) -> dict:
        return event(user_id, 0, email=f"x@{domain}", address={"country": country})

    shared_domain_events = [
        make_user_event(f"common-{index}", "big.example", "Isk") for index in range(5)
    ]
    unique_domain_events = [
        make_user_event(f"scattered-{index}", f"{index}.example", "Velmark")
        for index in range(5)
    ]
    append_events(
        lake,
        *shared_domain_events,
        *unique_domain_events,
        make_user_event("alone", "own.example", "Isk"),
    )
    release_active_users(lake, TODAY)
    assert to_sorted_rows(lake.gold.read(RELEASED_TABLE).distinct()) == [
        ("big.example", None, "Isk", 0),
        (None, None, "Velmark", 1),
        (None, None, None, 2),
    ]


def test_user_sampling_depends_only_on_key_and_seed(spark):
    def sample_user_ids(user_count: int, seed: int) -> set[str]:
        return set(
            column(
                sample_users(
                    spark.range(user_count).select(F.hex("id").alias("_id")), 0.1, seed
                ),
                "_id",
            )
        )

    large_sample = sample_user_ids(40_000, seed=0)
    assert abs(len(large_sample) - 4000) <= 1 + 1.2 * 200
    assert (
        sample_user_ids(1000, seed=0)
        == {user_id for user_id in large_sample if int(user_id, 16) < 1000}
        != sample_user_ids(1000, seed=1)
    )


def test_sample_contains_complete_user_histories(spark, sample_dir):
    sample_df = user_history_sample(spark, sample_dir("sf0.01"))
    events_df = user_events(
        read_bronze(spark, sample_dir("sf0.01")), *sample_df.columns[1:]
    )
    user_ids = set(column(events_df, "_id"))
    sampled_ids = set(column(sample_df, "_id"))
    assert abs(len(sampled_ids) - len(user_ids) / 10) <= 1 + 1.2 * len(user_ids) ** 0.5
    assert_same(sample_df, events_df.where(F.col("_id").isin(sampled_ids)))
