"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from annalake.analytics.time_travel import join_logins_to_versions, snapshot_at
from annalake.operators.history import history_with_surrogate_keys, in_table_order
from annalake.plans.gold import without_personal_data
from annalake.plans.silver import rebuild_silver
from annalake.sources.archive import read_archived_event_lines
from annalake.sources.envelope import parse_lines
from annalake.sources.events import user_events
from annalake.sources.tables import SCHEMAS
from annalake.storage.lake import BRONZE_TABLE, SILVER_TABLE, Lake
from tests.builders import append_events, at, event, write_landing_file


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    lake = Lake(spark, tmp_path_factory.mktemp("planned"))
    for minute in range(2):
        append_events(lake, *(event(user_id, minute) for user_id in "abcdef"))
    return lake


@pytest.fixture
def bronze(stored):
    return stored.bronze.read(BRONZE_TABLE)


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_snapshot_pushes_down_filters_and_prunes_columns(plan, bronze):
    plan_text = plan(snapshot_at(bronze, at(0)))
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(source_ts.*EqualTo\(object,users\)",
        plan_text,
    )
    assert "raw_json" not in plan_text and "update_description" not in plan_text


def test_payload_is_parsed_once_with_only_requested_fields(plan, bronze):
    plan_text = plan(user_events(bronze, "email", "country").where("email != country"))
    assert plan_text.count("StructField(_id") == 1
    assert "StructField(phone" not in plan_text


def test_ingestion_has_no_shuffle_or_python_udf_regardless_of_file_count(
    plan, landing, landing_root
):
    plan_trees = set()
    for minute in range(2):
        write_landing_file(landing_root, at(minute), event("a", minute))
        plan_text = plan(parse_lines(landing.read()))
        assert not re.search("Exchange|Python|Arrow", plan_text)
        plan_trees.add(plan_text.split("\n\n")[0])
    assert len(plan_trees) == 1


def test_minute_range_is_pushed_down_to_archive_scan(spark, plan, sample_dir):
    plan_text = plan(
        read_archived_event_lines(spark, sample_dir("sf0.001"), at(300), at(310))
    )
    assert re.search(
        r"PushedFilters: .*GreaterThan\(file_path,users/2026/02/05/17/00/\), LessThan\(file_path",
        plan_text,
    )


def test_history_shuffles_and_sorts_events_once(plan, bronze):
    events_df = user_events(bronze, "position", "source_ts", "is_deleted", "email")
    plan_tree = plan(
        history_with_surrogate_keys(in_table_order(events_df, "_id"), "_id")
    ).split("\n\n")[0]
    events_side, summaries_side = plan_tree.split("BroadcastExchange")
    assert (events_side.count("Exchange"), events_side.count("Sort")) == (1, 1)
    assert "Aggregate" in summaries_side


def test_generalisation_has_no_shuffle_and_prunes_name_columns(plan, stored):
    rebuild_silver(stored)
    plan_text = plan(
        without_personal_data(stored.silver.read(SILVER_TABLE), 2026, "surrogate_key")
    )
    assert "Exchange" not in plan_text and "lastname" not in plan_text


def test_point_in_time_join_uses_only_a_broadcast_join_of_slice_summaries(
    spark, plan, bronze
):
    logins_df = spark.createDataFrame([(1, "a", at(0), "app")], SCHEMAS["user_logins"])
    plan_tree = plan(join_logins_to_versions(logins_df, bronze)).split("\n\n")[0]
    assert re.findall(r"\w*Join|Cartesian\w*", plan_tree) == ["BroadcastHashJoin"]
