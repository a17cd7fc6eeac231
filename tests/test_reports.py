"""Tests for user reports on synthetic histories and for serving the gold table."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from threading import Event

import pytest
from pyspark.errors import AnalysisException

from annalake.plans import reports
from annalake.plans.gold import build_standalone_gold
from annalake.plans.refresh import refresh
from annalake.plans.serving import PublishedSnapshot, query_gold, publish_events
from annalake.storage.lake import SILVER_TABLE, Lake
from tests.builders import append_events, make_bronze_df, event

TODAY = date(2026, 2, 5)


def user(user_id: str, *domains: str | None, country: str | None = None) -> list[dict]:
    """Build one event per email domain for a user, spaced one minute apart."""
    return [
        event(
            user_id,
            minute,
            email=domain and f"{user_id}{minute}@{domain}",
            address={"country": country},
        )
        for minute, domain in enumerate(domains)
    ]


@pytest.fixture(scope="module")
def gold(spark, tmp_path_factory):
    events = [
        *user("returns", "gmail.com", "b.example", "gmail.com", country="Isk"),
        *user("gap", "b.example", None, "gmail.com", country="Dravonia"),
        *user("stays", "gmail.com", "gmail.com", country="Velmark"),
        *user("single", "gmail.com", country="Velmark"),
        *user("stateless", "gmail.com"),
        *user("capital", "Gmail.com"),
        *user("silent", None),
        *user("leaves", "gmail.com"),
        event("leaves", 7.5, deleted=True),
    ]
    lake = Lake(spark, tmp_path_factory.mktemp("reported"))
    append_events(lake, *events)
    return build_standalone_gold(lake)


def test_active_user_count_excludes_deleted_users(gold):
    assert reports.active_user_count(gold).collect() == [(7,)]


def test_provider_share_matches_domain_exactly_and_includes_null_domains_in_total(gold):
    assert reports.provider_share(gold).collect() == [("gmail.com", 71.43)]
    assert reports.provider_share(gold, "b.example").collect() == []


def test_domain_distribution_sorts_ascending_with_nulls_last(gold):
    expected = [
        ("Gmail.com", 1, 7, 1 / 7),
        ("gmail.com", 5, 7, 5 / 7),
        (None, 1, 7, 1 / 7),
    ]
    assert reports.domain_distribution(gold).collect() == expected


def test_top_provider_countries_breaks_ties_by_name_with_nulls_last(gold):
    assert reports.top_provider_countries(gold).collect() == [
        ("Velmark", 2),
        ("Dravonia", 1),
        ("Isk", 1),
    ]


def test_domain_changes_count_distinct_users_and_all_transitions_ignoring_nulls(gold):
    assert reports.domain_changer_count(gold).collect() == [(2,)]
    transitions = reports.top_domain_transitions(gold).collect()
    assert transitions == [("b.example", "gmail.com", 2), ("gmail.com", "b.example", 1)]


def test_average_event_span_includes_deletes_and_excludes_single_event_users(gold):
    assert reports.average_event_span(gold).collect() == [((2 + 2 + 1 + 7) / 4,)]


@pytest.fixture(scope="module")
def served(spark, tmp_path_factory):
    lake = Lake(spark, tmp_path_factory.mktemp("served"))
    append_events(lake, *user("a", "a.example", "b.example"))
    refresh(lake, TODAY)
    lake.silver.read(SILVER_TABLE).createTempView("private_users")
    lake.silver.read(SILVER_TABLE).createGlobalTempView("shared_users")
    spark.sql(
        f"CREATE TABLE listed_users USING parquet LOCATION '{min(lake.silver.snapshot().folders())}'"
    )
    spark.sql("CREATE VIEW listed_emails AS SELECT email FROM listed_users")
    spark.sql(
        "CREATE FUNCTION any_email() RETURNS STRING RETURN SELECT max(email) FROM listed_users"
    )
    yield lake
    for catalog_object in (
        "FUNCTION any_email",
        "VIEW listed_emails",
        "TABLE listed_users",
    ):
        spark.sql(f"DROP {catalog_object}")
    spark.catalog.dropTempView("private_users")
    spark.catalog.dropGlobalTempView("shared_users")


def test_query_gold_supports_ctes_and_subqueries(served):
    query = """
        WITH past AS (SELECT * FROM users_without_pii AS u WHERE NOT u.is_current)
        SELECT email_domain, (SELECT count(*) FROM users_without_pii) FROM past ORDER BY 1;
    """
    assert query_gold(served.gold, query).collect() == [("a.example", 2)]


@pytest.mark.parametrize(
    "question",
    [
        "SELECT * FROM private_users",
        "SELECT * FROM listed_users AS users_without_pii",
        "TABLE listed_emails",
        "SELECT any_email()",
        "SELECT (SELECT max(email) FROM global_temp.shared_users) FROM users_without_pii",
        "SELECT * FROM IDENTIFIER('global_temp' || '.shared_users')",
        "SELECT * FROM parquet.`{silver}`",
        "CREATE TEMPORARY VIEW leak USING parquet OPTIONS (path '{silver}')",
        "SET spark.sql.runSQLOnFiles = true",
        "WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{silver}-copy' USING parquet SELECT * FROM one",
        "SELECT 1; SELECT 2",
        "SELECT java_method('java.lang.System', 'getProperty', 'user.name')",
        "SELECT try_reflect('java.lang.System', 'getProperty', 'user.name')",
        "SELECT TRANSFORM(_id) USING 'cat' FROM users_without_pii",
    ],
)
def test_query_gold_rejects_access_outside_gold(served, question):
    silver_path = served.silver.locate(
        served.silver.snapshot().table(SILVER_TABLE).parts[0]
    )
    with pytest.raises((PermissionError, AnalysisException)):
        query_gold(served.gold, question.format(silver=silver_path))


def test_readers_see_consistent_snapshots_while_silver_and_gold_are_replaced(
    spark, lake
):
    def publish_batch(batch_id: int) -> None:
        publish_events(
            lake,
            make_bronze_df(
                spark, *(event(f"user-{batch_id}-{i}", 0) for i in range(3))
            ),
            TODAY,
        )

    def poll_snapshots() -> set[tuple]:
        seen, was_done = set(), False
        while not was_done:
            was_done = done.is_set()
            snapshot = PublishedSnapshot.latest(Lake(spark, lake.root))
            seen.add(
                (snapshot.gold_version, snapshot.silver.count(), snapshot.gold.count())
            )
        return seen

    done = Event()
    publish_batch(1)
    with ThreadPoolExecutor(1) as pool:
        reader_future = pool.submit(poll_snapshots)
        try:
            publish_batch(2)
            publish_batch(3)
        finally:
            done.set()
    assert reader_future.result() == {(1, 3, 3), (2, 6, 6), (3, 9, 9)}
