"""Tests for the command-line interface."""

import pytest

from annalake.catalog import named_queries
from annalake.cli import main
from annalake.plans.ingest import INGEST_LOG
from annalake.storage.lake import BRONZE_TABLE
from tests.builders import at, event, write_landing_file
from tests.compare import to_sorted_rows


@pytest.fixture
def cli(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr("annalake.cli.build_session", lambda _: spark)

    def run(command: str, **options: object) -> str:
        main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return capsys.readouterr().out

    return run


def test_run_builds_report_from_landing_files(spark, cli, lake, landing_root, tmp_path):
    write_landing_file(landing_root, at(-1), event("too early", 0))
    write_landing_file(
        landing_root, at(0), event("a", 0, email="a@gmail.com", birthday="2000-01-01")
    )
    output = str(tmp_path / "report")
    cli(
        "run",
        lake=lake.root,
        landing=landing_root,
        start=at(0),
        reference_date="2030-01-01",
        output=output,
    )

    assert ("report_active_users", None, None, 1.0) in to_sorted_rows(
        spark.read.parquet(output)
    )
    assert "[30-40]" in cli(
        "sql", lake=lake.root, question="SELECT age_group FROM users_without_pii"
    )
    assert "rows_inserted -> 1" in cli("log", lake=lake.root)


def test_maintenance_commands_work_after_duplicate_ingestion(cli, lake, landing_root):
    write_landing_file(landing_root, at(0), event("a", 0), event("a", 1, deleted=True))
    cli("backfill", lake=lake.root, landing=landing_root, start=at(0))
    cli("ingest-minute", lake=lake.root, landing=landing_root, minute=at(0))
    cli("deduplicate", lake=lake.root)
    cli("compact", lake=lake.root)
    assert lake.bronze.read(BRONZE_TABLE).count() == 2
    assert [part.rows for part in lake.bronze.snapshot().table(INGEST_LOG).parts] == [2]
    assert cli("erase", lake=lake.root).split() == lake.bronze.superseded_folders()


def test_named_queries_are_listed_and_run(cli, sample_dir):
    assert len(cli("queries").splitlines()) == len(named_queries())
    assert "first_glob" in cli(
        "query", name="landing_missing_minutes", data_dir=sample_dir("sf0.001")
    )


def test_exits_on_missing_required_option(cli, lake):
    with pytest.raises(SystemExit):
        cli("tick", lake=lake.root)


def test_nonexistent_landing_root_fails_without_publishing_empty_tables(
    cli, lake, tmp_path
):
    with pytest.raises(SystemExit, match="does not exist"):
        cli("run", lake=lake.root, landing=tmp_path / "typo", start=at(0))
    assert lake.gold.snapshot().version == 0


def test_sql_command_works_after_streaming_ingestion(cli, lake, landing_root):
    write_landing_file(landing_root, at(0), event("a", 0, email="a@inkwell.example"))
    cli("stream", lake=lake.root, landing=landing_root)
    assert "inkwell.example" in cli(
        "sql", lake=lake.root, question="SELECT * FROM users_without_pii"
    )


def test_report_reflects_latest_event_after_scheduled_run_merge_and_retention(
    cli, lake, landing_root
):
    write_landing_file(landing_root, at(0), event("a", 0, email="a@old.example"))
    cli(
        "tick",
        lake=lake.root,
        landing=landing_root,
        start=at(0),
        now="2026-02-05T14:01:30+02:00",
        owner="data-team",
    )
    assert "data-team" in cli("lineage", lake=lake.root)
    write_landing_file(
        landing_root,
        at(0),
        event("a", 1, email="a@new.example"),
        name="events-late.jsonl",
    )
    cli("merge", lake=lake.root, landing=landing_root)
    cli("retain", lake=lake.root, cutoff=at(5))
    cli("rebuild", lake=lake.root, key_order="numeric")
    report = cli("report", lake=lake.root)
    assert "new.example" in report and "old.example" not in report


def test_file_outside_minute_partitions_is_ingested_by_glob_and_audited(
    cli, lake, landing_root
):
    write_landing_file(
        landing_root,
        "replays",
        event("a", 0, lastname="Voss", address={"country": "Voss"}),
        name="monday.jsonl",
    )
    cli(
        "ingest-pattern",
        lake=lake.root,
        landing=landing_root,
        pattern="replays/*.jsonl",
    )
    cli("rebuild", lake=lake.root)
    assert "lastname" in cli("audit", lake=lake.root)
