"""Command-line interface. See `python -m annalake --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from annalake.catalog import named_queries
from annalake.errors import ConcurrentRunError, DataError, NotFoundError
from annalake.plans import ingest, refresh, schedule, upkeep
from annalake.plans.gold import register_gold_view, rebuild_gold
from annalake.plans.incremental import read_latest_gold
from annalake.plans.reports import DEFAULT_PROVIDER, user_report
from annalake.plans.serving import query_gold
from annalake.plans.silver import rebuild_silver
from annalake.privacy.dossiers import read_dossier
from annalake.privacy.erasure import erase_deleted_users
from annalake.privacy.release import audit_gold
from annalake.session import build_session
from annalake.sources.events import KeyOrder
from annalake.sources.landing import MAX_FILE_AGE, Landing
from annalake.storage.lake import BRONZE_TABLE, Lake
from annalake.streaming.ingest import start_lake

# Each command's options are derived from its function signature; parameters without a default are required.
_OPTIONS = {
    "lake": {"help": "root folder of the lake"},
    "landing": {"help": "root folder of the landed event files"},
    "start": {
        "type": datetime.fromisoformat,
        "help": "first minute to ingest, such as 2026-02-05T16:20",
    },
    "end": {"type": datetime.fromisoformat, "help": "last minute to ingest"},
    "minute": {
        "type": datetime.fromisoformat,
        "help": "an instant in the minute to ingest",
    },
    "now": {
        "type": datetime.fromisoformat,
        "help": "the instant of the tick (default: the present)",
    },
    "pattern": {
        "help": "files below the landing root, with * for any part of a name, such as 'replays/*.jsonl'"
    },
    "group": {"help": "the dataset group to note in the lineage"},
    "owner": {"help": "the owner to note in the lineage"},
    "view": {"help": "a name in Spark's catalog, such as reports.users_without_pii"},
    "person": {"help": "the id of a person"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "events from before this instant count as old",
    },
    "reference_date": {
        "type": date.fromisoformat,
        "help": "the date that ages refer to (default: today)",
    },
    "provider": {
        "help": f"the e-mail domain that the report singles out (default: {DEFAULT_PROVIDER})"
    },
    "strict": {
        "action": "store_true",
        "help": "fail on bad data instead of setting it aside",
    },
    "key_order": {
        "type": KeyOrder,
        "choices": list(KeyOrder),
        "help": "how sort keys compare",
    },
    "every": {
        "type": float,
        "help": "seconds between batches; without it, stop when all files are read",
    },
    "retention": {
        "help": "after how long landed files expire, such as 7d; older ones are forgotten and not read"
    },
    "question": {"help": "a SQL query over users_without_pii"},
    "name": {"help": "a name that the 'queries' command lists"},
    "data_dir": {"help": "folder of the input tables"},
}


def run(
    lake: Lake,
    landing: Landing,
    start: datetime,
    reference_date: date | None = None,
    provider: str = DEFAULT_PROVIDER,
) -> DataFrame:
    """Ingest all pending minutes, refresh silver and gold, and return the user report."""
    return refresh.run_lake(lake, landing, start, reference_date, provider)


def tick(
    lake: Lake,
    landing: Landing,
    start: datetime,
    now: datetime | None = None,
    reference_date: date | None = None,
    group: str | None = None,
    owner: str | None = None,
) -> None:
    """Run the per-minute schedule once: ingest all completed minutes and rebuild silver and gold on new events."""
    schedule.tick(lake, landing, start, now, reference_date, group, owner)


def stream(
    lake: Lake,
    landing: Landing,
    reference_date: date | None = None,
    every: float | None = None,
    retention: str = MAX_FILE_AGE,
) -> None:
    """Ingest files as they land and keep the incremental silver and gold histories up to date."""
    lines_df = landing.watch(retention=retention)
    start_lake(
        lines_df, lake, reference_date, timedelta(seconds=every) if every else None
    ).awaitTermination()


def ingest_minute(
    lake: Lake, landing: Landing, minute: datetime, strict: bool = False
) -> None:
    """Append one minute's files to bronze, even if they were already loaded."""
    ingest.ingest_minute(lake, landing, minute, strict)


def ingest_pattern(
    lake: Lake, landing: Landing, pattern: str, strict: bool = False
) -> None:
    """Append files matching a glob pattern to bronze, from any landing directory and even if already loaded."""
    ingest.ingest_pattern(lake, landing, pattern, strict)


def backfill(
    lake: Lake,
    landing: Landing,
    start: datetime,
    end: datetime | None = None,
    strict: bool = False,
) -> None:
    """Backfill bronze with the minutes that have not been loaded yet."""
    ingest.backfill(lake, landing, start, end, strict)


def merge(lake: Lake, landing: Landing) -> None:
    """Insert events that are missing from bronze, scanning all landing directories."""
    ingest.merge_landing(lake, landing)


def rebuild(
    lake: Lake,
    reference_date: date | None = None,
    key_order: KeyOrder | None = None,
    strict: bool = False,
) -> None:
    """Rebuild silver from bronze, and gold from silver."""
    with lake.exclusive_run():
        rebuild_silver(lake, key_order, strict)
        rebuild_gold(lake, reference_date)


def expose(lake: Lake, view: str) -> None:
    """Register the rebuilt gold table as a Spark catalog view that is refreshed on every rebuild."""
    register_gold_view(lake, view)


def audit(lake: Lake) -> DataFrame:
    """Validate the columns of the published gold table and list events that leak PII into it."""
    return audit_gold(lake.gold, lake.bronze.read(BRONZE_TABLE))


def dossier(lake: Lake, person: str) -> DataFrame:
    """Return all published records for one person, in order."""
    return read_dossier(lake, person)


def lineage(lake: Lake) -> DataFrame:
    """Show what each scheduled run loaded and rebuilt, latest first."""
    return lake.lineage.read(schedule.LINEAGE_TABLE).orderBy(
        "tick_at", "dataset", "glob", ascending=False
    )


def report(lake: Lake, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """Build the user report from the published gold table."""
    return user_report(read_latest_gold(lake.gold.snapshot()), provider)


def sql(lake: Lake, question: str) -> DataFrame:
    """Run a SQL query against the published gold table."""
    return query_gold(lake.gold, question)


def deduplicate(lake: Lake) -> None:
    """Deduplicate bronze, keeping one row per event."""
    upkeep.deduplicate(lake)


def compact(lake: Lake) -> None:
    """Compact new bronze appends by event date, and log and quarantine appends into one part per table."""
    upkeep.partition_by_date(lake)
    upkeep.compact_tables(lake.bronze, ingest.INGEST_LOG, ingest.QUARANTINE_TABLE)
    upkeep.compact_tables(lake.lineage, schedule.LINEAGE_TABLE)


def retain(lake: Lake, cutoff: datetime) -> None:
    """Apply log compaction to bronze events before the cutoff, keeping only the latest per user."""
    upkeep.compact_log(lake, cutoff)


def erase(lake: Lake, reference_date: date | None = None) -> None:
    """Erase deleted users' PII and print the superseded directories that still need to be expired."""
    erase_deleted_users(lake, reference_date)
    for layer in lake.layers.values():
        for folder in layer.superseded_folders():
            print(folder)


def log(lake: Lake) -> DataFrame:
    """Show what each run published, latest first."""
    return lake.run_log().orderBy("committed_at", ascending=False)


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query against a directory of input tables."""
    queries_by_name = named_queries()
    if name not in queries_by_name:
        raise NotFoundError(
            f"There is no query '{name}'; the 'queries' command lists them."
        )
    return queries_by_name[name](spark, data_dir)


def queries() -> None:
    """List the named queries."""
    for name, query_fn in sorted(named_queries().items()):
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


_LOAD_COMMANDS = (
    run,
    tick,
    stream,
    ingest_minute,
    ingest_pattern,
    backfill,
    merge,
    rebuild,
)
_MAINTENANCE_COMMANDS = (deduplicate, compact, retain, erase, expose)
_READ_COMMANDS = (report, sql, audit, dossier, lineage, log, query, queries)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show its result, if any, or write the full result to `--output`."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("annalake").setLevel(logging.INFO)
    args = vars(_parser().parse_args(argv))
    try:
        result_df = args["command"](**_resolve_arguments(args["command"], args))
    except (
        AnalysisException,
        ConcurrentRunError,
        DataError,
        NotFoundError,
        PermissionError,
    ) as error:
        raise SystemExit(f"annalake: {error}") from error
    if result_df is not None and args["output"]:
        result_df.write.parquet(args["output"])
    elif result_df is not None:
        result_df.show(args["show"], truncate=False)


def _resolve_arguments(command: Callable, args: dict) -> dict:
    """Build a command's kwargs, wrapping paths in `Lake` or `Landing`. Start Spark only if it has parameters."""
    kwargs = {name: args.get(name) for name in inspect.signature(command).parameters}
    if not kwargs:
        return kwargs
    spark = build_session(args["local_cores"])
    factories = {"spark": lambda session, _: session, "lake": Lake, "landing": Landing}
    return {
        name: factories[name](spark, value) if name in factories else value
        for name, value in kwargs.items()
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "annalake", description="A change-data-capture lake on Spark."
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of the configured cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _LOAD_COMMANDS + _MAINTENANCE_COMMANDS + _READ_COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    signature = inspect.signature(command)
    for name, parameter in signature.parameters.items():
        if name != "spark":
            option_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}", **_OPTIONS[name], **option_kwargs
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        parser.add_argument(
            "--show",
            type=int,
            default=1000,
            help="rows to show if there is no --output",
        )
