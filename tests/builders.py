"""Builders for small test inputs. All names, addresses and numbers are synthetic."""

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from annalake.sources.landing import minute_folder
from annalake.sources.tables import SCHEMAS, table_path
from annalake.storage.lake import BRONZE_TABLE, Lake

NOON = datetime(2026, 2, 5, 12)

_serial = count(1)


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` minutes after `NOON`."""
    return NOON + timedelta(minutes=minutes)


def format_iso_timestamp(timestamp: datetime | None) -> str | None:
    return timestamp and f"{timestamp.isoformat(timespec='microseconds')}Z"


def compact(value: object) -> str | None:
    return (
        None
        if value is None
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def event(
    user: str | None,
    minute: float,
    deleted: object = False,
    envelope: dict | None = None,
    **document,
) -> dict:
    """Build a CDC event for a user, with source timestamp and log position both `minute` minutes after noon."""
    return {
        "uuid": f"event-{next(_serial):06d}",
        "read_timestamp": format_iso_timestamp(at(minute + 1)),
        "source_timestamp": format_iso_timestamp(at(minute)),
        "object": "users",
        "read_method": "change-stream",
        "stream_name": "main",
        "sort_keys": [1_500_000_000 + int(minute * 60), 1],
        "source_metadata": {
            "change_type": "DELETE" if deleted is True else "UPDATE",
            "is_deleted": deleted,
        },
        "payload": {"_id": user, **document},
    } | (envelope or {})


def bronze_row(change: dict) -> dict:
    """Convert a CDC event to a bronze row."""

    def parse_timestamp(name: str) -> datetime | None:
        return change.get(name) and datetime.fromisoformat(change[name]).replace(
            tzinfo=None
        )

    return {
        **{
            name: change.get(name)
            for name in ("uuid", "object", "read_method", "stream_name")
        },
        **{
            name: compact(change.get(name))
            for name in ("sort_keys", "source_metadata", "payload")
        },
        "update_description": compact(change.get("update_description")),
        "read_ts": parse_timestamp("read_timestamp"),
        "source_ts": parse_timestamp("source_timestamp"),
        "raw_json": compact(change),
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def make_bronze_df(spark: SparkSession, *events: dict) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table("users_cdc", list(map(bronze_row, events))),
        SCHEMAS["users_cdc"],
    )


def append_events(lake: Lake, *events: dict) -> None:
    with lake.bronze.commit() as commit:
        commit.append(BRONZE_TABLE, make_bronze_df(lake.spark, *events))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the tables to `folder` as Parquet and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def write_landing_file(
    root: Path,
    partition: datetime | str,
    *lines: dict | str,
    name: str = "events-0.jsonl",
) -> None:
    """Write a JSON Lines file to a timestamp's minute partition, or to any folder given as a string."""
    folder = root / (
        minute_folder(partition) if isinstance(partition, datetime) else partition
    )
    folder.mkdir(parents=True, exist_ok=True)
    text = "".join(
        f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
    )
    (folder / name).write_text(text, encoding="utf-8")


class FileStreamSource:
    """A streaming source backed by a Parquet folder that tests append rows to."""

    def __init__(self, spark, parent: Path, table: str):
        self.folder = parent / f"feed-{table}"
        self.table = table
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self.folder))

    def add(self, rows: list[dict]) -> None:
        pq.write_table(
            make_arrow_table(self.table, rows),
            self.folder / f"{len([*self.folder.iterdir()])}.parquet",
        )


def column(df: DataFrame, name: str, order: str | None = None) -> list:
    """Collect a column as a list, sorted by the `order` column or, by default, by its own values."""
    return df.orderBy(order or name).select(name).toArrow()[0].to_pylist()


def fail_times(function, n_failures: int):
    """Wrap `function` so that its first `n_failures` calls run to completion and then raise `OSError`."""
    call_counter = count()

    def flaky(*args, **kwargs):
        result = function(*args, **kwargs)
        if next(call_counter) < n_failures:
            raise OSError("a failure made up for the test")
        return result

    return flaky
