"""The landing zone: newline-delimited JSON files at users/YYYY/MM/DD/HH/mm/events-*.jsonl.

A folder names the minute in which its files were delivered, not the time of the events in them.
"""

import re
from collections.abc import Container, Iterable, Iterator
from contextlib import suppress
from datetime import datetime
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.errors import NotFoundError
from annalake.functions.times import to_naive_utc
from annalake.storage.paths import SharedPath

EVENT_FILE_GLOB = "events-*.jsonl"
# By default, a file stream ignores files more than a week older than the newest one.
MAX_FILE_AGE = "36500d"
_DAY_FORMAT = "users/%Y/%m/%d"
_FOLDER_FORMAT = f"{_DAY_FORMAT}/%H/%M"
_EVENT_FILE_PATH = (
    r"\Ausers/(?!0000)(\d{4})/(\d\d)/(\d\d)/(\d\d)/(\d\d)/events-[^/]*\.jsonl\z"
)
# Recursive lookup disables partition discovery, which would fail on an unexpected subfolder such as "x=1".
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def truncate_to_utc_minute(moment: datetime | None) -> datetime:
    """Convert a timestamp to naive UTC and truncate it to the minute."""
    if moment is None:
        raise ValueError("An instant is needed to find a minute's files.")
    return to_naive_utc(moment).replace(second=0, microsecond=0)


def minute_folder(moment: datetime | None) -> str:
    """Return the folder for a timestamp's minute, relative to the landing root."""
    return truncate_to_utc_minute(moment).strftime(_FOLDER_FORMAT)


def minute_glob(moment: datetime | None) -> str:
    """Return the event file glob for a timestamp's minute, relative to the landing root."""
    return f"{minute_folder(moment)}/{EVENT_FILE_GLOB}"


def minute_glob_column(minute: Column) -> Column:
    """Return the equivalent of `minute_glob` for a timestamp column."""
    folder = F.translate(F.substring(minute.cast("string"), 1, 16), "- :", "///")
    return F.concat(F.lit("users/"), folder, F.lit(f"/{EVENT_FILE_GLOB}"))


def folder_minute(file_path: Column) -> Column:
    """Parse the delivery minute from an event file path. Return null for other paths and invalid timestamps."""
    timestamp_text = F.regexp_replace(file_path, _EVENT_FILE_PATH, "$1-$2-$3 $4:$5:00")
    return F.when(
        file_path.rlike(_EVENT_FILE_PATH), timestamp_text.try_cast("timestamp_ntz")
    )


def matches(file_path: Column, pattern: str) -> Column:
    """Return whether the entire path matches `pattern`. Its only wildcard, '*', matches any characters except '/'."""
    return file_path.rlike(rf"\A{'[^/]*'.join(map(re.escape, pattern.split('*')))}\z")


class Landing:
    """Reads event files as rows of `file_path` (relative to the root) and `line_text`."""

    def __init__(self, spark: SparkSession, root: object):
        self.spark = spark
        self.root = SharedPath(spark, root)
        # A minute without a folder is normal, but a wrong root would make every minute look empty.
        if not self.root.exists():
            raise NotFoundError(f"The landing root {self.root} does not exist.")

    def minutes_by_day(
        self,
        start: datetime,
        end: datetime | None = None,
        skipped_hours: Container[datetime] = (),
    ) -> Iterator[list[datetime]]:
        """Yield the minutes from `start` to `end` (inclusive) that have a folder, listing one day at a time."""
        start, end = truncate_to_utc_minute(start), truncate_to_utc_minute(
            end or datetime.max
        )
        levels = list(
            zip(
                start.strftime(_DAY_FORMAT).split("/"),
                end.strftime(_DAY_FORMAT).split("/"),
            )
        )
        common_prefix = [
            name for name, _ in takewhile(lambda pair: pair[0] == pair[1], levels)
        ]
        day_folders = self.root.glob(
            "/".join(common_prefix + ["[0-9]*"] * (len(levels) - len(common_prefix)))
        )
        for day in _parse_folder_times(day_folders, _DAY_FORMAT):
            hours_in_range = (
                hour
                for hour in _hours_in_day(day)
                if start.replace(minute=0) <= hour <= end
            )
            if hours := ",".join(
                f"{hour:%H}" for hour in hours_in_range if hour not in skipped_hours
            ):
                folders = self.root.glob(
                    f"{day.strftime(_DAY_FORMAT)}/{{{hours}}}/[0-9]*"
                )
                yield [
                    minute
                    for minute in _parse_folder_times(folders, _FOLDER_FORMAT)
                    if start <= minute <= end
                ]

    def has_files(self, minute: datetime) -> bool:
        """Return whether a minute has an event file, even an empty one."""
        return self.root.has(minute_glob(minute))

    def read(self, minutes: Iterable[datetime] | None = None) -> DataFrame:
        """Read the event file lines for the given minutes, or for all minutes by default."""
        folders = (
            self.root.glob("users") if minutes is None else map(minute_folder, minutes)
        )
        reader = self.spark.read.options(**TEXT_OPTIONS, pathGlobFilter=EVENT_FILE_GLOB)
        return self._event_lines(
            reader.text([f"{self.root}/{folder}" for folder in folders])
        )

    def read_matching(self, pattern: str) -> DataFrame | None:
        """Read the lines of the files whose entire path `matches` the pattern, or return None if no file does.

        Like every Spark reader, this skips hidden files, whose names begin with '.' or '_'.
        """
        glob = re.sub(r"[\\?\[\]{}]", r"\\\g<0>", pattern)
        if not self.root.has(glob):
            return None
        folder_glob, _, file_glob = f"{self.root}/{glob}".rpartition("/")
        raw_lines = self.spark.read.options(
            **TEXT_OPTIONS, pathGlobFilter=file_glob
        ).text(folder_glob)
        return self._lines(raw_lines).where(matches(F.col("file_path"), pattern))

    def watch(
        self, files_per_batch: int = 10_000, retention: str = MAX_FILE_AGE
    ) -> DataFrame:
        """Stream the lines of every event file, including late-arriving files in old folders.

        Spark tracks the name of each file it has read. Set `retention` to the landing zone's retention period,
        such as '7d', to let it purge older entries. Any older files that still exist are then skipped.
        """
        options = {
            "pathGlobFilter": EVENT_FILE_GLOB,
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": retention,
        }
        reader = self.spark.readStream.options(**TEXT_OPTIONS, **options)
        return self._event_lines(reader.text(f"{self.root}/users/*/*/*/*/*"))

    def _event_lines(self, raw_lines: DataFrame) -> DataFrame:
        return self._lines(raw_lines).where(
            folder_minute(F.col("file_path")).isNotNull()
        )

    def _lines(self, raw_lines: DataFrame) -> DataFrame:
        encoded_path = F.regexp_replace(
            "_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", ""
        )
        path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        relative_path = F.substr(path, F.lit(len(self.root.path.rstrip("/")) + 2))
        return raw_lines.select(
            relative_path.alias("file_path"), F.col("value").alias("line_text")
        )


def _hours_in_day(day: datetime) -> list[datetime]:
    return [day.replace(hour=hour) for hour in range(24)]


def _parse_folder_times(folders: Iterable[str], time_format: str) -> Iterator[datetime]:
    """Parse folder paths as timestamps, skipping those that are invalid or not zero-padded."""
    for folder in folders:
        with suppress(ValueError):
            if (timestamp := datetime.strptime(folder, time_format)).strftime(
                time_format
            ) == folder:
                yield timestamp
