"""Read and restore the landing zone archive in the `cdc_lines` table, which has one row per line of a file.

Archived lines can be restored to files and re-ingested. A line that cannot be restored losslessly to its original
file is written to a placeholder file as JSON with its original path and text, and is unwrapped on read.
"""

from collections.abc import Iterator
from datetime import datetime
from itertools import chain, groupby
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.sources.landing import (
    TEXT_OPTIONS,
    Landing,
    folder_minute,
    matches,
    minute_folder,
)
from annalake.sources.tables import read_table
from annalake.storage.scratch import create_scratch_folder

# Lines beyond this limit are split across placeholder files, so no single task has to write all of a large file.
LINES_PER_FILE = 50_000

# Paths that are valid on every file system and that Spark does not treat as hidden or compressed.
_PORTABLE_PATH = r"\A([A-Za-z0-9][\w-]{0,40}/){0,12}[A-Za-z0-9][\w-]{0,150}\.jsonl\z"
_PLACEHOLDER_SUFFIX = ".stand-in.jsonl"
_LINE_COLUMNS = ("file_path", "line_text")


class RestoredLanding(Landing):
    """A landing zone that returns archived lines with their original path and text. `files` is its file count."""

    def __init__(self, spark: SparkSession, root: object, files: int):
        super().__init__(spark, root)
        self.files = files

    def read_matching(self, pattern: str) -> DataFrame | None:
        raw_lines = self.spark.read.options(**TEXT_OPTIONS).text(self.root.uri)
        lines = self._lines(raw_lines).where(matches(F.col("file_path"), pattern))
        # Every archived file has at least one line, so an empty result means that no file matched.
        return None if lines.isEmpty() else lines

    def _lines(self, raw_lines: DataFrame) -> DataFrame:
        wrapped = F.when(
            F.col("file_path").endswith(_PLACEHOLDER_SUFFIX), F.col("line_text")
        )
        unwrapped = (
            F.coalesce(F.get_json_object(wrapped, f"$.{name}"), name).alias(name)
            for name in _LINE_COLUMNS
        )
        return super()._lines(raw_lines).select(*unwrapped)


def read_archived_event_lines(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read archived event lines with their `folder_minute`, optionally limited to an inclusive range of minutes."""
    lines = read_table(spark, data_dir, "cdc_lines")
    # Paths sort chronologically, and a range filter on the path is pushed down to the scan.
    if start:
        lines = lines.where(F.col("file_path") > f"{minute_folder(start)}/")
    if end:
        lines = lines.where(F.col("file_path") < f"{minute_folder(end)}/~")
    return lines.withColumn("folder_minute", folder_minute(F.col("file_path"))).where(
        F.isnotnull("folder_minute")
    )


def restore_landing(lines: DataFrame) -> RestoredLanding:
    """Write archived lines to files in a scratch landing zone."""
    path, text = map(F.col, _LINE_COLUMNS)
    chunk_index = F.floor((F.col("line_no") - 1.0) / LINES_PER_FILE)
    is_verbatim = (
        (chunk_index == 0)
        & path.rlike(_PORTABLE_PATH)
        & ~text.contains("\n")
        & ~text.startswith("\ufeff")
    )
    folder = F.when(
        folder_minute(path).isNotNull(), F.substring_index(path, "/events-", 1)
    ).otherwise("other")
    placeholder = F.format_string(
        f"%s/events-%s-%d{_PLACEHOLDER_SUFFIX}", folder, F.md5(path), chunk_index
    )
    line = F.concat(
        F.when(is_verbatim, text).otherwise(F.to_json(F.struct(*_LINE_COLUMNS))),
        F.lit("\n"),
    ).cast("binary")
    output = lines.select(
        F.when(is_verbatim, path).otherwise(placeholder).alias("path"),
        "line_no",
        line.alias("line"),
    )

    root = create_scratch_folder(lines.sparkSession, "landing")
    root.create()
    return RestoredLanding(lines.sparkSession, root, _write_files(output, root.uri))


def _write_files(lines: DataFrame, root_uri: str) -> int:
    # Spark's text writer chooses file names itself, so the tasks write the files through Arrow.
    arrow_uri = root_uri.replace("s3a://", "s3://", 1).replace(" ", "%20")

    def concat_by_path(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.BinaryScalar]]:
        """Return each path in a sorted batch with its lines concatenated into one buffer."""
        runs = pc.run_end_encode(batch["path"])
        by_path = pa.ListArray.from_arrays(
            pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends]), batch["line"]
        )
        return zip(
            runs.values.to_pylist(),
            pc.binary_join(by_path, pa.scalar(b"", batch["line"].type)),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(arrow_uri)
        file_count = 0
        for path, chunks in groupby(
            chain.from_iterable(map(concat_by_path, batches)),
            key=lambda chunk: chunk[0],
        ):
            folder = f"{root}/{path}".rpartition("/")[0]
            temp_path = f"{folder}/.{uuid4().hex}"
            file_system.create_dir(folder)
            with file_system.open_output_stream(temp_path) as stream:
                for _, content in chunks:
                    stream.write(content.as_buffer())
            file_system.move(temp_path, f"{root}/{path}")
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    counts = (
        lines.repartition("path")
        .sortWithinPartitions("path", "line_no")
        .mapInArrow(write_partition, "files long")
    )
    return counts.agg(F.sum("files")).first()[0] or 0
