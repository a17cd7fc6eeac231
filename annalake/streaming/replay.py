"""Replay of stored tables as streams, for backfilling or testing streaming jobs."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from annalake.session import shuffle_partitions
from annalake.sources.landing import MAX_FILE_AGE
from annalake.sources.tables import read_table, table_path
from annalake.storage.scratch import create_scratch_folder

BATCHES = 3
# Large tables use more batches to bound the workload and skew of each batch.
MAX_FILES_PER_BATCH = 1000


def files_per_batch(num_files: int) -> int:
    """Return the number of files to read per micro-batch, given the total file count."""
    return min(max(1, math.ceil(num_files / BATCHES)), MAX_FILES_PER_BATCH)


def replay(
    spark: SparkSession, data_dir: str, table_name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Read a table's files as a stream, with no ordering guarantee."""
    df = read_table(spark, data_dir, table_name).select(*columns)
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch(_count_input_files(df))
    )
    # The file source treats a plain path as a folder, whereas a glob can match a folder or a single file.
    return reader.option("maxFileAge", MAX_FILE_AGE).parquet(
        table_path(data_dir, f"{{{table_name}}}")
    )


def replay_in_order(
    df: DataFrame, order: str, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay a stored table through a job, ascending by the `order` column, and block until it is fully processed.

    The file source does not guarantee the order of files discovered together. The table is therefore
    range-partitioned, and each range is moved into the source folder only after the previous one is processed.
    """
    spark = df.sparkSession
    num_files = _count_input_files(df)
    num_batches = max(BATCHES, math.ceil(num_files / MAX_FILES_PER_BATCH))
    num_partitions = max(num_batches, num_files, shuffle_partitions(spark))
    # The row index lets rows with a skewed `order` value be split across several files.
    range_df = df.withColumn("_index", F.col("_metadata.row_index")).repartitionByRange(
        num_partitions, order, "_index"
    )
    folder = create_scratch_folder(spark, "replay")
    batched = range_df.drop("_index").withColumn(
        "turn", F.floor(F.spark_partition_id() / num_partitions * num_batches)
    )
    batched.write.partitionBy("turn").parquet(f"{folder}/waiting")
    for batch_index in range(num_batches):
        if folder.has(f"waiting/turn={batch_index}"):
            folder.move_within(f"waiting/turn={batch_index}", f"released/{batch_index}")
        start_query(
            spark.readStream.schema(df.schema).parquet(f"{folder}/released/*")
        ).awaitTermination()


def _count_input_files(df: DataFrame) -> int:
    # Use the Java DataFrame to avoid transferring the file names from the JVM to Python.
    return len(df._jdf.inputFiles())
