"""Two-pass shuffle of an arbitrarily large corpus into training shards.

The first pass partitions the records by a seeded hash into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniformly random permutation
of all records (Rao 1961, Sandelius 1962), and the shards are equal-sized contiguous ranges of that permutation.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annalake.llm.columns import columns_except
from annalake.operators.windows import row_number, with_windows
from annalake.session import shuffle_partitions
from annalake.storage.scratch import stage, stage_and_measure
from annalake.workers import ship_package

# Caps the size of the broadcast offset table, which takes eight bytes per bucket.
MAX_BUCKETS = 1 << 23
# Estimated memory per record in bytes, excluding its string and binary columns.
_RECORD_OVERHEAD = 128


def write_shards(
    docs: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Write the records in random order as Parquet under `path`, which must not exist, and return the written data.

    Adds `shard`, the partition column, and `slot`, a consecutive zero-based position within the shard. Shard
    row counts differ by at most one. The order is deterministic for the same records and arguments, regardless
    of input partitioning. All rows are written, including duplicates and rows with nulls; order is unspecified
    only among rows with equal `doc_id` and `text`. Empty input produces no shards.
    """
    shuffled = shuffle_into_shards(docs, shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int, bucket_bytes: int
) -> DataFrame:
    """Shuffle the records and add the `shard` and `slot` columns that `write_shards` writes."""
    if shards < 1 or seed < 0:
        raise ValueError(
            "There must be at least one shard, and the seed cannot be negative."
        )
    spark = docs.sparkSession
    ship_package(spark)
    keyed, shuffle_keys, total_bytes = _with_shuffle_keys(
        docs.drop("shard", "slot"), seed, bucket_bytes
    )
    buckets = max(shards, math.ceil(total_bytes / bucket_bytes))
    if buckets > MAX_BUCKETS:
        raise ValueError(
            f"{total_bytes} bytes need buckets of more than {bucket_bytes} bytes."
        )

    bucket_id = F.pmod("draw", buckets).cast("int")
    bucket_counts = shuffle_keys.groupBy(bucket_id.alias("bucket")).count().toArrow()
    counts = np.zeros(buckets + 1, np.int64)
    counts[bucket_counts["bucket"].to_numpy() + 1] = bucket_counts["count"].to_numpy()
    bucket_offsets_bc = spark.sparkContext.broadcast(np.cumsum(counts))
    total_rows = int(counts.sum())

    def shuffle_bucket(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        # Input row order is non-deterministic, so sort first to get the same permutation on task retries.
        sort_indices = np.argsort(rows["draw"].to_numpy(), kind="stable")
        permutation = sort_indices[
            fisher_yates(len(rows), np.random.default_rng([seed, bucket]))
        ]
        positions = bucket_offsets_bc.value[bucket] + np.arange(len(rows))
        shard = positions * shards // total_rows
        slot = positions - (shard * total_rows + shards - 1) // shards
        return pa.table(
            {
                "record": rows["record"].take(permutation),
                "shard": shard.astype(np.int32),
                "slot": slot,
            }
        )

    schema = (
        StructType([keyed.schema["record"]]).add("shard", "integer").add("slot", "long")
    )
    bucketed = keyed.withColumn("bucket", bucket_id).repartitionById(
        min(buckets, shuffle_partitions(spark)), "bucket"
    )
    return (
        bucketed.groupBy("bucket")
        .applyInArrow(shuffle_bucket, schema)
        .select("record.*", "shard", "slot")
    )


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of `range(count)`."""
    permutation = list(range(count))
    for i, j in zip(
        range(count - 1, 0, -1), rng.integers(np.arange(count, 1, -1)).tolist()
    ):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _with_shuffle_keys(
    docs: DataFrame, seed: int, bucket_bytes: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return each `record` with a pseudo-random shuffle key (`draw`), the keys alone, and the estimated total bytes.

    Duplicate records hash to the same key. Keys whose duplicates would fill at least half a bucket are salted
    so that each record gets its own. There can be at most twice as many such skewed keys as buckets.
    """
    shuffle_key = F.xxhash64(F.lit(str(seed)), "doc_id", "text").alias("draw")
    varlen_cols = [
        col
        for col, (_, dtype) in zip(columns_except(docs), docs.dtypes)
        if dtype in ("string", "binary")
    ]
    size = sum(
        (F.zeroifnull(F.octet_length(col)) for col in varlen_cols),
        F.lit(_RECORD_OVERHEAD),
    ).alias("size")
    sizes, totals = stage_and_measure(
        docs.select(shuffle_key, size), size=F.sum("size")
    )
    key_stats = sizes.groupBy("draw").agg(
        F.count("*").alias("copies"), F.sum("size").alias("size")
    )
    skewed = key_stats.where(
        (F.col("copies") > 1) & (F.col("size") >= bucket_bytes / 2)
    )
    keyed = docs.select(F.struct("*").alias("record"), shuffle_key)
    keys = sizes.select("draw")
    if skewed_keys := [row.draw for row in skewed.select("draw").collect()]:
        is_skewed = F.col("draw").isin(skewed_keys)
        numbered = with_windows(keyed.where(is_skewed), ["draw"], [], copy=row_number())
        salted = stage(
            numbered.select("record", F.xxhash64("draw", "copy").alias("draw"))
        )
        keyed = keyed.where(~is_skewed).union(salted)
        keys = keys.where(~is_skewed).union(salted.select("draw"))
    return keyed, keys, totals["size"] or 0
