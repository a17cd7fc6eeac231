"""Null-safe joins, with salting for skewed keys."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.ordering import all_of
from annalake.session import shuffle_partitions

# Keys with fewer rows are not worth salting, regardless of their share of the data.
MIN_HOT_ROWS = 1000
_MAX_HOT_KEYS = 10_000
# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8

# Maps a salt count to the hashes of the hot keys that need that many salts.
HotKeys = dict[int, list[int]]


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on identically named columns."""
    right_names = {name: f"_right_{name}" for name in key}
    condition = all_of(
        F.col(name).eqNullSafe(F.col(right_name))
        for name, right_name in right_names.items()
    )
    return left.join(right.withColumnsRenamed(right_names), condition, how).drop(
        *right_names.values()
    )


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> HotKeys:
    """Find keys that would each fill more than half an average partition, using a fixed-size top-k sketch."""
    max_candidates = _max_hot_key_candidates(rows.sparkSession)
    sketch = F.call_function(
        "approx_top_k",
        F.xxhash64(*key),
        F.lit(max_candidates),
        F.lit(max(1000, 10 * max_candidates)),
    )
    top_counts, total = rows.agg(sketch, F.count(F.lit(1))).first()
    return hot_keys_from_counts(rows.sparkSession, top_counts or [], total)


def hot_keys_from_counts(
    spark: SparkSession, counts: Iterable[tuple[int, int]], total: int
) -> HotKeys:
    """Select the hot keys from (key hash, row count) pairs.

    Salts are allocated in proportion to a key's share of the rows, so their total is bounded however many keys are hot.
    """
    total_salts = _SALTS_PER_TASK * shuffle_partitions(spark)
    threshold = hot_key_threshold(spark, total)
    hot_keys = defaultdict(list)
    for key_hash, count in counts:
        if count >= threshold:
            hot_keys[2 ** round(math.log2(total_salts * count / total))].append(
                key_hash
            )
    return dict(hot_keys)


def hot_key_threshold(spark: SparkSession, total: int) -> int:
    """Return the minimum row count for a key to be hot in a dataset of `total` rows."""
    return max(MIN_HOT_ROWS, math.ceil(total / _max_hot_key_candidates(spark)))


def salted_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with one row per key, salting hot keys to spread them across partitions.

    `salt_by` must vary within a key. The salt is its hash rather than a random number, so a recomputed
    row lands in the same partition. Unless `hot` is provided, `rows` is scanned twice.
    """
    hot = find_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return join_null_safe(rows, lookup, key, how)
    n_salts = F.coalesce(
        *(
            F.when(F.xxhash64(*key).isin(hashes), count)
            for count, hashes in hot.items()
        ),
        F.lit(1),
    )
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(salt_by), n_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return join_null_safe(salted_rows, replicated_lookup, [*key, "_salt"], how).drop(
        "_salt"
    )


def _max_hot_key_candidates(spark: SparkSession) -> int:
    return min(2 * shuffle_partitions(spark), _MAX_HOT_KEYS)
