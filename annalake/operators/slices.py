"""Deterministic range partitioning into contiguous, equally sized slices.

Unlike with `repartitionByRange`, a row's slice ID is a column computed from its own values. It is
therefore consistent across reads, safe under task retries, and usable as a window partition key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from annalake.functions.ordering import all_of
from annalake.operators.columns import with_columns_once
from annalake.session import shuffle_partitions

MIN_SLICE_ROWS = 200
MAX_SLICE_ROWS = 4_000_000
# Limits the number of boundaries, which are collected and sent to every task, and any other per-slice state.
MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 100
_MAX_SAMPLES = 1_000_000

_MICROSECOND_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def slice_count(spark: SparkSession, rows: int) -> int:
    """Return the slice count: one per shuffle partition, unless slices would be too small or too large for a task."""
    target_slices = min(shuffle_partitions(spark), rows // MIN_SLICE_ROWS)
    return min(max(1, target_slices, math.ceil(rows / MAX_SLICE_ROWS)), MAX_SLICES)


def split_evenly(rows: DataFrame, place: Column, count: int) -> DataFrame:
    """Range-partition `count` rows by `place`, a row index in [0, `count`), without sampling."""
    num_slices = slice_count(rows.sparkSession, count)
    return rows.repartitionById(
        num_slices, (place * num_slices / max(count, 1)).cast("int")
    )


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice boundaries at quantiles of a sort order. Sampling affects only how balanced the slices are.

    A boundary falls between two keys unless the sampled rows on both sides of it have the same key.
    """

    order: StructType
    # Each boundary's values as a JSON object, in ascending order.
    values: Sequence[str] = ()
    # For each boundary, the hash of each prefix of its values, shortest first; None for a key that it does not split.
    prefix_hashes: Sequence[Sequence[int | None]] = ()

    @classmethod
    def sample(cls, sort_keys: DataFrame, count: int) -> SliceBoundaries:
        """Estimate the boundaries for `count` rows ordered by all columns of `sort_keys`."""
        num_slices = slice_count(sort_keys.sparkSession, count)
        names = sort_keys.columns
        if num_slices == 1:
            return cls(sort_keys.schema)
        fraction = min(1.0, min(num_slices * _SAMPLES_PER_SLICE, _MAX_SAMPLES) / count)
        sample_df = sort_keys.sample(fraction, seed=0).select(
            F.struct("*").alias("key")
        )
        window = Window.orderBy("key")
        tiles_df = sample_df.withColumns(
            {
                "tile": F.ntile(num_slices).over(window),
                "before": F.lag("key").over(window),
            }
        )
        boundary = _boundary(F.col("before"), F.col("key"), names)
        bounds_df = (
            tiles_df.where(F.col("tile") > 1)
            .groupBy("tile")
            .agg(F.min(boundary).alias("key"))
        )
        json_df = bounds_df.sortWithinPartitions("tile").select(
            F.to_json("key", _MICROSECOND_JSON_OPTIONS).alias("json")
        )
        parsed_df = json_df.withColumn(
            "cut", F.from_json("json", sort_keys.schema, _MICROSECOND_JSON_OPTIONS)
        )
        fields = [f"cut.{name}" for name in names]
        hashes = [
            F.when(
                ~all_of(map(F.isnull, fields[length:])), F.xxhash64(*fields[:length])
            )
            for length in range(1, len(fields) + 1)
        ]
        return cls(
            sort_keys.schema,
            *zip(*parsed_df.select("json", F.array(*hashes)).collect()),
        )

    @property
    def slices(self) -> int:
        return len(self.values) + 1

    def assign(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's slice ID: the number of boundaries at or before it.

        Uses a binary search with one projection per step.
        """
        sort_key = F.struct(*self.order.names)

        def advance(index: Column, power: int) -> Column:
            # Each step can only probe its own subset of the boundaries, so each one appears in the plan just once.
            stride = 1 << power
            candidates = ",".join(self.values[stride - 1 :: 2 * stride])
            bounds = F.from_json(
                F.lit(f"[{candidates}]"),
                ArrayType(self.order),
                _MICROSECOND_JSON_OPTIONS,
            )
            return F.when(
                F.get(bounds, F.shiftright(index, power + 1)) <= sort_key,
                index + stride,
            ).otherwise(index)

        index = F.lit(0)
        for power in range(len(self.values).bit_length() - 1, 0, -1):
            rows, index = rows.withColumn("_passed", advance(index, power)), F.col(
                "_passed"
            )
        return with_columns_once(rows, **{name: advance(index, 0)}).drop("_passed")

    def may_divide(self, key: Sequence[str]) -> Column:
        """Return whether a boundary may split a row's key, a prefix of the sort order. Only such keys span slices.

        If there is no such key, the predicate is a literal, so Spark prunes any scan filtered by it from the plan.
        """
        if not key or not self.values:
            return F.lit(bool(self.values))
        hashes = sorted(
            {boundary_hashes[len(key) - 1] for boundary_hashes in self.prefix_hashes}
            - {None}
        )
        return (
            F.expr(f"xxhash64({', '.join(key)}) IN ({', '.join(map(str, hashes))})")
            if hashes
            else F.lit(False)
        )


def _boundary(before: Column, after: Column, names: Sequence[str]) -> Column:
    """Return `after` through its first field that differs from `before`. Later fields are null, which sorts first."""
    matches = [before[name].eqNullSafe(after[name]) for name in names]
    return F.struct(
        *(
            F.when(all_of(matches[:index]), after[name]).alias(name)
            for index, name in enumerate(names)
        )
    )
