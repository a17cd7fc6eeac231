"""Skew-resistant window functions for keys too large for one task.

`Window.partitionBy(key)` sends all rows of a key to one task, and an unpartitioned window does so with
the whole table. This module instead range-partitions rows at quantiles of their sort order into equally
sized slices, so a hot key or a large set of duplicates spans many slices. Regular windows run within
each slice. Only the first and last key of a slice can span other slices; each of those is aggregated
into one summary row, which is broadcast to the neighbouring slices to complete the result.

The rows are shuffled once, and the output is in sort order, with one slice per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from annalake.operators.joins import join_null_safe
from annalake.operators.slices import SliceBoundaries
from annalake.storage.paths import ManagedFolder
from annalake.storage.scratch import create_scratch_folder, stage_and_measure

_SLICE = "_slice"
_ROW_ID = "_row_id"


@dataclass(frozen=True)
class WindowFunction:
    """A window function split into per-slice and cross-slice steps. All but `merge` take their input column's name."""

    value: Column
    # Computes the local result within one slice.
    within: Callable[[str, WindowSpec], Column]
    # Computes the partial aggregate of a key's rows in one slice, for other slices; also takes their sort order.
    summary: Callable[[str, Column], Column]
    # Combines the partial aggregates into the value carried into a slice.
    across: Callable[[str, WindowSpec], Column]
    # Merges the results of `within` and `across` into the final result.
    merge: Callable[[Column, Column], Column]


def row_number() -> WindowFunction:
    """Compute the 1-based row number within each key, as a 64-bit integer."""
    return WindowFunction(
        F.lit(True),
        within=lambda _, window: F.row_number().over(window),
        summary=lambda name, _: F.count(name),
        across=lambda name, window: F.sum(name).over(_preceding_frame(window)),
        merge=lambda local_number, offset: local_number + F.coalesce(offset, F.lit(0)),
    )


def preceding(value: Column) -> WindowFunction:
    """Find the nearest non-null value before each row. Wrap it in a struct, which is never null, for a plain `lag`."""

    def lag_value(name: str, window: WindowSpec) -> Column:
        return F.last(name, ignorenulls=True).over(_preceding_frame(window))

    return WindowFunction(
        value,
        lag_value,
        lambda name, order: F.max_by(name, F.when(F.isnotnull(name), order)),
        lag_value,
        F.coalesce,
    )


def following(value: Column) -> WindowFunction:
    """Find the nearest non-null value after each row. Wrap it in a struct, which is never null, for a plain `lead`."""

    def lead_value(name: str, window: WindowSpec) -> Column:
        return F.expr(f"lead({name}) IGNORE NULLS").over(window)

    return WindowFunction(
        value,
        lead_value,
        lambda name, order: F.min_by(name, F.when(F.isnotnull(name), order)),
        lead_value,
        F.coalesce,
    )


def running_max(value: Column) -> WindowFunction:
    """Compute the maximum value up to and including the current row."""
    return WindowFunction(
        value,
        within=lambda name, window: F.max(name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda name, _: F.max(name),
        across=lambda name, window: F.max(name).over(_preceding_frame(window)),
        merge=F.greatest,
    )


def key_min(value: Column) -> WindowFunction:
    """Compute the minimum value over all rows of each key."""
    return _over_whole_key(value, F.min, F.min)


def key_count(condition: Column | None = None) -> WindowFunction:
    """Count the rows of each key, optionally only those matching `condition`."""
    return _over_whole_key(
        F.lit(True) if condition is None else condition, F.count_if, F.sum
    )


class StagedRows:
    """Rows staged incrementally for `SlicedRows`, so that no row is computed or written twice.

    They live as long as the `scratch_scope` in which this object was created, whichever scope they are added in.
    """

    def __init__(self, spark: SparkSession):
        self._root = create_scratch_folder(spark, "stages")
        self._folders: list[str] = []
        self._next_id = 0
        self.count = 0

    def add(self, df: DataFrame) -> DataFrame:
        """Stage `df`, which must have the same columns as earlier batches, and return all rows staged so far."""
        folder = ManagedFolder(self._root, "stage")
        with_id_df = df.withColumn(
            _ROW_ID, F.monotonically_increasing_id() + self._next_id
        )
        staged_df, metrics = stage_and_measure(
            with_id_df, folder, next_id=F.max(_ROW_ID) + 1
        )
        combined_df = df.sparkSession.read.schema(staged_df.schema).parquet(
            *self._folders, folder.uri
        )
        self._folders.append(folder.uri)
        self._next_id = metrics["next_id"] or self._next_id
        self.count += metrics["rows"]
        return combined_df

    def clear(self) -> None:
        """Remove all staged rows."""
        self._root.remove()
        self._folders, self._next_id, self.count = [], 0, 0


@dataclass(frozen=True)
class SlicedRows:
    """Rows range-partitioned into balanced slices by one sort order, reusable across any number of windows."""

    frame: DataFrame
    # Input for the slice summaries: the same rows, without the shuffle that may have been applied to `frame`.
    source: DataFrame
    order: tuple[str, ...]
    cuts: SliceBoundaries
    shuffled: bool = False

    @classmethod
    def sorted_by(
        cls,
        df: DataFrame,
        order: Sequence[str],
        stored: bool = False,
        staged_count: int | None = None,
    ) -> SlicedRows:
        """Slice `df` by the `order` columns, ascending with nulls first; ties get an arbitrary but fixed order.

        The input is staged first, because it is read three times. To skip staging, pass `stored` for rows
        that are read directly from a table and have no ties, or `staged_count` for rows from a `StagedRows`.
        """
        if stored:
            row_count = df.count()
        elif staged_count is not None:
            order, row_count = [*order, _ROW_ID], staged_count
        else:
            df, metrics = stage_and_measure(
                df.withColumn(_ROW_ID, F.monotonically_increasing_id())
            )
            order = [*order, _ROW_ID]
            row_count = metrics["rows"]
        boundaries = SliceBoundaries.sample(df.select(*order), row_count)
        sliced_df = boundaries.assign(df, _SLICE)
        return cls(sliced_df, sliced_df, tuple(order), boundaries)

    @property
    def rows(self) -> DataFrame:
        """The result, sorted within partitions. The windows have already sorted it, so this adds no cost."""
        return self.frame.sortWithinPartitions(_SLICE, *self.order).drop(
            _SLICE, _ROW_ID
        )

    def where(self, condition: Column) -> SlicedRows:
        """Filter rows without changing their slices. Like `then`, this lets later windows use earlier results."""
        return replace(self, frame=self.frame.where(condition)).then()

    def then(self) -> SlicedRows:
        """Expose the results so far to later windows; their summaries then repeat the shuffle for a few columns."""
        return replace(self, source=self.frame)

    def over(self, key: Sequence[str], **functions: WindowFunction) -> SlicedRows:
        """Add a column for each window function. `key` must be a prefix of the sort order and may be empty."""
        if tuple(key) != self.order[: len(key)]:
            raise ValueError(
                f"The key {key} is not a prefix of the sort order {self.order}."
            )
        input_columns = {
            f"_in_{name}": function.value for name, function in functions.items()
        }
        partitioned_df = (
            self.frame
            if self.shuffled
            else self.frame.repartitionById(self.cuts.slices, _SLICE)
        )
        window = Window.partitionBy(_SLICE, *key).orderBy(*self.order[len(key) :])
        local_df = partitioned_df.withColumns(input_columns).withColumns(
            {
                name: function.within(f"_in_{name}", window)
                for name, function in functions.items()
            }
        )
        carry_df = self._carried(self.source.withColumns(input_columns), key, functions)
        joined_df = join_null_safe(
            local_df, F.broadcast(carry_df), [_SLICE, *key], "left"
        )
        results = [
            fn.merge(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, fn in functions.items()
        ]
        return replace(
            self, frame=joined_df.select(*self.frame.columns, *results), shuffled=True
        )

    def _carried(
        self,
        input_df: DataFrame,
        key: Sequence[str],
        functions: dict[str, WindowFunction],
    ) -> DataFrame:
        """Compute the values carried into each slice from the others: one row per key at its two boundaries.

        The result has at most 2 * `MAX_SLICES` rows, small enough for a broadcast and an unpartitioned window.
        """
        order = F.struct(*self.order[len(key) :])
        summary_df = (
            input_df.where(self.cuts.may_divide(key))
            .groupBy(_SLICE, *key)
            .agg(
                *(
                    function.summary(f"_in_{name}", order).alias(name)
                    for name, function in functions.items()
                )
            )
        )
        window = Window.partitionBy(*key).orderBy(_SLICE)
        carry_columns = [
            fn.across(name, window).alias(f"_carried_{name}")
            for name, fn in functions.items()
        ]
        return summary_df.select(_SLICE, *key, *carry_columns)


def with_windows(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **functions: WindowFunction
) -> DataFrame:
    """Add window functions over `PARTITION BY key ORDER BY order`, regardless of key skew."""
    return SlicedRows.sorted_by(df, [*key, *order]).over(key, **functions).rows


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _over_whole_key(
    value: Column, aggregate: Callable[[str], Column], combine: Callable[[str], Column]
) -> WindowFunction:
    def unbounded_frame(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    return WindowFunction(
        value,
        within=lambda name, window: aggregate(name).over(unbounded_frame(window)),
        summary=lambda name, _: aggregate(name),
        across=lambda name, window: combine(name).over(unbounded_frame(window)),
        merge=lambda local_result, global_result: F.coalesce(
            global_result, local_result
        ),
    )
