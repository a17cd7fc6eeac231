"""Streaming deduplication."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per key over the entire lifetime of a stream.

    Streaming `dropDuplicates` has no partial aggregation, so all duplicates of a hot key would be shuffled to one
    task. Each Arrow batch is therefore deduplicated first; only the key columns leave the JVM for that step.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        row_indices = np.arange(len(keys))
        table = pa.Table.from_struct_array(keys)
        groups = table.append_column("_row", [row_indices]).group_by(
            table.column_names, use_threads=False
        )
        return pa.array(
            np.isin(row_indices, groups.aggregate([("_row", "min")])["_row_min"])
        )

    return stream_df.where(is_first_in_batch(F.struct(*key))).dropDuplicates(list(key))
