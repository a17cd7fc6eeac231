"""Tests for passing text to Python workers in size-limited batches and slices. The texts are synthetic."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from annalake.llm.arrays import (
    BATCH_BYTES,
    SLICE_BYTES,
    map_slices,
    configure_text_processing,
)

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def batch_size_is_restored(spark):
    original_value = spark.conf.get(BATCH_SETTING)
    yield
    spark.conf.set(BATCH_SETTING, original_value)


@pytest.mark.parametrize(
    ("configured", "bound"), [("64MB", BATCH_BYTES), ("1m", 1 << 20)]
)
def test_caps_batch_size_and_preserves_lower_setting(spark, configured, bound):
    def count_batch_rows(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows]})

    spark.conf.set(BATCH_SETTING, configured)
    configure_text_processing(spark)
    texts_df = spark.range(100, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), 100_000, "x")
    )
    row_counts = [
        row.rows for row in texts_df.mapInArrow(count_batch_rows, "rows long").collect()
    ]
    assert sum(row_counts) == 100 and max(row_counts) <= bound // 100_000 + 1


def test_oversized_text_is_not_split(spark):
    lengths = [0, 10, 2 * SLICE_BYTES, 1, SLICE_BYTES]
    df = spark.createDataFrame(zip(lengths), "length int").coalesce(1)
    length_col = map_slices(
        spark,
        F.repeat(F.lit("x"), F.col("length")),
        lambda texts: pc.binary_length(texts),
        "int",
    )
    assert [row[0] for row in df.select(length_col).collect()] == lengths
