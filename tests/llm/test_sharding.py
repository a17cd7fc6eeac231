"""Tests for shuffling and sharding, using synthetic documents."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from annalake.llm.queries import shuffled_shards
from annalake.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows


def assert_balanced_and_contiguous(rows, shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )


def test_fisher_yates_permutations_are_uniformly_distributed():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(12_000))
    assert (
        len(counts) == 24 and 420 < min(counts.values()) <= max(counts.values()) < 580
    )
    assert [fisher_yates(size, rng) for size in (0, 1)] == [[], [0]]


def test_write_shards_writes_each_record_once_in_slot_order(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, f"text {doc_id}") for doc_id in range(300)),
    ]
    written_rows = write_shards(
        documents(spark, rows), str(tmp_path / "shards"), 7, bucket_bytes=20_000
    ).collect()
    assert sort_rows(row[:2] for row in written_rows) == sort_rows(rows)
    assert_balanced_and_contiguous(written_rows, 7)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)
    with pytest.raises(AnalysisException, match="exists"):
        write_shards(documents(spark, rows), str(tmp_path / "shards"), 7)


def test_shuffle_order_is_random_and_depends_on_seed_not_partitioning(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("the same text").alias("text")
    )

    def get_shuffled_ids(df, seed: int) -> list[int]:
        return [
            row.doc_id
            for row in shuffle_into_shards(df, 5, seed, 30_000)
            .orderBy("shard", "slot")
            .collect()
        ]

    shuffled_ids = get_shuffled_ids(docs, 1)
    assert (
        shuffled_ids
        == get_shuffled_ids(docs.repartition(9), 1)
        != get_shuffled_ids(docs, 2)
    )
    assert abs(np.corrcoef(shuffled_ids, range(3000))[0, 1]) < 0.06
    assert 0.47 < np.mean(np.diff(shuffled_ids) > 0) < 0.53


def test_duplicate_rows_are_distributed_across_all_shards(spark):
    rows = [*[(1, "again")] * 1000, *((doc_id, "other") for doc_id in range(2, 2002))]
    sharded_rows = shuffle_into_shards(documents(spark, rows), 6, 0, 20_000).collect()
    assert sort_rows(row[:2] for row in sharded_rows) == sort_rows(rows)
    assert_balanced_and_contiguous(sharded_rows, 6)
    assert all(
        120 < count < 220
        for count in Counter(
            row.shard for row in sharded_rows if row.doc_id == 1
        ).values()
    )


def test_query_returns_record_metadata_even_with_fewer_rows_than_shards(
    spark, as_data_dir
):
    actual = shuffled_shards(
        spark, as_data_dir(documents(spark, make_edge_case_rows()))
    ).collect()
    encoded_rows = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(row[:4] for row in actual) == sort_rows(
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in encoded_rows
    )
    assert_balanced_and_contiguous(actual, 24)
