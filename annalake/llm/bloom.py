"""Detect candidate duplicate hashes in a table using a pair of Bloom filters.

Each hash is added to the seen-once filter, and also to the seen-twice filter if it was already in the first.
The filters are partitioned by hash range into fixed-size segments that tasks build independently, so the
seen-once filter scales with the table and never leaves the executors. Only the sparse seen-twice filter is
collected, after being folded to fit a byte limit. Folding adds false positives but no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annalake.llm.arrays import (
    find_runs,
    from_raw_bytes,
    hash_range_index,
    hashes_of,
    map_slices,
    configure_text_processing,
    raw_bytes,
    slice_by_bytes,
)
from annalake.session import shuffle_partitions
from annalake.storage.scratch import scratch_scope, stage_and_measure

# Default size limit for a filter that is broadcast to the executors.
FILTER_BYTES = 64 << 20

# Each hash sets 4 bits of one 64-bit word. At 4 hashes per word, the false positive rate is about 1 in 200.
_BITS_PER_HASH = 4
_HASHES_PER_WORD = 4
_HASHES_PER_SEGMENT = 4_000_000
# A filter whose fill ratio is below this threshold is folded in half.
_SPARSE_THRESHOLD = 0.08


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """The seen-twice filter, stored as the concatenated words of all segments and their boundary offsets."""

    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(
        cls, df: DataFrame, hash_func: Callable[[pa.Array], np.ndarray], max_bytes: int
    ) -> DuplicateBloomFilter:
        """Build a filter of at most `max_bytes` by hashing a single-column DataFrame in one pass."""
        configure_text_processing(df.sparkSession)

        def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch.column(0)
                hashes = np.sort(
                    np.concatenate(
                        [hash_func(values[part]) for part in slice_by_bytes(values)]
                    )
                )
                # Two occurrences are enough to detect a duplicate, so drop any further copies of hot hashes.
                hashes = np.append(hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]])
                yield pa.record_batch({"hash": hashes.view(np.int64)})

        with scratch_scope():
            hashes_df, metrics = stage_and_measure(
                df.mapInArrow(hash_batches, "hash long")
            )
            return cls._of_hashes(hashes_df, metrics["rows"], max(1, max_bytes // 8))

    @classmethod
    def _of_hashes(
        cls, df: DataFrame, count: int, max_words: int
    ) -> DuplicateBloomFilter:
        num_segments = min(
            max_words,
            max(
                shuffle_partitions(df.sparkSession),
                math.ceil(count / _HASHES_PER_SEGMENT),
            ),
        )
        num_words = (
            1
            << (
                min(count // num_segments, _HASHES_PER_SEGMENT) // _HASHES_PER_WORD
            ).bit_length()
        )

        def split_by_segment(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = np.sort(batch["hash"].to_numpy().view(np.uint64))
                segment_ids, offsets = find_runs(hash_range_index(hashes, num_segments))
                yield pa.record_batch(
                    {
                        "segment": segment_ids,
                        "hashes": from_raw_bytes(hashes, 8 * offsets),
                    }
                )

        def build_segment(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            seen_twice = build_duplicate_filter(
                (_read_hashes(batch) for batch in batches), num_words
            )
            folded = _fold(seen_twice, max_words // num_segments).tobytes()
            yield pa.record_batch(
                {"segment": pa.array(key, pa.int32()), "words": [folded]}
            )

        split_df = df.mapInArrow(split_by_segment, "segment int, hashes binary")
        filters = dict(
            split_df.groupBy("segment")
            .applyInArrow(build_segment, "segment int, words binary")
            .collect()
        )
        segment_words = [
            np.frombuffer(filters.get(segment, bytes(8)), np.uint64)
            for segment in range(num_segments)
        ]
        return cls(
            np.concatenate(segment_words), np.cumsum([0, *map(len, segment_words)])
        )

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask that is true for every hash seen at least twice, with occasional false positives."""
        segment_ids = hash_range_index(hashes, len(self.bounds) - 1)
        starts = self.bounds[segment_ids]
        word_indices, masks = _bit_masks(hashes, self.bounds[segment_ids + 1] - starts)
        return self.words[starts + word_indices] & masks == masks


def might_contain_id(ids: DataFrame, max_bytes: int) -> Column:
    """Test whether `doc_id`, including null, is in the single-column DataFrame `ids`. False positives are possible.

    Rows that test false can bypass a join with `ids`, which avoids shuffling their text.
    """
    spark = ids.sparkSession
    id_str = F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit(""))
    # Insert each id twice so that all of them end up in the seen-twice filter.
    bloom = DuplicateBloomFilter.build(
        ids.toDF("doc_id").select(id_str),
        lambda arr: hashes_of(arr).repeat(2),
        max_bytes,
    )
    bloom_bc = spark.sparkContext.broadcast(bloom)
    return map_slices(
        spark,
        id_str,
        lambda arr: pa.array(bloom_bc.value.may_repeat(hashes_of(arr))),
        "boolean",
    )


def build_duplicate_filter(batches: Iterator[np.ndarray], num_words: int) -> np.ndarray:
    """Build the seen-once and seen-twice filters and return the latter. `num_words` must be a power of two."""
    seen_once = np.zeros(num_words, np.uint64)
    seen_twice = np.zeros(num_words, np.uint64)
    for batch in batches:
        hashes, counts = np.unique(batch, return_counts=True)
        word_indices, masks = _bit_masks(hashes, num_words)
        is_duplicate = (counts > 1) | (seen_once[word_indices] & masks == masks)
        np.bitwise_or.at(seen_twice, word_indices[is_duplicate], masks[is_duplicate])
        np.bitwise_or.at(seen_once, word_indices, masks)
    return seen_twice


def _read_hashes(batch: pa.RecordBatch) -> np.ndarray:
    return raw_bytes(batch["hashes"])[0].view(np.uint64)


def _bit_masks(
    hashes: np.ndarray, num_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and bit mask. Both use the low bits, as the high bits select the segment."""
    masks = np.zeros(len(hashes), np.uint64)
    for bit in range(_BITS_PER_HASH):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * bit) & np.uint64(63))
    return (hashes >> np.uint64(6 * _BITS_PER_HASH)).astype(np.int64) & (
        num_words - 1
    ), masks


def _fold(words: np.ndarray, max_words: int) -> np.ndarray:
    while (
        len(words) > max_words
        or len(words) > 1
        and np.bitwise_count(words).mean() < 64 * _SPARSE_THRESHOLD
    ):
        words = np.bitwise_or(*np.split(words, 2))
    return words
