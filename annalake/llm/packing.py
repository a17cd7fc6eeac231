"""Bin packing of tokenised documents into training sequences using best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest piece that fits. Its shortest piece is then swapped for two
unpacked pieces if that leaves less unused space. The algorithm depends only on lengths, so it runs once for
the whole corpus on a length histogram, whose size depends only on the capacity. Tasks then look up each
piece's position in the resulting plan by its rank in length order.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from annalake.llm.arrays import to_bytes_list, from_raw_bytes, map_slices, raw_bytes
from annalake.llm.chunks import ID_TYPE, CachedChunkEncoder
from annalake.llm.columns import text_or_empty, with_struct_fields
from annalake.operators.windows import SlicedRows, row_number

_PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long, ids binary"


class ByteLevelTokenizer:
    """Wrapper for a byte-level `tokenizers` tokenizer. Special token strings are encoded as ordinary text."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text("utf-8")
        config = json.loads(self._definition)
        pretok = config["pre_tokenizer"] or {}
        is_standard = (
            pretok.get("type") == "ByteLevel"
            and pretok.get("use_regex", True)
            and not config["normalizer"]
        )
        if (
            not is_standard
            or pretok["add_prefix_space"]
            or not all(tok["special"] for tok in config["added_tokens"])
        ):
            raise ValueError(
                f"{path} is not a byte-level tokenizer that splits unchanged text by the usual pattern."
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as packed token ids."""
        return self._memory.encode(texts)

    @cached_property
    def _memory(self) -> CachedChunkEncoder:
        # A task has one core, but by default the library starts a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_chunks(chunks: list[str]) -> Iterator[list[int]]:
            for batch in batched(chunks, 1000):
                yield from (
                    enc.ids
                    for enc in tokenizer.encode_batch_fast(
                        list(batch), add_special_tokens=False
                    )
                )

        return CachedChunkEncoder(encode_chunks)


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise the documents, append `end_id` to each, and pack them into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split. The first piece may be shorter; the rest are full length.
    Returns one row per piece: `doc_id`, the `piece` index, its `start` and `length` within the document's tokens,
    the checksum `ids_crc32`, the packed `ids` if `with_ids` is set, and its `sequence_id` and `offset`.

    Null text is treated as empty and produces only `end_id`. All rows are packed, including duplicates and rows with
    a null id. Ties in length are broken by `doc_id`, so the result does not depend on partitioning.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def split(texts: pa.Array) -> pa.Array:
        return _split_into_pieces(tokenizer_bc.value.encode(texts), capacity, end_id)

    pieces = docs.select(
        "doc_id",
        F.inline(
            map_slices(spark, text_or_empty(), split, f"array<struct<{_PIECE_SCHEMA}>>")
        ),
    )
    return _assign_to_sequences(pieces if with_ids else pieces.drop("ids"), capacity)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output to one row per sequence: packed `ids`, and per-piece `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("held"))
        .select(
            "sequence_id",
            F.aggregate(
                "held.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("held.doc_id").alias("doc_ids"),
            F.col("held.offset").alias("offsets"),
        )
    )


def best_two_fit(histogram: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Yield each packing pattern as its piece lengths and the number of consecutive sequences that use it.

    `histogram` counts the pieces of each length from 0 to the capacity.
    """
    remaining = histogram.copy()
    while remaining.any():
        lengths, free_space = [], len(remaining) - 1
        while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
            lengths.append(int(candidates[-1]))
            remaining[lengths[-1]] -= 1
            free_space -= lengths[-1]
        # Don't swap out a sequence's only piece: it would just end up alone in a later sequence.
        if len(lengths) > 1 and (
            pair := _find_best_pair(remaining, lengths[-1], free_space)
        ):
            np.subtract.at(remaining, pair, 1)
            swapped_out, lengths = lengths[-1:], lengths[:-1] + pair
        else:
            swapped_out = []
        # The same pattern repeats while enough pieces of each length remain.
        repeats = min(
            int(remaining[length]) // count
            for length, count in Counter(lengths).items()
        )
        np.subtract.at(remaining, lengths, repeats)
        remaining[swapped_out] += 1
        yield lengths, 1 + repeats


def _find_best_pair(
    remaining: np.ndarray, shortest: int, free_space: int
) -> list[int] | None:
    """Find the two lengths that best fill `shortest + free_space`, preferring balanced pairs to save short pieces."""
    for total in range(shortest + free_space, max(shortest, 2 * free_space + 1), -1):
        shorter = np.arange(1, total // 2 + 1)
        candidates = shorter[
            (remaining[shorter] > 0)
            & (remaining[total - shorter] > (2 * shorter == total))
        ]
        if len(candidates):
            return [total - int(candidates[-1]), int(candidates[-1])]
    return None


@dataclass(frozen=True)
class _PackingPlan:
    """Maps runs of pieces, sorted by length, to consecutive sequences with the same packing pattern."""

    first_rank: np.ndarray
    length: np.ndarray
    first_sequence: np.ndarray
    per_sequence: np.ndarray
    first_offset: np.ndarray

    @classmethod
    def of(cls, histogram: np.ndarray) -> _PackingPlan:
        runs, next_sequence_id = [], 0
        for lengths, n_sequences in best_two_fit(histogram):
            offset = 0
            for length, count in Counter(lengths).items():
                runs.append(
                    (length, next_sequence_id, count, offset, count * n_sequences)
                )
                offset += count * length
            next_sequence_id += n_sequences
        *columns, piece_counts = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        return cls(np.cumsum(piece_counts) - piece_counts, *columns)

    def places(self, ranks: np.ndarray) -> pa.StructArray:
        run = np.searchsorted(self.first_rank, ranks, "right") - 1
        sequence_index, piece_index = np.divmod(
            ranks - self.first_rank[run], self.per_sequence[run]
        )
        columns = [
            self.first_sequence[run] + sequence_index,
            self.first_offset[run] + piece_index * self.length[run],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])


def _split_into_pieces(encoded: pa.Array, capacity: int, end_id: int) -> pa.ListArray:
    ids, bounds = raw_bytes(
        pc.binary_join_element_wise(encoded, np.array(end_id, ID_TYPE).tobytes(), b"")
    )
    token_counts = np.diff(bounds) // ID_TYPE.itemsize
    piece_counts = (token_counts + capacity - 1) // capacity
    list_offsets = np.append(0, np.cumsum(piece_counts))
    piece_index = np.arange(list_offsets[-1]) - np.repeat(
        list_offsets[:-1], piece_counts
    )
    end = (
        np.repeat(token_counts - (piece_counts - 1) * capacity, piece_counts)
        + piece_index * capacity
    )
    start = np.maximum(end - capacity, 0)
    packed = from_raw_bytes(
        ids, np.append(0, np.cumsum(end - start)) * ID_TYPE.itemsize
    )
    checksums = np.fromiter(
        map(zlib.crc32, to_bytes_list(packed)), np.int64, len(packed)
    )
    fields = {
        "piece": piece_index.astype(np.int32),
        "start": start,
        "length": end - start,
        "ids_crc32": checksums,
    }
    return pa.ListArray.from_arrays(
        list_offsets, pa.record_batch(fields | {"ids": packed}).to_struct_array()
    )


def _assign_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    sliced = SlicedRows.sorted_by(pieces, ["length", "doc_id", "piece", "ids_crc32"])
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in sliced.source.groupBy("length").count().collect():
        histogram[length] = count
    plan_bc = pieces.sparkSession.sparkContext.broadcast(_PackingPlan.of(histogram))

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_position(row_numbers: pa.Array) -> pa.Array:
        return plan_bc.value.places(row_numbers.to_numpy() - 1)

    return with_struct_fields(
        sliced.over([], number=row_number()).rows, lookup_position("number")
    ).drop("number")
