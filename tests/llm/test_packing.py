"""Tests for sequence packing, using synthetic documents."""

import math
import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from annalake.llm import settings
from annalake.llm.packing import (
    ByteLevelTokenizer,
    assemble_sequences,
    best_two_fit,
    pack_documents,
)
from annalake.llm.queries import packed_sequences
from tests.compare import assert_same
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_prose


def reference_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining = sorted(lengths, reverse=True)
    sequences = []
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        pair_capacity = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= pair_capacity
        ]
        if len(sequence) > 1 and pairs:
            remaining.append(sequence.pop())
            for length in max(pairs, key=lambda pair: (sum(pair), pair[1])):
                sequence.append(length)
                remaining.remove(length)
            remaining.sort(reverse=True)
        sequences.append(sequence)
    return sequences


def planned(lengths: list[int], capacity: int) -> list[list[int]]:
    histogram = np.bincount(lengths, minlength=capacity + 1)
    return [
        sequence for sequence, count in best_two_fit(histogram) for _ in range(count)
    ]


def group_and_check_sequences(chunks, capacity: int) -> dict[int, list]:
    """Group chunks by sequence in offset order, asserting that they are contiguous and fit within the capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        assert chunk.offset + chunk.length <= capacity
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert planned([4, 4, 3, 3, 3, 3], 10) == [[4, 3, 3], [4, 3, 3]]


def test_histogram_plan_matches_reference_packing():
    rng = random.Random(0)
    for _ in range(400):
        capacity = rng.randint(1, 40)
        sizes = [
            rng.randint(1, max(1, capacity // rng.randint(1, 3)))
            for _ in range(rng.randint(1, 8))
        ]
        lengths = rng.choices(sizes, k=rng.randint(1, 70))
        assert planned(lengths, capacity) == reference_packing(lengths, capacity)


def test_plan_size_is_bounded_for_large_corpus():
    histogram = np.append(0, np.random.default_rng(0).integers(10**10, size=1024))
    assert len(list(best_two_fit(histogram))) < 3 * 1024


@pytest.mark.parametrize("capacity", [3, 64])
def test_chunks_match_reference_tokenizer_and_assemble_into_sequences(
    spark, tokenizer, capacity
):
    reference_tokenizer = Tokenizer.from_file(
        settings.tokenizer_path(settings.TOKENIZER_FILE)
    )
    reference_tokenizer.encode_special_tokens = True
    rows = [
        row for row in make_edge_case_rows() if capacity > 3 or len(row[1] or "") < 1000
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            chunk = token_ids[max(0, end - capacity) : end]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    end - len(chunk),
                    len(chunk),
                    zlib.crc32(chunk),
                    chunk.tobytes(),
                )
            )

    packed = pack_documents(documents(spark, rows), tokenizer, capacity, end_id=2)
    chunks = packed.collect()
    assert sort_rows(chunk[:6] for chunk in chunks) == sort_rows(expected)
    assert {
        row.sequence_id: (row.ids, row.doc_ids)
        for row in assemble_sequences(packed).collect()
    } == {
        sequence_id: (
            b"".join(chunk.ids for chunk in sequence),
            [chunk.doc_id for chunk in sequence],
        )
        for sequence_id, sequence in group_and_check_sequences(chunks, capacity).items()
    }


def test_packing_is_independent_of_partitioning(spark, tokenizer):
    docs = documents(
        spark, [(seed, generate_prose(seed % 5, 9)) for seed in range(200)]
    )
    assert_same(
        *(
            pack_documents(df, tokenizer, 100, end_id=2)
            for df in (docs, docs.repartition(7))
        )
    )


def test_query_sequence_count_is_within_one_percent_of_lower_bound(spark, sample_dir):
    chunks = packed_sequences(spark, sample_dir("sf0.01")).collect()
    assert len(group_and_check_sequences(chunks, 1024)) <= 1.01 * math.ceil(
        sum(chunk.length for chunk in chunks) / 1024
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(settings.tokenizer_path("word_bpe_49k.json"))
