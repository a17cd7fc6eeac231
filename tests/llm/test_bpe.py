"""Tests for byte-pair encoding, with tiktoken as the reference. The texts and small vocabularies are synthetic."""

import base64
import random
import sys
import time
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from annalake.errors import DataError
from annalake.llm import chunks, settings
from annalake.llm.arrays import from_raw_bytes, raw_bytes
from annalake.llm.bpe import Codec, Vocabulary, decode_documents, encode_documents
from annalake.llm.chunks import ID_TYPE, SPLIT_PATTERN, chunk_bounds
from annalake.llm.queries import byte_pair_round_trip, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
)

TRICKY_TEXTS = st.lists(
    st.text(st.sampled_from("  \n\t\r'sltreA1.é語  　\u0085\x1c—\x00")), min_size=1
)


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode(codec: Codec, texts: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, ID_TYPE).tolist()
        for ids in codec.encode(pa.array(texts)).to_pylist()
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(settings.tokenizer_path(settings.RANK_FILE))


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


@pytest.fixture(scope="module")
def expected():
    lines = map(
        bytes.split,
        Path(settings.tokenizer_path(settings.RANK_FILE)).read_bytes().splitlines(),
    )
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    ).encode_ordinary


@examples(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=TRICKY_TEXTS)
def test_chunking_preserves_split_pattern_matches(texts):
    data, bounds = raw_bytes(pa.array(texts))
    text_chunks = [
        chunk.decode()
        for chunk in from_raw_bytes(data, chunk_bounds(data, bounds)).to_pylist()
    ]
    assert sum(
        (regex.findall(SPLIT_PATTERN, chunk) for chunk in text_chunks), []
    ) == sum((regex.findall(SPLIT_PATTERN, text) for text in texts), [])


@examples(max_examples=200, deadline=None, database=None, derandomize=True)
@given(texts=TRICKY_TEXTS | st.lists(st.text(), min_size=1))
def test_token_ids_match_tiktoken_for_arbitrary_text(codec, expected, texts):
    assert encode(codec, texts) == list(map(expected, texts))


def test_character_classes_match_tiktoken_for_all_assigned_code_points(codec, expected):
    # An apostrophe starts a contraction after a letter, digit or whitespace, but not after any other character.
    assigned_characters = regex.findall(
        r"[^\p{Cn}\p{Cs}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [f"{character}'s" for character in assigned_characters]
    assert [
        text for text, ids in zip(texts, encode(codec, texts)) if ids != expected(text)
    ] == []


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_tiktoken_for_random_vocabularies(seed):
    rng = random.Random(seed)
    ranks = {bytes([byte]): byte for byte in range(256)}
    texts = [
        "".join(rng.choices("aab" if seed % 2 else "abc", k=rng.randint(2, 60)))
        for _ in range(150)
    ]
    for text in texts[:30]:
        encoding = make_tiktoken_encoding(ranks)
        if len(ids := encoding.encode_ordinary(text)) > 1:
            merge_index = rng.randrange(len(ids) - 1)
            ranks[encoding.decode_bytes(ids[merge_index : merge_index + 2])] = len(
                ranks
            )
    assert encode(Codec(Vocabulary(ranks)), texts) == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def test_multilingual_vocabulary_matches_tiktoken():
    vocabulary = Vocabulary.read(settings.tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    ranks = {token.encode("latin-1"): rank for token, rank in vocabulary.ranks.items()}
    assert encode(Codec(vocabulary), EDGE_CASE_TEXTS[1:]) == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, EDGE_CASE_TEXTS[1:])
    )


def test_very_long_word_encodes_in_linear_time(codec, expected):
    word = "".join(random.Random(0).choices("aeinrst", k=10_000)) + "a" * 10_000
    assert encode(codec, [word]) == [expected(word)]
    start_time = time.process_time()
    assert codec.decode(codec.encode(pa.array([word * 20]))).to_pylist() == [
        word.encode() * 20
    ]
    assert time.process_time() - start_time < 20


def test_chunk_cache_eviction_does_not_change_token_ids(
    vocabulary, expected, monkeypatch
):
    monkeypatch.setattr(chunks, "_MAX_REMEMBERED_BYTES", 2000)
    codec = Codec(vocabulary)
    for text in (generate_prose(seed, 100) for seed in range(4)):
        assert encode(codec, [text]) == [expected(text)]


def test_encode_decode_round_trip_preserves_documents(spark, vocabulary, expected):
    encoded_df = encode_documents(documents(spark, make_edge_case_rows()), vocabulary)
    actual = decode_documents(encoded_df, vocabulary).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(make_edge_case_rows())
    for row in actual:
        ids = expected(row.text or "")
        assert (np.frombuffer(row.ids, ID_TYPE).tolist(), row.n_tokens) == (
            ids,
            len(ids),
        )
        assert row.decoded == (row.text or "").encode()


def test_query_digests_match_tiktoken(spark, sample_dir, expected):
    def compute_digests(doc_id: int, text: str) -> tuple:
        ids = np.array(expected(text), "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    rows = (
        read_corpus_table(spark, sample_dir("sf0.01"))
        .select("doc_id", "text")
        .collect()
    )
    actual = byte_pair_round_trip(spark, sample_dir("sf0.01")).collect()
    assert sort_rows(actual) == sort_rows(compute_digests(*row) for row in rows)


@pytest.mark.parametrize("packed", [b"abc", np.array([70_000], ID_TYPE).tobytes()])
def test_decode_rejects_corrupt_token_ids(codec, packed):
    with pytest.raises(DataError):
        codec.decode(pa.array([packed]))


def test_vocabulary_rejects_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="not the merge"):
        Vocabulary({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})
