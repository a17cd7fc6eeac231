"""Linear-time byte-level byte-pair encoding (BPE) and decoding.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair of tokens is the encoding
of that pair's bytes. So instead of replaying merges, the encoder takes the longest Aho-Corasick match at each
position and falls back to shorter tokens while the candidate is incompatible with the previous token.
Dead-end positions are never retried, which keeps the running time linear.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator
from functools import cache, cached_property, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.errors import DataError
from annalake.llm.arrays import from_raw_bytes, map_slices, raw_bytes
from annalake.llm.chunks import ID_TYPE, SPLIT_PATTERN, CachedChunkEncoder
from annalake.llm.columns import text_or_empty, with_struct_fields

_PAIR_CACHE_SIZE = 1 << 17


class Vocabulary:
    """A BPE vocabulary in which a token's rank is both its id and its position in the merge order.

    Tokens are stored as Latin-1 strings, one character per byte, because the automaton matches characters.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        if any(chr(byte) not in self.ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self.halves: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for token in sorted(
            (token for token in self.ranks if len(token) > 1), key=self.ranks.get
        ):
            self._add_merge(token)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Merges are undone in reverse order. The tokens are incompatible if the pair at the boundary ever has
        a merge that precedes the one just undone. Merges of equal rank are applied left to right.
        """
        rank_limit = float("inf")
        while self.merges.get((left, right), rank_limit) >= rank_limit:
            if left in self.halves and (left > right or right not in self.halves):
                rank_limit, left = left, self.halves[left][1]
            elif right in self.halves:
                rank_limit = right + 1
                right = self.halves[right][0]
            else:
                return True
        return False

    def _add_merge(self, token: str) -> None:
        for split_index in range(1, len(token)):
            parts = token[:split_index], token[split_index:]
            if all(
                len(part) == 1 or self.ranks.get(part) in self.halves for part in parts
            ):
                pair = self.ranks[parts[0]], self.ranks[parts[1]]
                if self.compatible(*pair):
                    self.halves[self.ranks[token]], self.merges[pair] = (
                        pair,
                        self.ranks[token],
                    )
                    return
        raise ValueError(
            f"Token {self.ranks[token]} is not the merge of two tokens of lower rank."
        )


@cache
def _newer_unicode_characters() -> frozenset[str]:
    """Return the letters and digits that `regex` supports but Arrow's older Unicode version lacks."""
    alnum_chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    return frozenset(
        alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars))).to_pylist()
    )


class _Backtracker:
    """Backtracking BPE encoder. Pre-tokenization treats the characters in `symbols` as punctuation."""

    def __init__(self, vocabulary: Vocabulary, symbols: frozenset[str]):
        self._ranks = vocabulary.ranks
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(vocabulary.compatible)
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._signs = symbols
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._sizes = [0] * (max(self._ranks.values()) + 1)
        # Maps each token to its longest proper prefix that is also a token.
        self._shorter: list[int | None] = [None] * len(self._sizes)
        for token, rank in self._ranks.items():
            self._automaton.add_word(token, rank)
            self._sizes[rank] = len(token)
            prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
            self._shorter[rank] = next(
                (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks),
                None,
            )
        self._automaton.make_automaton()

    def encode_all(self, texts: list[str]) -> Iterator[list[int]]:
        for text in texts:
            ids = []
            for piece in self._split(text):
                ids += self._encode_piece(piece.encode().decode("latin-1"))
            yield ids

    def _split(self, text: str) -> list[str]:
        if self._signs.isdisjoint(text):
            return self._pattern.findall(text)
        masked = "".join(
            "?" if character in self._signs else character for character in text
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_piece(self, piece: str) -> list[int]:
        sizes = self._sizes
        next_prefix = self._shorter
        compatible = self._compatible
        # Matches are ordered by end position, so the last match for a given start position is the longest.
        longest_match = [0] * len(piece)
        for last_index, token in self._automaton.iter(piece):
            longest_match[last_index + 1 - sizes[token]] = token

        dead_end = bytearray(len(piece) + 1)
        tokens, start, token = [], 0, longest_match[0]
        while True:
            end = start + sizes[token]
            if not dead_end[end] and (not tokens or compatible(tokens[-1], token)):
                tokens.append(token)
                if end == len(piece):
                    return tokens
                start, token = end, longest_match[end]
            elif next_prefix[token] is not None:
                token = next_prefix[token]
            else:
                dead_end[start] = True
                token = tokens.pop()
                start -= sizes[token]


class Codec:
    """Encodes and decodes Arrow arrays. Lookup tables are built lazily, once per worker."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._signs = _newer_unicode_characters()

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._memory.encode(texts)

    def decode(self, packed: pa.Array) -> pa.Array:
        ids, offsets = raw_bytes(packed)
        if (offsets % ID_TYPE.itemsize).any():
            raise DataError("Packed ids take four bytes each.")
        tokens = self._tokens.take(np.minimum(ids.view(ID_TYPE), len(self._tokens) - 1))
        if tokens.null_count:
            raise DataError("An id is not in the vocabulary.")
        data, token_offsets = raw_bytes(tokens)
        return from_raw_bytes(data, token_offsets[offsets // ID_TYPE.itemsize])

    @cached_property
    def _memory(self) -> CachedChunkEncoder:
        return CachedChunkEncoder(
            _Backtracker(self._vocabulary, self._signs).encode_all
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with null for unused ids and a trailing null for out-of-range ids."""
        tokens = {
            rank: token.encode("latin-1")
            for token, rank in self._vocabulary.ranks.items()
        }
        return pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 2)], pa.large_binary()
        )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Tokenize each document, adding `ids` (packed little-endian uint32 token ids) and their count `n_tokens`.

    If `decode` is set, the same pass also decodes the ids into a binary `decoded` column. There are no special
    tokens. Rows are processed independently, without a shuffle, and null text is encoded as an empty string.
    Letters and digits are defined by Arrow's Unicode version; newer characters are treated as punctuation.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec(vocabulary))

    def encode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        fields = {
            "ids": ids,
            "n_tokens": np.diff(raw_bytes(ids)[1]) // ID_TYPE.itemsize,
        }
        return pa.record_batch(
            fields | ({"decoded": codec.value.decode(ids)} if decode else {})
        ).to_struct_array()

    schema = "ids binary, n_tokens long" + (", decoded binary" if decode else "")
    return with_struct_fields(
        docs, map_slices(docs.sparkSession, text_or_empty(), encode, schema)
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the packed `ids` into a `decoded` column. Null decodes to empty bytes; an unknown id fails the job.

    The column is binary rather than string because a slice of a document's ids may end mid-character.
    """
    codec = encoded_df.sparkSession.sparkContext.broadcast(Codec(vocabulary))
    ids = F.coalesce("ids", F.lit(b""))
    decoded = map_slices(
        encoded_df.sparkSession,
        ids,
        lambda packed: codec.value.decode(packed),
        "binary",
    )
    return encoded_df.withColumn("decoded", decoded)
