"""Speed up byte-level tokenization by encoding only the distinct chunks of the input text.

The tokenizer pre-tokenizes with `SPLIT_PATTERN` and encodes each match independently. Text can therefore be
split wherever two adjacent bytes guarantee a match boundary, and each distinct chunk encoded only once.
"""

from collections.abc import Callable, Iterable, Sequence
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from annalake.llm.arrays import to_bytes_list, from_raw_bytes, raw_bytes
from annalake.llm.columns import WHITE_SPACE

# Matches contractions; runs of letters, digits or symbols, each with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are packed as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_MAX_REMEMBERED_BYTES = 24 << 20

_SPACE, _BREAK, _LETTER, _SIGN, _VISIBLE = (1 << bit for bit in range(5))


def _build_byte_classes() -> np.ndarray:
    classes = np.zeros(256, np.uint8)
    classes[0x21:] = _VISIBLE
    # These UTF-8 lead bytes can start a whitespace character.
    classes[[0xC2, 0xE1, 0xE2, 0xE3]] = 0
    classes[0x21:0x7F] |= np.array(
        [_LETTER if chr(code).isalpha() else _SIGN for code in range(0x21, 0x7F)],
        np.uint8,
    )
    classes[list(WHITE_SPACE.encode())] = _BREAK
    classes[ord(" ")] = _SPACE
    return classes


_BYTE_CLASSES = _build_byte_classes()


def chunk_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets at which UTF-8 texts can be split without changing any match of `SPLIT_PATTERN`."""
    classes = _BYTE_CLASSES.take(data)
    current, following = classes[:-1], classes[1:]
    next_is_visible = following & _VISIBLE != 0
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (current & (_SPACE | _BREAK) != 0) & next_is_visible
    is_boundary[1:-1] |= (current == _BREAK) & next_is_visible | (
        current & _LETTER != 0
    ) & (following & _SIGN != 0)
    # Clear the boundary at each text's last byte, since that byte was compared with the start of the next text.
    is_boundary[text_offsets[text_offsets > 0] - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class CachedChunkEncoder:
    """Encodes texts chunk by chunk with the given function, keeping the results in a size-bounded cache."""

    def __init__(self, encode_chunks: Callable[[list[str]], Iterable[Sequence[int]]]):
        self._encode_chunks = encode_chunks
        # An Arrow-backed cache uses a fifth of the memory of a dict.
        self._known = self._answers(pa.array([], pa.binary()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. The texts must not be null."""
        data, text_offsets = raw_bytes(texts)
        chunk_offsets = chunk_bounds(data, text_offsets)
        chunks = from_raw_bytes(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = raw_bytes(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return from_raw_bytes(
            ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def _look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._known["chunk"], distinct_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._known = pa.concat_batches(
            [self._known, self._answers(distinct_chunks.take(cache_misses))]
        )
        ids = self._known["ids"].take(cache_indices)
        if self._known.nbytes > _MAX_REMEMBERED_BYTES:
            self._known = pa.record_batch({"chunk": distinct_chunks, "ids": ids})
        return ids

    def _answers(self, chunks: pa.Array) -> pa.RecordBatch:
        encoded = self._encode_chunks(
            [chunk.decode(errors="replace") for chunk in to_bytes_list(chunks)]
        )
        packed = pa.array([pack(f"<{len(ids)}I", *ids) for ids in encoded], pa.binary())
        return pa.record_batch({"chunk": chunks, "ids": packed})
