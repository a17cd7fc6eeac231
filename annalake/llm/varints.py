"""Varint encoding for runs of unsigned 64-bit integers. Seven payload bits per byte keep small values compact.

The high bit of each byte is the continuation bit. Conversion is vectorised across all runs, however short each is.
"""

import numpy as np
import pyarrow as pa

from annalake.llm.arrays import from_raw_bytes, raw_bytes

_PAYLOAD_BITS = 7
_CONTINUATION_BIT = 1 << _PAYLOAD_BITS
_BATCH_SIZE = 1 << 16


def pack_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode the values between each pair of consecutive offsets as one byte string."""
    data = np.concatenate(
        [
            _encode_varints(batch)
            for batch in np.split(values, range(_BATCH_SIZE, len(values), _BATCH_SIZE))
        ]
    )
    return from_raw_bytes(data, _varint_bounds(data)[offsets])


def unpack_runs(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode byte strings into a flat array of values and the offsets that delimit each run."""
    data, byte_offsets = raw_bytes(
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    varint_offsets = _varint_bounds(data)
    values = np.empty(len(varint_offsets) - 1, np.uint64)
    for start in range(0, len(values), _BATCH_SIZE):
        batch_offsets = varint_offsets[start : start + _BATCH_SIZE + 1]
        values[start : start + _BATCH_SIZE] = _decode_varints(
            data[batch_offsets[0] : batch_offsets[-1]], np.diff(batch_offsets)
        )
    return values, np.searchsorted(varint_offsets, byte_offsets)


def _encode_varints(values: np.ndarray) -> np.ndarray:
    remaining = values.astype(np.uint64)
    width = int(remaining.max(initial=0)).bit_length() // _PAYLOAD_BITS + 1
    encoded = np.empty((len(remaining), width), np.uint8)
    mask = np.ones((len(remaining), width), bool)
    for i in range(width):
        encoded[:, i] = remaining.astype(np.uint8) | (
            remaining >= _CONTINUATION_BIT
        ).view(np.uint8) * np.uint8(_CONTINUATION_BIT)
        remaining >>= np.uint64(_PAYLOAD_BITS)
    mask[:, 1:] = encoded[:, :-1] >= _CONTINUATION_BIT
    return encoded[mask]


def _decode_varints(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    mask = np.arange(lengths.max()) < lengths[:, None]
    payloads = np.zeros(mask.shape, np.uint8)
    values = np.zeros(len(lengths), np.uint64)
    payloads[mask] = data & np.uint8(_CONTINUATION_BIT - 1)
    for column in payloads.T[::-1]:
        values <<= np.uint64(_PAYLOAD_BITS)
        values |= column
    return values


def _varint_bounds(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, data < _CONTINUATION_BIT))
