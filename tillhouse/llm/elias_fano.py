"""Elias-Fano encoding of a non-decreasing sequence, with random access (Vigna, 2013).

For ``n`` values below ``u``, the low ``log2(u / n)`` bits of each value are stored verbatim. The high bits are stored
in a bit vector of fewer than ``3n`` bits, where each value sets the bit at its high part plus its index. The i-th
value can then be decoded with a select query, which finds the position of the i-th set bit.
"""

import struct

import numpy as np

_HEADER = struct.Struct("<IIB")
# Block size of the rank index used by select, which stores a 32-bit count of the set bits before each block.
_BLOCK_BYTES = 64
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable")


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing unsigned integers as a header, rank index, high bits and low bits."""
    values = np.asarray(values, np.uint64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("the values must not decrease")
    max_value = int(values.max(initial=0))
    low_width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
    n_blocks = ((max_value >> low_width) + len(values)) // (8 * _BLOCK_BYTES) + 1
    high = np.zeros((n_blocks, 8 * _BLOCK_BYTES), np.uint8)
    high.reshape(-1)[
        (values >> low_width).astype(np.int64) + np.arange(len(values))
    ] = 1
    popcounts = high.sum(axis=1)
    low = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :low_width]
    sections = (
        (np.cumsum(popcounts) - popcounts).astype("<u4"),
        *(np.packbits(bits, bitorder="little") for bits in (high, low)),
    )
    return _HEADER.pack(len(values), n_blocks, low_width) + b"".join(
        section.tobytes() for section in sections
    )


class EliasFano:
    """Provides random access to an encoded sequence without decoding it in full."""

    def __init__(self, encoded: bytes) -> None:
        self._length, n_blocks, self._width = _HEADER.unpack_from(encoded)
        body = np.frombuffer(encoded, np.uint8, offset=_HEADER.size)
        rank_index, high, self._low = np.split(
            body, [4 * n_blocks, (4 + _BLOCK_BYTES) * n_blocks]
        )
        self._ones_before = rank_index.view("<u4")
        self._high = high.reshape(n_blocks, _BLOCK_BYTES)

    def __len__(self) -> int:
        return self._length

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices. Each lookup binary searches the rank index and scans one block."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self._length)):
            raise IndexError(f"the sequence has {self._length} values")
        block = np.searchsorted(self._ones_before, indices, "right") - 1
        rank = indices - self._ones_before[block]
        popcounts = np.bitwise_count(self._high[block])
        before_target = np.cumsum(popcounts, axis=1, dtype=np.int16) <= rank[:, None]
        byte = before_target.sum(axis=1)
        bit = _SELECT_IN_BYTE[
            self._high[block, byte],
            rank - (popcounts * before_target).sum(axis=1, dtype=np.int64),
        ]
        values = (8 * (block * _BLOCK_BYTES + byte) + bit - indices).astype(
            np.uint64
        ) << self._width
        for shift in range(self._width):
            bit_indices = indices * self._width + shift
            values |= (self._low[bit_indices >> 3] >> (bit_indices & 7) & 1).astype(
                np.uint64
            ) << shift
        return values
