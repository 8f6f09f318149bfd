"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski, Heman, Nes and Boncz, 2006).

Values are encoded in blocks of 128; the last block is padded with its final value. All numbers are little-endian::

    base           u32   block minimum, subtracted from every value
    width          u8    number of low bits stored per value, enough to cover the chosen percentile
    n_exceptions   u8    number of values that need more than ``width`` bits
    high_bytes     u8    bytes needed for the largest exception's bits above ``width``
    low bits             ``width`` bit planes of 16 bytes; bit i of plane b is bit b of value i
    positions            one byte per exception
    high parts           ``high_bytes`` bytes per exception

Block offsets are stored alongside the data, so any block can be decoded independently.
"""

from __future__ import annotations

import math

import numpy as np

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("n_exceptions", "u1"), ("high_bytes", "u1")]
)
_BIT_PLANE_BYTES = BLOCK_SIZE // 8


def encode(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the encoded bytes and the start offset of each block."""
    if not len(values):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["base"] = blocks.min(axis=1)
    deltas = blocks - headers["base"][:, None]
    rank = max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)
    headers["width"] = _bit_length(np.partition(deltas, rank, axis=1)[:, rank])
    high_bits = deltas >> headers["width"][:, None]
    headers["n_exceptions"] = np.count_nonzero(high_bits, axis=1)
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    width, n_exceptions, high_bytes = _unpack_header_sizes(headers)
    lengths = (
        _HEADER_DTYPE.itemsize
        + width * _BIT_PLANE_BYTES
        + n_exceptions * (1 + high_bytes)
    )
    block_offsets = np.cumsum(lengths) - lengths
    data = np.empty(lengths.sum(), np.uint8)
    _sliding_windows(data, _HEADER_DTYPE.itemsize)[block_offsets] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for bit in range(width.max()):
        has_plane = width > bit
        plane = np.packbits(
            (deltas & np.uint32(1 << bit)) != 0, bitorder="little"
        ).reshape(-1, _BIT_PLANE_BYTES)
        _sliding_windows(data, _BIT_PLANE_BYTES)[
            block_offsets[has_plane] + _HEADER_DTYPE.itemsize + bit * _BIT_PLANE_BYTES
        ] = plane[has_plane]

    block_indices, position_offsets, high_offsets = _locate_exceptions(
        headers, block_offsets
    )
    data[position_offsets] = positions = np.nonzero(high_bits)[1]
    for byte in range(high_bytes.max()):
        has_byte = high_bytes[block_indices] > byte
        data[high_offsets[has_byte] + byte] = (
            high_bits[block_indices[has_byte], positions[has_byte]] >> 8 * byte
        ).astype(np.uint8)
    return data, block_offsets


def decode(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks of ``data`` at ``block_offsets`` and return their values, including padding."""
    if not len(block_offsets):
        return np.empty(0, np.uint32)
    headers = (
        _sliding_windows(data, _HEADER_DTYPE.itemsize)[block_offsets]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    width, _, high_bytes = _unpack_header_sizes(headers)
    values = np.zeros((len(block_offsets), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(width.max())):
        has_plane = width > bit
        plane = np.zeros((len(block_offsets), _BIT_PLANE_BYTES), np.uint8)
        plane[has_plane] = _sliding_windows(data, _BIT_PLANE_BYTES)[
            block_offsets[has_plane] + _HEADER_DTYPE.itemsize + bit * _BIT_PLANE_BYTES
        ]
        values <<= 1
        values |= np.unpackbits(plane, bitorder="little").reshape(-1, BLOCK_SIZE)

    block_indices, position_offsets, high_offsets = _locate_exceptions(
        headers, block_offsets
    )
    high_bits = np.zeros(len(block_indices), np.uint32)
    for byte in range(high_bytes.max()):
        has_byte = high_bytes[block_indices] > byte
        high_bits[has_byte] |= (
            data[high_offsets[has_byte] + byte].astype(np.uint32) << 8 * byte
        )
    values[block_indices, data[position_offsets]] |= (
        high_bits << headers["width"][block_indices]
    )
    return (values + headers["base"][:, None]).ravel()


def _locate_exceptions(
    headers: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block index, position offset and high-part offset of every exception, in order."""
    width, n_exceptions, high_bytes = _unpack_header_sizes(headers)
    block_indices = np.repeat(np.arange(len(block_offsets)), n_exceptions)
    index_in_block = (
        np.arange(len(block_indices))
        - (np.cumsum(n_exceptions) - n_exceptions)[block_indices]
    )
    section_offsets = (
        block_offsets + _HEADER_DTYPE.itemsize + width * _BIT_PLANE_BYTES
    )[block_indices]
    return (
        block_indices,
        section_offsets + index_in_block,
        section_offsets
        + n_exceptions[block_indices]
        + index_in_block * high_bytes[block_indices],
    )


def _unpack_header_sizes(headers: np.ndarray) -> list[np.ndarray]:
    return [
        headers[name].astype(np.int64)
        for name in ("width", "n_exceptions", "high_bytes")
    ]


def _sliding_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view in which row i holds the ``size`` bytes starting at offset i."""
    return np.ndarray((len(data) - size + 1, size), np.uint8, data, strides=(1, 1))


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]
