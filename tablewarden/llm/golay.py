"""Bucket keys that guarantee any two 64-bit fingerprints within Hamming distance 4 share a bucket.

Each fingerprint is split into three segments. If a segment is identical in both, its value is a shared key.
Otherwise two segments differ by one bit each, and the Golay code maps that pair to a shared key.

The binary Golay code is perfect: every 23-bit word is within distance 3 of exactly one of 4,096 codewords, its nearest
codeword. A word one bit away is within distance 4 of that codeword. So if each word emits its nearest codeword and any
higher-indexed codewords at distance 4, two words one bit apart both emit the higher of their nearest codewords.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11

# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def bucket_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of indices into ``fingerprints`` and bucket keys, averaging 36 keys per fingerprint."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    tables = [(np.arange(len(fingerprints)), segment) for segment in segments]
    for left, right in combinations(map(nearby_indices, segments), 2):
        rows, i, j = np.nonzero((left >= 0)[:, :, None] & (right >= 0)[:, None, :])
        tables.append((rows, left[rows, i] << _INDEX_BITS | right[rows, j]))
    keys = [
        table_id << 2 * _INDEX_BITS | values
        for table_id, (_, values) in enumerate(tables)
    ]
    return np.concatenate([rows for rows, _ in tables]), np.concatenate(keys).astype(
        np.int32
    )


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word: the nearest, then higher indices at distance 4, with -1 in unused slots."""
    error_patterns = _SYNDROME_TABLE[_compute_syndromes(words)]
    indices = (words[:, None] ^ error_patterns) >> _CHECK_BITS
    return np.where((error_patterns >= 0) & (indices >= indices[:, :1]), indices, -1)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero if and only if it is a codeword."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, by ascending Hamming weight and padded with -1."""
    error_positions = (
        bits
        for weight in range(MAX_DISTANCE + 1)
        for bits in combinations(range(_WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    table = np.full((1 << _CHECK_BITS, 6), -1)
    counts = [0] * (1 << _CHECK_BITS)
    for pattern, syndrome in zip(
        patterns.tolist(), _compute_syndromes(patterns).tolist()
    ):
        table[syndrome, counts[syndrome]] = pattern
        counts[syndrome] += 1
    return table


_SYNDROME_TABLE = _build_syndrome_table()
