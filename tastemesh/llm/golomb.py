"""Golomb-Rice coding (Golomb coding with a power-of-two divisor) of sorted integers.

The deltas between sorted uniform hashes are approximately geometric, so the encoding is within a tenth
of a bit per value of the entropy. All remainders are stored first, followed by all unary quotients,
so that both encoding and decoding can be vectorized.
"""

from __future__ import annotations

import struct

import numpy as np

# Header fields: value count and remainder width in bits.
HEADER_FORMAT = "<IB"


def encode(sorted_values: np.ndarray) -> bytes:
    """Encode a non-empty array of non-negative integers sorted in ascending order."""
    deltas = np.diff(sorted_values, prepend=0)
    bit_width = max(0, (int(sorted_values[-1]) // len(deltas)).bit_length() - 1)
    remainders = (deltas[:, None] >> np.arange(bit_width) & 1).astype(np.uint8)
    stop_positions = np.cumsum((deltas >> bit_width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    return (
        struct.pack(HEADER_FORMAT, len(deltas), bit_width)
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of ``encode`` back into the original integers."""
    count, bit_width = struct.unpack_from(HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(HEADER_FORMAT))
    )
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)
