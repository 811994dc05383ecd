"""Golomb coding of sorted integers with a power-of-two divisor (Rice coding).

The gaps between uniformly distributed values are geometrically distributed, so this code is within a fraction of a bit
of their entropy. Remainders and unary quotients are stored as two bit sequences so that NumPy can vectorize the coding.
"""

from __future__ import annotations

import math
import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode non-negative 64-bit integers, which must be sorted in ascending order."""
    if not len(values):
        return struct.pack(_HEADER_FORMAT, 0, 0)
    gaps = np.diff(values, prepend=0)
    width = round(math.log2(max(1.0, gaps.mean() * math.log(2))))
    remainders = (gaps[:, None] >> np.arange(width) & 1).astype(np.uint8).ravel()
    stop_bit_positions = np.cumsum((gaps >> width) + 1) - 1
    quotients = np.zeros(stop_bit_positions[-1] + 1, np.uint8)
    quotients[stop_bit_positions] = 1
    return (
        struct.pack(_HEADER_FORMAT, len(values), width)
        + np.packbits(np.concatenate([remainders, quotients])).tobytes()
    )


def decode(message: bytes) -> np.ndarray:
    """Decode the output of ``encode`` back into the original integers."""
    count, width = struct.unpack_from(_HEADER_FORMAT, message)
    bits = np.unpackbits(
        np.frombuffer(message, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum((quotients << width) + remainders)
