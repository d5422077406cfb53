"""Golomb-Rice coding of sorted integers (Golomb coding with a power-of-two divisor).

The deltas between n sorted random values below U are roughly geometric, so each takes about
log2(U / n) + 1.5 bits. All remainders are stored before the unary quotients so that both encoding
and decoding can be vectorized.
"""

import struct

import numpy as np

# Value count, followed by the remainder width in bits.
HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty array of non-negative 64-bit integers sorted in ascending order."""
    deltas = np.diff(values, prepend=0)
    bit_width = max(int(values[-1]) // len(values), 1).bit_length() - 1
    remainders = np.unpackbits(deltas.astype(">u8").view(np.uint8)).reshape(-1, 64)[
        :, 64 - bit_width :
    ]
    stop_positions = np.cumsum((deltas >> bit_width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return (
        struct.pack(HEADER_FORMAT, len(values), bit_width) + np.packbits(bits).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    count, bit_width = struct.unpack_from(HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(HEADER_FORMAT))
    )
    padded = np.zeros((count, 64), np.uint8)
    padded[:, 64 - bit_width :] = bits[: count * bit_width].reshape(count, bit_width)
    remainders = np.packbits(padded).view(">i8")
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum((quotients << bit_width) | remainders)
