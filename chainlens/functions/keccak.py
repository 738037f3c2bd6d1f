"""Keccak-256 and EIP-55 address checksums, vectorised with NumPy.

Neither Spark nor ``hashlib`` offers Keccak-256 (``hashlib.sha3_256`` pads
differently), so the checksum is computed here over NumPy lane arrays, one row
per message. ``checksum_udf`` wraps it as an Arrow pandas UDF that hashes each
distinct address of a batch once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

RATE_BYTES = 136  # Keccak-256 absorbs 1088 bits per block
_MASK = (1 << 64) - 1


def _round_constants() -> list[int]:
    """The 24 iota constants, generated by the degree-8 LFSR of the Keccak spec."""
    bits, state = [], 1
    for _ in range(255):
        bits.append(state & 1)
        state <<= 1
        if state & 0x100:
            state ^= 0x171
    constants = []
    for rnd in range(24):
        value = 0
        for j in range(7):
            if bits[(j + 7 * rnd) % 255]:
                value |= 1 << ((1 << j) - 1)
        constants.append(value)
    return constants


def _rotation_offsets() -> list[list[int]]:
    """rho offsets r[x][y], generated by walking (x, y) -> (y, 2x + 3y)."""
    offsets = [[0] * 5 for _ in range(5)]
    x, y = 1, 0
    for t in range(24):
        offsets[x][y] = ((t + 1) * (t + 2) // 2) % 64
        x, y = y, (2 * x + 3 * y) % 5
    return offsets


_RC = [np.uint64(c) for c in _round_constants()]
_ROT = _rotation_offsets()


def _rotl(v: np.ndarray, n: int) -> np.ndarray:
    if n == 0:
        return v
    return (v << np.uint64(n)) | (v >> np.uint64(64 - n))


def _permute(a: list[list[np.ndarray]]) -> list[list[np.ndarray]]:
    """Keccak-f[1600] on lanes a[x][y], each an array with one entry per message."""
    for rc in _RC:
        c = [a[x][0] ^ a[x][1] ^ a[x][2] ^ a[x][3] ^ a[x][4] for x in range(5)]
        d = [c[(x - 1) % 5] ^ _rotl(c[(x + 1) % 5], 1) for x in range(5)]
        a = [[a[x][y] ^ d[x] for y in range(5)] for x in range(5)]
        b = [[None] * 5 for _ in range(5)]
        for x in range(5):
            for y in range(5):
                b[y][(2 * x + 3 * y) % 5] = _rotl(a[x][y], _ROT[x][y])
        a = [[b[x][y] ^ (~b[(x + 1) % 5][y] & b[(x + 2) % 5][y]) for y in range(5)] for x in range(5)]
        a[0][0] = a[0][0] ^ rc
    return a


def keccak256_equal_length(messages: np.ndarray) -> np.ndarray:
    """Keccak-256 of n messages of equal length, given as a uint8 array (n, length).

    Returns the digests as a uint8 array (n, 32).
    """
    n, length = messages.shape
    blocks = length // RATE_BYTES + 1
    padded = np.zeros((n, blocks * RATE_BYTES), dtype=np.uint8)
    padded[:, :length] = messages
    padded[:, length] ^= 0x01
    padded[:, -1] ^= 0x80
    lanes_all = padded.view("<u8").reshape(n, blocks, RATE_BYTES // 8)
    zero = np.zeros(n, dtype=np.uint64)
    a = [[zero.copy() for _ in range(5)] for _ in range(5)]
    for blk in range(blocks):
        lanes = lanes_all[:, blk, :]
        for i in range(RATE_BYTES // 8):
            x, y = i % 5, i // 5
            a[x][y] = a[x][y] ^ lanes[:, i].astype(np.uint64)
        a = _permute(a)
    out = np.stack([a[i % 5][i // 5] for i in range(4)], axis=1).astype("<u8")
    return out.view(np.uint8).reshape(n, 32)


def keccak256(message: bytes) -> bytes:
    """Keccak-256 of one message (a convenience wrapper for tests and tools)."""
    arr = np.frombuffer(message, dtype=np.uint8).reshape(1, len(message))
    return keccak256_equal_length(arr)[0].tobytes()


_HEX40 = np.array([ord(ch) for ch in "0123456789abcdef"], dtype=np.uint8)


def checksum_hex40(lower_hex: list[str]) -> list[str]:
    """EIP-55 form of 40-digit lower-case hex strings (without ``0x``).

    A letter at position i becomes upper case when nibble i of the Keccak-256
    hash of the 40 ASCII characters is 8 or more.
    """
    if not lower_hex:
        return []
    chars = np.frombuffer("".join(lower_hex).encode("ascii"), dtype=np.uint8).reshape(-1, 40)
    digest = keccak256_equal_length(chars)
    nibbles = np.empty((digest.shape[0], 64), dtype=np.uint8)
    nibbles[:, 0::2] = digest >> 4
    nibbles[:, 1::2] = digest & 0x0F
    upper = (chars >= ord("a")) & (nibbles[:, :40] >= 8)
    out = np.where(upper, chars - 32, chars).astype(np.uint8)
    text = out.tobytes().decode("ascii")
    return ["0x" + text[i * 40 : (i + 1) * 40] for i in range(len(lower_hex))]


def checksum_series(addresses: pd.Series) -> pd.Series:
    """EIP-55 form of ``0x``-prefixed addresses in any case; null for anything else.

    Each distinct value in the batch is hashed once.
    """
    lowered = addresses.str.lower()
    valid = lowered.str.fullmatch(r"0x[0-9a-f]{40}", na=False)
    distinct = pd.unique(lowered[valid])
    mapping = dict(zip(distinct, checksum_hex40([a[2:] for a in distinct])))
    result = lowered.map(mapping)
    return result.where(valid, None)


def checksum_udf():
    """An Arrow pandas UDF mapping addresses to their EIP-55 form.

    This module is pickled by value, so executors need NumPy and pandas but not
    this package on their import path.
    """
    import sys

    from pyspark import cloudpickle
    from pyspark.sql.functions import pandas_udf

    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @pandas_udf("string")
    def eip55(addresses: pd.Series) -> pd.Series:
        return checksum_series(addresses)

    return eip55
