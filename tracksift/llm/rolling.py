"""Hashes of many byte spans of one text at once."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class RollingHash:
    """Keeps the powers that span hashes need, up to the longest text so far."""

    def __init__(self):
        self.up = self.down = np.ones(0, np.uint64)

    def spans(self, data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hash of each data[start:end]; equal bytes have equal hashes wherever they are."""
        n = len(data)
        if len(self.up) <= n:
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
                powers = np.full(max(2 * n, 1 << 16), base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.up[:n], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[:n + 1][starts])
