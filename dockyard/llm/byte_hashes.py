"""Hashes of many spans of one byte array at once, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(max(n - 1, 0), base, np.uint64)])[:n]


class SpanHashes:
    """64-bit hashes of spans of ``data``, each from two running sums; equal bytes hash alike anywhere."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(data.size + 1, np.uint64)
        np.cumsum(_RANDOM[data] * _powers(_BASE, data.size), out=self.sums[1:])
        self.back = _powers(_INVERSE, data.size + 1)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of ``h``."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of texts or binaries, and the bounds of each (one more than there are); NULL has none."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]
