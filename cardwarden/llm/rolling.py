"""Rolling hashes and sliding-window minima over arrays."""

from collections.abc import Iterator

import numpy as np

# Long texts are scanned in blocks of this many windows, which keeps the arrays in the CPU cache.
WINDOWS_PER_BLOCK = 2**15

_BASE = 0x9E3779B97F4A7C15


class RollingHash:
    """A 64-bit polynomial rolling hash over a block's windows. The high bits are the best mixed."""

    def __init__(self, max_width: int):
        size = WINDOWS_PER_BLOCK + max_width
        self._powers = np.cumprod(np.full(size, _BASE, np.uint64))
        self._inverses = np.cumprod(np.full(size, pow(_BASE, -1, 2**64), np.uint64))

    def __call__(self, block: np.ndarray, width: int) -> np.ndarray:
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * self._inverses[: len(block)], out=prefix_sums[1:])
        return (prefix_sums[width:] - prefix_sums[:-width]) * self._powers[
            width : len(prefix_sums)
        ]


def blocks(data: bytes, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(offset, block)`` pairs, overlapping so that each window is in exactly one block."""
    values = np.frombuffer(data, np.uint8)
    for offset in range(0, len(values) - width + 1, WINDOWS_PER_BLOCK):
        yield offset, values[offset : offset + WINDOWS_PER_BLOCK + width - 1]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
