"""Words and fixed-length windows of many texts at once, hashed with numpy.

A text is bytes in UTF-8.  Words are runs of bytes other than the space and the
control characters tab to carriage return.  Hashes of runs of any length come
from running sums of weighted byte values, so a window costs the same whatever
its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

U64 = np.uint64
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, (2, 256), U64)
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, for n places or more; only the longest table stays in memory."""
    if base not in _POWERS or len(_POWERS[base][0]) <= n:
        both = []
        for b in (base, pow(base, -1, 2**64)):
            steps = np.full(1 << max(16, (n + 1).bit_length()), b, U64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _POWERS[base] = both[0], both[1]
    return _POWERS[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> U64(32))
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


def running_sum(values: np.ndarray, base: int) -> np.ndarray:
    out = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers(base, len(values))[0][: len(values)], out=out[1:])
    return out


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hashes of the runs [start, end); equal runs have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(base, len(sums))[1][starts])


def byte_sums(data: np.ndarray, row: int = 0) -> np.ndarray:
    return running_sum(_BYTE_CODES[row][data], _BASE)


def byte_run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return run_hashes(sums, starts, ends, _BASE)


def chunks(texts: list[bytes], size: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about `size` bytes; a longer text makes a range of its own."""
    first = total = 0
    for i, t in enumerate(texts):
        if total and total + len(t) > size:
            yield first, i
            first, total = i, 0
        total += len(t) + 1
    if first < len(texts):
        yield first, len(texts)


class Words:
    """Places of all words of some texts, in order."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        inside = ~IS_SPACE[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(inside) and inside[0]:
            edges = np.concatenate([[0], edges])
        self.starts, self.ends = edges[::2], edges[1::2]
        text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        #: word number at which each text begins, and the end of the last
        self.first = np.concatenate([[0], np.searchsorted(self.starts, text_ends)])
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self, row: int = 0) -> np.ndarray:
        return byte_run_hashes(byte_sums(self.data, row), self.starts, self.ends)

    def window_starts(self, length: int) -> np.ndarray:
        """Numbers of the words at which a window of `length` words of one text begins."""
        n = len(self.starts) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.text[:n] == self.text[length - 1 :])

    def window_hashes(self, starts: np.ndarray, length: int, row: int = 0) -> np.ndarray:
        sums = running_sum(self.hashes(row), _WORD_BASE)
        return run_hashes(sums, starts, starts + length, _WORD_BASE)


def covered(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of n places lie in a run of `length` places from one of the starts."""
    if not len(starts):
        return np.zeros(n, bool)
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)
    return np.cumsum(steps)[:n] > 0
