"""A count-min sketch spread over the cluster, to find hashes that may repeat.

Every bucket of documents counts its hashes in its own sketch, of which only
the cells in use are sent; slices of the cell space merge these partition
sketches by adding counts.  A hash's estimate, the smallest of its cells, is
never below its true count, so no repeated hash is missed.  The sketch has as
many cells as the corpus needs; no task and no broadcast ever holds it whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnscope.llm import exchange
from churnscope.llm.windows import mix

ROWS = 2


def _cells(hashes: np.ndarray, row: int, width: int) -> np.ndarray:
    return mix(hashes + np.uint64(row + 1)) % np.uint64(width) + np.uint64(row * width)


def _gaps(ordered: np.ndarray) -> np.ndarray:
    return np.diff(ordered, prepend=np.uint64(0))


def repeated_cells(dealt: DataFrame, hashes_of: Callable[[list[bytes]], np.ndarray], width: int, n_slices: int) -> DataFrame:
    """For each bucket, its cells whose merged count is two or more."""
    per_slice = np.uint64(-(-width * ROWS // n_slices))

    def sketch(bucket: int, table: pa.Table) -> pa.Table:
        hashes = hashes_of(exchange.documents(table)[1])
        cells = np.sort(np.concatenate([_cells(hashes, row, width) for row in range(ROWS)]))
        first = np.diff(cells, prepend=np.uint64(2**64 - 1)) != 0
        again = np.diff(np.append(np.flatnonzero(first), len(cells))) > 1
        cells = cells[first]
        parts = [(k, exchange.pack(_gaps(own), np.packbits(twice))) for k, (own, twice) in exchange.split_by_slice(cells // per_slice, cells, again)]
        return exchange.messages(bucket, [k for k, _ in parts], [x for _, x in parts])

    def merge(asked: list[list[np.ndarray]]) -> list[bytes | None]:
        cells = [np.cumsum(gaps, dtype=np.uint64) for gaps, _ in asked]
        twice = [np.unpackbits(bits, count=len(own)).view(bool) for own, (_, bits) in zip(cells, asked)]
        every = np.sort(np.concatenate([*cells, *(own[again] for own, again in zip(cells, twice))]))
        repeated = every[:-1][every[1:] == every[:-1]]
        repeated = repeated[np.diff(repeated, prepend=np.uint64(2**64 - 1)) != 0]
        found = [own[among(own, repeated)] for own in cells]
        return [exchange.pack(_gaps(own)) if len(own) else None for own in found]

    return exchange.answer(exchange.ask(dealt, sketch), merge)


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in an ordered array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


class Estimate:
    """What the answers of `repeated_cells` tell a bucket about its hashes."""

    def __init__(self, said: pa.Table, width: int):
        parts = [np.cumsum(exchange.unpack(x.as_py())[0], dtype=np.uint64) for x in said["body"]]
        self.repeated = np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)
        self.width = width

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes have an estimated count of two or more."""
        found = np.arange(len(hashes))
        for row in range(ROWS):
            found = found[among(_cells(hashes[found], row, self.width), self.repeated)]
        out = np.zeros(len(hashes), bool)
        out[found] = True
        return out
