"""Removal of word passages that an earlier document already has.

A window is a fixed number of consecutive words of one document.  Every word
covered by a window that also starts in a document with a smaller id goes.
Windows are counted in a count-min sketch first; only those that may repeat
are grouped exactly, by 128-bit fingerprint, to find the smallest id that has
them.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnscope.llm import exchange, sketch
from churnscope.llm.windows import Words, chunks, covered

BUCKET_BYTES = 8 << 20


def _window_hashes(texts: list[bytes], length: int) -> np.ndarray:
    """First fingerprint half of all windows of the texts, in order."""
    parts = [np.zeros(0, np.uint64)]
    for a, b in chunks(texts):
        words = Words(texts[a:b])
        parts.append(words.window_hashes(words.window_starts(length), length))
    return np.concatenate(parts)


def _second_half(texts: list[bytes], length: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Second fingerprint half and document id of all windows, in the same order."""
    parts, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in chunks(texts):
        words = Words(texts[a:b])
        starts = words.window_starts(length)
        parts.append(words.window_hashes(starts, length, row=1))
        owners.append(ids[a:b][words.text[starts]])
    return np.concatenate(parts), np.concatenate(owners)


def first_owners(asked: list[list[np.ndarray]]) -> list[bytes | None]:
    """Answer windows (two fingerprint halves, smallest and largest id in the bucket) with the smallest id of all buckets, where a larger one exists."""
    a, b, low, high = (np.concatenate(x) for x in zip(*asked))
    order = np.lexsort((low, b, a))
    new = np.ones(len(a), bool)
    new[1:] = (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0)
    least = np.empty(len(a), np.int64)
    least[order] = low[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    later, at, out = high > least, 0, []
    for own, *_ in asked:
        here = slice(at, at := at + len(own))
        keep = later[here]
        out.append(exchange.pack(own[keep], least[here][keep]) if keep.any() else None)
    return out


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Each document without the passages that documents with smaller ids have.

    Returns (id_col, n_words, n_removed, kept); `kept` holds the remaining words
    joined by one space.  Windows are judged on the input, not on what is left.
    A null or empty text has no words.  A null id counts as larger than any
    other; rows that share an id do not repeat each other.  `bucket_bytes` of
    text are worked on at a time; other columns are ignored.
    """
    total = exchange.text_bytes(docs, text_col)
    n, width = total // bucket_bytes + 1, total + 1024
    dealt = exchange.deal(docs, id_col, text_col, n)
    counted = sketch.repeated_cells(dealt, lambda texts: _window_hashes(texts, window), width, n)

    def repeated_windows(bucket: int, table: pa.Table, said: pa.Table) -> pa.Table:
        ids, texts = exchange.documents(table)
        first = _window_hashes(texts, window)
        found = np.flatnonzero(sketch.Estimate(said, width).may_repeat(first))
        second, owner = _second_half(texts, window, ids)
        first, second, owner = first[found], second[found], owner[found]
        order = np.lexsort((owner, second, first))
        first, second, owner = first[order], second[order], owner[order]
        new = np.ones(len(first), bool)
        new[1:] = (np.diff(first) != 0) | (np.diff(second) != 0)
        at = np.flatnonzero(new)
        last = np.append(at[1:], len(first)) - 1 if len(at) else at
        parts = [(k, exchange.pack(*own)) for k, own in exchange.split_by_slice(exchange.slice_of(first[at], n), first[at], second[at], owner[at], owner[last])]
        return exchange.messages(bucket, [k for k, _ in parts], [x for _, x in parts])

    owners = exchange.answer(exchange.ask_with(dealt, counted, repeated_windows), first_owners)

    def remove(bucket: int, table: pa.Table, said: pa.Table) -> pa.Table:
        ids, texts = exchange.documents(table)
        parts = [exchange.unpack(x.as_py()) for x in said["body"]]
        known, least = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        order = np.argsort(known)
        known, least = known[order], least[order]
        n_words, n_removed, kept = [], [], []
        for a, b in chunks(texts):
            words = Words(texts[a:b])
            starts = words.window_starts(window)
            hashes = words.window_hashes(starts, window)
            hit = np.flatnonzero(sketch.among(hashes, known))
            hit = hit[ids[a:b][words.text[starts[hit]]] > least[np.searchsorted(known, hashes[hit])]]
            gone = covered(len(words.starts), starts[hit], window)
            removed = np.add.reduceat(np.append(gone, False).astype(np.int64), words.first[:-1]) * (words.counts > 0)
            n_words += words.counts.tolist()
            n_removed += removed.tolist()
            for i, text in enumerate(texts[a:b]):
                own = text.split()
                kept.append(b" ".join(compress(own, (~gone[words.first[i] : words.first[i + 1]]).tolist()) if removed[i] else own))
        return pa.table({id_col: pa.array(ids, mask=ids == exchange.NO_ID), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return exchange.ask_with(dealt, owners, remove, f"`{id_col}` long, n_words long, n_removed long, kept string")
