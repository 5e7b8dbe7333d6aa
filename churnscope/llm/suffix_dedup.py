"""Removal of byte strings that an earlier document already has, by sorting suffixes.

Of the suffixes of all texts only those that may repeat are sorted.  Each
string of `length` bytes is sent where its anchor leads: the piece inside it
with the smallest hash, so equal strings meet in the same place and
neighbouring strings mostly travel together as one short text.  There the
suffixes are put in order by deep-shallow sorting: a multikey quicksort over
the first bytes, then blind tries for the groups whose common prefix is longer.
Equal neighbours in that order are the repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from churnscope.llm import exchange, sketch
from churnscope.llm.windows import byte_run_hashes, byte_sums, chunks, covered, mix

BUCKET_BYTES = 8 << 20
ANCHOR = 24
SHALLOW = 16
CHUNK_BYTES = 1 << 18


def sort_suffixes(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at `starts` by their first `length` bytes, and which differ from the one before."""
    order = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    words = np.ascontiguousarray(sliding_window_view(text, 8)).view(">u8").reshape(-1) if len(text) >= 8 else np.zeros(0, ">u8")
    for depth in range(0, min(SHALLOW, length - 7), 8):
        key = words[starts[order] + depth].astype(np.uint64)
        by = np.lexsort((key, group)) if depth else np.argsort(key)
        order, group = _refine(order, group, key, by)
    return _blind_tries(text, starts, length, order, group)


def _refine(order: np.ndarray, group: np.ndarray, key: np.ndarray, by: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reorder by `by` and number the groups of equal (group, key) anew."""
    group, key = group[by], key[by]
    new = np.zeros(len(by), bool)
    new[1:] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
    return order[by], np.cumsum(new)


def _blind_tries(text: np.ndarray, starts: np.ndarray, length: int, order: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Finish groups with a long common prefix.

    A blind trie stores only where strings branch and the byte they branch on.
    All groups grow their tries together, one level of nodes at a time: every
    suffix is compared with one leaf of its node, which gives the depth and the
    byte of its branch; suffixes on the same branch form the next node.
    """
    strings = sliding_window_view(text, length) if len(text) >= length else np.zeros((0, length), np.uint8)
    open_ = np.arange(len(order))
    while True:
        size = np.bincount(group[open_], minlength=1)
        open_ = open_[size[group[open_]] > 1]
        if not len(open_):
            break
        own = group[open_]
        head = np.concatenate([[True], own[1:] != own[:-1]])
        leaf = order[open_][np.flatnonzero(head)[np.cumsum(head) - 1]]
        branch = np.empty(len(open_), np.int64)
        for a in range(0, len(open_), 1 << 17):
            b = a + (1 << 17)
            mine, other = strings[starts[order[open_[a:b]]]], strings[starts[leaf[a:b]]]
            unlike = mine != other
            depth = unlike.argmax(1)
            row = np.arange(len(depth))
            byte, against = mine[row, depth].astype(np.int64), other[row, depth]
            branch[a:b] = np.where(byte < against, depth, 2 * length - depth) * 256 + byte
            branch[a:b][~unlike[row, depth]] = length * 256
        by = np.lexsort((branch, own))
        branch, own = branch[by], own[by]
        order[open_] = order[open_][by]
        new = np.concatenate([[False], (own[1:] == own[:-1]) & (branch[1:] != branch[:-1])])
        steps = np.zeros(len(order), np.int64)
        steps[open_] = new
        group = group + np.cumsum(steps)
        open_ = open_[branch != length * 256]
    return order, np.concatenate([[True], group[1:] != group[:-1]])[: len(order)]


class Pieces:
    """Texts cut into runs of strings that share an anchor."""

    def __init__(self, texts: list[bytes], length: int):
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        n, span = len(self.data), length - ANCHOR + 1
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        #: place at which each text begins, and the end of the last
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        self.sums = byte_sums(self.data)
        self.starts = self.ends = self.anchors = self.text = np.zeros(0, np.int64)
        self.keys = np.zeros(0, np.uint64)
        if n < length:
            return
        places = np.arange(n - ANCHOR + 1)
        grams = byte_run_hashes(self.sums, places, places + ANCHOR)
        # smallest hash first, the leftmost of equal ones
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
        reach = 1
        while reach * 2 <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if span > reach:
            least = np.minimum(least[: reach - span], least[span - reach :])
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        text = np.repeat(np.arange(len(texts)), sizes)[: n - length + 1]
        whole = self.first[text + 1] >= np.arange(length, n + 1)
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
        at = np.flatnonzero(new)
        ends = np.append(at[1:], len(anchor))
        keep = whole[at]
        self.starts, self.ends = at[keep], ends[keep]
        # anchors have small hashes; mixed again, they spread over the whole range
        self.keys, self.text = mix(grams[anchor[self.starts]] + np.uint64(1)), text[self.starts]

    def hashes(self, length: int) -> np.ndarray:
        return byte_run_hashes(self.sums, self.starts, self.ends + length - 1)


def _anchor_keys(texts: list[bytes], length: int) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(Pieces(texts[a:b], length).keys for a, b in chunks(texts, CHUNK_BYTES))])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [start, start + size), one after the other."""
    shift = starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]) if len(starts) else starts
    return np.arange(int(sizes.sum())) + np.repeat(shift, sizes)


def _first_owners(asked: list[list[np.ndarray]], length: int) -> list[bytes | None]:
    """For pieces with a string that a document with a smaller id has: their hash, and that id for each of their strings."""
    _, sizes, low, high, _ = (np.concatenate(x) for x in zip(*asked))
    text = np.concatenate([x[4] for x in asked])
    begins = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    n_strings = sizes - length + 1
    starts = ranges(begins, n_strings)
    order, new = sort_suffixes(text, starts, length)
    group = np.cumsum(new) - 1
    owner = np.repeat(low, n_strings)[order]
    least = np.empty(len(starts), np.int64)
    least[order] = np.minimum.reduceat(owner, np.flatnonzero(new))[group]
    string_at = np.concatenate([[0], np.cumsum(n_strings)])
    late = np.minimum.reduceat(least, string_at[:-1]) < high
    out, at = [], 0
    for hashes, *_ in asked:
        own = at + np.flatnonzero(late[at : at + len(hashes)])
        if len(own):
            mine = least[ranges(string_at[own], n_strings[own])]
            # mostly one id for a whole piece: only changes are sent
            change = np.ones(len(mine), bool)
            change[1:] = np.diff(mine) != 0
            change[np.concatenate([[0], np.cumsum(n_strings[own])[:-1]])] = True
            out.append(exchange.pack(hashes[own - at], n_strings[own], mine[change], np.packbits(change)))
        else:
            out.append(None)
        at += len(hashes)
    return out


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Each document without the byte strings that documents with smaller ids have.

    Returns (id_col, n_bytes, n_removed, n_spans, kept): every byte covered by a
    string of `length` bytes that also starts in a document with a smaller id
    goes; `n_spans` counts maximal removed runs and `kept` is binary, as a cut
    may fall inside a character.  Strings are judged on the input and never
    cross documents.  A null text counts as empty, a null id as larger than any
    other; rows that share an id do not repeat each other.  `length` is at
    least 32.  Other columns are ignored.
    """
    if length < ANCHOR + 8:
        raise ValueError(f"length must be at least {ANCHOR + 8}")
    total = exchange.text_bytes(docs, text_col)
    n, width = total // bucket_bytes + 1, total // 2 + 1024
    dealt = exchange.deal(docs, id_col, text_col, n)
    counted = sketch.repeated_cells(dealt, lambda texts: _anchor_keys(texts, length), width, n)

    def repeated_pieces(bucket: int, table: pa.Table, said: pa.Table) -> pa.Table:
        ids, texts = exchange.documents(table)
        found = []
        known = sketch.Estimate(said, width)
        for a, b in chunks(texts, CHUNK_BYTES):
            pieces = Pieces(texts[a:b], length)
            own = np.flatnonzero(known.may_repeat(pieces.keys))
            hashes, sizes = pieces.hashes(length)[own], (pieces.ends - pieces.starts)[own] + length - 1
            _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
            owner = ids[a:b][pieces.text[own]]
            low, high = np.full(len(one), exchange.NO_ID), np.full(len(one), np.iinfo(np.int64).min)
            np.minimum.at(low, which, owner)
            np.maximum.at(high, which, owner)
            found.append((pieces.keys[own][one], hashes[one], sizes[one], low, high, pieces.data[ranges(pieces.starts[own][one], sizes[one])]))
        if not found:
            return exchange.messages(bucket, [], [])
        keys, hashes, sizes, low, high, text = (np.concatenate(x) for x in zip(*found))
        begins = np.concatenate([[0], np.cumsum(sizes)])[:-1]
        order = np.lexsort((low, hashes, keys))
        new = np.ones(len(order), bool)
        new[1:] = np.diff(hashes[order]) != 0
        one = order[new]
        if len(one):
            high = np.maximum.reduceat(high[order], np.flatnonzero(new))
        parts = []
        for k, (own, top) in exchange.split_by_slice(exchange.slice_of(keys[one], 4 * n), one, high):
            parts.append((k, exchange.pack(hashes[own], sizes[own], low[own], top, text[ranges(begins[own], sizes[own])])))
        return exchange.messages(bucket, [k for k, _ in parts], [x for _, x in parts])

    owners = exchange.answer(exchange.ask_with(dealt, counted, repeated_pieces), lambda asked: _first_owners(asked, length))

    def remove(bucket: int, table: pa.Table, said: pa.Table) -> pa.Table:
        ids, texts = exchange.documents(table)
        parts = []
        for body in said["body"]:
            hashes, n_strings, least, change = exchange.unpack(body.as_py())
            change = np.unpackbits(change, count=int(n_strings.sum())).view(bool)
            parts.append((hashes, n_strings, least[np.cumsum(change) - 1]))
        known, n_strings, least = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        begins = np.concatenate([[0], np.cumsum(n_strings)])[:-1]
        order = np.argsort(known)
        known, begins = known[order], begins[order]
        n_removed, n_spans, kept = [], [], []
        for a, b in chunks(texts, CHUNK_BYTES):
            pieces = Pieces(texts[a:b], length)
            hashes = pieces.hashes(length)
            hit = np.flatnonzero(sketch.among(hashes, known))
            sizes = (pieces.ends - pieces.starts)[hit]
            smaller = least[ranges(begins[np.searchsorted(known, hashes[hit])], sizes)] < np.repeat(ids[a:b][pieces.text[hit]], sizes)
            gone = covered(len(pieces.data), ranges(pieces.starts[hit], sizes)[smaller], length)
            for i, text in enumerate(texts[a:b]):
                own = gone[pieces.first[i] : pieces.first[i + 1]]
                n = int(np.count_nonzero(own))
                n_removed.append(n)
                n_spans.append(int(own[0]) + int(np.count_nonzero(own[1:] & ~own[:-1])) if n else 0)
                kept.append(np.frombuffer(text, np.uint8)[~own].tobytes() if n else text)
        return pa.table({id_col: pa.array(ids, mask=ids == exchange.NO_ID), "n_bytes": pa.array([len(t) for t in texts], pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    return exchange.ask_with(dealt, owners, remove, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")
