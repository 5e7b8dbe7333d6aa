"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most three bits have at least five of
their eight bytes in common, each at the same position.  An inverted index by
positional bytes finds the pairs that share so many; only those are compared
bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from churnscope.llm.components import connected_components

MAX_BITS = 3
#: Column that holds fingerprints beside a document's own columns.
_MARK = "_simhash_fingerprint"
#: Sets of four byte positions: whichever three positions differ, one of the sets avoids them.
POSITION_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]


def fingerprint(text: bytes, shingle: int) -> int:
    """Bits set in more than half of the hashes of all runs of `shingle` words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(joined, 42)
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1 :])], np.uint64)
    counts = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[a : a + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, fingerprint) of every document, the fingerprint's 64 bits as a signed long."""

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(marks)], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(of_batches, "id long, fingerprint long")


def _links(key: np.ndarray, mark: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links, as numbers of distinct fingerprints, that connect, within posting lists, all fingerprints at most `max_bits` apart; none that closes a ring."""
    root = np.arange(len(mark))
    same = np.unique(mark, return_inverse=True)[1]
    bytes_ = mark.astype(">u8").view(np.uint8).reshape(-1, 8)
    for k in range(4):
        # a fifth shared byte, at one of the positions outside the list's set
        outside = np.array([sorted({*range(8)} - {*s})[k] for s in POSITION_SETS])
        extra = bytes_[np.arange(len(mark)), outside[(key >> np.uint64(32)).astype(np.int64)]]
        order = np.lexsort((mark, extra, key))
        ends = np.concatenate([np.flatnonzero((np.diff(key[order]) != 0) | (np.diff(extra[order]) != 0)) + 1, [len(order)]])
        end = ends[np.searchsorted(ends, np.arange(len(order)), side="right")]
        at, step = np.arange(len(order)), 1
        while len(at := at[at + step < end[at]]):
            a, b = order[at], order[at + step]
            near = np.bitwise_count(mark[a] ^ mark[b]) <= max_bits
            a, b = same[a[near]], same[b[near]]
            apart = root[a] != root[b]
            for x, y in zip(a[apart].tolist(), b[apart].tolist()):
                x, y = _top(root, x), _top(root, y)
                if x != y:
                    root[max(x, y)] = min(x, y)
                    yield x, y
            if apart.any():
                while (up := root[root] != root).any():
                    root[up] = root[root[up]]
            step += 1


def _top(root: np.ndarray, x: int) -> int:
    while root[x] != x:
        x = int(root[x])
    return x


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> DataFrame:
    """(id, fingerprint, group, component_id) of every row: the smallest fingerprint and the smallest id of its group.

    Groups link fingerprints, not ids, so rows that share an id do not join theirs.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    marks = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    owners = marks.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("owner"))

    def postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = batch["fingerprint"].to_numpy()
            bytes_ = mark.astype(">i8").view(np.uint8).reshape(-1, 8)
            for k, positions in enumerate(POSITION_SETS):
                shared = np.ascontiguousarray(bytes_[:, positions]).view(">u4").reshape(-1).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(shared + (k << 32)), batch["fingerprint"]], ["posting", "fingerprint"])

    def linked(key: tuple, table: pa.Table) -> pa.Table:
        mark = table["fingerprint"].to_numpy().view(np.uint64)
        one = np.unique(mark).view(np.int64)
        pairs = np.array([*_links(table["posting"].to_numpy().astype(np.uint64), mark, max_bits)], np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(one[pairs[:, 0]]), "b": pa.array(one[pairs[:, 1]])})

    lists = owners.mapInArrow(postings, "posting long, fingerprint long")
    n = marks.count() // 20_000 + 8
    links = lists.groupBy(F.pmod(F.xxhash64("posting"), F.lit(n)).alias("slice")).applyInArrow(linked, "a long, b long")
    found = connected_components(links)
    owners = owners.join(found, owners.fingerprint == found.node, "left").select(F.col("fingerprint").alias("mark"), F.coalesce("component", "fingerprint").alias("group"), "owner")
    smallest = owners.groupBy(F.col("group").alias("of")).agg(F.min("owner").alias("component_id"))
    owners = owners.join(smallest, owners.group == smallest.of).select("mark", "group", "component_id")
    return marks.join(owners, marks.fingerprint == owners.mark, "left").select("id", "fingerprint", "group", "component_id")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most `max_bits` bits.

    Returns (id_col, fingerprint, component_id): 16 hexadecimal digits, and the
    smallest id reachable.  Texts count in lower case (A to Z), white space as
    one space.  A text without words, or null, has fingerprint zero and is linked
    like any other.  Rows with a null id keep it and get the component of their
    fingerprint, null if no row with an id has it.  `max_bits` is 3 or less.
    """
    return _grouped(docs, id_col, text_col, shingle, max_bits).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _with_fingerprint(docs: DataFrame, text_col: str, shingle: int) -> DataFrame:
    """The documents with their fingerprint as a further column."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint((t or "").encode(), shingle) for t in batch[text_col].to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks)], [*batch.schema.names, _MARK])

    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField(_MARK, LongType())]))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with the smallest id of their group, all columns as they were.

    One row of each group stays.  Rows that share an id but are in different
    groups stand for themselves; rows with a null id all stay, as no result can
    name them.
    """
    groups = _grouped(docs, id_col, text_col, shingle, max_bits)
    kept = groups.where("id = component_id").groupBy("group").agg(F.min("id").alias(id_col), F.min("fingerprint").alias(_MARK)).drop("group")
    # only where an id has several fingerprints, the id does not tell which row is meant
    mixed = groups.where("id is not null").groupBy(F.col("id").alias(id_col)).agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("a != b").select(id_col).checkpoint()
    named = docs.join(kept.select(id_col).distinct(), id_col, "left_semi")
    out = docs.where(F.col(id_col).isNull())
    if not mixed.isEmpty():
        rows = _with_fingerprint(named.join(mixed, id_col, "left_semi"), text_col, shingle)
        out = out.unionByName(rows.join(kept, [id_col, _MARK], "left_semi").dropDuplicates([id_col, _MARK]).drop(_MARK))
        named = named.join(mixed, id_col, "left_anti")
    return named.dropDuplicates([id_col]).unionByName(out)
