"""Questions that groups of documents put to tables spread over the cluster.

Documents are dealt to buckets of a fixed size, so their number follows the
input.  A bucket asks by sending one packed message to each slice of a key
space it has keys in; a slice sees the messages of all buckets at once and
answers each.  A key that occurs in very many documents reaches its slice only
once per bucket, so no frequent key can fill a task.  Texts travel compressed,
once: Spark reuses the exchange of the dealt documents in later steps.
"""

from __future__ import annotations

import ctypes
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE = "bucket long, slice long, body binary"
NO_ID = np.iinfo(np.int64).max


def give_back_memory() -> None:
    """Return freed memory to the system.

    Python workers live on between tasks; what they keep for themselves is
    missing in the executor.  The C library's own call is there only with glibc.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _then_give_back(step: Callable[..., pa.Table], *args: object) -> pa.Table:
    result = step(*args)
    give_back_memory()
    return result


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes; equal places of all items lie together, as they compress best."""
    planes = [(a.dtype.str, np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T.copy()) for a in arrays]
    raw = pickle.dumps(planes, protocol=5)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(body: bytes) -> list[np.ndarray]:
    raw = pa.decompress(memoryview(body)[8:], int.from_bytes(body[:8], "little"), codec="zstd", asbytes=True)
    return [np.ascontiguousarray(planes.T).reshape(-1).view(kind) for kind, planes in pickle.loads(raw)]


def text_bytes(docs: DataFrame, text_col: str) -> int:
    """Bytes of all texts, in one pass over that column."""
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def deal(docs: DataFrame, id_col: str, text_col: str, n_buckets: int) -> DataFrame:
    """Documents packed by bucket: (bucket, body).

    A document's bucket depends on its id and text alone.  A null text counts
    as empty and a null id as larger than any other.
    """
    rows = docs.select(
        F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(n_buckets)).alias("bucket"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(int(NO_ID))).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )

    def by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket = batch["bucket"].to_numpy()
            order = np.argsort(bucket, kind="stable")
            bucket, ids, texts = bucket[order], batch["id"].to_numpy()[order], batch["text"].to_pylist()
            edges = [0, *np.flatnonzero(np.diff(bucket)) + 1, len(bucket)] if len(bucket) else []
            bodies = []
            for a, b in zip(edges, edges[1:]):
                own = [texts[i] for i in order[a:b]]
                bodies.append(pack(ids[a:b], np.fromiter(map(len, own), np.int64, b - a), np.frombuffer(b"".join(own), np.uint8)))
            yield pa.RecordBatch.from_arrays([pa.array(bucket[edges[:-1]] if edges else [], pa.int64()), pa.array(bodies, pa.binary())], ["bucket", "body"])
        give_back_memory()

    return rows.mapInArrow(by_bucket, "bucket long, body binary")


def documents(table: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """Ids and texts of a bucket, ordered by id and text."""
    ids, texts = [], []
    for body in table["body"]:
        own, lengths, data = unpack(body.as_py())
        ends = np.cumsum(lengths).tolist()
        data = data.tobytes()
        ids.append(own)
        texts += [data[a:b] for a, b in zip([0, *ends], ends)]
    if not ids:
        return np.zeros(0, np.int64), []
    ids = np.concatenate(ids)
    numbers = ids.tolist()
    order = sorted(range(len(texts)), key=lambda i: (numbers[i], texts[i]))
    return ids[order], [texts[i] for i in order]


def messages(bucket: int, slices: Iterable[int], bodies: Iterable[bytes]) -> pa.Table:
    slices, bodies = list(slices), list(bodies)
    return pa.table({"bucket": pa.array([bucket] * len(slices), pa.int64()), "slice": pa.array(slices, pa.int64()), "body": pa.array(bodies, pa.binary())})


def split_by_slice(slices: np.ndarray, *arrays: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Parts of arrays whose items are ordered by slice."""
    edges = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(slices)] if len(slices) else []
    for a, b in zip(edges, edges[1:]):
        yield int(slices[a]), [x[a:b] for x in arrays]


def slice_of(hashes: np.ndarray, n_slices: int) -> np.ndarray:
    """Slices as ranges of the hash space, so that sorted hashes are ordered by slice."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_slices) >> np.uint64(32)).astype(np.int64)


def ask(dealt: DataFrame, question: Callable[[int, pa.Table], pa.Table]) -> DataFrame:
    """Messages that `question(bucket, documents)` makes for each bucket."""
    return dealt.groupBy("bucket").applyInArrow(lambda key, table: _then_give_back(question, key[0].as_py(), table), MESSAGE)


def ask_with(dealt: DataFrame, answers: DataFrame, question: Callable[[int, pa.Table, pa.Table], pa.Table], schema: str = MESSAGE) -> DataFrame:
    """The same, for buckets that also hold the answers to an earlier question."""
    return dealt.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(lambda key, table, said: _then_give_back(question, key[0].as_py(), table, said), schema)


def answer(asked: DataFrame, reply: Callable[[list[list[np.ndarray]]], list[bytes | None]]) -> DataFrame:
    """Answers of each slice: `reply` gets the unpacked messages and returns a body for each, or None for no answer."""

    def of_slice(key: tuple, table: pa.Table) -> pa.Table:
        bodies = reply([unpack(x.as_py()) for x in table["body"]])
        told = [i for i, x in enumerate(bodies) if x is not None]
        return pa.table({"bucket": table["bucket"].take(pa.array(told, pa.int64())).combine_chunks().cast(pa.int64()), "slice": pa.array([key[0].as_py()] * len(told), pa.int64()), "body": pa.array([bodies[i] for i in told], pa.binary())})

    return asked.groupBy("slice").applyInArrow(lambda key, table: _then_give_back(of_slice, key, table), MESSAGE)
