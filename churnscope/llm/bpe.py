"""Byte-level BPE over a corpus, encoding each distinct word once.

A word is white space followed by other characters; the tokenizer never merges
across such words, so the tokens of a text are those of its words in order.
Buckets of documents send their distinct words to a word table spread over the
cluster, where every word is encoded once however many documents have it.  The
ids come back to the buckets and are joined to the words by position.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from churnscope.llm import exchange
from churnscope.llm.suffix_dedup import ranges
from churnscope.llm.windows import IS_SPACE, byte_run_hashes, byte_sums, chunks

BUCKET_BYTES = 12 << 20
#: Text split into words at a time.
SPLIT_BYTES = 1 << 20
#: Distinct words hashed at a time, as hashing takes some forty bytes of memory per byte.
HASHED_WORDS = 1 << 15
#: Documents sent back at a time, as the receiving side holds a whole batch outside its heap.
SENT_DOCS = 1 << 8


@cache
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    found = Tokenizer.from_str(definition)
    found.no_truncation()
    found.no_padding()
    return found


def _check(definition: str) -> None:
    """Refuse tokenizers whose tokens depend on more than one word."""
    parts = json.loads(definition)
    split = parts.get("pre_tokenizer") or {}
    if parts["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or parts.get("normalizer"):
        raise ValueError("only byte-level BPE without normalizer and prefix space is supported")
    if any(t["lstrip"] or t["rstrip"] or any(c.isspace() for c in t["content"]) for t in parts["added_tokens"]):
        raise ValueError("special tokens that take in white space are not supported")


@cache
def pieces(definition: str) -> pa.Array:
    """Bytes of every token id.

    Byte-level vocabularies write printable bytes as their Latin-1 characters
    and the others, in order, as the characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    parts = json.loads(definition)
    table = {i: bytes(byte_of[c] for c in token) for token, i in parts["model"]["vocab"].items()}
    table |= {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
    return pa.array([table.get(i, b"") for i in range(max(table) + 1)], pa.binary())


def words(data: np.ndarray, text_ends: np.ndarray) -> pa.Array:
    """All words of texts that lie one after the other in `data`, in order."""
    space = IS_SPACE[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = space[1:] & ~space[:-1]
    # white space beyond ASCII takes three bytes from E1, E2 or E3 on, or two from C2 on: not cut behind such
    begins[3:-1] &= ~((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3))
    begins[2:-1] &= ~((data[:-2] == 0xC2) & ((data[1:-1] == 0x85) | (data[1:-1] == 0xA0)))
    begins[text_ends] = True
    begins[0] = True
    at = np.flatnonzero(begins).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])


def joined(values: pa.BinaryArray) -> bytes:
    """All values, one after the other."""
    end = int(np.frombuffer(values.buffers()[1], np.int32)[len(values)]) if len(values) else 0
    return values.buffers()[2].slice(0, end).to_pybytes() if end else b""


def _word_table(texts: list[bytes], n_slices: int) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The words of a bucket, and the slice and length of each distinct one."""
    parts = [pa.array([], pa.binary())]
    for a, b in chunks(texts, SPLIT_BYTES):
        data = np.frombuffer(b"".join(texts[a:b]), np.uint8)
        if len(data):
            parts.append(words(data, np.cumsum([*map(len, texts[a:b])])))
    found = pa.chunked_array(parts).dictionary_encode().unify_dictionaries().combine_chunks()
    edges = np.frombuffer(found.dictionary.buffers()[1], np.int32, len(found.dictionary) + 1).astype(np.int64) if len(found.dictionary) else np.zeros(1, np.int64)
    own = np.frombuffer(found.dictionary.buffers()[2] or b"", np.uint8)[: edges[-1]]
    slices = [np.zeros(0, np.int64)]
    for a in range(0, len(edges) - 1, HASHED_WORDS):
        some = edges[a : a + HASHED_WORDS + 1]
        sums = byte_sums(own[some[0] : some[-1]])
        slices.append(exchange.slice_of(byte_run_hashes(sums, some[:-1] - some[0], some[1:] - some[0]), n_slices))
    return found, np.concatenate(slices), np.diff(edges)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Token ids of every document and the text that they decode to: (id_col, ids, decoded).

    The ids equal those of encoding each whole text without added special
    tokens; the strings of special tokens within a text become those tokens.
    The definition file is read here and sent to the executors.  A null or empty
    text has no tokens and decodes to an empty text.  Rows may repeat or lack an
    id; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    _check(definition)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    n = exchange.text_bytes(docs, text_col) // bucket_bytes + 1
    dealt = exchange.deal(docs, id_col, text_col, n)

    def distinct_words(bucket: int, table: pa.Table) -> pa.Table:
        found, slices, sizes = _word_table(exchange.documents(table)[1], n)
        order = np.argsort(slices, kind="stable")
        parts = []
        for k, (own,) in exchange.split_by_slice(slices[order], order):
            chosen = found.dictionary.take(pa.array(own))
            parts.append((k, exchange.pack(sizes[own].astype(np.int32), np.frombuffer(chosen.buffers()[2], np.uint8)[: sizes[own].sum()])))
        return exchange.messages(bucket, [k for k, _ in parts], [x for _, x in parts])

    def encode(asked: list[list[np.ndarray]]) -> list[bytes | None]:
        sizes, data = (np.concatenate(x) for x in zip(*asked))
        edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        every = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
        tokenizer, tokens = _tokenizer(shared.value), []
        for a in range(0, len(every.dictionary), 1 << 14):
            batch = [w.decode("utf-8", "replace") for w in every.dictionary[a : a + (1 << 14)].to_pylist()]
            tokens += [x.ids for x in tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
        counts = np.fromiter(map(len, tokens), np.int64, len(tokens))
        flat = np.fromiter((i for x in tokens for i in x), np.int32, int(counts.sum()))
        begins = np.cumsum(counts) - counts
        which, at, out = every.indices.to_numpy(), 0, []
        for own, _ in asked:
            mine = which[at : at + len(own)]
            at += len(own)
            out.append(exchange.pack(counts[mine].astype(np.int32), flat[ranges(begins[mine], counts[mine])]))
        return out

    table_of_words = exchange.answer(exchange.ask(dealt, distinct_words), encode)

    def join_by_position(bucket: int, table: pa.Table, said: pa.Table) -> pa.Table:
        ids, texts = exchange.documents(table)
        found, slices, sizes = _word_table(texts, n)
        edges = np.cumsum([0, *map(len, texts)])
        del texts
        counts, begins, flat, at = np.zeros(len(slices), np.int64), np.zeros(len(slices), np.int64), [np.zeros(0, np.int32)], 0
        order = np.argsort(slices, kind="stable")
        of_slice = {k: own for k, (own,) in exchange.split_by_slice(slices[order], order)}
        for k, body in zip(said["slice"].to_pylist(), said["body"]):
            own, tokens = exchange.unpack(body.as_py())
            counts[of_slice[k]] = own
            begins[of_slice[k]] = at + np.cumsum(own, dtype=np.int64) - own
            flat.append(tokens)
            at += len(tokens)
        flat, which = np.concatenate(flat), found.indices.to_numpy()
        piece = pieces(shared.value)
        word_ends = np.cumsum(sizes[which])
        first = np.concatenate([[0], np.searchsorted(word_ends, edges[1:], side="right")])
        del word_ends
        schema = pa.schema([(id_col, pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])
        batches = []
        for a in range(0, len(ids), SENT_DOCS):
            all_ids, decoded = [flat[:0]], []
            for i in range(a, min(a + SENT_DOCS, len(ids))):
                mine = which[first[i] : first[i + 1]]
                all_ids.append(flat[ranges(begins[mine], counts[mine])] if len(mine) else flat[:0])
                decoded.append(joined(piece.take(pa.array(all_ids[-1]))).decode("utf-8", "replace"))
            own = ids[a : a + SENT_DOCS]
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([*map(len, all_ids)]).astype(np.int32)), pa.array(np.concatenate(all_ids)))
            batches.append(pa.record_batch([pa.array(own, mask=own == exchange.NO_ID), lists, pa.array(decoded, pa.string())], schema=schema))
        return pa.Table.from_batches(batches, schema)

    return exchange.ask_with(dealt, table_of_words, join_by_position, f"`{id_col}` long, ids array<int>, decoded string")
