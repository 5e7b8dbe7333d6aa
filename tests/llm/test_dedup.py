"""Passage, byte and near-duplicate removal against plain versions on small made-up texts."""

import random
import re

import numpy as np
import pytest
import xxhash

from churnscope.llm.components import connected_components
from churnscope.llm.simhash import keep_one_of_each, near_duplicates
from churnscope.llm.substring_dedup import drop_repeated_passages
from churnscope.llm.suffix_dedup import drop_repeated_bytes, sort_suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, bucket string, body string"


def texts():
    """Random texts that share passages, with odd rows: null, empty, one word, repeats, odd white space."""
    rng = random.Random(5)
    words = [a + b for a in ("al", "be", "çi", "do", "日", "fu") for b in ("ra", "ne", "x", "te k")]
    passages = [[rng.choice(words) for _ in range(40)] for _ in range(4)]
    out = [None, "", " \n\t", "word", "the " * 400, "the " * 30]
    for _ in range(60):
        parts = [rng.choice(words) for _ in range(rng.randrange(60))]
        for p in rng.sample(passages, rng.randrange(3)):
            a = rng.randrange(20)
            parts += p[a : a + rng.randrange(8, 30)] + [rng.choice(words)]
        out.append(rng.choice([" ", "\n", "  "]).join(parts))
    return out + out[20:26]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", None) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def covered(items, length, first, doc):
    gone = [False] * len(items)
    for j in range(len(items) - length + 1):
        if first.setdefault(tuple(items[j : j + length]), doc) < doc:
            gone[j : j + length] = [True] * length
    return gone


@pytest.mark.parametrize("bucket_bytes", [1500, 1 << 20])
def test_passages(docs, bucket_bytes):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in drop_repeated_passages(docs, bucket_bytes=bucket_bytes).collect()}
    first = {}
    for i, text in enumerate(texts()):
        words = WORD.findall(text or "")
        gone = covered(words, 13, first, i)
        assert got[i] == (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))


@pytest.mark.parametrize("bucket_bytes", [1500, 1 << 20])
def test_bytes(docs, bucket_bytes):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_bytes(docs, bucket_bytes=bucket_bytes).collect()}
    first = {}
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        gone = covered(data, 50, first, i)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert got[i] == (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))


def test_null_and_repeated_ids(spark):
    long = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(1, long), (1, long), (None, long), (None, long)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in drop_repeated_passages(rows).collect()) == [(0, 30), (0, 30), (1, 0), (1, 0)]
    assert sorted((r.doc_id or 0, r.n_spans) for r in drop_repeated_bytes(rows).collect()) == [(0, 1), (0, 1), (1, 0), (1, 0)]
    assert sorted(r.doc_id or 0 for r in keep_one_of_each(rows).collect()) == [0, 0, 1]


def test_shared_ids_keep_different_texts(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = spark.createDataFrame([(1, a), (1, b), (1, b), (1, c), (5, a), (7, b), (None, c)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in keep_one_of_each(rows).collect()) == [(0, c), (1, a), (1, b), (1, c)]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_passages(none).count() == drop_repeated_bytes(none).count() == near_duplicates(none).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 20])
def test_suffix_order(letters):
    rng = np.random.default_rng(letters)
    text = np.tile(rng.integers(97, 97 + letters, 300).astype(np.uint8), 4)
    text[rng.integers(0, len(text), 9)] = 200
    order, new = sort_suffixes(text, np.arange(len(text) - 49), 50)
    found = [text.tobytes()[i : i + 50] for i in order]
    assert found == sorted(found)
    assert new.tolist() == [True] + [a != b for a, b in zip(found, found[1:])]


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    rng, base = random.Random(2), [f"Word{i}" for i in range(600)]
    copies = []
    for _ in range(80):  # near copies that differ in a word or two
        own = list(base)
        for _ in range(rng.randrange(3)):
            own[rng.randrange(600)] = "other"
        copies.append(" ".join(own))
    every = copies + texts()
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(spark.createDataFrame(list(enumerate(every)), "doc_id long, text string")).collect()}
    marks = [plain_fingerprint(t) for t in every]
    component = list(range(len(every)))
    for _ in every:
        before = list(component)
        for i, a in enumerate(marks):
            component[i] = min(component[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 3)
        if before == component:
            break
    assert got == {i: (f"{m:016x}", component[i]) for i, m in enumerate(marks)}
    assert len({component[i] for i in range(80)}) < 80


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(50, 60), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {50: 50, 60: 50}
