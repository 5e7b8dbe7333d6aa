"""Tokens, quality, shards, leaks, secrets, archives and URL verdicts on small made-up rows."""

import gzip
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnscope.llm import boosting, decontamination, quality, secrets, url_filter, warc
from churnscope.llm.bpe import encode_and_decode
from churnscope.llm.sharding import shard_in_proportion


def test_tokens_equal_those_of_whole_texts(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["", "  two  leading", "a  b", "a　  b \n\n c", "x<|endoftext|>  y <|endoftext|>", "it's I'LL \t\tgo 12 ½ \x85 \x85a", "é à des  à\n", "日本 🙂🙂 ", "\n\n", "\x1c a", None, "x" * 3000 + " y" * 999]
    docs = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    plain = Tokenizer.from_file(file)
    plain.no_truncation()
    plain.no_padding()
    for r in encode_and_decode(docs, file, bucket_bytes=2000).collect():
        ids = plain.encode(odd[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, plain.decode(ids, skip_special_tokens=False))


def test_trees_keep_their_constraint_and_learn():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 3))
    y = ((x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) + x[:, 1] ** 2 + rng.normal(0, 0.1, 4000)) < 1).astype(float)
    forest = boosting.fit(x[:3000], y[:3000], np.array([-1, 0, 0]))
    assert ((forest.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.88
    grid = np.repeat(x[:50], 40, 0)
    grid[:, 0] = np.tile(np.linspace(0, 1, 40), 50)
    assert (np.diff(forest.probability(grid).reshape(50, 40)) <= 1e-12).all()
    assert np.allclose(boosting.fit(x[:0], y[:0], np.zeros(3)).probability(x[:2]), 0.5)


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    forest = quality.train(docs, labels.where("doc_id % 2 = 0"))
    held = quality.judge(docs, forest).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in held]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a b\n\na b\nc"), (None, "one " * 50)], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_dup_lines, r.n_repeat_words, r.kept) for r in quality.judge(odd, forest).collect()}
    assert got == {1: (0, 0, 0, False), 2: (0, 0, 0, False), 3: (5, 1, 0, False), None: (50, 0, 50, False)}
    assert quality.keep_good(odd, forest).count() == 0


@pytest.mark.parametrize("n", [0, 7, 1003])
def test_shards(spark, n):
    rows = [(i, None if i % 11 == 0 else "big" if i % 3 else f"s{i % 5}", "clash") for i in range(n)]
    got = shard_in_proportion(spark.createDataFrame(rows, "doc_id long, source string, part string"), 10).collect()
    by = {k: sorted(r.slot for r in got if r.shard == k) for k in range(10)}
    assert sorted(r.doc_id for r in got) == list(range(n)) and all(v == list(range(len(v))) for v in by.values())
    assert max(map(len, by.values())) - min(map(len, by.values())) <= 1
    mixture = Counter((r.shard, r.source) for r in got)
    for source in {r.source for r in got}:
        share = sum(r.source == source for r in got) / 10
        assert all(abs(mixture[k, source] - share) <= 2 for k in range(10))


def test_leaks_with_swapped_words(spark):
    rng = random.Random(1)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    items = [fresh(30), fresh(9), fresh(5)]
    swapped = list(items[0])
    swapped[10] = swapped[21] = "other"
    texts = [fresh(50) + swapped + fresh(9), fresh(80), items[1], items[0][:9] + fresh(40), fresh(3) + items[2]]
    docs = spark.createDataFrame([*((i, ", ".join(t).upper()) for i, t in enumerate(texts)), (9, None), (10, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (5, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()} == {(0, 0), (2, 1), (4, 2)}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [1, 3, 9, 10]


def test_secrets(spark):
    # all credentials here are made up for the test
    rng = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    random_text = lambda n: "".join(rng.choice(letters) for _ in range(n))
    ordinary = lambda: "".join(rng.choice(["get", "User", "name", "list", "Count", "open", "File"]) for _ in range(6))
    samples = spark.createDataFrame([(random_text(30), True) for _ in range(400)] + [(ordinary(), False) for _ in range(400)] + [(None, True), ("x", None)], "value string, is_random boolean")
    model = secrets.train(samples)
    assert np.mean([model.score(random_text(30)) > 1 for _ in range(200)]) > 0.95
    assert np.mean([model.score(ordinary()) > 1 for _ in range(200)]) < 0.05
    text = f"é password = 'abcdef12' and secret:ab; AKIA{'Q' * 16} {'0a' * 12} {random_text(30)} {ordinary()}"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.secrets] for r in secrets.find_secrets(docs, model).collect()}
    assert [k for k, _ in found[1]] == ["assign", "access", "hex", "random"] and found[2] == found[3] == []
    clean = {r.doc_id: r.text for r in secrets.redact(docs, model).collect()}
    assert clean[1].count("[secret]") == 4 and "abcdef12" not in clean[1] and clean[2] is None


def test_archives_round_trip(spark, scratch_dir):
    same = "<p>" + "x" * 200
    pages = [(1, "http://a/ b", same), (2, "http://a/2", None), (3, None, same), (4, "http://a/4", "short"), (5, "http://a/5", "short"), (6, "http://é", "WARC/1.1\r\n\r\n" * 30)]
    path = os.path.join(scratch_dir, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    got = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == 6 and all(r.problem is None for r in got.values())
    assert (got["<urn:page:3>"].type, got["<urn:page:3>"].refers_to, got["<urn:page:3>"].payload_bytes) == ("revisit", "<urn:page:1>", len(same))
    for i, _, html in pages:
        if i != 3:
            assert bytes(got[f"<urn:page:{i}>"].payload) == (html or "").encode()


def test_salvage_of_damaged_archives():
    def record(i):
        return warc._record({"id": i, "uri": "http://a", "payload": bytes([65 + i]) * 300, "digest": warc.hashlib.sha256(bytes([65 + i]) * 300).hexdigest(), "refers_to": None}, "2026-01-01T00:00:00Z")

    for pack in (bytes, lambda r: gzip.compress(r, mtime=0)):
        parts = [pack(record(i)) for i in range(5)]
        parts[1] = parts[1][: len(parts[1]) // 2]  # deliberately cut short
        parts[3] = b"\0" * 50 + parts[3][:40] + b"?" + parts[3][41:]  # deliberately overwritten
        data = b"".join(parts)
        found = list(warc.salvage(data))
        ids = [f["record_id"] for f in found if "problem" not in f]
        gaps = [(f["start"], f["end"]) for f in found if "problem" in f]
        assert {"<urn:page:0>", "<urn:page:2>", "<urn:page:4>"} <= set(ids) and gaps
        assert sum(b - a for a, b in {(f["start"], f["end"]) for f in found}) == len(data)


def test_url_verdicts(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://a.Example.NET/en/1?x", "https://b.net/fr/", "https://b.net", "http://notnet/", None, "no url", "http://shop.org/pills/9"]
    urls += [f"http://h{i}.net/pills/{i}" for i in range(50)] + [f"http://h{i}.example.net/en/{i}" for i in range(50)]
    got = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(6)] == [("a.example.net", "/en/1", "example.net/en/"), ("b.net", "/fr/", "net/"), ("b.net", "", None), ("notnet", "/", None), ("", "", None), ("", "", None)]
    assert got[6].verdict == "block" and got[4].verdict == "allow"  # `pills` was only seen in blocked URLs


def test_labelled_urls_teach_rules_for_others(spark):
    rows = [(i, f"http://h{i}.org/{'casino' if i % 2 else 'news'}/{i}", [None, "block", "allow", "unsure"][0 if i >= 40 else 1 + (i + 1) % 2]) for i in range(50)]
    got = url_filter.judge(spark.createDataFrame(rows, "page_id long, url string, said string"), {"net/": "block"}, label_col="said")
    assert {r.page_id: r.verdict for r in got.collect()} == {i: "block" if i % 2 else "allow" for i in range(50)}


def test_narrow_url_rules_do_not_spread(spark):
    rules = {"example.com/de/": "block", "net/": "block"}
    urls = [f"http://example.com/de/{i}" for i in range(40)] + [f"http://h{i}.net/de/{i}" for i in range(20)]
    clean = [f"http://shop{i}.com/en/{i}" for i in range(60)] + [f"http://shop{i}.org/de/{i}" for i in range(60)]
    got = url_filter.judge(spark.createDataFrame(list(enumerate(urls + clean)), "page_id long, url string"), rules).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == set(range(len(urls)))


def test_keys_without_a_known_form(spark):
    # all credentials here are made up for the test
    rng = random.Random(6)
    upper, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabets = [upper + upper.lower() + digits, upper + upper.lower() + digits + "+/", upper + digits, upper.lower() + digits]
    keys = ["".join(rng.choice(a) for _ in range(40)) for a in alphabets for _ in range(10)]
    name = lambda: "".join(rng.choice(["get", "User", "name", "list", "Count", "open", "File"]) for _ in range(6))
    hexes = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(30)]
    texts = [f"see {k} here" for k in keys] + [f"call {name()} or {name()}" for _ in range(100)] + hexes
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = secrets.train(secrets.labelled_samples(docs))  # only hexadecimal numbers have a known form
    clean = {r.doc_id: r.text for r in secrets.redact(docs, model).collect()}
    assert np.mean([clean[i] == "see [secret] here" for i in range(40)]) > 0.9
    assert np.mean([clean[i] == texts[i] for i in range(40, 140)]) > 0.95


def test_leaks_wherever_words_differ(spark):
    items = {13: 2, 10: 2, 8: 1, 3: 0}  # words of an item, and how many may differ
    texts, expected = [], set()
    for size, differ in items.items():
        for places in combinations(range(size), differ):
            expected.add((len(texts), size))
            texts.append("before " + " ".join("other" if i in places else f"w{size}x{i}" for i in range(size)) + " after")
    texts += ["w3x0 other w3x2", "w8x0 other other " + " ".join(f"w8x{i}" for i in range(3, 8))]
    expected.add((len(texts), 10))
    texts.append(" ".join(f"w10x{i}" for i in range(2, 10)))  # starts inside the item
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in items], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()} == expected


def test_salvage_inside_a_member():
    rng = random.Random(8)
    records = []
    for i in range(9):
        payload = rng.randbytes(3000)
        records.append(warc._record({"id": i, "uri": "http://a", "payload": payload, "digest": warc.hashlib.sha256(payload).hexdigest(), "refers_to": None}, "2026-01-01T00:00:00Z"))
    ids = lambda data: [int(f["record_id"][10:-1]) for f in warc.salvage(data) if "problem" not in f]
    gaps = lambda data: sum("problem" in f for f in warc.salvage(data))
    bad = records[4].replace(b"Content-Length: ", b"Content-Length: 9", 1)  # deliberately wrong
    data = gzip.compress(b"".join([*records[:4], bad, *records[5:]]), mtime=0)
    assert ids(data) == [0, 1, 2, 3, 5, 6, 7, 8] and gaps(data) == 1
    whole, last = gzip.compress(b"".join(records[:8]), mtime=0), gzip.compress(records[8], mtime=0)
    cut = whole[: len(whole) * 9 // 16]  # deliberately cut short
    assert ids(cut) == [0, 1, 2, 3] and ids(cut + last) == [0, 1, 2, 3, 8] and gaps(cut + last) == 1
    worn = whole[:-8] + b"?" * 8  # deliberately overwritten checksum
    assert ids(worn + last) == list(range(9)) and gaps(worn + last) == 1
