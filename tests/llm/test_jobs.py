"""The corpus jobs on whole tables, row by row against plain Python."""

import hashlib
import os
import re
import zlib
from collections import Counter

import corpus_pipeline
import pytest
from churnscope.llm import jobs
from tokenizers import Tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLDERS = ["sf0.001", "odd"]


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def table(spark, data_root, folder, name):
    return spark.read.parquet(os.path.join(data_root, folder, f"{name}.parquet")).collect()


def compare(spark, data_root, folder, job, columns, expected):
    got = job(spark, os.path.join(data_root, folder)).select(*columns).collect()
    wrong = Counter(map(tuple, got))
    wrong.subtract(Counter(expected))
    assert not {k: n for k, n in wrong.items() if n}


def statistics(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, repeated = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            repeated |= {*range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len({*lines}), len(repeated), failed


@pytest.mark.parametrize("folder", FOLDERS)
def test_statistics_of_texts(spark, data_root, folder):
    expected = [(r.doc_id, *statistics(r.text or "")) for r in table(spark, data_root, folder, "documents")]
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    compare(spark, data_root, folder, jobs.quality_verdicts, columns, expected)


def known_secrets(text):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    kinds = Counter(kind for _, _, kind, _ in found)
    return kinds["assign"], kinds["access"], kinds["hex"], sha(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_known_forms_of_secrets(spark, data_root, folder):
    expected = [(r.doc_id, *known_secrets(r.text or "")) for r in table(spark, data_root, folder, "documents")]
    compare(spark, data_root, folder, jobs.secret_scan, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"], expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_tokens(spark, data_root, folder):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.no_truncation()
    plain.no_padding()
    expected = []
    for r in table(spark, data_root, folder, "documents"):
        ids = plain.encode(r.text or "", add_special_tokens=False).ids
        expected.append((r.doc_id, len(ids), sha(",".join(map(str, ids))), sha(plain.decode(ids, skip_special_tokens=False))))
    compare(spark, data_root, folder, jobs.bpe_tokens, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], expected)


def removed(texts, size, join):
    """Per text, in the order of ids: items, removed items and the digest of the rest."""
    first = {}
    for doc_id, items in texts:
        gone = set()
        for i in range(len(items) - size + 1):
            if first.setdefault(join(items[i : i + size]), doc_id) < doc_id:
                gone |= {*range(i, i + size)}
        yield doc_id, len(items), len(gone), sha(join([x for i, x in enumerate(items) if i not in gone]))


def test_repeated_passages_and_bytes(spark, data_root):
    docs = sorted((r.doc_id, r.text or "") for r in table(spark, data_root, "sf0.001", "documents"))
    words = removed([(i, WORD.findall(t)) for i, t in docs], 13, " ".join)
    compare(spark, data_root, "sf0.001", jobs.passage_dedup, ["doc_id", "n_words", "n_removed", "kept_sha256"], words)
    in_bytes = removed([(i, t.encode()) for i, t in docs], 50, bytes)
    compare(spark, data_root, "sf0.001", jobs.byte_dedup, ["doc_id", "n_bytes", "n_removed", "kept_sha256"], in_bytes)


def test_shards_of_the_documents(spark, data_root):
    docs = table(spark, data_root, "sf0.001", "documents")
    compare(spark, data_root, "sf0.001", jobs.mixture_shards, ["doc_id", "size", "text_crc32"],
            [(r.doc_id, len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in docs])
    slots = Counter((r.shard, r.slot) for r in jobs.mixture_shards(spark, os.path.join(data_root, "sf0.001")).collect())
    sizes = [sum(s == k for s, _ in slots) for k in range(40)]
    assert max(sizes) - min(sizes) <= 1 and slots == Counter((k, i) for k in range(40) for i in range(sizes[k]))


def test_archived_pages(spark, data_root):
    pages = sorted((r.page_id, (r.html or "").encode()) for r in table(spark, data_root, "sf0.001", "pages"))
    first, expected = {}, []
    for page_id, html in pages:
        original = first.setdefault(html, page_id) if len(html) >= 100 else page_id
        expected.append((page_id, len(html), sha(html), "response" if original == page_id else "revisit", None if original == page_id else original))
    compare(spark, data_root, "sf0.001", jobs.page_archives, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"], expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_listed_url_rules(spark, data_root, folder):
    def judged(url):
        m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]+", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [r for r in jobs.URL_RULES if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        return host, path, rule

    expected = [(r.page_id, *judged(r.url)) for r in table(spark, data_root, folder, "pages")]
    compare(spark, data_root, folder, jobs.url_verdicts, ["page_id", "host", "path", "rule"], expected)
    assert all(r.verdict == jobs.URL_RULES[r.rule] for r in jobs.url_verdicts(spark, os.path.join(data_root, folder)).where("rule is not null").collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_pipeline_keeps_what_every_stage_keeps(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs = spark.read.parquet(os.path.join(path, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, path).checkpoint()
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    expected = Counter(map(tuple, corpus_pipeline.tokenize(spark, docs, path).collect()))
    assert Counter(map(tuple, corpus_pipeline.run(spark, path).collect())) == expected
