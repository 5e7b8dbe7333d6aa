"""Drawing documents like a target, against plain counting on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from churnscope.llm.importance import draw_like_target

SCHEMA = "doc_id long, text string, id string, n_words long"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def texts():
    rng = random.Random(3)
    words = ["alpha", "Beta", "x1", "élan", "ÉLAN", "日本", "a", "aa", "aaa", "news", "goal"]
    out = [None, "", " ,;\x00", "a" * 5000, "word joined\u0085here"]
    return out + [rng.choice([" ", "\n", "_", ", "]).join(rng.choices(words, k=rng.randrange(60))) for _ in range(300)] + ["Goal news " * 200_000]


@pytest.mark.parametrize("longest", [1, 3])
def test_against_plain_counting(spark, longest):
    docs, target = list(enumerate(texts())), ["goal news today", "news, goal", None, ""]
    got = {r.doc_id: tuple(r)[1:] for r in draw_like_target(spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], SCHEMA).repartition(3),
                                                            spark.createDataFrame([(t,) for t in target], "text string"), longest=longest).collect()}

    def buckets(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = (" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
        return len(words), Counter(zlib.crc32(x.encode()) % 10000 for x in runs)

    own = {i: buckets(t) for i, t in docs}
    s, t = sum((c for _, c in own.values()), Counter()), sum((buckets(x)[1] for x in target), Counter())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in s}
    score = {}
    for i, (_, counts) in own.items():
        weight = sum(gain[b] * n for b, n in counts.items())
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score[i] = weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    able = sorted((i for i, (n, _) in own.items() if n >= 20), key=lambda i: (-score[i][1], i))
    rank = {i: k + 1 for k, i in enumerate(able[: 10 * len(able) // 100])}
    assert got == {i: (own[i][1].total(), *score[i], rank.get(i)) for i, _ in docs}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert draw_like_target(none, none).count() == 0
    assert draw_like_target(spark.createDataFrame([(1, "a b", None, None)], SCHEMA), none).first()["rank"] is None
