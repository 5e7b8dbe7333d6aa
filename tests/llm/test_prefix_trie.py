"""The tree of conversation beginnings against a plain one; all turns are made up for the tests."""

import hashlib
import random

from churnscope.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, size int"


def turns():
    """Conversations that share beginnings, with null and repeated numbers, null texts, equal conversations, and one long one logged after each turn."""
    rng = random.Random(6)
    out = []
    for conv in range(120):
        for turn in range(rng.randrange(1, 6)):
            out.append((conv, turn, rng.choice(["user", "user", None]), rng.choice(["a", "ü", ""])))
    out += [(200 + k, turn, "user", f"long {turn}") for k in range(12) for turn in range(20 + k)]
    out += [(300, None, "user", "late"), (300, 0, "user", "first"), (300, 0, "bot", "first"), (None, 0, "user", "nobody")]
    return out


def plain_trie(rows, ids):
    convs = {i: [] for i in ids} | {r[0]: [] for r in rows if r[0] is not None}
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [x[2:] for x in sorted(own)] for c, own in convs.items()}
    members = {}
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(conv)
    out = set()
    for node, own in members.items():
        under = [x for x in members if x[: len(node)] == node]
        children = sum(len(x) == len(node) + 1 for x in under)
        leaves = sum(not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in under) for x in under)
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in under if x)
        ends = ",".join(map(str, sorted(c for c in own if len(paths[c]) == len(node))))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_against_a_plain_tree(spark):
    rows, ids = turns(), [7, 400, 401]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # so that small conversations lie in several slices
    try:
        found = prefix_trie(df, spark.createDataFrame([(i,) for i in ids] + [(None,)], "conv_id long")).drop("node").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = plain_trie(rows, ids)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
