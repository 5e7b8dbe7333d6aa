"""Links between vectors against all pairs, on made-up vectors."""

import numpy as np
import pytest

from churnscope.llm.components import connected_components
from churnscope.llm.vector_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, body string, links long"


def vectors():
    """Loose vectors, groups of near copies of several sizes, exact and scaled copies, and odd rows."""
    rng = np.random.default_rng(1)
    out = [(x, int(rng.integers(2))) for x in rng.normal(size=(500, 24))]
    for size in (2, 3, 9, 120):
        centre = rng.normal(size=24)
        out += [(centre + 0.16 * rng.normal(size=24), 1) for _ in range(size)]
    out += [(out[3][0], out[3][1])] * 3 + [(out[4][0] * 7, out[4][1]), (out[5][0], None), (np.zeros(24), 1), (np.full(24, np.nan), 1), (out[6][0][:20], out[6][1])]
    rows = [(i, x.astype(np.float32).tolist(), label, "clash", 5) for i, (x, label) in enumerate(out)]
    return rows + [(len(rows), None, 1, None, None), (len(rows) + 1, [None] * 24, 1, None, None), (len(rows) + 2, [], 1, None, None)]


def expected(rows, least):
    links = {r[0]: set() for r in rows}
    good = [(i, np.array(x, float), label) for i, x, label, *_ in rows if x and None not in x and np.isfinite(x).all() and np.any(x) and label is not None]
    for i, x, label in good:
        links[i] = {j for j, y, other in good if j != i and other == label and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= least}
    component = {i: i for i in links}
    while True:
        new = {i: min([component[i]] + [component[j] for j in near]) for i, near in links.items()}
        if new == component:
            return {i: (len(links[i]), component[i], component[i] == i) for i in links}
        component = new


@pytest.mark.parametrize("shard_size", [100, 8192])
def test_links_and_groups(spark, shard_size):
    rows = vectors()
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), shard_size=shard_size).collect()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    assert len(found) == len(rows)
    true = expected(rows, 0.93)
    assert all(got[i][0] <= true[i][0] for i in got)
    assert sum(x[0] for x in got.values()) >= 0.98 * sum(x[0] for x in true.values()) > 5000
    assert np.mean([got[i] == true[i] for i in got]) >= 0.95


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_path_in_order(spark):
    n = 1000
    links = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(n + 5, n + 5), (n + 9, n + 7)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {i: 0 for i in range(n + 1)} | {n + 9: n + 7, n + 7: n + 7}
