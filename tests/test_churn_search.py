"""Pattern search and hazard regression against plain versions on random small tables."""

import random
from itertools import combinations

import numpy as np
import pytest

from churnscope.operators.hazard import churn_hazards
from churnscope.operators.patterns import churn_patterns


def test_patterns_against_an_exhaustive_search(spark):
    rng = random.Random(8)
    factors = ["a", "b", "c", "d"]
    rows = []
    for _ in range(700):
        values = [rng.choice(["x", "x", "y", None]) for _ in factors]
        rows.append((*values, "Yes" if rng.random() < 0.2 + 0.5 * (values[0] == "x" and values[2] == "y") else rng.choice(["No", None])))
    got = {r.pattern: (r.conditions, r.rows, r.churned) for r in churn_patterns(spark.createDataFrame(rows, "a string, b string, c string, d string, Churn string"), factors, 4, 0.05).collect()}

    def count(pattern):
        members = [r for r in rows if all(r[i] == v for i, v in pattern)]
        return len(members), sum(r[4] == "Yes" for r in members)

    def above(p, q):
        (n, k), (m, j) = count(p), count(q)
        return k * m > j * n

    every = [p for k in range(1, 5) for where in combinations(range(4), k) for p in _filled(where)]
    expected = {" AND ".join(f"{factors[i]}={v}" for i, v in p): (len(p), *count(p)) for p in every
                if count(p)[0] >= 0.05 * len(rows) and above(p, ()) and all(above(p, p[:i] + p[i + 1:]) for i in range(len(p)))}
    assert got == expected and max(n for n, _, _ in got.values()) > 1


def _filled(where):
    out = [()]
    for i in where:
        out = [p + ((i, v),) for p in out for v in "xy"]
    return out


def test_patterns_of_an_empty_table(spark):
    assert churn_patterns(spark.createDataFrame([], "a string, b string, Churn string"), ["a", "b"]).count() == 0


def test_hazards_against_plain_newton_steps(spark):
    rng = np.random.default_rng(3)
    flags, tenure = rng.integers(0, 2, (300, 2)), rng.integers(0, 12, 300)
    churned = rng.random(300) < 0.2 + 0.4 * flags[:, 0]
    rows = [("x" if a else None, "x" if b else "y", int(t), "Yes" if c else "No") for (a, b), t, c in zip(flags, tenure, churned)] + [("x", "x", None, "Yes")]
    df = spark.createDataFrame(rows, "a string, b string, tenure int, Churn string")
    got = {r.factor: r for r in churn_hazards(df, [("a", "x"), ("b", "x"), ("b", "absent")]).collect()}
    b = np.zeros(2)
    for _ in range(30):
        slope, bend = -b.copy(), np.eye(2)
        for i in np.flatnonzero(churned):
            x = flags[tenure >= tenure[i]]
            w = np.exp(x @ b)
            mean = w @ x / w.sum()
            slope += flags[i] - mean
            bend += (x.T * w) @ x / w.sum() - np.outer(mean, mean)
        b += np.linalg.solve(bend, slope)
    assert [got["a=x"].coefficient, got["b=x"].coefficient] == pytest.approx(b, abs=1e-9)
    assert got["a=x"].std_error == pytest.approx(np.sqrt(np.linalg.inv(bend)[0, 0]))
    absent = got["b=absent"]
    assert (absent.members, absent.coefficient, absent.hazard_ratio, absent.std_error) == (0, 0, 1, 1)
