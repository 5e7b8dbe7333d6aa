import math

import numpy as np

from churnscope.operators import breakdowns as B
from churnscope.operators import drivers as D


def test_charge_band_edges(spark):
    df = spark.createDataFrame([(v, "No") for v in (0.0, 30.0, 30.01, 120.0, 120.01)], "MonthlyCharges double, Churn string")
    out = sorted(B.churn_by_monthly_charge_band(df).collect(), key=lambda r: r["band_order"])
    assert [r["total"] for r in out] == [2, 1, 0, 0, 1]
    assert out[2]["churn_rate"] is None and out[2]["mean_monthly"] is None


def _logrank_brute(groups):
    times = sorted({t for g in groups.values() for t, e in g if e})
    names = sorted(groups)
    z = np.zeros(len(names))
    var = np.zeros((len(names), len(names)))
    for t in times:
        n = np.array([sum(1 for d, _ in groups[g] if d >= t) for g in names], float)
        d = np.array([sum(1 for dd, e in groups[g] if dd == t and e) for g in names], float)
        N, Dt = n.sum(), d.sum()
        z += d - n * Dt / N
        if N > 1:
            w = Dt * (N - Dt) / (N - 1)
            var += w * (np.diag(n / N) - np.outer(n / N, n / N))
    return float(z[:-1] @ np.linalg.inv(var[:-1, :-1]) @ z[:-1])


def test_cramers_v_examples(spark):
    rows = [("a", 1)] * 20 + [("a", 0)] * 10 + [("b", 1)] * 10 + [("b", 0)] * 20
    df = spark.createDataFrame([(v, "Yes" if y else "No") for v, y in rows], "Contract string, Churn string")
    cv = D.cramers_v(D.contingency_counts(D.factor_counts(df, ["Contract"]))).first()
    assert math.isclose(cv["chi2"], 5.4) and cv["v"] == 0.3 and cv["dof"] == 1
    assert round(cv["p_value"], 6) == 0.020137
    # Published contract counts: churned / rows per value give V = 0.4101.
    golden = [("Month-to-month", 1655, 3875), ("One year", 166, 1473), ("Two year", 48, 1695)]
    rows = [(v, "Yes") for v, c, n in golden for _ in range(c)] + [(v, "No") for v, c, n in golden for _ in range(n - c)]
    g = D.cramers_v(D.contingency_counts(D.factor_counts(spark.createDataFrame(rows, "Contract string, Churn string"), ["Contract"]))).first()
    assert g["v"] == 0.4101 and round(g["chi2"], 4) == 1184.5966


def test_point_biserial_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=200)
    y = (x + rng.normal(size=200) > 0).astype(int)
    df = spark.createDataFrame([(float(a), "Yes" if b else "No") for a, b in zip(x, y)], "tenure double, Churn string")
    r = D.point_biserial(df, ["tenure"]).first()
    assert r["r"] == round(float(np.corrcoef(x, y)[0, 1]), 4) and r["direction"] == "positive" and r["significant"]
