import numpy as np

from churnscope.operators.quantiles import exact_quantiles


def test_matches_numpy_with_ties_outliers_and_groups(spark):
    rng = np.random.default_rng(9)
    rows = []
    data = {}
    for g, n in (("a", 1), ("b", 2), ("c", 7), ("d", 5000)):
        vals = np.round(rng.lognormal(3, 1.5, n), 2)
        if n > 100:
            vals[:50] = 7.0          # ties
            vals[50] = 1e9           # an outlier far from the rest
        data[g] = vals
        rows += [(g, float(v)) for v in vals]
    rows += [("d", None), ("d", float("nan"))]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    probs = [0.25, 0.5, 0.75, 0.0, 1.0]
    for accuracy in (40, 20_000):
        got = {r["g"]: (r["q"], r["n"]) for r in exact_quantiles(df, "x", probs, ["g"], accuracy).collect()}
        for g, vals in data.items():
            q, n = got[g]
            assert n == len(vals)
            assert np.allclose(q, np.quantile(vals, probs), rtol=1e-12, atol=1e-9), (g, accuracy)


def test_without_groups(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 2, 3, 5, 8, 13, 40)], "x double")
    r = exact_quantiles(df, "x", [0.25, 0.5, 0.75]).first()
    assert r["q"] == [2.0, 4.0, 9.25] and r["n"] == 8


def test_only_brackets_are_broadcast(spark):
    df = spark.range(1000).selectExpr("id % 3 as g", "cast(id as double) as x")
    plan = exact_quantiles(df, "x", [0.5], ["g"])._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan
