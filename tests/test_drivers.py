"""Churn drivers, personas, segments and forecasts of a few made-up subscribers, worked out by hand."""

import pytest
from churnscope.operators import breakdowns as B
from churnscope.operators import drivers as D
from churnscope.operators import quality as Q
from churnscope.operators.cleaning import clean_subscribers
from churnscope.operators.features import add_features
from helpers import BOUNDARY_ROWS, extract


@pytest.fixture
def five(spark):
    return add_features(clean_subscribers(extract(spark, BOUNDARY_ROWS)))


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_categorical_factors(spark):
    rows = [("A", "Yes")] * 4 + [("A", "No")] + [("B", "No")] * 3 + [(None, "Yes"), (None, None)]
    counts = D.factor_counts(spark.createDataFrame(rows, "Contract string, Churn string"), ["Contract"])
    assert {tuple(r) for r in counts.collect()} == {("Contract", "A", 5, 4), ("Contract", "B", 3, 0), ("Contract", None, 2, 1)}
    lift = D.category_lift(counts)
    assert {tuple(r) for r in lift.collect()} == {("Contract", "A", 5, 4, 80.0, 1.6), ("Contract", "B", 3, 0, 0.0, 0.0)}
    assert [tuple(r) for r in D.category_spread(lift).collect()] == [("Contract", "A", 80.0, "B", 0.0, 80.0)]
    assert {tuple(r) for r in D.contingency_counts(counts).collect()} == {
        ("Contract", "A", 0, 1), ("Contract", "A", 1, 4), ("Contract", "B", 0, 3), ("Contract", "B", 1, 0)}


def test_churn_on_both_sides_of_the_median(spark):
    nan = float("nan")
    rows = [(1, 5.0, None, "Yes"), (2, 5.0, None, "Yes"), (3, nan, None, "No"), (10, None, None, "Yes"), (None, 5.0, None, "No")]
    df = spark.createDataFrame(rows, "tenure int, MonthlyCharges double, TotalCharges double, Churn string")
    got = {tuple(r) for r in D.median_split_churn(df, ["tenure", "MonthlyCharges", "TotalCharges"]).collect()}
    assert got == {("tenure", 2.5, 50.0, 100.0, 100.0), ("MonthlyCharges", 5.0, None, 66.67, 66.67)}


def test_ranking_of_drivers(spark):
    numeric = spark.createDataFrame([("MonthlyCharges", 0.3, True, "positive"), ("tenure", 0.3, True, "negative")],
                                    "factor string, abs_r double, significant boolean, direction string")
    split = spark.createDataFrame([("tenure", 60.0)], "factor string, reported_pct double")
    categorical = spark.createDataFrame([("Contract", 0.3, True), ("gender", 0.5, False)], "factor string, v double, significant boolean")
    spread = spark.createDataFrame([("Contract", 70.0), ("gender", 40.0)], "factor string, high_pct double")
    got = D.top_churn_drivers(numeric, categorical, split, spread).orderBy("rank").collect()
    assert [(r["factor"], r["type"], r["churn_pct"]) for r in got] == [
        ("gender", "categorical", 40.0), ("tenure", "numeric", 60.0), ("MonthlyCharges", "numeric", None), ("Contract", "categorical", 70.0)]


def test_missing_and_unknown_values(spark):
    raw = extract(spark, [dict(customerID="A", gender=None), dict(customerID="B", MonthlyCharges=float("nan")), dict(customerID="C", Contract="Weekly")])
    cleaned = clean_subscribers(raw)
    nulls = {r["column"]: tuple(r)[1:] for r in Q.null_profile(raw, cleaned).collect() if r["nulls_raw"] or r["nulls_clean"]}
    assert nulls == {"gender": (1, 1, "WARN", "FAIL"), "MonthlyCharges": (1, 1, "WARN", "FAIL"), "ALL": (2, 2, "WARN", "FAIL")}
    assert {tuple(r) for r in Q.domain_violations(cleaned).collect()} == {("gender", None, 1), ("Contract", "Weekly", 1)}
