"""History, revenue bridge, scoring runs, running totals and call ranks on small tables made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnscope.operators.calibration import calibrated_scores
from churnscope.operators.drift import export_drift, score_drift
from churnscope.operators.ordered import in_slices, running_sums
from churnscope.operators.timeline import monthly_revenue_bridge, subscriber_history
from helpers import extract


@pytest.fixture(autouse=True, scope="module")
def many_slices(spark):
    """Small tables would else end up in a single slice."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def day(month, d):
    return dt.datetime(2026, month, d)


def test_running_sums_of_a_group_over_many_slices(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["big"] * 8 + ["small", None]), i, rng.randrange(9)) for i in range(3000)]
    order = [F.col("i")]
    sliced = in_slices(spark.createDataFrame(rows, "g string, i int, x int").repartition(4), ["g"], order)
    assert sliced.where("g = 'big'").select("_slice").distinct().count() > 1
    got = {r.i: r.s for r in running_sums(sliced, ["g"], order, {"s": F.col("x")}).collect()}
    sums, expected = {}, {}
    for g, i, x in rows:
        expected[i] = sums[g] = sums.get(g, 0) + x
    assert got == expected


@pytest.fixture(scope="module")
def export(spark):
    return extract(spark, [
        dict(customerID="A", MonthlyCharges=50.0, extracted_at=day(1, 5)),
        dict(customerID="A", MonthlyCharges=50.0, extracted_at=day(1, 9)),
        dict(customerID="A", MonthlyCharges=70.0, extracted_at=day(4, 1)),
        dict(customerID="A", MonthlyCharges=50.0, extracted_at=day(2, 1), Churn="Yes"),  # a late record
        dict(customerID="B", MonthlyCharges=float("nan"), extracted_at=day(2, 2)),
        dict(customerID="B", MonthlyCharges=None, extracted_at=day(2, 2)),  # same time: the larger row_id is later
        dict(customerID="B", MonthlyCharges=20.5, extracted_at=day(2, 2)),
        dict(customerID="B", MonthlyCharges=10.25, extracted_at=day(4, 2), Churn=None),
        dict(customerID=None, MonthlyCharges=99.0, extracted_at=day(6, 1)),
    ])


def test_history(export):
    got = [(r.customerID, r.version, r.valid_from, r.valid_to, r.MonthlyCharges, r.records) for r in subscriber_history(export).orderBy("customerID", "version").collect()]
    assert got == [
        ("A", 1, day(1, 5), day(2, 1), 50.0, 2), ("A", 2, day(2, 1), day(4, 1), 50.0, 1), ("A", 3, day(4, 1), None, 70.0, 1),
        ("B", 1, day(2, 2), day(2, 2), None, 2), ("B", 2, day(2, 2), day(4, 2), 20.5, 1), ("B", 3, day(4, 2), None, 10.25, 1)]


def test_revenue_bridge(export):
    got = [tuple(r)[1:] for r in monthly_revenue_bridge(export).orderBy("month").collect()]
    # opening, new, won back, expansion, contraction, lost, closing, active
    assert got == [(0.0, 50.0, 0.0, 0.0, 0.0, 0.0, 50.0, 1), (50.0, 20.5, 0.0, 0.0, 0.0, 50.0, 20.5, 1),
                   (20.5, 0.0, 0.0, 0.0, 0.0, 0.0, 20.5, 1), (20.5, 0.0, 70.0, 0.0, 10.25, 0.0, 80.25, 2)]
    assert monthly_revenue_bridge(export.limit(0)).count() == 0


def test_score_drift(spark):
    first, second, third = dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)
    rows = [("m", first, p, y) for p, y in ((0.2, 0), (0.4, 1), (0.4, 0), (0.9, 1), (None, 1), (-1.0, 0), (float("nan"), 1))]
    rows += [("m", second, p, y) for p, y in ((0.9, 0), (0.95, 1), (0.4, None))] + [("m", third, None, 1)]
    got = [tuple(r)[2:] for r in score_drift(spark.createDataFrame(rows, "model string, run_date date, probability double, label int")).orderBy("run_date").collect()]
    # 3.5 of 4 pairs won; shares up to 0.4 are 3/4 and 1/3
    assert got == [(None, 7, 3, 0.475, 87.5, None, None), (first, 3, 0, 0.75, 100.0, 12.5, 0.4167), (second, 1, 1, None, None, None, None)]


def test_calibrated_scores(spark):
    rng = random.Random(11)
    rows = [(m, rng.randrange(30) / 30, int(rng.random() < 0.4), rng.choice(["test", "test", "train"])) for m in "ab" for _ in range(150)]
    rows += [("a", -0.5, 1, "test"), ("a", float("nan"), 1, "test"), ("a", 0.0, 2, "test"), ("a", 0.512, 0, "train"), ("a", 1.0, 0, "train"), ("c", 0.5, 1, "train")]
    df = spark.createDataFrame([(i, m, "k", p, y, s) for i, (m, p, y, s) in enumerate(rows)],
                               "score_id long, model string, customerID string, probability double, label int, split string")
    curves = {}
    for m in "ab":
        tests = [(p, y) for name, p, y, s in rows if name == m and s == "test" and y < 2 and 0 <= p <= 1]
        points = sorted({p for p, _ in tests})

        def mean(a, b, tests=tests):
            labels = [y for p, y in tests if a <= p <= b]
            return sum(labels) / len(labels)

        curves[m] = points, [max(min(mean(a, b) for b in points if b >= p) for a in points if a <= p) for p in points]
    got = {r.score_id: r.calibrated for r in calibrated_scores(df).collect()}
    assert len(got) == len(rows)
    for i, (m, p, _, _) in enumerate(rows):
        if m == "c" or not 0 <= p <= 1:
            assert got[i] is None
        else:
            assert got[i] == pytest.approx(float(np.interp(p, *curves[m])), abs=1e-12)


def test_export_drift(spark):
    months = [(1, [("a", 1), ("a", 2), ("b", 2), (None, None)]), (3, [("a", 2), ("c", 5), ("A", 9), ("c", 9)]), (4, [(None, None)]), (5, [("b", 1)])]
    df = extract(spark, [dict(Contract=c, tenure=t, TotalCharges=" " if t == 5 else "7", extracted_at=day(m, 3)) for m, rows in months for c, t in rows])
    got = {(r.month.month, r.column): tuple(r)[2:] for r in export_drift(df).collect()}
    assert len(got) == 4 * 20
    assert [got[m, "Contract"] for m in (1, 3, 4, 5)] == [(4, 25.0, None, None), (4, 0.0, 2, pytest.approx(0.75)), (1, 100.0, 0, None), (1, 0.0, 0, None)]
    assert [got[m, "tenure"] for m in (1, 3, 4, 5)] == [(4, 25.0, None, None), (4, 0.0, None, pytest.approx(0.75)), (1, 100.0, None, None), (1, 0.0, None, None)]
    assert got[3, "TotalCharges"] == (4, 25.0, None, 0.0) and got[3, "SeniorCitizen"] == (4, 0.0, 0, 0.0)
