import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F
from churnscope.operators import training
from churnscope.plans import timeline


def _newton_logistic(X, y, w, c=1.0, iters=50):
    """Weighted L2 logistic regression (unpenalised intercept) by Newton's method, as a brute-force check."""
    Xb = np.hstack([X, np.ones((len(X), 1))])
    beta = np.zeros(Xb.shape[1])
    pen = np.eye(Xb.shape[1]) / c
    pen[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ beta))
        g = Xb.T @ (w * (p - y)) + pen @ beta
        H = Xb.T @ (Xb * (w * p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(H, g)
    return beta


def test_leaving_probability_matches_newton_solve(spark):
    rng = np.random.default_rng(5)
    n, k = 300, len(training.HAZARD_FACTORS) + len(training.MEASURES)
    x = np.hstack([rng.integers(0, 2, (n, 9)), rng.normal(20, 9, (n, 4))]).astype(float)
    x[:, 3] = 1.0  # constant
    x[::7, 10] = np.nan
    left = (x[:, 0] + x[:, 9] / 9 + rng.normal(size=n) > 4).astype(int)
    months = [dt.date(2026, 1 + i % 3, 1) for i in range(n)]
    rows = [(m, f"K{i}", int(y), [None if np.isnan(v) else float(v) for v in r]) for i, (m, y, r) in enumerate(zip(months, left, x))]
    df = spark.createDataFrame(rows, "month date, customerID string, left_next int, x array<double>")
    spread = np.nanstd(x, axis=0)
    scaled = np.nan_to_num((x - np.nanmean(x, axis=0)) / np.where(spread == 0, 1, spread))
    beta = _newton_logistic(scaled, left, np.where(left == 1, n / (2 * left.sum()), n / (2 * (n - left.sum()))))
    want = 1 / (1 + np.exp(-np.hstack([scaled, np.ones((n, 1))]) @ beta))
    got = {r["customerID"]: r["probability"] for r in training.leaving_probability(df, df).collect()}
    assert k == 13 and np.allclose([got[f"K{i}"] for i in range(n)], want, rtol=1e-4)
    ranking = training.ranking_of_last_month(df).first()
    assert (ranking["month"], ranking["rows"], ranking["churned"]) == (dt.date(2026, 3, 1), 100, left[2::3].sum()) and ranking["auc"] > 0.7
    assert training.leaving_probability(df.where("left_next = 1"), df).where("probability is not null").isEmpty()


def test_next_month_covers_every_active_subscriber(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    got = timeline.next_month_churners(spark, folder, scratch_dir).collect()
    records = spark.read.parquet(os.path.join(folder, "subscriber_extract.parquet")).where("customerID is not null")
    last = records.groupBy("customerID").agg(F.max_by("Churn", F.struct("extracted_at", "row_id")).alias("churn")).collect()
    assert sorted(r["customerID"] for r in got) == sorted(r["customerID"] for r in last if r["churn"] != "Yes")
    assert all(0 < r["probability"] < 1 for r in got)
    assert spark.read.parquet(os.path.join(scratch_dir, "ranking")).count() == 1
