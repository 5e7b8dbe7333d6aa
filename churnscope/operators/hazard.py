"""Proportional-hazards regression: how much each choice raises or lowers the risk of leaving."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import churn_flag

HAZARD_FACTORS = [
    ("Contract", "One year"), ("Contract", "Two year"), ("InternetService", "Fiber optic"), ("InternetService", "No"),
    ("PaymentMethod", "Electronic check"), ("SeniorCitizen", "Yes"), ("OnlineSecurity", "Yes"), ("TechSupport", "Yes"),
    ("PaperlessBilling", "Yes"),
]


def churn_hazards(df: DataFrame, factors: list[tuple[str, str]] | None = None, ridge: float = 1.0, most_steps: int = 50) -> DataFrame:
    """Coefficient, hazard ratio and standard error of each factor (column = value), adjusted for the others.

    Duration is tenure, the event is churn; rows without a tenure are left out.
    The partial likelihood (tied events share their risk set) less half of
    ``ridge`` times the squared coefficients has one maximum, found by Newton
    steps.  Subscribers are first counted per tenure and combination of factors.
    A step sums these counts per tenure; only the sums, one row per distinct
    tenure, reach the driver.
    """
    factors = factors or HAZARD_FACTORS
    k = len(factors)
    xs = [f"x{i}" for i in range(k)]
    flags = [F.col(c).eqNullSafe(F.lit(v)).cast("double").alias(x) for (c, v), x in zip(factors, xs)]
    groups = df.where("tenure is not null").select("tenure", churn_flag().alias("y"), *flags) \
        .groupBy("tenure", *xs).agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("left")).checkpoint()
    fixed = groups.agg(*[F.sum(F.col(x) * F.col("n")).alias(f"n{x}") for x in xs], *[F.sum(F.col(x) * F.col("left")).alias(f"l{x}") for x in xs]).first()
    members = [int(fixed[f"n{x}"] or 0) for x in xs]
    churned = np.array([fixed[f"l{x}"] or 0.0 for x in xs])
    pairs = [(i, j) for i in range(k) for j in range(i, k)]

    def at(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The penalised log-likelihood, its gradient and its negated second derivatives."""
        # As one array, the coefficients don't become part of the compiled code, which all steps then share.
        coefficients = F.lit([float(c) for c in b])
        w = F.exp(sum((coefficients[i] * F.col(x) for i, x in enumerate(xs)), F.lit(0.0))) * F.col("n")
        sums = [F.sum("left").alias("left"), F.sum(w).alias("s")]
        sums += [F.sum(w * F.col(x)).alias(f"s{i}") for i, x in enumerate(xs)]
        sums += [F.sum(w * F.col(xs[i]) * F.col(xs[j])).alias(f"s{i}_{j}") for i, j in pairs]
        # A row per distinct tenure; summed from the longest down, they are the risk sets.
        by_tenure = np.array(groups.groupBy("tenure").agg(*sums).orderBy(F.desc("tenure")).drop("tenure").collect(), float).reshape(-1, 2 + k + len(pairs))
        left, at_risk = by_tenure[:, 0], by_tenure[:, 1:].cumsum(axis=0)
        left, at_risk = left[left > 0], at_risk[left > 0]
        means = at_risk[:, 1:] / at_risk[:, :1]
        bend = ridge * np.eye(k)
        for (i, j), mean in zip(pairs, means[:, k:].T):
            bend[i, j] += left @ (mean - means[:, i] * means[:, j])
            bend[j, i] = bend[i, j]
        return churned @ b - left @ np.log(at_risk[:, 0]) - ridge * b @ b / 2, churned - left @ means[:, :k] - ridge * b, bend

    b = np.zeros(k)
    height, slope, bend = at(b)
    for _ in range(most_steps):
        step = np.linalg.solve(bend, slope)
        if np.abs(step).max() < 1e-10:
            break
        while True:
            new_height, new_slope, new_bend = at(b + step)
            if new_height >= height - 1e-9 * abs(height) or np.abs(step).max() < 1e-10:
                break
            step = step / 2  # too far: the likelihood fell
        b, height, slope, bend = b + step, new_height, new_slope, new_bend
    errors = np.sqrt(np.diag(np.linalg.inv(bend)))
    rows = [(f"{c}={v}", members[i], float(b[i]), float(np.exp(b[i])), float(errors[i])) for i, (c, v) in enumerate(factors)]
    return df.sparkSession.createDataFrame(rows, "factor string, members long, coefficient double, hazard_ratio double, std_error double")
