"""Raw model scores turned into probabilities that match observed churn."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrated_scores(scores: DataFrame) -> DataFrame:
    """Every score with its calibrated value: (score_id, model, customerID, probability, calibrated).

    Each model gets the non-decreasing curve closest to the labels of its test
    rows, linear between their probabilities and level beyond them.  Test rows
    are first counted per distinct probability.  The value is NULL for scores
    outside 0 to 1 and for models without test rows.  There is one fit per
    model, so models should be few; their number doesn't grow with the subscribers.
    """
    p = F.col("probability").cast("double")
    rows = scores.select("score_id", "model", "customerID", "probability", F.when(p.between(0, 1), p).alias("_p"))
    tests = scores.where((F.col("split") == "test") & F.col("label").isin(0, 1) & p.between(0, 1)).groupBy("model", p.alias("_p")).agg(
        F.avg("label").alias("_left"), F.count(F.lit(1)).cast("double").alias("_n")).checkpoint()
    fitted = [r["model"] for r in tests.select("model").distinct().where("model is not null").collect()]
    known = F.col("_p").isNotNull() & F.coalesce(F.col("model").isin(*fitted), F.lit(False))
    parts = [rows.where(~known).withColumn("calibrated", F.lit(None).cast("double"))]
    for name in fitted:
        own = F.col("model") == name
        curve = IsotonicRegression(featuresCol="_p", labelCol="_left", weightCol="_n", predictionCol="calibrated").fit(tests.where(own))
        parts.append(curve.transform(rows.where(own & F.col("_p").isNotNull())))
    return reduce(DataFrame.unionByName, parts).drop("_p")
