"""Learning from past exports who leaves next month.

The training table holds nothing that a later export told, except the label.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope import presets
from churnscope.operators.cleaning import type_subscriber_columns
from churnscope.operators.evaluation import exact_auc
from churnscope.operators.hazard import HAZARD_FACTORS
from churnscope.operators.picking import pick_rows

KNOWN = [c for c in presets.SUBSCRIBER_COLUMNS if c not in (presets.KEY, "Churn")]
MEASURES = ["tenure", "MonthlyCharges", "charge_change", "days_since_record"]


def monthly_training_set(extract: DataFrame, key: str = presets.KEY) -> DataFrame:
    """The rows of ``month_end_states`` whose next month is known."""
    return month_end_states(extract, key).where("left_next is not null")


def month_end_states(extract: DataFrame, key: str = presets.KEY) -> DataFrame:
    """One row per month and subscriber active at its end, with ``left_next``: gone a month later.

    A state at a month's end is the latest record up to then.  Records are
    reduced to the last of each subscriber and month; a state
    then stands for all months up to the next one.  In the latest month
    ``left_next`` is NULL, as what follows is not known.
    """
    typed = type_subscriber_columns(extract.where(F.col(key).isNotNull())).withColumn("month", F.trunc("extracted_at", "month"))
    record = ["extracted_at", "row_id", *KNOWN, "Churn"]
    ends = pick_rows(typed.select(key, "month", *record), [key, "month"], ["extracted_at", "row_id"], last=True,
                     also={"first": F.min(F.struct("extracted_at", "row_id", "MonthlyCharges"))})
    ends = ends.select(key, "month", F.struct(*record).alias("now"), "first")
    in_time = Window.partitionBy(key).orderBy("month")
    gone = F.col("now.Churn").eqNullSafe("Yes")
    states = ends.select(
        key, "month", "now", gone.alias("gone"), F.first("first").over(in_time.rowsBetween(Window.unboundedPreceding, 0))["MonthlyCharges"].alias("charge"),
        F.lead("month").over(in_time).alias("next"), F.coalesce(F.lead(gone).over(in_time), F.lit(False)).alias("gone_next"))
    latest = typed.select(F.max("month")).scalar()
    active = states.where(~F.col("gone")).withColumns({"latest": latest, "until": F.coalesce(F.add_months("next", -1), latest)})
    months = active.withColumn("month", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))))
    return months.select(
        "month", key, *[F.col(f"now.{c}").alias(c) for c in KNOWN],
        F.datediff(F.last_day("month"), F.to_date("now.extracted_at")).alias("days_since_record"),
        (F.col("now.MonthlyCharges") - F.col("charge")).alias("charge_change"),
        F.when(F.col("month") < F.col("latest"), ((F.col("month") == F.col("until")) & F.col("gone_next")).cast("int")).alias("left_next"))


def model_inputs(states: DataFrame, key: str = presets.KEY) -> DataFrame:
    """(month, key, left_next, x): the risk factors as 0 or 1, then the measures; what is not a finite number is NULL."""
    flags = [F.col(c).eqNullSafe(F.lit(v)).cast("double") for c, v in HAZARD_FACTORS]
    measures = [F.col(c).cast("double") for c in MEASURES]
    return states.select("month", key, "left_next", F.array(*flags, *[F.when(F.abs(m) < float("inf"), m) for m in measures]).alias("x"))


def leaving_probability(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the probability of leaving next month, by a logistic regression on ``train``.

    Both labels weigh the same in total, inputs are standardised by the training
    rows, and half the squared coefficients are added to the weighted loss.  The
    probability is NULL if the training rows lack a label.
    """
    k = len(HAZARD_FACTORS) + len(MEASURES)
    x = [F.get("x", F.lit(i)) for i in range(k)]
    known = train.agg(F.count(F.lit(1)).alias("n"), F.sum("left_next").alias("left"), F.array(*[F.avg(v) for v in x]).alias("mean"),
                      F.array(*[F.stddev_pop(v) for v in x]).alias("spread")).first()
    n, left = known["n"], known["left"] or 0
    if left in (0, n):
        return rows.withColumn("probability", F.lit(None).cast("double"))
    scaled = F.array(*[F.coalesce((v - m) / s, F.lit(0.0)) if s else F.lit(0.0) for v, m, s in zip(x, known["mean"], known["spread"])])
    weight = n / (2.0 * F.when(F.col("left_next") == 1, left).otherwise(n - left))
    # Spark divides the loss by the sum of weights, which is n.
    learner = LogisticRegression(featuresCol="_x", labelCol="left_next", weightCol="_w", regParam=1.0 / n, standardization=False, tol=1e-8, maxIter=1000)
    model = learner.fit(train.select("left_next", array_to_vector(scaled).alias("_x"), weight.alias("_w")))
    scored = model.transform(rows.withColumn("_x", array_to_vector(scaled)))
    return scored.select(*rows.columns, vector_to_array("probability")[1].alias("probability"))


def ranking_of_last_month(known: DataFrame) -> DataFrame:
    """How well a model of the earlier months ranks the last labelled one: (month, rows, churned, auc)."""
    last = known.select(F.max("month")).scalar()
    scored = leaving_probability(known.where(F.col("month") < last), known.where(F.col("month") == last))
    auc = exact_auc(scored.where("probability is not null"), ["month"], label="left_next")
    sizes = scored.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.sum("left_next").alias("churned"))
    return sizes.join(auc, "month", "left")
