"""Whom to call first: one retention campaign per subscriber, ranked by expected loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope import presets
from churnscope.functions.columns import churn_flag
from churnscope.functions.rules import Rule, rule_column
from churnscope.operators.ordered import in_slices, running_sums


def outreach_plan(df: DataFrame, campaigns: list[Rule], scores: DataFrame, model: str = "logistic_regression",
                  key: str = presets.KEY) -> DataFrame:
    """Active subscribers in the audience of a selected campaign, with a call rank within their campaign.

    ``campaigns`` come in the order in which they are applied: the first that
    fits takes a subscriber.  The churn probability is the model's latest score;
    without one, or without a charge, the expected loss is unknown and ranks
    last.  Ranks have no gaps and are counted over slices of each campaign, so a
    campaign that takes most subscribers is not sorted in one task.
    """
    chosen = [c for c in campaigns if c.extra[2]]
    number = F.coalesce(*[F.when(rule_column(df, c), F.lit(i)) for i, c in enumerate(chosen)], F.lit(None).cast("int"))
    called = df.where(churn_flag() == 0).select(key, "MonthlyCharges", number.alias("_c")).where("_c is not null")
    latest = scores.where(F.col("model") == model).groupBy(key).agg(F.max(F.struct("scored_at", "score_id", "probability")).alias("_s"))
    latest = latest.select(key, F.when(~F.isnan("_s.probability"), F.col("_s.probability")).alias("probability"))
    called = called.join(latest, key, "left").withColumn("expected_loss", F.col("probability") * F.col("MonthlyCharges"))
    order = [F.col("expected_loss").desc_nulls_last(), F.col(key)]
    ranked = running_sums(in_slices(called, ["_c"], order), ["_c"], order, {"call_rank": F.lit(1)})
    names = F.array(*[F.lit(c.name) for c in chosen]) if chosen else F.array().cast("array<string>")
    return ranked.select(key, F.get(names, F.col("_c")).alias("campaign"), "probability", "MonthlyCharges", "expected_loss", "call_rank")
