"""Jobs over time: subscriber history, the revenue bridge and successive scoring runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import calibration, drift, timeline, training
from churnscope.plans.context import folder_tag, output_dir
from churnscope.sources import tables
from churnscope.sources.files import table_sink


def subscriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each subscriber's contract, services, charge and churn status with its period."""
    return timeline.subscriber_history(tables.read_extract(spark, data_dir))


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in recurring revenue by what caused it."""
    return timeline.monthly_revenue_bridge(tables.read_extract(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's scoring runs held against the run before."""
    return drift.score_drift(tables.read_table(spark, data_dir, tables.SCORE_HISTORY))


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's scores as probabilities that match the churn of its test rows."""
    return calibration.calibrated_scores(tables.read_model_scores(spark, data_dir))


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each column of a month's export is from the month before."""
    return drift.export_drift(tables.read_extract(spark, data_dir))


def monthly_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write what was known of each active subscriber at every month's end, and who left in the next month."""
    path = out_dir or output_dir(spark, os.path.join("training_set", folder_tag(spark, data_dir)))
    table_sink(training.monthly_training_set(tables.read_extract(spark, data_dir)), path)
    return spark.read.parquet(path)


def next_month_churners(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The probability of leaving next month for every subscriber active now, learned from past months.

    Writes ``ranking/`` under the output folder: how well a model of the earlier
    months ranked the last month whose leavers are known.
    """
    out_dir = out_dir or output_dir(spark, os.path.join("next_month", folder_tag(spark, data_dir)))
    rows = training.model_inputs(training.month_end_states(tables.read_extract(spark, data_dir))).checkpoint()
    known = rows.where("left_next is not null")
    table_sink(training.ranking_of_last_month(known), os.path.join(out_dir, "ranking"))
    return training.leaving_probability(known, rows.where("left_next is null")).select("customerID", "probability")
