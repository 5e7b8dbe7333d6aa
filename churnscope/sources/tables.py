"""Readers for the subscriber domain's input tables.

Every reader takes the folder holding the Parquet tables and returns a lazy
DataFrame; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

EXTRACT = "subscriber_extract"
MODEL_SCORES = "model_scores"
AUDIENCE_RULES = "audience_rules"
CAMPAIGNS = "campaigns"
SCORE_HISTORY = "score_history"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw billing export: one row per exported subscriber record."""
    return read_table(spark, data_dir, EXTRACT)


def read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_SCORES)


def read_audience_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AUDIENCE_RULES)


def read_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CAMPAIGNS)
