"""Cleaning jobs: the cleaned and featured tables and the data-quality checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import presets
from churnscope.operators import features as FT
from churnscope.operators import quality as Q
from churnscope.operators.cleaning import clean_subscribers as clean_rows
from churnscope.plans.context import folder_tag, output_dir, subscriber_data
from churnscope.sources.files import csv_scan, table_sink


def _ctx(spark, data_dir):
    return subscriber_data(spark, data_dir)


def clean_subscribers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw export into one typed row per key and write it, with the check log and run shape.

    Writes ``cleaned/`` (the table, replacing an earlier one), ``quality_log/``
    and ``cleaning_run/`` (row and column counts before and after) under the
    output folder, and returns the written cleaned table.
    """
    ctx = _ctx(spark, data_dir)
    out_dir = out_dir or output_dir(spark, os.path.join("cleaning", folder_tag(spark, data_dir)))
    cleaned_path = os.path.join(out_dir, "cleaned")
    log_path = os.path.join(out_dir, "quality_log")
    table_sink(ctx.cleaned(), cleaned_path)
    table_sink(Q.quality_report(spark, ctx.extract(), ctx.cleaned()), log_path)
    log = spark.read.parquet(log_path)
    table_sink(Q.quality_summary(ctx.extract(), ctx.cleaned(), log), os.path.join(out_dir, "cleaning_run"))
    return spark.read.parquet(cleaned_path)


def import_csv_export(spark: SparkSession, files: str, out_dir: str) -> DataFrame:
    """Clean an export that arrives as headed CSV files, into one typed row per key.

    File order decides which record of a key comes first.  Writes ``cleaned/``
    (replacing an earlier table), ``schema_check/`` (missing and extra columns of
    the header) and ``import_run/`` (row and column counts as read); a missing
    column is NULL in every row.  Returns the written cleaned table.
    """
    read = csv_scan(spark, files, order=presets.ORDER_COLUMN)
    names = [c for c in read.columns if c != presets.ORDER_COLUMN]
    table_sink(Q.schema_check(spark, names), os.path.join(out_dir, "schema_check"))
    table_sink(read.agg(F.count(F.lit(1)).alias("rows"), F.lit(len(names)).alias("columns")), os.path.join(out_dir, "import_run"))
    numbers = {"SeniorCitizen": "int", "tenure": "int", "MonthlyCharges": "double"}
    typed = read.select(presets.ORDER_COLUMN, *[
        (F.col(c) if c in names else F.lit(None)).try_cast(numbers.get(c, "string")).alias(c) for c in presets.SUBSCRIBER_COLUMNS])
    path = os.path.join(out_dir, "cleaned")
    table_sink(clean_rows(typed), path)
    return spark.read.parquet(path)


def featured_subscribers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the twelve derived features and write the featured table, the input of all analyses."""
    ctx = _ctx(spark, data_dir)
    out_dir = out_dir or output_dir(spark, os.path.join("features", folder_tag(spark, data_dir)))
    path = os.path.join(out_dir, "featured")
    table_sink(ctx.featured(), path)
    return spark.read.parquet(path)


def tenure_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure bucket, loyalty stage and revenue tier per subscriber."""
    c = _ctx(spark, data_dir).cleaned()
    return c.select("customerID", FT.tenure_bucket(F.col("tenure")).alias("TenureBucket"),
                    FT.loyalty_segment(F.col("tenure")).alias("LoyaltySegment"),
                    FT.revenue_segment(F.col("MonthlyCharges")).alias("RevenueSegment"))


def spending_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly charge placed against the table's own quartiles."""
    return _ctx(spark, data_dir).featured().select("customerID", "SpendingCategory")


def service_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services held and average monthly spend over tenure."""
    return _ctx(spark, data_dir).featured().select("customerID", "ServiceCount", "AvgMonthlySpend")


def engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement scorecard per subscriber."""
    return _ctx(spark, data_dir).featured().select("customerID", "EngagementScore")


def health_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-health scorecard per subscriber."""
    return _ctx(spark, data_dir).featured().select("customerID", "CustomerHealthIndex")


def retention_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention scorecard, risk tier, expected remaining months and lifetime value."""
    return _ctx(spark, data_dir).featured().select("customerID", "RetentionScore", "RiskCategory",
                                                   "ExpectedRemainingTenure", "CLV_Estimate")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data-quality check of the cleaning job with status and affected count."""
    ctx = _ctx(spark, data_dir)
    return Q.quality_report(spark, ctx.extract(), ctx.cleaned())


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape before and after cleaning, churn totals, means and check tallies."""
    ctx = _ctx(spark, data_dir)
    return Q.quality_summary(ctx.extract(), ctx.cleaned(), Q.quality_report(spark, ctx.extract(), ctx.cleaned()))


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and extra columns of the export against the 21 subscriber columns."""
    return Q.schema_check(spark, _ctx(spark, data_dir).extract().columns)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column in the raw export and after cleaning."""
    ctx = _ctx(spark, data_dir)
    return Q.null_profile(ctx.extract(), ctx.cleaned())


def blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty or white-space-only text values per text column of the raw export."""
    return Q.blank_profile(_ctx(spark, data_dir).extract())


def total_charges_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime totals that failed to parse and how they were filled."""
    return Q.total_charges_parse(_ctx(spark, data_dir).extract())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys exported more than once and the record cleaning keeps."""
    return Q.duplicate_keys(_ctx(spark, data_dir).extract())


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records repeating an earlier record in every subscriber column."""
    return Q.duplicate_rows(_ctx(spark, data_dir).extract())


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the allowed set per categorical column after cleaning."""
    return Q.domain_violations(_ctx(spark, data_dir).cleaned())


def validity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned subscribers breaking the five basic value rules."""
    return Q.validity_counts(_ctx(spark, data_dir).cleaned())


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the interquartile fences for tenure, monthly and total charges."""
    return Q.iqr_outliers(_ctx(spark, data_dir).cleaned())


def consistency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service columns contradicting the phone or internet status."""
    return Q.consistency_violations(_ctx(spark, data_dir).cleaned())


def payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payment methods of the cleaned table with counts."""
    return Q.payment_methods(_ctx(spark, data_dir).cleaned())
