"""Jobs over the featured table: churn breakdowns, KPIs and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import breakdowns as B
from churnscope.operators import kpis as K
from churnscope.plans.context import subscriber_data


def _featured(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscriber_data(spark, data_dir).featured()


def churn_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of subscribers per churn status and per risk category."""
    return B.churn_distribution(_featured(spark, data_dir))


def churn_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn counts, rate, charge and tenure per contract, with the highest/lowest rate ratio."""
    return B.churn_by_contract(_featured(spark, data_dir))


def churn_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn counts, rate and mean charge per payment method."""
    return B.churn_by_payment(_featured(spark, data_dir))


def churn_by_internet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn counts, rate and mean charge per internet service."""
    return B.churn_by_internet(_featured(spark, data_dir))


def churn_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per gender with the gap between the extremes in points."""
    return B.churn_by_gender(_featured(spark, data_dir))


def churn_by_senior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn for seniors and others with the relative risk."""
    return B.churn_by_senior(_featured(spark, data_dir))


def churn_by_monthly_charge_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per fixed monthly-charge band, empty bands kept."""
    return B.churn_by_monthly_charge_band(_featured(spark, data_dir))


def churn_by_total_charge_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per fixed lifetime-charge band, empty bands kept."""
    return B.churn_by_total_charge_band(_featured(spark, data_dir))


def churn_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn counts and rate for every tenure month."""
    return B.churn_by_tenure(_featured(spark, data_dir))


def churn_by_tenure_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per tenure bucket."""
    return B.churn_by_tenure_bucket(_featured(spark, data_dir))


def churn_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per risk category with mean charge, tenure and health."""
    return B.churn_by_risk(_featured(spark, data_dir))


def churn_by_revenue_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and monthly revenue per revenue tier."""
    return B.churn_by_revenue_segment(_featured(spark, data_dir))


def churn_by_loyalty_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn, mean charge, tenure and lifetime value per loyalty stage (New, Growing, Loyal, Champion)."""
    return B.churn_by_loyalty_segment(_featured(spark, data_dir))


def lifecycle_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate in the early, middle and late tenure phases."""
    return B.lifecycle_churn(_featured(spark, data_dir))


def charges_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly and total charges of churned and of active subscribers."""
    return B.charges_by_outcome(_featured(spark, data_dir))


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall counts, churn share, mean charge and tenure, and revenue sums."""
    return B.portfolio_summary(_featured(spark, data_dir))


def churn_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and retention percentages and the implied monthly churn rate."""
    return K.churn_kpis(_featured(spark, data_dir))


def arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average monthly charge overall, for active and for churned subscribers."""
    return K.arpu(_featured(spark, data_dir))


def clv_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer lifetime value headline and per outcome at a 70% margin."""
    return K.clv_kpis(_featured(spark, data_dir))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and annual revenue of the high-risk tier."""
    return K.revenue_at_risk(_featured(spark, data_dir))


def revenue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime revenue split between churned and active subscribers."""
    return K.revenue_split(_featured(spark, data_dir))


def distribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary statistics of scores, charges, tenure and value, overall and per outcome."""
    return K.distribution_stats(_featured(spark, data_dir))


def exact_quantiles_at_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of lifetime charges and lifetime value, however many distinct values there are."""
    return K.exact_quartiles(_featured(spark, data_dir))


def approx_distribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile summaries from a bounded-error sketch, for tables too large for exact quantiles."""
    return K.approx_distribution_stats(_featured(spark, data_dir))


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width 20-bin histograms of the health index and retention score."""
    return K.score_histograms(_featured(spark, data_dir))
