"""Jobs over the featured table: survival, segments, cohorts, drivers and executive figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.functions.rules import load_campaigns, load_rules
from churnscope.operators import cohorts as C
from churnscope.operators import drivers as D
from churnscope.operators import reporting as R
from churnscope.operators import segments as G
from churnscope.operators import survival as V
from churnscope.operators.hazard import churn_hazards
from churnscope.operators.offers import addon_offers as offers
from churnscope.operators.outreach import outreach_plan
from churnscope.operators.patterns import churn_patterns
from churnscope.plans.context import subscriber_data


def _f(spark, data_dir) -> DataFrame:
    return subscriber_data(spark, data_dir).featured()


def _factor_counts(spark, data_dir) -> DataFrame:
    return subscriber_data(spark, data_dir).factor_counts()


def _rules(spark, data_dir, rule_set):
    ctx = subscriber_data(spark, data_dir)
    return ctx.memo(f"rules:{rule_set}", lambda: load_rules(ctx.rules(), rule_set))


# Survival -----------------------------------------------------------------

def kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier curve of tenure until churn with a 95% band."""
    return V.kaplan_meier(_f(spark, data_dir))


def kaplan_meier_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier curves per contract type and per internet service."""
    return V.kaplan_meier_by_group(_f(spark, data_dir))


def median_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median tenure until churn, overall and per contract and internet group."""
    return V.median_survival(V.all_curves(_f(spark, data_dir)))


def survival_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival percentages with their band at every sixth month of each curve."""
    return V.survival_checkpoints(V.all_curves(_f(spark, data_dir)))


def logrank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-rank test of survival differences between contract types and between internet services."""
    return V.logrank_test(spark, _f(spark, data_dir))


def churn_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each contract, service and payment choice raises or lowers the risk of leaving."""
    return churn_hazards(_f(spark, data_dir))


# Segments ------------------------------------------------------------------

def segment_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every predefined segment each subscriber falls in."""
    return G.segment_membership(_f(spark, data_dir), _rules(spark, data_dir, "segment"))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each non-empty segment."""
    return G.segment_profiles(_f(spark, data_dir), _rules(spark, data_dir, "segment"))


def segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract, internet and payment mix within each segment."""
    return G.segment_mix(_f(spark, data_dir), _rules(spark, data_dir, "segment"))


def segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise intersection counts between all segments."""
    return G.segment_overlap(_f(spark, data_dir), _rules(spark, data_dir, "segment"))


def segment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers in at least one segment."""
    return G.segment_coverage(_f(spark, data_dir), _rules(spark, data_dir, "segment"))


def segment_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments leading on churn, size, charge and tenure."""
    rules = _rules(spark, data_dir, "segment")
    return G.segment_leaders(G.segment_profiles(_f(spark, data_dir), rules), rules)


# Cohorts -------------------------------------------------------------------

def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup month, quarter and year of each subscriber."""
    return C.signup_cohorts(_f(spark, data_dir)).select("customerID", "signup_date", "signup_month",
                                                        "signup_quarter", "signup_year")


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention per signup quarter at fixed month marks."""
    return C.cohort_retention_matrix(_f(spark, data_dir))


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, churn, retention, tenure, charges and health per signup quarter."""
    return C.cohort_summary(_f(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue totals and revenue retention per signup quarter."""
    return C.cohort_revenue(_f(spark, data_dir))


def yearly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn, charge, revenue and tenure per signup year."""
    return C.yearly_cohorts(_f(spark, data_dir))


def cohort_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best, worst and highest-revenue signup quarter and the mean quarterly churn."""
    return C.cohort_insights(C.cohort_summary(_f(spark, data_dir)))


def cohort_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sixteen signup quarters by the first six retention marks."""
    return C.cohort_heatmap(C.cohort_retention_matrix(_f(spark, data_dir)))


def lifecycle_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers still present past 1, 6, 24 and 48 months."""
    return C.lifecycle_funnel(_f(spark, data_dir))


# Drivers -------------------------------------------------------------------

def point_biserial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each numeric factor with churn and its significance."""
    return D.point_biserial(_f(spark, data_dir))


def category_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and lift of every value of every categorical factor."""
    return D.category_lift(_factor_counts(spark, data_dir))


def contingency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-by-outcome counts for each categorical factor."""
    return D.contingency_counts(_factor_counts(spark, data_dir))


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square association of each categorical factor with churn, as Cramér's V."""
    return D.cramers_v(D.contingency_counts(_factor_counts(spark, data_dir)))


def category_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest- and lowest-churn value of each categorical factor."""
    return D.category_spread(D.category_lift(_factor_counts(spark, data_dir)))


def median_split_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn above and at-or-below the median of each numeric factor."""
    return D.median_split_churn(_f(spark, data_dir))


def _top_drivers(f: DataFrame, counts: DataFrame) -> DataFrame:
    return D.top_churn_drivers(D.point_biserial(f), D.cramers_v(D.contingency_counts(counts)),
                               D.median_split_churn(f), D.category_spread(D.category_lift(counts)))


def top_churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and categorical churn drivers ranked together."""
    return _top_drivers(_f(spark, data_dir), _factor_counts(spark, data_dir))


def persona_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyal subscribers and early leavers profiled side by side."""
    return D.persona_profiles(_f(spark, data_dir), _rules(spark, data_dir, "persona"))


def persona_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between loyal subscribers and early leavers on nine measures."""
    return D.persona_comparison(D.persona_profiles(_f(spark, data_dir), _rules(spark, data_dir, "persona")))


def revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue lost to churn per contract, internet and payment value."""
    return D.revenue_impact(_f(spark, data_dir))


def risk_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and exposed revenue of each predefined risk pattern."""
    return D.risk_patterns(_f(spark, data_dir), _rules(spark, data_dir, "pattern"))


def churn_pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of up to three attributes that churn more than all their parts."""
    return churn_patterns(_f(spark, data_dir))


def service_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each add-on lowers churn among internet subscribers."""
    return D.service_impact(_f(spark, data_dir)).drop("_pos")


def addon_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The add-on to offer each active subscriber, by how much less its peers with it leave."""
    return offers(_f(spark, data_dir))


def driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row digest of overall churn, the strongest driver, pattern and service, and key gaps."""
    f, counts = _f(spark, data_dir), _factor_counts(spark, data_dir)
    patterns = _rules(spark, data_dir, "pattern")
    personas = _rules(spark, data_dir, "persona")
    return D.driver_summary(f, _top_drivers(f, counts), D.risk_patterns(f, patterns), patterns, D.service_impact(f),
                            D.persona_comparison(D.persona_profiles(f, personas)), D.category_lift(counts))


# Executive figures ------------------------------------------------------------

def headline_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five headline churn figures."""
    return R.headline_insights(_f(spark, data_dir))


def revenue_loss_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected revenue and customers lost over 30, 90, 180 and 365 days."""
    return R.revenue_loss_forecast(_f(spark, data_dir))


def group_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected revenue and customers lost per contract, internet and payment group."""
    return R.group_revenue_forecast(_f(spark, data_dir))


def _campaigns(spark, data_dir):
    ctx = subscriber_data(spark, data_dir)
    return ctx.memo("campaigns", lambda: load_campaigns(ctx.campaigns()))


def campaign_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience, churn and projected savings of the planned retention campaigns."""
    return R.campaign_impact(_f(spark, data_dir), _campaigns(spark, data_dir))


def retention_outreach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One selected campaign per active subscriber, with calls ranked by expected revenue loss."""
    scores = subscriber_data(spark, data_dir).model_scores()
    return outreach_plan(_f(spark, data_dir), _campaigns(spark, data_dir), scores)


def tier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime revenue and revenue at risk per revenue tier."""
    return R.tier_revenue(_f(spark, data_dir))
