"""The twelve derived subscriber features: bands, quartile tiers and scorecards.

Table-wide statistics (the MonthlyCharges quartiles) enter as a scalar
subquery: Spark runs the one-row aggregate once and inlines its value, so the
feature projection stays a single narrow stage over the subscriber rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope import presets
from churnscope.operators.quantiles import exact_quantiles
from churnscope.functions.columns import bands, round_half_even, round_like_python, tenure_fraction


def _is(c: str, value: str) -> Column:
    """Exact text test where NULL counts as 'no value' (never true)."""
    return F.col(c).eqNullSafe(F.lit(value))


def _points(c: str, table: dict) -> Column:
    expr = None
    for value, pts in table.items():
        expr = F.when(_is(c, value), F.lit(float(pts))) if expr is None else expr.when(_is(c, value), F.lit(float(pts)))
    return expr.otherwise(F.lit(0.0))


def _automatic_payment() -> Column:
    return F.coalesce(F.lower(F.col("PaymentMethod")).contains("automatic"), F.lit(False))


def _clamp(raw: Column, lo: float | None, hi: float) -> Column:
    """Clamp keeping NULL (``least``/``greatest`` would skip a NULL and return the bound)."""
    out = F.least(raw, F.lit(hi))
    if lo is not None:
        out = F.greatest(out, F.lit(lo))
    return F.when(raw.isNotNull(), out)


def monthly_charge_quartiles(df: DataFrame, col: str = "MonthlyCharges") -> Column:
    """Interpolated q25, q50, q75 of the non-null values as one scalar array Column."""
    return exact_quantiles(df, col, [0.25, 0.5, 0.75]).select("q").scalar()


def tenure_bucket(tenure: Column) -> Column:
    return bands(tenure, presets.TENURE_BUCKETS)


def loyalty_segment(tenure: Column) -> Column:
    return bands(tenure, presets.LOYALTY_SEGMENTS)


def revenue_segment(monthly: Column) -> Column:
    return bands(monthly, presets.REVENUE_SEGMENTS)


def spending_category(monthly: Column, quartiles: Column) -> Column:
    """'Low' up to q25, 'Medium' up to q50, 'High' up to q75, else 'Premium'."""
    return (
        F.when(monthly.isNull(), F.lit(None).cast("string"))
        .when(monthly <= quartiles[0], F.lit("Low"))
        .when(monthly <= quartiles[1], F.lit("Medium"))
        .when(monthly <= quartiles[2], F.lit("High"))
        .otherwise(F.lit("Premium"))
    )


def avg_monthly_spend() -> Column:
    t = F.col("tenure")
    return F.when(t.isNull() | F.col("TotalCharges").isNull(), F.lit(None).cast("double")).otherwise(
        round_half_even(F.col("TotalCharges") / F.greatest(t, F.lit(1)).cast("double"), 2)
    )


def service_count() -> Column:
    """Services held, 0 to 9: each 'Yes' among phone, lines and add-ons, plus internet unless 'No'."""
    yes_cols = ["PhoneService", "MultipleLines"] + presets.ADDON_SERVICES
    total = F.lit(0)
    for c in yes_cols:
        total = total + _is(c, "Yes").cast("int")
    return (total + (~_is("InternetService", "No")).cast("int")).cast("int")


def engagement_score(sc: Column) -> Column:
    """(SC/9)*40 + TF*25 + contract points + 5 paperless + 10 automatic payment; capped at 100."""
    raw = ((sc.cast("double") / 9.0) * 40.0
           + tenure_fraction() * 25.0
           + _points("Contract", presets.ENGAGEMENT_CONTRACT_POINTS)
           + F.when(_is("PaperlessBilling", "Yes"), F.lit(5.0)).otherwise(F.lit(0.0))
           + F.when(_automatic_payment(), F.lit(10.0)).otherwise(F.lit(0.0)))
    return round_like_python(_clamp(raw, None, 100.0), 1)


def health_index(sc: Column) -> Column:
    """TF*30 + contract + (SC/9)*20 + (protective/4)*15 + payment points; capped at 100."""
    protective = F.lit(0)
    for c in presets.PROTECTIVE_SERVICES:
        protective = protective + _is(c, "Yes").cast("int")
    payment = (F.when(_automatic_payment(), F.lit(10.0))
               .when(_is("PaymentMethod", "Mailed check"), F.lit(6.0))
               .otherwise(F.lit(3.0)))
    raw = (tenure_fraction() * 30.0
           + _points("Contract", presets.HEALTH_CONTRACT_POINTS)
           + (sc.cast("double") / 9.0) * 20.0
           + (protective.cast("double") / 4.0) * 15.0
           + payment)
    return round_like_python(_clamp(raw, None, 100.0), 1)


def retention_score(sc: Column, q75: Column) -> Column:
    """Base 50 adjusted by contract, tenure, services, support, payment, price and early tenure; 0..100."""
    def plus_if(cond: Column, pts: float) -> Column:
        return F.when(cond, F.lit(pts)).otherwise(F.lit(0.0))

    t = F.col("tenure")
    raw = (F.lit(50.0)
           + F.when(_is("Contract", "Two year"), F.lit(20.0)).when(_is("Contract", "One year"), F.lit(10.0))
           .otherwise(F.lit(0.0))
           + tenure_fraction() * 15.0
           + (sc.cast("double") / 9.0) * 10.0
           + plus_if(_is("OnlineSecurity", "Yes"), 3.0)
           + plus_if(_is("TechSupport", "Yes"), 3.0)
           + plus_if(_automatic_payment(), 4.0)
           - plus_if(_is("Contract", "Month-to-month"), 10.0)
           - plus_if(_is("PaymentMethod", "Electronic check"), 5.0)
           - plus_if(F.coalesce(F.col("MonthlyCharges") > q75, F.lit(False)), 3.0)
           - plus_if(F.coalesce(t <= 6, F.lit(False)), 8.0)
           - plus_if(_is("InternetService", "Fiber optic") & (sc < 4), 5.0))
    # A NULL charge cannot be compared with q75: the score is then unknown.
    raw = F.when(F.col("MonthlyCharges").isNull(), F.lit(None).cast("double")).otherwise(raw)
    return round_like_python(_clamp(raw, 0.0, 100.0), 1)


def risk_category(score: Column) -> Column:
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(score >= 65, F.lit("Low Risk"))
            .when(score >= 40, F.lit("Medium Risk"))
            .otherwise(F.lit("High Risk")))


def expected_remaining_tenure(score: Column) -> Column:
    """max(round(36 * score / 50), 1), ties to even."""
    return F.when(score.isNotNull(), F.greatest(F.rint(F.lit(36.0) * (score / 50.0)), F.lit(1.0)).cast("int"))


def clv_estimate(ert: Column) -> Column:
    return round_half_even(F.col("MonthlyCharges") * (F.col("tenure") + ert).cast("double"), 2)


def add_features(cleaned: DataFrame) -> DataFrame:
    """The cleaned table followed by the twelve derived feature columns, in order."""
    q = monthly_charge_quartiles(cleaned)
    mc = F.col("MonthlyCharges")
    step1 = cleaned.withColumns({
        "TenureBucket": tenure_bucket(F.col("tenure")),
        "SpendingCategory": spending_category(mc, q),
        "AvgMonthlySpend": avg_monthly_spend(),
        "ServiceCount": service_count(),
    })
    sc = F.col("ServiceCount")
    step2 = step1.withColumns({
        "EngagementScore": engagement_score(sc),
        "CustomerHealthIndex": health_index(sc),
        "RetentionScore": retention_score(sc, q[2]),
    })
    step3 = step2.withColumns({
        "RiskCategory": risk_category(F.col("RetentionScore")),
        "RevenueSegment": revenue_segment(mc),
        "LoyaltySegment": loyalty_segment(F.col("tenure")),
        "ExpectedRemainingTenure": expected_remaining_tenure(F.col("RetentionScore")),
    })
    step4 = step3.withColumn("CLV_Estimate", clv_estimate(F.col("ExpectedRemainingTenure")))
    return step4.select(*presets.SUBSCRIBER_COLUMNS, *presets.FEATURE_COLUMNS)
