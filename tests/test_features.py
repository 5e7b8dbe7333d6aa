from pyspark.sql import functions as F

from churnscope.operators.cleaning import clean_subscribers
from churnscope.operators.features import add_features
from churnscope.functions.columns import round_like_python, round_half_even
from helpers import BOUNDARY_ROWS, extract

EXPECTED = {
    "TenureBucket": ["0-6 months", "0-6 months", "13-24 months", "25-48 months", "49-72 months"],
    "SpendingCategory": ["Low", "Medium", "High", "Low", "Premium"],
    "AvgMonthlySpend": [0.0, 85.0, 99.44, 54.17, 115.0],
    "ServiceCount": [2, 2, 9, 3, 9],
    "EngagementScore": [28.9, 21.0, 61.2, 60.0, 100.0],
    "CustomerHealthIndex": [35.4, 14.9, 66.5, 62.2, 100.0],
    "RetentionScore": [64.2, 25.5, 79.8, 83.3, 100.0],
    "RiskCategory": ["Medium Risk", "High Risk", "Low Risk", "Low Risk", "Low Risk"],
    "RevenueSegment": ["Low Revenue", "High Revenue", "Premium Revenue", "Medium Revenue", "Premium Revenue"],
    "LoyaltySegment": ["New", "New", "Growing", "Loyal", "Champion"],
    "ExpectedRemainingTenure": [46, 18, 57, 60, 72],
    "CLV_Estimate": [1380.0, 2040.0, 7500.0, 5940.0, 16560.0],
}


def test_boundary_rows_get_expected_features(spark):
    featured = add_features(clean_subscribers(extract(spark, BOUNDARY_ROWS)))
    rows = {r["customerID"]: r for r in featured.collect()}
    for col, values in EXPECTED.items():
        got = [rows[k][col] for k in "ABCDE"]
        assert got == values, col


def test_featured_columns_in_order(spark):
    featured = add_features(clean_subscribers(extract(spark, BOUNDARY_ROWS)))
    assert featured.columns[21:] == ["TenureBucket", "SpendingCategory", "AvgMonthlySpend", "ServiceCount",
                                     "EngagementScore", "CustomerHealthIndex", "RetentionScore", "RiskCategory",
                                     "RevenueSegment", "LoyaltySegment", "ExpectedRemainingTenure", "CLV_Estimate"]


def test_scores_stay_in_range_and_nulls_propagate(spark):
    rows = BOUNDARY_ROWS + [dict(customerID="N", tenure=None), dict(customerID="M", MonthlyCharges=float("nan")),
                            dict(customerID="X", tenure=999, Contract="Weekly", PaymentMethod=None)]
    featured = add_features(clean_subscribers(extract(spark, rows)))
    got = {r["customerID"]: r for r in featured.collect()}
    assert got["N"]["EngagementScore"] is None and got["N"]["TenureBucket"] is None
    assert got["N"]["ExpectedRemainingTenure"] is None
    assert got["M"]["SpendingCategory"] is None and got["M"]["RetentionScore"] is None
    assert got["X"]["TenureBucket"] == "49-72 months"
    for r in got.values():
        for c in ("EngagementScore", "CustomerHealthIndex", "RetentionScore"):
            assert r[c] is None or 0 <= r[c] <= 100


def test_rounding_rules(spark):
    df = spark.createDataFrame([(61.25,), (0.15,), (79.75,), (2.675,), (0.125,)], "x double")
    out = df.select(round_like_python(F.col("x"), 1).alias("p"), round_half_even(F.col("x"), 2).alias("e")).collect()
    assert [r["p"] for r in out] == [round(v, 1) for v in (61.25, 0.15, 79.75, 2.675, 0.125)]
    assert out[4]["e"] == 0.12
