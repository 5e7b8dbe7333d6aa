"""Column names, allowed values and thresholds of the telecom subscriber domain.

These are data, not code: every operator takes them as defaults and accepts
other values, so the engine can be pointed at another subscriber schema.
"""

from __future__ import annotations

# The 21 subscriber columns of the billing export, in export order.
SUBSCRIBER_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
]

# Export metadata: neither missing nor extra in a schema check.
EXPORT_METADATA_COLUMNS = ["row_id", "extracted_at"]

KEY = "customerID"
ORDER_COLUMN = "row_id"

ADDON_SERVICES = [
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
    "StreamingTV", "StreamingMovies",
]
PROTECTIVE_SERVICES = ["OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport"]

# Allowed values per categorical column of the cleaned table.
YES_NO = ["Yes", "No"]
ADDON_VALUES = ["Yes", "No", "No internet service"]
ALLOWED_VALUES = {
    "gender": ["Male", "Female"],
    "SeniorCitizen": YES_NO,
    "Partner": YES_NO,
    "Dependents": YES_NO,
    "PhoneService": YES_NO,
    "MultipleLines": ["Yes", "No", "No phone service"],
    "InternetService": ["DSL", "Fiber optic", "No"],
    "OnlineSecurity": ADDON_VALUES,
    "OnlineBackup": ADDON_VALUES,
    "DeviceProtection": ADDON_VALUES,
    "TechSupport": ADDON_VALUES,
    "StreamingTV": ADDON_VALUES,
    "StreamingMovies": ADDON_VALUES,
    "Contract": ["Month-to-month", "One year", "Two year"],
    "PaperlessBilling": YES_NO,
    "Churn": YES_NO,
}

# The 16 categorical churn factors: string columns except the key and Churn.
CATEGORICAL_FACTORS = [
    "gender", "SeniorCitizen", "Partner", "Dependents", "PhoneService",
    "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
    "Contract", "PaperlessBilling", "PaymentMethod",
]

# The 10 numeric churn factors.
NUMERIC_FACTORS = [
    "tenure", "MonthlyCharges", "TotalCharges", "AvgMonthlySpend", "ServiceCount",
    "EngagementScore", "CustomerHealthIndex", "RetentionScore",
    "ExpectedRemainingTenure", "CLV_Estimate",
]

# The 12 derived feature columns, in the order they follow the cleaned columns.
FEATURE_COLUMNS = [
    "TenureBucket", "SpendingCategory", "AvgMonthlySpend", "ServiceCount",
    "EngagementScore", "CustomerHealthIndex", "RetentionScore", "RiskCategory",
    "RevenueSegment", "LoyaltySegment", "ExpectedRemainingTenure", "CLV_Estimate",
]

# The 23 model features, in vector order.
MODEL_FEATURES = (
    ["tenure", "MonthlyCharges", "TotalCharges"]
    + CATEGORICAL_FACTORS
    + ["ServiceCount", "EngagementScore", "CustomerHealthIndex", "RetentionScore"]
)

# Band edges and labels: (upper bound inclusive, label); the last label takes the rest.
TENURE_BUCKETS = [(6, "0-6 months"), (12, "7-12 months"), (24, "13-24 months"),
                  (48, "25-48 months"), (None, "49-72 months")]
LOYALTY_SEGMENTS = [(6, "New"), (18, "Growing"), (48, "Loyal"), (None, "Champion")]
REVENUE_SEGMENTS = [(30, "Low Revenue"), (55, "Medium Revenue"), (85, "High Revenue"),
                    (None, "Premium Revenue")]

# Fixed charge bands for the churn breakdowns: lo < x <= hi, the first band also holds lo.
MONTHLY_CHARGE_EDGES = [0, 30, 50, 70, 90, 120]
TOTAL_CHARGE_EDGES = [0, 500, 1500, 3000, 5000, 9000]

# Scorecard points.
ENGAGEMENT_CONTRACT_POINTS = {"Month-to-month": 5, "One year": 15, "Two year": 20}
HEALTH_CONTRACT_POINTS = {"Month-to-month": 5, "One year": 18, "Two year": 25}
MAX_TENURE_MONTHS = 72

# As-of date from which signup months are derived (as of the export end).
COHORT_AS_OF = "2026-06-01"
COHORT_MARKS = [0, 3, 6, 12, 18, 24, 36, 48, 60, 72]
COHORT_MIN_SIZE = 5

CLV_MARGIN = 0.70
FORECAST_HORIZONS = [(1, "30_days"), (3, "90_days"), (6, "180_days"), (12, "365_days")]

SEED = 42
TEST_SHARE = 0.2
CV_FOLDS = 5
