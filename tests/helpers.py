"""Builders of small subscriber exports for tests."""

import datetime as dt

from pyspark.sql import types as T

from churnscope import presets

EXTRACT_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, {"SeniorCitizen": T.IntegerType(), "tenure": T.IntegerType(),
                         "MonthlyCharges": T.DoubleType()}.get(c, T.StringType()))
       for c in presets.SUBSCRIBER_COLUMNS]
    + [T.StructField("extracted_at", T.TimestampType())]
)

BASE = {
    "customerID": "K", "gender": "Female", "SeniorCitizen": 0, "Partner": "No", "Dependents": "No", "tenure": 12,
    "PhoneService": "Yes", "MultipleLines": "No", "InternetService": "DSL", "OnlineSecurity": "No",
    "OnlineBackup": "No", "DeviceProtection": "No", "TechSupport": "No", "StreamingTV": "No",
    "StreamingMovies": "No", "Contract": "Month-to-month", "PaperlessBilling": "No",
    "PaymentMethod": "Mailed check", "MonthlyCharges": 50.0, "TotalCharges": "600", "Churn": "No",
}


def extract(spark, records):
    """A raw export from dicts overriding BASE; row_id is the position, extracted_at rises with it."""
    rows = []
    t0 = dt.datetime(2026, 1, 1)
    for i, rec in enumerate(records, start=1):
        r = dict(BASE, **rec)
        ts = rec.get("extracted_at", t0 + dt.timedelta(hours=i))
        rows.append(tuple([rec.get("row_id", i)] + [r[c] for c in presets.SUBSCRIBER_COLUMNS] + [ts]))
    return spark.createDataFrame(rows, EXTRACT_SCHEMA)


# The five boundary subscribers used to pin down every derived feature (made-up values).
BOUNDARY_ROWS = [
    dict(customerID="A", gender="Female", SeniorCitizen=0, Partner="No", Dependents="No", tenure=0, PhoneService="Yes",
         MultipleLines="No", InternetService="DSL", OnlineSecurity="No", OnlineBackup="No", DeviceProtection="No",
         TechSupport="No", StreamingTV="No", StreamingMovies="No", Contract="Two year", PaperlessBilling="No",
         PaymentMethod="Mailed check", MonthlyCharges=30.0, TotalCharges=" ", Churn="No"),
    dict(customerID="B", gender="Male", SeniorCitizen=1, Partner="No", Dependents="No", tenure=6, PhoneService="Yes",
         MultipleLines="No", InternetService="Fiber optic", OnlineSecurity="No", OnlineBackup="No",
         DeviceProtection="No", TechSupport="No", StreamingTV="No", StreamingMovies="No", Contract="Month-to-month",
         PaperlessBilling="Yes", PaymentMethod="Electronic check", MonthlyCharges=85.0, TotalCharges="510.00",
         Churn="Yes"),
    dict(customerID="C", gender="Female", SeniorCitizen=0, Partner="Yes", Dependents="Yes", tenure=18,
         PhoneService="Yes", MultipleLines="Yes", InternetService="Fiber optic", OnlineSecurity="Yes",
         OnlineBackup="Yes", DeviceProtection="Yes", TechSupport="Yes", StreamingTV="Yes", StreamingMovies="Yes",
         Contract="One year", PaperlessBilling="No", PaymentMethod="Mailed check", MonthlyCharges=100.0,
         TotalCharges="1790.00", Churn="No"),
    dict(customerID="D", gender="Male", SeniorCitizen=0, Partner="Yes", Dependents="No", tenure=48, PhoneService="No",
         MultipleLines="No phone service", InternetService="DSL", OnlineSecurity="Yes", OnlineBackup="No",
         DeviceProtection="No", TechSupport="Yes", StreamingTV="No", StreamingMovies="No", Contract="One year",
         PaperlessBilling="Yes", PaymentMethod="Bank transfer (automatic)", MonthlyCharges=55.0,
         TotalCharges="2600.00", Churn="Yes"),
    dict(customerID="E", gender="Female", SeniorCitizen=0, Partner="Yes", Dependents="Yes", tenure=72,
         PhoneService="Yes", MultipleLines="Yes", InternetService="Fiber optic", OnlineSecurity="Yes",
         OnlineBackup="Yes", DeviceProtection="Yes", TechSupport="Yes", StreamingTV="Yes", StreamingMovies="Yes",
         Contract="Two year", PaperlessBilling="Yes", PaymentMethod="Credit card (automatic)", MonthlyCharges=115.0,
         TotalCharges="8280.00", Churn="No"),
]
