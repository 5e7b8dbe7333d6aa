"""Reading exports that arrive as CSV files."""

import os

import pytest

from churnscope.plans.cleaning import import_csv_export


def test_columns_by_name_and_file_order(spark, scratch_dir):
    for name, text in {"b.csv": "tenure,customerID,extra\n5,K,1\n7,L,1\n", "a.csv": "customerID,tenure\nK,3\nK,4\n", "c.csv": ""}.items():
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write(text)
    out = scratch_dir + "-out"
    assert sorted((r.customerID, r.tenure, r.TotalCharges) for r in import_csv_export(spark, scratch_dir, out).collect()) == [("K", 3, 0.0), ("L", 7, 0.0)]
    run = spark.read.parquet(out + "/import_run").first()
    assert (run["rows"], run["columns"]) == (4, 3)
    assert {r["status"] for r in spark.read.parquet(out + "/schema_check").collect()} and spark.read.parquet(out + "/schema_check").count() == 20
