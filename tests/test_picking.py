import pytest
from pyspark.sql import functions as F

from churnscope.operators.picking import pick_rows


@pytest.fixture
def rows(spark):
    return spark.createDataFrame([("a", 2, "x", 1.0), ("a", 1, "y", 2.0), ("a", 1, "z", 3.0), (None, 5, "n", 4.0), (None, None, None, 5.0)],
                                 "k string, o int, v string, w double")


def test_first_and_last_row_with_ties_and_nulls(rows):
    first = {r["k"]: tuple(r)[1:] for r in pick_rows(rows, ["k"], ["o"]).collect()}
    assert first == {"a": (1, "y", 2.0), None: (None, None, 5.0)}
    last = {r["k"]: tuple(r)[1:] for r in pick_rows(rows, ["k"], ["o"], last=True, also={"n": F.count(F.lit(1))}).collect()}
    assert last == {"a": (2, "x", 1.0, 3), None: (5, "n", 4.0, 2)}


def test_whole_rows_are_shuffled_before_they_are_sorted(rows):
    plan = pick_rows(rows, ["k"], ["o"])._jdf.queryExecution().executedPlan().toString()
    before_shuffle = [line for k, line in enumerate(plan.splitlines()) if "partial_min(struct(v" in line]
    assert len(before_shuffle) == 1 and "SortMergeJoin" in plan.split("partial_min(struct(v")[1].split("Exchange")[0]
