"""Plan checks on the real tables: no Python evaluation, pruned scans, jobs run end to end."""

import math
import os

import pytest
from pyspark.sql import types as T
from churnscope.plans import analyses, cleaning, modeling, portfolio, state


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [portfolio.churn_by_contract, portfolio.distribution_stats, analyses.kaplan_meier,
                                 analyses.segment_profiles, analyses.cohort_summary, analyses.top_churn_drivers,
                                 cleaning.quality_report, modeling.roc_auc])
def test_no_python_evaluation(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark, data_root):
    df = cleaning.duplicate_keys(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<row_id:bigint,customerID:string>" in plan


def test_writing_jobs_and_report(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    assert cleaning.clean_subscribers(spark, d).count() == cleaning.featured_subscribers(spark, d).count()
    report = state.insights_report(spark, d)
    assert report.count() == 1 and "kpis" in report.columns
    reload = state.saved_report_reload(spark, d).first()
    assert reload["kpis"]["churn_pct"] > 0 and reload["segments"]
    s1 = state.latest_subscriber_state(spark, d).count()
    assert state.latest_subscriber_state(spark, d).count() == s1
    assert state.streamed_subscriber_state(spark, d).count() == s1


def test_missing_documents_and_fields_have_defaults(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "kpis"))
    with open(os.path.join(scratch_dir, "kpis", "part.json"), "w") as f:
        f.write('{"churn_pct": 12.5}')
    schemas = {"kpis": "churn_pct double, monthly_churn_pct double", "arpu": "all double, note string", "segments": "segment string, size long"}
    report = state.read_saved_report(spark, scratch_dir, {k: T.StructType.fromDDL(v) for k, v in schemas.items()}).first().asDict(recursive=True)
    assert report == {"kpis": {"churn_pct": 12.5, "monthly_churn_pct": 0.0}, "arpu": {"all": 0.0, "note": None}, "segments": []}


def test_a_job_reads_only_its_columns_of_the_written_table(spark, data_root):
    plan = _plan(portfolio.churn_by_contract(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<tenure:int,Contract:string,MonthlyCharges:double,Churn:string>" in plan


def test_analysis_run_resumes(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.001")
    first = {r["step"]: r["status"] for r in state.analysis_run(spark, d, scratch_dir, include_models=False).collect()}
    assert set(first.values()) == {"ran"}
    again = {r["step"]: r["status"] for r in state.analysis_run(spark, d, scratch_dir, include_models=False).collect()}
    assert set(again.values()) == {"skipped"}


def _same_value(a, b):
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same_value(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same_value(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_sections_are_planned_one_by_one(spark, scratch_dir, monkeypatch):
    planned = []

    def job(name):
        def rows(spark, _):
            assert all(os.path.exists(os.path.join(scratch_dir, "state", earlier, "_SUCCESS")) for earlier in planned)
            planned.append(name)
            return spark.range(2).selectExpr("id as size")
        return rows

    monkeypatch.setattr(state, "input_state", lambda *_: "state")
    monkeypatch.setattr(state, "REPORT_SECTIONS", {"cohorts": job("cohorts"), "segments": job("segments")})
    report = state.saved_report_reload(spark, "", scratch_dir).first().asDict(recursive=True)
    assert report == {"cohorts": [{"size": 0}, {"size": 1}], "segments": [{"size": 0}, {"size": 1}]} and planned == ["cohorts", "segments"]
