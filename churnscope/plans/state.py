"""Jobs that write: subscriber state, the dashboard extract, the nested report and the full analysis run."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.operators import reporting as R
from churnscope.plans import analyses, cleaning, modeling, portfolio
from churnscope.plans.context import folder_tag, input_state, output_dir, subscriber_data
from churnscope.sources import tables
from churnscope.sources.files import json_report_scan, json_report_sink, jsonl_sink, table_sink
from churnscope.streaming.state import StateTable, file_stream, mark_done, stream_into_state, table_exists


# Column order of the state table as published: key, provenance, then the export's columns.
STATE_COLUMNS = ["customerID", "row_id", "extracted_at", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
                 "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
                 "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling",
                 "PaymentMethod", "MonthlyCharges", "Churn", "TotalCharges"]


def latest_subscriber_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the export into the subscriber state table (latest record per key) and return the table.

    Loading the same export again leaves the table unchanged.
    """
    base = out_dir or output_dir(spark, os.path.join("subscriber_state", folder_tag(spark, data_dir)))
    table = StateTable(spark, os.path.join(base, "table"))
    table.upsert(tables.read_extract(spark, data_dir), input_state(spark, data_dir))
    return table.read().select(*STATE_COLUMNS)


def streamed_subscriber_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the export into a state table, checkpointed so restarts resume without loss or repeats."""
    base = out_dir or output_dir(spark, os.path.join("streamed_state", folder_tag(spark, data_dir)))
    table = StateTable(spark, os.path.join(base, "table"))
    extract_path = tables.table_path(data_dir, tables.EXTRACT)
    schema = tables.read_extract(spark, data_dir).schema
    stream_into_state(spark, file_stream(spark, extract_path, schema), table, os.path.join(base, "checkpoint"))
    return table.read().select("customerID", "row_id", "extracted_at")


def compact_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One compact record per subscriber with twelve short fields, written as JSON Lines."""
    f = subscriber_data(spark, data_dir).featured()
    senior = F.col("SeniorCitizen").isin("Yes", "1")
    out = f.select("customerID", F.col("gender").alias("g"), F.coalesce(senior, F.lit(False)).cast("int").alias("s"),
                   F.col("tenure").alias("t"), F.col("InternetService").alias("i"), F.col("Contract").alias("c"),
                   F.col("PaymentMethod").alias("p"), F.col("MonthlyCharges").alias("m"),
                   F.col("TotalCharges").alias("tc"), F.col("Churn").alias("ch"),
                   F.col("CustomerHealthIndex").alias("h"), F.col("RetentionScore").alias("r"),
                   F.col("CLV_Estimate").alias("clv"))
    path = out_dir or output_dir(spark, os.path.join("compact_extract", folder_tag(spark, data_dir)))
    jsonl_sink(out, path)
    return out


def _saved_importances(spark: SparkSession, data_dir: str, models_dir: str | None) -> DataFrame:
    """The forest's importances as the modelling job last wrote them; empty if it has not run."""
    models_dir = models_dir or output_dir(spark, os.path.join("models", folder_tag(spark, data_dir)))
    path = os.path.join(models_dir, "forest_importance")
    if table_exists(spark, os.path.join(path, "_SUCCESS")):
        return spark.read.parquet(path)
    return spark.createDataFrame([], "feature string, rank int, importance double, importance_pct double")


REPORT_SECTIONS = {
    "portfolio": portfolio.portfolio_summary,
    "kpis": portfolio.churn_kpis,
    "arpu": portfolio.arpu,
    "clv": portfolio.clv_kpis,
    "revenue_at_risk": portfolio.revenue_at_risk,
    "headline": analyses.headline_insights,
    "churn_by_contract": portfolio.churn_by_contract,
    "churn_by_payment": portfolio.churn_by_payment,
    "churn_by_internet": portfolio.churn_by_internet,
    "churn_by_gender": portfolio.churn_by_gender,
    "churn_by_senior": portfolio.churn_by_senior,
    "churn_by_monthly_charge_band": portfolio.churn_by_monthly_charge_band,
    "churn_by_total_charge_band": portfolio.churn_by_total_charge_band,
    "churn_by_tenure_bucket": portfolio.churn_by_tenure_bucket,
    "top_drivers": lambda spark, data_dir: analyses.top_churn_drivers(spark, data_dir).filter(F.col("in_top10")),
    "risk_patterns": analyses.risk_patterns,
    "service_impact": analyses.service_impact,
    "segments": analyses.segment_profiles,
    "survival": analyses.survival_checkpoints,
    "median_survival": analyses.median_survival,
    "segment_coverage": analyses.segment_coverage,
    "cohorts": analyses.cohort_summary,
    "cohort_heatmap": analyses.cohort_heatmap,
    "yearly_cohorts": analyses.yearly_cohorts,
    "cohort_insights": analyses.cohort_insights,
    "model_comparison": modeling.model_comparison,
    "roc_curve": modeling.roc_curve,
    "probability_histogram": modeling.probability_histogram,
    "forest_importance": None,  # as the modelling job wrote them
    "forecast": analyses.revenue_loss_forecast,
    "group_forecast": analyses.group_revenue_forecast,
    "campaigns": analyses.campaign_impact,
}


class ReportSections(Mapping):
    """Each section's rows by its name; a plan is made when it is asked for and not kept, so that the driver need not hold them all."""

    def __init__(self, spark: SparkSession, data_dir: str, models_dir: str | None = None):
        self._of = spark, data_dir, models_dir

    def __getitem__(self, name: str) -> DataFrame:
        job, (spark, data_dir, models_dir) = REPORT_SECTIONS[name], self._of
        return job(spark, data_dir) if job else _saved_importances(spark, data_dir, models_dir)

    def __iter__(self) -> Iterator[str]:
        return iter(REPORT_SECTIONS)

    def __len__(self) -> int:
        return len(REPORT_SECTIONS)


def _report_sections(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> Mapping[str, DataFrame]:
    return ReportSections(spark, data_dir, models_dir)


ONE_ROW_SECTIONS = {"portfolio", "kpis", "arpu", "clv", "revenue_at_risk", "headline"}


def insights_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, models_dir: str | None = None) -> DataFrame:
    """One nested record of counts, KPIs, breakdowns, drivers, segments, survival, cohorts, models,
    forecasts and campaigns, written as a JSON document.

    Each section is computed and written by itself, beside the document, so that the
    driver never holds one plan of them all.
    """
    path = out_dir or output_dir(spark, os.path.join("insights_report", folder_tag(spark, data_dir)))
    folder = os.path.join(f"{path.rstrip('/')}-sections", uuid.uuid4().hex)
    sections = {}
    for name, df in _report_sections(spark, data_dir, models_dir).items():
        sections[name] = spark.read.schema(df.schema).parquet(table_sink(df, os.path.join(folder, name)))
    report = R.nest(sections, ONE_ROW_SECTIONS)
    json_report_sink(report, path)
    # The written document, read back with the report's own schema: its sections are not computed again.
    return json_report_scan(spark, path, report.schema)


def read_saved_report(spark: SparkSession, folder: str, schemas: dict[str, T.StructType]) -> DataFrame:
    """The report from saved section documents, read with their schemas.

    A list section whose document is missing is empty.  In one-row sections, a
    missing document or field gives 0 for numbers and NULL for text.
    """
    sections = {name: json_report_scan(spark, os.path.join(folder, name), schema) for name, schema in schemas.items()}
    for name in ONE_ROW_SECTIONS & schemas.keys():
        values = [F.first(f.name) if isinstance(f.dataType, T.StringType) else F.coalesce(F.first(f.name), F.lit(0).cast(f.dataType))
                  for f in schemas[name]]
        sections[name] = sections[name].agg(*[v.alias(f.name) for v, f in zip(values, schemas[name])])
    return R.nest(sections, ONE_ROW_SECTIONS)


def saved_report_reload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save each report section that has no document for this state of the input, then assemble the report from the documents."""
    base = out_dir or output_dir(spark, os.path.join("report_documents", folder_tag(spark, data_dir)))
    base = os.path.join(base, input_state(spark, data_dir))
    schemas = {}
    for name, df in _report_sections(spark, data_dir).items():
        schemas[name] = df.schema
        path = os.path.join(base, name)
        if not table_exists(spark, os.path.join(path, "_SUCCESS")):
            json_report_sink(df, path)
    return read_saved_report(spark, base, schemas)


ANALYSIS_STEPS = [
    ("quality_report", cleaning.quality_report), ("quality_summary", cleaning.quality_summary),
    ("churn_distribution", portfolio.churn_distribution), ("churn_by_contract", portfolio.churn_by_contract),
    ("churn_by_payment", portfolio.churn_by_payment), ("churn_by_internet", portfolio.churn_by_internet),
    ("churn_by_gender", portfolio.churn_by_gender), ("churn_by_senior", portfolio.churn_by_senior),
    ("churn_by_monthly_charge_band", portfolio.churn_by_monthly_charge_band),
    ("churn_by_total_charge_band", portfolio.churn_by_total_charge_band),
    ("churn_by_tenure", portfolio.churn_by_tenure), ("churn_by_tenure_bucket", portfolio.churn_by_tenure_bucket),
    ("churn_by_risk", portfolio.churn_by_risk), ("churn_by_revenue_segment", portfolio.churn_by_revenue_segment),
    ("portfolio_summary", portfolio.portfolio_summary), ("churn_kpis", portfolio.churn_kpis),
    ("distribution_stats", portfolio.distribution_stats), ("score_histograms", portfolio.score_histograms),
    ("kaplan_meier", analyses.kaplan_meier), ("kaplan_meier_by_group", analyses.kaplan_meier_by_group),
    ("segment_profiles", analyses.segment_profiles), ("segment_overlap", analyses.segment_overlap),
    ("cohort_summary", analyses.cohort_summary), ("cohort_retention_matrix", analyses.cohort_retention_matrix),
    ("top_churn_drivers", analyses.top_churn_drivers), ("risk_patterns", analyses.risk_patterns),
    ("persona_profiles", analyses.persona_profiles), ("revenue_impact", analyses.revenue_impact),
    ("service_impact", analyses.service_impact), ("driver_summary", analyses.driver_summary),
]


def analysis_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 include_models: bool = True) -> DataFrame:
    """Run cleaning, features, every analysis and the models in order, resuming after a stop.

    Each step writes its result under the run folder and then a
    ``_STEP_DONE`` marker; a rerun skips steps that have their marker.  Each
    state of the input has a run folder of its own, so changed input runs anew.
    """
    base = out_dir or output_dir(spark, os.path.join("analysis_run", folder_tag(spark, data_dir)))
    base = os.path.join(base, input_state(spark, data_dir))
    log = []

    def step(name, run):
        path = os.path.join(base, name)
        marker = os.path.join(path, "_STEP_DONE")
        if table_exists(spark, marker):
            log.append((name, "skipped", path))
            return
        run(path)
        mark_done(spark, marker)
        log.append((name, "ran", path))

    step("cleaning", lambda p: cleaning.clean_subscribers(spark, data_dir, p))
    step("features", lambda p: cleaning.featured_subscribers(spark, data_dir, p))
    for name, job in ANALYSIS_STEPS:
        step(os.path.join("reports", name), lambda p, job=job: json_report_sink(job(spark, data_dir), p))
    if include_models:
        step("models", lambda p: modeling.churn_model_training(spark, data_dir, p).write.mode("overwrite")
             .parquet(os.path.join(p, "_artifacts")))
    step("insights_report", lambda p: insights_report(spark, data_dir, p, os.path.join(base, "models")))
    return spark.createDataFrame(log, "step string, status string, path string")
