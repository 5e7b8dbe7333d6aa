"""Modelling jobs: encode, split, train, cross-validate and evaluate the two churn classifiers.

Fitted models are kept per session and data folder, so the jobs that read a
model (scores, importances) share one fit.  Evaluation of saved scores reads
the ``model_scores`` table.
"""

from __future__ import annotations

import json
import os
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import presets
from churnscope.functions.columns import round_half_even
from churnscope.operators import evaluation as E
from churnscope.operators import modeling as M
from churnscope.plans.context import folder_tag, output_dir, subscriber_data
from churnscope.sources.files import table_sink


def _encoded(spark, data_dir) -> DataFrame:
    ctx = subscriber_data(spark, data_dir)
    return ctx.memo("encoded", lambda: M.encode_features(ctx.featured()).persist(StorageLevel.MEMORY_AND_DISK))


def _split(spark, data_dir) -> DataFrame:
    ctx = subscriber_data(spark, data_dir)
    return ctx.memo("split", lambda: M.stratified_split(_encoded(spark, data_dir))
                    .persist(StorageLevel.MEMORY_AND_DISK))


def _model(spark, data_dir, name) -> M.FittedModel:
    ctx = subscriber_data(spark, data_dir)
    fit = M.fit_logistic_regression if name == "logistic_regression" else M.fit_random_forest
    return ctx.memo(f"model:{name}", lambda: fit(_split(spark, data_dir).filter(F.col("split") == "train")))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """23-value numeric feature vector and churn label per subscriber."""
    return _encoded(spark, data_dir)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 train/test split that keeps each class's share."""
    return _split(spark, data_dir).select("customerID", "split")


def _test_scores(spark, data_dir, name) -> DataFrame:
    test = _split(spark, data_dir).filter(F.col("split") == "test")
    return _model(spark, data_dir, name).predict(test).select("customerID", "probability", "prediction")


def logistic_regression_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted L2 logistic regression trained on the train side; test-side scores."""
    return _test_scores(spark, data_dir, "logistic_regression")


def random_forest_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted 100-tree random forest trained on the train side; test-side scores."""
    return _test_scores(spark, data_dir, "random_forest")


def _saved_test_scores(spark, data_dir) -> DataFrame:
    return subscriber_data(spark, data_dir).model_scores().filter(F.col("split") == "test")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts per model on the saved test-side scores."""
    return E.confusion_matrix(_saved_test_scores(spark, data_dir), ["model"])


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the churn class per model."""
    return E.classification_metrics(E.confusion_matrix(_saved_test_scores(spark, data_dir), ["model"]), ["model"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per model, in percent."""
    auc = E.exact_auc(_saved_test_scores(spark, data_dir), ["model"])
    return auc.select("model", round_half_even(F.lit(100.0) * F.col("auc")).alias("auc"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' test metrics side by side and the better one by AUC."""
    return E.model_comparison(classification_metrics(spark, data_dir), roc_auc(spark, data_dir))


def _forest_test(spark, data_dir) -> DataFrame:
    return _saved_test_scores(spark, data_dir).filter(F.col("model") == "random_forest")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the forest's test scores at 50 even thresholds."""
    return E.roc_curve(_forest_test(spark, data_dir))


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of the forest's test probabilities per true class."""
    return E.probability_histogram(_forest_test(spark, data_dir))


def cross_validated_auc(spark: SparkSession, data_dir: str, k: int = presets.CV_FOLDS) -> DataFrame:
    """Five-fold stratified cross-validated AUC of both models over the whole table.

    Each fold refits scaling, class weights and the model on the other folds
    and scores the held-out fold; the fold's exact AUC is one aggregate, so
    only k x 2 numbers leave the executors.
    """
    ctx = subscriber_data(spark, data_dir)
    folds = ctx.memo("folds", lambda: M.assign_folds(_encoded(spark, data_dir), k)
                     .persist(StorageLevel.MEMORY_AND_DISK))

    def fold_auc(work) -> tuple[str, int, float]:
        fit, fold = work
        fm = fit(folds.filter(F.col("fold") != fold))
        held = fm.predict(folds.filter(F.col("fold") == fold))
        return fm.name, fold, E.exact_auc(held.withColumn("_one", F.lit(1)), ["_one"]).first()["auc"]

    # Two fits at a time: the short passes of one leave cores to the other.
    fits = [(fit, fold) for fold in range(k) for fit in (M.fit_logistic_regression, M.fit_random_forest)]
    with ThreadPool(2) as pool:
        results = pool.map(inheritable_thread_target(spark)(fold_auc), fits, chunksize=1)
    per_fold = spark.createDataFrame(results, "model string, fold int, auc double")
    return per_fold.groupBy("model").agg(round_half_even(F.lit(100.0) * F.avg("auc")).alias("cv_auc_mean"),
                                         round_half_even(F.lit(100.0) * F.stddev_pop("auc")).alias("cv_auc_std"))


def coefficient_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 standardised coefficients of the logistic model."""
    return M.coefficient_importance(_model(spark, data_dir, "logistic_regression"), spark)


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 impurity importances of the forest."""
    return M.forest_importance(_model(spark, data_dir, "random_forest"), spark)


def score_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every subscriber under both trained models."""
    enc = _encoded(spark, data_dir)
    parts = []
    for name in ("logistic_regression", "random_forest"):
        fm = _model(spark, data_dir, name)
        parts.append(fm.predict(enc).select("customerID", F.lit(name).alias("model"), "probability", "prediction"))
    return parts[0].unionByName(parts[1])


def churn_model_training(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole modelling job: encode, split, fit, cross-validate, score, evaluate and write models and results.

    Writes each fitted model with MLlib's writer and each result table as
    Parquet under the output folder; returns one row per written artifact.
    """
    out_dir = out_dir or output_dir(spark, os.path.join("models", folder_tag(spark, data_dir)))
    written = []
    for name in ("logistic_regression", "random_forest"):
        fm = _model(spark, data_dir, name)
        path = os.path.join(out_dir, name)
        fm.save(path)
        params = {"means": fm.means, "stds": fm.stds, "features": presets.MODEL_FEATURES}
        spark.createDataFrame([(json.dumps(params),)], "params string").write.mode("overwrite") \
            .text(os.path.join(out_dir, f"{name}_preprocessing"))
        written.append((name, "model", path, None))
    scored_test = []
    for name in ("logistic_regression", "random_forest"):
        test = _split(spark, data_dir).filter(F.col("split") == "test")
        scored_test.append(_model(spark, data_dir, name).predict(test)
                           .select(F.lit(name).alias("model"), "customerID", "label", "prediction", "probability"))
    # Read back, so that the results below don't score the test side again.
    scores = spark.read.parquet(table_sink(scored_test[0].unionByName(scored_test[1]), os.path.join(out_dir, "test_scores")))
    written.append(("test_scores", "table", os.path.join(out_dir, "test_scores"), scores.count()))
    cm = E.confusion_matrix(scores, ["model"])
    metrics = E.classification_metrics(cm, ["model"])
    auc = E.exact_auc(scores, ["model"]).select("model", round_half_even(F.lit(100.0) * F.col("auc")).alias("auc"))
    results = {
        "split": stratified_split(spark, data_dir),
        "confusion_matrix": cm,
        "classification_metrics": metrics,
        "model_comparison": E.model_comparison(metrics, auc),
        "roc_curve": E.roc_curve(scores.filter(F.col("model") == "random_forest")),
        "probability_histogram": E.probability_histogram(scores.filter(F.col("model") == "random_forest")),
        "cross_validated_auc": cross_validated_auc(spark, data_dir),
        "coefficient_importance": coefficient_importance(spark, data_dir),
        "forest_importance": forest_importance(spark, data_dir),
    }
    for name, df in results.items():
        path = os.path.join(out_dir, name)
        table_sink(df, path)
        written.append((name, "table", path, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "artifact string, kind string, path string, rows long")
