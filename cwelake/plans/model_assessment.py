"""Assessment reports over saved held-out predictions (``model_scores``).

Each function takes ``(spark, tables_dir)`` and returns one report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cwelake.operators import metrics as mt
from cwelake.session import run_dir
from cwelake.sources.tables import read_table


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_scores")


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of each model's vulnerable predictions on test rows."""
    return mt.binary_metrics(_scores(spark, tables_dir))


def agreement_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohen's kappa and Matthews correlation per model on test rows."""
    return mt.agreement_metrics(_scores(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True against predicted label counts per model, every label pair present."""
    return mt.confusion_matrix(_scores(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted averages."""
    return mt.classification_report(mt.confusion_matrix(_scores(spark, tables_dir)))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """False and true positive rates per distinct score threshold, per model."""
    return mt.roc_curve(_scores(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary and support-weighted one-vs-rest AUC per model."""
    return mt.roc_auc(_scores(spark, tables_dir))


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall per distinct score threshold, per model."""
    return mt.pr_curve(_scores(spark, tables_dir))


def cross_validate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population std of F1 and accuracy across CV folds, per model."""
    return mt.cross_validate_scores(_scores(spark, tables_dir))


def model_leaderboard(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Seven test metrics per model ranked by F1, written as a CSV report with a header."""
    out = output_dir or run_dir(spark, "model_leaderboard")
    board = mt.model_leaderboard(_scores(spark, tables_dir))
    board.coalesce(1).write.mode("errorifexists").option("header", True).csv(f"{out}/leaderboard_csv")
    return spark.read.schema(board.schema).option("header", True).csv(f"{out}/leaderboard_csv")


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model AUC from binned score counts, for score tables too large to sort."""
    return mt.approx_roc_auc(_scores(spark, tables_dir))


def risk_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk band of each model's vulnerable probability under the two scanner cut-point presets."""
    return mt.risk_bands(_scores(spark, tables_dir))


def choose_alert_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From which probability each model should report code, compared with reporting from 0.7."""
    return mt.alert_thresholds(_scores(spark, tables_dir))
