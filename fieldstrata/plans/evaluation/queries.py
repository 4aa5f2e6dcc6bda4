"""Queries that evaluate current and previous trees against the ground-truth segments from the full surveys."""

from pyspark.sql import DataFrame, SparkSession

from fieldstrata.operators import evaluation
from fieldstrata.operators.forest import Forest
from fieldstrata.operators.versions import (
    IS_USABLE_SQL,
    build_dataset_versions,
    get_latest_versions,
)
from fieldstrata.plans.inputs import load_current_forest, load_routed_respondents
from fieldstrata.session import run_concurrently
from fieldstrata.sources.tables import read_table

THRESHOLDS = (0, 40, 50, 57, 60, 70, 80, 90, 100)


def low_confidence_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of flagged assignments and the accuracy of the rest at each confidence threshold."""
    forest = load_current_forest(spark, data_dir)
    return evaluation.threshold_sweep(
        load_routed_respondents(spark, data_dir, forest), forest, THRESHOLDS
    )


def segment_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of predicted versus actual segments, with recall and precision."""
    return evaluation.confusion_matrix(load_routed_respondents(spark, data_dir))


def rank_question_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each form's questions by how many segment assignments would change without them."""
    forest = load_current_forest(spark, data_dir)
    return evaluation.question_importance(
        load_routed_respondents(spark, data_dir, forest), forest
    )


def backtest_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage, accuracy and interview length of every usable version on the form's full survey."""
    all_versions = Forest.of_versions(
        build_dataset_versions(read_table(spark, data_dir, "dataset_files"))
    )
    return evaluation.backtest(read_table(spark, data_dir, "respondents"), all_versions)


def model_version_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how respondents migrate between segments from each form's previous trees to its current ones."""
    versions = build_dataset_versions(read_table(spark, data_dir, "dataset_files"))
    previous_forest, current_forest = run_concurrently(
        spark,
        lambda: Forest.of_versions(
            get_latest_versions(versions.filter(f"{IS_USABLE_SQL} AND NOT is_latest"))
        ),
        lambda: Forest.of_versions(versions.filter("is_latest")),
    )
    return evaluation.compute_segment_migration(
        read_table(spark, data_dir, "respondents"), previous_forest, current_forest
    )
