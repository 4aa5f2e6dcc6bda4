"""Reports on survey respondents routed through the current decision trees."""

from pyspark.sql import DataFrame, SparkSession

from fieldstrata.operators import segments
from fieldstrata.operators.routing import REPORT_THRESHOLD, segment_or_unassigned
from fieldstrata.plans.inputs import load_current_forest, load_routed_respondents
from fieldstrata.variables import CATEGORICAL_VARIABLES, NUMERIC_VARIABLES

PERCENTILES = (1, 25, 50, 75, 99)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents, dead ends and low-confidence assignments per form, stratum and segment."""
    summary = segments.summary(
        load_routed_respondents(spark, data_dir),
        ["form_id", "strata"],
        REPORT_THRESHOLD,
    )
    return summary.withColumnRenamed("n", "n_respondents")


def segment_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tree's classes with their leaves and respondents, including empty classes."""
    forest = load_current_forest(spark, data_dir)
    return segments.build_segment_catalog(
        load_routed_respondents(spark, data_dir, forest), forest
    )


def node_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents that traverse each edge of each tree, including unused edges."""
    forest = load_current_forest(spark, data_dir)
    return segments.compute_node_traffic(
        load_routed_respondents(spark, data_dir, forest), forest
    )


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's probability and expected respondent count at each final node."""
    forest = load_current_forest(spark, data_dir)
    return segments.compute_class_distribution(
        load_routed_respondents(spark, data_dir, forest), forest
    )


def weighted_segment_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weighted prevalence of each segment per district, with its standard error."""
    return segments.estimate_weighted_prevalence(
        load_routed_respondents(spark, data_dir), ["form_id", "district"]
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how over- or underrepresented each categorical answer is in each segment."""
    assigned_df = load_routed_respondents(spark, data_dir).filter("segment IS NOT NULL")
    return segments.compute_answer_profiles(
        assigned_df, "form_id", "segment", CATEGORICAL_VARIABLES
    )
