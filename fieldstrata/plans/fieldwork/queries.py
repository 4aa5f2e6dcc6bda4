"""Queries over field submissions: segment assignment, data quality and enumerator performance."""

from pyspark.sql import DataFrame, SparkSession

from fieldstrata.jobs.scoring import write_scored_submissions
from fieldstrata.operators import fieldwork
from fieldstrata.operators.changes import SUBMISSION_KEY
from fieldstrata.operators.configuration import Configuration
from fieldstrata.operators.routing import REPORT_THRESHOLD, route_respondents
from fieldstrata.operators.skip_logic import find_unanswered_required
from fieldstrata.plans.inputs import (
    load_current_forest,
    load_live_submissions,
    load_routed_respondents,
)
from fieldstrata.sources.files import work_folder
from fieldstrata.sources.store import TableStore
from fieldstrata.sources.tables import read_table
from fieldstrata.variables import LOCATION

CELLS_PER_DEGREE = 4
BACKCHECK_SAMPLING_INTERVAL = 20


def type_synced_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a segment to every live submission, store the results by form and return them."""
    change_log = read_table(spark, data_dir, "submissions")
    store = TableStore(spark, work_folder(spark, "typing"))
    write_scored_submissions(
        change_log, load_current_forest(spark, data_dir), store, REPORT_THRESHOLD
    )
    return store.read("typed")


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submissions that left a relevant, required question unanswered."""
    forest = load_current_forest(spark, data_dir)
    config = Configuration.read(spark, data_dir)
    incomplete = find_unanswered_required(
        load_live_submissions(spark, data_dir), forest, config
    )
    return incomplete.select(
        *SUBMISSION_KEY,
        "created_by",
        "tree",
        "node_id",
        "variable",
        "question_type",
        "problem"
    )


def enumerator_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quality scorecard per form and enumerator."""
    change_log = read_table(spark, data_dir, "submissions")
    return fieldwork.build_enumerator_scorecard(
        change_log, load_current_forest(spark, data_dir), REPORT_THRESHOLD
    )


def segment_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live submissions by segment and quarter-degree grid cell."""
    routed = route_respondents(
        load_live_submissions(spark, data_dir),
        load_current_forest(spark, data_dir),
        LOCATION,
    )
    return fieldwork.count_segments_by_grid_cell(routed, CELLS_PER_DEGREE)


def field_segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly segment distribution of field submissions with that of the form's survey."""
    forest = load_current_forest(spark, data_dir)
    routed_submissions = route_respondents(
        load_live_submissions(spark, data_dir), forest, LOCATION
    )
    return fieldwork.compute_monthly_drift(
        routed_submissions, load_routed_respondents(spark, data_dir, forest)
    )


def correct_field_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate segment prevalence among live submissions, corrected for misclassification on the labelled survey."""
    forest = load_current_forest(spark, data_dir)
    routed_submissions = route_respondents(
        load_live_submissions(spark, data_dir), forest, LOCATION
    )
    return fieldwork.estimate_corrected_prevalence(
        routed_submissions, load_routed_respondents(spark, data_dir, forest)
    )


def backcheck_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 5% random sample of each enumerator's submissions for supervisors to re-interview."""
    submissions = load_live_submissions(spark, data_dir).select(
        *SUBMISSION_KEY, "created_by", "updated_at"
    )
    return fieldwork.draw_stratified_sample(
        submissions,
        BACKCHECK_SAMPLING_INTERVAL,
        fieldwork.ENUMERATOR_KEY,
        SUBMISSION_KEY,
    )
