"""Queries that assign a segment to each respondent."""

from pyspark.sql import DataFrame, SparkSession

from fieldstrata.jobs import scoring
from fieldstrata.operators import routing
from fieldstrata.operators.configuration import (
    Configuration,
    label_answers,
    label_segments,
)
from fieldstrata.operators.forest import Forest
from fieldstrata.operators.questionnaire import FormSettings
from fieldstrata.operators.routing import REPORT_THRESHOLD
from fieldstrata.operators.versions import build_dataset_versions, get_latest_versions
from fieldstrata.plans.inputs import (
    TOOL_VERSION,
    load_current_forest,
    load_routed_respondents,
)
from fieldstrata.sources.files import work_folder
from fieldstrata.sources.tables import read_table
from fieldstrata.variables import CATEGORICAL_VARIABLES

RESPONDENT_KEY = ("respondent_id", "form_id")
THRESHOLD_BY_RUN = {"2024-07-01_08-00-00": 0, "2024-07-02_08-00-00": REPORT_THRESHOLD}
LABEL_LANGUAGE = "fr"


def assign_segments_single_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route all respondents through their form's latest single tree, leaving dead ends unresolved."""
    single_tree_versions = build_dataset_versions(
        read_table(spark, data_dir, "dataset_files")
    ).filter("layout = 'single'")
    forest = Forest.of_versions(get_latest_versions(single_tree_versions))
    routed = routing.route_respondents(
        read_table(spark, data_dir, "respondents"), forest, settle_dead_ends=False
    )
    return routed.select(
        *RESPONDENT_KEY, "model_version", "node_id", "status", "segment", "confidence"
    )


def assign_segments_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route all respondents through the current tree for their form and stratum, leaving dead ends unresolved."""
    respondents = read_table(spark, data_dir, "respondents")
    routed = routing.route_respondents(
        respondents, load_current_forest(spark, data_dir), settle_dead_ends=False
    )
    return routed.select(
        *RESPONDENT_KEY, "tree", "node_id", "status", "segment", "confidence"
    )


def resolve_dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the respondents whose answer matches no branch, with that answer and their most probable segment."""
    dead_ends = routing.find_dead_ends(
        read_table(spark, data_dir, "respondents"), load_current_forest(spark, data_dir)
    )
    return dead_ends.select(
        *RESPONDENT_KEY,
        "tree",
        "node_id",
        "variable",
        "answer",
        "cause",
        "segment",
        "confidence",
    )


def spread_unfinished_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class probabilities for each respondent who does not reach a leaf."""
    probabilities = routing.compute_unfinished_probabilities(
        read_table(spark, data_dir, "respondents"), load_current_forest(spark, data_dir)
    )
    return probabilities.select(
        "respondent_id", "segment", "form_id", "tree", "probability", "n_leaves"
    )


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the French labels for each respondent's categorical answers and segment."""
    config = Configuration.read(spark, data_dir)
    labelled = label_answers(
        load_routed_respondents(spark, data_dir),
        config,
        CATEGORICAL_VARIABLES,
        LABEL_LANGUAGE,
    )
    return label_segments(labelled, config, LABEL_LANGUAGE).select(
        *RESPONDENT_KEY,
        *(f"{name}_label" for name in CATEGORICAL_VARIABLES),
        "segment",
        "segment_label",
    )


def type_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every respondent with the full questionnaire, including screening and options, and publish the results."""
    run = scoring.write_scored_respondents(
        read_table(spark, data_dir, "respondents"),
        read_table(spark, data_dir, "dataset_files"),
        Configuration.read(spark, data_dir),
        work_folder(spark, "typing"),
        TOOL_VERSION,
        settings=FormSettings(
            screening=True, low_confidence_threshold=REPORT_THRESHOLD
        ),
        screenings=read_table(spark, data_dir, "screenings"),
    )
    return run.read("results")
