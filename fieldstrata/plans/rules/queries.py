"""Queries that apply screening, options and skip logic individually to the full surveys."""

from pyspark.sql import DataFrame, SparkSession

from fieldstrata.operators import options, screening, skip_logic
from fieldstrata.operators.configuration import Configuration
from fieldstrata.operators.forest import NODE_KEY
from fieldstrata.operators.routing import route_respondents
from fieldstrata.plans.inputs import load_current_forest, load_routed_respondents
from fieldstrata.sources.store import report
from fieldstrata.sources.tables import read_table
from fieldstrata.variables import (
    AMOUNT_VARIABLES,
    CATEGORICAL_VARIABLES,
    CODED_VARIABLES,
    NUMERIC_VARIABLES,
)

RESPONDENT_KEY = ("respondent_id", "form_id")


def _load_screened_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    respondents = read_table(spark, data_dir, "respondents")
    screenings = read_table(spark, data_dir, "screenings")
    return screening.with_latest_screening(respondents, screenings)


def apply_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's eligibility for the main form, with the screening outcome."""
    eligibility = screening.evaluate_eligibility(
        _load_screened_respondents(spark, data_dir), Configuration.read(spark, data_dir)
    )
    return eligibility.select(
        *RESPONDENT_KEY, "screening.screening_id", "outcome", "eligible"
    )


def strata_from_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route all respondents, using the location given at screening as their stratum."""
    stratified = screening.resolve_stratum(
        _load_screened_respondents(spark, data_dir), Configuration.read(spark, data_dir)
    )
    overridden_sql = "strata_used IS DISTINCT FROM strata AS overridden"
    routed = route_respondents(
        stratified, load_current_forest(spark, data_dir), "strata_used"
    )
    return routed.selectExpr(
        *RESPONDENT_KEY,
        "strata_used",
        "source",
        overridden_sql,
        "tree",
        "status",
        "segment"
    )


def derive_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each form's calculate and recode options to the answers. Invalid options are reported."""
    config_options = read_table(spark, data_dir, "config_options")
    report("void_options", options.void_options(config_options))
    derived = options.apply_form_options(
        read_table(spark, data_dir, "respondents"), config_options
    )
    return derived.select(
        *RESPONDENT_KEY, *AMOUNT_VARIABLES, *CODED_VARIABLES, "n_applied"
    )


def hide_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how setting hidden questions to constants affects each respondent's interview length and segment."""
    respondents = read_table(spark, data_dir, "respondents")
    config_options = read_table(spark, data_dir, "config_options")
    return skip_logic.measure_hiding_impact(
        respondents, load_current_forest(spark, data_dir), config_options
    ).selectExpr(
        *RESPONDENT_KEY,
        "array_join(hidden, ',') AS hidden",
        "node_id",
        "status",
        "segment",
        "n_asked",
        "segment_changed"
    )


def expand_multi_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one indicator row per respondent and configured choice of ``assets``."""
    respondents = read_table(spark, data_dir, "respondents")
    config = Configuration.read(spark, data_dir)
    indicators = skip_logic.build_choice_indicators(respondents, config, "assets")
    return indicators.select(
        "respondent_id", "choice", "form_id", "selected", "n_codes", "n_unknown"
    )


def relevant_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions that each respondent should have been asked, numbered by step."""
    forest = load_current_forest(spark, data_dir)
    path_questions = skip_logic.explode_path_questions(
        load_routed_respondents(spark, data_dir, forest), forest
    )
    return path_questions.select(
        "respondent_id", "step", *NODE_KEY, "variable", "is_repeat"
    )


def enforce_skip_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out the survey answers that the short questionnaire would have skipped."""
    respondents = read_table(spark, data_dir, "respondents")
    variables = NUMERIC_VARIABLES + CATEGORICAL_VARIABLES
    cleared = skip_logic.clear_skipped_answers(
        respondents, load_current_forest(spark, data_dir), variables
    )
    return cleared.select(*RESPONDENT_KEY, *variables, "cleared")
