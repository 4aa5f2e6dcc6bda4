"""Queries over short-form re-interviews, recorded as one answer per tree node."""

from pyspark.sql import DataFrame, SparkSession

from fieldstrata.operators import interviews
from fieldstrata.plans.inputs import load_current_forest, load_routed_respondents
from fieldstrata.sources.tables import read_table


def replay_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each interview through its tree and flag whether its segment matches the one from the full survey."""
    forest = load_current_forest(spark, data_dir)
    effective_answers = interviews.standing_answers(
        read_table(spark, data_dir, "node_answers")
    )
    survey_segments = load_routed_respondents(spark, data_dir, forest).selectExpr(
        "respondent_id", "segment AS survey_segment"
    )
    return (
        interviews.compute_interview_outcomes(effective_answers, forest)
        .join(survey_segments, "respondent_id", "left")
        .select(
            *interviews.INTERVIEW_KEY,
            "node_id",
            "status",
            "segment",
            "n_off_path",
            "survey_segment"
        )
        .selectExpr("*", "segment = survey_segment AS agrees")
    )


def check_available_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded answers that an earlier split on the same variable had already ruled out."""
    answers = read_table(spark, data_dir, "node_answers")
    return interviews.find_ruled_out_answers(
        answers, load_current_forest(spark, data_dir)
    )


def first_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated questions to each interview's shallowest answer per variable, reporting conflicts."""
    return interviews.get_shallowest_answers(
        read_table(spark, data_dir, "node_answers")
    )


def question_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each question's test-retest reliability between survey and re-interview, and the impact of changed answers."""
    answers = read_table(spark, data_dir, "node_answers")
    respondents = read_table(spark, data_dir, "respondents")
    return interviews.compute_answer_reliability(
        answers, respondents, load_current_forest(spark, data_dir)
    )
