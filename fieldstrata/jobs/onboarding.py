"""Onboard a new survey with its own variables and trees, before it has a dataset or a complete configuration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldstrata.jobs.authoring import template_for
from fieldstrata.operators import segments, validation, versions
from fieldstrata.operators.configuration import QUESTION_KEY, Configuration
from fieldstrata.operators.forest import NODE_KEY, Forest
from fieldstrata.operators.routing import route_respondents
from fieldstrata.operators.sizing import lookup
from fieldstrata.sources.model_files import LOOSE_VERSION
from fieldstrata.sources.runs import Outputs, RunArchive
from fieldstrata.sources.store import TableStore


def onboard_survey(
    survey: DataFrame,
    config: Configuration,
    tree_files: DataFrame,
    output_dir: str,
    run_stamp: str | None = None,
) -> TableStore:
    """Generate the template, validate the configuration, score respondents and report on each question in one run.

    Variables and their types are inferred only from the survey and the tree files. The run contains the template's
    ``questions``, ``choices`` and ``segments``, the validation ``faults`` and ``verdicts``, ``results`` for every
    respondent whether or not their form passed validation, and the ``report``.
    """
    versions.require_trees(tree_files)
    forest = Forest.of_dataset(tree_files)
    template = template_for(
        forest, survey.withColumn("version_name", F.lit(LOOSE_VERSION))
    )
    outputs = {
        **vars(template),
        "faults": lookup(
            validation.configuration_faults(config, forest),
            forest.trees,
            "form_id",
            "left_semi",
        ),
        "results": route_respondents(survey, forest).select(
            "respondent_id", *NODE_KEY, "status", "segment", "confidence"
        ),
    }

    def build_derived_outputs(run: TableStore) -> Outputs:
        return {
            "verdicts": validation.verdicts(forest.trees, run.read("faults")),
            "report": _build_question_report(run, forest),
        }

    return RunArchive(survey.sparkSession, output_dir).publish(
        LOOSE_VERSION, run_stamp, outputs, {}, build_derived_outputs
    )


def _build_question_report(run: TableStore, forest: Forest) -> DataFrame:
    """Report each split variable's answer counts, missing configuration, and respondents who reach or stop at it."""
    missing_config_exprs = (
        "bool_or(rule = 'no_question') AS lacks_question",
        "count_if(rule = 'no_choice') AS n_lacking",
    )
    missing_config = (
        run.read("faults")
        .groupBy(*QUESTION_KEY)
        .agg(*map(F.expr, missing_config_exprs))
    )
    questions = run.read("questions").join(
        segments.compute_question_traffic(run.read("results"), forest),
        list(QUESTION_KEY),
    )
    return questions.join(missing_config, list(QUESTION_KEY), "left").selectExpr(
        *(*QUESTION_KEY, "question_type", "n_answered", "n_distinct"),
        "lacks_question IS NOT TRUE AS has_question",
        "coalesce(n_lacking, 0) AS n_lacking_choices",
        *("n_asked", "n_stopped"),
    )
