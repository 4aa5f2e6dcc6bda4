"""Queries for building a questionnaire from a form's trees."""

from pyspark.sql import DataFrame, SparkSession
from fieldstrata.operators import questionnaire
from fieldstrata.operators.configuration import QUESTION_KEY, Configuration
from fieldstrata.operators.forest import NODE_KEY
from fieldstrata.operators.routing import REPORT_THRESHOLD
from fieldstrata.plans.inputs import TOOL_VERSION, load_current_forest
from fieldstrata.sources.files import work_folder
from fieldstrata.sources.tables import read_table


def questionnaire_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next node for each configured choice at each split, and whether earlier answers rule the choice out."""
    choices = questionnaire.build_node_choices(
        load_current_forest(spark, data_dir), Configuration.read(spark, data_dir)
    )
    return choices.select(
        *NODE_KEY, "choice", "variable", "label", "next_node", "available"
    )
