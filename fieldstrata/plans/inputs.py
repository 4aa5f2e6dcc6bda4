"""Input loaders shared by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from fieldstrata.operators.changes import get_live_states
from fieldstrata.operators.forest import Forest
from fieldstrata.operators.routing import route_respondents
from fieldstrata.sources.tables import read_table

# The version under which the built-in queries archive their runs.
TOOL_VERSION = "1.0"


def load_current_forest(spark: SparkSession, data_dir: str) -> Forest:
    """Load the trees of each form's latest dataset version."""
    return Forest.of_dataset(read_table(spark, data_dir, "dataset_files"))


def load_routed_respondents(
    spark: SparkSession, data_dir: str, forest: Forest | None = None
) -> DataFrame:
    """Load all respondents and route them through ``forest`` (default: the current trees), resolving dead ends."""
    return route_respondents(
        read_table(spark, data_dir, "respondents"),
        forest or load_current_forest(spark, data_dir),
    )


def load_live_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_live_states(read_table(spark, data_dir, "submissions"))
