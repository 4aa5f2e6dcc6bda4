"""Queries on dataset versions and their decision trees, independent of respondent data."""

from pyspark.sql import DataFrame, SparkSession
from fieldstrata.operators import tree_views, versions
from fieldstrata.operators.forest import build_node_table, build_tree_table
from fieldstrata.sources.files import work_folder
from fieldstrata.sources.store import report
from fieldstrata.sources.tables import read_table


def _load_all_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_node_table(
        build_tree_table(
            versions.get_readable_models(read_table(spark, data_dir, "dataset_files"))
        )
    )


def scan_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset version with its tree files and whether they are usable."""
    file_id_exprs = (f"{role}.file_id AS {role}_file_id" for role in versions.ROLES)
    versions_df = versions.build_dataset_versions(
        read_table(spark, data_dir, "dataset_files")
    )
    return versions_df.selectExpr(
        *versions.VERSION_KEY, "layout", *file_id_exprs, "n_files", "is_latest"
    )


def model_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variables that each usable version splits on, which are the input columns for scoring."""
    models_df = versions.get_usable_models(
        versions.build_dataset_versions(read_table(spark, data_dir, "dataset_files"))
    )
    return tree_views.summarize_variable_usage(
        build_node_table(build_tree_table(models_df))
    )


def flatten_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every readable tree file to one row per node, and report the unreadable files."""
    report(
        "unreadable_files",
        versions.unreadable_files(read_table(spark, data_dir, "dataset_files")),
    )
    return tree_views.flatten_split_rules(_load_all_nodes(spark, data_dir))


def node_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's parent, depth, ancestors and preorder position."""
    return tree_views.compute_node_positions(_load_all_nodes(spark, data_dir))


def leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision path to each leaf as one range or set of levels per variable."""
    return tree_views.compute_leaf_conditions(_load_all_nodes(spark, data_dir))
