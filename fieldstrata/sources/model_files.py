"""Read model files from a folder, and serialize revised trees back to the same JSON format."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstrata.operators.keyed import stacked
from fieldstrata.sources import files

# The dataset version assigned to tree files that are loaded directly by path.
LOOSE_VERSION = "loose"

_CATEGORICAL_NODES_SQL = "filter(nodes, node -> node.sides IS NOT NULL)"

_MODEL_SQL = f"""named_struct(
    'ylevels', ylevels,
    'xlevels', map_filter(xlevels, (variable, levels) -> array_contains(nodes.variable, variable) <=> true),
    'csplit', transform({_CATEGORICAL_NODES_SQL}, node ->
        transform(map_values(node.sides), side -> CASE side WHEN 0 THEN 1 WHEN 1 THEN 3 ELSE 2 END)),
    'nodes', transform(nodes, split -> named_struct(
        'id', split.node_id,
        'var', coalesce(split.variable, '<leaf>'),
        'ncat', IF(split.sides IS NULL, 1 - 2 * int(split.below_left), size(split.sides)),
        'index', IF(split.sides IS NULL, split.cut, array_position({_CATEGORICAL_NODES_SQL}.node_id, split.node_id)),
        'counts', split.counts)))"""


def _to_dataset_version(
    files_df: DataFrame, form_id: Column, version_name: str, file_name: Column
) -> DataFrame:
    return files_df.select(
        F.xxhash64("path", file_name).alias("file_id"),
        form_id.try_cast("bigint").alias("form_id"),
        F.lit(version_name).alias("version_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("created_at"),
        file_name.alias("file_name"),
        F.col("content").cast("string").alias("body"),
    )


def read_model_folder(
    spark: SparkSession, folder: str, form_id: int | None, version_name: str
) -> DataFrame:
    """Read the JSON files in a folder as one dataset version, with the ``dataset_files`` schema."""
    files_df = spark.read.format("binaryFile").load(
        [folder] if files.exists(spark, folder) else []
    )
    file_name = F.substring_index("path", "/", -1)
    return _to_dataset_version(
        files_df.filter(file_name.endswith(".json")),
        F.lit(form_id),
        version_name,
        file_name,
    )


def read_tree_files(
    spark: SparkSession, paths_by_stratum: Mapping[str, str], form_id: int | None = None
) -> DataFrame:
    """Read arbitrarily named tree files, keyed by stratum, as one dataset version with the ``dataset_files`` schema.

    The files are assigned to ``form_id``. If it is omitted, each path must contain a ``{form_id}`` placeholder
    and matches one file per form.
    """

    def read_stratum(stratum: str, path: str) -> DataFrame:
        prefix, placeholder, suffix = path.partition("{form_id}")
        if form_id is None and not placeholder:
            raise ValueError(
                f"name the form that {path} belongs to, or put {{form_id}} in the path"
            )
        file_name = F.lit(f"cart_{stratum}.json")
        reader = spark.read.format("binaryFile")
        if form_id is not None:
            files_df = reader.load(path.replace("{form_id}", str(form_id)))
            return _to_dataset_version(
                files_df, F.lit(form_id), LOOSE_VERSION, file_name
            )
        parsed_form_id = F.regexp_extract(
            "path",
            f"/{re.escape(prefix.rpartition('/')[2])}(-?[0-9]+){re.escape(suffix)}$",
            1,
        )
        files_df = reader.load(files.glob_paths(spark, f"{prefix}*{suffix}"))
        return _to_dataset_version(
            files_df.filter(parsed_form_id != ""),
            parsed_form_id,
            LOOSE_VERSION,
            file_name,
        )

    return stacked(read_stratum(*item) for item in paths_by_stratum.items())


def nodes_to_dataset_files(nodes_df: DataFrame, version_suffix: str) -> DataFrame:
    """Aggregate nodes into one model file per tree, appending ``version_suffix`` to the version name."""
    node = F.struct("node_id", "variable", "cut", "below_left", "sides", "counts")
    sorted_nodes = F.array_sort(
        F.collect_list(node), lambda a, b: F.signum(a.node_id - b.node_id).cast("int")
    )
    nodes_by_tree = nodes_df.groupBy(
        "file_id", "form_id", "version_name", "tree", "ylevels"
    )
    return nodes_by_tree.agg(
        F.first("xlevels").alias("xlevels"), sorted_nodes.alias("nodes")
    ).select(
        "file_id",
        "form_id",
        F.concat("version_name", F.lit(version_suffix)).alias("version_name"),
        F.localtimestamp().alias("created_at"),
        F.expr(
            "IF(tree = 'single', 'cart.json', concat('cart_', tree, '.json')) AS file_name"
        ),
        F.to_json(F.expr(_MODEL_SQL)).alias("body"),
    )
