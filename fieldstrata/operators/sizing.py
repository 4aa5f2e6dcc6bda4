"""Size-based decisions on whether to broadcast, materialize or repartition a table.

Every broadcast hint in the library comes from :func:`lookup`.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_TABLE_SETTING = "spark.fieldstrata.smallTableBytes"
SMALL_TABLE_BYTES = 64 * 1024**2
SMALL_TABLE_ROWS = 50_000
TASK_BYTES = 32 * 1024**2

# Skewed workloads are split into this many tasks per core to reduce stragglers.
TASKS_PER_CORE = 4

# Assumed ratio of a file's in-memory size to its on-disk size.
FILE_EXPANSION_FACTOR = 24

# What Spark reports for a source whose size it does not know.
_UNKNOWN_BYTES = 2**63 - 1


def _get_plan_leaves(table: DataFrame) -> list:
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _get_size_in_bytes(source) -> int:
    return int(str(source.computeStats().sizeInBytes()))


def estimate_source_bytes(table: DataFrame) -> int:
    """Estimate the total stored size of a table's sources from plan statistics, without running a job."""
    return sum(map(_get_size_in_bytes, _get_plan_leaves(table)))


def estimate_memory_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of a table's sources: measured for local relations, extrapolated for files."""
    estimate_size = table.sparkSession._jvm.org.apache.spark.util.SizeEstimator.estimate
    return sum(
        (
            estimate_size(source.data())
            if source.nodeName() == "LocalRelation"
            else FILE_EXPANSION_FACTOR * _get_size_in_bytes(source)
        )
        for source in _get_plan_leaves(table)
    )


def is_small(table: DataFrame) -> bool:
    max_bytes = table.sparkSession.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES))
    return estimate_memory_bytes(table) <= int(max_bytes)


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table of models, configuration or totals.

    The table is broadcast if its sources are small, which avoids shuffling ``rows``. Otherwise both
    sides are shuffled, and adaptive query execution splits skewed partitions.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return rows.join(F.broadcast(table) if is_small(table) else table, join_keys, how)


def materialize(table: DataFrame) -> DataFrame:
    """Materialize a table with one row per form or tree via the driver, so downstream plans do not recompute it."""
    return table.sparkSession.createDataFrame(table.toArrow(), table.schema)


def materialize_if_small(table: DataFrame) -> DataFrame:
    return materialize(table) if is_small(table) else table


def materialize_if_few_rows(summary: DataFrame) -> DataFrame:
    """Materialize a narrow summary of a large table if it has few rows, so that it counts as small."""
    first_rows = summary.limit(SMALL_TABLE_ROWS + 1).toArrow()
    if first_rows.num_rows > SMALL_TABLE_ROWS:
        return summary
    return summary.sparkSession.createDataFrame(first_rows, summary.schema)


def collect_distinct_names(names: DataFrame) -> list[str]:
    """Collect the sorted distinct non-null values of a one-column table, for use as column or class names."""
    return sorted(row[0] for row in names.dropna().distinct().collect())


def prune_files(rows: DataFrame) -> DataFrame:
    """Restrict a filtered wide table to the files with matching rows, found by scanning only the filter columns.

    Spark cannot use Parquet statistics for a filter on TIMESTAMP_NTZ columns, and would decode every file in full.
    """
    if is_small(rows) or len(rows.inputFiles()) < 2:
        return rows
    try:
        file_path = rows.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return rows
    return rows.filter(
        file_path.isNull()
        | file_path.isin(collect_distinct_names(rows.select(file_path)))
    )


def tasks_for(rows: DataFrame) -> int:
    """Return the task count for a table based on the size of its sources, with at least one task per core."""
    spark = rows.sparkSession
    source_bytes = estimate_source_bytes(rows)
    num_tasks = (
        source_bytes // TASK_BYTES
        if source_bytes < _UNKNOWN_BYTES
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(spark.sparkContext.defaultParallelism, num_tasks)


def skewed_task_count(rows: DataFrame) -> int:
    """Return the task count from :func:`tasks_for`, adjusted for a skewed workload."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        tasks_for(rows), num_cores if is_small(rows) else TASKS_PER_CORE * num_cores
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition an input that is too small to use every core, ahead of multiple passes over it."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if estimate_source_bytes(rows) < num_cores * TASK_BYTES
        else rows
    )
