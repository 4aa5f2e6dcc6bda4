"""Full-table CSV exports that can be read back with their original schema."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fieldstrata.sources.store import TableStore

logger = logging.getLogger(__name__)


class ExportResult(NamedTuple):
    folder: str
    n_rows: int


def export_csv(table: DataFrame, path: str) -> ExportResult:
    """Export a table as CSV under ``path``, creating it if needed and replacing any previous export.

    The previous export stays visible until the new one is complete. Every file has a header; null and
    the empty string are both written as an empty field.
    """
    store = TableStore(table.sparkSession, path)
    store.replace("csv", table, file_format="csv")
    store.publish()
    result = ExportResult(store.folders("csv")[0], store.n_rows("csv"))
    logger.info("exported %d rows to %s", result.n_rows, result.folder)
    return result


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export under ``path`` with its original column types."""
    return TableStore(spark, path).read("csv")
