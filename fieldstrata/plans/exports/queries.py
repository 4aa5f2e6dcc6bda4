"""Queries over downloaded CSV exports, whose schemas vary from file to file."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstrata.functions.values import timestamp_ntz_literal
from fieldstrata.jobs.export_sync import sync_exports
from fieldstrata.operators import exports
from fieldstrata.sources.files import work_folder
from fieldstrata.sources.store import TableStore, report, set_down
from fieldstrata.sources.synced_table import SyncedTable
from fieldstrata.sources.tables import read_table

FIRST_SYNC_AT = datetime(2024, 4, 1)


def scan_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-null cell with its header from the source file. Ragged records are excluded and reported."""
    parsed = exports.records(read_table(spark, data_dir, "export_files"))
    records = set_down(
        parsed.withColumn("record", F.when(F.col("is_ragged"), F.col("record")))
    ).rows
    report(
        "ragged_records",
        records.filter("is_ragged").select("file_id", "record_no", "record"),
    )
    return exports.explode_non_null_cells(records)


def slugify_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the database column name for every header, with its collision count."""
    return exports.summarize_header_slugs(read_table(spark, data_dir, "export_files"))


def clean_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per answer in the accepted records. Rejected files and records are written to a separate table."""
    files = read_table(spark, data_dir, "export_files")
    form_fields = read_table(spark, data_dir, "form_fields")
    store = TableStore(spark, work_folder(spark, "exports"))
    cleaned = store.replace("cleaned", exports.clean_export_files(files, form_fields))
    store.replace("rejected", exports.get_rejections(cleaned))
    store.publish()
    return (
        exports.get_accepted_records(cleaned)
        .selectExpr("*", "explode(answers) AS (column_name, cell)")
        .filter("cell IS NOT NULL")
        .select(
            "file_id", "record_no", "column_name", "form_id", "id", "updated_at", "cell"
        )
    )


def stack_export_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the exports into one table and return when and how often each form supplied each column."""
    store = TableStore(spark, work_folder(spark, "exports"))
    stacked = store.replace(
        "stacked", exports.stack_exports(read_table(spark, data_dir, "export_files"))
    )
    store.publish()
    return exports.compute_column_coverage(stacked)


def sync_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the exports into a table in two incremental runs and return one row per answer."""
    files = read_table(spark, data_dir, "export_files")
    form_fields = read_table(spark, data_dir, "form_fields")
    table_dir = work_folder(spark, "exports")
    is_first_batch = F.col("fetched_at") < timestamp_ntz_literal(FIRST_SYNC_AT)
    sync_exports(
        files.filter(is_first_batch), form_fields, SyncedTable(spark, table_dir)
    )
    sync_exports(
        files.filter(~is_first_batch),
        form_fields,
        SyncedTable(spark, table_dir),
        csv_path=f"{table_dir}/export",
    )
    return exports.unpivot_answers(SyncedTable(spark, table_dir).rows())
