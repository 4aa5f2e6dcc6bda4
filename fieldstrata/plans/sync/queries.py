"""Sync scenarios replayed from the change log, filtered by timestamp to simulate point-in-time server state."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstrata.functions.values import as_id
from fieldstrata.jobs import maintenance
from fieldstrata.jobs.sync import stage_sync, sync_submissions
from fieldstrata.operators import cleaning, keyed
from fieldstrata.operators.changes import (
    CLEANED_COLUMNS,
    SUBMISSION_KEY,
    get_live_states,
    filter_received_before,
    filter_received_since,
    states,
)
from fieldstrata.sources.collection_server import fetch_submissions
from fieldstrata.sources.csv_export import export_csv, read_export
from fieldstrata.sources.database import DatabaseTable, get_database_url
from fieldstrata.sources.files import work_folder
from fieldstrata.sources.store import TableStore
from fieldstrata.sources.synced_table import RUN_LOG, SyncedTable
from fieldstrata.sources.tables import read_table
from fieldstrata.variables import FIELD_VARIABLES

FIRST_SYNC_AT = datetime(2024, 5, 1, 12)
MONTHLY_SYNC_TIMES = [datetime(2024, month, 1) for month in range(2, 7)]
INTERRUPTED_RUN = 3
FETCH_CURSOR = datetime(2024, 6, 10, 15, 30)


def sync_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load: clean all live submissions using the form definitions, store them and export CSV."""
    change_log = read_table(spark, data_dir, "submissions")
    sync_dir = work_folder(spark, "sync")
    variables = cleaning.get_variables_to_merge(
        change_log, read_table(spark, data_dir, "form_fields")
    )
    sync_submissions(
        change_log, sync_dir, csv_path=f"{sync_dir}/export", variables=variables
    )
    missing_columns = {
        name: F.expr("string(NULL)")
        for name in FIELD_VARIABLES
        if name not in variables
    }
    synced_df = SyncedTable(spark, sync_dir).rows().withColumns(missing_columns)
    return synced_df.select(
        *SUBMISSION_KEY, *cleaning.CANONICAL_COLUMNS.values(), *CLEANED_COLUMNS
    )


def sync_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after an initial load and one incremental sync from each form's cursor."""
    change_log = read_table(spark, data_dir, "submissions")
    sync_dir = work_folder(spark, "sync")
    sync_submissions(filter_received_before(change_log, FIRST_SYNC_AT), sync_dir)
    sync_submissions(change_log, sync_dir, csv_path=f"{sync_dir}/export")
    return (
        SyncedTable(spark, sync_dir)
        .rows()
        .select(*SUBMISSION_KEY, "seq", *CLEANED_COLUMNS)
    )


def sync_forced_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff an incrementally synced table against a forced reload to find missed changes older than the cursor."""
    change_log = read_table(spark, data_dir, "submissions")
    sync_dir = work_folder(spark, "sync")
    sync_submissions(filter_received_before(change_log, FIRST_SYNC_AT), sync_dir)
    sync_submissions(change_log, sync_dir)
    old_df = SyncedTable(spark, sync_dir).rows()
    sync_submissions(change_log, sync_dir, csv_path=f"{sync_dir}/export", force=True)
    new_df = SyncedTable(spark, sync_dir).rows()
    return keyed.diff_by_key(
        old_df, new_df, SUBMISSION_KEY, CLEANED_COLUMNS
    ).selectExpr(
        *SUBMISSION_KEY,
        "change AS repair",
        "old.updated_at AS old_updated_at",
        "new.updated_at AS new_updated_at",
    )


def sync_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log of monthly syncs to one table, with one run interrupted before publishing and retried."""
    change_log = read_table(spark, data_dir, "submissions")
    sync_dir = work_folder(spark, "sync")
    snapshots = [
        *(filter_received_before(change_log, cutoff) for cutoff in MONTHLY_SYNC_TIMES),
        change_log,
    ]
    for run_no, snapshot in enumerate(snapshots, start=1):
        if run_no == INTERRUPTED_RUN:
            stage_sync(snapshot, SyncedTable(spark, sync_dir), run_no=run_no)
        sync_submissions(snapshot, sync_dir, run_no=run_no)
    run_numbers = F.explode(F.sequence(F.lit(1), F.lit(len(snapshots))))
    form_runs_df = (
        change_log.select("form_id").distinct().withColumn("run_no", run_numbers)
    )
    return form_runs_df.join(
        SyncedTable(spark, sync_dir).read(RUN_LOG), ["run_no", "form_id"], "left"
    ).fillna(0)


def sync_database_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the live submissions into a database table, merge later changes in one transaction and read it back."""
    change_log = read_table(spark, data_dir, "submissions")
    columns = [*SUBMISSION_KEY, "seq", "created_at", "updated_at", "created_by"]
    columns += ["latitude", "longitude", "age", "livelihood", "remarks"]
    table = DatabaseTable(
        spark, get_database_url(spark), "form_submissions", SUBMISSION_KEY
    )
    table.replace(
        get_live_states(filter_received_before(change_log, FIRST_SYNC_AT)).select(
            *columns
        )
    )
    table.apply(
        filter_received_since(
            states(cleaning.accepted(change_log)), FIRST_SYNC_AT
        ).select(*columns, "is_deleted")
    )
    return table.read()


def fetch_changed_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch recently modified live submissions and all deleted ones from a CSV mirror of the collection server."""
    change_log = read_table(spark, data_dir, "submissions")
    location = maintenance.write_mirror(
        change_log, TableStore(spark, work_folder(spark, "mirror"))
    )
    schema = change_log.drop("received_at").schema
    live_df = fetch_submissions(spark, location, schema, cursor=FETCH_CURSOR)
    deleted_df = fetch_submissions(spark, location, schema, deleted=True)
    return cleaning.accepted(live_df.unionByName(deleted_df)).select(
        *SUBMISSION_KEY,
        "is_deleted",
        "seq",
        "form_version",
        "updated_at",
        "created_by",
        "location",
        "age",
        "remarks",
    )


def export_submissions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the live submissions as CSV and read them back."""
    path = work_folder(spark, "export")
    export_csv(
        get_live_states(read_table(spark, data_dir, "submissions")).select(
            *SUBMISSION_KEY, *CLEANED_COLUMNS
        ),
        path,
    )
    return read_export(spark, path)


def upsert_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target table after upserting later changes whose schema adds ``occupation`` and omits ``remarks``."""
    change_log = read_table(spark, data_dir, "submissions")
    target = SyncedTable(spark, work_folder(spark, "upsert"))
    common_columns = [*SUBMISSION_KEY, "seq", "updated_at", "age", "livelihood"]
    maintenance.overwrite_rows(
        get_live_states(filter_received_before(change_log, FIRST_SYNC_AT)).select(
            *common_columns, "remarks"
        ),
        target,
    )
    upserts_df = cleaning.accepted(
        filter_received_since(change_log, FIRST_SYNC_AT).filter("NOT is_deleted")
    )
    return maintenance.upsert_rows(
        upserts_df.select(*common_columns, "occupation"), target
    )


def delete_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target table after applying the deletes received since the initial load."""
    change_log = read_table(spark, data_dir, "submissions")
    target = SyncedTable(spark, work_folder(spark, "delete"))
    initial_df = get_live_states(filter_received_before(change_log, FIRST_SYNC_AT))
    maintenance.overwrite_rows(
        initial_df.select(*SUBMISSION_KEY, "seq", "updated_at", "created_by"), target
    )
    deletes_df = filter_received_since(change_log, FIRST_SYNC_AT).filter("is_deleted")
    maintenance.delete_rows(
        deletes_df.select("form_id", as_id(F.col("id_du_formulaire")).alias("id")),
        target,
    )
    return target.rows()
