"""Sync submissions directly from the collection server, or into a database table."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from fieldstrata.jobs.sync import SyncReport, resolve_forms_to_sync, of_forms
from fieldstrata.operators import changes, cleaning
from fieldstrata.sources.collection_server import OTHER_CELLS_COLUMN, fetch_submissions
from fieldstrata.sources.csv_export import export_csv
from fieldstrata.sources.database import DatabaseTable
from fieldstrata.sources.store import set_down
from fieldstrata.sources.tables import SCHEMAS
from fieldstrata.variables import FIELD_VARIABLES

logger = logging.getLogger(__name__)


def download_changes(
    spark: SparkSession,
    location: str,
    forms: Sequence[int],
    watermarks: DataFrame | None,
    form_fields: DataFrame,
    **options: str,
) -> DataFrame:
    """Download a change log for an incremental sync from ``watermarks``, or for a full load if it is None.

    Each form is fetched from its own cursor, and the responses are materialized so that every step of the sync sees
    the same rows. The result has the union of all pages' columns. Because column order varies by page, duplicated
    question columns are merged here.
    """
    declared_fields = [
        field
        for field in StructType.fromDDL(SCHEMAS["submissions"])
        if field.name != "received_at"
    ]
    schema = StructType(declared_fields).add(
        OTHER_CELLS_COLUMN, MapType(StringType(), StringType())
    )
    cursor_dates = {}
    if watermarks is not None:
        cursor_dates = dict(
            of_forms(watermarks, forms)
            .groupBy("form_id")
            .agg(F.to_date(F.max("updated_at")))
            .collect()
        )
    fetch = partial(
        fetch_submissions, spark, location, schema, cursor=cursor_dates, **options
    )
    fetched = set_down(
        fetch(forms).unionByName(fetch(list(cursor_dates), deleted=True))
    ).rows
    return cleaning.merge_cells(fetched, OTHER_CELLS_COLUMN, form_fields)


def sync_database(
    log: DataFrame,
    target: DatabaseTable,
    *,
    forms: Sequence[int] | None = None,
    csv_path: str | None = None,
    force: bool = False,
    variables: Collection[str] = FIELD_VARIABLES,
) -> SyncReport:
    """Sync a database table with the same semantics as :func:`fieldstrata.jobs.sync.sync_submissions`."""
    log = of_forms(log, forms)
    table_exists = target.exists()
    if force or not table_exists:
        snapshot = set_down(changes.get_live_states(log, variables).drop("is_deleted"))
        if table_exists and forms is not None:
            target.replace_some(snapshot.rows, "form_id", forms)
        else:
            target.replace(snapshot.rows)
        report = SyncReport("full", n_upserted=snapshot.n_rows)
    else:
        watermarks = of_forms(target.greatest("updated_at", per="form_id"), forms)
        cursors = changes.cursors(watermarks, resolve_forms_to_sync(log, forms))
        change_set = set_down(changes.get_states_since_cursor(log, cursors, variables))
        if not change_set.n_rows:
            return SyncReport("unchanged")
        target.apply(change_set.rows)
        n_deleted = change_set.rows.filter("is_deleted").count()
        report = SyncReport("incremental", change_set.n_rows - n_deleted, n_deleted)
    if csv_path:
        report = replace(report, n_exported=export_csv(target.read(), csv_path).n_rows)
    logger.info("synced the database table %s: %s", target.name, report)
    return report
