"""Sync downloaded CSV exports into a stored table, with schema evolution."""

import logging

from pyspark.sql import DataFrame

from fieldstrata.operators import exports
from fieldstrata.session import cached
from fieldstrata.sources.csv_export import export_csv
from fieldstrata.sources.synced_table import REJECTED, ROWS, SyncedTable

logger = logging.getLogger(__name__)


def sync_exports(
    files: DataFrame,
    form_fields: DataFrame,
    target: SyncedTable,
    csv_path: str | None = None,
) -> None:
    """Upsert newly fetched export files into the target, adding any new columns to its schema.

    Rejected files and records are appended to ``rejected`` with their reasons. Files must be processed in
    fetch order; how they are batched across runs does not affect the result.
    """
    with cached(exports.clean_export_files(files, form_fields)) as cleaned:
        target.append(REJECTED, exports.get_rejections(cleaned))
        records = exports.get_accepted_records(cleaned)
        if ROWS in target:
            target.update(
                records, lambda existing: exports.upsert_records(existing, records)
            )
        else:
            target.load(exports.upsert_records(None, records))
    rows = target.rows()
    if csv_path:
        export_csv(rows, csv_path)
    target.publish()
    logger.info(
        "%s now has %d rows and %d columns",
        target.root,
        target.n_rows(ROWS),
        len(rows.columns),
    )
