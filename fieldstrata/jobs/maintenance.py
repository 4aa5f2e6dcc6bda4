"""Ad hoc maintenance jobs for submissions: quarantine invalid rows, correct a stored table, write an offline mirror."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from fieldstrata.operators import changes, cleaning, keyed
from fieldstrata.session import run_concurrently
from fieldstrata.sources.store import TableStore
from fieldstrata.sources.synced_table import REJECTED, ROWS, SyncedTable

logger = logging.getLogger(__name__)


class DeleteResult(NamedTuple):
    n_keys: int
    n_removed: int


def quarantine(log: DataFrame, store: TableStore) -> None:
    """Publish the deduplicated log: typed rows in ``accepted``, raw invalid rows with their errors in ``rejected``."""
    store.replace_all(
        {
            "accepted": cleaning.accepted(log).distinct(),
            REJECTED: cleaning.rejected(log).distinct(),
        }
    )
    store.publish()
    logger.info(
        "accepted %d rows and quarantined %d",
        store.n_rows("accepted"),
        store.n_rows(REJECTED),
    )


def overwrite_rows(rows: DataFrame, target: SyncedTable) -> None:
    """Overwrite the table with ``rows`` and publish it."""
    target.load(rows)
    target.publish()


def upsert_rows(batch: DataFrame, target: SyncedTable) -> DataFrame:
    """Upsert a batch and publish the table. If a submission has several rows, the highest ``seq`` is used.

    Returns the new table with each row's ``action``: ``inserted``, ``updated`` or ``kept``.
    """
    affected_partitions, _, upserted = target.update(
        batch, lambda rows: keyed.upsert(rows, batch, changes.SUBMISSION_KEY, ["seq"])
    )
    target.drop_column(ROWS, "action")
    target.publish()
    unchanged = target.read(ROWS, target.parts(ROWS).keys() - affected_partitions)
    return upserted.unionByName(unchanged.selectExpr("*", "'kept' AS action"))


def delete_rows(keys: DataFrame, target: SyncedTable) -> DeleteResult:
    """Delete the given submissions and publish the table. Null, unmatched and duplicate keys have no effect."""
    _, before, after = target.update(
        keys,
        lambda rows: keyed.delete_by_keys(rows, keys.select(*changes.SUBMISSION_KEY)),
    )
    target.publish()
    n_keys, n_before, n_after = run_concurrently(
        target.spark, keys.count, before.count, after.count
    )
    result = DeleteResult(n_keys, n_before - n_after)
    logger.info("received %d keys and removed %d rows", *result)
    return result


def write_mirror(log: DataFrame, store: TableStore) -> str:
    """Write each submission's latest raw row in the server's export format, and return the mirror's path."""
    keyed_rows = log.filter(cleaning.is_valid()).selectExpr(
        "*",
        "try_cast(id_du_formulaire AS bigint) AS id",
        "date_de_modification AS updated_at",
    )
    partition_cols = ("form_id", "is_deleted")
    latest = (
        changes.states(keyed_rows)
        .drop("id", "updated_at", "received_at")
        .hint("rebalance", *partition_cols)
    )
    store.replace("mirror", latest, "csv", partition_cols, emptyValue='""')
    store.publish()
    return store.folders("mirror")[0]
