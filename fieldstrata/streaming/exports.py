"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldstrata.operators import exports
from fieldstrata.session import cached, run_concurrently
from fieldstrata.sources.store import TableStore
from fieldstrata.streaming.batches import publish_batches


def start_intake(
    files: DataFrame, root: str, form_fields: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Clean each file once and append the results to the ``records``, ``rejected`` and ``ledger`` tables."""

    def apply_batch(batch_df: DataFrame, store: TableStore) -> None:
        with cached(exports.clean_export_files(batch_df, form_fields)) as cleaned_df:
            run_concurrently(
                store.spark,
                lambda: store.append(
                    "records", exports.get_accepted_records(cleaned_df)
                ),
                lambda: store.append("rejected", exports.get_rejections(cleaned_df)),
                lambda: store.append("ledger", exports.ledger(cleaned_df)),
            )

    return publish_batches(files, root, apply_batch, interval)
