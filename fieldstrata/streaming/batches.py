"""Read incoming files as a stream, and publish each micro-batch's writes exactly once."""

from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldstrata.operators.sizing import collect_distinct_names
from fieldstrata.sources.files import parquet_layout
from fieldstrata.sources.store import TableStore
from fieldstrata.sources.tables import SCHEMAS, read_submissions

MAX_CONCURRENT_FOOTER_READS = 16


def read_inbox(
    spark: SparkSession, inbox_path: str, table: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox_path``, with the declared schema of an input table."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_batch
    ).parquet(inbox_path)


def publish_batches(
    stream_df: DataFrame,
    root: str,
    apply_batch: Callable[[DataFrame, TableStore], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Apply each micro-batch to the store under ``root`` and publish its writes atomically.

    The batch ID is committed with the writes, so a batch replayed after a restart is detected and skipped.
    The checkpoint is kept inside the store so that their batch IDs stay in sync. With an ``interval``
    such as ``"1 minute"`` the query keeps running; otherwise it stops after processing all available data.
    """

    def publish_once(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, root)
        if batch_id > store.info.get("batch_id", -1):
            apply_batch(batch_df, store)
            store.publish(batch_id=batch_id)
        else:
            # Spark rebuilds its state store only if the replayed batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{root}/_checkpoint"
    )
    return writer.foreachBatch(publish_once).trigger(**trigger).start()


def publish_deliveries(
    inbox_df: DataFrame,
    root: str,
    apply_batch: Callable[[list[DataFrame], TableStore], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run :func:`publish_batches` on a submissions inbox, whose schema evolves whenever a form is revised.

    A stream's schema is fixed at startup, so the stream is used only to discover new files. ``apply_batch``
    receives one DataFrame per distinct file schema, with all its columns and their order preserved.
    """

    def apply_batch_by_schema(batch_df: DataFrame, store: TableStore) -> None:
        paths = list(map(unquote, collect_distinct_names(batch_df)))
        paths_by_schema = defaultdict(list)
        with ThreadPoolExecutor(MAX_CONCURRENT_FOOTER_READS) as pool:
            for path, schema in zip(
                paths, pool.map(partial(parquet_layout, store.spark), paths)
            ):
                paths_by_schema[schema].append(path)
        batch_dfs = [
            read_submissions(store.spark, *schema_paths)
            for schema_paths in paths_by_schema.values()
        ]
        apply_batch(
            batch_dfs or [store.spark.createDataFrame([], inbox_df.schema)], store
        )

    return publish_batches(
        inbox_df.select("_metadata.file_path"), root, apply_batch_by_schema, interval
    )
