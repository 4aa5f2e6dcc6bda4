"""Backfill a streaming job's tables by replaying historical data through it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldstrata.operators.sizing import tasks_for
from fieldstrata.session import default_settings
from fieldstrata.sources import files
from fieldstrata.sources.store import TableStore
from fieldstrata.sources.tables import read_table
from fieldstrata.streaming.batches import read_inbox


def backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    folder: str,
    n_chunks: int = 3,
) -> TableStore:
    """Replay all rows of an input table through ``<folder>/inbox`` and return the job's store.

    The rows are hash-partitioned into chunks on their first column, so they arrive out of order and no
    single batch has to hold them all. The job stops after each chunk and resumes from its checkpoint,
    as it will when new files later arrive in the same inbox.
    """
    history_df = read_table(spark, data_dir, table)
    chunk_expr = F.pmod(F.xxhash64(history_df.columns[0]), F.lit(n_chunks))
    history_df.withColumn("delivery", chunk_expr).write.partitionBy("delivery").parquet(
        f"{folder}/pending"
    )
    for chunk_id in range(n_chunks):
        pending_path = f"{folder}/pending/delivery={chunk_id}"
        if not files.exists(spark, pending_path):
            history_df.limit(0).write.parquet(pending_path)
        files.move(spark, pending_path, f"{folder}/inbox/{chunk_id}")
        # AQE cannot tune streaming state partitions, so size them from the history unless the session sets a value.
        with default_settings(
            spark, {"spark.sql.shuffle.partitions": str(tasks_for(history_df))}
        ):
            query = start_query(
                read_inbox(spark, f"{folder}/inbox", table), f"{folder}/store"
            )
        query.awaitTermination()
    return TableStore(spark, f"{folder}/store")
