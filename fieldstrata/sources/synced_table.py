"""The stored submissions table, in which a sync reads and rewrites only the affected partitions."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstrata.functions.names import validate_table_name
from fieldstrata.operators.changes import SUBMISSION_KEY
from fieldstrata.operators.keyed import merge_changes, stacked
from fieldstrata.sources.keyed_table import KeyedTable, PartitionRewrite, parse_form_id
from fieldstrata.sources.store import PARTITION_COLUMN, TableStore, by_part

DEFAULT_TABLE = "form_submissions"

# Tables in the store: live submissions, per-partition row counts and high watermarks, rejected
# rows with their validation errors, and the run log.
ROWS = "rows"
MARKS = "marks"
REJECTED = "rejected"
RUN_LOG = "run_log"

_LIVE_TABLE = KeyedTable(ROWS)


class SyncedTable(TableStore):
    """The table ``name`` under ``warehouse``, with one row per live submission."""

    def __init__(self, spark: SparkSession, warehouse: str, name: str = DEFAULT_TABLE):
        super().__init__(spark, f"{warehouse}/{validate_table_name(name)}")

    def rows(self) -> DataFrame:
        return self.read(ROWS)

    def marks(self) -> DataFrame:
        """Return each partition's form, ``n_rows`` and high watermarks, which let a sync avoid a full scan."""
        return (
            self.read(MARKS)
            if MARKS in self
            else self.replace(MARKS, _compute_partition_watermarks(self.rows()))
        )

    def load(self, df: DataFrame, forms: Collection[int] | None = None) -> DataFrame:
        """Overwrite the given forms (all if ``None``) with ``df`` and return it read back from storage."""
        is_full_load = forms is None or ROWS not in self
        self.forget(MARKS)
        return _LIVE_TABLE.rewrite(
            self,
            (
                None
                if is_full_load
                else {p for p in self.parts(ROWS) if parse_form_id(p) in forms}
            ),
            df,
        )

    def update(
        self, batch_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> PartitionRewrite:
        """Rewrite the partitions that contain the batch's submissions by applying ``transform`` to their rows."""
        partitions = _LIVE_TABLE.parts_of(batch_df)
        before_df = self.read(ROWS, partitions)
        after_df = _LIVE_TABLE.rewrite(self, partitions, transform(before_df))
        if MARKS in self:
            self.replace(
                MARKS,
                stacked(
                    [
                        _compute_partition_watermarks(after_df),
                        self.read(MARKS).filter(
                            ~F.col(PARTITION_COLUMN).isin(partitions)
                        ),
                    ]
                ),
            )
        return PartitionRewrite(partitions, before_df, after_df)

    def apply(self, changes_df: DataFrame) -> None:
        """Apply upserts and deletes, given one row per submission with an ``is_deleted`` flag.

        Every column in ``changes_df`` is overwritten, even with null. Other columns keep their existing values.
        """

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            missing_columns = [
                name for name in existing_df.columns if name not in changes_df.columns
            ]
            full_changes_df = (
                changes_df.join(
                    existing_df.select(*SUBMISSION_KEY, *missing_columns),
                    list(SUBMISSION_KEY),
                    "left",
                )
                if missing_columns
                else changes_df
            )
            target_df, source_df = (
                df.withColumn(PARTITION_COLUMN, _LIVE_TABLE.part())
                for df in (existing_df, full_changes_df)
            )
            return merge_changes(
                target_df, source_df, (PARTITION_COLUMN, *SUBMISSION_KEY), by_part
            )

        self.update(changes_df, apply_changes)


def _compute_partition_watermarks(df: DataFrame) -> DataFrame:
    max_timestamps = (
        F.max(name).alias(name)
        for name in ("updated_at", "received_at")
        if name in df.columns
    )
    return df.groupBy("form_id", _LIVE_TABLE.part().alias(PARTITION_COLUMN)).agg(
        F.count("*").alias("n_rows"), *max_timestamps
    )
