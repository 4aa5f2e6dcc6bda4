"""Streaming jobs that maintain tables from raw save and delete events.

None of these jobs uses a watermark, because edits can arrive weeks late and must still be processed.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldstrata.operators import cleaning
from fieldstrata.operators.changes import RECENCY_COLUMNS, SUBMISSION_KEY, states
from fieldstrata.operators.forest import Forest
from fieldstrata.operators.keyed import latest, stacked
from fieldstrata.operators.routing import (
    is_low_confidence,
    route_respondents,
    segment_or_unassigned,
)
from fieldstrata.session import default_settings, run_concurrently
from fieldstrata.sources.keyed_table import KeyedTable
from fieldstrata.sources.store import TableStore
from fieldstrata.streaming.batches import publish_batches, publish_deliveries
from fieldstrata.variables import LOCATION

logger = logging.getLogger(__name__)

# Deletions are retained as tombstones, so that a late-arriving older save cannot undo them.
STATES_TABLE = KeyedTable("states")

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_sync(
    inbox: DataFrame,
    root: str,
    form_fields: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the latest cleaned state of every submission, and append invalid rows to ``rejected``.

    Duplicate question columns are coalesced using each form's definition or, without ``form_fields``, into the
    standard variables. New columns are added to the schema, read as null for older rows, and are recorded in
    ``added_columns``.
    """

    def clean_submissions(raw_df: DataFrame) -> DataFrame:
        if form_fields is None:
            return cleaning.accepted(raw_df)
        return cleaning.accepted(
            cleaning.coalesce_copies_by_form(raw_df, form_fields), variables=()
        )

    def apply_batch(batch_dfs: list[DataFrame], store: TableStore) -> None:
        (_, before_df, after_df), _ = run_concurrently(
            store.spark,
            lambda: STATES_TABLE.merge(
                store, stacked(map(clean_submissions, batch_dfs)), states
            ),
            lambda: store.append(
                "rejected", stacked(map(cleaning.rejected, batch_dfs))
            ),
        )
        if added_columns := [
            name for name in after_df.columns if name not in before_df.columns
        ]:
            logger.info("%s gains the columns %s", root, added_columns)
            column_names = F.explode(F.lit(added_columns)).alias("column_name")
            store.append(
                "added_columns",
                store.spark.range(1).select(
                    column_names, F.lit(store.edition + 1).alias("edition")
                ),
            )

    return publish_deliveries(inbox, root, apply_batch, interval)


def read_live_rows(store: TableStore) -> DataFrame:
    """Read the non-deleted submissions from a store maintained by :func:`start_sync`."""
    return store.read(STATES_TABLE.name).filter("NOT is_deleted")


def start_segment_counts(
    inbox: DataFrame,
    root: str,
    forest: Forest,
    threshold: float = 0,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``counts`` of live submissions per form and segment.

    For each affected partition, the pre-merge states are subtracted from the totals and the post-merge states added.
    Stale and duplicate rows leave the state unchanged, so they have no net effect.
    """
    metric_conditions = {
        "n_submissions": F.lit(True),
        "n_dead_end": F.col("status") == "dead_end",
        "n_low_confidence": is_low_confidence(threshold),
    }

    def apply_batch(batch_dfs: list[DataFrame], store: TableStore) -> None:
        empty_location_df = store.spark.range(0).selectExpr(
            f"string(NULL) AS {LOCATION}"
        )
        classified_df = route_respondents(
            stacked([*map(cleaning.accepted, batch_dfs), empty_location_df]),
            forest,
            LOCATION,
        ).select(
            *SUBMISSION_KEY,
            *RECENCY_COLUMNS,
            segment_or_unassigned(),
            *(
                (~F.col("is_deleted") & condition).cast("bigint").alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
        _, before_df, after_df = STATES_TABLE.merge(store, classified_df, states)
        previous_totals = [store.read("counts")] if "counts" in store else []
        signed_counts_df = stacked(
            [
                after_df,
                before_df.withColumns(
                    {name: -F.col(name) for name in metric_conditions}
                ),
                *previous_totals,
            ]
        )
        totals_df = signed_counts_df.groupBy("form_id", "segment").agg(
            *(F.sum(name).alias(name) for name in metric_conditions)
        )
        store.replace("counts", totals_df.filter("n_submissions > 0"))

    return publish_deliveries(inbox, root, apply_batch, interval)


def start_field_activity(
    log: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily`` counts of saves, deletions, submissions and late changes, by change date.

    Each row is exploded into up to three facts: the change occurred, its submission was active that day, and
    the change arrived on time. Spark's state store deduplicates the facts, so their counts never decrease. A
    change counts as late until an on-time delivery of it is seen, regardless of processing order.
    """
    facts_sql = f"array('change', 'submission', IF(received_at <= updated_at + {LATENESS_THRESHOLD}, 'in_time', NULL))"
    daily_df = (
        cleaning.accepted(log)
        .withColumn("fact", F.explode(F.expr(facts_sql)))
        .filter("fact IS NOT NULL")
        .selectExpr(
            *SUBMISSION_KEY,
            "fact",
            "date(updated_at) AS day",
            "IF(fact = 'submission', NULL, updated_at) AS updated_at",
            "IF(fact = 'submission', NULL, is_deleted) AS is_deleted",
        )
        .dropDuplicates()
        .groupBy("form_id", "day")
        .agg(
            F.expr("count_if(fact = 'change' AND NOT is_deleted) AS n_saves"),
            F.expr("count_if(fact = 'change' AND is_deleted) AS n_deletions"),
            F.expr("count_if(fact = 'submission') AS n_submissions"),
            F.expr("count_if(fact = 'change') - count_if(fact = 'in_time') AS n_late"),
        )
    )

    def apply_batch(updates_df: DataFrame, store: TableStore) -> None:
        counts_df = updates_df.withColumn("is_new", F.lit(True))
        if "daily" in store:
            counts_df = counts_df.unionByName(
                store.read("daily").withColumn("is_new", F.lit(False))
            )
        store.replace(
            "daily", latest(counts_df, ["form_id", "day"], ["is_new"]).drop("is_new")
        )

    # The deduplication state is never evicted, so keep it on disk in RocksDB rather than on the executor heap.
    with default_settings(log.sparkSession, ROCKSDB_STATE_SETTINGS):
        return publish_batches(
            daily_df, root, apply_batch, interval, output_mode="update"
        )
