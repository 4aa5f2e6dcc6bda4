"""Sync a stored submissions table with the collection server."""

import logging
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fieldstrata.functions.names import quoted
from fieldstrata.operators import changes, cleaning
from fieldstrata.operators.keyed import delete_by_keys
from fieldstrata.operators.sizing import is_small, prune_files, skewed_task_count
from fieldstrata.session import default_settings, run_concurrently
from fieldstrata.sources.csv_export import export_csv
from fieldstrata.sources.store import set_down
from fieldstrata.sources.synced_table import (
    DEFAULT_TABLE,
    REJECTED,
    ROWS,
    RUN_LOG,
    SyncedTable,
)
from fieldstrata.variables import FIELD_VARIABLES

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncReport:
    """Summary of a sync run. ``mode`` is ``full``, ``incremental`` or ``unchanged``.

    The upsert and delete counts include every fetched record, whether or not it changed the table.
    """

    mode: str
    n_upserted: int = 0
    n_deleted: int = 0
    n_exported: int = 0


def sync_submissions(
    log: DataFrame,
    warehouse: str,
    *,
    forms: Sequence[int] | None = None,
    table: str = DEFAULT_TABLE,
    csv_path: str | None = None,
    force: bool = False,
    variables: Collection[str] = FIELD_VARIABLES,
    run_no: int | None = None,
) -> SyncReport:
    """Sync ``table`` with the raw submissions in ``log``, and export the full table if ``csv_path`` is given.

    If the table does not exist or ``force`` is set, run a full load of the live submissions of ``forms``.
    Otherwise load each form incrementally, starting on the date of its latest stored change. Incremental loads
    miss late-arriving changes dated before that cursor; a forced run picks them up. ``variables`` lists the
    variables whose duplicate columns are merged. ``run_no`` identifies the run in the run log and
    auto-increments by default.
    """
    target = SyncedTable(log.sparkSession, warehouse, table)
    report = stage_sync(
        log, target, forms=forms, force=force, variables=variables, run_no=run_no
    )
    return publish_sync(target, report, csv_path)


def stage_sync(
    log: DataFrame,
    target: SyncedTable,
    *,
    forms: Sequence[int] | None = None,
    force: bool = False,
    variables: Collection[str] = FIELD_VARIABLES,
    run_no: int | None = None,
) -> SyncReport:
    """Stage the next version of the target table. The current version stays in place until it is published."""
    log = prune_files(of_forms(log, forms))
    if force or ROWS not in target:
        with _use_small_scan_partitions(log):
            _run_full_load(log, target, forms, variables)
        mode = "full"
        counts_df = changes.compute_full_load_counts(of_forms(target.marks(), forms))
    else:
        cursors = changes.cursors(
            of_forms(target.marks(), forms), resolve_forms_to_sync(log, forms)
        )
        with _use_small_scan_partitions(log):
            (changes_df, n_changes), (invalid_df, _) = run_concurrently(
                target.spark,
                lambda: set_down(
                    changes.get_states_since_cursor(log, cursors, variables)
                ),
                lambda: set_down(_find_new_invalid_rows(log, cursors, target)),
            )
        if not n_changes:
            return SyncReport("unchanged")
        run_concurrently(
            target.spark,
            lambda: target.apply(changes_df),
            lambda: target.append(REJECTED, invalid_df),
        )
        mode = "incremental"
        counts_df = changes.compute_sync_counts(
            cursors, changes_df, of_forms(target.marks(), forms)
        )

    metrics = Observation()
    run_log_df = counts_df.observe(
        metrics,
        F.expr("coalesce(sum(n_upserted), 0) AS n_upserted"),
        F.expr("coalesce(sum(n_deleted), 0) AS n_deleted"),
    )
    target.append(
        RUN_LOG,
        run_log_df.withColumn(
            "run_no", F.lit(target.edition + 1 if run_no is None else run_no)
        ),
    )
    return SyncReport(mode, **metrics.get)


def publish_sync(
    target: SyncedTable, report: SyncReport, csv_path: str | None = None
) -> SyncReport:
    """Export and publish a staged sync. The table is published last so that a restart retries a failed export."""
    if report.mode != "unchanged":
        if csv_path:
            report = replace(
                report, n_exported=export_csv(target.rows(), csv_path).n_rows
            )
        target.publish(**asdict(report))
    logger.info(
        "synced %s: %s; %d invalid rows are set aside",
        target.root,
        report,
        target.n_rows(REJECTED),
    )
    return report


def of_forms(df: DataFrame, forms: Sequence[int] | None) -> DataFrame:
    """Filter to the given form IDs, or return all rows if ``forms`` is None."""
    return df if forms is None else df.filter(F.col("form_id").isin(list(forms)))


def resolve_forms_to_sync(log: DataFrame, forms: Sequence[int] | None) -> DataFrame:
    """Return the form IDs to sync. If none are specified, scan the log's ``form_id`` column to detect new forms."""
    if forms is None:
        return log.select("form_id")
    return log.sparkSession.range(1).select(
        F.explode(F.lit(list(forms)).cast("array<bigint>")).alias("form_id")
    )


def _use_small_scan_partitions(log: DataFrame) -> AbstractContextManager:
    """Scan a large log in small partitions. A run's rows are contiguous, so cleaning would skew onto a few tasks."""
    conf = (
        {}
        if is_small(log)
        else {"spark.sql.files.minPartitionNum": str(skewed_task_count(log))}
    )
    return default_settings(log.sparkSession, conf)


def _run_full_load(
    log: DataFrame,
    target: SyncedTable,
    forms: Sequence[int] | None,
    variables: Collection[str],
) -> None:
    live_df, invalid_df = changes.get_live_states(log, variables).drop(
        "is_deleted"
    ), cleaning.rejected(log)
    if forms is not None and ROWS in target:
        other_forms_invalid_df = target.read(REJECTED).filter(
            ~F.col("form_id").isin(list(forms))
        )
        invalid_df = invalid_df.unionByName(
            other_forms_invalid_df, allowMissingColumns=True
        )
    run_concurrently(
        target.spark,
        lambda: target.load(live_df, forms),
        lambda: target.replace(REJECTED, invalid_df),
    )


def _find_new_invalid_rows(
    log: DataFrame, cursors: DataFrame, target: SyncedTable
) -> DataFrame:
    """Return invalid rows not yet quarantined. Filter by arrival time, since their own dates are unreliable."""
    invalid_df = cleaning.rejected(changes.get_arrivals_since_sync(log, cursors))
    existing_df = changes.get_arrivals_since_sync(target.read(REJECTED), cursors)
    row_key = F.struct(
        *(quoted(name) for name in invalid_df.columns if name in existing_df.columns)
    ).alias("_cells")
    return delete_by_keys(
        invalid_df.select("*", row_key), existing_df.select(row_key)
    ).drop("_cells")
