"""Derive current states, sync cursors, revision history and edits from the collection server's change log.

Throughout this module, ``raw_log`` holds raw rows and ``changes`` holds validated, cleaned rows. Rows may be
late, duplicated or out of order, so a submission's state depends on row contents, never on arrival order.
"""

from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldstrata.functions.names import quoted
from fieldstrata.functions.values import timestamp_ntz_literal
from fieldstrata.operators.cleaning import GPS_COLUMNS, accepted, find_raw_column_name
from fieldstrata.operators.keyed import latest
from fieldstrata.operators.sizing import (
    materialize,
    materialize_if_few_rows,
    lookup,
    prune_files,
)
from fieldstrata.variables import FIELD_VARIABLES

SUBMISSION_KEY = ("form_id", "id")

# Within the same second, a delete takes precedence over an upsert; remaining ties go to the highest seq.
RECENCY_COLUMNS = ("updated_at", "is_deleted", "seq")

CLEANED_COLUMNS = (
    "form_version",
    "created_at",
    "updated_at",
    "created_by",
    *GPS_COLUMNS,
    *FIELD_VARIABLES,
    "consent",
    "remarks",
)

# Submissions with more rows than this are hot keys: they are partitioned by day before sorting to limit skew.
HOT_KEY_ROW_THRESHOLD = 2_000


def filter_received_before(raw_log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the log rows received before ``cutoff``."""
    return raw_log.filter(F.col("received_at") < timestamp_ntz_literal(cutoff))


def filter_received_since(raw_log: DataFrame, cutoff: datetime) -> DataFrame:
    return raw_log.filter(F.col("received_at") >= timestamp_ntz_literal(cutoff))


def states(changes: DataFrame) -> DataFrame:
    """Return the latest row for each submission. Deleted submissions are kept as tombstones."""
    return latest(changes, SUBMISSION_KEY, RECENCY_COLUMNS)


def get_live_states(
    raw_log: DataFrame, variables: Collection[str] = FIELD_VARIABLES
) -> DataFrame:
    """Return the latest cleaned row for each submission, excluding deleted submissions."""
    return states(accepted(raw_log, variables)).filter("NOT is_deleted")


def count_deliveries(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*SUBMISSION_KEY).agg(
        F.count_distinct("seq").alias("n_deliveries")
    )


def cursors(table: DataFrame, forms: DataFrame) -> DataFrame:
    """Compute per-form sync cursors from a synced table or a summary of it.

    ``cursor_at`` is the latest update time, and ``received_through`` is the latest arrival time, if the log
    records one. Both are null for a ``form_id`` in ``forms`` that has no rows in ``table``.
    """
    received_at = (
        F.col("received_at")
        if "received_at" in table.columns
        else F.lit(None).cast("timestamp_ntz")
    )
    timestamps = table.select("form_id", "updated_at", received_at.alias("received_at"))
    by_form = timestamps.unionByName(
        forms.select("form_id"), allowMissingColumns=True
    ).groupBy("form_id")
    return materialize(
        by_form.agg(
            F.expr("max(updated_at) cursor_at"),
            F.expr("max(received_at) received_through"),
        )
    )


def get_states_since_cursor(
    raw_log: DataFrame,
    form_cursors: DataFrame,
    variables: Collection[str] = FIELD_VARIABLES,
) -> DataFrame:
    """Return the cleaned states, including tombstones, modified on or after their form's cursor date.

    A state is its submission's latest change, so the filter can be pushed ahead of :func:`states` without
    changing the result, and only the recent part of the log is shuffled. The raw timestamps sort correctly
    as strings.
    """
    recent_rows = _filter_by_watermark(
        raw_log,
        find_raw_column_name(raw_log, "date_de_modification"),
        form_cursors,
        "cursor_at",
    )
    return states(accepted(recent_rows, variables))


def get_arrivals_since_sync(raw_log: DataFrame, form_cursors: DataFrame) -> DataFrame:
    """Return the raw rows that their form's last sync may have missed. These are clustered in the newest files."""
    if "received_at" not in raw_log.columns:
        return raw_log
    return _filter_by_watermark(
        raw_log, "received_at", form_cursors, "received_through", by_file=True
    )


def _filter_by_watermark(
    raw_log: DataFrame,
    time_column: str,
    form_cursors: DataFrame,
    watermark_column: str,
    by_file: bool = False,
) -> DataFrame:
    """Keep rows on or after their form's watermark date. Forms with a null watermark keep all their rows.

    Forms are bucketed by watermark age and the scan gets one lower bound per bucket, so an inactive form does
    not force a read of every other form's history.
    """
    row_time = F.col(quoted(time_column))
    data_type = raw_log.schema[time_column].dataType
    watermarks = form_cursors.selectExpr(
        "form_id", f"date({watermark_column}) AS _since"
    )
    watermark_by_form = dict(watermarks.collect())
    age_buckets = defaultdict(dict)
    max_watermark = max(filter(None, watermark_by_form.values()), default=None)
    for form_id, watermark in watermark_by_form.items():
        age_buckets[watermark and (max_watermark - watermark).days.bit_length()][
            form_id
        ] = watermark
    scan_filter = F.col("form_id").isin(list(age_buckets.pop(None, ())))
    for bucket in age_buckets.values():
        scan_filter |= F.col("form_id").isin(list(bucket)) & (
            row_time >= F.lit(min(bucket.values()).isoformat()).cast(data_type)
        )
    exact_filter = F.isnull("_since") | (row_time >= F.col("_since").cast(data_type))
    candidates = (
        prune_files(raw_log.filter(scan_filter))
        if by_file
        else raw_log.filter(scan_filter)
    )
    return (
        lookup(candidates, watermarks, "form_id")
        .filter(exact_filter)
        .selectExpr(*map(quoted, raw_log.columns))
    )


def compute_sync_counts(
    form_cursors: DataFrame, fetched_states: DataFrame, row_counts: DataFrame
) -> DataFrame:
    """Return each form's sync cursor, upsert and delete counts, and the sum of ``n_rows`` in ``row_counts``."""
    combined = fetched_states.select("form_id", "is_deleted").unionByName(
        form_cursors, allowMissingColumns=True
    )
    combined = combined.unionByName(
        row_counts.select("form_id", "n_rows"), allowMissingColumns=True
    )
    return combined.groupBy("form_id").agg(
        F.expr("max(cursor_at) AS cursor_at"),
        F.expr("count_if(NOT is_deleted) AS n_upserted"),
        F.expr("count_if(is_deleted) AS n_deleted"),
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
    )


def compute_full_load_counts(row_counts: DataFrame) -> DataFrame:
    """Return the :func:`compute_sync_counts` metrics for a full load, which has no cursor and upserts every row."""
    form_totals = row_counts.groupBy("form_id").agg(F.sum("n_rows").alias("n_rows"))
    null_cursor = "CAST(NULL AS timestamp_ntz)"
    return form_totals.selectExpr(
        "form_id",
        f"{null_cursor} AS cursor_at",
        "n_rows AS n_upserted",
        "0L AS n_deleted",
        "n_rows",
    )


def build_revision_history(
    changes: DataFrame,
    tracked_columns: Sequence[str],
    busy_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Return one row per submission and ``updated_at``, linked to the previous and next revisions.

    Adds ``revision_no``, ``next_updated_at`` and ``previous``, a struct of the previous revision's
    ``tracked_columns``. To limit skew, submissions with more than ``busy_rows`` rows are partitioned by day
    (at most 86,400 revisions each). Days are linked through one summary row each, so no single task has to
    sort all rows of a hot key.
    """
    hot_keys = (
        changes.groupBy(*SUBMISSION_KEY).count().filter(F.col("count") > busy_rows)
    )
    hot_keys = materialize_if_few_rows(
        hot_keys.selectExpr(*SUBMISSION_KEY, "true AS is_busy")
    )

    def get_bucketed_revisions(join_type: str) -> DataFrame:
        deduplicated = latest(
            lookup(changes, hot_keys, SUBMISSION_KEY, join_type),
            [*SUBMISSION_KEY, "updated_at"],
            RECENCY_COLUMNS[1:],
        )
        day_bucket = F.expr("IF(is_busy, date(updated_at), NULL)")
        return deduplicated.withColumns(
            {"day": day_bucket, "carried": F.struct(*tracked_columns)}
        )

    cross_day_window = Window.partitionBy(*SUBMISSION_KEY).orderBy("day")
    day_boundaries = (
        get_bucketed_revisions("inner")
        .groupBy(*SUBMISSION_KEY, "day")
        .agg(
            F.count("*").alias("n"),
            F.min("updated_at").alias("first_at"),
            F.max_by("carried", "updated_at").alias("last"),
        )
        .select(
            *SUBMISSION_KEY,
            "day",
            (F.sum("n").over(cross_day_window) - F.col("n")).alias("n_earlier"),
            F.lead("first_at").over(cross_day_window).alias("next_day_at"),
            F.lag("last").over(cross_day_window).alias("day_before"),
        )
    )
    bucket_window = Window.partitionBy(*SUBMISSION_KEY, "day").orderBy("updated_at")
    return lookup(
        get_bucketed_revisions("left"), day_boundaries, [*SUBMISSION_KEY, "day"]
    ).select(
        *changes.columns,
        (F.coalesce("n_earlier", F.lit(0)) + F.row_number().over(bucket_window))
        .cast("int")
        .alias("revision_no"),
        F.coalesce(F.lead("updated_at").over(bucket_window), "next_day_at").alias(
            "next_updated_at"
        ),
        F.coalesce(F.lag("carried").over(bucket_window), "day_before").alias(
            "previous"
        ),
    )


def validity_periods(
    changes: DataFrame, busy_rows: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Return the SCD Type 2 history: each revision with ``valid_from``, ``valid_to`` and ``is_current``."""
    return build_revision_history(changes, ["seq"], busy_rows).selectExpr(
        "* EXCEPT (next_updated_at, previous)",
        "updated_at AS valid_from",
        "next_updated_at AS valid_to",
        "next_updated_at IS NULL AND NOT is_deleted AS is_current",
    )


def snapshot_as_of(periods: DataFrame, as_of: datetime) -> DataFrame:
    """Return the non-deleted rows of :func:`validity_periods` that were valid at ``as_of``."""
    as_of_literal = timestamp_ntz_literal(as_of)
    is_expired = (F.col("valid_to") <= as_of_literal).eqNullSafe(True)
    return periods.filter(
        (F.col("valid_from") <= as_of_literal) & ~is_expired & ~F.col("is_deleted")
    )


def answer_edits(
    changes: DataFrame,
    variables: Sequence[str] = FIELD_VARIABLES,
    busy_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Return one row per answer that was ``filled``, ``cleared`` or ``changed`` between consecutive upserts."""
    answer_pairs = (
        f"struct('{name}' variable, previous.{name} old_answer, {name} new_answer)"
        for name in variables
    )
    change_type = "CASE WHEN old_answer IS NULL THEN 'filled' WHEN new_answer IS NULL THEN 'cleared' ELSE 'changed' END"
    return (
        build_revision_history(changes.filter("NOT is_deleted"), variables, busy_rows)
        .filter("previous IS NOT NULL")
        .selectExpr(
            *SUBMISSION_KEY,
            "updated_at",
            "created_by",
            f"inline(array({', '.join(answer_pairs)}))",
        )
        .filter("old_answer IS DISTINCT FROM new_answer")
        .select(
            *SUBMISSION_KEY,
            "updated_at",
            "variable",
            "created_by",
            "old_answer",
            "new_answer",
        )
        .withColumn("change", F.expr(change_type))
    )


def count_daily_deliveries(changes: DataFrame) -> DataFrame:
    """Count upserts, deletes and late-arriving changes per form and arrival day.

    A change is late if it is dated before the cursor of a daily sync. The running high-water mark is computed
    over rows pre-aggregated by arrival day and update day, not over the individual changes.
    """
    deliveries = changes.select(
        "seq", "form_id", "is_deleted", "received_at", "updated_at"
    ).distinct()
    day_pair_counts = deliveries.groupBy(
        "form_id",
        F.to_date("received_at").alias("received_day"),
        F.to_date("updated_at").alias("updated_day"),
    ).agg(
        F.expr("count_if(NOT is_deleted) AS n_upserts"),
        F.expr("count_if(is_deleted) AS n_deletes"),
        F.expr("max(updated_at) FILTER (WHERE NOT is_deleted) AS last_save"),
    )
    prior_days_window = (
        Window.partitionBy("form_id")
        .orderBy(F.unix_date("received_day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        day_pair_counts.withColumn("mark", F.max("last_save").over(prior_days_window))
        .withColumn(
            "days_behind", F.expr("greatest(datediff(date(mark), updated_day), 0)")
        )
        .groupBy("form_id", "received_day")
        .agg(
            F.sum("n_upserts").alias("n_upserts"),
            F.sum("n_deletes").alias("n_deletes"),
            F.max("mark").alias("high_water_mark"),
            F.expr("sum(IF(days_behind > 0, n_upserts + n_deletes, 0)) AS n_behind"),
            F.max("days_behind").alias("max_days_behind"),
        )
    )
