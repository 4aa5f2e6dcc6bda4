"""Queries that backfill each streaming job from a full input table and return its stored output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldstrata.operators.changes import CLEANED_COLUMNS, SUBMISSION_KEY
from fieldstrata.operators.interviews import INTERVIEW_KEY
from fieldstrata.operators.routing import REPORT_THRESHOLD
from fieldstrata.plans.inputs import load_current_forest
from fieldstrata.sources.files import work_folder
from fieldstrata.sources.tables import read_table
from fieldstrata.streaming import exports, interviews, submissions
from fieldstrata.streaming.backfill import backfill


def stream_sync_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live submissions, maintained from upserts and deletes that may arrive out of order."""
    store = backfill(
        spark,
        data_dir,
        "submissions",
        submissions.start_sync,
        work_folder(spark, "stream"),
    )
    return submissions.read_live_rows(store).select(
        *SUBMISSION_KEY, "seq", *CLEANED_COLUMNS
    )


def stream_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live submissions per segment, incrementally applying inserts, updates and deletes."""
    forest = load_current_forest(spark, data_dir)
    start_query = partial(
        submissions.start_segment_counts, forest=forest, threshold=REPORT_THRESHOLD
    )
    return backfill(
        spark, data_dir, "submissions", start_query, work_folder(spark, "stream")
    ).read("counts")


def stream_field_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily field activity per form, deduplicating deliveries and tracking late arrivals."""
    store = backfill(
        spark,
        data_dir,
        "submissions",
        submissions.start_field_activity,
        work_folder(spark, "stream"),
    )
    return store.read("daily")


def stream_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion ledger of accepted and rejected rows per export file."""
    start_query = partial(
        exports.start_intake, form_fields=read_table(spark, data_dir, "form_fields")
    )
    return backfill(
        spark, data_dir, "export_files", start_query, work_folder(spark, "stream")
    ).read("ledger")


def stream_interview_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each interview's progress and segment from individual answer events."""
    start_query = partial(
        interviews.start_outcomes, forest=load_current_forest(spark, data_dir)
    )
    store = backfill(
        spark, data_dir, "node_answers", start_query, work_folder(spark, "stream")
    )
    return store.read(interviews.OUTCOMES_TABLE.name).select(
        *INTERVIEW_KEY,
        "node_id",
        "status",
        "segment",
        "next_variable",
        "n_nodes",
        "last_answered_at"
    )
