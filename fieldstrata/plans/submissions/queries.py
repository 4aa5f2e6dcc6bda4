"""Row-level queries on the change log, and the submission states and histories derived from it."""

from pyspark.sql import DataFrame, SparkSession

from fieldstrata.jobs import maintenance
from fieldstrata.operators import changes, cleaning
from fieldstrata.operators.changes import CLEANED_COLUMNS, SUBMISSION_KEY
from fieldstrata.sources.files import work_folder
from fieldstrata.sources.store import TableStore
from fieldstrata.sources.synced_table import REJECTED
from fieldstrata.sources.tables import read_table


def _load_valid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.accepted(read_table(spark, data_dir, "submissions"))


def clean_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every raw row permissively: values that cannot be cast become null."""
    cleaned_df = cleaning.clean(read_table(spark, data_dir, "submissions"))
    return cleaned_df.select(
        "seq", "form_id", "is_deleted", "is_valid", "id", *CLEANED_COLUMNS
    )


def quarantine_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and quarantined rows separately, and return one row per invalid field."""
    store = TableStore(spark, work_folder(spark, "quarantine"))
    maintenance.quarantine(read_table(spark, data_dir, "submissions"), store)
    errors_df = store.read(REJECTED).selectExpr("seq", "form_id", "inline(faults)")
    return errors_df.select("seq", "column_name", "form_id", "reason", "raw_value")


def merge_question_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per delivery and variable, which copy of the question is used and whether the copies conflict."""
    change_log = read_table(spark, data_dir, "submissions")
    form_fields = read_table(spark, data_dir, "form_fields")
    return cleaning.build_merge_report(change_log, form_fields)


def latest_submission_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change log to the latest state of each submission, including deleted ones."""
    valid_df = _load_valid_changes(spark, data_dir)
    states_with_counts_df = changes.states(valid_df).join(
        changes.count_deliveries(valid_df), list(SUBMISSION_KEY)
    )
    return states_with_counts_df.select(
        *SUBMISSION_KEY, "seq", "is_deleted", "n_deliveries", *CLEANED_COLUMNS
    )


def submission_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each submission revision (SCD Type 2 history)."""
    return changes.validity_periods(_load_valid_changes(spark, data_dir)).select(
        *SUBMISSION_KEY,
        "revision_no",
        "valid_from",
        "valid_to",
        "seq",
        "is_deleted",
        "created_by",
        "is_current"
    )


def answer_edit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every answer that was filled, cleared or changed after the first save."""
    return changes.answer_edits(_load_valid_changes(spark, data_dir))


def daily_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upserts and deletes per form and day, and how many of them a daily sync would miss."""
    return changes.count_daily_deliveries(_load_valid_changes(spark, data_dir))
