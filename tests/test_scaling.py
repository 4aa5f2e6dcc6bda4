"""Tests for query plan properties that matter at cluster scale."""

import pytest

from fieldstrata.operators import changes, exports, sizing
from fieldstrata.operators.keyed import latest
from fieldstrata.plans.catalog import all_queries
from fieldstrata.plans.statements import load_statements
from fieldstrata.sources.tables import read_table
from tests.support import assert_same_rows, get_query_plan, collect_rows, run_sql

NO_BROADCAST_CONF = {
    sizing.SMALL_TABLE_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_lookup_table_is_broadcast_only_below_size_threshold(
    spark, sample_dir, settings
):
    respondents_df = read_table(spark, sample_dir, "respondents")
    config_df = read_table(spark, sample_dir, "config_segments")
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "BroadcastHashJoin" in get_query_plan(
        sizing.lookup(respondents_df, config_df, "form_id")
    )
    settings({sizing.SMALL_TABLE_SETTING: "100"})
    assert "Broadcast" not in get_query_plan(
        sizing.lookup(respondents_df, config_df, "form_id")
    )
    assert sizing.materialize_if_small(config_df) is config_df


@pytest.mark.parametrize(
    "name", ["daily_change_counts", "hide_questions", "sync_incremental"]
)
def test_results_are_independent_of_time_zone_and_ansi_mode(
    spark, awkward_dir, settings, name
):
    settings(
        {
            "spark.sql.session.timeZone": "Pacific/Apia",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_same_rows(
        collect_rows(all_queries()[name](spark, awkward_dir)),
        run_sql(load_statements()[name], awkward_dir),
    )


def test_clean_submissions_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_query_plan(
        all_queries()["clean_submissions"](spark, sample_dir)
    )


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    plan = get_query_plan(
        latest(spark.range(100).selectExpr("id", "id div 50 AS key"), ["key"], ["id"]),
        "simple",
    )
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_cursor_filter_is_pushed_down_to_scan(spark, sample_dir):
    change_log_df = read_table(spark, sample_dir, "submissions")
    cursors = changes.cursors(
        change_log_df.selectExpr(
            "form_id", "TIMESTAMP_NTZ '2024-06-10 15:30:00' AS updated_at"
        ),
        change_log_df,
    )
    assert "GreaterThanOrEqual(date_de_modification,2024-06-10)" in get_query_plan(
        changes.get_states_since_cursor(change_log_df, cursors)
    )


def test_large_export_is_parsed_across_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(exports, "tasks_for", lambda files: 4)
    files_df = spark.range(1).selectExpr(
        "id AS file_id", r"repeat('a,b\n', 20001) AS body"
    )
    parsed_df = exports.records(files_df).selectExpr(
        "spark_partition_id() AS task", "record_no"
    )
    assert sorted(row["record_no"] for row in collect_rows(parsed_df)) == list(
        range(1, 20_001)
    )
    assert (
        max(row["count"] for row in parsed_df.groupBy("task").count().collect())
        < 10_000
    )


def test_collect_distinct_names_does_not_truncate(spark):
    assert sizing.collect_distinct_names(spark.range(60_000)) == list(range(60_000))


def test_broadcast_decision_uses_materialized_size_not_source_size(spark, settings):
    settings(
        {
            sizing.SMALL_TABLE_SETTING: "100000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    for length, is_broadcast in [(10, True), (100_000, False)]:
        materialized_df = sizing.materialize(
            spark.range(3).selectExpr("id", f"repeat('x', {length}) AS text")
        )
        assert (
            "Broadcast"
            in get_query_plan(sizing.lookup(spark.range(9), materialized_df, "id"))
        ) == is_broadcast


def test_inactive_form_does_not_widen_cursor_filter_of_other_forms(spark, sample_dir):
    change_log_df = read_table(spark, sample_dir, "submissions")
    watermarks = "(1L, TIMESTAMP_NTZ '2021-01-01'), (2L, TIMESTAMP_NTZ '2024-06-10')"
    synced_df = spark.sql(f"VALUES {watermarks} t(form_id, updated_at)")
    plan = get_query_plan(
        changes.get_states_since_cursor(
            change_log_df, changes.cursors(synced_df, synced_df)
        )
    )
    assert (
        "And(EqualTo(form_id,2),GreaterThanOrEqual(date_de_modification,2024-06-10))"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        *(
            "sync_incremental",
            "stream_sync_submissions",
            "stream_interview_outcomes",
            "scan_csv_exports",
        ),
    ],
)
def test_stored_result_is_a_simple_scan_and_is_not_collected_to_driver(
    spark, awkward_dir, settings, monkeypatch, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dataframe_cls = type(spark.range(0))
    collected_columns = set()
    original_to_arrow = dataframe_cls.toArrow
    monkeypatch.setattr(
        dataframe_cls,
        "toArrow",
        lambda df: collected_columns.update(df.columns) or original_to_arrow(df),
    )
    plan = get_query_plan(all_queries()[name](spark, awkward_dir))
    assert "Exchange" not in plan and "Join" not in plan
    assert not collected_columns & {"rule", "field_name", "caption", "id"}


def test_backtest_scans_survey_once(spark, sample_dir):
    assert (
        get_query_plan(
            all_queries()["backtest_model_versions"](spark, sample_dir), "simple"
        ).count("FileScan")
        == 1
    )
