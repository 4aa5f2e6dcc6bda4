"""Tests for how much data a sync scans and shuffles. The rows and the corrupt file are synthetic test data."""

from datetime import datetime

import pyarrow.parquet as pq

from fieldstrata.jobs import sync
from fieldstrata.operators import changes, sizing
from fieldstrata.operators.keyed import merge_changes
from fieldstrata.sources.synced_table import ROWS, SyncedTable
from fieldstrata.sources.tables import read_submissions
from tests.support import make_arrow_table, change, get_query_plan, table

MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def test_incremental_read_skips_files_without_new_arrivals(spark, tmp_path, settings):
    settings({sizing.SMALL_TABLE_SETTING: "-1"})
    for month in (1, 3):
        rows = [
            change(
                month,
                month,
                "2024-01-01 10:00:00",
                received_at=datetime(2024, month, 1),
            )
        ]
        pq.write_table(
            make_arrow_table("submissions", rows), tmp_path / f"month {month}%.parquet"
        )
    change_log_df = read_submissions(spark, str(tmp_path))
    cursors_df = spark.sql(
        "SELECT 1L AS form_id, TIMESTAMP_NTZ '2024-02-01' AS received_through"
    )
    assert (
        changes.get_arrivals_since_sync(
            change_log_df.union(change_log_df), cursors_df
        ).count()
        == 2
    )
    arrivals_df = changes.get_arrivals_since_sync(change_log_df, cursors_df)
    (tmp_path / "month 1%.parquet").write_text("no longer readable")
    assert [row["seq"] for row in arrivals_df.collect()] == [
        3
    ] and arrivals_df.columns == change_log_df.columns


def test_large_change_log_scan_uses_multiple_partitions_per_core(
    spark, tmp_path, settings, monkeypatch
):
    settings({sizing.SMALL_TABLE_SETTING: "-1"})
    min_partition_counts = []
    original_set_down = sync.set_down
    monkeypatch.setattr(
        sync,
        "set_down",
        lambda df: min_partition_counts.append(
            spark.conf.get(MIN_PARTITIONS_SETTING, "1")
        )
        or original_set_down(df),
    )
    for _ in range(2):
        sync.sync_submissions(
            table(spark, "submissions", [change(1, 1, "2024-03-01 10:00:00")]),
            str(tmp_path),
        )
    assert min(map(int, min_partition_counts)) > spark.sparkContext.defaultParallelism
    assert spark.conf.get(MIN_PARTITIONS_SETTING, None) is None


def test_stored_rows_are_shuffled_once_regardless_of_change_volume(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    target = SyncedTable(spark, str(tmp_path))
    plans = {}
    target.load(
        spark.sql("VALUES (1, 1, 'a'), (1, 2, 'b'), (1, 3, 'c') t(form_id, id, age)")
    )

    def capture_plan_and_write(name, df, *args):
        plans[name] = get_query_plan(df, "simple")
        return SyncedTable._write(target, name, df, *args)

    monkeypatch.setattr(target, "_write", capture_plan_and_write)
    target.apply(
        spark.sql(
            "VALUES (1, 1, 'x', false), (1, 2, 'y', true) t(form_id, id, age, is_deleted)"
        )
    )
    assert sorted(map(tuple, target.rows().collect())) == [(1, 1, "x"), (1, 3, "c")]
    assert plans[ROWS].count("Exchange") == 1


def test_merge_changes_preserves_null_keys_and_unmatched_duplicates(spark):
    target_df = spark.sql(
        "VALUES ('a', 1), ('b', 1), ('c', 2), ('d', 2), ('e', NULL) t(age, id)"
    )
    changes_df = spark.sql(
        "VALUES (2, 'f', false), (NULL, 'g', false), (NULL, 'h', true) t(id, age, is_deleted)"
    )
    merged_rows = merge_changes(target_df, changes_df, ["id"]).orderBy("age").collect()
    assert list(map(tuple, merged_rows)) == [
        (1, "a"),
        (1, "b"),
        (None, "e"),
        (2, "f"),
        (None, "g"),
    ]
