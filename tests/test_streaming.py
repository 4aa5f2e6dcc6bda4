"""Tests for late-arriving data, batch replays and restarts in the streaming jobs."""

from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fieldstrata.sources.keyed_table import RANGE_BITS
from fieldstrata.sources.store import TableStore
from fieldstrata.streaming import interviews, submissions
from fieldstrata.streaming.batches import read_inbox
from tests.support import (
    make_arrow_table,
    change,
    delivery,
    make_forest,
    questions,
    collect_rows,
    make_right_skewed_tree,
    table,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to the inbox, runs a streaming job to completion and returns its store."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_stream(start_query, *rows: dict) -> TableStore:
        if rows:
            pq.write_table(
                make_arrow_table("submissions", list(rows)),
                inbox / f"{len(list(inbox.iterdir()))}.parquet",
            )
        start_query(
            read_inbox(spark, str(inbox), "submissions"), f"{tmp_path}/store"
        ).awaitTermination()
        return TableStore(spark, f"{tmp_path}/store")

    return run_stream


def test_deleted_submission_is_restored_only_by_newer_update(deliver):
    def sync_and_get_live_seqs(*rows: dict) -> list[int]:
        return [
            row["seq"]
            for row in collect_rows(
                submissions.read_live_rows(deliver(submissions.start_sync, *rows))
            )
        ]

    assert (
        sync_and_get_live_seqs(
            change(1, 7, "2024-01-02 00:00:00", is_deleted=True),
            change(2, 7, "yesterday"),
        )
        == []
    )
    assert (
        sync_and_get_live_seqs(
            change(3, 7, "2024-01-01 00:00:00"), change(4, 7, "2024-01-02 00:00:00")
        )
        == []
    )
    assert sync_and_get_live_seqs(change(5, "007", "2024-01-03 00:00:00")) == [5]
    assert deliver(submissions.start_sync).n_rows("rejected") == 1


@pytest.mark.parametrize("stops_after_publishing", [False, True])
def test_failed_batch_is_counted_exactly_once_after_replay(
    spark, deliver, monkeypatch, stops_after_publishing
):
    start_query = partial(
        submissions.start_segment_counts,
        forest=make_forest(spark, make_right_skewed_tree(1)),
    )
    original_publish = TableStore.publish

    def run_segment_counts(*rows: dict) -> dict:
        return {
            row["segment"]: row["n_submissions"]
            for row in collect_rows(deliver(start_query, *rows).read("counts"))
        }

    def failing_publish(store: TableStore, **info) -> None:
        if stops_after_publishing:
            original_publish(store, **info)
        raise RuntimeError("stopped")

    assert run_segment_counts(
        *(change(n, n, "2024-01-01 00:00:00", age_q7d1="0") for n in (1, 2, 3))
    ) == {"b": 3}
    updates = change(4, 1, "2024-01-02 00:00:00", age_q7d1="5"), change(
        5, 2, "2024-01-02 00:00:00", is_deleted=True
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(TableStore, "publish", failing_publish)
        run_segment_counts(*updates)
    assert run_segment_counts() == {"a": 1, "b": 1}


def test_late_count_is_corrected_by_duplicate_with_earlier_received_at(
    deliver, tmp_path
):
    def run_daily_counts(*rows: dict) -> tuple:
        [row] = collect_rows(
            deliver(submissions.start_field_activity, *rows).read("daily")
        )
        return row["n_saves"], row["n_submissions"], row["n_late"]

    assert run_daily_counts(
        change(2, 1, "2024-01-01 00:00:00", received_at=datetime(2024, 1, 2, 0, 0, 1))
    ) == (1, 1, 1)
    # Delete the checkpoint's commit files so that Spark replays the already published batch.
    for commit_file in (tmp_path / "store" / "_checkpoint" / "commits").iterdir():
        commit_file.unlink()
    assert run_daily_counts() == (1, 1, 1)
    assert run_daily_counts(
        change(1, 1, "2024-01-01 00:00:00", received_at=datetime(2024, 1, 2))
    ) == (1, 1, 0)


def test_batch_rewrites_only_affected_partitions(deliver):
    keys = [(1, 1), (1, 1 << RANGE_BITS), (2, 1)]
    initial_store = deliver(
        submissions.start_sync,
        *(change(1, key, "2024-01-01 00:00:00", form_id=f) for f, key in keys),
    )
    updated_store = deliver(submissions.start_sync, change(2, 1, "2024-01-02 00:00:00"))
    before = initial_store.parts("states")
    after = updated_store.parts("states")
    assert {
        partition for partition in after if after[partition] == before[partition]
    } == {"1_1", "2_0"}
    assert sorted(
        row["seq"] for row in collect_rows(submissions.read_live_rows(updated_store))
    ) == [1, 1, 2]


def test_columns_are_merged_using_each_files_column_order_and_form(
    spark, tmp_path, deliver
):
    form_fields_df = table(
        spark, "form_fields", questions(1, "age_a", "roof_a") + questions(2, "roof_a")
    )
    start_query = partial(submissions.start_sync, form_fields=form_fields_df)

    def write_inbox_file(key: int, form_id: int, **answers: str) -> None:
        arrow_table = delivery(
            [change(key, key, "2024-01-01 00:00:00", form_id=form_id, **answers)]
        )
        pq.write_table(arrow_table, tmp_path / "inbox" / f"delivery {key}.parquet")

    write_inbox_file(1, 1, age_a="10", age_b="11")
    deliver(start_query)
    write_inbox_file(2, 1, age_b="21", age_a="20", roof_a="metal")
    write_inbox_file(3, 1, age_new="32", age_a="30", age_b="31")
    write_inbox_file(4, 2, age_a="40", roof_b="thatch")
    store = deliver(start_query)
    assert sorted(
        map(
            tuple,
            submissions.read_live_rows(store)
            .select("id", "age", "age_a", "roof")
            .collect(),
        )
    ) == [
        (1, "10", None, None),
        (2, "21", None, "metal"),
        (3, "32", None, None),
        (4, None, "40", "thatch"),
    ]
    assert {"column_name": "roof", "edition": 2} in collect_rows(
        store.read("added_columns")
    )


def test_changed_table_excludes_unchanged_outcomes(spark, tmp_path):
    forest = make_forest(spark, make_right_skewed_tree(2))
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_and_get_changed_outcomes(*answers: tuple[int, int, str]) -> dict:
        base_row = {"form_id": 1, "tree": "single", "variable": "age"}
        rows = [
            base_row
            | {
                "answer_id": n,
                "respondent_id": respondent_id,
                "node_no": n,
                "answer": a,
            }
            for respondent_id, n, a in answers
        ]
        pq.write_table(
            make_arrow_table("node_answers", rows),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
        stream_df = read_inbox(spark, str(inbox), "node_answers")
        interviews.start_outcomes(
            stream_df, f"{tmp_path}/store", forest
        ).awaitTermination()
        return dict(
            TableStore(spark, f"{tmp_path}/store")
            .read("changed")
            .select("respondent_id", "status")
            .collect()
        )

    assert run_and_get_changed_outcomes((1, 1, "5"), (2, 1, "5")) == {
        1: "missing_answer",
        2: "missing_answer",
    }
    assert run_and_get_changed_outcomes((1, 1, "5"), (2, 3, "5")) == {2: "leaf"}
