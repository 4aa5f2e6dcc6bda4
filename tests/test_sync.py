"""Tests for the sync job and related sources and jobs. Unusual text values are synthetic test data."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import functions as F

from fieldstrata.jobs import maintenance
from fieldstrata.jobs.remote_sync import sync_database
from fieldstrata.jobs.sync import SyncReport, stage_sync, sync_submissions
from fieldstrata.plans.sync import queries
from fieldstrata.sources.collection_server import BLOCK_BYTES, fetch_submissions
from fieldstrata.sources.csv_export import read_export
from fieldstrata.sources.database import DatabaseTable, get_database_url
from fieldstrata.sources.keyed_table import RANGE_BITS
from fieldstrata.sources.synced_table import SyncedTable
from tests.support import (
    assert_same_rows,
    change,
    delivery,
    questions,
    collect_rows,
    table,
    write_tables,
)

EARLY_CHANGES = [
    change(1, 1, "2024-03-01 10:00:00", age_q7d1="20"),
    change(2, 2, "2024-03-05 10:00:00", age_q7d1="30"),
    change(3, 3, "2024-03-02 10:00:00", age_q7d1="40"),
    change(4, None, "2024-03-02 10:00:00"),
    change(5, 1, "2024-01-01 10:00:00", age_q7d1="50", form_id=2),
]
LATE_CHANGES = [
    change(6, 1, "2024-03-05 00:00:00"),
    change(7, 2, "2024-03-06 10:00:00", is_deleted=True),
    change(8, 9, "2024-03-06 10:00:00", is_deleted=True),
    change(9, 3, "2024-03-04 23:59:59", age_q7d1="41"),
    change(10, 1, "2024-01-02 10:00:00", age_q7d1="51", form_id=2),
]
AGES_AFTER_INITIAL_LOAD = {(1, 1): "20", (1, 2): "30", (1, 3): "40", (2, 1): "50"}
AGES_AFTER_INCREMENTAL_LOAD = {(1, 1): None, (1, 3): "40", (2, 1): "51"}


def get_ages_by_key(df) -> dict:
    return {(row["form_id"], row["id"]): row["age"] for row in collect_rows(df)}


@pytest.fixture
def sync(spark, tmp_path):
    def run_sync(change_log: list[dict], **options) -> SyncReport:
        return sync_submissions(
            table(spark, "submissions", change_log),
            str(tmp_path),
            csv_path=f"{tmp_path}/csv",
            **options,
        )

    return run_sync


@pytest.fixture
def stored(spark, tmp_path):
    return lambda: SyncedTable(spark, str(tmp_path))


def test_change_older_than_cursor_is_skipped_until_forced_sync(
    spark, tmp_path, sync, stored
):
    assert sync(EARLY_CHANGES) == SyncReport(
        "full", n_upserted=4, n_deleted=0, n_exported=4
    )
    assert sync(EARLY_CHANGES + LATE_CHANGES) == SyncReport(
        "incremental", n_upserted=2, n_deleted=2, n_exported=3
    )
    assert (
        get_ages_by_key(stored().rows())
        == get_ages_by_key(read_export(spark, f"{tmp_path}/csv"))
        == AGES_AFTER_INCREMENTAL_LOAD
    )
    sync(EARLY_CHANGES + LATE_CHANGES)
    assert get_ages_by_key(stored().rows()) == AGES_AFTER_INCREMENTAL_LOAD
    assert sync(EARLY_CHANGES + LATE_CHANGES, force=True).mode == "full"
    assert get_ages_by_key(stored().rows()) == AGES_AFTER_INCREMENTAL_LOAD | {
        (1, 3): "41"
    }


def test_unpublished_sync_leaves_table_and_run_log_unchanged(spark, sync, stored):
    sync(EARLY_CHANGES)
    stage_sync(table(spark, "submissions", EARLY_CHANGES + LATE_CHANGES), stored())
    assert get_ages_by_key(stored().rows()) == AGES_AFTER_INITIAL_LOAD
    sync(EARLY_CHANGES + LATE_CHANGES)
    assert get_ages_by_key(stored().rows()) == AGES_AFTER_INCREMENTAL_LOAD
    assert sorted(row["run_no"] for row in collect_rows(stored().read("run_log"))) == [
        1,
        1,
        2,
        2,
    ]


def test_sync_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path, stored):
    unaffected_id = 5 << RANGE_BITS
    initial_changes = [
        change(0, unaffected_id, "2024-01-01 10:00:00", age_q7d1="70"),
        *EARLY_CHANGES,
    ]
    sync_submissions(table(spark, "submissions", initial_changes), str(tmp_path))
    partitions_before = stored().parts("rows")
    unaffected_files = {
        path: path.read_bytes()
        for path in Path(partitions_before["1_5"]).glob("*.parquet")
    }
    for path in unaffected_files:
        path.write_text("not readable during the sync")
    sync_submissions(
        table(spark, "submissions", initial_changes + LATE_CHANGES), str(tmp_path)
    )
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert [
        partition
        for partition, directory in stored().parts("rows").items()
        if directory == partitions_before[partition]
    ] == ["1_5"]
    assert (
        get_ages_by_key(stored().rows())
        == AGES_AFTER_INCREMENTAL_LOAD | {(1, unaffected_id): "70"}
        and stored().n_rows("rows") == 4
    )


def test_partition_is_dropped_when_last_row_is_deleted(sync, stored):
    sync(EARLY_CHANGES)
    sync(
        [
            *EARLY_CHANGES,
            change(6, 1, "2024-01-02 10:00:00", form_id=2, is_deleted=True),
        ]
    )
    assert list(stored().parts("rows")) == ["1_0"] and stored().marks().count() == 1


def test_duplicate_columns_coalesce_in_file_order_and_new_questions_add_columns(
    spark, tmp_path, monkeypatch, stored
):
    write_tables(tmp_path, form_fields=questions(1, "age_zz99", "roof_ab12"))
    answers = {
        "age_zz99": "41",
        "age_q7d1": "20",
        "roof_ab12": "metal",
        "consent": None,
        "remarks": None,
    }
    pq.write_table(
        delivery([change(1, 1, "2024-03-01 10:00:00", **answers)]),
        tmp_path / "submissions.parquet",
    )
    monkeypatch.setattr(queries, "work_folder", lambda *_: str(tmp_path))
    assert get_ages_by_key(queries.sync_full_load(spark, str(tmp_path))) == {
        (1, 1): "41"
    }
    assert (
        stored().rows().first().roof
        == read_export(spark, f"{tmp_path}/export").first().roof
        == "metal"
    )


def test_fetch_preserves_empty_strings(spark, tmp_path):
    change_log = [
        change(1, 1, "2024-06-11 10:00:00", age_q7d1="", age_c4m8="33", remarks="")
    ]
    result_df = queries.fetch_changed_submissions(
        spark, write_tables(tmp_path, submissions=change_log)
    )
    assert tuple(result_df.select("age", "remarks", "location").first()) == (
        "",
        "",
        None,
    )


def test_schema_evolution_keeps_dropped_question_values_and_adds_new_column(
    spark, tmp_path, stored
):
    change_log_df = table(
        spark,
        "submissions",
        [change(1, 1, "2024-03-01 10:00:00", remarks="old", consent="yes")],
    )
    sync_submissions(change_log_df, str(tmp_path))
    sync_submissions(
        change_log_df.withColumnRenamed("remarks", "roof").replace(
            {"old": "new", "yes": None}
        ),
        str(tmp_path),
    )
    assert tuple(stored().rows().select("remarks", "roof", "consent").first()) == (
        "old",
        "new",
        None,
    )


def test_invalid_rows_are_quarantined_once_regardless_of_date(sync, stored):
    arrival = {"received_at": datetime(2024, 2, 1)}
    change_log = [
        *EARLY_CHANGES,
        change(20, "x", "2020-01-01 00:00:00", **arrival),
        change(21, 5, None, **arrival),
    ]
    for rows in (EARLY_CHANGES, change_log, change_log):
        sync(rows)
    assert sorted(row["seq"] for row in collect_rows(stored().read("rejected"))) == [
        4,
        20,
        21,
    ]


def test_sync_writes_nothing_when_no_changes_are_fetched(tmp_path, sync):
    sync(EARLY_CHANGES)
    paths_before = set(tmp_path.rglob("*"))
    assert sync(EARLY_CHANGES[:1]).mode == "unchanged"
    assert set(tmp_path.rglob("*")) == paths_before


def test_sync_leaves_unselected_forms_unchanged(sync, stored):
    sync(EARLY_CHANGES)
    assert sync(EARLY_CHANGES + LATE_CHANGES, forms=[2], force=True) == SyncReport(
        "full", n_upserted=1, n_exported=4
    )
    assert stored().n_rows("rejected") == 1
    assert get_ages_by_key(stored().rows()) == AGES_AFTER_INITIAL_LOAD | {(2, 1): "51"}


def test_rejects_invalid_table_name(sync):
    with pytest.raises(ValueError, match="table name"):
        sync(EARLY_CHANGES, table="../elsewhere")


def test_upsert_and_delete_are_idempotent(spark, tmp_path):
    synced_table = SyncedTable(spark, str(tmp_path))
    common_columns = "form_id, id, seq, age"
    maintenance.overwrite_rows(
        spark.sql(
            f"VALUES (1, 1, 1, 'a', 'x'), (1, 2, 2, 'b', 'y') t({common_columns}, old)"
        ),
        synced_table,
    )
    upserts_df = spark.sql(
        f"VALUES (1, 1, 4, NULL, 'n'), (1, 1, 3, 'c', 'm'), (1, 3, 5, 'd', 'o') t({common_columns}, new)"
    )
    delete_keys_df = spark.sql(
        "VALUES (1, 2), (1, 2), (1, NULL), (2, 1) t(form_id, id)"
    )
    for expected_deleted in (1, 0):
        maintenance.upsert_rows(upserts_df, synced_table)
        assert maintenance.delete_rows(delete_keys_df, synced_table) == (
            4,
            expected_deleted,
        )
        rows = SyncedTable(spark, str(tmp_path)).rows().orderBy("id").collect()
        assert list(map(tuple, rows)) == [
            (1, 1, 4, None, "x", "n"),
            (1, 3, 5, "d", None, "o"),
        ]


class TestDatabaseTable:
    SCHEMA = "form_id bigint, id bigint, remarks string, updated_at timestamp_ntz, is_deleted boolean"
    LONG_TEXT = ' l\'été "🌧"\r\n\\ ' * 20_000

    def states(self, spark, *rows: tuple):
        columns = zip(
            *[
                (1, key, text, datetime(2024, 3, 31, 2, 30), is_deleted)
                for key, text, is_deleted in rows
            ]
        )
        return spark.createDataFrame(
            pa.table(list(map(list, columns)), self.SCHEMA.split()[::2]), self.SCHEMA
        )

    @pytest.fixture
    def target(self, spark):
        target = DatabaseTable(
            spark, get_database_url(spark), "form_submissions", ["form_id", "id"]
        )
        initial_df = self.states(
            spark, (1, "a", False), (2, self.LONG_TEXT, False), (3, "c", False)
        )
        target.replace(initial_df.drop("is_deleted"))
        return target

    def test_applying_changes_is_idempotent(self, spark, target):
        upserts = [
            (1, self.LONG_TEXT, False),
            (2, None, False),
            (4, self.LONG_TEXT, False),
        ]
        changes_df = self.states(spark, *upserts, (3, "", True), (5, "", True))
        for _ in range(2):
            target.apply(changes_df)
            assert_same_rows(
                collect_rows(target.read()),
                collect_rows(changes_df.filter("NOT is_deleted").drop("is_deleted")),
            )

    def test_deduplicates_rows_from_retried_task(self, spark, target):
        target.replace(
            self.states(spark, (7, "x", False), (7, "x", False), (8, "y", False)).drop(
                "is_deleted"
            )
        )
        assert sorted(row["id"] for row in collect_rows(target.read())) == [7, 8]

    def test_failed_apply_leaves_table_unchanged(self, spark, target):
        changes_df = self.states(spark, (1, "", True), (2, "b", False))
        with pytest.raises(Py4JJavaError):
            target.apply(changes_df.withColumn("updated_at", changes_df["is_deleted"]))
        assert target.read().count() == 3

    def test_new_question_adds_column(self, spark, target):
        target.apply(
            self.states(spark, (1, "metal", False)).withColumnRenamed("remarks", "roof")
        )
        answers_by_id = {
            row["id"]: (row["remarks"], row["roof"])
            for row in collect_rows(target.read())
        }
        assert (answers_by_id[1], answers_by_id[3]) == (("a", "metal"), ("c", None))

    def test_forced_sync_of_one_form_preserves_other_forms(self, spark):
        target = DatabaseTable(
            spark, get_database_url(spark), "form_submissions", ["form_id", "id"]
        )
        sync_database(table(spark, "submissions", EARLY_CHANGES), target)
        sync_database(
            table(spark, "submissions", EARLY_CHANGES + LATE_CHANGES),
            target,
            forms=[1],
            force=True,
        )
        assert get_ages_by_key(target.read()) == {
            (1, 1): None,
            (1, 3): "41",
            (2, 1): "50",
        }

    def test_connection_limit_does_not_reduce_upstream_parallelism(self, spark):
        target = DatabaseTable(
            spark, get_database_url(spark), "tasks", ["id"], connections=2
        )
        task_id_udf = F.udf(
            lambda: TaskContext.get().taskAttemptId(), "bigint"
        ).asNondeterministic()
        target.replace(
            spark.range(12, numPartitions=6).withColumn("task", task_id_udf())
        )
        assert target.read().select("task").distinct().count() == 6

    @pytest.mark.parametrize(
        ("url", "name"), [(None, "fine"), ("jdbc:derby:unused", "Not fine")]
    )
    def test_rejects_invalid_settings(self, spark, url, name):
        with pytest.raises(ValueError):
            DatabaseTable(spark, url, name, ["id"])


class TestCollectionServer:
    SCHEMA = "form_id bigint, is_deleted boolean, id_du_formulaire string, date_de_modification string, remarks string"

    def fetch(self, spark, response_dir, responses: dict[int, str]):
        for form_id, body in responses.items():
            (response_dir / f"{form_id}-true-2024-06-10").write_bytes(body.encode())
        url_template = response_dir.as_uri() + "/{form_id}-{is_deleted}-{since}"
        options = {
            "deleted": True,
            "cursor": datetime(2024, 6, 10, 15, 30),
            "transport": "url",
        }
        return fetch_submissions(
            spark, url_template, self.SCHEMA, list(responses), **options
        )

    def test_maps_columns_by_header_and_filters_rows_by_cursor_date(
        self, spark, tmp_path
    ):
        responses = {
            1: "\ufeffID du formulaire,Date de modification\r\n01,2024-06-10 00:00:00\r\n02,2024-06-09 23:59:59\r\n",
            2: 'remarks,"extra\ncolumn",DATE DE MODIFICATION,ID du formulaire\n"NULL,\n""a""",x,2024-07-01 00:00:00,3',
            3: "ID du formulaire,Date de modification",
            4: "",
        }
        assert sorted(map(tuple, self.fetch(spark, tmp_path, responses).collect())) == [
            (1, True, "01", "2024-06-10 00:00:00", None),
            (2, True, "3", "2024-07-01 00:00:00", 'NULL,\n"a"'),
        ]

    def test_parses_record_larger_than_block_size(self, spark, tmp_path):
        remarks = ("x" * 1023 + "\n") * (2 * BLOCK_BYTES // 1024 + 1)
        body = f'ID du formulaire,Date de modification,remarks\n1,2024-07-01,"{remarks}"\n2,2024-07-01,ok\n'
        result_df = self.fetch(spark, tmp_path, {1: body}).select(
            "id_du_formulaire", F.length("remarks")
        )
        assert dict(result_df.collect()) == {"1": len(remarks), "2": 2}

    def test_error_page_raises_instead_of_returning_empty_result(self, spark, tmp_path):
        with pytest.raises(Exception, match="is no export"):
            self.fetch(spark, tmp_path, {1: "<html>Service busy</html>\n"}).collect()
