import json
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldstrata.cli import main
from fieldstrata.sources.csv_export import read_export
from fieldstrata.sources.database import URL_SETTING, get_database_url
from fieldstrata.sources.store import TableStore
from fieldstrata.sources.synced_table import SyncedTable
from fieldstrata.sources.tables import STANDARD_COLUMNS
from tests.support import (
    change,
    delivery,
    make_model_file_row,
    questions,
    sheet,
    make_right_skewed_tree,
    write_tables,
)


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    return lambda *args: main(
        [*args, "--data", awkward_dir, "--output", f"{tmp_path}/out"]
    )


def test_sync_writes_named_table_and_csv_export(spark, run, tmp_path):
    run("sync", "--forms", "2", "3", "--table", "visits", "--csv", f"{tmp_path}/csv")
    synced_df = SyncedTable(spark, f"{tmp_path}/out", "visits").rows()
    assert {row.form_id for row in synced_df.select("form_id").collect()} == {2, 3}
    assert read_export(spark, f"{tmp_path}/csv").count() == synced_df.count()


@pytest.mark.parametrize("target", [[], ["--database"]])
def test_sync_fetches_incrementally_from_cursor(spark, run, tmp_path, settings, target):
    def stub_response(request: str, *records: tuple) -> None:
        lines = [
            f"{submission_id},,,2024-03-{day} 10:00:00,,,,,,{age}"
            for submission_id, day, age in records
        ]
        (tmp_path / f"1-{request}").write_text(
            "\n".join([f"{','.join(STANDARD_COLUMNS)},age_c4m8", *lines])
        )

    def sync_and_read_ages() -> dict:
        run(
            "sync",
            "--forms=1",
            f"--server={tmp_path.as_uri()}/{{form_id}}-{{is_deleted}}-{{since}}",
            *target,
        )
        return dict(
            read_export(spark, f"{tmp_path}/out/form_submissions.csv")
            .select("id", "age")
            .collect()
        )

    settings({URL_SETTING: get_database_url(spark)})
    stub_response("false-", (1, 10, 20), (2, 11, 30), (3, 12, 40))
    assert sync_and_read_ages() == {1: "20", 2: "30", 3: "40"}
    stub_response("false-2024-03-12", (3, 12, 40), (1, 13, ""), (4, 14, 50))
    stub_response("true-2024-03-12", (2, 15, 30))
    assert sync_and_read_ages() == {1: None, 3: "40", 4: "50"}


def test_validate_exits_on_validation_errors(run):
    with pytest.raises(SystemExit, match="faults"):
        run("validate")


def test_stream_processes_pending_inbox_files(spark, run, awkward_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{awkward_dir}/submissions.parquet", tmp_path / "inbox")
    run("stream", "sync", "--inbox", f"{tmp_path}/inbox")
    assert TableStore(spark, f"{tmp_path}/out").n_rows("states") > 0


def test_query_writes_result(spark, run, tmp_path):
    run("query", "scan_model_versions")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 13


class TestUnfamiliarColumns:
    @pytest.fixture
    def run(self, spark, tmp_path):
        """Return a CLI runner for a form with a roof question, and a survey and tree with a rooms variable."""
        calculate_config = {"src_question": "rooms", "formula": "rooms * 2"}
        write_tables(
            tmp_path,
            form_fields=questions(1, "age_zz99", "roof_ab12"),
            dataset_files=[
                make_model_file_row(1, "cart.json", make_right_skewed_tree(1, "rooms")),
                make_model_file_row(2, "survey.parquet", None),
            ],
            config_questions=sheet(
                "sheet variable question_type", ("main", "rooms", "decimal")
            ),
            config_options=sheet("option_kind config", ("calculate", calculate_config)),
        )
        base_row = {"form_id": 1, "version_name": "v1", "strata": "rural"}
        respondents = [
            base_row | {"respondent_id": n, "rooms": rooms}
            for n, rooms in enumerate([0.25, 0.5, None])
        ]
        pq.write_table(
            pa.Table.from_pylist(respondents), tmp_path / "respondents.parquet"
        )
        return lambda command, *args: main(
            [command, *args, f"--data={tmp_path}", f"--output={tmp_path}/{command}"]
        )

    def synced(self, spark, tmp_path) -> list[tuple]:
        return sorted(
            map(
                tuple,
                SyncedTable(spark, f"{tmp_path}/sync")
                .rows()
                .select("id", "age", "roof")
                .collect(),
            )
        )

    def test_sync_infers_schema_from_input_files(self, spark, run, tmp_path):
        row = change(
            1, 1, "2024-03-01 10:00:00", age_zz99="41", age_q7d1="20", roof_ab12="metal"
        )
        pq.write_table(delivery([row]), tmp_path / "submissions.parquet")
        run("sync")
        assert self.synced(spark, tmp_path) == [(1, "41", "metal")]

    def test_sync_uses_per_page_schema_and_per_form_cursor(self, spark, run, tmp_path):
        def stub_response(
            request: str,
            header: str = "",
            submission_id: int = 0,
            day: int = 0,
            cells: str = "",
        ) -> None:
            page = f"{','.join(STANDARD_COLUMNS)},{header}\n{submission_id},,,2024-03-{day} 10:00:00,,,,,,{cells}"
            (tmp_path / request).write_text(header and page)

        server_arg = (
            f"--server={tmp_path.as_uri()}/{{form_id}}-{{is_deleted}}-{{since}}"
        )
        stub_response("1-false-", "age_old,age_q7d1", 1, 10, "11,12")
        stub_response("2-false-", "age_q7d1,age_old", 2, 20, "21,22")
        run("sync", server_arg, "--forms", "1", "2")
        for request in ("1-false-2024-03-10", "1-true-2024-03-10", "2-true-2024-03-20"):
            stub_response(request)
        stub_response(
            "2-false-2024-03-20", "roof_ab12,age_old,age_zz99", 3, 21, "metal,,31"
        )
        stub_response("3-false-", "roof_cd34", 4, 11, "thatch")
        run("sync", server_arg, "--forms", "1", "2", "3")
        expected = [
            (1, "11", None),
            (2, "21", None),
            (3, "31", "metal"),
            (4, None, "thatch"),
        ]
        assert self.synced(spark, tmp_path) == expected

    @pytest.mark.parametrize(
        ("name", "answers"), [("no. of rooms", [1, 4]), ("levels", ["one", "several"])]
    )
    def test_train_infers_features_from_survey_columns(
        self, spark, run, tmp_path, name, answers
    ):
        respondents = [
            {
                "respondent_id": n,
                "strata": "rural",
                name: answers[n % 2],
                "known_segment": "ab"[n % 2],
            }
            for n in range(200)
        ]
        pq.write_table(pa.Table.from_pylist(respondents), tmp_path / "houses.parquet")
        run("train", f"--survey={tmp_path}/houses.parquet", "--max-depth=1")
        predictions_df = TableStore(spark, f"{tmp_path}/train").read("predictions")
        assert predictions_df.filter("predicted = known_segment").count() == len(
            respondents
        )
