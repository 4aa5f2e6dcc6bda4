from datetime import datetime

import pyarrow as pa
import pytest

from fieldstrata.operators import changes, cleaning
from fieldstrata.plans.statements import load_statements
from fieldstrata.plans.submissions.queries import quarantine_submissions
from fieldstrata.sources.tables import read_table
from tests.support import assert_same_rows, change, collect_rows, run_sql, table

EXPORTED_ROW = {
    "ID du formulaire": "007",
    "Version du formulaire": "01",
    "Date de création": None,
    "Date de modification": "2024-03-01 10:00:00",
    "Créé par": "agent",
    "Latitude": "-1.5",
    "Longitude": None,
    "Altitude": None,
    "Précision": "5",
}


def make_single_row_df(spark, cells: dict):
    return spark.createDataFrame(
        pa.table({name: pa.array([cell], pa.string()) for name, cell in cells.items()})
    )


def test_cleans_row_with_raw_export_headers(spark):
    answers = {
        "age_b2": None,
        "age_a1": " ",
        "age_old": "30",
        "age": "99",
        "notebook_e5": "x",
        "Note 1.a": "kept",
    }
    [row] = collect_rows(
        cleaning.accepted(
            make_single_row_df(spark, EXPORTED_ROW | answers), ["age", "notebook"]
        )
    )
    assert (
        row["id"],
        row["id_du_formulaire"],
        row["form_version"],
        row["latitude"],
    ) == (7, 7, "01", -1.5)
    assert row["updated_at"] == row["date_de_modification"] == datetime(2024, 3, 1, 10)
    assert {name: row[name] for name in row if "age" in name or "note" in name} == {
        "age": " ",
        "note_1_a": "kept",
    }


def test_copy_named_like_another_variable_coalesces_only_into_its_base_variable(spark):
    coalesced_df = cleaning.coalesce_copies(
        make_single_row_df(spark, {"a_b": "1", "a_b_c": "2"}), ["a", "a_b"]
    )
    assert collect_rows(coalesced_df) == [{"a": "1", "a_b": "2"}]


@pytest.mark.parametrize("extra", [{"Âge": "1", "age": "2"}, {"%": "1"}])
def test_rejects_colliding_and_empty_slugs(spark, extra):
    with pytest.raises(ValueError, match="slug"):
        cleaning.clean(make_single_row_df(spark, EXPORTED_ROW | extra))


@pytest.mark.parametrize("step", [cleaning.clean, cleaning.accepted, cleaning.rejected])
def test_missing_standard_column_raises(spark, step):
    with pytest.raises(ValueError, match="altitude"):
        step(make_single_row_df(spark, EXPORTED_ROW).drop("Altitude"))


def test_standard_column_missing_from_parquet_is_not_read_as_null(
    spark, awkward_dir, tmp_path
):
    read_table(spark, awkward_dir, "submissions").drop("altitude").write.parquet(
        f"{tmp_path}/submissions.parquet"
    )
    with pytest.raises(ValueError, match="altitude"):
        quarantine_submissions(spark, str(tmp_path))


def test_rejected_rows_list_all_validation_errors(spark):
    [row] = collect_rows(
        cleaning.rejected(
            make_single_row_df(
                spark, EXPORTED_ROW | {"ID du formulaire": None, "Latitude": "1,5"}
            )
        )
    )
    assert [tuple(error.values()) for error in row["faults"]] == [
        ("id_du_formulaire", "null", None),
        ("latitude", "malformed", "1,5"),
    ]


@pytest.mark.parametrize(
    ("statement", "operator"),
    [
        ("submission_history", changes.validity_periods),
        ("answer_edit_audit", changes.answer_edits),
    ],
)
def test_partitioning_skewed_submissions_by_day_preserves_results(
    spark, awkward_dir, statement, operator
):
    expected = run_sql(load_statements()[statement], awkward_dir)
    result_df = operator(
        cleaning.accepted(read_table(spark, awkward_dir, "submissions")), busy_rows=3
    )
    assert_same_rows(collect_rows(result_df.select(*expected[0])), expected)


def test_history_supports_point_in_time_snapshots(spark):
    change_log = [
        change(1, 1, "2024-01-01 00:00:00"),
        change(2, 1, "2024-01-03 00:00:00", is_deleted=True),
        change(3, 1, "2024-01-05 00:00:00"),
    ]
    periods_df = changes.validity_periods(
        cleaning.accepted(table(spark, "submissions", change_log))
    )
    snapshot_seqs = [
        [
            row["seq"]
            for row in collect_rows(
                changes.snapshot_as_of(periods_df, datetime(2024, 1, day))
            )
        ]
        for day in (2, 3, 9)
    ]
    assert snapshot_seqs == [[1], [], [3]]
