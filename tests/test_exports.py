"""Tests comparing the CSV export queries with Python's CSV reader and a record-by-record replay."""

from collections import Counter
from datetime import datetime

from fieldstrata.jobs.export_sync import sync_exports
from fieldstrata.sources.csv_export import read_export
from fieldstrata.sources.synced_table import SyncedTable
from fieldstrata.sources.tables import STANDARD_COLUMNS
from tests import plain
from tests.support import (
    assert_same_rows,
    parametrize_queries,
    read_rows,
    collect_rows,
    table,
)


def iter_parsed_export_files(data_dir):
    for file in read_rows(data_dir, "export_files"):
        if records := plain.parse_csv_records(file["body"]):
            yield file, records[0], records[1:]


@parametrize_queries("scan_csv_exports")
def test_cells_use_header_of_their_source_file(data_dir, found):
    expected = [
        {name: file[name] for name in ("file_id", "form_id")}
        | {
            "record_no": record_no,
            "column_no": column_no,
            "header": header[column_no - 1],
            "cell": cell,
        }
        for file, header, records in iter_parsed_export_files(data_dir)
        for record_no, record in enumerate(records, start=1)
        for column_no, cell in enumerate(record, start=1)
        if cell and len(record) == len(header)
    ]
    assert_same_rows(found, expected)


@parametrize_queries("slugify_headers")
def test_slugifies_headers_and_counts_collisions(data_dir, found):
    file_counts = Counter()
    collision_counts = Counter()
    for _, header, _ in iter_parsed_export_files(data_dir):
        slug_counts = Counter(map(plain.slug, header))
        file_counts.update(set(header))
        collision_counts.update(
            {name for name in header if slug_counts[plain.slug(name)] > 1}
        )
    expected = [
        {
            "header": name,
            "slug": plain.slug(name),
            "n_files": file_counts[name],
            "n_clashes": collision_counts[name],
        }
        for name in file_counts
    ]
    assert_same_rows(found, expected)


@parametrize_queries("stack_export_layouts")
def test_unions_export_schemas_by_column_name(data_dir, found):
    all_records = []
    for file, header, records in iter_parsed_export_files(data_dir):
        slugs = list(map(plain.slug, header))
        if all(slugs) and len(set(slugs)) == len(slugs):
            all_records += [
                file | {"cells": dict(zip(slugs, record))}
                for record in records
                if len(record) == len(slugs)
            ]
    expected = []
    for (form_id,), records in plain.group_rows(all_records, "form_id").items():
        for name in {name for record in records for name in record["cells"]}:
            records_with_column = [
                record for record in records if name in record["cells"]
            ]
            fetch_times = [record["fetched_at"] for record in records_with_column]
            expected.append(
                {
                    "form_id": form_id,
                    "column_name": name,
                    "n_records": len(records),
                    "n_supplied": len(records_with_column),
                }
                | {
                    "n_filled": sum(
                        bool(record["cells"][name]) for record in records_with_column
                    )
                }
                | {
                    "first_fetched_at": min(fetch_times),
                    "last_fetched_at": max(fetch_times),
                }
            )
    assert_same_rows(found, expected)


@parametrize_queries("clean_csv_exports")
def test_cleans_records_using_form_definition(data_dir, found):
    expected = [
        {
            "file_id": file["file_id"],
            "form_id": file["form_id"],
            "record_no": record["record_no"],
            "id": record["id"],
        }
        | {"updated_at": record["at"], "column_name": name, "cell": cell}
        for file in plain.clean_exports(data_dir)
        for record in file["accepted"]
        for name, cell in record["answers"].items()
        if cell
    ]
    assert_same_rows(found, expected)


@parametrize_queries("sync_csv_exports")
def test_sync_matches_sequential_upserts_and_deletes(data_dir, found):
    answers_by_key, updated_at_by_key = {}, {}
    for file in sorted(
        plain.clean_exports(data_dir),
        key=lambda file: (file["fetched_at"], file["file_id"]),
    ):
        for record in file["accepted"]:
            key = file["form_id"], record["id"]
            answers_by_key[key] = (
                {}
                if file["is_deleted"]
                else answers_by_key.get(key, {}) | record["answers"]
            )
            updated_at_by_key[key] = record["at"]
    expected = [
        {
            "form_id": key[0],
            "id": key[1],
            "column_name": name,
            "cell": cell,
            "updated_at": updated_at_by_key[key],
        }
        for key, cells in answers_by_key.items()
        for name, cell in cells.items()
        if cell
    ]
    assert_same_rows(found, expected)


@parametrize_queries("stream_csv_exports")
def test_stream_audit_log_accounts_for_every_file_and_record(data_dir, found):
    expected = []
    for file in plain.clean_exports(data_dir):
        n_validated = (
            file["n_records"] - file["n_ragged"] if file["outcome"] == "accepted" else 0
        )
        expected.append(
            {
                name: file[name]
                for name in (
                    "file_id",
                    "form_id",
                    "is_deleted",
                    "outcome",
                    "n_records",
                    "n_ragged",
                )
            }
            | {
                "n_accepted": len(file["accepted"]),
                "n_invalid": n_validated - len(file["accepted"]),
            }
            | {
                "max_updated_at": max(
                    (record["at"] for record in file["accepted"]), default=None
                )
            }
        )
    assert_same_rows(found, expected)


def test_sync_evolves_schema_for_new_question_and_records_rejection_reasons(
    spark, tmp_path
):
    def sync_file(file_id: int, question: str, *answers: tuple) -> SyncedTable:
        lines = [f"{','.join(STANDARD_COLUMNS)},{question}"]
        lines += [
            f"{submission_id},,,2024-01-01 00:00:00,,,,,,{answer}"
            for submission_id, answer in answers
        ]
        file = {
            "file_id": file_id,
            "form_id": 1,
            "fetched_at": datetime(2024, 1, file_id),
            "is_deleted": False,
        }
        files_df = table(spark, "export_files", [file | {"body": "\n".join(lines)}])
        sync_exports(
            files_df,
            table(spark, "form_fields", []),
            SyncedTable(spark, str(tmp_path)),
            f"{tmp_path}/csv",
        )
        return SyncedTable(spark, str(tmp_path))

    assert (
        "roof"
        not in sync_file(1, "Wall", (1, "mud"), (2, "brick"), ("x", "wood"), (3, "a,b"))
        .read("rows")
        .columns
    )
    sync_file(2, "%", (1, "lost"))
    store = sync_file(3, "Roof", (2, "metal"))
    expected = [
        {"id": 1, "wall": "mud", "roof": None},
        {"id": 2, "wall": "brick", "roof": "metal"},
    ]
    assert_same_rows(
        collect_rows(
            read_export(spark, f"{tmp_path}/csv").select("id", "wall", "roof")
        ),
        expected,
    )
    reasons = sorted(
        (row["file_id"], row["record_no"], row["reason"])
        for row in collect_rows(store.read("rejected"))
    )
    assert reasons == [
        (1, 3, "invalid"),
        (1, 4, "ragged"),
        (2, 0, "empty_slug"),
        (2, 1, "empty_slug"),
    ]
