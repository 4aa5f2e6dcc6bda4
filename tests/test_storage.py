"""Tests for table publishing, CSV exports and the run archive. Edge-case strings are synthetic."""

from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from fieldstrata.operators.versions import build_dataset_versions
from fieldstrata.sources import files
from fieldstrata.sources.csv_export import export_csv, read_export
from fieldstrata.sources.store import TableStore
from fieldstrata.sources.survey_store import read_survey_version, store_surveys
from fieldstrata.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows, table


def test_writes_are_visible_only_after_publish_and_readers_keep_their_snapshot(
    spark, tmp_path
):
    writer = TableStore(spark, str(tmp_path))
    writer.replace("rows", spark.range(3))
    assert "rows" not in TableStore(spark, str(tmp_path))
    writer.publish(note="first")
    old_reader = TableStore(spark, str(tmp_path))

    writer.replace("rows", writer.read("rows").filter("id > 0"))
    writer.append("rows", spark.range(10, 15))
    writer.publish()
    assert (old_reader.read("rows").count(), old_reader.info) == (3, {"note": "first"})
    new_reader = TableStore(spark, str(tmp_path))
    assert new_reader.read("rows").count() == new_reader.n_rows("rows") == 7
    assert new_reader.unused_folders("rows") == [
        f"file:{folder}" for folder in old_reader.folders("rows")
    ]


def test_concurrent_publish_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


def test_work_folder_is_under_checkpoint_dir(spark):
    assert files.work_folder(spark, "sync").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/sync-"
    )


def test_work_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.work_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "sync")


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    fragments = ["a", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "é", "\ufeff", "\0"]
    texts = [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(fragments, repeat=length)
    ]
    texts += ["NULL", "NaN", "\\N", "007", '🌧"\n' * 300_000, None]
    timestamps = [datetime(2024, 3, 31, 2, 30), datetime(1, 1, 1, microsecond=1), None]
    numbers = [0.1, -1e-7, 1e21, None]
    rows = [
        {
            "first": text,
            "moment": timestamps[n % 3],
            "number": numbers[n % 4],
            "n": n,
            "last": text,
        }
        for n, text in enumerate(texts)
    ]
    schema = "first string, moment timestamp_ntz, number double, n bigint, last string"
    export = export_csv(
        spark.createDataFrame(pa.Table.from_pylist(rows), schema),
        f"{tmp_path}/new/folder",
    )
    assert export.n_rows == len(rows)
    assert_same_rows(collect_rows(read_export(spark, f"{tmp_path}/new/folder")), rows)


def test_csv_export_overwrites_previous_export_and_escapes_quotes(spark, tmp_path):
    export_csv(spark.range(5), str(tmp_path))
    export = export_csv(
        spark.sql("""SELECT 'say "no"' AS text, '' AS empty"""), str(tmp_path)
    )
    assert collect_rows(read_export(spark, str(tmp_path))) == [
        {"text": 'say "no"', "empty": None}
    ]
    assert [path.read_text() for path in Path(export.folder).glob("*.csv")] == [
        'text,empty\n"say ""no""",\n'
    ]


def test_read_survey_version_prunes_other_partitions(spark, awkward_dir, tmp_path):
    store_surveys(read_table(spark, awkward_dir, "respondents"), str(tmp_path))
    for path in tmp_path.rglob("*.parquet"):
        if path.parent.name != "version=v9":
            path.write_text("no longer readable")
    versions_df = build_dataset_versions(
        read_table(spark, awkward_dir, "dataset_files")
    )
    rows = collect_rows(read_survey_version(spark, str(tmp_path), versions_df, "v9"))
    assert {(row["form_id"], row["version_name"]) for row in rows} == {
        (1, "v9"),
        (3, "v9"),
        (6, "v9"),
    }
