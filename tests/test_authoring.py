"""Tests for diagrams, templates and questionnaires."""

import re
from pathlib import Path

import pytest

from fieldstrata.jobs import scoring
from fieldstrata.operators.configuration import Configuration
from fieldstrata.operators.questionnaire import FormSettings
from fieldstrata.sources.tables import read_table
from tests.support import (
    make_model_file_row,
    add_sequential_ids,
    collect_rows,
    sheet,
    write_tables,
)

ENGLISH = "label::English (en)"
FRENCH = "label::French (fr)"

RURAL_TREE = {
    "ylevels": ["poor", "rich"],
    "xlevels": {"livelihood": ["farming", "trade", "salaried"]},
    "csplit": [[1, 1, 3], [1, 3, 2]],
    "nodes": [
        {"id": 1, "var": "livelihood", "ncat": 3, "index": 1, "counts": [14, 16]},
        {"id": 2, "var": "livelihood", "ncat": 3, "index": 2, "counts": [14, 6]},
        {"id": 3, "var": "<leaf>", "counts": [0, 10]},
        {"id": 4, "var": "<leaf>", "counts": [9, 1]},
        {"id": 5, "var": "<leaf>", "counts": [5, 5]},
    ],
}
URBAN_TREE = {
    "ylevels": ["poor", "rich"],
    "xlevels": {},
    "csplit": [],
    "nodes": [
        {"id": 1, "var": "spend", "ncat": 1, "index": 2e7, "counts": [5, 5]},
        {"id": 2, "var": "<leaf>", "counts": [1, 4]},
        {"id": 3, "var": "<leaf>", "counts": [4, 1]},
    ],
}


@pytest.fixture(scope="module")
def form_dir(tmp_path_factory):
    """Write input tables for one small stratified form and a second form that is missing its urban tree."""
    base_respondent = {"form_id": 1, "version_name": "v1", "strata": "rural"}
    return write_tables(
        tmp_path_factory.mktemp("form"),
        dataset_files=[
            make_model_file_row(1, "cart_rural.json", RURAL_TREE),
            make_model_file_row(2, "cart_urban.json", URBAN_TREE),
            make_model_file_row(3, "survey.parquet", None),
            make_model_file_row(4, "cart_rural.json", RURAL_TREE, form_id=2),
        ],
        respondents=add_sequential_ids(
            "respondent_id",
            [
                base_respondent | {"livelihood": livelihood}
                for livelihood in ("trade", "other")
            ],
        ),
        config_questions=sheet(
            "sheet variable question_type label_en label_fr",
            ("main", "livelihood", "select_one", 'Your "work"?', "Votre travail ?"),
            ("main", "spend", "decimal"),
            ("screening", "area", "select_one", "Where?"),
        ),
        config_choices=sheet(
            "sheet variable choice label_en",
            *[
                ("main", "livelihood", code, code.title())
                for code in ("trade", "farming", "salaried", "other")
            ],
            ("screening", "area", "urban", "Town"),
        ),
        config_segments=sheet("segment label_en", ("poor", "Struggling")),
        config_options=sheet(
            "option_kind config", ("hide", {"src_question": "spend", "constant": "5"})
        ),
        config_settings=sheet(
            "setting setting_value",
            ("typing_group_relevant", "age >= 18 and consent = 'yes'"),
            ("location_in_screening", "area"),
            (f"typing_group_{ENGLISH}", ""),
            (f"typing_group_{FRENCH}", "Profil"),
        ),
    )


@pytest.fixture
def inputs(spark, form_dir):
    return read_table(spark, form_dir, "dataset_files"), Configuration.read(
        spark, form_dir
    )


def read_ordered_rows(run, name: str) -> list[dict]:
    return collect_rows(run.read(name).orderBy("position"))


@pytest.mark.parametrize(
    ("flags", "at_dead_end"), [({}, "rich"), ({"settle_dead_ends": False}, None)]
)
def test_respondents_are_not_screened_out_or_flagged_by_default(
    spark, form_dir, inputs, tmp_path, flags, at_dead_end
):
    respondents_df = read_table(spark, form_dir, "respondents")
    run = scoring.write_scored_respondents(
        respondents_df, *inputs, str(tmp_path), "2.0", settings=FormSettings(**flags)
    )
    results_df = (
        run.read("results")
        .orderBy("respondent_id")
        .select("status", "segment_label", "low_confidence")
    )
    assert list(map(tuple, results_df.collect())) == [
        ("leaf", "Struggling", False),
        ("dead_end", at_dead_end, False),
    ]
    assert run.info["low_confidence_threshold"] == 0 and "config_settings" in run
