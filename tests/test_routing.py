"""Tests for routing results against a reference traversal, and for its query plan. Malformed files are synthetic."""

import json
import re
from random import Random

import pytest

from fieldstrata.operators.forest import Forest
from fieldstrata.operators.routing import is_low_confidence, route_respondents
from fieldstrata.operators.versions import (
    build_dataset_versions,
    require_version,
    unreadable_files,
    version_problems,
)
from fieldstrata.sources.tables import read_table
from tests.awkward import random_respondent, random_tree
from tests.plain import ReferenceModel
from tests.support import (
    make_forest,
    make_model_file_row,
    add_sequential_ids,
    get_query_plan,
    collect_rows,
    make_right_skewed_tree,
    table,
)


def test_routing_matches_reference_model_on_random_trees(spark):
    rng = Random(1)
    models = [random_tree(rng, depth) for depth in range(8)]
    respondents = add_sequential_ids(
        "respondent_id", [random_respondent(rng) for _ in range(3_000)]
    )
    routed_rows = collect_rows(
        route_respondents(
            table(spark, "respondents", respondents), make_forest(spark, *models)
        )
    )
    assert len(routed_rows) == len(respondents)
    for row in routed_rows:
        model = ReferenceModel(models[row["form_id"] - 1])
        node_id, status = model.walk(row)
        segment = None if status == "missing_answer" else model.top_class(node_id)
        assert (row["node_id"], row["status"], row["segment"]) == (
            node_id,
            status,
            segment,
        )


def test_max_depth_tree_is_fully_traversed_and_low_confidence_threshold_is_exclusive(
    spark,
):
    respondents_df = spark.range(32).selectExpr(
        "1L AS form_id", "'any' AS strata", "string(id) AS age"
    )
    routed_df = route_respondents(
        respondents_df, make_forest(spark, make_right_skewed_tree(30))
    ).withColumn("is_low", is_low_confidence(57))
    actual = {
        int(row["age"]): (row["node_id"], row["is_low"])
        for row in collect_rows(routed_df.filter("segment > ''"))
    }
    assert actual == {
        age: (2 ** (age + 2) - 2, True) if age < 30 else (2**31 - 1, False)
        for age in range(32)
    }


def test_splits_on_arbitrary_columns_and_treats_unknown_columns_as_missing(spark):
    respondents_df = spark.sql(
        "VALUES (1, 'urban', 5), (2, 'urban', 5), (3, 'urban', 5) t(form_id, strata, `n.rooms`)"
    )
    routed_df = route_respondents(
        respondents_df,
        make_forest(
            spark,
            make_right_skewed_tree(1, "n.rooms"),
            make_right_skewed_tree(1, "goats"),
        ),
    ).orderBy("form_id")
    assert [row["status"] for row in collect_rows(routed_df)] == [
        "leaf",
        "missing_answer",
        "no_model",
    ]


def test_malformed_model_files_are_reported_as_unreadable(spark):
    valid = json.dumps(make_right_skewed_tree(1))
    malformed = [
        None,
        "",
        "[]",
        "null",
        "{}",
        valid[:-1],
        valid + valid,
        valid + " x",
        f"[{valid}]",
        f"{valid},{valid}",
    ]
    malformed += [
        valid + "]",
        valid.replace("csplit", "other"),
        valid.replace("[57, 43]", '"many"'),
    ]
    file_rows = [
        make_model_file_row(file_id, "cart.json", body)
        for file_id, body in enumerate([*malformed, f" {valid}\n"])
    ]
    unreadable_df = unreadable_files(table(spark, "dataset_files", file_rows))
    assert sorted(row["file_id"] for row in collect_rows(unreadable_df)) == list(
        range(len(malformed))
    )


def test_version_problems_are_reported_per_form(spark, awkward_dir):
    files_df = read_table(spark, awkward_dir, "dataset_files")
    problems = collect_rows(
        version_problems(build_dataset_versions(files_df), "v9", survey=True)
    )
    expected = dict.fromkeys([2, 5, 7], "unknown_version") | {
        4: "no_survey_file",
        6: "incomplete_trees",
    }
    assert {row["form_id"]: row["problem"] for row in problems} == expected
    with pytest.raises(LookupError, match="v99"):
        require_version(files_df, "v99")


def test_routing_avoids_shuffle_and_prunes_unused_columns(spark, sample_dir):
    routed_df = route_respondents(
        read_table(spark, sample_dir, "respondents"),
        make_forest(spark, make_right_skewed_tree(3)),
    )
    plan = get_query_plan(routed_df.select("segment"))
    assert "hashpartitioning" not in plan and "Python" not in plan
    assert "ReadSchema: struct<form_id:bigint,strata:string,age:bigint>" in plan


def test_codegen_method_size_stays_within_jit_limit(spark, sample_dir, settings):
    forest = Forest.of_versions(
        build_dataset_versions(read_table(spark, sample_dir, "dataset_files"))
    )
    settings({"spark.sql.adaptive.enabled": "false"})
    counts_df = (
        route_respondents(read_table(spark, sample_dir, "respondents"), forest)
        .groupBy("segment")
        .count()
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(counts_df, "codegen")
    )
    assert 0 < max(map(int, method_sizes)) <= 8_000
