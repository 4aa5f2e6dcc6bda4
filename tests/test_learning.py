"""Tests for model training, pruning and refitting, checked against brute force or held-out accuracy."""

import json
import math
from collections import Counter
from itertools import combinations, filterfalse
from pathlib import Path
from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from fieldstrata.jobs import modelling
from fieldstrata.learning import stand_ins, training
from fieldstrata.learning.growing import MIN_LEAF_ROWS, Tree, training_data
from fieldstrata.operators.forest import NODE_KEY, Forest
from fieldstrata.plans.inputs import load_current_forest, load_routed_respondents
from fieldstrata.plans.modelling import queries
from fieldstrata.sources.store import TableStore
from fieldstrata.sources.tables import read_table
from fieldstrata.variables import NUMERIC_VARIABLES, STRATA
from tests.plain import ReferenceModel, group_rows, is_missing, path_to
from tests.support import (
    assert_same_rows,
    parametrize_queries,
    make_forest,
    make_model_file_row,
    add_sequential_ids,
    read_rows,
    collect_rows,
    make_right_skewed_tree,
    table,
    write_tables,
)

# The edge-case ("awkward") dataset has random labels, so a model cannot learn anything from it.
use_sample_data = pytest.mark.parametrize("data_dir", ["sample"], indirect=True)


def accuracy(rows: list[dict]) -> float:
    return mean(
        row["predicted"] == row["known_segment"]
        for row in rows
        if row["held_out"] and row["known_segment"]
    )


def score(class_counts: Counter) -> float:
    return sum(n * n for n in class_counts.values()) / class_counts.total()


def get_respondents_in_strata(data_dir: str) -> dict[int, dict]:
    return {
        row["respondent_id"]: row
        for row in read_rows(data_dir, "respondents")
        if row["strata"] in STRATA
    }


def make_separable_respondents(n: int = 1_500) -> list[dict]:
    """Generate respondents whose segment depends only on children and livelihood; hh_size is collinear with children."""
    rng, respondents = Random(3), []
    for _ in range(n):
        children = rng.randrange(6)
        livelihood = rng.choice("abcd")
        answers = {
            "children": children,
            "hh_size": 10 - children,
            "livelihood": livelihood,
            "spend": rng.random(),
        }
        segment = f"{children >= 2}-{livelihood in 'ac'}"
        respondents.append(
            {
                "form_id": 1,
                "strata": rng.choice(STRATA),
                "known_segment": segment,
                **answers,
            }
        )
    return add_sequential_ids("respondent_id", respondents)


@parametrize_queries("prune_trees")
def test_pruning_minimizes_errors(spark, data_dir, current_models, found):
    labelled = collect_rows(
        load_routed_respondents(spark, data_dir).filter("known_segment IS NOT NULL")
    )
    expected = []

    def prune_subtree(
        model: ReferenceModel, tree_key: dict, node_id: int, respondents: list[dict]
    ) -> list[dict]:
        node_rows = [
            respondent
            for respondent in respondents
            if node_id in path_to(respondent["node_id"])
        ]
        errors = [
            respondent
            for respondent in node_rows
            if respondent["known_segment"] != model.top_class(node_id)
        ]
        row = tree_key | {
            "node_id": node_id,
            "n_reached": len(node_rows),
            "own_errors": len(errors),
        }
        if model.is_leaf(node_id):
            return [row | {"best_errors": len(errors), "fate": "leaf"}]
        left, right = (
            prune_subtree(model, tree_key, 2 * node_id + side, node_rows)
            for side in (0, 1)
        )
        n_split_errors = (
            left[0]["best_errors"]
            + right[0]["best_errors"]
            + sum(r["node_id"] == node_id for r in errors)
        )
        if n_split_errors < len(errors):
            return [
                row | {"best_errors": n_split_errors, "fate": "split"},
                *left,
                *right,
            ]
        return [
            row | {"best_errors": len(errors), "fate": "leaf"},
            *(n | {"fate": "removed"} for n in left + right),
        ]

    rows_by_tree = group_rows(labelled, "form_id", "tree")
    for (form_id, role), model in current_models.items():
        expected += prune_subtree(
            model, {"form_id": form_id, "tree": role}, 1, rows_by_tree[form_id, role]
        )
    assert_same_rows(found, expected)


def test_pruned_and_refitted_trees_round_trip_through_dataset_files(
    spark, awkward_dir, tmp_path
):
    respondents_df = read_table(spark, awkward_dir, "respondents")
    forest = load_current_forest(spark, awkward_dir)
    store = TableStore(spark, str(tmp_path))

    def collect_nodes(source_forest: Forest) -> dict:
        rows = collect_rows(
            source_forest.nodes().select(
                *NODE_KEY, "variable", "cut", "below_left", "sides", "counts"
            )
        )
        return {key: row for key, [row] in group_rows(rows, *NODE_KEY).items()}

    original = collect_nodes(forest)
    modelling.prune_trees(respondents_df, forest, store)
    actions = {
        key: row["fate"]
        for key, [row] in group_rows(
            collect_rows(store.read("fates")), *NODE_KEY
        ).items()
    }
    null_split = dict.fromkeys(["variable", "cut", "below_left", "sides"])
    expected = {
        key: original[key] | (null_split if action == "leaf" else {})
        for key, action in actions.items()
        if action != "removed"
    }
    assert collect_nodes(Forest.of_dataset(store.read("dataset_files"))) == expected

    modelling.refit_trees(respondents_df, forest, store)
    refitted = collect_nodes(Forest.of_dataset(store.read("dataset_files")))
    for key, class_rows in group_rows(
        collect_rows(store.read("counts")), *NODE_KEY
    ).items():
        count_column = (
            "new_count" if any(row["new_count"] for row in class_rows) else "old_count"
        )
        count_pairs = sorted(
            zip(original[key].pop("counts"), refitted[key].pop("counts"))
        )
        assert count_pairs == sorted(
            (row["old_count"], row[count_column]) for row in class_rows
        )
    assert refitted == original


@parametrize_queries("best_leaf_splits")
def test_best_leaf_splits_match_brute_force(spark, data_dir, found):
    leaf_rows = collect_rows(
        load_routed_respondents(spark, data_dir).filter(
            "status = 'leaf' AND known_segment IS NOT NULL"
        )
    )
    actual_splits = group_rows(found, *NODE_KEY, "variable")
    for leaf_key, respondents in group_rows(leaf_rows, *NODE_KEY).items():
        for variable in NUMERIC_VARIABLES:
            samples = [
                (row[variable], row["known_segment"])
                for row in respondents
                if not is_missing(row[variable])
            ]
            total_counts = Counter(label for _, label in samples)
            purities = {}
            for threshold in sorted({value for value, _ in samples})[1:]:
                counts_below = Counter(
                    label for value, label in samples if value < threshold
                )
                purities[threshold] = (
                    score(counts_below) + score(total_counts - counts_below)
                ) / len(samples)
            if purities:
                [row] = actual_splits.pop((*leaf_key, variable))
                assert row["n"] == len(samples) and math.isclose(
                    row["purity_before"], score(total_counts) / len(samples)
                )
                assert (
                    row["purity_after"]
                    == pytest.approx(max(purities.values()))
                    == purities[row["cut"]]
                )
    assert not actual_splits


def test_trained_trees_are_accurate_on_held_out_data_and_match_saved_models(
    spark, sample_dir, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    respondents = get_respondents_in_strata(sample_dir)
    modelling.train_trees(read_table(spark, sample_dir, "respondents"), store)
    reported_accuracy = {
        row["strata"]: row["predicted_accuracy"]
        for row in collect_rows(store.read("accuracy"))
    }
    assert store.n_rows("predictions") == len(respondents)
    for (stratum,), rows in group_rows(
        collect_rows(store.read("predictions")), "strata"
    ).items():
        model = ReferenceModel(
            Path(store.info["model_folder"], f"cart_{stratum}.json").read_text()
        )
        assert (
            max(model.nodes) < 64
            and pytest.approx(reported_accuracy[stratum]) == accuracy(rows) >= 0.75
        )
        for row in rows:
            assert row["node_id"] == model.walk(respondents[row["respondent_id"]])[0]
            assert row["predicted"] == model.top_class(row["node_id"])
        train_rows = [
            row for row in rows if row["known_segment"] and not row["held_out"]
        ]
        node_counts = Counter(
            node_id for row in train_rows for node_id in path_to(row["node_id"])
        )
        assert node_counts == {
            node_id: sum(node["counts"]) for node_id, node in model.nodes.items()
        }


def test_training_fits_separable_data_exactly_and_ignores_held_out_labels(
    spark, tmp_path
):
    respondents = make_separable_respondents()
    true_labels = {
        respondent["respondent_id"]: respondent["known_segment"]
        for respondent in respondents
    }
    for respondent in respondents:
        if respondent["respondent_id"] % 5 == 0:
            respondent["known_segment"] = "misleading"
        elif respondent["strata"] == "urban":
            respondent["known_segment"] = None
    for row in collect_rows(
        queries.train_segment_trees(
            spark, write_tables(tmp_path, respondents=respondents)
        )
    ):
        assert row["predicted"] == (
            true_labels[row["respondent_id"]] if row["strata"] == "rural" else None
        )


def test_every_split_maximizes_gini_gain(spark):
    rng = Random(5)
    respondents = make_separable_respondents(600)
    for respondent in respondents:
        probability = (
            0.1
            + 0.1 * respondent["children"]
            + 0.1 * "dbac".index(respondent["livelihood"])
        )
        respondent |= {"known_segment": str(rng.random() < probability), "spend": None}
        respondent[rng.choice(["children", "livelihood", *["age"] * 10])] = None
    with training_data(table(spark, "respondents", respondents), F.lit(0)) as data:
        model = ReferenceModel(
            data.as_model(*data.grow([Tree(parts=[0])], max_depth=3))
        )

    def compute_gini_gain(left: list[dict], right: list[dict]) -> float:
        if min(len(left), len(right)) < MIN_LEAF_ROWS:
            return 0
        class_counts = [
            Counter(respondent["known_segment"] for respondent in side)
            for side in (left, right, left + right)
        ]
        return score(class_counts[0]) + score(class_counts[1]) - score(class_counts[2])

    candidate_splits = [
        (name, range(threshold))
        for name in ("children", "hh_size")
        for threshold in range(11)
    ]
    candidate_splits += [
        ("livelihood", levels)
        for size in (1, 2)
        for levels in combinations("abcd", size)
    ]
    rows_by_node = {
        node_id: [r for r in respondents if node_id in path_to(model.walk(r)[0])]
        for node_id in model.nodes
    }
    assert len(rows_by_node) > 7
    for node_id in filterfalse(model.is_leaf, model.nodes):
        node_rows = rows_by_node[node_id]
        best_gain = max(
            compute_gini_gain(
                [r for r in node_rows if r[name] in left],
                [r for r in node_rows if r[name] not in (None, *left)],
            )
            for name, left in candidate_splits
        )
        assert compute_gini_gain(
            rows_by_node[2 * node_id], rows_by_node[2 * node_id + 1]
        ) == pytest.approx(best_gain)


@use_sample_data
@parametrize_queries("cross_validate_tree_depth")
def test_cross_validation_accuracy_increases_with_depth(sample_dir, found):
    fold_sizes = Counter(
        (row["strata"], key % 3)
        for key, row in get_respondents_in_strata(sample_dir).items()
        if row["known_segment"]
    )
    assert len(found) == 18
    for row in found:
        assert row["n_test"] == fold_sizes[row["strata"], row["fold"]]
        assert row["n_train"] + row["n_test"] == sum(
            fold_sizes[row["strata"], fold] for fold in range(3)
        )
    mean_accuracy = {
        key: mean(row["accuracy"] for row in rows)
        for key, rows in group_rows(found, "strata", "max_depth").items()
    }
    for stratum in STRATA:
        assert (
            mean_accuracy[stratum, 1] + 0.1
            < mean_accuracy[stratum, 3]
            < mean_accuracy[stratum, 5]
        )
        assert 0.75 < mean_accuracy[stratum, 5] < 0.95


def test_short_questionnaire_selects_only_predictive_questions(spark):
    trials = collect_rows(
        training.select_questions(
            table(spark, "respondents", make_separable_respondents()), max_depth=2
        )
    )
    [selected] = [trial for trial in trials if trial["is_chosen"]]
    assert selected["questions"] in ("children,livelihood", "hh_size,livelihood")
    assert (selected["accuracy_lost"], selected["held_out_accuracy"]) == (0, 1)


@use_sample_data
@parametrize_queries("select_short_questionnaire")
def test_short_questionnaire_retains_held_out_accuracy(found):
    [selected] = [trial for trial in found if trial["is_chosen"]]
    baseline = max(found, key=lambda trial: trial["n_questions"])
    assert (
        selected["n_questions"] < baseline["n_questions"] == 10
        and selected["accuracy_lost"] <= 0.02
    )
    assert all(
        trial["accuracy_lost"] > 0.02
        for trial in found
        if trial["n_questions"] < selected["n_questions"]
    )
    assert selected["held_out_accuracy"] >= baseline["held_out_accuracy"] - 0.04


@use_sample_data
@parametrize_queries("benchmark_full_classifier")
def test_full_classifier_is_accurate_on_held_out_data(spark, sample_dir, found):
    tree_segments = dict(
        load_routed_respondents(spark, sample_dir)
        .select("respondent_id", "segment")
        .collect()
    )
    assert all(
        row["tree_segment"] == tree_segments[row["respondent_id"]] for row in found
    )
    assert all(accuracy(rows) >= 0.9 for rows in group_rows(found, "strata").values())


@parametrize_queries("benchmark_full_classifier")
def test_full_classifier_predicts_for_every_respondent(data_dir, found):
    train_labels = {row["known_segment"] for row in found if not row["held_out"]} - {
        None
    }
    assert sorted(row["respondent_id"] for row in found) == sorted(
        get_respondents_in_strata(data_dir)
    )
    assert all(
        row["predicted"] in train_labels and 0 < row["probability"] <= 1
        for row in found
    )


@parametrize_queries("discover_segments")
def test_clusters_are_numbered_by_size_and_recover_known_segments(data_dir, found):
    respondents = get_respondents_in_strata(data_dir)
    assert sorted(row["respondent_id"] for row in found) == sorted(respondents)
    for stratum_rows in group_rows(found, "strata").values():
        clusters = [
            [row for row in stratum_rows if row["class_no"] == class_no]
            for class_no in range(1, 5)
        ]
        sizes = list(map(len, clusters))
        assert sizes == sorted(sizes, reverse=True) and sum(sizes) == len(stratum_rows)
        assert all(row["class_size"] == len(rows) for rows in clusters for row in rows)
        if len(stratum_rows) >= 2_000:
            known_segments = [
                [respondents[row["respondent_id"]]["known_segment"] for row in rows]
                for rows in clusters
            ]
            label_counts = [
                Counter(filter(None, segments)) for segments in known_segments
            ]
            assert sum(max(counts.values()) for counts in label_counts) >= 0.6 * sum(
                counts.total() for counts in label_counts
            )
            assert sizes[-1] >= 0.03 * len(stratum_rows)


@parametrize_queries("surrogate_split_typing")
def test_surrogate_splits_continue_routing_to_a_descendant_leaf(
    spark, data_dir, current_models, found
):
    baseline_by_id = {
        row["respondent_id"]: row
        for row in collect_rows(load_routed_respondents(spark, data_dir))
    }
    assert sorted(row["respondent_id"] for row in found) == sorted(baseline_by_id)
    for row in found:
        baseline = baseline_by_id[row["respondent_id"]]
        assert row["status"] == baseline["status"]
        assert bool(row["stand_ins_used"]) == (
            row["status"] in ("missing_answer", "dead_end")
        )
        if row["status"] != "no_model":
            model = current_models[row["form_id"], row["tree"]]
            assert model.is_leaf(row["node_id"]) and baseline["node_id"] in path_to(
                row["node_id"]
            )
            assert row["segment"] == model.top_class(row["node_id"])


def test_surrogate_splits_handle_missing_answers_in_rank_order(spark):
    split = {"id": 1, "var": "children", "ncat": -1, "index": 2, "counts": [1, 2]}
    leaves = [
        {"id": 2, "var": "<leaf>", "counts": [1, 0]},
        {"id": 3, "var": "<leaf>", "counts": [0, 2]},
    ]
    model_json = json.dumps(
        {
            "ylevels": ["few", "many"],
            "xlevels": {},
            "csplit": [],
            "nodes": [split, *leaves],
        }
    )
    forest = Forest.of_dataset(
        table(spark, "dataset_files", [make_model_file_row(1, "cart.json", model_json)])
    )
    respondents_df = table(
        spark, "respondents", make_separable_respondents()
    ).withColumn("has_phone", F.expr("children < 3"))
    surrogates_df = stand_ins.learn_surrogate_splits(
        respondents_df.filter("strata = 'urban'"), forest
    )

    def route_with_nulls(*null_columns: str) -> set[tuple]:
        test_df = respondents_df.filter("strata = 'rural'").withColumn(
            "truth", F.col("children")
        )
        test_df = test_df.withColumns(
            {name: F.when(F.lit(False), F.col(name)) for name in null_columns}
        )
        routed_df = stand_ins.route_with_surrogates(test_df, forest, surrogates_df)
        return set(
            map(tuple, routed_df.select("truth", "segment", "stand_ins_used").collect())
        )

    assert route_with_nulls("children") == {
        (n, "few" if n < 2 else "many", "hh_size") for n in range(6)
    }
    assert route_with_nulls("children", "hh_size") == {
        (n, "few" if n < 3 else "many", "has_phone") for n in range(6)
    }
    assert route_with_nulls("children", "hh_size", "has_phone") == {
        (n, "many", "majority") for n in range(6)
    }


def make_high_cardinality_respondents(
    variable: str, n_levels: int = 100, n: int = 6_000
) -> list[dict]:
    """Generate respondents whose segment is determined by one uniformly distributed, high-cardinality variable."""
    rng = Random(4)
    levels = [rng.randrange(n_levels) for _ in range(n)]
    rows = [
        {
            variable: f"level {level}",
            "known_segment": "abc"[level % 3],
            "children": level % 3,
        }
        for level in levels
    ]
    return add_sequential_ids(
        "respondent_id", [row | {"form_id": 1, "strata": "rural"} for row in rows]
    )


@pytest.mark.parametrize(
    ("learn", "variable"),
    [
        (queries.train_segment_trees, "livelihood"),
        (queries.benchmark_full_classifier, "occupation"),
    ],
)
def test_training_handles_high_cardinality_variables(spark, tmp_path, learn, variable):
    respondents = [
        respondent | {"children": None}
        for respondent in make_high_cardinality_respondents(variable)
    ]
    predictions = collect_rows(
        learn(spark, write_tables(tmp_path, respondents=respondents))
    )
    assert accuracy(predictions) >= 0.95 and all(
        row.get("node_id") != 1 for row in predictions
    )


def test_surrogate_split_covers_every_level(spark):
    respondents_df = table(
        spark, "respondents", make_high_cardinality_respondents("livelihood")
    )
    [surrogate] = collect_rows(
        stand_ins.learn_surrogate_splits(
            respondents_df, make_forest(spark, make_right_skewed_tree(1, "children"))
        )
    )
    assert dict(surrogate["sides"]) == {
        f"level {level}": int(level % 3 > 0) for level in range(100)
    }


def test_clustering_works_with_only_assets_and_occupation(spark, tmp_path):
    profiles = [
        {"assets": assets, "occupation": occupation}
        for assets in ("tv radio", "boat")
        for occupation in ("cook", "smith")
    ]
    respondents = add_sequential_ids(
        "respondent_id", [profile | {"strata": "urban"} for profile in profiles * 25]
    )
    assignments = collect_rows(
        queries.discover_segments(
            spark, write_tables(tmp_path, respondents=respondents)
        )
    )
    assert (
        len({(row["respondent_id"] % 4, row["class_no"]) for row in assignments}) == 4
    )
    assert {row["class_size"] for row in assignments} == {25}


def test_trees_support_hundreds_of_classes_and_depth_over_ten(spark):
    respondents = [
        {"livelihood": f"level {n}", "known_segment": f"class {n}"} for n in range(210)
    ] * MIN_LEAF_ROWS
    with training_data(table(spark, "respondents", respondents), F.lit(0)) as data:
        [multiclass_tree] = data.grow([Tree(parts=[0])], max_depth=1)
    assert len(multiclass_tree.counts[2]) == 210 and sum(
        multiclass_tree.counts[2] + multiclass_tree.counts[3]
    ) == len(respondents)

    respondents = [
        {"age": n, "known_segment": "ab"[n % 2]} for n in range(13)
    ] * MIN_LEAF_ROWS
    with training_data(table(spark, "respondents", respondents), F.lit(0)) as data:
        [deep_tree] = data.grow([Tree(parts=[0])], max_depth=12)
        assert max(deep_tree.counts) >= 2**12 and data.score([(deep_tree, [0])]) == [
            (len(respondents), len(respondents))
        ]
