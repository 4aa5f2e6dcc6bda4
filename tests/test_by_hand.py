"""Tests for rules, interviews and reports on small datasets with hand-computed expected results."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame

from fieldstrata.operators import (
    evaluation,
    fieldwork,
    interviews,
    options,
    screening,
    segments,
    skip_logic,
)
from fieldstrata.operators.configuration import Configuration
from fieldstrata.operators.routing import route_respondents
from tests.support import (
    change,
    make_forest,
    add_sequential_ids,
    sheet,
    make_right_skewed_tree,
    table,
)

# Age under 30 is classified as young; otherwise livelihood decides farmer or trader. "salaried" has no branch.
TREE = {
    "ylevels": ["young", "farmer", "trader"],
    "xlevels": {"livelihood": ["farming", "trade", "salaried"]},
    "csplit": [[1, 3, 2]],
    "nodes": [
        {"id": 1, "var": "age", "ncat": -1, "index": 30, "counts": [9, 12, 9]},
        {"id": 2, "var": "<leaf>", "counts": [9, 1, 0]},
        {"id": 3, "var": "livelihood", "ncat": 3, "index": 1, "counts": [0, 11, 9]},
        {"id": 6, "var": "<leaf>", "counts": [0, 8, 2]},
        {"id": 7, "var": "<leaf>", "counts": [0, 3, 7]},
    ],
}


def values(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.selectExpr(*columns).collect()), key=repr)


def make_respondents_df(spark, columns: str, *rows: tuple) -> DataFrame:
    respondents = [{"form_id": 1} | dict(zip(columns.split(), row)) for row in rows]
    return table(spark, "respondents", add_sequential_ids("respondent_id", respondents))


def make_config(spark, **sheets: list[dict]) -> Configuration:
    names = "questions", "choices", "segments", "options", "settings"
    return Configuration(
        *(table(spark, f"config_{name}", sheets.get(name, [])) for name in names)
    )


def make_options_df(spark, *option_specs: tuple[str, str, object]) -> DataFrame:
    field_by_kind = {"calculate": "formula", "recode": "recodes", "hide": "constant"}
    rows = (
        (kind, {"src_question": target, field_by_kind[kind]: value})
        for kind, target, value in option_specs
    )
    return table(spark, "config_options", sheet("option_kind config", *rows))


def make_node_answers_df(spark, *rows: tuple[int, int, str | None]) -> DataFrame:
    variables = {node["id"]: node["var"] for node in TREE["nodes"]}
    answers = [
        {
            "respondent_id": respondent_id,
            "node_no": n,
            "variable": variables[n],
            "answer": text,
        }
        for respondent_id, n, text in rows
    ]
    return table(
        spark,
        "node_answers",
        add_sequential_ids(
            "answer_id", [a | {"form_id": 1, "tree": "single"} for a in answers]
        ),
    )


@pytest.fixture(scope="module")
def forest(spark):
    return make_forest(spark, TREE)


@pytest.fixture(scope="module")
def survey(spark):
    """Return six respondents routed to nodes 2, 6, 6, 7, 3 (dead end) and 1 (missing answer)."""
    rows = [
        (20, "trade", "young"),
        (40, "farming", "farmer"),
        (40, "farming", "trader"),
        (50, "trade", "trader"),
    ]
    return make_respondents_df(
        spark,
        "age livelihood known_segment",
        *rows,
        (60, "salaried", None),
        (None, "trade", "trader"),
    )


class TestOptions:
    def test_formulas_apply_in_order_and_division_by_zero_returns_null(self, spark):
        respondents_df = make_respondents_df(
            spark,
            "spend savings hh_size",
            (90.0, 100.0, 3),
            (90.0, 100.0, 0),
            (float("nan"), 1.0, 2),
        )
        formulas = {"spend": "spend / hh_size", "savings": "savings - spend"}
        options_df = make_options_df(
            spark, *(("calculate", *formula) for formula in formulas.items())
        )
        actual = values(
            options.apply_form_options(respondents_df, options_df),
            "respondent_id",
            "spend",
            "savings",
            "n_applied",
        )
        assert actual == [(1, 30, 70, 2), (2, None, None, 2), (3, None, None, 2)]

    def test_mappings_chain_across_recodes_but_not_within_one(self, spark):
        options_df = make_options_df(
            spark,
            ("recode", "livelihood", [("a", "x"), ("b", "c"), ("a", "b")]),
            ("recode", "livelihood", [("c", "d")]),
            ("recode", "age", [("1", "2")]),
        )
        recoded_df = options.apply_form_options(
            make_respondents_df(spark, "livelihood", ("a",), ("b",), ("z",), (None,)),
            options_df,
        )
        assert values(recoded_df, "respondent_id", "livelihood") == [
            (1, "b"),
            (2, "d"),
            (3, "z"),
            (4, None),
        ]
        assert values(options.void_options(options_df), "row_id") == [(3,)]

    def test_hidden_question_uses_last_valid_constant(self, spark, forest, survey):
        options_df = make_options_df(
            spark, ("hide", "age", "10"), ("hide", "age", "45"), ("hide", "age", "2.5")
        )
        result_df = skip_logic.measure_hiding_impact(
            survey.filter("respondent_id IN (1, 2, 6)"), forest, options_df
        )
        expected = [
            (1, "trader", 1, True),
            (2, "farmer", 1, False),
            (6, "trader", 1, True),
        ]
        assert (
            values(result_df, "respondent_id", "segment", "n_asked", "segment_changed")
            == expected
        )


class TestScreening:
    def screened(self, spark, *rows: tuple) -> DataFrame:
        screenings = [
            dict(zip(("respondent_id", "age", "consent", "area"), row)) for row in rows
        ]
        respondents_df = make_respondents_df(spark, "strata", *[("rural",)] * 4)
        return screening.with_latest_screening(
            respondents_df,
            table(spark, "screenings", add_sequential_ids("screening_id", screenings)),
        )

    @pytest.mark.parametrize(
        ("rule", "outcomes"),
        [
            (
                "age >= 18 and consent != 'no'",
                ["passed", "failed", "failed", "not_screened"],
            ),
            ("age >= 18 or consent = 'yes'", ["bad_rule"] * 4),
            (" ", ["no_rule"] * 4),
        ],
    )
    def test_eligibility_uses_latest_screening_and_fails_null_comparisons(
        self, spark, rule, outcomes
    ):
        screened_df = self.screened(
            spark, (1, 17, "yes"), (1, 18, "yes"), (2, 30, None), (3, None, "yes")
        )
        config = make_config(
            spark,
            settings=sheet("setting setting_value", ("typing_group_relevant", rule)),
        )
        assert values(
            screening.evaluate_eligibility(screened_df, config),
            "respondent_id",
            "outcome",
        ) == list(enumerate(outcomes, 1))

    def test_blank_location_falls_back_to_survey_stratum(self, spark):
        screened_df = self.screened(
            spark, (1, 1, "", "urban"), (2, 1, "", " "), (3, 1, "", None)
        )
        config = make_config(
            spark,
            settings=sheet("setting setting_value", ("location_in_screening", "area")),
        )
        actual = values(
            screening.resolve_stratum(screened_df, config), "strata_used", "source"
        )
        assert actual == [("rural", "survey")] * 3 + [("urban", "screening")]


class TestSkipLogic:
    def test_choice_codes_do_not_match_substrings(self, spark):
        config = make_config(
            spark, choices=sheet("sheet variable choice", ("main", "assets", "tv"))
        )
        respondents_df = make_respondents_df(
            spark, "assets", ("tv_dish radio",), ("tv  tv tv_dish",), (" ",)
        )
        result_df = skip_logic.build_choice_indicators(respondents_df, config, "assets")
        expected = [(1, False, 2, 2), (2, True, 2, 1), (3, None, None, None)]
        assert (
            values(result_df, "respondent_id", "selected", "n_codes", "n_unknown")
            == expected
        )

    def test_clears_only_off_path_answers(self, forest, survey):
        result_df = skip_logic.clear_skipped_answers(
            survey, forest, ["age", "livelihood"]
        ).filter("cleared != ''")
        assert values(result_df, "respondent_id", "age", "livelihood") == [
            (1, 20, None),
            (6, None, None),
        ]

    def test_explodes_path_into_one_row_per_question(self, forest, survey):
        questions_df = skip_logic.explode_path_questions(
            route_respondents(survey.filter("respondent_id < 3"), forest), forest
        )
        assert values(questions_df, "respondent_id", "step", "variable") == [
            (1, 1, "age"),
            (2, 1, "age"),
            (2, 2, "livelihood"),
        ]


class TestInterviews:
    def test_later_null_overwrites_earlier_answer(self, spark, forest):
        answers_df = make_node_answers_df(
            spark,
            (1, 1, "40"),
            (1, 3, "trade"),
            (1, 3, None),
            (2, 3, "trade"),
            (2, 1, "20"),
        )
        result_df = interviews.compute_interview_outcomes(
            interviews.standing_answers(answers_df), forest
        )
        assert values(
            result_df, "respondent_id", "status", "next_variable", "n_off_path"
        ) == [
            (1, "missing_answer", "livelihood", 0),
            (2, "leaf", None, 1),
        ]

    def test_shallowest_answers_skip_nulls_and_compare_as_strings(self, spark):
        result_df = interviews.get_shallowest_answers(
            make_node_answers_df(spark, (1, 1, "7"), (1, 1, "07"), (1, 1, None))
        )
        assert values(result_df, "answer", "n_answers", "disagrees") == [
            ("07", 2, True)
        ]

    def test_reliability_counts_agreements_and_segment_changes(
        self, spark, forest, survey
    ):
        ages = [
            (1, 1, "020"),
            (2, 1, "40"),
            (3, 1, "20"),
            (4, 1, "40"),
            (5, 1, "old"),
            (6, 1, "33"),
            (9, 1, "33"),
        ]
        result_df = interviews.compute_answer_reliability(
            make_node_answers_df(spark, *ages, (1, 3, "trade"), (2, 3, " ")),
            survey,
            forest,
        )
        # Survey ages are 20, 40, 40, 50 and interview ages 20, 40, 20, 40, so kappa's chance term is 1 x 2 + 2 x 2.
        expected = [
            ("age", 4, 2, (4 * 2 - 6) / (4 * 4 - 6), 1),
            ("livelihood", 1, 1, None, 0),
        ]
        assert values(result_df, "* EXCEPT (form_id)") == expected


class TestEvaluation:
    def test_confusion_matrix_includes_recall_and_precision(self, forest, survey):
        assert values(
            evaluation.confusion_matrix(route_respondents(survey, forest)),
            "* EXCEPT (form_id, tree)",
        ) == [
            ("farmer", "farmer", 1, 1, 1 / 2),
            ("trader", "farmer", 1, 1 / 3, 1 / 2),
            ("trader", "trader", 1, 1 / 3, 1),
            ("trader", "unassigned", 1, 1 / 3, 1),
            ("young", "young", 1, 1, 1),
        ]

    def test_confidence_equal_to_threshold_is_not_flagged(self, forest, survey):
        result_df = evaluation.threshold_sweep(
            route_respondents(survey, forest), forest, [70, 80, 91]
        )
        assert values(result_df, "threshold", "n_flagged", "accuracy") == [
            (70, 1, 3 / 4),
            (80, 2, 2 / 3),
            (91, 5, None),
        ]

    def test_question_importance_counts_segment_changes(self, forest, survey):
        result_df = evaluation.question_importance(
            route_respondents(survey, forest), forest
        )
        assert values(result_df, "* EXCEPT (form_id)") == [
            ("age", 5, 2, 2, 1),
            ("livelihood", 4, 1, 1, 2),
        ]

    def test_backtest_counts_unclassified_respondents_as_incorrect(
        self, forest, survey
    ):
        result_df = evaluation.backtest(survey, forest)
        assert values(
            result_df, "n_respondents", "n_typed", "accuracy", "mean_questions"
        ) == [(6, 5, 3 / 5, 9 / 5)]


class TestReports:
    def test_node_traffic_accounts_for_every_respondent(self, forest, survey):
        result_df = segments.compute_node_traffic(
            route_respondents(survey, forest), forest
        )
        assert values(
            result_df,
            "node_id",
            "n_reached",
            "n_dead_end",
            "n_missing_answer",
            "share_of_parent",
        ) == [
            (1, 6, 0, 1, None),
            (2, 1, 0, 0, 1 / 6),
            (3, 4, 1, 0, 4 / 6),
            (6, 2, 0, 0, 2 / 4),
            (7, 1, 0, 0, 1 / 4),
        ]

    def test_standard_error_is_null_for_single_cluster_domain(self, spark, forest):
        rows = [
            ("one", 1, 1.0, 20),
            ("one", 1, 3.0, 40),
            ("two", 1, 1.0, 20),
            ("two", 2, 1.0, 40),
            ("two", 3, 0.0, 9),
        ]
        respondents_df = make_respondents_df(
            spark,
            "district cluster_id weight age livelihood",
            *((*row, "trade") for row in rows),
        )
        result_df = segments.estimate_weighted_prevalence(
            route_respondents(respondents_df, forest), ["district"]
        )
        assert values(
            result_df, "district", "segment", "n_clusters", "share", "std_error"
        ) == [
            ("one", "trader", 1, 0.75, None),
            ("one", "young", 1, 0.25, None),
            ("two", "trader", 2, 0.5, 0.5),
            ("two", "young", 2, 0.5, 0.5),
        ]

    def test_prevalence_is_corrected_for_misclassification(self, spark, forest, survey):
        """Half of all traders are misclassified as farmers, so three predicted traders imply six actual traders."""
        field_df = make_respondents_df(
            spark,
            "age livelihood",
            *[(40, "farming")] * 7,
            *[(40, "trade")] * 3,
            (20,),
            (None,),
        )
        result_df = fieldwork.estimate_corrected_prevalence(
            route_respondents(field_df, forest),
            route_respondents(survey.filter("age > 20"), forest),
        )
        assert values(
            result_df,
            "segment",
            "n_field",
            "n_unmatched",
            "raw_share",
            "round(corrected_share, 9)",
        ) == [
            ("farmer", 10, 1, 0.7, 0.4),
            ("trader", 10, 1, 0.3, 0.6),
        ]

    def test_grid_cells_floor_coordinates_and_exclude_null_island(self, spark):
        points = [
            (1, -0.1, 0.3, "a"),
            (1, -0.25, 0.25, "b"),
            (1, 0.0, 0.0, "a"),
            (1, 91.0, 0.0, "a"),
        ]
        routed_df = spark.createDataFrame(
            points, "form_id int, latitude double, longitude double, segment string"
        )
        actual = values(
            fieldwork.count_segments_by_grid_cell(routed_df, 4),
            "cell_y",
            "cell_x",
            "segment",
            "share",
            "is_largest",
        )
        assert actual == [(-1, 1, "a", 0.5, True), (-1, 1, "b", 0.5, False)]

    def test_drift_includes_segments_present_in_only_one_dataset(self, spark):
        schema = "form_id int, created_at timestamp_ntz, segment string"
        created_at = datetime(2024, 2, 29)
        field_df, survey_df = (
            spark.createDataFrame([(1, created_at, name) for name in labels], schema)
            for labels in ("ab", "bbbc")
        )
        actual = values(
            fieldwork.compute_monthly_drift(field_df, survey_df),
            "month",
            "segment",
            "ratio",
        )
        assert actual == [
            (date(2024, 2, 1), *pair)
            for pair in [("a", None), ("b", 0.5 / 0.75), ("c", 0)]
        ]

    def test_scorecard_evaluates_only_latest_state_of_active_submissions(
        self, spark, forest
    ):
        change_log = [
            change(1, 1, "2024-01-01 00:00:00"),
            change(
                2,
                1,
                "2024-01-02 00:00:00",
                age_q7d1="40",
                age_old="41",
                livelihood_old="salaried",
            ),
            change(3, 2, "2024-01-01 00:00:00", is_deleted=True),
        ]
        result_df = fieldwork.build_enumerator_scorecard(
            table(spark, "submissions", change_log), forest, 57
        )
        assert values(result_df, "* EXCEPT (form_id, created_by)") == [
            (1, 1, 1, 0, 1, 1, 1, 0)
        ]


def test_variable_can_have_numeric_split_in_one_form_and_categorical_in_another(spark):
    categorical_tree = make_right_skewed_tree(1, "children") | {
        "xlevels": {"children": ["1", "0"]},
        "csplit": [[1, 3]],
    }
    categorical_tree["nodes"][1] |= {"ncat": 2, "index": 1}
    respondents_df = make_respondents_df(
        spark, "form_id children", (1, 1), (1, 0), (2, 1), (2, 0)
    )
    routed_df = route_respondents(
        respondents_df,
        make_forest(spark, categorical_tree, make_right_skewed_tree(1, "children")),
    )
    assert values(routed_df, "respondent_id", "node_id") == [
        (1, 2),
        (2, 3),
        (3, 3),
        (4, 2),
    ]
