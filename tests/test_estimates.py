"""Tests that sketches, samples and statistics stay within their error bounds relative to exact counts."""

import math
from collections import Counter, defaultdict
from statistics import median

import numpy as np
from fieldstrata.operators.fieldwork import draw_stratified_sample
from fieldstrata.plans.statements import load_statements
from fieldstrata.variables import CATEGORICAL_VARIABLES, NUMERIC_VARIABLES, STRATA
from tests.plain import NUMBER_PATTERN, group_rows, is_missing
from tests.support import (
    assert_same_rows,
    parametrize_queries,
    read_rows,
    collect_rows,
    run_sql,
)


def answers(rows: list[dict], variable: str) -> list:
    return [row[variable] for row in rows if not is_missing(row[variable])]


def get_active_submissions(data_dir: str) -> list[dict]:
    return run_sql(load_statements()["stream_sync_submissions"], data_dir)


@parametrize_queries("backcheck_sample")
def test_samples_five_percent_of_submissions_per_enumerator(data_dir, found):
    groups = group_rows(get_active_submissions(data_dir), "form_id", "created_by")
    sampled_groups = group_rows(found, "form_id", "created_by")
    assert sampled_groups.keys() == groups.keys()
    for key, rows in sampled_groups.items():
        population = {(row["id"], row["updated_at"]) for row in groups[key]}
        sample = {(row["id"], row["updated_at"]) for row in rows}
        assert len(population & sample) == len(rows) == math.ceil(len(population) / 20)
        assert {(row["n_group"], row["weight"]) for row in rows} == {
            (len(population), len(population) / len(rows))
        }


def test_sampling_is_deterministic_and_uniform_in_large_group(spark):
    population_df = spark.range(100_001).selectExpr("id", "string(NULL) AS login")

    def sample_ids(df, seed: int = 0) -> set[int]:
        return {
            row["id"]
            for row in collect_rows(
                draw_stratified_sample(df, 20, ["login"], ["id"], seed)
            )
        }

    sample = sample_ids(population_df)
    assert len(sample) == 5_001 and 47_000 < median(sample) < 53_000
    assert (
        sample_ids(population_df.repartition(3))
        == sample
        != sample_ids(population_df, seed=1)
    )


def typed(
    models: dict, respondent: dict, stratum: str | None
) -> tuple[str | None, str | None]:
    """Return the role of the tree that applies to a respondent and the predicted segment."""
    for role in ("single", stratum if stratum in STRATA else None):
        if model := models.get((respondent["form_id"], role)):
            node_id, status = model.walk(respondent)
            return role, (
                None if status == "missing_answer" else model.top_class(node_id)
            )
    return None, None


def parse_answer(variable: str, text: str | None) -> float | str | None:
    return (
        (float(text) if NUMBER_PATTERN.fullmatch(text or "") else None)
        if variable in NUMERIC_VARIABLES
        else text
    )


@parametrize_queries("question_reliability")
def test_reliability_matches_pairwise_reference(data_dir, current_models, found):
    respondents = group_rows(
        read_rows(data_dir, "respondents"), "respondent_id", "form_id"
    )
    pairs = defaultdict(list)
    for row in run_sql(load_statements()["first_answers"], data_dir):
        for respondent in respondents[row["respondent_id"], row["form_id"]]:
            variable, interview_answer = row["variable"], parse_answer(
                row["variable"], row["answer"]
            )
            survey_answer = (
                respondent[variable]
                if variable in NUMERIC_VARIABLES + CATEGORICAL_VARIABLES
                else None
            )
            if not (is_missing(survey_answer) or is_missing(interview_answer)):
                old_prediction, new_prediction = (
                    typed(current_models, r, r["strata"])
                    for r in (respondent, respondent | {variable: interview_answer})
                )
                survey_answer = (
                    str(survey_answer).lower()
                    if isinstance(survey_answer, bool)
                    else survey_answer
                )
                pairs[row["form_id"], variable].append(
                    (survey_answer, interview_answer, old_prediction != new_prediction)
                )
    expected = []
    for (form_id, variable), comparisons in pairs.items():
        survey_counts, interview_counts, change_counts = map(Counter, zip(*comparisons))
        n = len(comparisons)
        n_agree = sum(
            survey_answer == interview_answer
            for survey_answer, interview_answer, _ in comparisons
        )
        chance_term = sum(
            count * interview_counts[value] for value, count in survey_counts.items()
        )
        base_row = {
            "form_id": form_id,
            "variable": variable,
            "n": n,
            "n_agree": n_agree,
        }
        kappa = (
            (n * n_agree - chance_term) / (n * n - chance_term)
            if n * n != chance_term
            else None
        )
        expected.append(
            base_row | {"kappa": kappa, "n_segment_changed": change_counts[True]}
        )
    assert_same_rows(found, expected)


@parametrize_queries("correct_field_prevalence")
def test_corrected_shares_match_numpy_em_reference(data_dir, current_models, found):
    confusion = defaultdict(Counter)
    field_counts = defaultdict(Counter)
    for respondent in read_rows(data_dir, "respondents"):
        tree, segment = typed(current_models, respondent, respondent["strata"])
        if segment is not None and respondent["known_segment"] is not None:
            confusion[respondent["form_id"], tree][
                respondent["known_segment"], segment
            ] += 1
    for submission in run_sql(load_statements()["stream_sync_submissions"], data_dir):
        parsed_answers = {
            name: parse_answer(name, cell) for name, cell in submission.items()
        }
        tree, segment = typed(current_models, parsed_answers, submission["location"])
        field_counts[submission["form_id"], tree][segment] += segment is not None

    expected = []
    for (form_id, tree), counts in confusion.items():
        predicted_counts, known_segments = field_counts[form_id, tree], sorted(
            {known for known, _ in counts}
        )
        matched_counts = {segment: predicted_counts[segment] for _, segment in counts}
        if n_field := sum(matched_counts.values()):
            matrix = np.array(
                [
                    [counts[known, segment] for segment in matched_counts]
                    for known in known_segments
                ],
                float,
            )
            matrix /= matrix.sum(axis=1, keepdims=True)
            observed, shares = np.array(
                list(matched_counts.values())
            ) / n_field, np.full(len(known_segments), 1 / len(known_segments))
            matrix = matrix[:, observed > 0]
            observed = observed[observed > 0]
            for _ in range(100):
                shares = shares * (matrix @ (observed / (shares @ matrix)))
            expected += [
                {
                    "form_id": form_id,
                    "tree": tree,
                    "segment": known,
                    "raw_share": matched_counts.get(known, 0) / n_field,
                }
                | {
                    "n_field": n_field,
                    "n_unmatched": predicted_counts.total() - n_field,
                    "corrected_share": p * (p >= 1e-9),
                }
                for known, p in zip(known_segments, shares.tolist())
            ]
    assert_same_rows(found, expected)
