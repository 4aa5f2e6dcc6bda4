"""Determine respondents' eligibility for the main form and their stratum from screening answers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldstrata.functions.values import NUMBER_PATTERN, matches_fully, non_blank
from fieldstrata.operators.configuration import Configuration
from fieldstrata.operators.keyed import latest
from fieldstrata.operators.sizing import lookup

# Setting keys for the eligibility rule and for the screening question that determines the stratum.
RULE_SETTING = "typing_group_relevant"
LOCATION_SETTING = "location_in_screening"
LOCATION_QUESTIONS = ("area", "residence")

_WORD_PATTERN = r"'[\p{L}\p{M}\p{N}_-]+'"
_COMPARISON_PATTERN = f"(?:age (?:<=|>=|<|>|=|!=) {NUMBER_PATTERN}|(?:area|residence|consent) (?:=|!=) {_WORD_PATTERN})"
CONDITION_PATTERN = f"{_COMPARISON_PATTERN}(?: and {_COMPARISON_PATTERN})*+"

_PARSED_COMPARISONS_SQL = f"""transform(transform(split({RULE_SETTING}, ' and '), test -> split(test, ' ')), terms ->
    struct(terms[0] AS name, terms[1] AS op, try_cast(terms[2] AS double) AS number,
           btrim(terms[2], chr(39)) AS word))"""

_PASSES_RULE_SQL = """forall(_tests, test -> CASE test.name
    WHEN 'area' THEN (screening.area = test.word) = (test.op = '=')
    WHEN 'residence' THEN (screening.residence = test.word) = (test.op = '=')
    WHEN 'consent' THEN (screening.consent = test.word) = (test.op = '=')
    ELSE CASE
        WHEN screening.age < test.number THEN test.op IN ('<', '<=', '!=')
        WHEN screening.age = test.number THEN test.op IN ('<=', '=', '>=')
        WHEN screening.age > test.number THEN test.op IN ('>', '>=', '!=')
    END
END)"""


def with_latest_screening(respondents: DataFrame, screenings: DataFrame) -> DataFrame:
    """Add each respondent's latest screening as the ``screening`` struct, or null if they have none."""
    latest_screenings = latest(
        screenings.dropna(subset="respondent_id"), ["respondent_id"], ["screening_id"]
    )
    answers = F.struct("screening_id", "age", "area", "residence", "consent").alias(
        "screening"
    )
    return respondents.join(
        latest_screenings.select("respondent_id", answers), "respondent_id", "left"
    )


def evaluate_eligibility(screened_df: DataFrame, config: Configuration) -> DataFrame:
    """Evaluate each form's eligibility rule against ``screening``, adding ``outcome`` and ``eligible``.

    Everyone is eligible if the form has no rule (``no_rule``), and no one is if the rule is malformed
    (``bad_rule``). Other outcomes are ``not_screened``, ``passed`` or ``failed``; comparisons with null fail.
    """
    rules = config.setting(RULE_SETTING).select(
        "form_id",
        F.lit(True).alias("_has_rule"),
        F.when(
            matches_fully(RULE_SETTING, CONDITION_PATTERN),
            F.expr(_PARSED_COMPARISONS_SQL),
        ).alias("_tests"),
    )
    outcome = f"""CASE
        WHEN _has_rule IS NULL THEN 'no_rule'
        WHEN _tests IS NULL THEN 'bad_rule'
        WHEN screening IS NULL THEN 'not_screened'
        WHEN {_PASSES_RULE_SQL} THEN 'passed'
        ELSE 'failed'
    END"""
    return (
        lookup(screened_df, rules, "form_id")
        .selectExpr("* EXCEPT (_has_rule, _tests)", f"{outcome} AS outcome")
        .selectExpr("*", "outcome IN ('no_rule', 'passed') AS eligible")
    )


def resolve_stratum(screened_df: DataFrame, config: Configuration) -> DataFrame:
    """Add ``strata_used`` and its ``source``.

    The source is ``screening`` if the form specifies a screening location question and it was answered, and
    ``survey`` otherwise.
    """
    screening_stratum = non_blank(F.expr(f"""CASE {LOCATION_SETTING}
            WHEN 'area' THEN screening.area WHEN 'residence' THEN screening.residence
        END"""))
    source = F.when(screening_stratum.isNull(), "survey").otherwise("screening")
    return (
        lookup(screened_df, config.setting(LOCATION_SETTING), "form_id")
        .withColumns(
            {"strata_used": F.coalesce(screening_stratum, "strata"), "source": source}
        )
        .drop(LOCATION_SETTING)
    )
