"""Per-question options: calculated answers, recoded answers and hidden questions.

Options are treated as data. They are aggregated into one row per form and joined to respondents, so the
query plan does not depend on the number of forms and sheet contents are never executed as code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstrata.functions.names import quoted, text_literal
from fieldstrata.functions.values import (
    ID,
    NUMBER_PATTERN,
    matches_fully,
    non_blank,
    number_of,
)
from fieldstrata.operators.configuration import QUESTION_KEY
from fieldstrata.operators.sizing import lookup
from fieldstrata.variables import Variables


def _is_valid_option(variables: Variables) -> Column:
    kind = F.col("option_kind")
    target = F.col("config.src_question")
    constant = F.col("config.constant")
    operand_pattern = "|".join(
        [
            NUMBER_PATTERN,
            *(
                rf"\Q{name}\E"
                for name in variables.counts + variables.amounts
                if " " not in name
            ),
        ]
    )
    is_valid_formula = matches_fully(
        "config.formula", f"(?:{operand_pattern}) [-+*/] (?:{operand_pattern})"
    )
    is_valid_constant = (
        F.when(target.isin(*variables.counts), matches_fully(constant, ID))
        .when(target.isin(*variables.amounts), matches_fully(constant, NUMBER_PATTERN))
        .when(target.isin(*variables.flags), constant.isin("true", "false"))
        .when(target.isin(*variables.codes), non_blank(constant).isNotNull())
    )
    is_valid = (
        F.when(kind == "calculate", target.isin(*variables.amounts) & is_valid_formula)
        .when(
            kind == "recode",
            target.isin(*variables.codes) & F.col("config.recodes").isNotNull(),
        )
        .when(kind == "hide", is_valid_constant)
    )
    return is_valid.eqNullSafe(True)


def void_options(options: DataFrame, variables: Variables = Variables()) -> DataFrame:
    """Return the options that are ignored because their kind, question, formula or constant is invalid."""
    return options.filter(~_is_valid_option(variables)).select(
        "form_id", "row_id", "option_kind", "config.src_question"
    )


def _compose_recodes(variable: str) -> Column:
    """Build a map from each source code to its final value after applying the variable's recodes in order."""
    recodes = f"filter(recodes, recode -> recode.target = {text_literal(variable)})"
    old_codes = f"array_distinct(array_compact(flatten({recodes}.pairs).old_code))"
    position = "int(array_position(recode.pairs.old_code, code))"
    apply_recode = f"(code, recode) -> IF({position} > 0, recode.pairs[{position} - 1].new_code, code)"
    return F.expr(
        f"map_from_arrays({old_codes}, transform({old_codes}, old_code -> aggregate({recodes}, old_code, {apply_recode})))"
    )


def collect_rules_by_form(options: DataFrame, variables: Variables) -> DataFrame:
    """Aggregate each form's ordered ``_formulas``, ``_recoded`` variables and composed ``_recodes`` maps."""

    def collect_in_sheet_order(kind: str, rule_sql: str) -> Column:
        entry = f"struct(row_id, config.src_question AS target, {rule_sql})"
        return F.expr(
            f"sort_array(collect_list({entry}) FILTER (WHERE option_kind = '{kind}'))"
        )

    return (
        options.filter(_is_valid_option(variables) & (F.col("option_kind") != "hide"))
        .groupBy("form_id")
        .agg(
            collect_in_sheet_order(
                "calculate", "split(config.formula, ' ') AS terms"
            ).alias("_formulas"),
            collect_in_sheet_order("recode", "reverse(config.recodes) AS pairs").alias(
                "recodes"
            ),
            F.count("*").cast("int").alias("n_applied"),
        )
        .withColumn(
            "_recodes",
            F.array(*map(_compose_recodes, variables.codes)).cast(
                "array<map<string, string>>"
            ),
        )
        .withColumn("_recoded", F.array_distinct("recodes.target"))
        .drop("recodes")
    )


def _calculated_amounts(variables: Variables) -> Column:
    def operand_sql(term: str) -> str:
        when_clauses = [
            f"WHEN {text_literal(name)} THEN double({quoted(name)})"
            for name in variables.counts
        ]
        when_clauses += [
            f"WHEN {text_literal(name)} THEN amounts.{quoted(name)}"
            for name in variables.amounts
        ]
        return f"CASE {term} {' '.join(when_clauses)} ELSE double({term}) END"

    left = operand_sql("formula.terms[0]")
    right = operand_sql("formula.terms[2]")
    result = f"""nanvl(CASE formula.terms[1]
        WHEN '+' THEN {left} + {right}
        WHEN '-' THEN {left} - {right}
        WHEN '*' THEN {left} * {right}
        ELSE try_divide({left}, {right})
    END, double(NULL))"""
    updated_fields = ", ".join(
        f"IF(formula.target = {text_literal(name)}, {result}, amounts.{quoted(name)}) AS {quoted(name)}"
        for name in variables.amounts
    )
    calculated_amounts = f"aggregate(_formulas, _amounts, (amounts, formula) -> struct({updated_fields}))"
    return F.expr(
        f"coalesce({calculated_amounts}, _amounts)" if variables.amounts else "_amounts"
    )


def _recoded(index: int, variable: str) -> Column:
    code = quoted(variable)
    return F.expr(
        f"IF(map_contains_key(_recodes[{index}], {code}), _recodes[{index}][{code}], {code})"
    )


def apply_form_options(
    respondents: DataFrame, options: DataFrame, variables: Variables = Variables()
) -> DataFrame:
    """Apply each form's ``calculate`` and ``recode`` options in sheet order; ``n_applied`` counts them.

    Each option operates on the results of earlier ones. A missing operand or division by zero yields null.
    Within a single recode, the last pair for a code takes precedence and pairs do not chain.
    """
    amounts = F.struct(
        *(number_of(respondents, name).alias(name) for name in variables.amounts)
    )
    updated_columns = {name: F.col("_amounts")[name] for name in variables.amounts}
    updated_columns |= {
        name: _recoded(index, name) for index, name in enumerate(variables.codes)
    }
    return (
        lookup(
            respondents.withColumn("_amounts", amounts),
            collect_rules_by_form(options, variables),
            "form_id",
        )
        .withColumn("_amounts", _calculated_amounts(variables))
        .withColumns(
            {**updated_columns, "n_applied": F.coalesce("n_applied", F.lit(0))}
        )
        .drop("_amounts", "_formulas", "_recodes", "_recoded")
    )


def get_hidden_questions(
    options: DataFrame, variables: Variables = Variables()
) -> DataFrame:
    """Return the ``constant`` for each hidden question, taken from its last valid ``hide`` option."""
    return (
        options.filter(_is_valid_option(variables) & (F.col("option_kind") == "hide"))
        .withColumn("variable", F.col("config.src_question"))
        .groupBy(*QUESTION_KEY)
        .agg(F.max_by("config.constant", "row_id").alias("constant"))
    )


def hide(
    respondents: DataFrame, options: DataFrame, variables: Variables = Variables()
) -> DataFrame:
    """Replace the answers to hidden questions with their constants; ``hidden`` lists those questions."""
    constants = get_hidden_questions(options, variables).groupBy("form_id")
    constants = constants.agg(
        F.expr(
            "map_from_entries(collect_list(struct(variable, constant))) AS _constants"
        ),
        F.expr("sort_array(collect_list(variable)) AS hidden"),
    )
    updated_columns = {
        name: F.coalesce(F.col("_constants")[name].try_cast(dtype), F.col(quoted(name)))
        for name, dtype in respondents.dtypes
        if any(name in names for names in variables)
    }
    updated_columns["hidden"] = F.expr("coalesce(hidden, array())")
    return (
        lookup(respondents, constants, "form_id")
        .withColumns(updated_columns)
        .drop("_constants")
    )
