"""Compile calculate and recode options to XLSForm calculations, so that the field form matches batch scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstrata.functions.names import string_array_sql, text_literal
from fieldstrata.operators.configuration import QUESTION_KEY
from fieldstrata.operators.options import get_hidden_questions, collect_rules_by_form
from fieldstrata.operators.sizing import lookup
from fieldstrata.variables import Variables

# Placeholder in a formula for the node-specific suffix of an operand's field name.
_SUFFIX = "@}"


def field_reference_sql(field_sql: str) -> str:
    """Return SQL that builds an XLSForm reference to a field."""
    return f"concat({text_literal('${')}, {field_sql}, '}}')"


def xlsform_literal_sql(text_sql: str) -> str:
    """Return SQL that quotes a string as an XLSForm literal."""
    return f"""IF(contains({text_sql}, "'"), concat('"', {text_sql}, '"'), concat("'", {text_sql}, "'"))"""


def derivations(options: DataFrame, variables: Variables) -> DataFrame:
    """Build a per-form ``derivations`` map defining each variable that options set and do not hide.

    A calculated variable has a ``formula`` over the original answers, with all earlier formulas inlined,
    plus its ``operands`` and ``divisors``. A recoded variable has the combined mapping in ``recodes``.
    """

    def operand_sql(term: str) -> str:
        matched_variables = f"array_intersect(array({term}), {string_array_sql(variables.counts + variables.amounts)})"
        formula = f"IF(size({matched_variables}) > 0, concat({text_literal('${')}, {term}, '{_SUFFIX}'), {term})"
        return f"coalesce(known[{term}], struct({formula} formula, {matched_variables} operands, {string_array_sql([])} divisors))"

    left = operand_sql("step.terms[0]")
    operator = "step.terms[1]"
    right = operand_sql("step.terms[2]")
    derivation_sql = f"""named_struct(
        'formula', concat('(', {left}.formula, ' ', replace({operator}, '/', 'div'), ' ', {right}.formula, ')'),
        'operands', sort_array(array_union({left}.operands, {right}.operands)),
        'divisors', array_union(
            concat({left}.divisors, {right}.divisors), IF({operator} = '/', array({right}.formula), array())))"""
    calculated_sql = f"""aggregate(
        _formulas,
        CAST(map() AS map<string, struct<formula: string, operands: array<string>, divisors: array<string>>>),
        (known, step) ->
            map_concat(map_filter(known, (name, old) -> name != step.target), map(step.target, {derivation_sql})))"""
    recoded_sql = f"map_from_arrays({string_array_sql(variables.codes)}, _recodes)"
    targets = (
        collect_rules_by_form(options, variables)
        .selectExpr(
            "form_id",
            "_recoded",
            f"{calculated_sql} AS calculated",
            f"{recoded_sql} AS recoded",
        )
        .selectExpr("*", "explode(concat(map_keys(calculated), _recoded)) AS variable")
        .selectExpr(
            *QUESTION_KEY,
            "calculated[variable] AS value",
            "recoded[variable] AS recodes",
        )
    )
    visible_targets = lookup(
        targets, get_hidden_questions(options, variables), QUESTION_KEY, "left_anti"
    )
    entry = F.struct(
        "variable",
        F.struct("value.formula", "value.operands", "value.divisors", "recodes"),
    )
    return visible_targets.groupBy("form_id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("derivations")
    )


def calculation(derivation: str, variable: str, suffix: str) -> Column:
    """Build the XLSForm calculation for a variable's final value from the fields whose names end in ``suffix``.

    All three arguments are SQL expressions. The value is empty if an operand is unanswered or a divisor is zero.
    """

    def reference_sql(name: str) -> str:
        return field_reference_sql(f"concat({name}, {suffix})")

    guards_sql = f"""concat(
        transform({derivation}.operands, operand -> concat({reference_sql("operand")}, " != ''")),
        transform({derivation}.divisors, divisor -> concat(divisor, ' != 0')))"""
    guarded_formula_sql = f"""IF(size({guards_sql}) = 0, {derivation}.formula,
        concat('if(', array_join({guards_sql}, ' and '), ', ', {derivation}.formula, ", '')"))"""
    old_code = xlsform_literal_sql("pair.key")
    new_code = xlsform_literal_sql("nvl(pair.value, '')")
    recoded_sql = f"""aggregate(map_entries({derivation}.recodes), {reference_sql(variable)}, (rest, pair) ->
        concat('if(', {reference_sql(variable)}, ' = ', {old_code}, ', ', {new_code}, ', ', rest, ')'))"""
    return F.expr(
        f"coalesce(replace({guarded_formula_sql}, '{_SUFFIX}', concat({suffix}, '}}')), {recoded_sql})"
    )
