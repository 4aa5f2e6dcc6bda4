"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator so that it is evaluated only once.

    Predicate pushdown inlines a column's whole expression into every filter pushed past it, but stops
    at a generator. Code generation also starts a new Java method there, which helps keep generated methods
    under the JIT compiler's size limit.
    """
    return F.explode_outer(F.array(expr))
