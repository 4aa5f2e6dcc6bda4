"""Quantile binning of numeric variables, and search for the best binary split of a variable's bins or levels."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstrata.functions.evaluation_order import evaluate_once
from fieldstrata.functions.names import quoted
from fieldstrata.functions.values import level_of, number_of, parse_selected_codes
from fieldstrata.variables import (
    CATEGORICAL_VARIABLES,
    MULTIPLE_CHOICE_VARIABLES,
    NUMERIC_VARIABLES,
)


@dataclass(frozen=True)
class Binning:
    """Quantile bin edges (``cuts``) per numeric variable. The ``categorical`` variables keep all their levels.

    Bin b of a numeric variable holds ``cuts[b - 1] <= x < cuts[b]``. Quantiles make the bins robust to
    outliers and to sentinel values such as 999. Only missing answers have neither a bin nor a level.
    """

    cuts: dict[str, list[float]]
    categorical: list[str]

    @classmethod
    def fit(
        cls,
        people: DataFrame,
        n_bins: int = 32,
        numeric: Sequence[str] = NUMERIC_VARIABLES,
        categorical: Sequence[str] = CATEGORICAL_VARIABLES,
    ) -> "Binning":
        """Compute the bin edges of all numeric variables in one pass, using one quantile sketch per variable."""
        probabilities = [i / n_bins for i in range(1, n_bins)]
        quantile_cols = [
            F.percentile_approx(number_of(people, name), probabilities, 20 * n_bins)
            for name in numeric
        ]
        quantile_row = people.select(quantile_cols).first() if numeric else ()
        cuts = (
            sorted(set(filter(math.isfinite, quantiles or []))) or [0.0]
            for quantiles in quantile_row
        )
        return cls(dict(zip(numeric, cuts)), list(categorical))

    @property
    def variables(self) -> list[str]:
        """Variable names in feature index (``slot``) order: numeric first, then categorical."""
        return [*self.cuts, *self.categorical]

    def with_bins(self, people: DataFrame) -> DataFrame:
        """Add or replace the array columns ``bins`` (numeric answers) and ``levels`` (categorical answers)."""
        # Adding zero turns -0.0 into 0.0; the bucketizer would otherwise put it below a bin edge at zero.
        input_cols = {
            f"_number_{slot}": number_of(people, name) + 0.0
            for slot, name in enumerate(self.cuts)
        }
        bucket_cols = [f"_bucket_{slot}" for slot in range(len(input_cols))]
        bucketizer = Bucketizer(
            splitsArray=[
                [-math.inf, *(cut + 0.0 for cut in cuts), math.inf]
                for cuts in self.cuts.values()
            ],
            inputCols=list(input_cols),
            outputCols=bucket_cols,
        )
        bins = evaluate_once(F.array(*bucket_cols).cast("array<int>")).alias("bins")
        levels = (
            F.array(*(level_of(people, name) for name in self.categorical))
            .cast("array<string>")
            .alias("levels")
        )
        binned_df = (
            bucketizer.transform(people.withColumns(input_cols))
            if input_cols
            else people
        )
        return binned_df.select(
            *map(quoted, people.drop("bins", "levels").columns), bins, levels
        )

    def answer_in(self, slot: str) -> tuple[str, str]:
        """Return SQL expressions for the bin and the level at feature index ``slot``. At least one is null."""
        return f"get(bins, {slot})", f"get(levels, {slot} - {len(self.cuts)})"

    def level_terms(self) -> Column:
        """Return an array of ``variable=level`` terms, one per categorical answer or selected multiple-choice code."""

        def build_terms(index: int, name: str) -> Column:
            level = F.col("levels")[index]
            if name not in MULTIPLE_CHOICE_VARIABLES:
                return F.array(F.concat(F.lit(f"{name}="), level))
            codes = parse_selected_codes(F.coalesce(level, F.lit("")))
            return F.transform(codes, lambda code: F.concat(F.lit(f"{name}="), code))

        return F.array_compact(
            F.concat(
                *(build_terms(*variable) for variable in enumerate(self.categorical))
            )
        )


def total(counts: str, term: str = "n") -> str:
    """Return SQL that sums ``term``, an expression in ``n``, over each element ``n`` of the ``counts`` array."""
    return f"aggregate({counts}, 0D, (sum, n) -> sum + {term})"


def find_best_splits(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    n_classes: int,
    score_fn: Callable[[str, str], str],
) -> DataFrame:
    """Find the best binary split per group, variable and candidate ordering.

    ``histogram_df`` has one count ``n`` per group, ``slot``, ``bin`` or ``level``, and ``class_no``. Bins are split
    in their natural order. Levels are sorted by their proportion of each class in turn (the ``ordering``),
    which is guaranteed to include the optimal split for two classes. ``score_fn`` returns SQL that scores a split
    from its left and right class count arrays, or is null for an invalid split. The result has that score as
    ``merit``, ``n_left`` and ``n_right``, and either the ``last_bin`` on the left or the ``left_levels`` and
    ``right_levels``.
    """
    zeros = f"array_repeat(0L, {n_classes})"

    def elementwise_sql(left: str, op: str, right: str) -> str:
        return f"zip_with({left}, {right}, (a, b) -> a {op} b)"

    seen_classes = f"filter(sequence(0, {n_classes - 1}), k -> whole[k] > 0)"
    orderings = f"slice({seen_classes}, 1, IF(unsorted[0].bin IS NULL AND size({seen_classes}) > 2, {n_classes}, 1))"
    sort_key = f"nvl(cell.bin, cell.counts[ordering] / {total('cell.counts')})"
    candidate_split = f"""named_struct(
        'merit', double({score_fn("at.n_left", elementwise_sql("whole", "-", "at.n_left"))}),
        'n_cells', at.n_cells, 'n_left', at.n_left)"""
    best_split = f"""aggregate(
        slice(cells, 2, size(cells)),
        named_struct('n_cells', 1, 'n_left', cells[0].counts,
            'best', CAST(NULL AS struct<merit: double, n_cells: int, n_left: array<bigint>>)),
        (at, cell) -> named_struct('n_cells', at.n_cells + 1, 'n_left', {elementwise_sql("at.n_left", "+", "cell.counts")},
            'best', greatest(at.best, {candidate_split})),
        at -> at.best)"""
    return (
        histogram_df.repartition(*group_cols)
        .groupBy(*group_cols, "slot", "bin", "level")
        .agg(F.expr("map_from_entries(collect_list(struct(class_no, n))) AS by_class"))
        .selectExpr(
            "*", f"transform({zeros}, (zero, k) -> nvl(by_class[k], zero)) AS counts"
        )
        .groupBy(*group_cols, "slot")
        .agg(F.expr("collect_list(struct(bin, level, counts)) AS unsorted"))
        .withColumn(
            "whole",
            F.expr(
                f"aggregate(unsorted.counts, {zeros}, (x, y) -> {elementwise_sql('x', '+', 'y')})"
            ),
        )
        .withColumn("ordering", F.explode(F.expr(orderings)))
        .withColumn(
            "cells",
            F.expr(
                f"sort_array(transform(unsorted, cell -> struct({sort_key} AS rank, cell))).cell"
            ),
        )
        .select("*", F.inline_outer(F.array(F.expr(best_split))))
        .selectExpr(
            *(*group_cols, "slot", "ordering", "merit", "n_left"),
            f"{elementwise_sql('whole', '-', 'n_left')} AS n_right",
            "cells[n_cells - 1].bin AS last_bin",
            "array_compact(slice(cells.level, 1, n_cells)) AS left_levels",
            "array_compact(slice(cells.level, n_cells + 1, size(cells))) AS right_levels",
        )
        .filter("merit IS NOT NULL")
    )
