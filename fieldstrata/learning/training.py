"""Train the urban and rural decision trees, tune their depth and select their questions."""

import json
from collections import Counter
from collections.abc import Sequence
from contextlib import AbstractContextManager
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldstrata.learning.growing import Score, TrainingData, Tree, training_data
from fieldstrata.sources import files
from fieldstrata.variables import STRATA, Variables

# One of this many folds is held out of training. Folds are assigned by respondent id, so the split is reproducible.
N_HOLDOUT_FOLDS = 5


def filter_known_strata(respondents: DataFrame) -> DataFrame:
    return respondents.filter(F.col("strata").isin(*STRATA))


def with_held_out(respondents: DataFrame) -> DataFrame:
    return respondents.withColumn("held_out", _fold_index(N_HOLDOUT_FOLDS) == 0)


def held_out_accuracy(predictions: DataFrame, *prediction_cols: str) -> DataFrame:
    """Compute the per-stratum accuracy of each of ``prediction_cols`` on the labelled, held-out rows."""
    accuracies = (
        F.expr(f"avg(int({name} <=> known_segment)) AS {name}_accuracy")
        for name in prediction_cols
    )
    held_out_df = predictions.filter("held_out AND known_segment IS NOT NULL")
    return held_out_df.groupBy("strata").agg(
        F.count("*").alias("n_held_out"), *accuracies
    )


def _fold_index(n_folds: int) -> Column:
    return F.pmod("respondent_id", F.lit(n_folds))


def _prepare_cv_data(
    respondents: DataFrame, n_folds: int, variables: Variables
) -> AbstractContextManager[TrainingData]:
    stratum_index = F.array_position(F.lit(list(STRATA)), F.col("strata")) - 1
    return training_data(
        filter_known_strata(respondents),
        stratum_index * n_folds + _fold_index(n_folds),
        variables=variables,
    )


def _create_report_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), struct_type.names), struct_type
    )


def _get_part_ids(stratum: str, folds: Sequence[int], n_folds: int) -> list[int]:
    return [STRATA.index(stratum) * n_folds + fold for fold in folds]


def write_stratum_trees(
    training_df: DataFrame,
    output_dir: str,
    max_depth: int = 5,
    variables: Variables = Variables(),
) -> None:
    """Train one tree per stratum and write it as ``cart_<stratum>.json``. Strata without labels are skipped."""
    with _prepare_cv_data(training_df, 1, variables) as data:
        trees = data.grow(
            [Tree(_get_part_ids(stratum, [0], 1)) for stratum in STRATA], max_depth
        )
    for stratum, tree in zip(STRATA, trees):
        if tree.counts:
            files.write_text_atomically(
                training_df.sparkSession,
                f"{output_dir}/cart_{stratum}.json",
                json.dumps(data.as_model(tree)),
            )


def cross_validate_depths(
    respondents: DataFrame,
    depths: Sequence[int],
    n_folds: int = 3,
    variables: Variables = Variables(),
) -> DataFrame:
    """Run k-fold cross-validation and return the accuracy for each stratum, tree depth and fold.

    Splitting is greedy, so only the deepest tree is trained and the shallower ones are obtained by truncating it.
    """
    stratum_folds = list(product(STRATA, range(n_folds)))
    train_folds = [
        [other for other in range(n_folds) if other != fold] for fold in range(n_folds)
    ]
    with _prepare_cv_data(respondents, n_folds, variables) as data:
        trees = data.grow(
            [
                Tree(_get_part_ids(stratum, train_folds[fold], n_folds))
                for stratum, fold in stratum_folds
            ],
            max(depths),
        )
        trials = [
            (*stratum_fold, depth, tree.cut_to(depth))
            for stratum_fold, tree in zip(stratum_folds, trees)
            for depth in depths
        ]
        scores = data.score(
            [
                (tree, _get_part_ids(stratum, [fold], n_folds))
                for stratum, fold, _, tree in trials
            ]
        )
    rows = [
        (stratum, depth, fold, sum(tree.counts.get(1, [])), *score)
        for (stratum, fold, depth, tree), score in zip(trials, scores)
    ]
    schema = "strata string, max_depth int, fold int, n_train bigint, n_test bigint, n_correct bigint"
    report = _create_report_df(respondents.sparkSession, rows, schema)
    return report.withColumn("accuracy", F.try_divide("n_correct", "n_test"))


class _SelectionTrial(NamedTuple):
    questions: tuple[str, ...]
    by_gain: tuple[str, ...]
    accuracy: float
    held_out_accuracy: float


def _pooled_accuracy(scores: Sequence[Score]) -> float:
    return sum(score.n_correct for score in scores) / max(
        sum(score.n_rows for score in scores), 1
    )


def _evaluate_question_sets(
    data: TrainingData, question_sets: Sequence[Sequence[str]], max_depth: int
) -> list[_SelectionTrial]:
    """Train and score both strata's trees for each set. Fold 0 is the holdout, fold 1 validation, the rest training."""
    n_folds = N_HOLDOUT_FOLDS
    grid = list(product(question_sets, STRATA))
    trees = data.grow(
        [
            Tree(_get_part_ids(stratum, range(2, n_folds), n_folds), questions)
            for questions, stratum in grid
        ],
        max_depth,
    )
    evaluations = [
        (tree, _get_part_ids(stratum, [fold], n_folds))
        for fold in (1, 0)
        for tree, (_, stratum) in zip(trees, grid)
    ]
    scores = data.score(evaluations)
    trials = []
    for i, questions in enumerate(question_sets):
        set_slice = slice(i * len(STRATA), (i + 1) * len(STRATA))
        gains = Counter(dict.fromkeys(questions, 0.0))
        for split in (
            split for tree in trees[set_slice] for split in tree.splits.values()
        ):
            gains[data.binning.variables[split.slot]] += split.gain
        by_gain = tuple(variable for variable, _ in gains.most_common())
        trials.append(
            _SelectionTrial(
                tuple(sorted(questions)),
                by_gain,
                _pooled_accuracy(scores[set_slice]),
                _pooled_accuracy(scores[len(grid) :][set_slice]),
            )
        )
    return trials


def select_questions(
    respondents: DataFrame,
    tolerance: float = 0.02,
    max_depth: int = 5,
    variables: Variables = Variables(),
) -> DataFrame:
    """Search for the fewest questions that keep the strata's pooled accuracy within ``tolerance`` of the full set's.

    Questions are ranked by total split gain in the full trees, and all top-k subsets are evaluated in one batch.
    Backward elimination then shrinks the smallest acceptable set until no further question can be dropped.
    Returns one row per evaluated set: ``accuracy`` is the validation metric that drives the search, whereas
    ``held_out_accuracy`` is measured on respondents excluded from it. ``is_chosen`` is true for exactly one row.
    """
    with _prepare_cv_data(respondents, N_HOLDOUT_FOLDS, variables) as data:
        best = baseline = _evaluate_question_sets(
            data, [data.binning.variables], max_depth
        )[0]
        trials = {baseline.questions: baseline}
        candidates = [
            baseline.by_gain[:length] for length in range(1, len(baseline.by_gain))
        ]
        while candidates:
            trials |= {
                trial.questions: trial
                for trial in _evaluate_question_sets(data, candidates, max_depth)
            }
            acceptable = [
                trial
                for trial in trials.values()
                if trial.accuracy >= baseline.accuracy - tolerance
            ]
            best = min(
                acceptable, key=lambda trial: (len(trial.questions), -trial.accuracy)
            )
            subsets = [
                tuple(name for name in best.questions if name != dropped)
                for dropped in best.questions
            ]
            candidates = [
                questions
                for questions in subsets
                if questions and questions not in trials
            ]
    rows = [
        (
            ",".join(questions),
            len(questions),
            trial.accuracy,
            baseline.accuracy - trial.accuracy,
            trial.held_out_accuracy,
        )
        for questions, trial in trials.items()
    ]
    schema = "questions string, n_questions int, accuracy double, accuracy_lost double, held_out_accuracy double"
    report = _create_report_df(respondents.sparkSession, rows, schema)
    return report.withColumn(
        "is_chosen", F.col("questions") == ",".join(best.questions)
    )
