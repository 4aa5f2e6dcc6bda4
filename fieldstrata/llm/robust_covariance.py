"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using all rows of each cohort.

Uses the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): refit on the rows closest to the
current estimate, which never increases the determinant. As in their method, many random starts are tried on a
sample of a few hundred rows, and the best is refined on all rows, with one pass per step. Moments are
pre-aggregated into narrow distance bins, so shuffle size depends on the number of bins rather than cohort size.

Every covariance is regularised by adding the identity matrix (Boudt et al., 2020). This keeps it non-singular
when a feature is constant among the closest rows or a cohort contains many duplicates.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstrata.operators.sizing import lookup
from fieldstrata.sources.store import set_down

_BINS_PER_DOUBLING = 16
_REWEIGHTING_LEVEL = 0.975
_TRIALS, _TRIAL_ROWS, _TRIAL_STEPS = 64, 500, 8
_ESTIMATE_SCHEMA = "cohort string, centre array<double>, whitening array<double>, log_determinant double, gain double"


def estimate(
    points: DataFrame,
    dimensions: int,
    support: float = 0.5,
    tolerance: float = 0.01,
    max_iterations: int = 20,
) -> DataFrame:
    """Estimate the ``centre`` and ``whitening`` matrix of each ``cohort`` from the feature vectors in ``point``.

    ``support`` is the fraction of a cohort assumed to be inliers. Iteration stops when no log determinant decreases
    by more than ``tolerance``. A final reweighting step includes all rows that are inliers under the raw estimate.
    """
    cohort_window = Window.partitionBy("cohort")
    ranked = points.withColumn(
        "place", F.row_number().over(cohort_window.orderBy(F.xxhash64(*points.columns)))
    )
    samples = (
        ranked.filter(F.col("place") <= _TRIAL_ROWS)
        .groupBy("cohort")
        .agg(F.collect_list("point").alias("rows"))
    )
    estimates = set_down(
        samples.mapInArrow(
            partial(_compute_initial_estimates, dimensions, support), _ESTIMATE_SCHEMA
        )
    ).rows

    remaining_support = support * F.sum("n").over(cohort_window) - (
        F.sum("n").over(cohort_window.orderBy("bin")) - F.col("n")
    )
    support_weight = F.greatest(
        F.lit(0.0), F.least(F.lit(1.0), remaining_support / F.col("n"))
    )
    for _ in range(max_iterations):
        estimates = _update_estimates(
            points, estimates, dimensions, support_weight, support
        )
        if not estimates.filter(F.col("gain") > tolerance).count():
            break
    is_inlier = F.col("bin") <= _distance_bin(
        F.lit(chi_square_quantile(_REWEIGHTING_LEVEL, dimensions))
    )
    return _update_estimates(
        points,
        estimates,
        dimensions,
        F.greatest(support_weight, is_inlier.cast("double")),
        _REWEIGHTING_LEVEL,
    )


def with_mahalanobis_distances(
    points: DataFrame, estimates: DataFrame, dimensions: int
) -> DataFrame:
    """Add ``squared_distance``, the squared Mahalanobis distance to the cohort centre, or null without an estimate."""
    centred = [f"(point[{axis}] - centre[{axis}])" for axis in range(dimensions)]
    whitened = (
        " + ".join(
            f"whitening[{row * dimensions + axis}] * {centred[axis]}"
            for axis in range(row + 1)
        )
        for row in range(dimensions)
    )
    squared_distance = reduce(
        add, (F.expr(f"pow({coordinate}, 2)") for coordinate in whitened)
    )
    return lookup(points, estimates, "cohort").select(
        *points.columns, squared_distance.alias("squared_distance")
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    x, shape = value / 2, dof / 2
    return sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in range(400)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _distance_bin(squared_distance: Column) -> Column:
    return F.floor(F.log2(squared_distance + 1e-6) * _BINS_PER_DOUBLING)


def _update_estimates(
    points: DataFrame,
    estimates: DataFrame,
    dimensions: int,
    bin_weight: Column,
    level: float,
) -> DataFrame:
    """Refit the estimates from weighted distance bins, assumed to cover the fraction ``level`` of a normal distribution."""
    coords = [f"point[{axis}]" for axis in range(dimensions)]
    terms = [
        "1D",
        *coords,
        *(
            f"{coords[row]} * {coords[column]}"
            for row, column in zip(*np.tril_indices(dimensions))
        ),
    ]
    sums = F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")
    weighted_sums = F.expr(
        f"array({', '.join(f'sum(weight * sums[{index}])' for index in range(len(terms)))})"
    )
    previous_log_determinant = F.first("log_determinant").alias("before")
    moments = (
        with_mahalanobis_distances(points, estimates, dimensions)
        .groupBy("cohort", _distance_bin(F.col("squared_distance")).alias("bin"))
        .agg(F.count("*").alias("n"), sums.alias("sums"))
        .withColumn("weight", bin_weight)
        .transform(lookup, estimates, "cohort")
        .groupBy("cohort")
        .agg(weighted_sums.alias("sums"), previous_log_determinant)
    )
    return set_down(
        moments.mapInArrow(
            partial(_estimate_from_sums, dimensions, level), _ESTIMATE_SCHEMA
        )
    ).rows


def _shrinkage_factor(level: float, dimensions: int) -> float:
    """Return the factor by which a normal distribution's covariance shrinks when truncated to the central ``level``."""
    return (
        chi_square_cdf(chi_square_quantile(level, dimensions), dimensions + 2) / level
    )


def _compute_whitening(covariances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return regularised whitening matrices and log determinants from the lower triangles of stacked covariances."""
    cholesky_factors = np.linalg.cholesky(covariances + np.eye(covariances.shape[-1]))
    return np.linalg.inv(cholesky_factors), 2 * np.log(
        np.diagonal(cholesky_factors, axis1=1, axis2=2)
    ).sum(axis=1)


def _to_estimate_batch(
    cohorts: pa.Array,
    centres: np.ndarray,
    whitenings: np.ndarray,
    log_determinants: np.ndarray,
    before: np.ndarray,
) -> pa.RecordBatch:
    estimate_columns = {
        "centre": list(centres),
        "whitening": list(whitenings.reshape(len(cohorts), -1)),
    }
    convergence_columns = {
        "log_determinant": log_determinants,
        "gain": before - log_determinants,
    }
    return pa.record_batch(
        {"cohort": cohorts, **estimate_columns, **convergence_columns}
    )


def _compute_initial_estimates(
    dimensions: int, support: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        find_best = partial(
            _find_best_trial, support, _shrinkage_factor(support, dimensions)
        )
        best_trials = [
            find_best(rows.values.flatten().to_numpy().reshape(-1, dimensions))
            for rows in batch["rows"]
        ]
        yield _to_estimate_batch(
            batch["cohort"], *map(np.array, zip(*best_trials)), before=np.inf
        )


def _find_best_trial(
    support: float, shrinkage: float, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run vectorised C-steps from many random minimal subsets and return the estimate with the lowest determinant."""
    subsets = points[
        np.random.default_rng(0).integers(
            len(points), size=(_TRIALS, points.shape[1] + 1)
        )
    ]
    for _ in range(_TRIAL_STEPS):
        centres = subsets.mean(axis=1, keepdims=True)
        whitenings, log_determinants = _compute_whitening(
            (subsets - centres).mT @ (subsets - centres) / subsets.shape[1] / shrinkage
        )
        distances = np.square((points - centres) @ whitenings.mT).sum(axis=2)
        subsets = points[
            np.argsort(distances, axis=1)[:, : math.ceil(support * len(points))]
        ]
    best_index = np.argmin(log_determinants)
    return centres[best_index, 0], whitenings[best_index], log_determinants[best_index]


def _estimate_from_sums(
    dimensions: int, level: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, columns = np.tril_indices(dimensions)
    for batch in filter(len, batches):
        sums = batch["sums"].flatten().to_numpy().reshape(len(batch), -1)
        centres, second_moments = np.hsplit(sums[:, 1:] / sums[:, :1], [dimensions])
        lower_triangles = np.zeros((len(batch), dimensions, dimensions))
        lower_triangles[:, rows, columns] = (
            second_moments - centres[:, rows] * centres[:, columns]
        )
        whitening_result = _compute_whitening(
            lower_triangles / _shrinkage_factor(level, dimensions)
        )
        yield _to_estimate_batch(
            batch["cohort"], centres, *whitening_result, batch["before"].to_numpy()
        )
