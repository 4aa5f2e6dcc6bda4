"""Discover population segments by unsupervised clustering of survey answers."""

import math
from functools import partial, reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldstrata.learning.binning import Binning
from fieldstrata.operators.profiling import approximate_quantiles
from fieldstrata.operators.segments import compute_answer_profiles
from fieldstrata.session import run_concurrently
from fieldstrata.variables import (
    CATEGORICAL_VARIABLES,
    FREE_ENTRY_VARIABLES,
    NUMERIC_VARIABLES,
    STRATA,
)

# Ranks are uniformly distributed over a unit interval; this factor scales them to unit variance.
RANK_SCALING_FACTOR = math.sqrt(12)
N_HASHED_FEATURES = 2**12


def discover_classes(people: DataFrame, n_classes: int = 4, seed: int = 0) -> DataFrame:
    """Cluster each stratum with k-means, adding ``class_no`` (1 is the largest) and ``class_size``.

    Numeric answers are rank-transformed so that outliers do not form their own clusters, and missing ones are
    imputed with the median. Levels, assets and occupations are encoded with feature hashing.
    """
    stratum_dfs = (people.filter(F.col("strata") == stratum) for stratum in STRATA)
    clustered_dfs = run_concurrently(
        people.sparkSession,
        *(partial(_assign_clusters, df, n_classes, seed) for df in stratum_dfs),
    )
    return reduce(DataFrame.unionByName, clustered_dfs)


def compute_class_profiles(clustered_df: DataFrame) -> DataFrame:
    """Return each class's ``median`` for numeric variables and most frequent ``answer`` for the others."""
    keys = ["strata", "class_no"]
    medians_df = approximate_quantiles(
        clustered_df, keys, NUMERIC_VARIABLES, [50]
    ).selectExpr(*keys, "variable", "estimate median")
    modes_df = (
        compute_answer_profiles(
            clustered_df, *keys, CATEGORICAL_VARIABLES + FREE_ENTRY_VARIABLES
        )
        .filter("is_mode")
        .drop("n", "is_mode")
    )
    return medians_df.unionByName(modes_df, allowMissingColumns=True)


def _with_features(people: DataFrame, binning: Binning) -> DataFrame:
    rank_cols = {
        f"_rank_{name}": F.expr(
            f"nvl((bins[{slot}] + 0.5D) / {len(cuts) + 1} - 0.5D, 0D) * {RANK_SCALING_FACTOR}D"
        )
        for slot, (name, cuts) in enumerate(binning.cuts.items())
    }
    encoded_df = binning.with_bins(people).withColumns(
        {**rank_cols, "terms": binning.level_terms()}
    )
    hashed_df = HashingTF(
        inputCol="terms", outputCol="hashed", numFeatures=N_HASHED_FEATURES
    ).transform(encoded_df)
    return VectorAssembler(
        inputCols=[*rank_cols, "hashed"], outputCol="features"
    ).transform(hashed_df)


def _assign_clusters(people: DataFrame, n_classes: int, seed: int) -> DataFrame:
    if people.isEmpty():
        return people.selectExpr(
            "*", "int(NULL) AS class_no", "bigint(NULL) AS class_size"
        )
    features_df = _with_features(
        people,
        Binning.fit(people, categorical=CATEGORICAL_VARIABLES + FREE_ENTRY_VARIABLES),
    )
    model = KMeans(k=n_classes, seed=seed, tol=0.01).fit(features_df)
    cluster_sizes = model.summary.clusterSizes
    clusters_by_size = sorted(
        range(len(cluster_sizes)), key=lambda cluster: -cluster_sizes[cluster]
    )
    return model.transform(features_df).select(
        *people.columns,
        F.array_position(F.lit(clusters_by_size), F.col("prediction"))
        .cast("int")
        .alias("class_no"),
        F.get(F.lit(cluster_sizes), "prediction").cast("bigint").alias("class_size"),
    )
