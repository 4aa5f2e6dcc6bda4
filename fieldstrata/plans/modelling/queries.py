"""Queries that train or revise models on the survey data."""

from pyspark.sql import DataFrame, SparkSession

from fieldstrata.jobs import modelling
from fieldstrata.learning import revision, training
from fieldstrata.learning.stand_ins import route_with_surrogates
from fieldstrata.operators.forest import NODE_KEY
from fieldstrata.plans.inputs import load_current_forest
from fieldstrata.sources.files import work_folder
from fieldstrata.sources.store import TableStore
from fieldstrata.sources.tables import read_table

DEPTHS = (1, 3, 5)


def _create_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, work_folder(spark, "models"))


def refit_node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored class counts of the current trees alongside those refitted on the labelled survey."""
    store = _create_store(spark)
    modelling.refit_trees(
        read_table(spark, data_dir, "respondents"),
        load_current_forest(spark, data_dir),
        store,
    )
    return store.read("counts")


def prune_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which splits of the current trees can be pruned without adding errors on the labelled survey."""
    store = _create_store(spark)
    modelling.prune_trees(
        read_table(spark, data_dir, "respondents"),
        load_current_forest(spark, data_dir),
        store,
    )
    return store.read("fates")


def best_leaf_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cut point that most reduces impurity for each leaf and numeric question."""
    return revision.find_best_leaf_splits(
        read_table(spark, data_dir, "respondents"), load_current_forest(spark, data_dir)
    )


def train_segment_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train new trees and return the predicted segment of every urban and rural respondent."""
    store = _create_store(spark)
    modelling.train_trees(read_table(spark, data_dir, "respondents"), store)
    return store.read("predictions")


def cross_validate_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate accuracy at tree depths 1, 3 and 5 using three-fold cross-validation."""
    return training.cross_validate_depths(
        read_table(spark, data_dir, "respondents"), DEPTHS
    )


def select_short_questionnaire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the question subsets evaluated in the search for the smallest that loses at most two points of accuracy."""
    return training.select_questions(read_table(spark, data_dir, "respondents"))


def benchmark_full_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every urban and rural respondent's segment from all their answers, alongside the trees' prediction."""
    store = _create_store(spark)
    modelling.train_classifier(
        read_table(spark, data_dir, "respondents"),
        load_current_forest(spark, data_dir),
        store,
    )
    return store.read("predictions")


def discover_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster respondents into four classes per stratum, using only their answers."""
    store = _create_store(spark)
    modelling.discover_segments(read_table(spark, data_dir, "respondents"), store)
    return store.read("members").select(
        "respondent_id", "strata", "class_no", "class_size"
    )


def surrogate_split_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every respondent to a leaf, using trained surrogate splits where an answer is missing."""
    respondents = read_table(spark, data_dir, "respondents")
    forest = load_current_forest(spark, data_dir)
    store = _create_store(spark)
    modelling.train_surrogate_splits(respondents, forest, store)
    routed = route_with_surrogates(respondents, forest, store.read("stand_ins"))
    return routed.select(
        "respondent_id", *NODE_KEY, "status", "segment", "confidence", "stand_ins_used"
    )
