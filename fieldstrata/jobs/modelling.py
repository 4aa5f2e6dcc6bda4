"""Train or revise models on survey data, and publish them with their evaluation results."""

import logging

from pyspark.sql import DataFrame

from fieldstrata.learning import discovery, revision, stand_ins, training
from fieldstrata.learning.classifier import SegmentClassifier
from fieldstrata.operators.forest import Forest
from fieldstrata.operators.routing import route_respondents
from fieldstrata.operators.versions import get_readable_models
from fieldstrata.sources.files import generate_unique_name
from fieldstrata.sources.model_files import nodes_to_dataset_files, read_model_folder
from fieldstrata.sources.store import TableStore
from fieldstrata.variables import SURVEY_VARIABLES, Variables

logger = logging.getLogger(__name__)

LABELLED_RESPONDENT_COLUMNS = ("respondent_id", "strata", "held_out", "known_segment")


def _publish_predictions(
    predictions: DataFrame, store: TableStore, model_folder: str, *prediction_cols: str
) -> None:
    stored = store.replace("predictions", predictions)
    for row in store.replace(
        "accuracy", training.held_out_accuracy(stored, *prediction_cols)
    ).collect():
        logger.info("held-out accuracy: %s", row.asDict())
    store.publish(model_folder=model_folder)


def train_trees(
    respondents: DataFrame,
    store: TableStore,
    max_depth: int = 5,
    variables: Variables = Variables(),
) -> None:
    """Train an urban and a rural tree across all forms, and score respondents with the saved model files.

    Publishes ``predictions`` and the held-out ``accuracy``. The model directory is recorded in ``store.info``.
    """
    dataset = training.with_held_out(training.filter_known_strata(respondents))
    model_folder = f"{store.root}/models/{generate_unique_name()}"
    training.write_stratum_trees(
        dataset.filter("NOT held_out"), model_folder, max_depth, variables
    )
    forest = Forest.of_models(
        get_readable_models(
            read_model_folder(store.spark, model_folder, None, "trained")
        )
    )
    routed = route_respondents(dataset, forest, match=())
    predictions = routed.selectExpr(
        *LABELLED_RESPONDENT_COLUMNS, "node_id", "node.top_class AS predicted"
    )
    _publish_predictions(predictions, store, model_folder, "predicted")


def train_classifier(respondents: DataFrame, forest: Forest, store: TableStore) -> None:
    """Train a classifier on all answers, score respondents with the saved model, and compare it with the trees."""
    dataset = training.with_held_out(training.filter_known_strata(respondents))
    model_folder = f"{store.root}/models/{generate_unique_name()}"
    SegmentClassifier.fit(
        dataset.filter("NOT held_out AND known_segment IS NOT NULL")
    ).save(store.spark, model_folder)
    routed = route_respondents(
        SegmentClassifier.load(store.spark, model_folder).predict(dataset), forest
    )
    predictions = routed.selectExpr(
        *LABELLED_RESPONDENT_COLUMNS,
        "segment AS tree_segment",
        "predicted",
        "probability",
    )
    _publish_predictions(predictions, store, model_folder, "predicted", "tree_segment")


def discover_segments(
    respondents: DataFrame, store: TableStore, n_classes: int = 4
) -> None:
    """Cluster respondents into new classes, and publish the assignments as ``members`` and the class ``profiles``."""
    answers = respondents.select("respondent_id", "strata", *SURVEY_VARIABLES)
    members = store.replace("members", discovery.discover_classes(answers, n_classes))
    store.replace("profiles", discovery.compute_class_profiles(members))
    store.publish(n_classes=n_classes)


def refit_trees(respondents: DataFrame, forest: Forest, store: TableStore) -> None:
    """Publish recomputed class ``counts`` for every node, and the refitted trees as ``dataset_files``."""
    counts = store.replace(
        "counts", revision.recompute_class_counts(respondents, forest)
    )
    store.replace(
        "dataset_files",
        nodes_to_dataset_files(
            revision.apply_class_counts(forest, counts), " refitted"
        ),
    )
    store.publish()


def prune_trees(respondents: DataFrame, forest: Forest, store: TableStore) -> None:
    """Publish each node's pruning decision as ``fates``, and the pruned trees as ``dataset_files``."""
    decisions = store.replace(
        "fates", revision.compute_pruning_decisions(respondents, forest)
    )
    store.replace(
        "dataset_files",
        nodes_to_dataset_files(revision.apply_pruning(forest, decisions), " pruned"),
    )
    store.publish()


def train_surrogate_splits(
    respondents: DataFrame, forest: Forest, store: TableStore
) -> None:
    """Learn surrogate splits for every split node and publish them as ``stand_ins``."""
    store.replace("stand_ins", stand_ins.learn_surrogate_splits(respondents, forest))
    store.publish()
