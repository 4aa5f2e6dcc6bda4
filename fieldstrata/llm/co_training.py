"""A quality classifier co-trained on two views of a document (Blum and Mitchell, 1998).

One logistic regression uses content features (words and character classes), and the other uses only page
metadata. In each round both score all unlabelled documents, and each is retrained with the other's
high-confidence pseudo-labels. A held-out calibration set is used to calibrate each view and then weight the two.
"""

import logging
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fieldstrata.llm.arrays import to_bytes_array, iter_blocks, hash_items
from fieldstrata.llm.corpus import (
    stratified_sample,
    limit_arrow_batch_size,
    select_with_text_hash,
    deterministic_uniform,
    text_or_empty,
)
from fieldstrata.sources.store import set_down

logger = logging.getLogger(__name__)

VIEWS = ("content", "metadata")

_WORD_BUCKETS = 96
_METADATA_BUCKETS = 256
_MAX_WORD_LENGTH = 16
_N_CALIBRATION_FOLDS = 4
_ROWS_PER_BATCH = 4096

# A byte's class is the 1-based index of the first set containing it, else 0 (e.g. lowercase and non-ASCII letters).
_CHAR_CLASSES = (
    b" \t\n\v\f\r",
    bytes(range(65, 91)),
    b"0123456789",
    b".,",
    b"!?",
    b"\"#$%&'()*+-/:;<=>@[\\]^_`{|}~",
)
_BYTE_TO_CHAR_CLASS = bytes(
    next((n for n, chars in enumerate(_CHAR_CLASSES, start=1) if code in chars), 0)
    for code in range(256)
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_N_CONTENT_FEATURES = _N_CHAR_CLASSES**2 + _MAX_WORD_LENGTH + _WORD_BUCKETS + 3


class CoTrainingResult(NamedTuple):
    """Document scores, and the number of pseudo-labels each view produced for the other in each round."""

    scores: DataFrame
    exchanged: list[dict[str, int]]


def page_metadata_features() -> dict[str, Column]:
    """Return features describing a document's origin and page layout, independent of its vocabulary."""
    lines = F.split(text_or_empty(), "\n")
    return {
        "source": F.col("source"),
        "lang": F.col("lang"),
        "n_chars": F.col("n_chars"),
        "n_lines": F.size(lines),
        "line_length": F.length(text_or_empty()) / F.size(lines),
        "closed_lines": 10
        * F.regexp_count(text_or_empty(), F.lit(r"\.(\n|\z)"))
        / F.size(lines),
    }


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Mapping[str, Column],
    rounds: int = 3,
    confidence: float = 0.9,
    max_labels: int = 10_000,
    max_pseudo_labels: int = 2_000,
) -> CoTrainingResult:
    """Score all documents, given ``labels`` (``doc_id``, ``quality`` 0 or 1) for a subset of them.

    Returns ``content_score``, ``metadata_score``, their combination ``score`` (all probabilities of good quality),
    ``kept`` (score >= 0.5) and ``label``. Numeric ``metadata`` features are binned by magnitude and all others are
    categorical. Training uses at most ``max_labels`` labelled documents, and each round adds at most
    ``max_pseudo_labels`` pseudo-labelled ones, sampled from predictions with probability >= ``confidence``.

    Null text is treated as empty, null metadata is its own category, and texts are never truncated. Null labels
    are ignored and multiple labels for a document are resolved by majority vote; a tie or a null id leaves the
    document unlabelled. Without labels every score is 0.5. Duplicate rows get identical scores, empty input
    produces empty output, and other columns are ignored.
    """
    positive_rate = F.avg(F.col("quality").cast("double"))
    majority_labels = labels.groupBy("doc_id").agg(
        F.when(positive_rate != 0.5, (positive_rate > 0.5).cast("int")).alias("label")
    )
    features_df = _extract_views(docs, metadata).join(majority_labels, "doc_id", "left")
    features_df = set_down(
        features_df.withColumn("is_labelled", F.col("label").isNotNull())
    ).rows

    labelled = _collect_sample(
        stratified_sample(
            features_df.filter("is_labelled"),
            F.col("is_labelled"),
            _sampling_key(0),
            max_labels,
        )
    )
    # Split by text hash so that duplicate texts cannot leak between the training and calibration sets.
    is_calibration = labelled["text_hash"].to_numpy() % _N_CALIBRATION_FOLDS == 0
    calibration_set = labelled.filter(is_calibration)
    train_sets = dict.fromkeys(VIEWS, labelled.filter(~is_calibration))
    weights = {
        view: _fit_view(view, train_sets[view], calibration_set) for view in VIEWS
    }

    pseudo_label_counts = []
    for round_number in range(1, rounds + 1):
        pseudo_labels = _select_pseudo_labels(
            features_df.filter(~F.col("is_labelled")), weights, confidence
        )
        # Cap each round's pseudo-labels at the number of ground-truth labels.
        pseudo_labels = _collect_sample(
            stratified_sample(
                pseudo_labels,
                F.col("teacher"),
                _sampling_key(round_number),
                min(max_pseudo_labels, len(labelled)),
            )
        )
        teachers = np.array(pseudo_labels["teacher"].to_pylist(), str)
        for teacher, student in (VIEWS, VIEWS[::-1]):
            new_examples = (
                pseudo_labels.filter(teachers == teacher)
                .select(labelled.column_names)
                .cast(labelled.schema)
            )
            train_sets[student] = pa.concat_tables([train_sets[student], new_examples])
        weights = {
            view: _fit_view(view, train_sets[view], calibration_set) for view in VIEWS
        }
        pseudo_label_counts.append(
            {view: int((teachers == view).sum()) for view in VIEWS}
        )
        logger.info(
            "pseudo-labels given in round %d: %s", round_number, pseudo_label_counts[-1]
        )

    *view_coefs, bias = _fit_platt_scaling(
        np.column_stack(
            [_compute_logits(view, calibration_set, weights[view]) for view in VIEWS]
        ),
        calibration_set,
    )
    combined_logit = sum(
        float(coef) * F.col(f"{view}_logit") for view, coef in zip(VIEWS, view_coefs)
    ) + float(bias)
    scores = _with_logits(features_df, weights).select(
        "doc_id",
        *(_sigmoid(F.col(f"{view}_logit")).alias(f"{view}_score") for view in VIEWS),
        _sigmoid(combined_logit).alias("score"),
        (combined_logit >= 0).alias("kept"),
        *("label", "text_hash"),
    )
    return CoTrainingResult(scores, pseudo_label_counts)


def _sampling_key(seed: int) -> Column:
    return deterministic_uniform("doc_id", "text_hash", F.lit(seed))


def _collect_sample(sample: DataFrame) -> pa.Table:
    return sample.toArrow().sort_by(
        [("text_hash", "ascending"), ("doc_id", "ascending")]
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _extract_views(docs: DataFrame, metadata: Mapping[str, Column]) -> DataFrame:
    """Extract both views' features (about 200 bytes per document) so that training rounds never reread the text."""
    buckets = []
    for name, value in metadata.items():
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = F.rint(2 * F.asinh(value))
        buckets.append(F.pmod(F.xxhash64(F.lit(name), value), F.lit(_METADATA_BUCKETS)))

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "text"):
            content = pa.array(
                map(_extract_content_features, to_bytes_array(block["text"])),
                pa.binary(),
            )
            yield block.drop_columns("text").append_column("content", content)

    texts = select_with_text_hash(
        docs, F.array(*buckets).cast("array<int>").alias("metadata")
    )
    return limit_arrow_batch_size(texts).mapInArrow(
        featurize_batches, texts.drop("text").schema.add("content", "binary")
    )


def _extract_content_features(text: bytes) -> bytes:
    """Encode the frequencies of character class bigrams, word lengths and hashed words, plus three repetition rates."""
    words = text.lower().split()
    char_classes = np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    hashes = hash_items(words)
    n_words = max(len(words), 1)
    lengths = np.minimum(np.fromiter(map(len, words), np.int64), _MAX_WORD_LENGTH) - 1
    sorted_hashes = np.sort(hashes)
    sorted_bigrams = np.sort(hashes[:-1] * 31 + hashes[1:])
    repetition_rates = [
        np.count_nonzero(values[1:] == values[:-1]) / n_words
        for values in (hashes, sorted_hashes, sorted_bigrams)
    ]
    frequencies = [
        np.bincount(
            char_classes[:-1] * _N_CHAR_CLASSES + char_classes[1:],
            minlength=_N_CHAR_CLASSES**2,
        )
        / max(len(char_classes), 1),
        np.bincount(lengths, minlength=_MAX_WORD_LENGTH) / n_words,
        np.bincount((hashes % _WORD_BUCKETS).astype(np.int64), minlength=_WORD_BUCKETS)
        / n_words,
    ]
    return (
        np.rint(255 * np.sqrt(np.concatenate([*frequencies, repetition_rates])))
        .astype(np.uint8)
        .tobytes()
    )


def _build_feature_matrix(view: str, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = rows[view].to_numpy(zero_copy_only=False)
    if view == "content":
        return (
            np.frombuffer(b"".join(values), np.uint8).reshape(-1, _N_CONTENT_FEATURES)
            / 255
        )
    indicators = np.zeros((len(rows), _METADATA_BUCKETS))
    if len(rows):
        np.put_along_axis(indicators, np.stack(values), 1, axis=1)
    return indicators


def _compute_logits(
    view: str, rows: pa.Table | pa.RecordBatch, weights: np.ndarray
) -> np.ndarray:
    return _build_feature_matrix(view, rows) @ weights[:-1] + weights[-1]


def _with_logits(
    features_df: DataFrame, weights: Mapping[str, np.ndarray]
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(
            batches, "content", _ROWS_PER_BATCH * _N_CONTENT_FEATURES
        ):
            for view in VIEWS:
                block = block.append_column(
                    f"{view}_logit",
                    pa.array(_compute_logits(view, block, weights[view])),
                )
            yield block

    return features_df.mapInArrow(
        score_batches,
        f"{features_df.schema.toDDL()}, content_logit double, metadata_logit double",
    )


def _select_pseudo_labels(
    unlabelled_df: DataFrame, weights: Mapping[str, np.ndarray], confidence: float
) -> DataFrame:
    """Return each view's high-confidence predictions, with the view as ``teacher`` and the class as ``label``."""
    view_logits = (
        F.struct(F.lit(view).alias("teacher"), F.col(f"{view}_logit").alias("logit"))
        for view in VIEWS
    )
    predictions_df = _with_logits(unlabelled_df, weights).select(
        *unlabelled_df.columns, F.inline(F.array(*view_logits))
    )
    confident_df = predictions_df.filter(_sigmoid(F.abs("logit")) >= confidence)
    return confident_df.withColumn("label", (F.col("logit") > 0).cast("int")).drop(
        "logit"
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit with damped Newton steps and L2 regularization towards ``prior``. The last weight is the bias."""
    features = np.column_stack([features, np.ones(len(features))])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (np.logaddexp(0, logits) - targets * logits).sum() + (
            (weights - prior) ** 2
        ).sum() / 2

    weights = prior
    for _ in range(50):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        weighted_features = features * np.sqrt(probs * (1 - probs))[:, None]
        gradient = features.T @ (probs - targets) + weights - prior
        step = np.linalg.solve(
            weighted_features.T @ weighted_features + np.eye(len(prior)), gradient
        )
        if gradient @ step < 1e-4:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _fit_platt_scaling(logits: np.ndarray, calibration_set: pa.Table) -> np.ndarray:
    """Fit Platt scaling on one or more logit columns. With few labels it stays close to their unweighted mean."""
    prior = np.append(np.full(logits.shape[1], 1 / logits.shape[1]), 0)
    return _fit_logistic_regression(logits, calibration_set["label"].to_numpy(), prior)


def _fit_view(view: str, train_set: pa.Table, calibration_set: pa.Table) -> np.ndarray:
    features = _build_feature_matrix(view, train_set)
    weights = _fit_logistic_regression(
        features, train_set["label"].to_numpy(), np.zeros(features.shape[1] + 1)
    )
    slope, bias = _fit_platt_scaling(
        _compute_logits(view, calibration_set, weights)[:, None], calibration_set
    )
    return np.append(slope * weights[:-1], slope * weights[-1] + bias)
