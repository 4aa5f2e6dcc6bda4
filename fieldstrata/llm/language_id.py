"""Language identification using averaged embeddings of hashed subwords and a linear softmax classifier.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2017). It is trained by
stochastic gradient descent on a bounded sample. One fifth of that sample is held out to calibrate the softmax
temperature and the confidence threshold below which a prediction is rejected.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldstrata.functions.evaluation_order import evaluate_once
from fieldstrata.llm.arrays import iter_blocks
from fieldstrata.llm.corpus import (
    stratified_sample,
    limit_arrow_batch_size,
    select_with_text_hash,
    deterministic_uniform,
)

UNDETERMINED_LANGUAGE = "und"

_BUCKET_BITS = 17
_EMBEDDING_DIM = 16
_LEARNING_RATE = 1.0
_N_CALIBRATION_FOLDS = 5
# Each document is augmented with one passage of each of these word counts, so the model also learns short texts.
_PASSAGE_WORD_COUNTS = (1, 2, 3, 5, 8, 20)

_ASCII_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
_PREDICTION_COLUMNS = ("lang_pred", "score", "rejected")

SubwordBag = tuple[np.ndarray, np.ndarray]


class LanguageIdModel(NamedTuple):
    """A trained language classifier. Its size (about 8 MB) depends only on the number of buckets and languages."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    least_score: float

    def logits(self, bag: SubwordBag) -> np.ndarray:
        buckets, frequencies = bag
        return frequencies @ self.embeddings.take(buckets, axis=0) @ self.weights

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        has_letter = text is not None and any(map(str.isalpha, text))
        if not (has_letter and self.languages):
            return UNDETERMINED_LANGUAGE, 0.0, not has_letter
        probs = _softmax(
            self.logits(_build_subword_bag(_split_words(text))).astype(np.float64)
        )
        return (
            self.languages[probs.argmax()],
            float(probs.max()),
            bool(probs.max() <= self.least_score),
        )


def train(
    docs: DataFrame, max_documents: int = 3000, epochs: int = 3, precision: float = 0.98
) -> LanguageIdModel:
    """Train on the ``text`` and ``lang`` of at most ``max_documents`` documents, sampled equally per language.

    Rows with no language label or no letters are ignored. The rejection threshold is chosen so that the accepted
    calibration examples, most of them only a few words long, reach the target ``precision``.
    """
    labelled = select_with_text_hash(
        docs, F.col("lang").cast("string").alias("lang")
    ).filter(F.col("lang").isNotNull())
    sample = stratified_sample(
        limit_arrow_batch_size(labelled),
        F.col("lang"),
        deterministic_uniform("doc_id", "text_hash"),
        max_documents,
    )
    examples_df = sample.mapInArrow(
        _generate_examples,
        "lang string, text_hash bigint, buckets array<int>, shares array<float>",
    )
    examples = sorted(
        (
            (
                text_hash.as_py(),
                lang.as_py(),
                (buckets.values.to_numpy(), frequencies.values.to_numpy()),
            )
            for lang, text_hash, buckets, frequencies in zip(
                *examples_df.toArrow().columns
            )
        ),
        key=lambda example: example[:2],
    )
    languages = sorted({lang for _, lang, _ in examples})
    # Duplicate texts land in the same split. A language that would be held out entirely is used for training instead.
    train_languages = {
        lang for text_hash, lang, _ in examples if text_hash % _N_CALIBRATION_FOLDS
    }
    train_set, calibration_set = [], []
    for text_hash, lang, bag in examples:
        split = (
            train_set
            if text_hash % _N_CALIBRATION_FOLDS or lang not in train_languages
            else calibration_set
        )
        split.append((bag, languages.index(lang)))
    model = _train_sgd(languages, train_set, epochs)
    return (
        _calibrate_model(model, calibration_set, precision)
        if calibration_set
        else model
    )


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add or replace ``lang_pred``, its calibrated probability ``score``, and ``rejected``, using only the text.

    A text that is null or has no letters gets ``und`` with score 0 and is rejected. A model with no languages also
    predicts ``und`` for all other texts, but does not reject them. Long texts are not truncated, and ties are broken
    alphabetically by language. Rows are scored independently, so null ids, duplicate rows and empty input need no
    special handling; other columns pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    prediction_type = pa.struct(
        zip(_PREDICTION_COLUMNS, (pa.string(), pa.float64(), pa.bool_()))
    )

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageIdModel(*broadcast_model.value)
        return pa.array(
            [local_model.predict(text.as_py()) for text in texts], prediction_type
        )

    scored = docs.drop(*_PREDICTION_COLUMNS).select(
        F.struct("*").alias("row"), evaluate_once(predict("text")).alias("prediction")
    )
    return limit_arrow_batch_size(scored).select("row.*", "prediction.*")


def _split_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_ASCII_LETTERS_ONLY).split()


def _build_subword_bag(words: list[bytes]) -> SubwordBag:
    """Hash the 2- to 4-byte subwords, including word boundaries, and return the buckets and their relative frequencies."""
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    ngrams = data.astype(np.uint32)
    within_word = np.ones(len(data), bool)
    hashes = []
    for width in (2, 3, 4):
        ngrams = ngrams[:-1] << 8 | data[width - 1 :]
        within_word = within_word[:-1]
        hashes.append(ngrams[within_word] * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS)
        within_word = within_word & (data[width - 1 :] != 32)
    buckets, counts = np.unique(np.concatenate(hashes), return_counts=True)
    return buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def _generate_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "text"):
        examples = []
        for row in block.to_pylist():
            if any(map(str.isalpha, row["text"])):
                words, rng = _split_words(row["text"]), np.random.default_rng(
                    abs(row["text_hash"])
                )
                starts = {
                    n: rng.integers(len(words) - n + 1)
                    for n in _PASSAGE_WORD_COUNTS
                    if n < len(words)
                }
                passages = [
                    words,
                    *(words[start : start + n] for n, start in starts.items()),
                ]
                examples += [
                    (row["lang"], row["text_hash"], *_build_subword_bag(passage))
                    for passage in passages
                ]
        if examples:
            yield pa.record_batch(
                list(map(pa.array, zip(*examples))),
                ["lang", "text_hash", "buckets", "shares"],
            )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_sgd(
    languages: list[str], examples: list[tuple[SubwordBag, int]], epochs: int
) -> LanguageIdModel:
    """Fit the model with SGD. Embeddings start at zero, so unseen subwords (e.g. an unknown script) favour no language."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**_BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    weights = rng.normal(0, 1, (_EMBEDDING_DIM, len(languages))).astype(np.float32)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, example_idx in enumerate(order.tolist()):
        (buckets, frequencies), label = examples[example_idx]
        bucket_embeddings = embeddings.take(buckets, axis=0)
        hidden = frequencies @ bucket_embeddings
        error = _softmax(hidden @ weights)
        error[label] -= 1
        error *= _LEARNING_RATE * (1 - step / len(order))
        embeddings[buckets] = bucket_embeddings - np.outer(frequencies, weights @ error)
        weights -= np.outer(hidden, error)
    return LanguageIdModel(languages, embeddings, weights, 0.5)


def _calibrate_model(
    model: LanguageIdModel, examples: list[tuple[SubwordBag, int]], precision: float
) -> LanguageIdModel:
    logits = np.array([model.logits(bag) for bag, _ in examples], np.float64)
    labels = np.array([label for _, label in examples])

    def log_loss(inverse_temperature: float) -> float:
        return -np.log(
            _softmax(inverse_temperature * logits)[np.arange(len(labels)), labels]
            + 1e-12
        ).mean()

    inverse_temperature = min(np.geomspace(0.125, 8, 37), key=log_loss)
    scores = _softmax(inverse_temperature * logits).max(axis=1)
    score_order = np.argsort(scores, kind="stable")
    is_correct = (logits.argmax(axis=1) == labels)[score_order]
    precision_at_cutoff = np.cumsum(is_correct[::-1])[::-1] / np.arange(
        len(labels), 0, -1
    )
    # If the labels are too noisy for any cutoff to reach the target precision, keep the model's default threshold.
    n_rejected = np.argmax(precision_at_cutoff[: len(labels) // 2 + 1] >= precision)
    threshold = max(
        model.least_score,
        float(scores[score_order[n_rejected - 1]]) if n_rejected else 0.0,
    )
    return model._replace(
        weights=(inverse_temperature * model.weights).astype(np.float32),
        least_score=threshold,
    )
