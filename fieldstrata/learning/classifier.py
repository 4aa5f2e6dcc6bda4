"""A naive Bayes classifier over all survey answers, used as a benchmark for the short questionnaire.

Answers are roughly independent within a segment, which matches the conditional independence assumption of
naive Bayes. The model also trains in a single pass and ignores missing answers.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstrata.functions.evaluation_order import evaluate_once
from fieldstrata.functions.names import string_array_sql
from fieldstrata.learning.binning import Binning
from fieldstrata.operators.sizing import collect_distinct_names
from fieldstrata.session import run_concurrently
from fieldstrata.sources import files
from fieldstrata.variables import CATEGORICAL_VARIABLES, FREE_ENTRY_VARIABLES

N_BINS = 16
N_FEATURES = 2**13

# Smoothing applies to every hashed feature, used or not, so a value of 1 would dominate the counts of small segments.
SMOOTHING = 0.05


@dataclass(frozen=True)
class SegmentClassifier:
    """Naive Bayes segment classifier. ``model`` is None if there were no labelled training rows."""

    binning: Binning
    classes: list[str]
    model: NaiveBayesModel | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> "SegmentClassifier":
        binning, classes = run_concurrently(
            train_df.sparkSession,
            lambda: Binning.fit(
                train_df,
                N_BINS,
                categorical=("strata", *CATEGORICAL_VARIABLES, *FREE_ENTRY_VARIABLES),
            ),
            lambda: collect_distinct_names(train_df.select("known_segment")),
        )
        if not classes:
            return cls(binning, classes, None)
        label = F.array_position(F.lit(classes), F.col("known_segment")) - 1.0
        features_df = _with_features(train_df, binning).withColumn("label", label)
        return cls(binning, classes, NaiveBayes(smoothing=SMOOTHING).fit(features_df))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Metadata is written last so that a partial save cannot be loaded."""
        if self.model:
            self.model.save(f"{path}/weights")
        metadata = {"binning": asdict(self.binning), "classes": self.classes}
        files.write_text_atomically(
            spark, f"{path}/classifier.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentClassifier":
        metadata = json.loads(files.read_text(spark, f"{path}/classifier.json"))
        model = NaiveBayesModel.load(f"{path}/weights") if metadata["classes"] else None
        return cls(Binning(**metadata["binning"]), metadata["classes"], model)

    def predict(self, people: DataFrame) -> DataFrame:
        """Add the ``predicted`` segment and its ``probability``."""
        if self.model is None:
            return people.selectExpr(
                "*", "string(NULL) AS predicted", "double(NULL) AS probability"
            )
        scored_df = self.model.transform(_with_features(people, self.binning))
        return scored_df.select(
            *people.columns,
            evaluate_once(vector_to_array(F.col("probability"))).alias("chances"),
        ).selectExpr(
            "* EXCEPT (chances)",
            f"element_at({string_array_sql(self.classes)}, int(array_position(chances, array_max(chances)))) AS predicted",
            "array_max(chances) AS probability",
        )


def _with_features(people: DataFrame, binning: Binning) -> DataFrame:
    """Add hashed ``features``, with one term per binned numeric answer and per level or asset, however rare."""
    bin_terms = (
        F.concat(F.lit(f"{name}="), F.col("bins")[slot].cast("string"))
        for slot, name in enumerate(binning.cuts)
    )
    terms = F.concat(F.array_compact(F.array(*bin_terms)), binning.level_terms())
    terms_df = binning.with_bins(people).withColumn("terms", evaluate_once(terms))
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=N_FEATURES
    ).transform(terms_df)
