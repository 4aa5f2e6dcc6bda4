"""Tests for the co-trained quality classifier and the outlier rules. The low-quality texts are synthetic."""

from random import Random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldstrata.llm import co_training, quality_rules, queries, robust_covariance
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    cells,
    documents,
    sort_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import read_rows, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def as_table(text: str) -> str:
    return text.replace(" ", " | ")


@pytest.fixture(scope="module")
def sample_quality(sample_dir):
    return {
        row["doc_id"]: bool(row["quality"]) for row in read_rows(sample_dir, "labels")
    }


class TestCoTraining:
    def test_pseudo_labels_generalize_both_views_to_unlabelled_patterns(self, spark):
        """Only tables from one content farm are labelled bad; its all-caps text and a second farm's tables are unlabelled."""
        rng = Random(13)
        source_transforms = [("news", str)] * 3 + [
            ("farm", as_table),
            ("farm", str.upper),
            ("other farm", as_table),
        ]
        rows = [
            (doc_id, transform(random_text(rng, 80)), None, source)
            for doc_id, (source, transform) in enumerate(source_transforms * 200)
        ]
        labels_df = spark.createDataFrame(
            [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(0, 900, 3)],
            LABELS_SCHEMA,
        )

        def train_and_evaluate(rounds: int) -> tuple[float, float, float]:
            result = co_training.classify_quality(
                documents(spark, rows), labels_df, {"source": F.col("source")}, rounds
            )
            scored_rows = collect_rows(result.scores.orderBy("doc_id"))
            assert len(result.exchanged) == rounds and all(
                all(label_counts.values()) for label_counts in result.exchanged
            )
            return (
                mean(row["content_score"] for row in scored_rows[4::6]),
                mean(row["metadata_score"] for row in scored_rows[5::6]),
                mean(row["kept"] == (row["doc_id"] % 6 < 3) for row in scored_rows),
            )

        baseline = train_and_evaluate(0)
        co_trained = train_and_evaluate(2)
        assert (
            min(baseline[:2]) > 0.3 and max(co_trained[:2]) < 0.1 and co_trained[2] == 1
        )

    def test_predicts_held_out_labels(
        self, spark, sample_dir, sample_quality, tmp_path
    ):
        (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
        train_labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").filter(
            "doc_id % 3 > 0"
        )
        train_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
        predictions = {
            row["doc_id"]: row
            for row in collect_rows(queries.quality_scores(spark, str(tmp_path)))
        }
        held_out = {
            doc_id: is_good
            for doc_id, is_good in sample_quality.items()
            if doc_id % 3 == 0
        }
        assert (
            len(predictions) == 1_000
            and mean(
                predictions[doc_id]["kept"] == is_good
                for doc_id, is_good in held_out.items()
            )
            >= 0.95
        )
        assert (
            mean(
                (predictions[doc_id]["score"] - is_good) ** 2
                for doc_id, is_good in held_out.items()
            )
            < 0.04
        )

    def test_handles_edge_case_rows_and_labels(self, spark, odd_docs):
        label_rows = [
            (4, 1),
            (4, 1),
            (4, 0),
            (5, 1),
            (5, 0),
            (6, None),
            (7, 0),
            (None, 1),
            (99, 1),
        ]
        result = co_training.classify_quality(
            odd_docs,
            spark.createDataFrame(label_rows, LABELS_SCHEMA),
            co_training.page_metadata_features(),
            1,
        )
        expected = sort_rows(
            (doc_id, {4: 1, 7: 0}.get(doc_id), True) for doc_id, _ in EDGE_CASE_ROWS
        )
        assert (
            cells(result.scores, "doc_id", "label", F.col("score").between(0, 1))
            == expected
        )

    @pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
    def test_keeps_all_documents_without_labels(self, spark, rows):
        labels_df = spark.createDataFrame([], LABELS_SCHEMA)
        scores_df = co_training.classify_quality(
            documents(spark, rows), labels_df, co_training.page_metadata_features(), 1
        ).scores
        assert cells(scores_df, "doc_id", "score", "kept") == [
            (doc_id, 0.5, True) for doc_id, _ in rows
        ]


class TestRobustCovariance:
    @pytest.mark.parametrize(
        ("share", "degrees", "value"),
        [(0.95, 1, 3.841), (0.975, 7, 16.013), (0.5, 2, 1.386)],
    )
    def test_chi_square_quantiles_match_published_tables(self, share, degrees, value):
        assert robust_covariance.chi_square_quantile(share, degrees) == pytest.approx(
            value, abs=1e-3
        )

    def test_detects_outlier_cluster_despite_masking(self, spark):
        """The cluster looks normal on each axis and is large enough to be masked under the sample covariance."""
        rng = np.random.default_rng(14)
        covariance = np.array([[400, 380], [380, 400]])
        inliers = rng.multivariate_normal([0, 0], covariance, 3_000)
        outliers = rng.normal([25, -25], 2, (900, 2))
        all_points = np.vstack([inliers, outliers])
        shifts = {"a": 0, "b": 500}
        rows = [
            (cohort, *point)
            for cohort, shift in shifts.items()
            for point in enumerate((all_points + shift).tolist())
        ]
        points_df = spark.createDataFrame(
            rows, "cohort string, n int, point array<double>"
        ).cache()

        estimates_df = robust_covariance.estimate(points_df.drop("n"), 2)
        for cohort, centre, whitening in cells(
            estimates_df, "cohort", "centre", "whitening"
        ):
            whitening = np.reshape(whitening, (2, 2))
            assert centre == pytest.approx([shifts[cohort]] * 2, abs=1.5)
            assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
                covariance, rel=0.15
            )
        threshold = robust_covariance.chi_square_quantile(0.999, 2)
        flagged_df = robust_covariance.with_mahalanobis_distances(
            points_df, estimates_df, 2
        ).filter(F.col("squared_distance") > threshold)
        assert (
            flagged_df.filter("n >= 3000").count() == 1_800
            and flagged_df.filter("n < 3000").count() < 20
        )
        centred = outliers - all_points.mean(axis=0)
        assert (
            np.median(
                (centred @ np.linalg.inv(np.cov(all_points.T)) * centred).sum(axis=1)
            )
            < threshold
        )


class TestRules:
    def test_edge_case_text_counts_match_reference(self, spark):
        rng = Random(15)
        fragments = ["a ", "a ", "b ", "A\t", "\n", "\n", " \n", "#<é ", "\r", " "]
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)
        ]
        rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
        doc_counts = [plain.quality_counts(text) for _, text in rows]
        failed_flags = [
            counts["n_words"] < 10
            or 100 * counts["n_repeat_words"] > 20 * counts["n_words"]
            for counts in doc_counts
        ]
        result_df = quality_rules.screen_documents(
            with_colliding_columns(documents(spark, rows))
        )
        expected = sort_rows(
            (doc_id, *counts.values(), failed)
            for (doc_id, _), counts, failed in zip(rows, doc_counts, failed_flags)
        )
        assert cells(result_df, "doc_id", *doc_counts[0], "base_failed") == expected
        assert result_df.filter("kept IS NULL OR (base_failed AND kept)").isEmpty()

    def test_outliers_are_detected_per_language_and_source(self, spark):
        rng = Random(16)
        duplicate_text = random_text(Random(17), 200)
        groups = [
            (100, "north", "news", str, True),
            (60, "north", "news", lambda _: duplicate_text, True),
            (15, "north", "news", as_table, False),
            (15, "north", "news", str.upper, False),
            (50, "north", None, as_table, True),
            (5, "north", None, str, False),
            (20, None, "small", str, True),
            (20, None, "smaller", str, True),
            (2, None, "tiny", as_table, False),
            (3, "too rare to judge", "news", as_table, True),
        ]
        cases = [case for size, *case in groups for _ in range(size)]
        rows = [
            (doc_id, transform(random_text(rng, 200)), lang, source)
            for doc_id, (lang, source, transform, _) in enumerate(cases)
        ]
        outlier_flags = dict(
            cells(
                quality_rules.screen_documents(documents(spark, rows)),
                "doc_id",
                "is_outlier",
            )
        )
        assert outlier_flags == {
            doc_id: not is_inlier for doc_id, (*_, is_inlier) in enumerate(cases)
        }

    def test_drops_low_quality_and_keeps_high_quality_sample_documents(
        self, spark, sample_dir, sample_texts, sample_quality
    ):
        rows_by_id = {
            row["doc_id"]: row
            for row in collect_rows(queries.quality_outliers(spark, sample_dir))
        }
        assert all(
            plain.quality_counts(text).items() <= rows_by_id[doc_id].items()
            for doc_id, text in sample_texts.items()
        )
        outcomes = [
            (is_good, rows_by_id[doc_id]["kept"])
            for doc_id, is_good in sample_quality.items()
            if not rows_by_id[doc_id]["base_failed"]
        ]
        assert mean(is_kept for is_good, is_kept in outcomes if is_good) >= 0.99
        assert mean(is_kept for is_good, is_kept in outcomes if not is_good) <= 0.1

    def test_empty_input_returns_no_rows(self, no_docs):
        assert quality_rules.screen_documents(no_docs).collect() == []
