"""Tests for exact deduplication against SQL and pure-Python reference implementations."""

from collections import defaultdict
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from fieldstrata.llm import exact_duplicates, queries
from fieldstrata.llm.corpus import filter_kept_documents
from fieldstrata.llm.exact_duplicates import mark_exact_duplicates
from fieldstrata.sources.store import set_down
from tests.llm import plain
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    cells,
    documents,
    sort_rows,
    with_colliding_columns,
)
from tests.support import get_query_plan


def expected_duplicate_flags(rows: list[tuple]):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups["".join(plain.split_words(text))].append(doc_id)
    for content, ids in groups.items():
        yield from (
            (doc_id, ids[0], len(ids), not rank, plain.sha256(content))
            for rank, doc_id in enumerate(ids)
        )


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert cells(queries.exact_duplicate_groups(spark, sample_dir), "*") == sort_rows(
        expected
    )


@pytest.mark.parametrize("n_ranges", [1, 4, 50])
def test_groups_are_independent_of_range_boundaries(spark, n_ranges):
    random = Random(3)
    prefix = "An opening that many texts share, and that is longer than a splitter. "
    texts = [
        prefix + random.choice(["hot", "h ot", "hot\n", str(random.randrange(60))])
        for _ in range(400)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (9, LONG_TEXT + "!"),
        (10, LONG_TEXT + " "),
        (None, "one two three"),
        *enumerate(texts, 100),
    ]
    result_df = mark_exact_duplicates(
        with_colliding_columns(documents(spark, rows)), n_ranges=n_ranges
    ).drop("text_hash")
    assert cells(result_df, "*") == sort_rows(expected_duplicate_flags(rows))


def test_skewed_group_is_spread_across_ranges_in_one_shuffle_without_udfs(
    spark, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        exact_duplicates, "set_down", lambda df: captured_dfs.append(df) or set_down(df)
    )
    result_df = mark_exact_duplicates(
        spark.range(8_000).selectExpr("id AS doc_id", "'same' AS text"), n_ranges=8
    )
    assert cells(result_df.groupBy("keep_id", "group_size", "kept").count(), "*") == [
        (0, 8_000, False, 7_999),
        (0, 8_000, True, 1),
    ]
    [runs_df] = captured_dfs
    assert max(n for _, n in runs_df.groupBy("range").count().collect()) < 2_000
    plan = get_query_plan(runs_df, "simple")
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_filter_kept_documents_shuffles_each_join_side_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = spark.range(9).selectExpr("id AS doc_id", "string(id % 3) AS text")
    deduped_df = filter_kept_documents(
        docs_df, set_down(mark_exact_duplicates(docs_df)).rows
    )
    assert get_query_plan(deduped_df, "simple").count("Exchange") == 2 and cells(
        deduped_df, "doc_id"
    ) == [(0,), (1,), (2,)]


def test_supports_custom_normalization(spark):
    result_df = mark_exact_duplicates(
        documents(spark, [(2, "Same"), (1, "sAME"), (3, "sa me")]), F.lower
    )
    assert cells(result_df, "doc_id", "keep_id") == [(1, 1), (2, 1), (3, 3)]


def test_empty_input_returns_no_rows(no_docs):
    assert mark_exact_duplicates(no_docs).count() == 0
