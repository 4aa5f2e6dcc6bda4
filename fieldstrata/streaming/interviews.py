"""Incrementally assemble interviews from a stream of individual answers."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldstrata.operators.forest import Forest
from fieldstrata.operators.interviews import (
    INTERVIEW_KEY,
    compute_interview_outcomes,
    standing_answers,
)
from fieldstrata.operators.keyed import delete_by_keys
from fieldstrata.sources.keyed_table import KeyedTable
from fieldstrata.sources.store import TableStore
from fieldstrata.streaming.batches import publish_batches

ANSWERS_TABLE = KeyedTable("answers", "respondent_id")
OUTCOMES_TABLE = KeyedTable("outcomes", "respondent_id")


def start_outcomes(
    answers: DataFrame, root: str, forest: Forest, interval: str | None = None
) -> StreamingQuery:
    """Maintain each interview's progress and segment in the ``outcomes`` table.

    Each batch routes only the affected interviews, and publishes new or updated outcomes to ``changed``.
    """

    def apply_batch(batch_df: DataFrame, store: TableStore) -> None:
        partitions, _, current_answers_df = ANSWERS_TABLE.merge(
            store, batch_df, standing_answers
        )
        affected_answers_df = current_answers_df.join(
            batch_df.select(*INTERVIEW_KEY).distinct(), list(INTERVIEW_KEY), "left_semi"
        )
        outcomes_df = compute_interview_outcomes(affected_answers_df, forest).drop(
            "node"
        )
        existing_df = (
            store.read(OUTCOMES_TABLE.name, partitions)
            if OUTCOMES_TABLE.name in store
            else outcomes_df.limit(0)
        )
        changed_df = store.replace("changed", outcomes_df.subtract(existing_df))
        OUTCOMES_TABLE.rewrite(
            store,
            partitions,
            delete_by_keys(existing_df, changed_df.select(*INTERVIEW_KEY)).unionByName(
                changed_df
            ),
        )

    return publish_batches(answers, root, apply_batch, interval)
