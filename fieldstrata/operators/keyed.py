"""Operations on keyed tables: deduplication, upserts, deletes and diffs."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldstrata.functions.names import quoted


def stacked(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def latest(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values.

    Spark applies a rank-one filter on both sides of the shuffle, so each input task emits one row
    per key, even for hot keys. Unlike ``max_by`` of a struct, this lets unused columns be pruned.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*map(F.desc, order_by)))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def upsert(
    target: DataFrame, batch: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert a batch into the target, recording in ``action`` whether each row was inserted, updated or kept.

    The batch is deduplicated by key, keeping the greatest ``order_by`` values. Every batch column overwrites
    the target, even with null. Columns missing from the batch are preserved, and new ones are added.
    """
    old = target.withColumn("_in_target", F.lit(True)).alias("old")
    new = latest(batch, key, order_by).withColumn("_in_batch", F.lit(True)).alias("new")

    def merged_column_sql(name: str) -> str:
        column = quoted(name)
        in_both = name in target.columns and name in batch.columns and name not in key
        return (
            f"IF(_in_batch, new.{column}, old.{column}) AS {column}"
            if in_both
            else column
        )

    return old.join(new, list(key), "full").selectExpr(
        *map(merged_column_sql, dict.fromkeys(target.columns + batch.columns)),
        "CASE WHEN _in_batch IS NULL THEN 'kept' WHEN _in_target THEN 'updated' ELSE 'inserted' END action",
    )


def delete_by_keys(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Delete the rows that match on all columns of ``keys``. Null, unmatched and duplicate keys are ignored."""
    return target.join(keys.distinct(), keys.columns, "left_anti")


def merge_changes(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    partition_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert or delete whole rows, given ``changes`` with one row per key and an ``is_deleted`` flag.

    The merge takes one shuffle, regardless of the number of changes. If ``partition_fn`` repartitions by a subset of
    the key columns, that shuffle is reused and the result keeps its partitioning. A key containing null never matches.
    """
    flagged_changes = changes.withColumn("_stays", F.expr("is_deleted IS FALSE")).drop(
        "is_deleted"
    )
    is_unmatched = F.count("_stays").over(Window.partitionBy(*key)) == 0
    for name in key:
        is_unmatched |= F.isnull(name)
    combined = partition_fn(stacked([target, flagged_changes]))
    value_columns = [
        quoted(name) for name in combined.columns if name not in (*key, "_stays")
    ]
    return (
        combined.withColumn("_stays", F.coalesce("_stays", is_unmatched))
        .filter("_stays")
        .select(*key, *value_columns)
    )


def diff_by_key(
    old: DataFrame, new: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys whose ``columns`` differ, with ``change`` (added, removed, replaced), ``old`` and ``new``."""
    before = old.select(*key, F.struct(*columns).alias("old"))
    after = new.select(*key, F.struct(*columns).alias("new"))
    change_type_sql = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'replaced' END"
    changed = before.join(after, list(key), "full").filter("old IS DISTINCT FROM new")
    return changed.withColumn("change", F.expr(change_type_sql))
