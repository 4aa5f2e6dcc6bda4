"""Large current-state tables, in which a batch of changes rewrites only the affected partitions."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstrata.operators.sizing import collect_distinct_names
from fieldstrata.sources.store import TableStore

# Each partition holds a range of 2^22 IDs for one form. IDs are assigned in increasing order, so recent changes
# affect few partitions. The ranges wrap around, which caps the partition count per form if its IDs are sparse.
RANGE_BITS = 22
RANGES_PER_FORM = 4_096


class PartitionRewrite(NamedTuple):
    """The partitions affected by a batch, and their rows before and after the rewrite."""

    parts: set[str]
    before: DataFrame
    after: DataFrame


@dataclass(frozen=True)
class KeyedTable:
    """The store table ``name``, partitioned by form and ``id_column`` range. Reads are plain scans."""

    name: str
    id_column: str = "id"

    def part(self) -> Column:
        return F.concat_ws(
            "_",
            "form_id",
            F.pmod(F.shiftright(self.id_column, RANGE_BITS), F.lit(RANGES_PER_FORM)),
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        return set(collect_distinct_names(df.select(self.part())))

    def rewrite(
        self, store: TableStore, partitions: set[str] | None, df: DataFrame
    ) -> DataFrame:
        return store.replace_parts(self.name, df, self.part(), partitions)

    def merge(
        self,
        store: TableStore,
        batch_df: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> PartitionRewrite:
        """Merge a batch into the affected partitions, using ``deduplicate`` to keep one row per key."""
        partitions = self.parts_of(batch_df)
        before_df = (
            store.read(self.name, partitions)
            if self.name in store
            else batch_df.limit(0)
        )
        after_df = self.rewrite(
            store,
            partitions,
            deduplicate(before_df.unionByName(batch_df, allowMissingColumns=True)),
        )
        return PartitionRewrite(partitions, before_df, after_df)


def parse_form_id(partition_name: str) -> int:
    return int(partition_name.partition("_")[0])
