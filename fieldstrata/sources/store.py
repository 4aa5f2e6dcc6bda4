"""A file-based table store with atomic multi-table commits.

Spark cannot overwrite a folder that it is reading, and an interrupted overwrite loses the table.
Every write therefore goes to a new folder, and a small versioned manifest lists the active folders::

    <root>/<table>/<write_id>/part-*
    <root>/<table>/<write_id>/part_=<name>/part-*
    <root>/_published/0000000007.json

Files are never deleted, so readers keep a consistent snapshot. A store supports one writer at a time.
"""

import json
import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldstrata.functions.names import quoted
from fieldstrata.operators.sizing import skewed_task_count
from fieldstrata.session import run_concurrently
from fieldstrata.sources import files

logger = logging.getLogger(__name__)

# Escape quotes by doubling them so that strings round-trip losslessly. Spark's defaults trim whitespace,
# escape with backslashes, and drop microseconds and any NUL character next to a quote.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
READ_OPTIONS = {"csv": {**_CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}}
WRITE_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "emptyValue": "",
        # Multiline CSV files are not splittable, so each must stay small enough for one task.
        "maxRecordsPerFile": "500000",
    }
}

# Slugs never end in "_", so this name cannot collide with an answer column.
PARTITION_COLUMN = "part_"


class OutputSpec(NamedTuple):
    """A DataFrame and its write settings, for output other than unpartitioned Parquet."""

    rows: DataFrame
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()


class TableStore:
    """The latest published snapshot of the tables under ``root``.

    :meth:`replace` and :meth:`append` write immediately, but the changes are visible only to this instance
    until :meth:`publish` is called. ``info`` holds the metadata that was published with the tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        manifest_path = files.find_last_match(spark, f"{self.root}/_published/*.json")
        manifest = (
            json.loads(files.read_text(spark, manifest_path)) if manifest_path else {}
        )
        self.edition: int = manifest.get("edition", 0)
        self.info: dict = manifest.get("info", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def folders(self, name: str) -> list[str]:
        return [
            f"{self.root}/{name}/{write_path}"
            for write_path in self._entry(name)["writes"]
        ]

    def unused_folders(self, name: str) -> list[str]:
        """List the table's superseded and orphaned folders, safe to delete once no job is reading or writing."""
        all_folders = files.glob_paths(self.spark, f"{self.root}/{name}/*")
        active_write_ids = {
            write_path.partition("/")[0] for write_path in self._entry(name)["writes"]
        }
        return [
            folder
            for folder in all_folders
            if folder.rpartition("/")[2] not in active_write_ids
        ]

    def parts(self, name: str) -> dict[str, str]:
        """Map partition names to folders for a table written by :meth:`replace_parts`."""
        return {_parse_partition_name(folder): folder for folder in self.folders(name)}

    def n_rows(self, name: str) -> int:
        recorded_count = self._entry(name)["n_rows"]
        return self.read(name).count() if recorded_count is None else recorded_count

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        return self._read(
            name,
            [
                folder
                for folder in self.folders(name)
                if partitions is None or _parse_partition_name(folder) in partitions
            ],
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them read back from storage."""
        self._tables[name] = self._write(
            name, rows, file_format, partition_by, **options
        )
        return self.read(name)

    def replace_parts(
        self,
        name: str,
        rows: DataFrame,
        partition_expr: Column,
        partitions: Collection[str] | None,
    ) -> DataFrame:
        """Overwrite the given partitions (all if ``None``) with ``rows`` and return them read back from storage.

        Rows are partitioned by ``partition_expr``. Other partitions keep their folders, and read as null in any
        newly added column. The output of :func:`by_part` already has ``PARTITION_COLUMN`` and is not shuffled again.
        """
        partitioned_df = (
            rows
            if PARTITION_COLUMN in rows.columns
            else by_part(rows.withColumn(PARTITION_COLUMN, partition_expr))
        )
        new_entry = self._write(name, partitioned_df, "parquet", [PARTITION_COLUMN])
        rows = rows.drop(PARTITION_COLUMN)
        [write_id] = new_entry["writes"]
        folders = files.glob_paths(
            self.spark, f"{self.root}/{name}/{write_id}/{PARTITION_COLUMN}=*"
        )
        existing_paths = (
            self._entry(name)["writes"]
            if partitions is not None and name in self
            else []
        )
        retained_paths = [
            path
            for path in existing_paths
            if _parse_partition_name(path) not in partitions
        ]
        self._tables[name] = new_entry | {
            "schema": (
                self._widened(name, rows) if retained_paths else rows.schema.jsonValue()
            ),
            "writes": [
                *retained_paths,
                *(
                    f"{write_id}/{PARTITION_COLUMN}={_parse_partition_name(folder)}"
                    for folder in folders
                ),
            ],
            "n_rows": None if retained_paths else new_entry["n_rows"],
        }
        return self._read(name, folders)

    def replace_all(
        self, tables: Mapping[str, DataFrame | OutputSpec]
    ) -> dict[str, DataFrame]:
        """Run :meth:`replace` for several tables concurrently."""
        specs = {
            name: table if isinstance(table, OutputSpec) else OutputSpec(table)
            for name, table in tables.items()
        }
        stored_dfs = run_concurrently(
            self.spark,
            *(partial(self.replace, name, *spec) for name, spec in specs.items()),
        )
        return dict(zip(tables, stored_dfs))

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a Parquet table, merging schemas, and return the new rows read back from storage."""
        new_entry = self._write(name, rows, "parquet", ()) | {
            "schema": self._widened(name, rows)
        }
        previous_entry = self._tables.get(name, {"writes": [], "n_rows": 0})
        self._tables[name] = new_entry | {
            key: previous_entry[key] + new_entry[key] for key in ("writes", "n_rows")
        }
        return self._read(name, self.folders(name)[-1:])

    def forget(self, name: str) -> None:
        """Remove a table from the manifest without deleting its files."""
        self._tables.pop(name, None)

    def drop_column(self, name: str, column: str) -> None:
        """Drop a column from a Parquet table's schema without rewriting the data."""
        self._tables[name] = self._entry(name) | {
            "schema": self.read(name).drop(column).schema.jsonValue()
        }

    def publish(self, **info) -> None:
        """Commit all pending writes. Fails if another writer has published since this store was opened."""
        edition = self.edition + 1
        manifest_json = json.dumps(
            {"edition": edition, "info": info, "tables": self._tables}
        )
        files.write_text_atomically(
            self.spark, f"{self.root}/_published/{edition:010d}.json", manifest_json
        )
        self.edition, self.info = edition, info

    def _entry(self, name: str) -> dict:
        if name not in self._tables:
            raise FileNotFoundError(
                f"no table {name!r} has been published under {self.root}"
            )
        return self._tables[name]

    def _widened(self, name: str, rows: DataFrame) -> dict:
        stored_schema = (
            StructType.fromJson(self._entry(name)["schema"]) if name in self else []
        )
        return StructType(
            list(
                {field.name: field for field in [*stored_schema, *rows.schema]}.values()
            )
        ).jsonValue()

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        entry = self._entry(name)
        schema = StructType.fromJson(entry["schema"])
        options = READ_OPTIONS.get(entry["format"], {})
        df = self.spark.read.load(folders, entry["format"], schema, **options)
        return (
            df if df.columns == schema.names else df.select(*map(quoted, schema.names))
        )

    def _write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str,
        partition_by: Sequence[str],
        **options: str,
    ) -> dict:
        write_id = f"{self.edition + 1}-{files.generate_unique_name()}"
        observation = Observation()
        writer = rows.observe(observation, F.count("*").alias("n_rows")).write.format(
            file_format
        )
        writer.options(**WRITE_OPTIONS.get(file_format, {}) | options).partitionBy(
            *partition_by
        )
        writer.save(f"{self.root}/{name}/{write_id}")
        return {
            "format": file_format,
            "schema": rows.schema.jsonValue(),
            "writes": [write_id],
            **observation.get,
        }


def by_part(rows: DataFrame) -> DataFrame:
    """Repartition by ``PARTITION_COLUMN`` so that each table partition is written as one file."""
    return rows.repartition(skewed_task_count(rows), PARTITION_COLUMN)


def _parse_partition_name(folder: str) -> str:
    _, separator, name = folder.rpartition(f"/{PARTITION_COLUMN}=")
    if not separator:
        raise ValueError(f"{folder} was not written in parts; load the table anew")
    return name


class IntermediateTable(NamedTuple):
    rows: DataFrame
    n_rows: int


def set_down(rows: DataFrame) -> IntermediateTable:
    """Materialize an intermediate result in the shared checkpoint folder and read it back.

    Unlike a cache, it survives executor loss, and downstream reads get column pruning and accurate size statistics.
    """
    scratch_store = TableStore(
        rows.sparkSession, files.work_folder(rows.sparkSession, "intermediate")
    )
    return IntermediateTable(
        scratch_store.replace("rows", rows), scratch_store.n_rows("rows")
    )


def report(name: str, issues_df: DataFrame) -> None:
    """Write a table of issues to the shared checkpoint folder, and log a warning if it is not empty."""
    store = TableStore(
        issues_df.sparkSession, files.work_folder(issues_df.sparkSession, "report")
    )
    store.replace(name, issues_df)
    store.publish()
    if store.n_rows(name):
        logger.warning(
            "%s: %d, listed in %s", name, store.n_rows(name), *store.folders(name)
        )
