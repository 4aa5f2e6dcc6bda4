"""A keyed table in a relational database, loaded by the executors and updated transactionally.

Spark's JDBC writer loads rows into a staging table. Set-based statements then apply them to the target
table in one transaction, so readers never see a partial update. The SQL uses standard ``MERGE``, as
supported by PostgreSQL 15 and later, and by Derby.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Row, SparkSession

from fieldstrata.functions.names import validate_table_name
from fieldstrata.sources.files import is_local_master, generate_unique_name, work_folder

URL_SETTING = "spark.fieldstrata.databaseUrl"


def get_database_url(spark: SparkSession) -> str | None:
    """Return the JDBC URL from the session config.

    If it is unset, a local session falls back to a new embedded Derby database. That database starts no
    server and is visible only to the session's own process, so the setting is required on a cluster.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url or not is_local_master(spark):
        return url
    work_uri = urlsplit(work_folder(spark, "database"))
    db_location = (
        work_uri.path
        if work_uri.scheme in ("", "file")
        else f"memory:{generate_unique_name()}"
    )
    # Derby would otherwise leave a log file in the working directory; its errors surface as exceptions.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:{db_location};create=true"


class DatabaseTable:
    """The table ``name`` at a JDBC ``url``, with unique key ``key``. The last key column must be numeric."""

    def __init__(
        self,
        spark: SparkSession,
        url: str | None,
        name: str,
        key: Sequence[str],
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        if not url:
            raise ValueError("a database connection string is required")
        self.spark = spark
        self.name = validate_table_name(name)
        self.key = tuple(key)
        self.connections = connections
        self._options = {**(properties or {}), "url": url, "preferTimestampNTZ": "true"}

    def replace(self, df: DataFrame) -> None:
        """Drop and recreate the table from ``df``. The old table stays available until the new one is loaded."""
        staging = self._stage(df)
        is_derby = self._options["url"].startswith("jdbc:derby:")
        rename_template = (
            "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        drop_statements = [f"DROP TABLE {self.name}"] if self.exists() else []
        self._transact(*drop_statements, rename_template.format(staging, self.name))

    def replace_some(self, df: DataFrame, column: str, values: Sequence[int]) -> None:
        """Delete the rows whose ``column`` is in ``values`` and insert ``df``, in one transaction."""
        staging = self._stage(df)
        columns = ", ".join(f'"{name}"' for name in df.columns)
        predicate = (
            f'"{column}" IN ({", ".join(str(int(value)) for value in values)})'
            if values
            else "1 = 0"
        )
        self._transact(
            *self._widening(staging),
            f"DELETE FROM {self.name} WHERE {predicate}",
            f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging}",
            f"DROP TABLE {staging}",
        )

    def apply(self, changes_df: DataFrame) -> None:
        """Merge upserts and deletes in one transaction, given one row per key with an ``is_deleted`` flag.

        Every column in ``changes_df`` is overwritten, even with null, and new columns are added to the table.
        Deletes for unmatched keys are ignored.
        """
        staging = self._stage(changes_df)
        columns = [f'"{name}"' for name in changes_df.columns if name != "is_deleted"]
        updates = [
            f"{column} = s.{column}"
            for column in columns
            if column.strip('"') not in self.key
        ]
        self._transact(
            *self._widening(staging),
            f"""MERGE INTO {self.name} t USING {staging} s ON {self._same_key("t", "s")}
                WHEN MATCHED AND s."is_deleted" THEN DELETE
                WHEN MATCHED THEN UPDATE SET {", ".join(updates)}
                WHEN NOT MATCHED AND NOT s."is_deleted"
                    THEN INSERT ({", ".join(columns)}) VALUES ({", ".join(f"s.{c}" for c in columns)})""",
            f"DROP TABLE {staging}",
        )

    def read(self) -> DataFrame:
        """Read the full table over parallel connections, range-partitioned on the last key column."""
        column = self.key[-1]
        lower_bound, upper_bound = self._ask(
            f'SELECT min("{column}") AS low, max("{column}") AS high FROM {self.name}'
        )
        partition_options = {
            "partitionColumn": column,
            "lowerBound": lower_bound or 0,
            "upperBound": upper_bound or 0,
        }
        return self._reader(
            dbtable=self.name,
            numPartitions=self.connections,
            fetchsize=10_000,
            **partition_options,
        ).load()

    def greatest(self, column: str, per: str) -> DataFrame:
        """Return the maximum of ``column`` grouped by ``per``, with the aggregation pushed down to the database."""
        query = f'SELECT "{per}", max("{column}") AS "{column}" FROM {self.name} GROUP BY "{per}"'
        return self._reader(query=query).load()

    def exists(self) -> bool:
        """Return whether the table exists in the connection's current schema."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name
            )
            candidates = metadata.getTables(None, connection.getSchema(), name, None)
            return any(
                candidates.getString("TABLE_NAME") == name
                for _ in iter(candidates.next, False)
            )

    def _stage(self, df: DataFrame) -> str:
        staging = f"staging_{generate_unique_name()}"
        # Repartition explicitly: the writer's numPartitions option coalesces, which would limit upstream parallelism.
        writer = (
            df.repartition(self.connections, *self.key)
            .write.format("jdbc")
            .options(**self._options)
        )
        writer.options(dbtable=staging, batchsize=5_000).save()
        self._make_unique(staging)
        return staging

    def _widening(self, staging: str) -> list[str]:
        known_columns = self._column_types(self.name).keys() | {"is_deleted"}
        new_columns = {
            name: sql_type
            for name, sql_type in self._column_types(staging).items()
            if name not in known_columns
        }
        return [
            f'ALTER TABLE {self.name} ADD COLUMN "{name}" {sql_type}'
            for name, sql_type in new_columns.items()
        ]

    def _make_unique(self, staging: str) -> None:
        """Deduplicate by key and add a unique index. A task retried after committing writes its rows twice."""
        key = ", ".join(f'"{name}"' for name in reversed(self.key))
        duplicates_query = (
            f"SELECT 1 AS one FROM {staging} GROUP BY {key} HAVING count(*) > 1"
        )
        if self._ask(f"SELECT count(*) AS n FROM ({duplicates_query}) repeated")[0]:
            self._transact(
                f"ALTER TABLE {staging} ADD COLUMN load_no BIGINT GENERATED ALWAYS AS IDENTITY",
                f"DELETE FROM {staging} WHERE load_no NOT IN (SELECT max(load_no) FROM {staging} GROUP BY {key})",
                f"ALTER TABLE {staging} DROP COLUMN load_no",
            )
        self._transact(f"CREATE UNIQUE INDEX {staging}_key ON {staging} ({key})")

    def _column_types(self, table: str) -> dict[str, str]:
        with self._connect() as connection:
            metadata = connection.prepareStatement(
                f"SELECT * FROM {table}"
            ).getMetaData()
            ordinals = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(ordinal): metadata.getColumnTypeName(ordinal)
                for ordinal in ordinals
            }

    def _same_key(self, left_alias: str, right_alias: str) -> str:
        return " AND ".join(
            f'{left_alias}."{name}" = {right_alias}."{name}"' for name in self.key
        )

    def _reader(self, **options):
        return self.spark.read.format("jdbc").options(**self._options, **options)

    def _ask(self, query: str) -> Row:
        return self._reader(query=query).load().first()

    def _transact(self, *statements: str) -> None:
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @contextmanager
    def _connect(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(
            self._options["url"], properties
        )
        try:
            yield connection
        finally:
            connection.close()
