"""Parallel JDBC reads and writes for external databases, with protection against duplicates from task retries."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import IntegralType, StructType

from shelflife.session import is_local_mode
from shelflife.sources import files

log = logging.getLogger(__name__)

_DEFAULT_OPTIONS = {
    "numPartitions": "8",
    "batchsize": "10000",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}
_MAX_LOAD_ATTEMPTS = 3
_SETTINGS_PREFIX = "spark.shelflife.jdbc."
_DRIVER_REGISTRY_CLASS = (
    "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"
)


class RowCountMismatchError(RuntimeError):
    """Raised when a table's row count still differs from the source after all load attempts."""


@dataclass(frozen=True)
class Database:
    """A JDBC connection. ``options`` are Spark JDBC options, such as ``user``, ``password`` and ``numPartitions``."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create_if_absent(
        self, table: str, schema: StructType, table_options: str = ""
    ) -> None:
        """Create an empty table if absent. ``table_options`` is appended to the DDL, e.g. for an engine or sort key."""
        empty_df = self.spark.createDataFrame([], schema).limit(0)
        self._writer(empty_df, table).option("createTableOptions", table_options).save(
            mode="ignore"
        )

    def refresh(self, table: str, df: DataFrame) -> int:
        """Truncate and reload an existing table, and return the row count.

        Uses ``TRUNCATE`` because Spark's overwrite mode drops and recreates the table for databases it has no dialect
        for, losing the table definition. Each task commits independently, so a task retried after executor loss can
        insert duplicates. The row count is therefore validated, and the load is retried on a mismatch.
        """
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self.execute(f"TRUNCATE TABLE {table}")
            self._insert(table, df)
            actual_count = self.count(table)
            if actual_count == expected_count:
                return actual_count
            log.warning(
                "%s holds %d rows after %d were sent; loading it again",
                table,
                actual_count,
                expected_count,
            )
        raise RowCountMismatchError(
            f"{table} holds {actual_count} rows after {expected_count} were sent"
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        table_options: str = "",
        replacing: str | None = None,
    ) -> int:
        """Atomically append ``df`` to an existing table and return the number of rows appended.

        The executors load a staging table unique to this call, and a single ``INSERT ... SELECT`` copies it to the
        target. Existing rows that match the SQL predicate ``replacing`` are deleted in the same transaction.
        """
        staging_table = f"{table}_in_{uuid.uuid4().hex[:8]}"
        columns = ", ".join(map(self.quoted, df.columns))
        insert_sql = (
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
        )
        self.create_if_absent(staging_table, df.schema.toNullable(), table_options)
        try:
            row_count = self.refresh(staging_table, df)
            if replacing:
                self._execute_together(
                    f"DELETE FROM {table} WHERE {replacing}", insert_sql
                )
            else:
                self.execute(insert_sql)
        finally:
            self.execute(f"DROP TABLE {staging_table}")
        return row_count

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, using parallel connections if ``split_by`` names a partition column.

        Choose the leading column of the table's sort key, so that each connection scans only its own range. Integer
        columns are split by row distribution; other numeric and date columns are split into equal-width ranges.
        """
        options = self._options()
        num_partitions = int(options["numPartitions"])
        df = self.spark.read.jdbc(self.url, table, properties=options)
        if not split_by or num_partitions == 1:
            return df
        column = self.quoted(split_by)
        if isinstance(df.schema[split_by].dataType, IntegralType):
            predicates = _build_partition_predicates(
                column, self._cuts(table, column, num_partitions)
            )
            return self.spark.read.jdbc(
                self.url, table, predicates=predicates, properties=options
            )
        lower_bound, upper_bound = self._one_row(
            f"SELECT MIN({column}), MAX({column}) FROM {table}"
        )
        if lower_bound is None:
            return df
        bounds = {
            "partitionColumn": split_by,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        return self.spark.read.jdbc(self.url, table, properties=options | bounds)

    def count(self, table: str) -> int:
        return int(self._one_row(f"SELECT COUNT(*) FROM {table}")[0])

    def execute(self, sql: str) -> None:
        with self._statement() as statement:
            statement.execute(sql)

    def quoted(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def _cuts(self, table: str, column: str, num_partitions: int) -> list[int]:
        """Find integer split points by repeatedly bisecting the range with the most rows, avoiding empty partitions."""

        def get_range_stats(predicate: str) -> tuple[int, int, int]:
            stats = self._one_row(
                f"SELECT COUNT(*), MIN({column}), MAX({column}) FROM {table} WHERE {predicate}"
            )
            return tuple(int(value or 0) for value in stats)

        ranges = {get_range_stats(f"{column} IS NOT NULL")}
        while len(ranges) < num_partitions and (
            splittable := [
                (count, low, high) for count, low, high in ranges if low < high
            ]
        ):
            ranges.remove(largest := max(splittable))
            _, low, high = largest
            middle = (low + high) // 2
            ranges |= {
                get_range_stats(f"{column} BETWEEN {a} AND {b}")
                for a, b in ((low, middle), (middle + 1, high))
            }
        return sorted(low for _, low, _ in ranges)[1:]

    def _insert(self, table: str, df: DataFrame) -> None:
        self._writer(df, table).save(mode="append")

    def _options(self) -> dict[str, str]:
        return _DEFAULT_OPTIONS | dict(self.options)

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        return df.write.format("jdbc").options(
            url=self.url, dbtable=table, **self._options()
        )

    def _execute_together(self, *statements: str) -> None:
        with self._statement() as statement:
            connection = statement.getConnection()
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    statement.execute(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _one_row(self, sql: str) -> list[str | None]:
        with self._statement() as statement:
            result = statement.executeQuery(sql)
            result.next()
            return [
                result.getString(index + 1)
                for index in range(result.getMetaData().getColumnCount())
            ]

    @contextmanager
    def _statement(self) -> Iterator:
        java = self.spark._jvm.java
        # The JVM cannot find a JDBC driver from ``--jars`` or ``--packages`` until Spark has registered it.
        if driver_class := self.options.get("driver"):
            files.java_class(self.spark, _DRIVER_REGISTRY_CLASS).register(driver_class)
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement


def _build_partition_predicates(column: str, split_points: list[int]) -> list[str]:
    """Build predicates such that each row matches exactly one. The first predicate also matches nulls."""
    if not split_points:
        return ["1 = 1"]
    inner_predicates = (
        f"{column} >= {low} AND {column} < {high}"
        for low, high in pairwise(split_points)
    )
    return [
        f"{column} < {split_points[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {split_points[-1]}",
    ]


def get_configured_database(spark: SparkSession) -> Database | None:
    """The database that ``spark.shelflife.jdbc.url`` names, if any. Other settings with that prefix are its options."""
    options = {
        key.removeprefix(_SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(_SETTINGS_PREFIX)
    }
    return Database(spark, options.pop("url"), options) if "url" in options else None


def open_embedded_database(spark: SparkSession, folder: str) -> Database:
    """Open a database in a local ``folder`` using Spark's bundled Derby, for experimenting without a server."""
    if not is_local_mode(spark):
        raise RuntimeError(
            "executors cannot reach an embedded database; connect to one that is on the network"
        )
    files.make_folder(spark, folder)
    path = urlparse(folder).path
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{path}/derby.log"
    )
    return Database(spark, f"jdbc:derby:{path}/database", {"create": "true"})
