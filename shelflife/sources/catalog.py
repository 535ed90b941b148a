"""Typed Parquet tables in Spark's catalog, addressed by qualified name (``namespace.table``)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from shelflife.functions.keys import quoted
from shelflife.operators.counts import observe_counts


@dataclass(frozen=True)
class BucketSpec:
    """A layout that hashes rows on ``keys`` into ``count`` buckets, so joins on those keys avoid a shuffle."""

    count: int
    keys: tuple[str, ...]
    sort_key: tuple[str, ...] = ()


def quote_qualified_name(name: str) -> str:
    """Quote each part of a qualified name for safe use in SQL."""
    return ".".join(quoted(part) for part in name.split("."))


def quote_string_literal(text: str) -> str:
    """Escape and quote a string literal for DDL clauses that do not support parameter markers."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace_if_absent(
    spark: SparkSession, namespace: str, location: str
) -> None:
    """Create a namespace whose tables are stored under ``location``."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_qualified_name(namespace)} LOCATION {quote_string_literal(location)}"
    )


def create_table_if_absent(
    spark: SparkSession,
    name: str,
    schema: StructType,
    *,
    location: str | None = None,
    partition_by: str | None = None,
    buckets: BucketSpec | None = None,
    options: Mapping[str, str] | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create an empty table. Without a ``location`` it is a managed table, so dropping it deletes its files."""
    statement = f"CREATE TABLE IF NOT EXISTS {quote_qualified_name(name)} ({_format_column_ddl(schema)}) USING parquet"
    if options:
        statement += f" OPTIONS ({_format_properties(options)})"
    if partition_by:
        statement += f" PARTITIONED BY ({quoted(partition_by)})"
    if buckets:
        sort_clause = (
            f" SORTED BY ({', '.join(map(quoted, buckets.sort_key))})"
            if buckets.sort_key
            else ""
        )
        statement += f" CLUSTERED BY ({', '.join(map(quoted, buckets.keys))}){sort_clause} INTO {buckets.count} BUCKETS"
    if location:
        statement += f" LOCATION {quote_string_literal(location)}"
    if properties:
        statement += f" TBLPROPERTIES ({_format_properties(properties)})"
    spark.sql(statement)


def add_columns_if_absent(spark: SparkSession, name: str, columns: StructType) -> None:
    """Add missing columns to a table's schema. Files that lack a column return nulls for it."""
    existing_columns = scan_table(spark, name).columns
    if missing_fields := [
        field for field in columns if field.name not in existing_columns
    ]:
        spark.sql(
            f"ALTER TABLE {quote_qualified_name(name)} ADD COLUMNS ({_format_column_ddl(missing_fields)})"
        )


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by its qualified ``name``."""
    return spark.table(quote_qualified_name(name))


def insert_values(
    spark: SparkSession, name: str, rows: Sequence[Sequence[object]]
) -> None:
    """Append literal rows. Values must be in the table's column order."""
    if rows:
        markers = ", ".join("(" + ", ".join("?" * len(row)) + ")" for row in rows)
        spark.sql(
            f"INSERT INTO {quote_qualified_name(name)} VALUES {markers}",
            args=[value for row in rows for value in row],
        )


def append_rows(name: str, df: DataFrame) -> int:
    """Append ``df`` to a table, matching columns by name, and return the number of rows written."""
    columns = scan_table(df.sparkSession, name).columns
    observed_df, observation = observe_counts(df.select(*map(quoted, columns)))
    observed_df.write.insertInto(quote_qualified_name(name))
    return observation.get["rows"]


def drop_table(spark: SparkSession, name: str, if_exists: bool = False) -> None:
    """Drop a table. A missing table raises an error unless ``if_exists`` is set."""
    spark.sql(
        f"DROP TABLE {'IF EXISTS ' if if_exists else ''}{quote_qualified_name(name)}"
    )


def _format_column_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_string_literal(key)} = {quote_string_literal(value)}"
        for key, value in properties.items()
    )
