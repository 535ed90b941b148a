"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, spark_partition_id
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelflife.sources.datasets import DATASET_SCHEMAS
from shelflife.warehouse import Warehouse


def make_arrow_table(rows: Iterable[tuple | dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from dicts whose missing columns become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: list,
    data_type: str,
) -> list:
    """Apply ``expression`` to each of ``values`` and return the results in input order."""
    df = make_df(spark, enumerate(values), f"position int, value {data_type}")
    return [
        result
        for _, result in to_sorted_tuples(
            df.select("position", expression(col("value")))
        )
    ]


def with_runtime_failure(df: DataFrame) -> DataFrame:
    """Add an assertion to ``df`` that fails at execution time."""
    return df.repartition(2).where(
        assert_true(spark_partition_id() < 0, "planned failure").isNull()
    )


def list_parquet_files(directory: str) -> set[str]:
    """Recursively list the Parquet files in a local directory."""
    return set(map(str, Path(urlparse(directory).path).rglob("*.parquet")))


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse under a unique name to simulate a new process with no catalog entries for it."""
    return Warehouse(warehouse.spark, warehouse.root, f"reopened_{uuid.uuid4().hex}")


def write_datasets(data_dir: Path, **datasets: Iterable[tuple | dict]) -> Path:
    """Write the given datasets to ``data_dir`` as Parquet. Omitted datasets are written as empty tables."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(datasets.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return data_dir


def records(result: DataFrame | pa.Table) -> list[dict]:
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def to_sorted_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, nulls first."""
    if isinstance(result, DataFrame | pa.Table):
        result = [tuple(row.values()) for row in records(result)]
    return sorted(result, key=_sort_key)


def _sort_key(value: object) -> tuple:
    if value is None:
        return ()
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    return (
        (tuple(map(_sort_key, value)),) if isinstance(value, tuple | list) else (value,)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Doubles may differ by summation rounding error."""
    if isinstance(expected, DataFrame | pa.Table):
        assert actual.schema.names == expected.schema.names
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return found == wanted


def run_duckdb(sql: str, data_dir: Path, **tables: pa.Table) -> pa.Table:
    """Run ``sql`` in DuckDB with the datasets in ``data_dir`` and any extra ``tables`` registered as views."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            path = data_dir / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, without truncation."""
    settings = {
        "spark.sql.maxMetadataStringLength": "100000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with session_settings(df.sparkSession, settings), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


def get_shuffle_write_counts(spark: SparkSession) -> dict[int, int]:
    """Return the shuffle write record count of each recent stage, keyed by stage ID."""
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    context.listenerBus().waitUntilEmpty()
    stages = context.statusStore().stageList(
        None, False, False, gateway.new_array(gateway.jvm.double, 0), None
    )
    java_stages = gateway.jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
    return {stage.stageId(): stage.shuffleWriteRecords() for stage in java_stages}
