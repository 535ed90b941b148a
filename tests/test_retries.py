"""Test sinks whose tasks fail mid-write and are retried, as happens when an executor is lost."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from shelflife.sources import jdbc
from tests.support import assert_same_rows

ROWS, DAY = 30_000, date(2026, 1, 1)


@pytest.fixture
def flaky(spark):
    """Return a DataFrame of sequential ids where each task's first attempt fails after partial output."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("planned failure")

    return spark.range(ROWS, numPartitions=2).mapInArrow(fail_first_attempt, "id long")


def test_table_sink_writes_and_counts_rows_exactly_once(spark, warehouse, flaky):
    table = warehouse.table("stg", "numbers", flaky.schema)
    assert table.replace(flaky) == ROWS
    assert_same_rows(table.read(), spark.range(ROWS))


@pytest.mark.parametrize("write", ["replace_days", "append"])
def test_date_partitioned_sink_writes_and_counts_rows_exactly_once(
    spark, warehouse, flaky, write
):
    raw_products = warehouse.raw.products
    assert getattr(raw_products, write)(flaky.withColumn("dt", lit(DAY))).rows == ROWS
    assert_same_rows(raw_products.read_day(DAY).select("id"), spark.range(ROWS))


def test_jdbc_sink_writes_and_counts_rows_exactly_once(spark, flaky, tmp_path):
    database = jdbc.open_embedded_database(spark, str(tmp_path))
    database.create_if_absent("numbers", flaky.schema)
    assert database.append("numbers", flaky) == ROWS
    assert_same_rows(database.read("numbers"), spark.range(ROWS))
