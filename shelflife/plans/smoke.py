"""Installation smoke test: check that the session can create, write, read and drop a table under the warehouse root."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelflife import schemas
from shelflife.sources import catalog
from shelflife.warehouse import Warehouse

_SMOKE_TEST_ROW = (1, "hello")


def fill_scratch_table(warehouse: Warehouse, products: DataFrame) -> str:
    """Write a literal row and the id and title of all ``products`` to a new catalog table, and return its name."""
    spark = warehouse.spark
    table_name = f"{warehouse.namespace('smoke')}.messages"
    catalog.drop_table(spark, table_name, if_exists=True)
    catalog.create_table_if_absent(spark, table_name, schemas.MESSAGE)
    catalog.insert_values(spark, table_name, [_SMOKE_TEST_ROW])
    catalog.append_rows(
        table_name, products.select("product_id", "title").toDF(*schemas.MESSAGE.names)
    )
    # Every job starts by creating its tables if absent, which must leave a populated table unchanged.
    catalog.create_table_if_absent(spark, table_name, schemas.MESSAGE)
    return table_name


def check_installation(warehouse: Warehouse) -> int:
    """Round-trip the staged products through a scratch table, drop it, and return the number of rows read back."""
    spark = warehouse.spark
    products_df = warehouse.staging.read()
    table_name = fill_scratch_table(warehouse, products_df)
    try:
        rows_written = products_df.count() + 1
        rows_read = catalog.scan_table(spark, table_name).count()
    finally:
        catalog.drop_table(spark, table_name)
    if rows_read != rows_written:
        raise RuntimeError(
            f"{rows_written} rows were written to {table_name}, but {rows_read} came back"
        )
    return rows_read
