"""Create scratch warehouses seeded with datasets from a data directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelflife.plans.restore import restore
from shelflife.warehouse import Warehouse


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *datasets: str
) -> Warehouse:
    """Create a warehouse in the session's scratch space and restore ``datasets`` into it."""
    warehouse = Warehouse.scratch(spark)
    restore(warehouse, data_dir, datasets)
    return warehouse
