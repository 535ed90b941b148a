"""Manual corrections to staging. The next snapshot records them like any other change.

Both functions return the staging row count after the update.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelflife.operators.dedup import deduplicate_by_key
from shelflife.operators.merge import update_from, update_where
from shelflife.schemas import PRODUCT
from shelflife.warehouse import Warehouse


def update_products(
    warehouse: Warehouse, condition: Column | str, assignments: Mapping[str, object]
) -> int:
    """``UPDATE`` the staging table. Unassigned columns, including ``stg_updated_at``, are left unchanged."""
    return warehouse.staging.replace(
        update_where(warehouse.staging.read(), condition, assignments)
    )


def apply_price_edits(warehouse: Warehouse, edits_df: DataFrame) -> int:
    """Apply the ``new_price`` from each product's latest edit. Null clears the price; unknown products are ignored."""
    latest_edits_df = deduplicate_by_key(
        edits_df, PRODUCT.keys, ["requested_at", "edit_id"]
    )
    prices_df = latest_edits_df.select(*PRODUCT.keys, col("new_price").alias("price"))
    return warehouse.staging.replace(
        update_from(warehouse.staging.read(), prices_df, PRODUCT.keys)
    )
