"""Alerts for streamed prices that deviate significantly from the staged prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from shelflife import schemas
from shelflife.operators.skew import lookup_join
from shelflife.streaming.runner import append_new_rows, foreach_batch_writer, start
from shelflife.warehouse import Warehouse

_ALERT_KEY = ("dt", "id", "price")


def detect_price_outliers(
    prices: DataFrame, products: DataFrame, drop_below: float, rise_above: float
) -> DataFrame:
    """Return rows priced below ``drop_below`` or above ``rise_above`` times the product's staged price.

    Products without a positive staged price are ignored.
    """
    staged_df = products.where(col("price") > 0).select(
        col("product_id").alias("id"), col("price").alias("staged_price"), "category"
    )
    price = col("price")
    staged_price = col("staged_price")
    direction = when(price < drop_below * staged_price, "drop").when(
        price > rise_above * staged_price, "rise"
    )
    joined_df = lookup_join(prices.select(*_ALERT_KEY), staged_df, ["id"]).withColumn(
        "direction", direction
    )
    return joined_df.where(col("direction").isNotNull()).select(
        *schemas.PRICE_ALERT.names
    )


def watch_prices(
    dumps: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    *,
    products: DataFrame | None = None,
    drop_below: float = 0.8,
    rise_above: float = 1.25,
) -> list[StreamingQuery]:
    """Start a stream that appends alerts from :func:`detect_price_outliers`, deduplicated across redeliveries.

    Prices are compared with ``products`` if given, otherwise with the staging table, which is re-read for each batch.
    Use :func:`read_price_alerts` to read the output.
    """

    def append_alerts(batch_df: DataFrame, _: int) -> None:
        staged_df = warehouse.staging.read() if products is None else products
        alerts_df = detect_price_outliers(batch_df, staged_df, drop_below, rise_above)
        append_new_rows(warehouse.streamed("price_alerts"), alerts_df, _ALERT_KEY)

    return [
        start(
            foreach_batch_writer(dumps.select(*_ALERT_KEY).dropna(), append_alerts),
            warehouse,
            "price_alerts",
            every,
        )
    ]


def read_price_alerts(warehouse: Warehouse) -> DataFrame:
    """Read all alerts written by :func:`watch_prices`."""
    return warehouse.streamed("price_alerts").read_as(schemas.PRICE_ALERT)
