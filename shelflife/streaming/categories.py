"""Streams that incrementally update the category tables from the feed.

A new row can supersede an earlier one, which must then be retracted from its category's minimum and maximum. Streaming
aggregates do not support retractions, so both streams store the current rows and their partial aggregates, partitioned
by id range. Each batch re-aggregates only the affected ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelflife import feed
from shelflife.analytics.category_prices import (
    merge_partial_aggregates,
    partial_price_aggregates,
)
from shelflife.functions.rounding import round_half_even, round_half_up
from shelflife.operators.calendar import collect_distinct_dates, is_in_dates
from shelflife.operators.merge import upsert
from shelflife.plans.summary import store_summary
from shelflife.schemas import PRODUCT
from shelflife.serving import ParquetStore
from shelflife.session import materialize
from shelflife.sources.id_ranges import IdRanges
from shelflife.sources.tables import PartitionedTable, PartitionFilter
from shelflife.streaming.products import aggregate_latest_products
from shelflife.streaming.runner import foreach_batch_writer, start
from shelflife.warehouse import Warehouse


def maintain_daily_prices(
    dumps: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Start a stream that updates the daily prices table, aggregating each day from that day's dump only."""
    keys = [*PRODUCT.keys, "dt"]
    table = warehouse.daily_prices

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df = materialize(feed.get_daily_observations(batch_df))
        days = collect_distinct_dates(incoming_df)
        state_table = warehouse.stream_state(
            "daily_products", incoming_df.schema, col("dt")
        )
        partitions = PartitionFilter(
            set(map(str, days)).__contains__, IdRanges.touched_by(incoming_df)
        )
        existing_df = state_table.read_parts(partitions)
        updates_df = materialize(
            feed.get_daily_observations(
                incoming_df.unionByName(
                    existing_df.join(incoming_df, keys, "left_semi")
                )
            )
        )
        state_table.replace_parts(
            partitions, upsert(existing_df, updates_df, keys, known_unique=True)
        )
        partials_df = _refresh_partial_sums(
            warehouse, "daily_sums", state_table, partitions, by=["category", "dt"]
        )
        prices_df = partials_df.groupBy("category", col("dt").alias("agg_date")).agg(
            *merge_partial_aggregates(round_half_up)
        )
        table.replace(
            table.read().where(~is_in_dates("agg_date", days)).unionByName(prices_df)
        )

    return [
        start(
            foreach_batch_writer(
                feed.filter_with_product_id(feed.cast_to_staging_types(dumps)),
                merge_batch,
            ),
            warehouse,
            "daily_prices",
            every,
        )
    ]


def maintain_summary(
    dumps: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Start a stream that updates the category summary from the latest observation of each product."""

    def refresh_summary(batch_df: DataFrame, _: int) -> None:
        updates_df = materialize(batch_df.drop("dt", "title", "description"))
        state_table = warehouse.stream_state("summary_products", updates_df.schema)
        partitions = PartitionFilter(ranges=IdRanges.touched_by(updates_df))
        rating_count_sum = F.sum("rating_count").alias("rating_count")
        state_table.replace_parts(
            partitions,
            upsert(
                state_table.read_parts(partitions),
                updates_df,
                PRODUCT.keys,
                known_unique=True,
            ),
        )
        partials_df = _refresh_partial_sums(
            warehouse,
            "summary_sums",
            state_table,
            partitions,
            rating_count_sum,
            by=["category"],
        )
        summary_df = partials_df.groupBy("category").agg(
            *merge_partial_aggregates(round_half_even),
            rating_count_sum.alias("total_ratings"),
        )
        store_summary(ParquetStore(warehouse), summary_df)

    return [
        start(
            foreach_batch_writer(
                aggregate_latest_products(dumps), refresh_summary, "update"
            ),
            warehouse,
            "category_summary",
            every,
        )
    ]


def _refresh_partial_sums(
    warehouse: Warehouse,
    table_name: str,
    products: PartitionedTable,
    partitions: PartitionFilter,
    *extra_aggs: Column,
    by: Sequence[str],
) -> DataFrame:
    """Recompute the partial aggregates for ``partitions`` and write them to ``table_name``.

    Return the partial aggregates of all id ranges in the affected periods.
    """

    def aggregate_partitions(partition_filter: PartitionFilter) -> DataFrame:
        # Keep one product id per group so that the aggregate row is assigned to the right id range.
        grouped = products.read_parts(partition_filter).groupBy(
            *by, partitions.ranges.name().alias("ids")
        )
        return grouped.agg(
            F.min("product_id").alias("product_id"),
            *partial_price_aggregates(),
            *extra_aggs,
        ).drop("ids")

    table = warehouse.stream_state(
        table_name, aggregate_partitions(partitions).schema, products.period
    )
    stale_partitions = table.covering(partitions)
    table.replace_parts(stale_partitions, aggregate_partitions(stale_partitions))
    return table.read_parts(PartitionFilter(partitions.has_period))
